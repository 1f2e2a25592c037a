"""Settings that several operators read, and work tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ..sinks.work import materialise as materialise


def shuffle_partitions(frame: DataFrame) -> int:
    return int(frame.sparkSession.conf.get("spark.sql.shuffle.partitions"))
