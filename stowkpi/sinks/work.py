"""Work tables: results that several later steps read, written once to shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ..session import new_work_path


def materialise(frame: DataFrame, label: str) -> DataFrame:
    """Write a frame as Parquet under the folder of ``spark.checkpoint.dir`` and read it back.

    This computes the frame once, cuts its lineage, and survives the loss of any
    executor. The files stay there for as long as the result may be read; expire
    them as you do checkpoints.
    """
    path = new_work_path(frame.sparkSession, label)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
