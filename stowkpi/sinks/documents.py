"""Report documents: flat results nested into ordered JSON documents."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def nest(df: DataFrame, by: Sequence[str], order: Sequence[str], name: str = "items") -> DataFrame:
    """One row per ``by`` group with its other rows as an array sorted by ``order``.

    Meant for report-sized groups (a cohort's buckets, a day's queues).
    """
    rest = [c for c in df.columns if c not in by]
    sort_key = F.struct(*[F.col(c) for c in order], F.struct(*[F.col(c) for c in rest]).alias("row"))
    grouped = df.groupBy(*by).agg(F.array_sort(F.collect_list(sort_key)).alias("_items"))
    return grouped.select(*by, F.transform("_items", lambda x: x["row"]).alias(name))


def write_report_json(sections: Mapping[str, DataFrame], path: str) -> None:
    """Write every section of a report document as JSON lines under
    ``path/section=<name>``, all sections in one job.

    Each section's rows are rendered with ``to_json`` and the sections are
    unioned, so the document costs one write however many sections it has.
    """
    rendered = None
    for section, frame in sections.items():
        part = frame.select(F.lit(section).alias("section"),
                            F.to_json(F.struct(*[F.col(c) for c in frame.columns])).alias("value"))
        rendered = part if rendered is None else rendered.unionByName(part)
    if rendered is not None:
        rendered.repartition("section").write.mode("overwrite").partitionBy("section").text(path)


def section_path(path: str, section: str) -> str:
    """Where ``write_report_json`` put one section of a document."""
    return f"{path}/section={section}"
