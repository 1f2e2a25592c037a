"""Secrets in texts, told apart by who has them.

A real credential belongs to one owner. One that is found with many owners and
in many repositories is an example that people copy. So hashes of all candidates
are counted over the whole corpus by distinct owner and repository. Only
DataFrame functions run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .work import materialise

#: Kinds in their order, with the pattern of each. Group 2 of an assignment is its value.
ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = "AKIA[A-Z0-9]{16,}"
HEX = "[0-9a-f]{24,}"
OPAQUE = "[A-Za-z0-9+/_-]{32,}"
KINDS = ("assign", "access", "hex", "opaque")
BASE_KINDS = 3
ASSIGN_VALUE_CHARS = 6
SHARED_OWNERS = 3


def _spans(text: Column, kind: int, pattern: str) -> Column:
    """All matches of a kind as structs (start, kind, end, content), in code points.

    What lies between the matches gives their places. Texts without a match,
    nearly all, are only searched once.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(2)) if kind == 0 else found
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), found.alias("match"), values.alias("value"))
    start = F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<struct<start:int,kind:int,end:int,content:bigint>>)").alias("spans"))

    def add(done: Column, part: Column) -> Column:
        begin = done["at"] + F.length(part["gap"])
        end = begin + F.coalesce(F.length(part["match"]), F.lit(0))
        span = F.struct(begin.alias("start"), F.lit(kind).alias("kind"), end.alias("end"), F.xxhash64(part["value"]).alias("content"))
        wanted = part["match"].isNotNull()
        if kind == 0:
            wanted &= F.length(part["value"]) >= ASSIGN_VALUE_CHARS
        if kind == 3:
            # Mixed letters and digits; plain words, paths and hex don't have all three.
            wanted &= part["match"].rlike("[A-Z]") & part["match"].rlike("[g-z]") & part["match"].rlike("[0-9]")
        return F.struct(end.alias("at"), F.when(wanted, F.array_append(done["spans"], span)).otherwise(done["spans"]).alias("spans"))

    return F.when(text.rlike(pattern), F.aggregate(parts, start, add, lambda done: done["spans"])).otherwise(start["spans"])


def find_secrets(docs: DataFrame, text: str = "text", key: str = "doc_id", owner: str = "source",
                 repository: str = "source") -> DataFrame:
    """(doc_id, spans) per input row; spans are structs (start, kind, end, live), by start and then kind.

    Every candidate stays. Those that belong to fewer than SHARED_OWNERS owners
    and repositories look live; the others are shared examples, or secrets of a
    text that was copied. A null owner or repository is not counted; a null text
    has no spans.

    An example copied into very many documents is counted once per owner and
    task before any shuffle.
    """
    whole = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    found = materialise(docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(f"`{key}`").alias("doc_id"), F.col(f"`{owner}`").alias("owner"),
        F.col(f"`{repository}`").alias("repository"),
        F.concat(*[_spans(whole, kind, pattern) for kind, pattern in enumerate((ASSIGN, ACCESS, HEX, OPAQUE))]).alias("spans")),
        "secrets")
    each = found.select("row", "owner", "repository", F.explode("spans").alias("span")) \
        .select("row", "owner", "repository", "span", F.col("span.content").alias("content"))
    spread = each.select("content", "owner", "repository").distinct().groupBy("content") \
        .agg(F.greatest(F.count_distinct("owner"), F.count_distinct("repository")).alias("owners"))
    judged = each.join(spread, "content").withColumn("live", F.col("owners") < SHARED_OWNERS) \
        .groupBy("row").agg(F.array_sort(F.collect_list(F.struct("span.start", "span.kind", "span.end", "live"))).alias("spans"))
    none = F.expr("cast(array() as array<struct<start:int,kind:int,end:int,live:boolean>>)")
    return found.select("row", "doc_id").join(judged, "row", "left") \
        .select("doc_id", F.coalesce("spans", none).alias("spans"))


def span_list(spans: Column) -> Column:
    """kind:start:end of spans, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda span: F.concat_ws(
        ":", F.get(names, span["kind"]), span["start"].cast("string"), span["end"].cast("string"))), ",")
