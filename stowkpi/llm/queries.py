"""The corpus operators applied to the tables of a folder: functions of (spark, tables_dir)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_work_path
from ..sources.tables import table_path
from . import alignment, byte_bpe, exact_dedup, near_dedup, packing, pii, quality, secrets, toxicity, warc, word_tokens
from .work import materialise

#: How texts are cut before byte-level merging, as the rank files expect it.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CONTEXT_TOKENS = 2048
GOOD_SCORE = 0.3
TOXIC_SCORE = 0.5
HELD_OUT_OF = 5


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents repeat another's text, letter case of A-Z aside; the newest id stays."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    return exact_dedup.mark_duplicates(docs, keep="max") \
        .select("doc.doc_id", "keep_id", "group_size", "kept", "text_sha256")


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles, link by link."""
    return near_dedup.near_duplicates(read(spark, tables_dir, "documents"), width=3, percent=85)


def byte_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's byte-level token ids, decoded again; digests of both."""
    bpe = byte_bpe.ByteBpe(spark, byte_bpe.read_ranks(tokenizer_file("byte_bpe_50k.tiktoken")), SPLIT_PATTERN)
    encoded = read(spark, tables_dir, "documents").select("doc_id", bpe.encode(F.col("text")).alias("ids"))
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
        F.sha2(bpe.decode(F.col("ids")), 256).alias("decoded_sha256"))


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens and bytes per document, and whether it exceeds a context of 2048 tokens."""
    count = word_tokens.token_counter(spark, word_tokens.read_definition(tokenizer_file("word_bpe_49k.json")))
    text = F.coalesce("text", F.lit(""))
    return read(spark, tables_dir, "documents") \
        .select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), count(text).alias("n_tokens")) \
        .withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 4096 tokens."""
    definition = word_tokens.read_definition(tokenizer_file("word_bpe_49k.json"))
    return packing.pack(packing.tokenised_pieces(read(spark, tables_dir, "documents"), definition))


def _is_held_out(key: str = "doc_id") -> Column:
    return F.crc32(F.coalesce(F.col(key).cast("string"), F.lit(""))) % HELD_OUT_OF == 0


def train_quality(spark: SparkSession, tables_dir: str, docs: DataFrame) -> quality.QualityClassifier:
    """The quality model of these documents' labels; a fifth of the labels is held out for tests."""
    return quality.QualityClassifier.train(docs, read(spark, tables_dir, "labels").where(~_is_held_out()))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for every document from its text alone."""
    docs = read(spark, tables_dir, "documents")
    score = train_quality(spark, tables_dir, docs).score(F.col("text"))
    return docs.select("doc_id", _is_held_out().alias("held_out"), score.alias("score")) \
        .withColumn("predicted", F.when(F.col("score") >= GOOD_SCORE, 1).otherwise(0))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for every document from its text alone; a fifth of the labels is held out for tests."""
    docs = read(spark, tables_dir, "documents")
    model = toxicity.ToxicityClassifier.train(docs, read(spark, tables_dir, "labels").where(~_is_held_out()))
    return docs.select("doc_id", _is_held_out().alias("held_out"), model.score(F.col("text")).alias("score")) \
        .withColumn("predicted", F.when(F.col("score") >= TOXIC_SCORE, 1).otherwise(0))


def _count_of(kind: int) -> Column:
    return F.size(F.filter("spans", lambda span: span["kind"] == kind)).cast("long")


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts and places."""
    found = materialise(read(spark, tables_dir, "documents").select("doc_id", pii.proposed_spans(F.col("text")).alias("spans")), "pii")
    kept = found.withColumn("spans", pii.SpanClassifier.train(found).accepted(F.col("spans")))
    counts = [_count_of(kind).alias(f"n_{name}")
              for kind, name in enumerate(pii.KINDS[:pii.BASE_KINDS])]
    base = F.filter("spans", lambda span: span["kind"] < pii.BASE_KINDS)
    return kept.select("doc_id", *counts, F.sha2(pii.span_list(base), 256).alias("base_sha256"),
                       pii.span_list(F.col("spans")).alias("spans"))


def secrets_found(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: counts, places, and how many look live."""
    found = secrets.find_secrets(read(spark, tables_dir, "documents"))
    counts = [_count_of(kind).alias(f"n_{name}")
              for kind, name in enumerate(secrets.KINDS[:secrets.BASE_KINDS])]
    base = F.filter("spans", lambda span: span["kind"] < secrets.BASE_KINDS)
    return found.select("doc_id", *counts, F.sha2(secrets.span_list(base), 256).alias("base_sha256"),
                        secrets.span_list(F.col("spans")).alias("spans"),
                        F.size(F.filter("spans", lambda span: span["live"])).cast("long").alias("n_live"))


def web_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All pages written to web archives and read back; repeated payloads are stored once."""
    return warc.archived(read(spark, tables_dir, "pages"), new_work_path(spark, "archives")) \
        .select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def aligned_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of a byte-level and of a sentence-piece vocabulary match in every document."""
    with open(tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as first, open(tokenizer_file("piece_bpe_32k.model"), "rb") as second:
        aligned = alignment.align_tokens(read(spark, tables_dir, "documents"), first.read(), second.read(),
                                         groups=lambda text: F.when(text == "", "").otherwise(F.sha2(text, 256)))
    return aligned.withColumnRenamed("groups", "groups_sha256")
