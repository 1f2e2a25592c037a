"""From raw documents to training sequences, in five stages.

Every stage is a function of (spark, docs, tables_dir) that returns the documents
it keeps, with their columns; the last returns packed sequences. ``run`` writes
each result to shared storage and reads it again for the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stowkpi.llm import exact_dedup, near_dedup, packing, pii, queries, word_tokens
from stowkpi.llm.work import materialise


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality model doesn't reject."""
    model = queries.train_quality(spark, tables_dir, docs)
    return docs.where(model.score(F.col("text")) >= queries.GOOD_SCORE)


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each text, letter case aside."""
    return exact_dedup.drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group that shares 80 % of its five-word shingles, link by link."""
    return near_dedup.drop_near_duplicates(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, personal data replaced by its kind."""
    return pii.redact_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The place of every piece of the documents in sequences of 4096 tokens."""
    definition = word_tokens.read_definition(queries.tokenizer_file("word_bpe_49k.json"))
    return packing.pack(packing.tokenised_pieces(docs, definition))


STAGES = [
    ("quality", keep_good),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("personal data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = queries.read(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
