"""Prepares a folder's documents for training: filters and deduplicates them, then packs their tokens.

Each stage takes the documents that the stage before it left, as a table in the cluster's shared folder, so a
stopped run loses one stage at most.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spikesift.llm.line_dedup import dedup_lines
from spikesift.llm.near_dups import near_duplicates
from spikesift.llm.packing import pack_documents
from spikesift.llm.passages import remove_repeated_passages
from spikesift.llm.quality_rules import judge_quality
from spikesift.llm.tables import corpus_table
from spikesift.session import staged

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _as_before(docs: DataFrame, changed: DataFrame) -> DataFrame:
    """The columns that ``docs`` has, with the number of characters counted anew."""
    if "n_chars" in docs.columns:
        changed = changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return changed.select(*docs.columns)


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leaves out documents that the quality rules reject."""
    return judge_quality(docs, corpus_table(spark, folder, "labels")).where("kept").select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops lines that many documents share, but for one copy."""
    return _as_before(docs, dedup_lines(docs))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leaves one document of each group linked by four fifths of shared word shingles or more."""
    copies = near_duplicates(docs, similarity=80).where("NOT kept").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cuts passages that an earlier document has too; a character that a cut split goes as a whole."""
    out = remove_repeated_passages(docs)
    text = F.col("kept").cast("string")
    whole = F.replace(F.make_valid_utf8(text), F.lit("�"), F.lit(""))
    return _as_before(docs, out.withColumn("text", F.when(F.col("n_removed") > 0, whole).otherwise(text)))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Packs the tokens of what is left into training sequences."""
    return pack_documents(docs)


STAGES: list[tuple[str, Stage]] = [
    ("quality rules", keep_good_texts),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate removal", keep_one_of_each_group),
    ("passage dedup", drop_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Runs all stages on the documents of ``folder`` and returns the last one's table."""
    docs = corpus_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
