"""From raw documents to packed training sequences.

Each stage reads what the one before it kept, written as a Parquet table, and returns the
columns of ``documents`` again; the last one returns the packed pieces.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fjord.llm import decontamination, packing, quality_rules, secrets, shingle_join
from fjord.llm.frames import new_folder, saved
from fjord.llm.queries import word_tokenizer
from fjord.sources.tables import load


def _beside_own_columns(docs: DataFrame, change: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``change(docs)`` with the columns of ``docs``. Other columns than doc_id and text are renamed
    meanwhile, so that what an operator adds can't replace one of the same name."""
    aside = {c: f"_own{i}" for i, c in enumerate(docs.columns) if c not in ("doc_id", "text")}
    return change(docs.withColumnsRenamed(aside)).select(*[F.col(aside.get(c, c)).alias(c) for c in docs.columns])


def _measured(docs: DataFrame) -> DataFrame:
    """``docs`` with n_chars brought up to date, where the table has it."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules; those labelled as good are the trusted ones."""
    trusted = load(spark, data_dir, "labels").where("quality = 1")
    return _beside_own_columns(docs, lambda d: quality_rules.score_quality(d, trusted).where("kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of documents linked by 80 % of their five-word shingles, the one with the smallest id.
    Rows that share an id are one document, and rows without an id stay."""
    groups = shingle_join.similar_documents(docs, shingle_join.Similarity(words=5, part=80))
    copies = saved(groups.where("component_id != doc_id").select("doc_id").distinct(),
                   new_folder(spark, "copies"))
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def remove_benchmark_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages of ten words or more from benchmark items."""
    items = load(spark, data_dir, "benchmark")
    return _measured(_beside_own_columns(docs, lambda d: decontamination.remove_benchmark_text(d, items, window=10)))


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with a mark in place of every secret."""
    return _measured(_beside_own_columns(docs, lambda d: secrets.redact_secrets(secrets.scan_secrets(d))))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of all documents, packed into sequences of at most 2048 tokens."""
    return packing.pack_documents(docs, word_tokenizer(), capacity=2048, end_id=0)


STAGES = [
    ("quality rules", drop_low_quality),
    ("n-gram Jaccard join", drop_near_copies),
    ("benchmark decontamination", remove_benchmark_text),
    ("secret scans", redact_secrets),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` of ``data_dir``."""
    folder, docs = new_folder(spark, "pipeline"), load(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = saved(stage(spark, docs, data_dir), f"{folder}/{number}")
    return docs
