"""Corpus pipeline: from raw documents to packed training sequences.

Every stage takes (spark, docs, tables_dir) and works on all that the stage
before it kept; ``run`` writes each result to the shared folder and rereads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import decontamination, language_id, packing, personal_data, prefix_tree_join
from ledgerlens.llm.jobs import word_tokenizer
from ledgerlens.operators.ordering import broadcast_if_small
from ledgerlens.session import materialize


def _rows(docs: DataFrame, *used: str) -> DataFrame:
    """Columns that an operator reads, beside ``row`` with all but the text, whatever their names."""
    return docs.select(F.struct(*(c for c in docs.columns if c != "text")).alias("row"), *used)


def with_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Set ``lang`` to the language of the text; null texts and texts without letters go.

    Without a single label to learn from, the other texts stay as they are.
    """
    rows = _rows(docs, "text", "lang").withColumn("row", F.struct("row", "text"))
    found = language_id.predicted_languages(rows, F.lit(True), "row")
    known = F.when(F.col("lang_pred") != language_id.UNKNOWN, F.col("lang_pred"))
    kept = found.where(F.col("row.text").rlike(r"\p{L}")).select("row.row.*", "row.text", known.alias("_known"))
    return kept.withColumn("lang", F.coalesce("_known", "lang")).select(docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near duplicates, and one of repeated rows."""
    groups = prefix_tree_join.near_duplicate_groups(docs)
    copies = groups.where(F.col("component_id") != F.col("doc_id")).select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").dropDuplicates(["doc_id", "text"]).select(docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    leaks = decontamination.contaminated_documents(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    leaks = materialize(leaks.select("doc_id"), "leaks")
    return docs.join(broadcast_if_small(leaks, 1_000_000), "doc_id", "left_anti").select(docs.columns)


def without_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data, and the words that disclose it, in every text."""
    cleaned = personal_data.personal_data(_rows(docs, "text"), "row", keep_text=True)
    return cleaned.select("row.*", "text").withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack all texts into training sequences, with their token ids."""
    return packing.packed_sequences(docs, word_tokenizer(), keep_ids=True)


STAGES = [
    ("language", with_language),
    ("near_duplicates", without_near_duplicates),
    ("benchmark", without_benchmark),
    ("personal_data", without_personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), name)
    return docs
