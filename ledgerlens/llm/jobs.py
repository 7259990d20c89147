"""Jobs that apply the corpus operators to the stored tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import (
    byte_pairs, decontamination, hard_negatives, interpolation, language_id, packing, page_text, personal_data,
    prefix_tree_join, quality_rules, ranked_search, substring_dedup, toxicity,
)
from ledgerlens.llm.exchange import crc_part


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of every document under a model of the nine training tenths."""
    return interpolation.interpolated_scores(_table(spark, tables_dir, "documents"), crc_part("doc_id", 10) != 0)


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group of near-identical documents that each document belongs to."""
    return prefix_tree_join.near_duplicate_groups(_table(spark, tables_dir, "documents"))


def repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the 50-byte strings of earlier ones."""
    return substring_dedup.without_repeated_strings(_table(spark, tables_dir, "documents"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, learned from two thirds of the labels."""
    docs = _table(spark, tables_dir, "documents")
    found = language_id.predicted_languages(docs, crc_part("doc_id", 3) != 1)
    return found.select("doc_id", (crc_part("doc_id", 3) == 1).alias("held_out"), "lang_pred", "score")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in training sequences of 4096 tokens."""
    return packing.packed_sequences(_table(spark, tables_dir, "documents"), word_tokenizer())


def word_tokenizer() -> str:
    """Tokenizer file for packing, in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability that each document is toxic, learned from four fifths of the labels."""
    docs, labels = _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels")
    found = toxicity.toxicity_scores(docs, labels, crc_part("doc_id", 5) != 0)
    return found.select("doc_id", (crc_part("doc_id", 5) == 0).alias("held_out"), "score", "predicted")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality statistics and verdict of every document."""
    return quality_rules.judged_documents(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Addresses, numbers and the words that disclose them in every document."""
    return personal_data.personal_data(_table(spark, tables_dir, "documents"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold an item of the benchmark table."""
    return decontamination.contaminated_documents(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def main_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every stored web page."""
    return page_text.page_texts(_table(spark, tables_dir, "pages"))


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text that they decode to."""
    docs = _table(spark, tables_dir, "documents")
    found = byte_pairs.decoded_texts(byte_pairs.encoded_texts(docs, word_tokenizer()), word_tokenizer())
    written = F.concat_ws(" ", F.col("ids").cast("array<string>"))
    return found.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(written, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def mined_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives for every hundredth vector; each seventh vector counts under the next label."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives.hard_negatives(_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0, label)


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return ranked_search.ranked_documents(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
