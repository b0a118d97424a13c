"""The operators as jobs over a folder of Parquet tables: ``fn(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm import (
    chunk_dedup, conversation_repair, decontamination, html_extraction, line_dedup, line_quality, periodic_runs,
    product_search, quality_rules, sentencepiece_lattice, simhash, suffix_dedup, token_files,
)
from storelens.llm.tables import new_folder, stored


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _tokenizer(name: str, folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    return html_extraction.extract_text(_table(spark, tables_dir, "pages")).select("page_id", "url", "text", "n_chars")


def without_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages that an earlier document or place has already."""
    return chunk_dedup.drop_repeated_chunks(_table(spark, tables_dir, "documents")) \
        .select("doc_id", "text", "n_bytes", "n_removed")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(_table(spark, tables_dir, "documents"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the share of it found."""
    return decontamination.contaminated(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learnt from the labelled ones."""
    return line_quality.score_quality(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))


def without_repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without strings that occur more than once, as sizes and a digest."""
    return suffix_dedup.drop_repeated_strings(_table(spark, tables_dir, "documents")) \
        .select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text counts of every document and whether the quality rules keep it."""
    return quality_rules.judge(_table(spark, tables_dir, "documents"))


def encoded_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document as SentencePiece ids, and the text decoded from them."""
    return sentencepiece_lattice.encode(_table(spark, tables_dir, "documents"), _tokenizer("piece_bpe_32k.model", tokenizer_dir)) \
        .select("doc_id", "n_tokens", "ids", "decoded")


def without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without lines that nearly equal an earlier one."""
    return line_dedup.drop_repeated_lines(_table(spark, tables_dir, "documents")) \
        .select("doc_id", "text", "n_lines", "n_removed")


def token_file_index(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the corpus as token files and read back where each document lies, with a checksum of its ids."""
    folder = new_folder(spark, "token-files")
    token_files.write_tokens(_table(spark, tables_dir, "documents"), _tokenizer("byte_bpe_50k.json", tokenizer_dir), folder)
    return token_files.read_tokens(spark, folder, digest=True)


def nearest_vectors(spark: SparkSession, tables_dir: str, every: int = 100) -> DataFrame:
    """The ten largest inner products of every vector whose id is divisible by ``every``."""
    return product_search.top_products(_table(spark, tables_dir, "embeddings"), F.col("vec_id") % every == 0)


def looping_texts(docs: DataFrame) -> DataFrame:
    """Runs of repeated words in every document: their number, the longest one, and digests of all runs and of the text without them."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    listed = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return periodic_runs.collapse_runs(docs).withColumn("_longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("_longest.start")).alias("start"),
        F.col("_longest.length").alias("length"), (-F.col("_longest.period")).alias("period"),
        F.floor(1000 * F.col("_longest.length") / -F.col("_longest.period")).alias("exponent_milli"),
        F.sha2(F.array_join(listed, ""), 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"))


def repaired_conversations(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults, cheapest edits and digest of the repaired text of every conversation, also of those without turns."""
    plans = stored(conversation_repair.plan_repairs(turns, conversations), "repair-plans")
    digests = conversation_repair.transcript_digests(conversation_repair.apply_repairs(turns, plans))
    same = plans["conv_id"].eqNullSafe(digests["conv_id"])
    return plans.join(digests, same, "left").select(
        plans["conv_id"], "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit",
        F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
