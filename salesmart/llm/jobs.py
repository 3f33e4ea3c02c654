"""Runnable jobs over text tables: each takes ``(spark, tables_dir)`` and returns a DataFrame.

``tables_dir`` holds one Parquet table per name: ``documents`` (doc_id, text,
source, ...), ``labels`` (doc_id, quality), ``benchmark`` (item_id, text),
``conversations`` (conv_id, turn, role, text), ``pages`` (page_id, url, html) and
``embeddings`` (vec_id, embedding, label).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm import (
    benchmark_overlap, collocations, context_tree, near_duplicates, page_text, paragraph_duplicates, quality_rules,
    shard_placement, source_mixing, vector_duplicates)
from salesmart.llm import repeated_substrings as substrings
from salesmart.sources.tables import read_table

# Shards that training jobs read side by side.
SHARDS = [f"shard-{n:03d}" for n in range(64)]


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its fingerprint and the smallest id of its group of near-duplicates."""
    groups = near_duplicates.near_duplicate_groups(read_table(spark, tables_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def documents_mixed_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents repeated so that small sources gain and large ones lose weight, in random order."""
    docs = read_table(spark, tables_dir, "documents")
    rates = source_mixing.repetition_rates(docs, source_mixing.tempered_weights(docs))
    return source_mixing.mix_sources(docs, rates)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text counts and whether the base checks and the learned rules keep it."""
    docs = read_table(spark, tables_dir, "documents")
    rules = quality_rules.fit_rules(docs, read_table(spark, tables_dir, "labels"))
    judged = quality_rules.judge_quality(docs.select("doc_id", "text"), rules).drop("text")
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return judged.select(*first, *[c for c in judged.columns if c not in first])


def documents_with_benchmark_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold test items, one row per document and item, with the alignment score."""
    flagged = benchmark_overlap.with_leaked_items(
        read_table(spark, tables_dir, "documents").select("doc_id", "text"), read_table(spark, tables_dir, "benchmark"))
    return flagged.select("doc_id", F.explode("leaked_items").alias("leak")).select("doc_id", "leak.*")


def documents_by_shard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with the shard that each belongs to."""
    return shard_placement.place_documents(read_table(spark, tables_dir, "documents"), SHARDS)


def main_text_of_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's main text and its length in characters."""
    pages = page_text.with_page_text(read_table(spark, tables_dir, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def repeated_paragraphs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every occurrence of a paragraph that repeats, exactly or nearly, anywhere in the documents."""
    return paragraph_duplicates.repeated_paragraphs(read_table(spark, tables_dir, "documents"))


def text_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How probable every document is under models of bytes and of words learned from six documents in seven."""
    docs = read_table(spark, tables_dir, "documents")
    return context_tree.score_texts(docs, F.crc32(F.col("doc_id").cast("string")) % 7 == 2)


def repeated_substrings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's size, what repeated strings of 400 bytes take from it, and a digest of the rest."""
    found = substrings.without_repeats(read_table(spark, tables_dir, "documents"), length=400)
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding with its number of near-duplicates and the smallest id of its group."""
    return vector_duplicates.near_duplicate_vectors(read_table(spark, tables_dir, "embeddings"))


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each language's phrases whose words belong together most, from all documents."""
    return collocations.collocations(read_table(spark, tables_dir, "documents"))
