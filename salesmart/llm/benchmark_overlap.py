"""Find test items that leaked into training documents, also edited or paraphrased ones.

Runs of three words that few test items hold are seeds: a document that shares two
different seeds of an item close together is a candidate, so an edited copy needs no long
stretch without a change.  The item's words are then aligned with the whole document by the
Smith-Waterman method, which finds the best matching stretch and charges for every changed,
missing or added word.  Common phrases thus cost at most an alignment, and an item is
reported only if most of it is really there.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.llm.frames import broadcast_if_small, spare_name
from salesmart.sources.tables import checkpoint_root


def compared_words(text: Column | str) -> Column:
    """Words as compared: runs of letters and digits, in lower case; none for a null text."""
    text = F.col(text) if isinstance(text, str) else text
    words = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+")
    return F.filter(words, lambda word: word != "")


def _runs(words: Column, length: int) -> Column:
    """Hashes of all runs of ``length`` words."""
    starts = F.when(F.size(words) >= length, F.sequence(F.lit(0), F.size(words) - length)).otherwise(
        F.array().cast("array<int>"))
    return F.transform(starts, lambda at: F.xxhash64(*[F.get(words, at + n) for n in range(length)]))


def rare_seeds(items: DataFrame, seed_words: int = 3, max_items: int = 20) -> DataFrame:
    """``(run, item, n_words)``: the rare runs of ``seed_words`` words of every item in ``items (item, words)``.

    Rare means that at most ``max_items`` items hold the run.  How often documents
    hold it does not matter: a test item that leaked into many documents must be
    found in all of them.  An item made of common phrases alone keeps its rarest ones.
    """
    runs = items.select("item", F.size("words").alias("n_words"), F.explode(F.array_distinct(_runs(F.col("words"), seed_words))).alias("run"))
    held = runs.groupBy("run").agg(F.count(F.lit(1)).alias("held_by"))
    rated = runs.join(held, "run")
    # The second rarest counts, since two seeds are needed.
    rarest = rated.groupBy("item").agg(F.element_at(F.slice(F.sort_array(F.collect_list("held_by")), 1, 2), -1).alias("rarest"))
    return rated.join(rarest, "item").where(F.col("held_by") <= F.greatest("rarest", F.lit(max_items))).select("run", "item", "n_words")


def _candidates(docs: DataFrame, seeds: DataFrame, seed_words: int, text: str, key: str) -> DataFrame:
    """``(key, item)``: texts that hold two different seeds of an item within twice its length."""
    # The words must be a column before runs are taken: within the run expression they would be split anew for each run.
    hits = docs.select(F.md5(text).alias(key), compared_words(text).alias("words")).select(
        key, F.posexplode(_runs(F.col("words"), seed_words)).alias("place", "run")).join(seeds, "run")
    # Stretches overlap by half, so seeds an item's length apart share one.
    stretch = F.floor(F.col("place") / F.col("n_words"))
    shared = hits.select(key, "item", "run", "n_words", F.explode(F.array(stretch, stretch + 1)).alias("stretch")).groupBy(
        key, "item", "n_words", "stretch").agg(F.min("run").alias("one"), F.max("run").alias("other"))
    return shared.where((F.col("one") != F.col("other")) | (F.col("n_words") == seed_words)).select(key, "item").distinct()


def with_leaked_items(docs: DataFrame, benchmark: DataFrame, min_score: float = 0.6, seed_words: int = 3, exact_below: int = 5,
                      text: str = "text", item_id: str = "item_id", column: str = "leaked_items") -> DataFrame:
    """``docs`` with the test items found in each text, as an array ``column`` of ``(item_id, score)``.

    ``score`` is the alignment score per word of the item: 1 for a full copy, 0.6
    for one with a fifth of its words replaced.  Items below ``min_score`` are not
    listed.  Items of fewer than ``exact_below`` words must be there unchanged, and those of
    fewer than ``seed_words`` words, which any text may hold by chance, are not looked for.
    Null and empty texts and an empty benchmark give empty arrays.  All rows are kept, equal
    texts are aligned once, and equal items are all listed; a column named ``column`` is replaced.
    """
    checkpoint_root(docs.sparkSession)
    key, found, leaks = (spare_name(docs, name) for name in ("_text_key", "_found_key", "_leaks"))
    items = benchmark.select(F.col(item_id).cast("long").alias("item_id"), compared_words("text").alias("words")).where(
        F.size("words") >= seed_words).groupBy("words").agg(F.collect_set("item_id").alias("ids")).select(
        F.md5(F.array_join("words", " ")).alias("item"), "ids", "words").checkpoint()
    seeds = broadcast_if_small(rare_seeds(items, seed_words).checkpoint())
    pairs = _candidates(docs, seeds, seed_words, text, found).checkpoint()
    least = F.when(F.size("words") < exact_below, F.lit(1.0)).otherwise(F.lit(min_score))
    # Each pair is a row of its own, so a text that holds the whole benchmark is spread over tasks.
    texts = docs.select(F.md5(text).alias(found), F.col(text).alias("text")).join(
        broadcast_if_small(pairs.select(found).distinct().checkpoint()), found, "left_semi").groupBy(found).agg(F.max("text").alias("text"))
    aligned = texts.join(pairs, found).repartition(found, "item").join(broadcast_if_small(items), "item").withColumn(
        "score", alignment(compared_words("text"), F.col("words"))).where(F.col("score") >= least)
    listed = aligned.select(found, "score", F.explode("ids").alias("item_id")).groupBy(found).agg(
        F.sort_array(F.collect_list(F.struct("item_id", "score"))).alias(leaks)).checkpoint()
    joined = docs.withColumn(key, F.md5(text)).join(broadcast_if_small(listed), F.col(key) == F.col(found), "left")
    return joined.select(*[F.col(f"`{c}`") for c in docs.columns if c.lower() != column.lower()],
                         F.coalesce(leaks, F.array().cast("array<struct<item_id:long,score:double>>")).alias(column))


@F.arrow_udf(T.DoubleType())
def alignment(texts: pa.Array, items: pa.Array) -> pa.Array:
    """``alignment_score`` of each item within the text beside it, both as arrays of words."""
    return pa.array([alignment_score(item.as_py(), text.as_py()) for text, item in zip(texts, items)], pa.float64())


def alignment_score(item: list[str], words: list[str]) -> float:
    """Smith-Waterman score of ``item`` within ``words`` per word of the item.

    A matching word scores 1; a replaced, missing or added one costs 1.
    """
    codes = {word: n for n, word in enumerate(dict.fromkeys(item))}
    text = np.array([codes.get(word, -1) for word in words], np.int32)
    steps = np.arange(len(text) + 1, dtype=np.int32)
    row, best = np.zeros(len(text) + 1, np.int32), 0
    for word in item:
        reached = np.maximum(row - 1, 0)
        np.maximum(reached[1:], row[:-1] + np.where(text == codes[word], 1, -1), out=reached[1:])
        # An added word costs 1, so what a cell passes on to the right falls by 1 a step.
        row = np.maximum.accumulate(reached + steps) - steps
        best = max(best, int(row.max()))
    return best / len(item)
