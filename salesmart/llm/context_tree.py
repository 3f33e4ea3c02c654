"""Probability of texts under a context-tree model of bytes learned from the corpus.

Each byte is eight binary decisions.  For every decision, every context of the
preceding bytes keeps a Krichevsky-Trofimov estimate, and context-tree weighting
mixes the estimates of all depths: each context weighs what it predicts itself
against what its longer contexts predict, by how well either codes the corpus.

The model keeps every context that occurs, so it grows with the corpus.  Spark
counts byte runs over all texts, adds the tree up from the longest contexts to the
shortest with one grouping per depth, and mixes the estimates on the way back with
one join per depth.  The result is a table of runs with the log probability of their
last byte.  Workers get its most frequent runs, a fixed number; what a text holds of
all others is joined.  How many are sent changes the speed only, not the scores.
"""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Iterator
from math import log, pi

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.text_words import lower_byte_words
from salesmart.sources.tables import checkpoint_root

_CHUNK = 1 << 21
_GRAM, _TOKEN = 0, 1
# Words with at least this share of all tokens are looked up by the workers; at most 1 / share words have it.
_COMMON_SHARE = 1e-5


def _stored(df: DataFrame) -> DataFrame:
    """``df``, written once to the session's checkpoint folder as a table, which takes a third of a checkpoint's space."""
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/context-tree-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.parquet(path)


def _token_hash(word: bytes) -> int:
    return xxhash.xxh64_intdigest(word) - (1 << 63)


_END = _token_hash(b"")


def _byte_runs(texts: list[str | None], depth: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each byte of the lower-case texts, and a zero that ends each: its text's position in the list, and the run.

    A run is the byte with the ``depth`` bytes before it, nearest first, as one
    number; zeros stand before a text.  Runs come in pieces of limited size, and
    long texts are cut.
    """
    pieces, owners, held = [], [], 0
    for position, text in enumerate(texts):
        data = bytes(depth) + (text or "").encode().lower() + b"\0"
        for start in range(0, len(data) - depth, _CHUNK):
            pieces.append(data[start:start + _CHUNK + depth])
            owners.append(position)
            held += len(pieces[-1])
            if held >= _CHUNK:
                yield _joined_runs(pieces, owners, depth)
                pieces, owners, held = [], [], 0
    if pieces:
        yield _joined_runs(pieces, owners, depth)


def _joined_runs(pieces: list[bytes], owners: list[int], depth: int) -> tuple[np.ndarray, np.ndarray]:
    data = np.frombuffer(b"".join(pieces), np.uint8)
    runs = np.zeros(len(data) - depth, np.int64)
    for back in range(depth + 1):
        runs |= data[depth - back:len(data) - back].astype(np.int64) << 8 * back
    # The first bytes of a piece only serve as context.
    owner = np.repeat(np.column_stack([np.full(len(owners), -1), owners]).ravel(),
                      [n for piece in pieces for n in (depth, len(piece) - depth)])[depth:]
    predicted = owner >= 0
    return owner[predicted], runs[predicted]


def _merged(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    found, where = np.unique(np.concatenate(keys), return_inverse=True)
    return found, np.bincount(where, np.concatenate(counts)).astype(np.int64)


def corpus_counts(docs: DataFrame, depth: int) -> DataFrame:
    """``(kind, key, n)``: how often each run of ``depth + 1`` bytes and each word occurs in the texts to learn from.

    ``docs`` has the columns ``text`` and ``held_out``.  Runs that only held-out texts have are listed with 0.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts, words, held = [], [], Counter(), 0
        for batch in batches:
            texts, learned = batch.column("text").to_pylist(), ~np.array(batch.column("held_out").to_pylist(), bool)
            for weight in (0, 1):
                chosen = [texts[i] for i in np.flatnonzero(learned == weight)]
                for _, runs in _byte_runs(chosen, depth):
                    found, n = np.unique(runs, return_counts=True)
                    keys.append(found)
                    counts.append(n * weight)
                    held += len(found)
                    if held > _CHUNK:
                        merged = _merged(keys, counts)
                        keys, counts, held = [merged[0]], [merged[1]], 0
                        if len(merged[0]) > _CHUNK // 2:
                            yield _count_batch(_GRAM, *merged)
                            keys, counts = [], []
            for i in np.flatnonzero(learned):
                words.update(lower_byte_words(texts[i]))
                words[b""] += 1
                if len(words) > _CHUNK // 4:
                    yield _count_batch(_TOKEN, [_token_hash(w) for w in words], list(words.values()))
                    words.clear()
        if keys:
            yield _count_batch(_GRAM, *_merged(keys, counts))
        yield _count_batch(_TOKEN, [_token_hash(w) for w in words], list(words.values()))

    return docs.select("text", "held_out").mapInArrow(count, "kind int, key long, n long").groupBy("kind", "key").agg(
        F.sum("n").alias("n"))


def _count_batch(kind: int, keys, counts) -> pa.RecordBatch:
    keys = np.asarray(keys, np.int64)
    return pa.RecordBatch.from_arrays([pa.array(np.full(len(keys), kind, np.int32)), pa.array(keys),
                                       pa.array(np.asarray(counts, np.int64))], names=["kind", "key", "n"])


def _log_gamma(x: Column) -> Column:
    """Stirling's series for x + 8, taken back to x."""
    x = x.cast("double")
    y, below = x + 8, x
    for n in range(1, 8):
        below = below * (x + n)
    return (y - 0.5) * F.log(y) - y + 0.5 * log(2 * pi) + 1 / (12 * y) - 1 / (360 * y * y * y) - F.log(below)


def _log_estimate(zeros: Column, ones: Column) -> Column:
    """Log probability that the Krichevsky-Trofimov estimator gives to a sequence with these numbers of zeros and ones."""
    return _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1) - log(pi)


def _decisions(runs: DataFrame) -> DataFrame:
    """``key, n, node, bit``: the eight decisions of each run's byte.

    A node is a context followed by a one and the bits of the byte decided so far, in its last eight bits.
    """
    byte = F.col("key").bitwiseAND(F.lit(255))
    context = F.col("key") - byte
    steps = [F.struct((context + F.shiftright(byte + 256, 8 - i)).alias("node"),
                      F.shiftright(byte, 7 - i).bitwiseAND(F.lit(1)).alias("bit")) for i in range(8)]
    return runs.select("key", "n", F.inline(F.array(*steps)))


def run_probabilities(runs: DataFrame, depth: int) -> DataFrame:
    """``key, n, log_p``: log10 probability of the last byte of every run ``(key, n)`` after the bytes before it.

    ``runs`` must be stored.  Where no text to learn from has a context, the longest
    one that it has decides in its place.
    """
    zeros, ones = F.col("zeros"), F.col("ones")
    level = _stored(_decisions(runs).groupBy("node").agg(
        F.sum(F.col("n") * (1 - F.col("bit"))).alias("zeros"), F.sum(F.col("n") * F.col("bit")).alias("ones"))).select(
        "*", _log_estimate(zeros, ones).alias("coded"), F.lit(1.0).alias("own"))
    levels = [level]
    for d in range(depth - 1, -1, -1):
        shorter = F.col("node").bitwiseAND(F.lit((1 << 8 * (d + 1)) - 1))
        level = _stored(level.groupBy(shorter.alias("node")).agg(
            F.sum("zeros").alias("zeros"), F.sum("ones").alias("ones"), F.sum("coded").alias("longer")).withColumn(
            "estimate", _log_estimate(zeros, ones)).select(
            "node", "zeros", "ones",
            (F.greatest("estimate", "longer") + F.log1p(F.exp(-F.abs(F.col("estimate") - F.col("longer")))) - log(2)).alias("coded"),
            (1 / (1 + F.exp(F.col("longer") - F.col("estimate")))).alias("own")))
        levels.append(level)

    # mixed: what the contexts so far add; open: the weight left to longer ones; last: the longest known one's estimate.
    seen, estimate = zeros + ones > 0, (ones + 0.5) / (zeros + ones + 1)
    found = None
    for d, level in enumerate(reversed(levels)):
        if found is None:
            level = level.withColumns({"mixed": F.lit(0.0), "open": F.lit(1.0), "last": F.lit(0.5)})
        else:
            shorter = F.col("node").bitwiseAND(F.lit((1 << 8 * d) - 1))
            level = level.withColumn("shorter", shorter).join(found.withColumnRenamed("node", "shorter"), "shorter")
        found = level.select(
            "node", F.when(seen, F.col("mixed") + F.col("open") * F.col("own") * estimate).otherwise(F.col("mixed")).alias("mixed"),
            F.when(seen, F.col("open") * (1 - F.col("own"))).otherwise(F.col("open")).alias("open"),
            F.when(seen, estimate).otherwise(F.col("last")).alias("last"))
    one = F.col("mixed") + F.col("open") * F.col("last")
    return _decisions(runs).join(found.select("node", one.alias("one")), "node").groupBy("key").agg(
        F.first("n").alias("n"),
        F.sum(F.log10(F.when(F.col("bit") == 1, F.col("one")).otherwise(1 - F.col("one")))).alias("log_p"))


def _most_frequent(runs: DataFrame, most: int) -> DataFrame:
    """At most ``most`` of the ``runs``, by count; runs of similar counts are taken or left together."""
    size = F.floor(8 * F.log2(F.col("n") + 1.0))
    sizes = runs.groupBy(size.alias("size")).count().orderBy(F.desc("size")).collect()  # at most 8 * 64 rows
    taken, least = 0, float("inf")
    for row in sizes:
        taken += row["count"]
        if taken > most:
            break
        least = row["size"]
    return runs.where(size >= F.lit(least))


def score_texts(docs: DataFrame, held_out: Column, depth: int = 5, sent_runs: int = 1 << 19,
                doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score, bits_per_byte`` for every row.

    The models learn from all rows where ``held_out`` is false or null.  ``score``
    is the context tree's log10 probability of the whole lower-case text and its
    end.  ``base_score`` is that of a word model with one added to every count;
    the end of a text counts as a word.  Null texts are empty ones.  Repeated rows
    are learned and scored one by one.  An empty table gives no rows; if all rows are
    held out, every byte has the probability 1/256.  ``depth`` is at most 6.
    ``sent_runs`` bounds what is broadcast, at 16 bytes a run.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(held_out, F.lit(False)).alias("held_out"),
                       F.col(text).alias("text"))
    counts = _stored(corpus_counts(rows, depth))
    runs = _stored(run_probabilities(counts.where(F.col("kind") == _GRAM).select("key", "n"), depth))
    words = counts.where(F.col("kind") == _TOKEN).select("key", "n")
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    common = words.where(F.col("n") >= max(1.0, _COMMON_SHARE * total)).select("key", F.log10(F.col("n") + 1.0)).toArrow()
    sent = _most_frequent(runs, sent_runs).select("key", "log_p").toArrow()
    # A last key above all runs, so that every search ends within the table.
    keys = np.append(sent["key"].to_numpy(), np.iinfo(np.int64).max)
    order = np.argsort(keys)
    model = spark.sparkContext.broadcast((
        keys[order], np.append(sent["log_p"].to_numpy(), 0.0)[order], dict(zip(*(c.to_pylist() for c in common.columns)))))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, logs, known = model.value
        for batch in batches:
            texts = batch.column("text").to_pylist()
            sizes, found, sums, others = [], [], [], []
            for value in texts:
                hashes = [*map(_token_hash, lower_byte_words(value)), _END]
                word_logs = [known[h] for h in hashes if h in known]
                sizes.append(len(hashes))
                found.append(len(word_logs))
                sums.append(sum(word_logs))
                others.append([h for h in hashes if h not in known])
            scores, owners, rare = np.zeros(len(texts)), [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for owner, runs in _byte_runs(texts, depth):
                different, which = np.unique(runs, return_inverse=True)
                where = np.searchsorted(keys, different)
                unsent = keys[where] != different
                scores += np.bincount(owner, np.where(unsent, 0.0, logs[where])[which], len(texts))
                missing = unsent[which]
                owners.append(owner[missing])
                rare.append(runs[missing])
            ends = np.searchsorted(np.concatenate(owners), np.arange(len(texts) + 1))
            columns = [pa.array(sizes, pa.int64()), pa.array(found, pa.int64()), pa.array(sums, pa.float64()),
                       pa.array(others, pa.list_(pa.int64())), pa.array(scores),
                       pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(rare))),
                       pa.array([len((t or "").encode()) + 1 for t in texts], pa.int64())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("held_out"), *columns],
                names=["doc_id", "held_out", "n_tokens", "n_known", "log_sum", "rare_words", "score", "rare_runs", "n_bytes"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    found = _stored(rows.mapInArrow(scored, f"doc_id {kind}, held_out boolean, n_tokens long, n_known long, log_sum double, "
                                    "rare_words array<long>, score double, rare_runs array<long>, n_bytes long").withColumn(
        "row", F.monotonically_increasing_id()))
    more_words = found.select("row", F.explode("rare_words").alias("key")).join(words, "key").groupBy("row").agg(
        F.count(F.lit(1)).alias("more_known"), F.sum(F.log10(F.col("n") + 1.0)).alias("more_logs"))
    more_runs = found.select("row", F.explode("rare_runs").alias("key")).join(runs, "key").groupBy("row").agg(
        F.sum("log_p").alias("more_score"))
    score = F.col("score") + F.coalesce("more_score", F.lit(0.0))
    return found.drop("rare_words", "rare_runs").join(more_words, "row", "left").join(more_runs, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("log_sum") + F.coalesce("more_logs", F.lit(0.0))
         - F.col("n_tokens") * F.log10(F.lit(float(total + distinct + 1)))).alias("base_score"),
        score.alias("score"), (-score * float(np.log2(10)) / F.col("n_bytes")).alias("bits_per_byte"))
