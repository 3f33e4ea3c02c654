"""Find phrases whose words stand together far more often than their parts alone would suggest.

Texts are parsed into overlapping chunks whose borders depend on the words alone:
a chunk starts at the first word of a piece and at every word whose hash meets a
condition, and runs on for as many words as the longest phrase needs after the next
start.  Repeated passages thus give the same chunks wherever they stand.  Spark counts
each distinct chunk once (the dictionary and its frequencies), and phrases are then
counted inside distinct chunks only, weighted by the chunk's frequency.  A phrase
belongs to the chunk in which it starts, so those in an overlap count once.

A first look at the dictionary counts pairs of neighbouring words in a fixed number of
buckets.  A bucket's total is never below that of a pair in it, so phrases with a pair in
a rare bucket are rare and needn't be counted by name.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.sources.tables import checkpoint_root

# A word starts a chunk if its hash is divisible by this; chunks are cut after MAX_WORDS words in any case.
PERIOD = 16
MAX_WORDS = 64
# Buckets for pairs of words; their bitmap takes an eighth of this in bytes.
PAIR_BUCKETS = 1 << 27
# Parts in which a language's phrases are ranked before the best of all parts are.
_RANKING_PARTS = 64
# Bytes of text looked at together in a task.
_PIECE = 1 << 22

_WORD, _BLANK, _BREAK = 0, 1, 2
_KIND = np.zeros(256, np.uint8)
_KIND[[*b" \t"]] = _BLANK
_KIND[[*b".,;:!?\n\x0b\x0c\r"]] = _BREAK
_PAUSE = re.compile(rb"[.,;:!?\n\x0b\x0c\r]")
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_MIX = np.uint64(0x9E3779B97F4A7C15)
# An odd factor for each place in a word, so that the order of its letters counts.
_PLACES = np.random.default_rng(7).integers(0, 1 << 63, 1 << 12, np.uint64) * np.uint64(2) + np.uint64(1)


def collocations(docs: DataFrame, longest: int = 3, min_count: int = 10, absorbed_percent: int = 50,
                 top: int = 2000, text: str = "text", lang: str = "lang") -> DataFrame:
    """Each language's ``top`` phrases: ``lang, rank, phrase, a, l, r, n, score``.

    Texts are lower-cased (A-Z), cut at ``.,;:!?`` and line ends, and the pieces split into
    words at spaces and tabs.  Phrases have 2 to ``longest`` words and occur at least
    ``min_count`` times (``a``), overlaps included.  Of a phrase's cuts into two parts,
    occurring ``l`` and ``r`` times, the one with the lowest ``1000000 * a * a / (l * r)``,
    rounded down, gives the score; the earliest of equal ones counts.  A phrase goes if a
    longer one that contains it occurs at least ``absorbed_percent`` percent as often.
    Equal scores are ordered by ``a`` descending, then by the phrase's bytes; ``n`` counts the
    language's words.

    Null and empty texts hold no words, a null language is ``und``, and repeated rows count
    each time.  Without any phrase the result is empty.
    """
    chunks = _stored_dictionary(docs.select(F.coalesce(F.col(lang), F.lit("und")).alias("lang"), F.col(text).alias("text")),
                                longest)
    counted = _phrase_counts(chunks, longest, _frequent_pairs(chunks, min_count)).where(
        (F.col("a") >= min_count) | (F.col("phrase") == "")).checkpoint()
    phrases = counted.where("phrase <> ''").withColumn("words", F.split("phrase", " "))
    totals = counted.where("phrase = ''").select("lang", F.col("a").alias("n"))
    scored = _scored(phrases.where("size(words) > 1"), phrases.select("lang", "phrase", "a"))
    kept = _without_absorbed(scored, longest, absorbed_percent)
    # A language's phrases are first ranked in many parts, so that no task sorts all of them.
    for parts in (["lang", F.pmod(F.xxhash64("phrase"), F.lit(_RANKING_PARTS))], ["lang"]):
        order = Window.partitionBy(*parts).orderBy(F.desc("score"), F.desc("a"), F.asc("phrase"))
        kept = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return kept.join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def _stored_dictionary(docs: DataFrame, longest: int) -> DataFrame:
    """Distinct chunks with their frequency, read back from storage: ``lang, chunk, shared, copies``.

    ``shared`` is the number of words at the chunk's end that belong to the next one.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in _pieces(batch.column("text")):
                yield from _parsed(texts, batch.column("lang").take(pa.array(rows)), longest).to_batches()

    spark = docs.sparkSession
    path = f"{checkpoint_root(spark)}/chunks-{uuid.uuid4().hex}"
    parsed = docs.where("text <> ''").mapInArrow(parse, "lang string, chunk string, shared int, copies long")
    parsed.groupBy("lang", "chunk", "shared").agg(F.sum("copies").alias("copies")).write.parquet(path)
    return spark.read.parquet(path)


def _pieces(texts: pa.Array) -> Iterator[tuple[list[int], list[bytes]]]:
    """The texts in groups of about ``_PIECE`` bytes, with their row numbers; longer texts are cut at a break."""
    rows, group, size = [], [], 0
    for row, text in enumerate(texts.cast(pa.binary())):
        text, at = text.as_py(), 0
        while at < len(text):
            pause = _PAUSE.search(text, at + _PIECE)
            end = pause.end() if pause else len(text)
            rows.append(row)
            group.append(text[at:end])
            size += len(group[-1])
            at = end
            if size >= _PIECE:
                yield rows, group
                rows, group, size = [], [], 0
    if group:
        yield rows, group


class _Words:
    """Words of several texts: their places in ``data``, the text and the piece each belongs to, and a hash."""

    def __init__(self, texts: list[bytes]):
        data = _LOWER[np.frombuffer(b"\n".join(texts), np.uint8)]
        begins = np.cumsum([0, *(len(t) + 1 for t in texts[:-1])])
        kind = _KIND[data]
        blank = kind == _BLANK
        repeated = blank[1:] & blank[:-1]
        data[blank] = 32
        if repeated.any():
            keep = np.concatenate(([True], ~repeated))
            before = np.concatenate(([0], np.cumsum(keep)))
            data, kind, begins = data[keep], kind[keep], before[begins]
        inside = np.concatenate(([0], (kind == _WORD).view(np.int8), [0]))
        edges = np.diff(inside)
        self.data = data
        self.starts, self.ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
        self.text = np.searchsorted(begins, self.starts, "right") - 1
        self.piece = np.cumsum(kind == _BREAK)[self.starts]
        self.hash = self._hashes()

    def _hashes(self) -> np.ndarray:
        if not len(self.starts):
            return np.zeros(0, np.uint64)
        sizes = self.ends - self.starts
        firsts = np.cumsum(sizes) - sizes
        place = np.arange(sizes.sum()) - np.repeat(firsts, sizes)
        letters = self.data[place + np.repeat(self.starts, sizes)].astype(np.uint64) + np.uint64(1)
        return _mixed(np.add.reduceat(letters * _PLACES[place % len(_PLACES)], firsts))

    def phrases(self, first: np.ndarray, last: np.ndarray) -> pa.Array:
        """Texts from each word ``first`` to the end of word ``last``."""
        begin, sizes = self.starts[first], self.ends[last] - self.starts[first]
        offsets = np.concatenate(([0], np.cumsum(sizes)))
        places = np.arange(offsets[-1]) + np.repeat(begin - offsets[:-1], sizes)
        return pa.Array.from_buffers(pa.string(), len(first), [
            None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(self.data[places])])


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * _MIX
    return values ^ (values >> np.uint64(29))


def _parsed(texts: list[bytes], langs: pa.Array, longest: int) -> pa.Table:
    """Chunks of the texts with their number of copies among them."""
    words = _Words(texts)
    n = len(words.starts)
    number = np.arange(n)
    new_piece = np.concatenate(([True], words.piece[1:] != words.piece[:-1]))[:n]
    starts = new_piece | (words.hash % np.uint64(PERIOD) == 0)
    since = number - np.maximum.accumulate(np.where(starts, number, 0))
    first = np.flatnonzero(starts | (since % MAX_WORDS == 0))
    following = np.concatenate((first[1:], [n]))[:len(first)]
    piece_ends = np.concatenate((np.flatnonzero(new_piece)[1:], [n]))
    end = np.minimum(following + longest - 1, piece_ends[np.searchsorted(piece_ends, first, "right")]) if n else following
    chunks = pa.table({"lang": langs.take(pa.array(words.text[first])), "chunk": words.phrases(first, end - 1),
                       "shared": pa.array(end - following, pa.int32()), "copies": pa.array(np.ones(len(first), np.int64))})
    return _summed(chunks, "copies")


def _summed(rows: pa.Table, count: str) -> pa.Table:
    keys = [name for name in rows.column_names if name != count]
    found = rows.group_by(keys, use_threads=False).aggregate([(count, "sum")])
    return found.select([*keys, f"{count}_sum"]).rename_columns([*keys, count])


def _dictionary_words(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, _Words, np.ndarray, np.ndarray]]:
    """Slices of the dictionary with their words, which words start phrases there, and each word's weight."""
    slices = max(1, -(-batch.column("chunk").nbytes // _PIECE))
    rows = -(-batch.num_rows // slices)
    for at in range(0, batch.num_rows, max(rows, 1)):
        part = batch.slice(at, rows)
        words = _Words(part.column("chunk").cast(pa.binary()).to_pylist())
        ends = np.searchsorted(words.text, np.arange(part.num_rows), "right")
        own = np.arange(len(words.text)) < (ends - part.column("shared").to_numpy())[words.text]
        yield part, words, own, part.column("copies").to_numpy()[words.text]


def _pair_buckets(words: _Words) -> np.ndarray:
    """Bucket of each word and the one after it; the last word's has no meaning."""
    following = np.concatenate((words.hash[1:], [np.uint64(0)]))[:len(words.hash)]
    return (_mixed(words.hash * np.uint64(3) + following) % np.uint64(PAIR_BUCKETS)).astype(np.int64)


def _frequent_pairs(chunks: DataFrame, min_count: int) -> np.ndarray:
    """Bitmap of the buckets whose pairs of words occur at least ``min_count`` times together."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, words, own, weight in _dictionary_words(batch):
                same = np.concatenate((words.text[1:] == words.text[:-1], [False]))[:len(words.text)]
                pairs = pa.table({"bucket": _pair_buckets(words)[own & same], "found": weight[own & same]})
                yield from _summed(pairs, "found").to_batches()

    frequent = chunks.mapInArrow(count, "bucket long, found long").groupBy("bucket").agg(
        F.sum("found").alias("found")).where(F.col("found") >= min_count).select((F.col("bucket") + 1).alias("place"))
    maps = frequent.groupBy(F.bitmap_bucket_number("place").alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits"))
    bitmap = np.zeros(PAIR_BUCKETS // 8, np.uint8)
    for row in maps.toLocalIterator():
        at = (row["part"] - 1) * len(row["bits"])
        bitmap[at:at + len(row["bits"])] = np.frombuffer(bytes(row["bits"]), np.uint8)
    return bitmap


def _phrase_counts(chunks: DataFrame, longest: int, frequent: np.ndarray) -> DataFrame:
    """Occurrences ``a`` of every word and of phrases without rare pairs; the empty phrase counts all words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, words, own, weight in _dictionary_words(batch):
                buckets = _pair_buckets(words)
                common = frequent[buckets >> 3] >> (buckets & 7).astype(np.uint8) & 1 == 1
                lang, first = part.column("lang"), np.flatnonzero(own)
                empty = pa.array([""]).take(pa.array(np.zeros(len(first), np.int64)))
                found = [pa.table({"lang": lang.take(pa.array(words.text[first])), "phrase": empty, "a": weight[first]})]
                for size in range(1, longest + 1):
                    if size > 1:
                        first = first[first + size <= len(words.text)]
                        first = first[(words.text[first + size - 1] == words.text[first]) & common[first + size - 2]]
                    found.append(pa.table({"lang": lang.take(pa.array(words.text[first])),
                                           "phrase": words.phrases(first, first + size - 1), "a": weight[first]}))
                yield from _summed(pa.concat_tables(found), "a").to_batches()

    return chunks.mapInArrow(count, "lang string, phrase string, a long").groupBy("lang", "phrase").agg(F.sum("a").alias("a"))


def _scored(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    """Phrases with the counts of the parts of their lowest-scoring cut, and that score."""
    cuts = F.transform(F.sequence(F.lit(1), F.size("words") - 1), lambda k: F.struct(
        k.alias("k"), F.concat_ws(" ", F.slice("words", 1, k)).alias("left"),
        F.concat_ws(" ", F.slice("words", k + 1, F.size("words"))).alias("right")))
    cut = phrases.select("lang", "phrase", "words", "a", F.explode(cuts).alias("cut")).select(
        "lang", "phrase", "words", "a", "cut.*")
    sides = cut.join(counts.select("lang", F.col("phrase").alias("left"), F.col("a").alias("l")), ["lang", "left"]).join(
        counts.select("lang", F.col("phrase").alias("right"), F.col("a").alias("r")), ["lang", "right"])
    a, l, r = (F.col(c).cast("decimal(15,0)") for c in "alr")
    score = F.call_function("div", (a * a).cast("decimal(30,0)") * F.lit(1_000_000).cast("decimal(7,0)"), l * r)
    lowest = sides.withColumn("score", score).groupBy("lang", "phrase").agg(
        F.min(F.struct("score", "k", "l", "r", "a", "words")).alias("best"))
    return lowest.select("lang", "phrase", "best.words", "best.a", "best.l", "best.r", "best.score")


def _without_absorbed(scored: DataFrame, longest: int, percent: int) -> DataFrame:
    """Phrases that no much-used longer phrase contains."""
    inner = F.flatten(F.transform(F.sequence(F.lit(2), F.size("words") - 1), lambda size: F.transform(
        F.sequence(F.lit(1), F.size("words") - size + 1), lambda at: F.concat_ws(" ", F.slice("words", at, size)))))
    covers = scored.where("size(words) > 2").select("lang", F.explode(inner).alias("phrase"), F.col("a").alias("longer"))
    covers = covers.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    return scored.join(covers, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < percent * F.col("a")))
