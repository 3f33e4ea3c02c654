"""Find paragraphs that repeat across a corpus, also with small changes.

Each paragraph gets a MinHash signature of its word shingles, cut into bands.
Similar paragraphs almost surely agree in some band, so only paragraphs that
collide there are compared, by their exact Jaccard similarity.  Similar ones are
linked, and of each connected group all but one paragraph can be removed.

Equal paragraphs are compared once however often they occur.  Bands shared by very
many different paragraphs are compared in blocks by separate tasks.

Copied passages need not be whole lines.  Of all runs of words in a text, those with
the lowest hash among their neighbours are therefore compared too, whatever the line
breaks.  The choice depends on the words alone, so two texts that share a passage of
a given length always have such a run in common.  From there the passage is followed
in both directions for as long as other texts go on with the same words.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.frames import broadcast_if_small
from salesmart.llm.text_words import lower_byte_words
from salesmart.operators.components import components_of_links
from salesmart.operators.relational import skew_split_join
from salesmart.sources.tables import checkpoint_root

# Paragraphs of one band that are compared in one piece.
_BLOCK = 1024
_FACTOR, _MIX, _BACKWARD = (np.uint64(n) for n in (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93, 0xA5A5A5A5A5A5A5A5))


def tune_bands(similarity: float, recall: float = 0.99, hashes: int = 64) -> tuple[int, int]:
    """``(bands, rows)``: the longest bands that still catch ``recall`` of pairs at ``similarity``.

    Longer bands mean fewer chance collisions; at most ``hashes`` hashes are used.
    """
    for rows in range(hashes, 0, -1):
        for bands in range(1, hashes // rows + 1):
            if 1 - (1 - similarity**rows) ** bands >= recall:
                return bands, rows
    return hashes, 1


def hashed_lines(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each lower-case word of a text, and for each line the number of words up to its end."""
    lines = [lower_byte_words(line) for line in (text or "").split("\n")]
    ends = np.cumsum([len(line) for line in lines])
    return np.fromiter((xxhash.xxh64_intdigest(word) for line in lines for word in line), np.uint64, ends[-1]), ends


def _mixed(hashes: np.ndarray) -> np.ndarray:
    return (hashes ^ hashes >> np.uint64(32)) * _MIX


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of every run of ``length`` hashed words."""
    count = len(words) - length + 1
    runs = np.zeros(count, np.uint64)
    for n in range(length):
        runs = runs * _FACTOR + words[n:n + count]
    return _mixed(runs)


def shingle_hashes(words: np.ndarray, shingle: int) -> np.ndarray:
    """31-bit hashes of all runs of ``shingle`` hashed words."""
    return run_hashes(words, shingle) >> np.uint64(33) if len(words) >= shingle else np.empty(0, np.uint64)


def _paragraphs(words: np.ndarray, ends: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[int]]:
    """Of each line with ``min_words`` words or more: its number, place of its first word, number of words, and key."""
    sizes = np.diff(ends, prepend=0)
    lines = np.flatnonzero(sizes >= min_words)
    starts, sizes = ends[lines] - sizes[lines], sizes[lines]
    keys = [xxhash.xxh64_intdigest(words[at:at + n].tobytes()) - (1 << 63) for at, n in zip(starts.tolist(), sizes.tolist())]
    return lines, starts, sizes, keys


def _over_window(values: np.ndarray, width: int, combine: np.ufunc) -> np.ndarray:
    """``combine`` (minimum or maximum) of every ``width`` neighbouring values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = combine(values[:-step], values[step:])
        done += step
    return values


def chosen_runs(words: np.ndarray, passage: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and hashes of the runs of ``passage // 2 + 1`` hashed words that stand for a text.

    Of any ``passage`` words in a row at least one run inside is chosen, and by the
    words alone; the chosen runs of a long passage leave no gap between them.
    """
    length = passage // 2 + 1
    if len(words) < length:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    runs = run_hashes(words, length)
    count = len(runs)
    width = min(passage - length + 1, count)
    # Equal runs that are close together, as in "la la la", are told apart by their place: one of them is enough.
    order = (runs >> np.uint64(16) << np.uint64(16)) + np.arange(count, dtype=np.uint64) % np.uint64(width)
    lowest = _over_window(order, width, np.minimum)
    edge = np.zeros(width - 1, np.uint64)
    starts = np.flatnonzero(_over_window(np.concatenate([edge, lowest, edge]), width, np.maximum) == order)
    return starts, runs[starts]


def signature_bands(shingles: np.ndarray, starts: np.ndarray, counts: np.ndarray, factors: np.ndarray,
                    offsets: np.ndarray, bands: int) -> np.ndarray:
    """For each paragraph, given by where its shingles start and how many it has, a hash of every band of its signature."""
    if not len(starts):
        return np.empty((0, bands), np.int64)
    edges = np.column_stack([starts, starts + counts]).ravel()
    padded = np.append(shingles, np.uint64(0))
    # As many hash functions at once as keep the table small, one at a time for very long texts.
    step = max(1, (1 << 15) // len(padded))
    lowest = np.concatenate([
        np.minimum.reduceat(np.outer(factors[n:n + step], padded) + offsets[n:n + step, None], edges, axis=1)[:, ::2]
        for n in range(0, len(factors), step)])
    keys = np.arange(bands, dtype=np.uint64)[:, None]
    for row in lowest.reshape(-1, bands, len(starts)):
        keys = keys * _FACTOR + row
    return _mixed(keys).view(np.int64).T


def repeated_paragraphs(docs: DataFrame, similarity: float = 0.8, shingle: int = 5, min_words: int = 20,
                        passage: int = 50, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every occurrence of a repeated paragraph: ``doc_id, line, first_word, n_words, cluster_id, first_doc_id, removed``.

    A paragraph is a line with at least ``min_words`` words, ``line`` its number
    in the text from 0.  Paragraphs with a Jaccard similarity of ``similarity`` or
    more over runs of ``shingle`` lower-case words are linked, and linked ones
    share a cluster.  All but the first occurrence, by document id and line, are
    marked as ``removed``.  Null and empty texts have no paragraphs.

    Passages of ``passage`` words or more that also stand elsewhere, but not as whole
    lines, are listed in pieces that together cover them and may overlap.
    ``first_word`` is where a paragraph or piece begins, in words from 0, and ``line``
    the line that holds most of it.  A word is a copy if any ``removed`` row covers it;
    the first occurrence of every word stays.  Pieces in removed lines are not listed again.
    """
    if min_words < shingle:
        raise ValueError("paragraphs need at least as many words as a shingle")
    checkpoint_root(docs.sparkSession)
    bands, rows = tune_bands(similarity)
    random = np.random.default_rng(1)
    factors = random.integers(1 << 63, size=bands * rows, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    offsets = random.integers(1 << 63, size=bands * rows, dtype=np.uint64)
    line_type = pa.struct([("line", pa.int32()), ("first_word", pa.int32()), ("n_words", pa.int32()),
                           ("paragraph", pa.int64()), ("bands", pa.list_(pa.int64()))])
    run_type = pa.struct([("line", pa.int32()), ("first_word", pa.int32()), ("run", pa.int64()), ("paragraph", pa.int64())])

    @F.arrow_udf("struct<lines:array<struct<line:int,first_word:int,n_words:int,paragraph:long,bands:array<long>>>,"
                 "runs:array<struct<line:int,first_word:int,run:long,paragraph:long>>>")
    def signed(texts: pa.Array) -> pa.Array:
        lines, runs = [], []
        for value in texts.to_pylist():
            words, ends = hashed_lines(value)
            numbers, starts, sizes, keys = _paragraphs(words, ends, min_words)
            signatures = signature_bands(shingle_hashes(words, shingle), starts, sizes - shingle + 1, factors, offsets, bands)
            lines.append([{"line": line, "first_word": at, "n_words": n, "paragraph": key, "bands": signature}
                          for line, at, n, key, signature in zip(numbers.tolist(), starts.tolist(), sizes.tolist(), keys, signatures)])
            runs.append(_runs_in_lines(words, ends, dict(zip(numbers.tolist(), keys)), passage))
        return pa.StructArray.from_arrays([pa.array(lines, pa.list_(line_type)), pa.array(runs, pa.list_(run_type))],
                                          ["lines", "runs"])

    @F.arrow_udf("array<struct<paragraph:long,shingles:array<int>>>")
    def shingled(texts: pa.Array) -> pa.Array:
        found = []
        for value in texts.to_pylist():
            words, ends = hashed_lines(value)
            _, starts, sizes, keys = _paragraphs(words, ends, min_words)
            shingles = shingle_hashes(words, shingle).astype(np.int32)
            found.append([{"paragraph": key, "shingles": shingles[at:at + n - shingle + 1]}
                          for key, at, n in zip(keys, starts.tolist(), sizes.tolist())])
        return pa.array(found, pa.list_(pa.struct([("paragraph", pa.int64()), ("shingles", pa.list_(pa.int32()))])))

    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    read = docs.select("doc_id", _row().alias("row"), signed("text").alias("found")).checkpoint()
    paragraphs = read.select("doc_id", F.explode("found.lines").alias("p")).select("doc_id", "p.*")
    # Shingles are large and few are compared, so they are derived again where they are needed.
    links = _similar(paragraphs, docs.select(F.explode(shingled("text")).alias("p")).select("p.*"), similarity)
    clusters = components_of_links(links).withColumnRenamed("node", "paragraph")
    places = paragraphs.select("doc_id", "line", "first_word", "n_words", "paragraph")
    # One row per different paragraph: how often it occurs and where first.
    counted = places.groupBy("paragraph").agg(
        F.count(F.lit(1)).alias("times"), F.min(F.struct("doc_id", "line")).alias("first")).join(
        clusters, "paragraph", "left").where("times > 1 OR component IS NOT NULL").withColumn(
        "cluster_id", F.coalesce("component", "paragraph")).drop("component").checkpoint()
    firsts = counted.groupBy("cluster_id").agg(F.min("first").alias("first"))
    found = counted.select("paragraph", "cluster_id").join(firsts, "cluster_id").checkpoint()
    lines = skew_split_join(places, found, "paragraph", "inner").select(
        "doc_id", "line", "first_word", "n_words", "cluster_id", F.col("first.doc_id").alias("first_doc_id"),
        (~F.struct("doc_id", "line").eqNullSafe(F.col("first"))).alias("removed"))
    runs = read.select("doc_id", "row", F.explode("found.runs").alias("r")).select("doc_id", "row", "r.*")
    return lines.unionByName(_repeated_passages(docs, runs, found, passage))


def _row() -> Column:
    """Names a row by its content; rows equal in id and text need no telling apart."""
    return F.xxhash64("doc_id", "text")


def _repeated_passages(docs: DataFrame, runs: DataFrame, found: DataFrame, passage: int) -> DataFrame:
    """Repeated passages around the chosen ``runs``, without those that the repeated lines in ``found`` account for."""
    length = passage // 2 + 1
    repeated = runs.groupBy("run").agg(F.count(F.lit(1)).alias("times")).where("times > 1").select("run").checkpoint()
    copies = skew_split_join(runs, repeated, "run", "inner").checkpoint()
    # A removed line takes its runs with it; what is left of a run is compared with the rest of the corpus.
    left = skew_split_join(copies, found, "paragraph", "left").where(
        F.col("first").isNull() | F.struct("doc_id", "line").eqNullSafe(F.col("first"))).select(
        "doc_id", "row", "line", "first_word", "run", F.col("first").isNotNull().alias("listed")).checkpoint()
    firsts = left.groupBy("run").agg(F.count(F.lit(1)).alias("times"),
                                     F.min(F.struct("doc_id", "first_word")).alias("first")).checkpoint()
    kept = skew_split_join(left, firsts, "run", "inner").where("times > 1 OR NOT listed").withColumn(
        "copy", ~F.struct("doc_id", "first_word").eqNullSafe(F.col("first"))).checkpoint()
    longer = _words_around(docs, kept, length, passage - length)
    shared, copied = ([F.coalesce(f"{kind}_{side}", F.lit(0)) for side in ("before", "after")] for kind in ("shared", "copied"))

    def piece(before: Column, after: Column, removed: Column) -> Column:
        return F.struct((F.col("first_word") - before).alias("first_word"), (length + before + after).alias("n_words"),
                        removed.alias("removed"))

    # Words that only later texts share with a copy are listed with it, but stay.
    more = ~F.col("copy") | (shared[0] > copied[0]) | (shared[1] > copied[1])
    pieces = F.array_compact(F.array(F.when(F.col("copy"), piece(*copied, F.lit(True))),
                                     F.when(more, piece(*shared, F.lit(False)))))
    return kept.join(longer, ["row", "first_word"], "left").select(
        "doc_id", "line", F.col("run").alias("cluster_id"), F.col("first.doc_id").alias("first_doc_id"),
        F.explode(pieces).alias("piece")).select("doc_id", "line", "cluster_id", "first_doc_id", "piece.*")


def _words_around(docs: DataFrame, kept: DataFrame, length: int, most: int) -> DataFrame:
    """How many words next to each run in ``kept`` are repeated with it: ``row, first_word`` and four numbers.

    ``shared_before`` and ``shared_after`` count words that any other occurrence of the
    run also has there, ``copied_before`` and ``copied_after`` those that an earlier
    one has.  All are ``most`` at the most: beyond that, another run would be chosen.
    """
    found_type = pa.struct([("first_word", pa.int32()), ("after", pa.bool_()), ("ways", pa.list_(pa.int64()))])

    @F.arrow_udf("array<struct<first_word:int,after:boolean,ways:array<long>>>")
    def followed(texts: pa.Array, runs: pa.Array) -> pa.Array:
        return pa.array([_ways_on(hashed_lines(t)[0], r, length, most) for t, r in zip(texts.to_pylist(), runs.to_pylist())],
                        pa.list_(found_type))

    # Where another listed run follows in the same text, it covers the words between.  A run that
    # ends a passage in one text is followed in all texts that have it.
    places, nearby = kept.select("row", "first_word", "run").distinct().checkpoint(), Window.partitionBy("row").orderBy("first_word")
    passed = places.select(
        "run", F.coalesce(F.lag("first_word").over(nearby) + length < F.col("first_word"), F.lit(True)).alias("before"),
        F.coalesce(F.col("first_word") + length < F.lead("first_word").over(nearby), F.lit(True)).alias("after")).groupBy(
        "run").agg(F.max("before").alias("before"), F.max("after").alias("after")).where("before OR after").checkpoint()
    spots = skew_split_join(places, passed, "run", "inner").groupBy("row").agg(
        F.collect_list(F.struct("first_word", "run", "before", "after")).alias("spots")).checkpoint()
    ways = docs.withColumn("row", _row()).join(broadcast_if_small(spots), "row").select(
        "doc_id", "row", F.explode(followed("text", "spots")).alias("w")).select("doc_id", "row", "w.*").checkpoint()
    steps = ways.select("row", "first_word", "after", F.struct("doc_id", "first_word").alias("place"),
                        F.posexplode("ways").alias("step", "way"))
    met = steps.groupBy("way").agg(F.count(F.lit(1)).alias("times"), F.min("place").alias("first_place")).where(
        "times > 1").drop("times").checkpoint()
    words, earlier = F.col("step") + 1, F.col("first_place") < F.col("place")
    return skew_split_join(steps, met, "way", "inner").groupBy("row", "first_word").agg(
        F.max(F.when(~F.col("after"), words)).alias("shared_before"), F.max(F.when(F.col("after"), words)).alias("shared_after"),
        F.max(F.when(~F.col("after") & earlier, words)).alias("copied_before"),
        F.max(F.when(F.col("after") & earlier, words)).alias("copied_after"))


def _ways_on(words: np.ndarray, spots: list[dict], length: int, most: int) -> list[dict]:
    """Hashes of each run with its next 1, 2, ... ``most`` words, on the sides that ``spots`` ask for."""
    found = []
    for spot in spots:
        start, end = spot["first_word"], spot["first_word"] + length
        for after, around in ((False, words[max(0, start - most):start][::-1]), (True, words[end:end + most])):
            if spot["after" if after else "before"]:
                found.append((start, after, spot["run"], around))
    if not found:
        return []
    ways = np.array([run for _, _, run, _ in found], np.int64).view(np.uint64)
    ways ^= np.where([after for _, after, _, _ in found], np.uint64(0), _BACKWARD)
    table = np.zeros((len(found), most), np.uint64)
    for n, (_, _, _, around) in enumerate(found):
        table[n, :len(around)] = around
    for step in range(most):
        ways = ways * _FACTOR + table[:, step]
        table[:, step] = _mixed(ways)
    return [{"first_word": start, "after": after, "ways": row[:len(around)]}
            for (start, after, _, around), row in zip(found, table.view(np.int64))]


def _runs_in_lines(words: np.ndarray, ends: np.ndarray, keys: dict[int, int], passage: int) -> list[dict]:
    """The chosen runs of a text, each with the line of its middle word and that line's key if it is a paragraph."""
    starts, runs = chosen_runs(words, passage)
    within = np.searchsorted(ends, starts + passage // 4, "right").tolist()
    return [{"line": n, "first_word": at, "run": run, "paragraph": keys.get(n)}
            for n, at, run in zip(within, starts.tolist(), runs.view(np.int64).tolist())]


def _similar(paragraphs: DataFrame, shingles: DataFrame, similarity: float) -> DataFrame:
    """Links ``(a, b)`` that connect all similar paragraphs which share a band, possibly through others."""
    different = paragraphs.select("paragraph", "bands").dropDuplicates(["paragraph"])
    banded = different.select("paragraph", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.count(F.lit(1)).alias("members")).where("members > 1").select(
        "band", F.ceil(F.col("members") / _BLOCK).cast("int").alias("parts"))
    own, parts = F.pmod(F.xxhash64("paragraph"), F.col("parts")).cast("int"), F.col("parts")
    cells = F.transform(F.sequence(F.lit(0), parts - 1),
                        lambda other: F.least(own, other) * parts + F.greatest(own, other))
    # Similar paragraphs collide in most bands: groups with the same members are compared once.
    groups = banded.join(shared, "band").select("paragraph", "band", F.explode(cells).alias("cell")).groupBy(
        "band", "cell").agg(F.array_sort(F.collect_list("paragraph")).alias("members")).select("members").distinct().where(
        F.size("members") > 1).select(F.xxhash64("members").alias("group"), F.explode("members").alias("paragraph")).checkpoint()
    needed = groups.select("paragraph").distinct().checkpoint()
    shingles = shingles.join(broadcast_if_small(needed), "paragraph", "left_semi").dropDuplicates(["paragraph"])

    @F.arrow_udf("array<struct<a:long,b:long>>")
    def compared(lists: pa.Array) -> pa.Array:
        return pa.array([_links(x, similarity) for x in lists.to_pylist()],
                        pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())])))

    met = groups.join(shingles, "paragraph").groupBy("group").agg(
        F.collect_list(F.struct("paragraph", "shingles")).alias("members"))
    return met.select(F.explode(compared("members")).alias("link")).select("link.*").distinct()


def _links(members: list[dict], similarity: float) -> list[dict]:
    """Links from each paragraph to one that it was reached from through similar ones."""
    left = [(m["paragraph"], set(m["shingles"])) for m in members]
    links = []
    while left:
        ahead = [left.pop()]
        while ahead and left:
            key, own = ahead.pop()
            rest = []
            for other in left:
                shared = len(own & other[1])
                if shared >= similarity * (len(own) + len(other[1]) - shared):
                    links.append({"a": key, "b": other[0]})
                    ahead.append(other)
                else:
                    rest.append(other)
            left = rest
    return links
