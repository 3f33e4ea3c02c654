"""Remove every byte covered by a long string that also occurs elsewhere in the corpus.

The method is prefix doubling as for suffix arrays: strings at all positions get
names, and the names of strings twice as long come from pairs of names at a growing
offset.  Removal needs to know which strings are equal, not their order, so names are
hashes; tasks double them within their texts, and Spark groups equal ones across the
corpus.  Positions whose name is unique drop out; the others go on to longer
strings until these have the full length.

To keep this far below one row per position, neighbouring positions travel together.
All full-length strings whose smallest part of ``_part_length`` bytes lies at the same
place form one range, and equal strings agree on that place.  A range is described by
the text that all its strings share and by the text they cover together:

* no other range shares the first: none of its strings repeats;
* all ranges sharing the first agree in the second: all strings repeat;
* otherwise the range is cut into smaller ones, whose shared text is longer, and
  finally into single strings.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.frames import broadcast_if_small
from salesmart.sources.tables import checkpoint_root

# Positions handled at once, which bounds the memory that a very long text takes.
_PIECE = 1 << 17
_POSITION_BITS = np.uint64((1 << 24) - 1)
_ODD = np.uint64(0x9E3779B97F4A7C15)
_RANGE = "array<struct<first:long,last:long,anchor:long,shared:long,covered:long>>"


def _part_length(length: int) -> int:
    """The largest power of two up to two thirds of ``length``."""
    return 1 << max(0, (2 * length // 3).bit_length() - 1)


def _mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ values >> np.uint64(32)


def _names(data: np.ndarray, length: int) -> np.ndarray:
    """A name for the ``length`` bytes (a power of two) from each position, doubled from shorter names."""
    names, size = _mix(data.astype(np.uint64) + _ODD), 1
    while size < length:
        names = _mix(names[:-size] * _ODD + names[size:])
        size *= 2
    return names


def _span_names(names: np.ndarray, part: int, start: np.ndarray, end: np.ndarray, longest: int) -> np.ndarray:
    """A name for each text from ``start`` to ``end``, combined from names of its parts."""
    found = _mix((end - start).astype(np.uint64))
    for at in range(0, longest, part):
        found = _mix(found * _ODD + names[np.minimum(start + at, end - part)])
    return found


def _anchored_ranges(names: np.ndarray, count: int, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ranges of ``count`` positions whose smallest name among the next ``width`` is at the same place."""
    smallest = names & ~_POSITION_BITS | np.arange(len(names), dtype=np.uint64)
    span = 1
    while 2 * span <= width:
        smallest = np.minimum(smallest[:-span], smallest[span:])
        span *= 2
    if width > span:
        smallest = np.minimum(smallest[:span - width], smallest[width - span:])
    anchors = (smallest[:count] & _POSITION_BITS).astype(np.int64)
    first = np.concatenate([[0], np.flatnonzero(np.diff(anchors)) + 1])
    return first, np.append(first[1:], count) - 1, anchors[first]


def _cut(first: np.ndarray, last: np.ndarray, anchor: np.ndarray, size: int) -> tuple[np.ndarray, ...]:
    """Cut ranges where the distance to their anchor passes a multiple of ``size``."""
    low, high = (anchor - last) // size, (anchor - first) // size
    counts = high - low + 1
    source = np.repeat(np.arange(len(first)), counts)
    cell = low[source] + np.arange(len(source)) - np.repeat(np.cumsum(counts) - counts, counts)
    nearest = anchor[source] - cell * size
    return np.maximum(first[source], nearest - size + 1), np.minimum(last[source], nearest), anchor[source], nearest


def describe_ranges(data: bytes | memoryview, length: int, size: int | None, ranges: np.ndarray | None = None) -> np.ndarray:
    """Ranges of positions in one text as columns first, last, anchor, shared and covered.

    Without ``ranges`` the whole text is divided by its anchors; else the given
    ones, columns first, last and anchor, are cut to ``size`` positions.
    """
    part, found = _part_length(length), [np.empty((0, 5), np.int64)]
    values = np.frombuffer(data, np.uint8)
    for at in range(0, max(0, len(values) - length + 1), _PIECE):
        count = min(_PIECE, len(values) - length + 1 - at)
        if ranges is None:
            names = _names(values[at:at + count + length - 1], part)
            first, last, anchor = _anchored_ranges(names, count, length - part + 1)
            shared = names[anchor]
        else:
            own = ranges[(ranges[:, 0] >= at) & (ranges[:, 0] < at + count)] - at
            if not len(own):
                continue
            names = _names(values[at:at + count + length - 1], part)
            first, last, anchor, nearest = _cut(*own.T, size)
            shared = _span_names(names, part, nearest, nearest - size + 1 + length, length) + (anchor - nearest).astype(np.uint64)
        covered = _span_names(names, part, first, last + length, 2 * length - part) * _ODD + (anchor - first).astype(np.uint64)
        found.append(np.stack([first + at, last + at, anchor + at, shared.view(np.int64), covered.view(np.int64)], axis=1))
    return np.concatenate(found)


def _ranges_column(rows: list[np.ndarray]) -> pa.Array:
    names = ("first", "last", "anchor", "shared", "covered")
    table = np.concatenate([np.empty((0, 5), np.int64), *rows])
    fields = pa.StructArray.from_arrays([pa.array(np.ascontiguousarray(c)) for c in table.T], names=list(names))
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, rows)]), pa.int32()), fields)


def _bytes_of(texts: pa.Array) -> Iterator[memoryview]:
    """The bytes of each text in turn, without a copy of the batch."""
    return (memoryview(text.as_buffer()) for text in texts)


def _text_key(text: Column) -> list[Column]:
    """Tells texts apart; equal texts have equal repeats, so they may share a key."""
    return [F.xxhash64(text).alias("key"), F.octet_length(text).alias("size")]


def _smaller_ranges(length: int, size: int):
    """A function of text and its ranges that cuts them to ``size`` positions."""
    @F.arrow_udf(_RANGE)
    def cut(texts: pa.Array, ranges: pa.Array) -> pa.Array:
        return _ranges_column([describe_ranges(t, length, size, np.array(r.as_py(), np.int64))
                               for t, r in zip(_bytes_of(texts), ranges)])

    return cut


def repeated_ranges(texts: DataFrame, length: int = 400, step: int = 16) -> DataFrame:
    """``(key, size, first, last)``: positions from which ``length`` bytes recur, enough to cover all such strings.

    ``texts`` has the columns ``key``, ``size`` and a non-null ``text``.
    """
    @F.arrow_udf(_RANGE)
    def all_ranges(values: pa.Array) -> pa.Array:
        return _ranges_column([describe_ranges(t, length, None) for t in _bytes_of(values)])

    # The text that a range's strings share must not be shorter than the parts whose names are at hand.
    step = min(step, length - _part_length(length) + 1)
    found, rows = None, texts.select("key", "size", F.explode(all_ranges("text")).alias("r")).select("key", "size", "r.*")
    # Ranges are many and cheap to derive anew from the texts, so they are not stored; what they share is.
    for size in (step, 1, None):
        groups = rows.groupBy("shared").agg(F.count(F.lit(1)).alias("times"), F.min("covered").alias("low"),
                                            F.max("covered").alias("high")).where(
            "times > 1").select("shared", (F.col("low") == F.col("high")).alias("repeated")).checkpoint()
        judged = rows.join(broadcast_if_small(groups), "shared").select("key", "size", "first", "last", "anchor", "repeated").distinct().checkpoint()
        done = judged.where("repeated").select("key", "size", "first", "last")
        found = done if found is None else found.unionByName(done)
        if size is None:
            return found
        open_ranges = judged.where("NOT repeated").groupBy("key", "size").agg(
            F.collect_list(F.array("first", "last", "anchor")).alias("ranges")).checkpoint()
        rows = texts.join(broadcast_if_small(open_ranges), ["key", "size"]).select(
            "key", "size", F.explode(_smaller_ranges(length, size)("text", "ranges")).alias("r")).select(
            "key", "size", "r.*")


def without_repeats(docs: DataFrame, length: int = 400, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``doc_id, n_bytes, n_removed, n_spans, kept``.

    Removed is each byte of a ``length``-byte string that starts at any other place
    too, in the same document or another.  ``kept`` holds the remaining bytes, which
    may begin or end within a character.  Null texts are empty; texts shorter than
    ``length`` and empty tables stay as they are.
    """
    checkpoint_root(docs.sparkSession)
    whole = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(text, F.lit("")).alias("text"))
    keyed = whole.select("doc_id", "text", *_text_key(F.col("text")))
    repeats = repeated_ranges(keyed.where(F.col("size") >= length).select("key", "size", "text"), length)

    @F.arrow_udf("array<array<long>>")
    def merged(ranges: pa.Array) -> pa.Array:
        return pa.array([merge_spans(r, length) for r in ranges.to_pylist()], pa.list_(pa.list_(pa.int64())))

    spans = repeats.groupBy("key", "size").agg(F.collect_list(F.array("first", "last")).alias("ranges")).select(
        "key", "size", merged("ranges").alias("spans")).checkpoint()

    @F.arrow_udf("binary")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array((_without(t, s.as_py() or []) for t, s in zip(_bytes_of(texts), spans)), pa.binary())

    return keyed.join(broadcast_if_small(spans), ["key", "size"], "left").select(
        "doc_id", F.col("size").cast("long").alias("n_bytes"),
        F.aggregate(F.coalesce("spans", F.array().cast("array<array<long>>")), F.lit(0).cast("long"),
                    lambda total, span: total + span[1] - span[0]).alias("n_removed"),
        F.coalesce(F.size("spans"), F.lit(0)).cast("long").alias("n_spans"), cut("text", "spans").alias("kept"))


def merge_spans(ranges: list[list[int]], length: int) -> list[list[int]]:
    """Byte spans covered by strings of ``length`` bytes that start within ``ranges``."""
    spans: list[list[int]] = []
    for first, last in sorted(ranges):
        if spans and first <= spans[-1][1]:
            spans[-1][1] = max(spans[-1][1], last + length)
        else:
            spans.append([first, last + length])
    return spans


def _without(data: memoryview, spans: list[list[int]]) -> bytes:
    edges = [0, *(edge for span in spans for edge in span), len(data)]
    return b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))
