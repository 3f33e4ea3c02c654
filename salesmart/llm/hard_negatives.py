"""Mine hard negatives: rows of another label that score nearly as high as an anchor's positives.

Anchors meet all rows in blocks of bounded size, and each block is searched by Fagin's
threshold algorithm.  The block keeps a sorted list of its rows for every dimension.  An
anchor reads a list from the high end where its own component is positive and from the low
end where it is negative.  Rows met for the first time are scored in full, as whole-number
inner products.  The components at which the lists have arrived give a threshold that no unseen
row can exceed, and the search ends once it is strictly below the last score still wanted:
an unseen row with an equal score might have a smaller id.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.sources.tables import checkpoint_root

# Rows searched together, and anchors that meet them in one task.
BLOCK_ROWS = 8192
CHUNK_ANCHORS = 16384
# Anchors scored at once, and the depth of the first look into the lists; each further look goes four times as deep.
_TOGETHER = 256
_FIRST_DEPTH = 64
_NONE = np.iinfo(np.int64).min
_LARGEST_SCORE = 1 << 48


def hard_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 3, least_percent: int = 50,
                   most_percent: int = 95, scale: int = 256, vec_id: str = "vec_id", label: str = "label",
                   vector: str = "embedding", block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score`` for the rows that ``anchors`` selects.

    A component ``x`` counts as ``floor(scale * x)``, and a row's score is its inner product
    with the anchor; equal scores are ordered by id.  An anchor's positives are its first
    ``positives`` other rows of the same label.  Each gets the first ``negatives`` rows of other
    labels that score between ``least_percent`` and ``most_percent`` percent of the positive.

    Rows with a null id, label or vector, or a null or non-finite component, take no part, and
    vectors of different length don't meet.  Where rows repeat an id, one of them is the
    anchor, and the others count as rows like any other for other anchors.  Scores of 2**48 or
    more raise an error, since they could no longer be compared exactly.
    """
    checkpoint_root(vectors.sparkSession)
    usable = F.forall(F.col(vector), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    taken = vectors.where(F.col(vec_id).isNotNull() & F.col(label).isNotNull() & (F.size(vector) > 0) & usable)
    rows = taken.select(F.col(vec_id).alias("id"), F.col(label).alias("label"), F.col(vector).alias("vector"))
    chosen = taken.where(anchors).groupBy(F.col(vec_id).alias("id")).agg(
        F.min(F.struct(F.col(label).alias("label"), F.col(vector).alias("vector"))).alias("row")).select("id", "row.*")
    everything = F.array(F.struct(F.lit(-_LARGEST_SCORE).alias("low"), F.lit(_LARGEST_SCORE).alias("high")))
    near = _first_in_windows(chosen.withColumn("windows", everything), rows, True, positives, scale, block_rows)
    near = near.select("anchor_id", F.col("rank").alias("place"), F.col("id").alias("positive_id"),
                       F.col("score").alias("positive_score")).checkpoint()
    # Whole-number bounds: the smallest and largest scores that lie within the percentages.
    bounds = F.struct("place", F.expr(f"CAST(ceil(positive_score * {least_percent} / 100BD) AS BIGINT)").alias("low"),
                      F.expr(f"CAST(floor(positive_score * {most_percent} / 100BD) AS BIGINT)").alias("high"))
    wanted = near.groupBy(F.col("anchor_id").alias("id")).agg(F.sort_array(F.collect_list(bounds)).alias("windows"))
    found = _first_in_windows(chosen.join(wanted, "id"), rows, False, negatives, scale, block_rows).select(
        "anchor_id", (F.col("window") + 1).alias("place"), "rank", F.col("id").alias("negative_id"),
        F.col("score").alias("negative_score"))
    return found.join(near, ["anchor_id", "place"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def _first_in_windows(anchors: DataFrame, rows: DataFrame, same_label: bool, count: int, scale: int,
                      block_rows: int) -> DataFrame:
    """The first ``count`` rows within each of an anchor's score windows: ``anchor_id, window, rank, id, score``."""
    blocks = max(1, -(-rows.count() // block_rows))
    chunks = max(1, -(-anchors.count() // CHUNK_ANCHORS))

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))

    asked = anchors.select("*", F.size("vector").alias("length"), F.pmod(F.xxhash64("id"), F.lit(chunks)).alias("chunk"),
                           every(blocks).alias("block"))
    searched = rows.select("*", F.size("vector").alias("length"), F.pmod(F.xxhash64("id", "vector"), F.lit(blocks)).alias("block"),
                           every(chunks).alias("chunk"))

    def search(wanted: pa.Table, block: pa.Table) -> pa.Table:
        return _search(wanted, block, same_label, count, scale)

    cell = ["length", "chunk", "block"]
    best = asked.groupBy(*cell).cogroup(searched.groupBy(*cell)).applyInArrow(
        search, "anchor_id long, window int, id long, score long")
    order = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), F.asc("id"))
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def _scaled(rows: pa.Table, scale: int) -> np.ndarray:
    values = rows.column("vector").combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return np.floor(values.astype(np.float64) * scale).reshape(rows.num_rows, -1)


def _search(wanted: pa.Table, block: pa.Table, same_label: bool, count: int, scale: int) -> pa.Table:
    """The threshold algorithm over one block, for many anchors side by side."""
    empty = pa.table({"anchor_id": pa.array([], pa.int64()), "window": pa.array([], pa.int32()),
                      "id": pa.array([], pa.int64()), "score": pa.array([], pa.int64())})
    if not wanted.num_rows or not block.num_rows:
        return empty
    lists = _SortedLists(block.sort_by("id"), scale)
    anchors = _scaled(wanted, scale)
    if np.abs(anchors).sum(axis=1).max() * np.abs(lists.rows).max() >= _LARGEST_SCORE:
        raise OverflowError("inner products of 2**48 or more can't be compared exactly")
    ids, labels = wanted.column("id").to_numpy(), wanted.column("label").to_numpy()
    windows = wanted.column("windows").to_pylist()
    found = [empty]
    for at in range(0, len(anchors), _TOGETHER):
        part = slice(at, at + _TOGETHER)
        widest = max(len(w) for w in windows[part])
        # A missing window is one that no score can be in.
        bounds = np.array([[(x["low"], x["high"]) for x in w] + [(1, 0)] * (widest - len(w)) for w in windows[part]])
        keys = lists.best(anchors[part], ids[part], labels[part], bounds, same_label, count)
        anchor, window, place = np.nonzero(keys != _NONE)
        row, score = lists.decoded(keys[anchor, window, place])
        found.append(pa.table({"anchor_id": ids[part][anchor], "window": window.astype(np.int32), "id": row, "score": score}))
    return pa.concat_tables(found)


class _SortedLists:
    """Rows of a block, sorted by every dimension, and kept in the order in which the lists reach them."""

    def __init__(self, block: pa.Table, scale: int):
        rows = _scaled(block, scale)
        order = np.argsort(rows, axis=0, kind="stable")
        self.values = np.take_along_axis(rows, order, axis=0)
        place = np.empty_like(order)
        np.put_along_axis(place, order, np.arange(len(rows))[:, None], axis=0)
        depth = np.minimum(place, len(rows) - 1 - place).min(axis=1)
        met = np.argsort(depth, kind="stable")
        self.rows, self.depth, self.number = rows[met], depth[met], met
        self.ids = block.column("id").to_numpy()
        self.labels = block.column("label").to_numpy()[met]

    def decoded(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of keys, which order rows by score and then by smaller id."""
        return self.ids[len(self.ids) - 1 - keys % len(self.ids)], keys // len(self.ids)

    def best(self, anchors: np.ndarray, ids: np.ndarray, labels: np.ndarray, bounds: np.ndarray, same_label: bool,
             count: int) -> np.ndarray:
        """Keys of the first ``count`` rows in each window of each anchor."""
        n = len(self.rows)
        best = np.full((*bounds.shape[:2], count), _NONE)
        active, seen, depth = np.flatnonzero((bounds[:, :, 0] <= bounds[:, :, 1]).any(axis=1)), 0, _FIRST_DEPTH
        while len(active) and seen < n:
            until = np.searchsorted(self.depth, depth)
            new = slice(seen, until)
            scores = (anchors[active] @ self.rows[new].T).astype(np.int64)
            keys = scores * n + (n - 1 - self.number[new])
            allowed = (self.labels[new] == labels[active][:, None]) == same_label
            allowed &= self.ids[self.number[new]] != ids[active][:, None]
            for window in range(bounds.shape[1]):
                low, high = bounds[active, window, 0], bounds[active, window, 1]
                inside = allowed & (scores >= low[:, None]) & (scores <= high[:, None])
                merged = np.concatenate((best[active, window], np.where(inside, keys, _NONE)), axis=1)
                best[active, window] = np.partition(merged, merged.shape[1] - count, axis=1)[:, -count:]
            seen = until
            if seen < n:
                threshold = self._threshold(anchors[active], depth)[:, None]
                last = best[active].min(axis=2)
                low, high = bounds[active, :, 0], bounds[active, :, 1]
                done = (low > high) | (threshold < low) | ((last != _NONE) & (threshold < last // n))
                active = active[~done.all(axis=1)]
            depth *= 4
        return best

    def _threshold(self, anchors: np.ndarray, depth: int) -> np.ndarray:
        """The highest score that a row not met down to ``depth`` could have."""
        high, low = self.values[-1 - depth], self.values[depth]
        return (np.maximum(anchors, 0) @ high + np.minimum(anchors, 0) @ low).astype(np.int64)
