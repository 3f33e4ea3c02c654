"""Find embeddings that point in nearly the same direction, by range joins of a few dimensions each.

Unit vectors with a cosine of at least ``c`` are at most ``sqrt(2 - 2c)`` apart.  After a
rotation that spreads every difference over all coordinates, the vectors are cut into blocks
of few dimensions, and each block gets its share of the squared distance.  Two close vectors
must keep within the budget of at least one block, so a range join in every block finds all
of them.  A block's join deals vectors into slabs as wide as its budget reaches, where close
ones lie in the same slab or in neighbouring ones.  Crowded slabs are cut into parts that meet
pairwise in separate tasks.

Candidates are checked by their exact cosine.  A pair counts in the first block that can find
it, so no list of pairs is needed: tasks return the number of links of each vector and one
link that ties it to its group.  Coordinates are compared as whole numbers, which makes that
choice of block the same in every task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.frames import broadcast_if_small
from salesmart.operators.components import components_of_links
from salesmart.operators.relational import skew_split_join
from salesmart.sources.tables import checkpoint_root

BLOCK_DIMENSIONS = 16
# Vector components that one task holds of each of two meeting parts.
PART_COMPONENTS = 1 << 22
# Coordinates of unit vectors are rounded to whole multiples of one part in _SCALE.
_SCALE = 1 << 14
_TILE = 1024


def near_duplicate_vectors(vectors: DataFrame, least_cosine: float = 0.9, vec_id: str = "vec_id",
                           vector: str = "embedding", part_components: int = PART_COMPONENTS) -> DataFrame:
    """One row per row of ``vectors``: ``vec_id, n_links, component_id, kept``.

    Vectors are linked if their cosine in double precision is ``least_cosine`` or more.
    ``n_links`` counts the other rows linked directly, equal vectors included;
    ``component_id`` is the smallest id reachable through links, and ``kept`` marks the
    rows that have it.  Vectors of different length are never linked.  Vectors that are null,
    empty or zero, or have a null or non-finite component, have no links.  A null id is
    chosen for a group only if it has no other.
    """
    checkpoint_root(vectors.sparkSession)
    rows = vectors.select(F.col(vec_id).alias("vec_id"), F.when(_usable(F.col(vector)), F.col(vector)).alias("vector"))
    distinct = rows.where("vector IS NOT NULL").groupBy("vector").agg(
        F.count(F.lit(1)).alias("copies"), F.min("vec_id").alias("first_id")).withColumn(
        "node", F.monotonically_increasing_id()).withColumn("slabs", _slabs(F.col("vector"), least_cosine)).checkpoint()
    links = _links(distinct, least_cosine, part_components).checkpoint()
    degrees = links.groupBy("node").agg(F.sum("links").alias("links"))
    groups = components_of_links(links.select(F.col("node").alias("a"), F.col("root").alias("b")))
    joined = distinct.join(degrees, "node", "left").join(groups, "node", "left").select(
        "vector", "first_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "node").alias("component"), "copies").checkpoint()
    firsts = joined.groupBy("component").agg(F.min("first_id").alias("component_id"))
    found = skew_split_join(joined, firsts, "component", "inner").select("vector", "n_links", "component_id")
    total = joined.agg(F.sum("copies")).first()[0] or 0
    repeated = joined.where(F.col("copies") >= max(2, total // 1000)).select("vector")
    result = skew_split_join(rows, found, "vector", "left", hot=repeated)
    component = F.when(F.col("vector").isNull(), F.col("vec_id")).otherwise(F.col("component_id"))
    return result.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
                         F.col("vec_id").eqNullSafe(component).alias("kept"))


def _usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return finite & F.exists(vector, lambda x: x != 0)


def _slabs(vector: Column, least_cosine: float) -> Column:
    """The slab of a vector in every block."""

    @F.arrow_udf("array<int>")
    def slabs(vectors: pa.Array) -> pa.Array:
        lengths, found = vectors.value_lengths().to_numpy(zero_copy_only=False), []
        # Neighbouring rows of equal length are handled together.
        cuts = [0, *(np.flatnonzero(np.diff(lengths)) + 1), len(lengths)]
        for a, b in zip(cuts, cuts[1:]):
            if a < b:
                space = _Blocks(int(lengths[a]), least_cosine)
                places = space.places(_units(_matrix(vectors.slice(a, b - a))))
                found += (places[:, ::space.width] // space.reach).astype(np.int32).tolist()
        return pa.array(found, pa.list_(pa.int32()))

    return slabs(vector)


def _links(distinct: DataFrame, least_cosine: float, part_components: int) -> DataFrame:
    """``(node, links, root)``: links found in a task and a node that the vector reaches through them."""
    homes = distinct.select("node", "copies", "vector", F.size("vector").alias("length"),
                            F.posexplode("slabs").alias("block", "slab"))
    # A vector also visits the slab before its own, where it meets that slab's vectors but no other visitors.
    both = F.array(F.struct("slab", F.lit(False).alias("visits")), F.struct((F.col("slab") - 1).alias("slab"), F.lit(True).alias("visits")))
    dealt = homes.select("node", "copies", "vector", "length", "block", F.explode(both).alias("s")).select(
        "node", "copies", "vector", "length", "block", "s.*")
    # Few rows, however many vectors there are: the slabs of one length of vector only depend on the cosine.
    room = F.greatest(F.lit(part_components) / F.col("length"), F.lit(2))
    crowded = homes.groupBy("length", "block", "slab").agg(F.count(F.lit(1)).alias("rows"))
    crowded = crowded.unionByName(crowded.withColumn("slab", F.col("slab") - 1)).groupBy("length", "block", "slab").agg(
        F.sum("rows").alias("rows")).select("length", "block", "slab", F.ceil(F.col("rows") / room).cast("int").alias("parts"))
    crowded = broadcast_if_small(crowded.checkpoint())
    own = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    cells = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda other: F.struct(
        F.least(own, other).alias("one"), F.greatest(own, other).alias("other")))
    met = dealt.join(crowded, ["length", "block", "slab"]).select("*", own.alias("part"), F.explode(cells).alias("cell"))

    def compare(rows: pa.Table) -> pa.Table:
        return _compared(rows, least_cosine)

    return met.select("node", "copies", "vector", "length", "block", "slab", "visits", "part", "cell.*").groupBy(
        "length", "block", "slab", "one", "other").applyInArrow(compare, "node long, links long, root long")


class _Blocks:
    """Blocks of the rotated space for vectors of one length, in whole-number coordinates."""

    def __init__(self, length: int, least_cosine: float):
        self.length = length
        self.size = 1 << max(length - 1, 0).bit_length()
        self.width = min(BLOCK_DIMENSIONS, self.size)
        # Rounding moves each coordinate of a difference by one at most.
        radius = _SCALE * np.sqrt(max(2 - 2 * least_cosine, 0)) + np.sqrt(self.size) + 1
        self.budget = int(radius * radius * self.width / self.size) + 1
        self.reach = int(np.sqrt(self.budget)) + 1

    def places(self, units: np.ndarray) -> np.ndarray:
        """Rotated coordinates: random signs, then sums and differences of ever more distant pairs."""
        signs = np.random.default_rng(11).integers(0, 2, self.size) * 2.0 - 1
        x = np.zeros((len(units), self.size))
        x[:, :self.length] = units * signs[:self.length]
        step = 1
        while step < self.size:
            pairs = x.reshape(len(x), -1, 2, step)
            x = np.stack((pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]), axis=2).reshape(len(x), -1)
            step *= 2
        return np.rint(x * (_SCALE / np.sqrt(self.size)))


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)


def _units(matrix: np.ndarray) -> np.ndarray:
    """Rows scaled to length one; scaling by the largest component first avoids overflow."""
    matrix = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.sqrt((matrix * matrix).sum(axis=1, keepdims=True))


def _compared(rows: pa.Table, least_cosine: float) -> pa.Table:
    """Links among the vectors of one cell, each pair counted in the first block that finds it."""
    rows = rows.combine_chunks()
    one, other, block = (rows.column(name)[0].as_py() for name in ("one", "other", "block"))
    node, copies, part, visits = (rows.column(name).to_numpy() for name in ("node", "copies", "part", "visits"))
    units = _units(_matrix(rows.column("vector").combine_chunks()))
    space = _Blocks(units.shape[1], least_cosine)
    places = space.places(units).astype(np.float32)
    links, root = np.zeros(len(node), np.int64), np.arange(len(node))
    for left, right in _tiles(one, other, part, visits):
        near = _within(places, left, right, block, space)
        if left is right:
            near = np.triu(near, 1)
        left, right, near = _touched(left, right, near)
        if not len(left):
            continue
        near &= units[left] @ units[right].T >= least_cosine
        for earlier in range(block):
            near &= ~_within(places, left, right, earlier, space)
        left, right, near = _touched(left, right, near)
        if len(left):
            links[left] += near @ copies[right]
            links[right] += copies[left] @ near
            _unite(root, *(side[found] for side, found in zip((left, right), np.nonzero(near))))
    linked = np.flatnonzero(links)
    return pa.table({"node": node[linked], "links": links[linked], "root": node[root[linked]]})


def _tiles(one: int, other: int, part: np.ndarray, visits: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of rows to compare: everything that meets here, except visitors with visitors."""

    def cut(found: np.ndarray) -> list[np.ndarray]:
        index = np.flatnonzero(found)
        return [index[at:at + _TILE] for at in range(0, len(index), _TILE)]

    at_home = cut(~visits & (part == one))
    if one == other:
        for n, left in enumerate(at_home):
            yield from ((left, right) for right in at_home[n:])
        yield from ((left, right) for left in at_home for right in cut(visits & (part == one)))
    else:
        yield from ((left, right) for left in at_home for right in cut(part == other))
        yield from ((left, right) for left in cut(visits & (part == one)) for right in cut(~visits & (part == other)))


def _within(places: np.ndarray, left: np.ndarray, right: np.ndarray, block: int, space: _Blocks) -> np.ndarray:
    """Which pairs keep within the block's budget; sums of whole numbers this small are exact."""
    columns = slice(block * space.width, (block + 1) * space.width)
    a, b = places[left, columns].astype(np.float64), places[right, columns].astype(np.float64)
    distance = a @ (-2 * b.T)
    distance += (a * a).sum(axis=1)[:, None]
    distance += (b * b).sum(axis=1)
    return distance <= space.budget


def _touched(left: np.ndarray, right: np.ndarray, near: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The same table of pairs without rows and columns that hold none."""
    down, across = np.flatnonzero(near.any(axis=1)), np.flatnonzero(near.any(axis=0))
    return left[down], right[across], near[np.ix_(down, across)]


def _unite(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the groups of each linked pair; ``root`` leads every row straight to its group's first."""
    while True:
        high, low = np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
        apart = high != low
        if not apart.any():
            return
        a, b = a[apart], b[apart]
        np.minimum.at(root, high[apart], low[apart])
        while not np.array_equal(root, root[root]):
            root[:] = root[root]
