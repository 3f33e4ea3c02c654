"""Relational building blocks shared by the star, mart and report plans.

All of them are compositions of Spark built-ins, so Catalyst plans and codegens
them like any other DataFrame code.  Two rules hold throughout:

* Group work uses aggregates that combine map-side (``max``, ``sum``, ``count``),
  never a window sorted within a key, so a key that holds a third of all rows
  still costs one small partial row per task.
* A join side is broadcast only when its size has a known bound; otherwise
  Spark's own size check and adaptive execution choose the strategy.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.sources.tables import checkpoint_root


def pick_survivor(
    df: DataFrame,
    key: str,
    attributes: Sequence[tuple[str, Column]],
    prefer: Sequence[Column] = (),
) -> DataFrame:
    """One row per ``key``: the attributes all taken from a single source row.

    The surviving row is the greatest by ``prefer`` and then by the attributes
    themselves, so the choice is repeatable and independent of input order and
    partitioning.  It is a ``max`` over a struct, which Spark combines map-side.
    """
    names = [name for name, _ in attributes]
    ranked = df.select(
        F.col(key),
        F.struct(*[c.alias(f"_p{i}") for i, c in enumerate(prefer)],
                 *[c.alias(name) for name, c in attributes]).alias("_row"),
    )
    return ranked.groupBy(key).agg(F.max("_row").alias("_row")).select(
        key, *[F.col(f"_row.{name}").alias(name) for name in names]
    )


def unique_row_ids(df: DataFrame, start: int | Column = 0, name: str = "row_id") -> DataFrame:
    """Add a unique id above ``start`` to every row, without moving rows or an extra pass.

    Each task numbers its own rows in a range of its own (Spark's
    ``monotonically_increasing_id``), so ids are unique however the input was
    partitioned, and a retried task reuses its range.  Ids are not dense: each
    partition's range starts at its index times 2**33.
    """
    base = start if isinstance(start, Column) else F.lit(start)
    return df.withColumn(name, (base + F.monotonically_increasing_id() + 1).cast("long"))


def dense_row_ids(df: DataFrame, start: int = 0, name: str = "row_id") -> DataFrame:
    """Number the rows ``start + 1``, ``start + 2``, ... without gaps and without sorting or moving them.

    The rows are checkpointed, which fixes their partitions and order.  A count
    per partition then tells each where its numbers begin; there is one such row
    per partition, so the window and the broadcast stay small.  Suits batches that
    are appended again and again, which would use up the ranges of ``unique_row_ids``.
    """
    checkpoint_root(df.sparkSession)
    rows = df.checkpoint().select(
        "*", F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)).alias("_place"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    begins = rows.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows")).select(
        "_part", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_begin"))
    number = F.lit(start) + F.col("_begin") + F.col("_place") + 1
    return rows.join(F.broadcast(begins), "_part").select(*df.columns, number.cast("long").alias(name))


def top_n(df: DataFrame, order: Sequence[Column], n: int) -> DataFrame:
    """The first ``n`` rows by ``order``: a per-task top-n merged once (TakeOrderedAndProject)."""
    return df.orderBy(*order).limit(n)


def bounded_broadcast(df: DataFrame) -> DataFrame:
    """Broadcast a table whose row count has a fixed bound, such as a calendar."""
    return F.broadcast(df)


def hot_keys(big: DataFrame, key: str, min_share: float = 0.001) -> DataFrame:
    """Keys holding at least ``min_share`` of the rows: at most ``1 / min_share`` of them.

    One aggregation of the key column, combined map-side; the total is a scalar subquery.
    """
    counts = big.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    total = counts.select(F.sum("_rows")).scalar()
    return counts.where(F.col("_rows") >= F.lit(min_share) * total).select(key)


def skew_split_join(
    big: DataFrame,
    small: DataFrame,
    key: str,
    how: str = "left",
    hot: DataFrame | None = None,
    min_share: float = 0.001,
) -> DataFrame:
    """Join a large table to a table unique on ``key``, routing hot keys around the shuffle.

    Keys that hold at least ``min_share`` of the large side's rows (``hot``, or
    found with ``hot_keys``) number at most ``1 / min_share``, so their rows of
    ``small`` have a proven size bound and are joined by broadcast.  All other
    rows take Spark's normal join.  Rows with a NULL key cannot match and skip
    the join, so they never pile up in one task either.  ``big`` is read once
    per branch, so pass a materialized (checkpointed or scanned) frame.

    ``how`` is ``"inner"`` or ``"left"``.
    """
    if how not in ("inner", "left"):
        raise ValueError("how must be 'inner' or 'left'")
    hot = F.broadcast(hot if hot is not None else hot_keys(big, key, min_share))
    hot_small = F.broadcast(small.join(hot, key, "left_semi"))
    keyed = big.where(F.col(key).isNotNull())
    joined = keyed.join(hot, key, "left_semi").join(hot_small, key, how).unionByName(
        keyed.join(hot, key, "left_anti").join(small, key, how))
    if how == "inner":
        return joined
    extra = [F.lit(None).cast(f.dataType).alias(f.name) for f in small.schema.fields if f.name != key]
    return joined.unionByName(big.where(F.col(key).isNull()).select("*", *extra))
