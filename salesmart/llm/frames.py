"""Small helpers for frames whose columns are not known in advance."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def spare_name(df: DataFrame, base: str) -> str:
    """A column name starting with ``base`` that ``df`` does not have, in any letter case."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base += "_"
    return base


def broadcast_if_small(df: DataFrame, max_mb: int = 64) -> DataFrame:
    """Ask for a broadcast of ``df`` if its rows take at most ``max_mb`` MB as text; else leave the join to Spark.

    ``df`` is read once to measure it, so pass a stored or checkpointed frame.
    """
    taken = df.select(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    return F.broadcast(df) if taken <= max_mb * 1_000_000 else df
