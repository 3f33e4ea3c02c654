"""Deal documents to shards through a lookup table that shards fill by turns.

Every shard has its own order of preference over the slots of a table with a
prime number of slots.  Shards take turns claiming their next free slot until
the table is full, so their shares differ by one slot at most, and adding or
removing a shard changes few slots.  A document's id hashes to a slot, and the
broadcast table names the shard: constant time per document and no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.frames import spare_name

# A prime well above 100 times the usual number of shards keeps their shares within one percent.
TABLE_SIZE = 65_537


def fill_slots(shards: Sequence[str], size: int = TABLE_SIZE) -> list[int]:
    """For every slot, the position in ``shards`` of the shard that claimed it.

    ``size`` must be a prime of at least the number of shards, so that each
    shard's steps visit every slot.
    """
    if not shards or len(set(shards)) != len(shards):
        raise ValueError("shards must be distinct names, at least one")
    if size < max(2, len(shards)) or any(size % n == 0 for n in range(2, int(size**0.5) + 1)):
        raise ValueError("the table size must be a prime of at least the number of shards")
    at = [xxhash.xxh64_intdigest(name.encode(), 1) % size for name in shards]
    step = [xxhash.xxh64_intdigest(name.encode(), 2) % (size - 1) + 1 for name in shards]
    owners = [-1] * size
    for turn in range(size):
        shard = turn % len(shards)
        while owners[at[shard]] >= 0:
            at[shard] = (at[shard] + step[shard]) % size
        owners[at[shard]] = shard
    return owners


def place_documents(docs: DataFrame, shards: Sequence[str], key: str = "doc_id", text: str = "text",
                    size: int = TABLE_SIZE, shard_column: str = "shard") -> DataFrame:
    """``docs`` with the shard of each row in ``shard_column``, which replaces a column of that name.

    Rows of one id share a shard.  A row without an id is placed by its text, and
    one with neither by a fixed slot.  No row is moved or dropped; write the
    result with ``write_shards`` or ``partitionBy``.
    """
    slot, taken = spare_name(docs, "_slot"), spare_name(docs, "_taken")
    names = [(n, shards[owner]) for n, owner in enumerate(fill_slots(shards, size))]
    # The table has ``size`` rows whatever the number of documents, so it is always safe to broadcast.
    table = F.broadcast(docs.sparkSession.createDataFrame(names, f"`{taken}` int, `{slot}` string"))
    hashed = F.when(F.col(key).isNull(), F.xxhash64(F.lit(0), text)).otherwise(F.xxhash64(key))
    return docs.join(table, F.pmod(hashed, F.lit(size)).cast("int") == F.col(taken)).select(
        *[F.col(f"`{c}`") for c in docs.columns if c.lower() != shard_column.lower()], F.col(slot).alias(shard_column))


def write_shards(placed: DataFrame, path: str, files_per_shard: int = 1, shard_column: str = "shard") -> None:
    """Write one folder per shard, each of about ``files_per_shard`` files of rows dealt out at random.

    ``path`` must not exist yet.
    """
    spread = F.pmod(F.xxhash64(*[c for c, kind in placed.dtypes if "map<" not in kind]), F.lit(files_per_shard))
    placed.repartition(F.col(shard_column), spread).write.partitionBy(shard_column).parquet(path)
