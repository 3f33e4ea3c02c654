"""Writing tables as Parquet, plain or sorted, each to a folder that does not exist yet.

Writers never replace files.  ``salesmart.sources.versions`` gives each write a new
folder and switches readers to it once everything is written.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame

from salesmart.sources.tables import table_path


def write_table(df: DataFrame, folder: str, name: str) -> str:
    """Write ``df`` as table ``name`` in ``folder``; returns its path."""
    path = table_path(folder, name)
    df.write.parquet(path)
    return path


def write_sorted(df: DataFrame, folder: str, name: str, sort_keys: Sequence[str]) -> str:
    """Write table ``name`` in ``sort_keys`` order; returns its path.

    Rows are range-partitioned on the keys and sorted within each partition, so
    the part files are ordered end to end and each covers a key range that
    Parquet min/max statistics can skip.
    """
    return write_table(df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys), folder, name)


def write_all(writes: Mapping[str, Callable[[], str]], parallel: int = 4) -> dict[str, str]:
    """Run several table writes as concurrent Spark jobs; returns each table's path.

    Writes of a layer are independent, and small ones (dimensions, marts) leave
    most of the cluster idle when run one after another.  Submitting them from a
    few driver threads lets Spark schedule their tasks side by side.  The first
    failure is raised once all writes have finished.
    """
    with ThreadPoolExecutor(max_workers=max(1, min(parallel, len(writes)))) as pool:
        futures = {name: pool.submit(write) for name, write in writes.items()}
        return {name: future.result() for name, future in futures.items()}
