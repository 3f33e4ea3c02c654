"""Published tables of a layer: which files make up each table right now.

A layer (staging, star or marts) lives under one root.  Every write goes to a new
folder under ``<root>/versions/``, and readers see it only when ``publish`` has added
rows for it to the ledger ``<root>/published.parquet``.  All rows of one publication
arrive in a single file, so a layer's tables change together or not at all, and a
write that fails leaves the earlier tables readable.

A publication either replaces a table or adds a part to it.  A table consists of its
latest replacement and the parts added since.  One job at a time may publish to a root.
Earlier versions stay on disk; ``unused_paths`` lists the files that may be deleted once no
reader uses them.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Mapping
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from salesmart.sources.tables import table_path

_LEDGER_SCHEMA = "version long, table string, path string, adds boolean, batch string, last_key long"


class Part(NamedTuple):
    """Files that belong to a table.

    ``adds`` is false when they replace all earlier parts.  ``batch`` names the batch
    they hold and ``last_key`` the largest generated key up to them, where known.
    """

    table: str
    path: str
    adds: bool = False
    batch: str | None = None
    last_key: int | None = None


def new_version_dir(root: str) -> str:
    """A folder under ``root`` that no earlier write has used."""
    return f"{root.rstrip('/')}/versions/{uuid.uuid4().hex}"


def _history(spark: SparkSession, root: str) -> list:
    """All publications, oldest first: a few rows for each refresh, whatever the tables' size."""
    try:
        return spark.read.schema(_LEDGER_SCHEMA).parquet(table_path(root, "published")).orderBy("version", "adds").collect()
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return []
        raise


def publish(spark: SparkSession, root: str, parts: Iterable[Part]) -> None:
    """Make ``parts`` visible to readers of ``root`` in one step; other tables stay as they are."""
    version = max((row["version"] for row in _history(spark, root)), default=0) + 1
    rows = [(version, *part) for part in parts]
    spark.createDataFrame(rows, _LEDGER_SCHEMA).coalesce(1).write.mode("append").parquet(table_path(root, "published"))


def publish_tables(spark: SparkSession, root: str, paths: Mapping[str, str]) -> None:
    """Replace each named table of ``root`` with the files at its path."""
    publish(spark, root, [Part(name, path) for name, path in paths.items()])


def current_parts(spark: SparkSession, root: str) -> dict[str, list[Part]]:
    """The parts of every published table, in the order in which they were added."""
    tables: dict[str, list[Part]] = {}
    for row in _history(spark, root):
        part = Part(*row[1:])
        tables[part.table] = [*tables.get(part.table, []), part] if part.adds else [part]
    return tables


def unused_paths(spark: SparkSession, root: str) -> list[str]:
    """Files of earlier versions that no published table uses any more."""
    used = {part.path for parts in current_parts(spark, root).values() for part in parts}
    return sorted({row["path"] for row in _history(spark, root)} - used)


def read_layer(spark: SparkSession, root: str, schemas: Mapping[str, T.StructType | None]) -> dict[str, DataFrame]:
    """The named tables of ``root``, with exactly the columns of their schemas where given.

    A table that was never published is read from its plain place, ``<root>/<name>.parquet``.
    """
    published = current_parts(spark, root)
    tables = {}
    for name, schema in schemas.items():
        paths = [part.path for part in published.get(name, [])] or [table_path(root, name)]
        df = spark.read.parquet(*paths)
        if schema is not None:
            df = df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
        tables[name] = df
    return tables
