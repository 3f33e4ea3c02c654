"""The warehouse layers as tables of Spark's catalog, created empty before a first or a clean load.

A layer is a namespace: ``stg`` holds loaded staging, ``dw`` the star and ``marts`` the
reporting marts.  Resetting a layer gives every table its declared columns and types,
whatever was there before.  Each table gets new, empty storage, and the catalog switches
to it; files of earlier tables are never removed.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from salesmart.schemas import LOADED_STAGING, MART_SCHEMAS, STAR_SCHEMAS
from salesmart.sources.tables import table_path
from salesmart.sources.versions import new_version_dir

LAYERS: dict[str, Mapping[str, T.StructType]] = {
    "stg": {"mock_data": LOADED_STAGING}, "dw": STAR_SCHEMAS, "marts": MART_SCHEMAS}


def reset_layers(spark: SparkSession, root: str, layers: Mapping[str, Mapping[str, T.StructType]] = LAYERS) -> DataFrame:
    """Create every table of ``layers`` anew and empty, with its storage under ``root``.

    Returns one row per table: ``layer, table_name, rows_removed, row_count, column_types``.
    A table whose files belong to the catalog is renamed, because dropping it would remove
    them; its old rows stay readable as ``<name>_before_<id>``.
    """
    folder = new_version_dir(root)
    report = []
    for layer, tables in layers.items():
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS `{layer}`")
        for name, schema in tables.items():
            table = f"{layer}.{name}"
            removed = _set_aside(spark, table, folder.rsplit("/", 1)[-1]) if spark.catalog.tableExists(table) else 0
            path = table_path(f"{folder}/{layer}", name)
            spark.createDataFrame([], schema).write.parquet(path)
            created = spark.catalog.createTable(table, path=path, source="parquet", schema=schema)
            report.append((layer, name, removed, created.count(), [f"{f.name} {f.dataType.simpleString()}" for f in created.schema]))
    return spark.createDataFrame(
        report, "layer string, table_name string, rows_removed long, row_count long, column_types array<string>")


def _set_aside(spark: SparkSession, table: str, suffix: str) -> int:
    """Free a table's name without touching its files; returns how many rows it held."""
    rows = spark.table(table).count()
    kind = spark.catalog.getTable(table).tableType
    if kind == "MANAGED":
        spark.sql(f"ALTER TABLE {table} RENAME TO {table}_before_{suffix}")
    else:
        spark.sql(f"DROP {'VIEW' if kind == 'VIEW' else 'TABLE'} {table}")
    return rows
