"""Relational databases as sources and sinks of the star and the marts.

Reads are parallel: a table is split into ``num_partitions`` key ranges, each
read by its own task over its own connection; when no bounds are given they are
asked of the database with one ``min``/``max`` query.  Writes replace a table's
rows: ``truncate`` keeps the table definition (keys, types, indexes) where the
database's dialect allows it, and ``create_table_options`` declares engine
settings such as a sort key when the table has to be created.

The JDBC driver of the target database must be on Spark's classpath.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from salesmart.schemas import MART_SORT_KEYS, STAR_KEYS


def key_bounds(spark: SparkSession, url: str, table: str, column: str, properties: Mapping[str, str]) -> tuple:
    """The smallest and largest value of ``column``, computed by the database."""
    query = f"SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}"
    row = spark.read.jdbc(url, f"({query}) bounds", properties=dict(properties)).collect()[0]
    return row["lo"], row["hi"]


def read_table(
    spark: SparkSession,
    url: str,
    table: str,
    properties: Mapping[str, str],
    partition_column: str | None = None,
    num_partitions: int = 8,
    bounds: tuple | None = None,
    fetch_size: int = 10_000,
) -> DataFrame:
    """Read a database table, in ``num_partitions`` parallel key ranges when a column is given."""
    props = {"fetchsize": str(fetch_size), **properties}
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=props)
    lower, upper = bounds if bounds is not None else key_bounds(spark, url, table, partition_column, properties)
    if lower is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(
        url, table, column=partition_column, lowerBound=int(lower), upperBound=int(upper) + 1,
        numPartitions=num_partitions, properties=props,
    )


def read_star(
    spark: SparkSession,
    url: str,
    properties: Mapping[str, str],
    schema: str = "dw",
    num_partitions: int = 8,
) -> dict[str, DataFrame]:
    """The seven star tables, each split into key ranges on its primary key."""
    return {
        name: read_table(spark, url, f"{schema}.{name}", properties, key, num_partitions)
        for name, key in STAR_KEYS.items()
    }


def replace_rows(
    df: DataFrame,
    url: str,
    table: str,
    properties: Mapping[str, str],
    create_table_options: str | None = None,
    batch_size: int = 10_000,
    num_connections: int | None = None,
) -> None:
    """Replace the rows of a database table with ``df``, truncating instead of dropping the table.

    ``num_connections`` caps the number of writing tasks, and so of concurrent
    connections, without a shuffle.
    """
    out = df.coalesce(num_connections) if num_connections else df
    writer = out.write.mode("overwrite").option("truncate", "true").option("batchsize", str(batch_size))
    if create_table_options:
        writer = writer.option("createTableOptions", create_table_options)
    writer.jdbc(url, table, properties=dict(properties))


def export_star(star: Mapping[str, DataFrame], url: str, properties: Mapping[str, str], schema: str = "dw") -> None:
    """Write the seven star tables, truncating each and keeping its table definition."""
    for name, df in star.items():
        replace_rows(df, url, f"{schema}.{name}", properties)


def merge_tree_options(sort_keys: Sequence[str]) -> str:
    """Table options of a columnar analytics table sorted by ``sort_keys``."""
    return f"ENGINE = MergeTree() ORDER BY ({', '.join(sort_keys)})"


def export_marts(marts: Mapping[str, DataFrame], url: str, properties: Mapping[str, str]) -> None:
    """Write the six marts, each declared with its sort key, replacing earlier content."""
    for name, df in marts.items():
        replace_rows(df, url, name, properties, create_table_options=merge_tree_options(MART_SORT_KEYS[name]))
