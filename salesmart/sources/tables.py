"""Locations of tables and of job state.

A table directory holds one Parquet table per name, stored as ``<name>.parquet``
(a file or a folder of part files).  Jobs that write put their tables under an
output root and their lineage cuts and stream checkpoints under the session's
checkpoint directory; both are shared storage on a cluster.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Session setting that names where jobs write their tables.
OUTPUT_DIR_SETTING = "salesmart.output.dir"


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read table ``name`` from directory ``base``; with a schema, keep exactly its columns."""
    df = spark.read.parquet(table_path(base, name))
    if schema is not None:
        df = df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
    return df


def output_root(spark: SparkSession) -> str:
    """Where jobs write tables: the ``salesmart.output.dir`` setting, else the SQL warehouse."""
    configured = spark.conf.get(OUTPUT_DIR_SETTING, None)
    if configured:
        return configured.rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/salesmart"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint directory; when none is set, one under the output root.

    The setting is read from the session and set only where it is missing, so a
    cluster's shared checkpoint folder is always the one used.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    try:
        context = spark.sparkContext
    except Exception:
        # Sessions without a local context (Spark Connect) checkpoint where the server is configured to.
        return (configured or output_root(spark) + "/_checkpoints").rstrip("/")
    current = context.getCheckpointDir()
    if current:
        return current.rstrip("/")
    context.setCheckpointDir(configured or output_root(spark) + "/_checkpoints")
    return context.getCheckpointDir().rstrip("/")


def location_tag(*parts: str) -> str:
    """A short stable name for a combination of input locations."""
    return hashlib.sha1("\x00".join(parts).encode("utf-8")).hexdigest()[:12]
