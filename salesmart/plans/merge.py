"""Upserting a new staging batch into an existing warehouse star, safe to rerun.

Dimensions are merged by key: a key only in the current dimension keeps its
row, a key in the batch takes the batch's row.  New sale dates are added to the
calendar.  The batch's facts are appended with sales keys above the current
maximum.

A merge writes the merged dimensions (small next to the fact) and the batch's own
facts to a new folder, checks their keys, and publishes all of them in one step
together with the batch's fingerprint.  Earlier facts stay where they are and are
neither copied nor rewritten.  A stop before the last step therefore changes
nothing, and a batch that the star already holds is not applied again.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.operators.relational import dense_row_ids
from salesmart.plans import star as star_plans
from salesmart.plans.checks import require_valid_keys
from salesmart.schemas import STAR_KEYS, STAR_SCHEMAS
from salesmart.sources.sinks import write_all, write_table
from salesmart.sources.tables import table_path
from salesmart.sources.versions import Part, current_parts, new_version_dir, publish

DIMENSIONS = ("dim_customer", "dim_seller", "dim_store", "dim_supplier", "dim_product", "dim_date")


def batch_fingerprint(batch: DataFrame) -> str:
    """A content fingerprint of a batch: row count and an order-independent sum of row hashes."""
    row_hash = F.xxhash64(*[F.col(c) for c in batch.columns])
    row = batch.agg(F.count(F.lit(1)).alias("n"),
                    F.sum(row_hash.cast("decimal(38,0)")).alias("h")).collect()[0]
    digest = int(row["h"] or 0)
    return f"n{row['n']}{'m' if digest < 0 else 'p'}{abs(digest)}"


def merge_dimension(current: DataFrame, incoming: DataFrame, key: str) -> DataFrame:
    """Keys only in ``current`` keep their row; keys in ``incoming`` take the incoming row."""
    kept = current.join(incoming.select(key), key, "left_anti")
    return kept.unionByName(incoming.select(*current.columns))


def merge_batch(spark: SparkSession, batch: DataFrame, base_dir: str, star_root: str) -> str:
    """Merge one staging batch into the star under ``star_root``; returns the batch id.

    Tables that ``star_root`` does not hold yet start from those in ``base_dir``.
    The base fact is used where it lies, so it must stay there.
    """
    batch_id = batch_fingerprint(batch)
    published = current_parts(spark, star_root)
    parts = {name: published.get(name) or [Part(name, table_path(base_dir, name))] for name in STAR_SCHEMAS}
    if any(part.batch == batch_id for part in parts["fact_sales"]):
        return batch_id
    current = {name: spark.read.schema(STAR_SCHEMAS[name]).parquet(*[part.path for part in parts[name]])
               for name in STAR_SCHEMAS}
    last_key = parts["fact_sales"][-1].last_key
    if last_key is None:
        last_key = current["fact_sales"].agg(F.max("sales_key")).collect()[0][0] or 0

    incoming = star_plans.build_star(batch)
    tables = {name: merge_dimension(current[name], incoming[name], STAR_KEYS[name]) for name in DIMENSIONS}
    facts = dense_row_ids(star_plans.fact_rows(batch), last_key, "sales_key")
    tables["fact_sales"] = facts.select(STAR_SCHEMAS["fact_sales"].names).sortWithinPartitions("date_key")
    folder = new_version_dir(star_root)
    paths = write_all({name: partial(write_table, df, folder, name) for name, df in tables.items()})
    written = {name: spark.read.schema(STAR_SCHEMAS[name]).parquet(path) for name, path in paths.items()}
    # New keys start above every existing key, so checking the new facts alone is enough.
    require_valid_keys(written)

    new_last_key = written["fact_sales"].agg(F.max("sales_key")).collect()[0][0] or last_key
    base_facts = [] if "fact_sales" in published else parts["fact_sales"]
    publish(spark, star_root, [
        *[Part(name, paths[name]) for name in DIMENSIONS], *base_facts,
        Part("fact_sales", paths["fact_sales"], adds=True, batch=batch_id, last_key=new_last_key)])
    return batch_id
