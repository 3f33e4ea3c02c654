"""Merging staging batches into an existing star: batch rows win, facts append once, stops and reruns lose nothing."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from salesmart.plans import merge, refresh, star
from salesmart.schemas import STAGING


@pytest.fixture(scope="module")
def batch(spark, sf_small):
    return spark.read.schema(STAGING).parquet(f"{sf_small}/sale_records.parquet")


def _keys(df, key):
    return {r[0] for r in df.select(key).collect()}


def _facts(spark, root):
    """Number of facts and of different sales keys."""
    facts = refresh.read_star(spark, root)["fact_sales"]
    return tuple(facts.agg(F.count("*"), F.count_distinct("sales_key")).collect()[0])


def test_merge_is_an_upsert_and_reruns_change_nothing(spark, batch, sf_small, scratch):
    root = f"{scratch}/merge"
    base = refresh.read_star(spark, sf_small)
    batch_customers = star.dim_customer(batch)

    first = merge.merge_batch(spark, batch, sf_small, root)
    merged = refresh.read_star(spark, root)
    customers = merged["dim_customer"]
    assert _keys(customers, "customer_key") == _keys(base["dim_customer"], "customer_key") | _keys(
        batch_customers, "customer_key")
    # Every batch key carries the batch's row; the rest keep the base row.
    batch_rows = {tuple(r) for r in batch_customers.select(*customers.columns).collect()}
    base_only = base["dim_customer"].join(batch_customers.select("customer_key"), "customer_key", "left_anti")
    expected = batch_rows | {tuple(r) for r in base_only.select(*customers.columns).collect()}
    rows = [tuple(r) for r in customers.collect()]
    assert set(rows) == expected and len(rows) == len(expected)

    new_rows, base_rows = star.fact_rows(batch).count(), base["fact_sales"].count()
    assert _facts(spark, root) == (base_rows + new_rows, base_rows + new_rows)
    base_max = base["fact_sales"].agg(F.max("sales_key")).collect()[0][0]
    assert merged["fact_sales"].where(F.col("sales_key") > base_max).count() == new_rows
    assert merged["dim_date"].select("date_key").distinct().count() == merged["dim_date"].count()

    assert merge.merge_batch(spark, batch, sf_small, root) == first
    assert _facts(spark, root) == (base_rows + new_rows, base_rows + new_rows)


def test_merge_into_a_built_star_keeps_its_facts(spark, batch, sf_small, scratch):
    root = f"{scratch}/merge-built"
    old, new = batch.where("id % 2 = 0"), batch.where("id % 2 = 1")
    refresh.write_star(old, root)
    merge.merge_batch(spark, new, sf_small, root)
    expected = star.fact_rows(batch).count()
    assert _facts(spark, root) == (expected, expected)


def test_a_stopped_merge_changes_nothing_and_can_be_repeated_later(spark, batch, sf_small, scratch, monkeypatch):
    root = f"{scratch}/merge-stopped"
    first, second = batch.where("id % 2 = 0"), batch.where("id % 2 = 1")

    def stop(*args):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(merge, "publish", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            merge.merge_batch(spark, first, sf_small, root)
    merge.merge_batch(spark, second, sf_small, root)
    merge.merge_batch(spark, first, sf_small, root)
    expected = spark.read.parquet(f"{sf_small}/fact_sales.parquet").count() + star.fact_rows(batch).count()
    assert _facts(spark, root) == (expected, expected)
    customers = _keys(refresh.read_star(spark, root)["dim_customer"], "customer_key")
    assert _keys(star.dim_customer(batch), "customer_key") <= customers


def test_a_failed_star_write_leaves_the_earlier_star(spark, batch, scratch, monkeypatch):
    root = f"{scratch}/star-failed"
    refresh.write_star(batch.where("id % 2 = 0"), root)
    before = _facts(spark, root)
    broken = F.raise_error(F.lit("disk lost")).cast("long")
    monkeypatch.setattr(refresh, "date_clustered", lambda fact: fact.withColumn("sales_key", broken))
    with pytest.raises(Exception, match="disk lost"):
        refresh.write_star(batch, root)
    assert _facts(spark, root) == before
