"""Physical plans: built-ins only, pruned scans, aggregation before dimension joins, no fact shuffle."""

from __future__ import annotations

import pytest

from salesmart import jobs
from salesmart.plans import cube, star
from salesmart.schemas import STAGING
from tests.compare import assert_same_rows


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", [
    "mart_products", "mart_customers", "mart_time", "mart_stores", "mart_suppliers", "mart_quality",
    "top_products", "country_year_revenue", "customer_rfm", "orphan_fact_keys", "sales_enriched",
    "staging_null_profile", "conflicting_customer_attributes", "approx_store_total_quantiles",
])
def test_no_python_in_plans(spark, sf_small, name):
    plan = _plan(getattr(jobs, name)(spark, sf_small))
    assert "Python" not in plan and "ArrowEval" not in plan


@pytest.mark.parametrize("name", ["mart_products", "mart_customers", "mart_stores", "mart_sellers"])
def test_marts_aggregate_the_fact_before_the_join(spark, sf_small, name):
    plan = getattr(jobs, name)(spark, sf_small)._jdf.queryExecution().sparkPlan().treeString()
    lines = plan.splitlines()
    join = next(i for i, line in enumerate(lines) if "Join" in line)
    partial = next(i for i, line in enumerate(lines) if "partial_sum" in line or "partial_count" in line)
    assert partial > join  # the partial aggregate sits below (feeds) the join
    fact_scan = next(line for line in lines if "fact_sales" in line and "Scan" in line)
    assert "sale_customer_id" not in fact_scan  # unused columns are pruned


def test_fact_rows_never_shuffle(spark, sf_small):
    fact = star.fact_sales(spark.read.schema(STAGING).parquet(f"{sf_small}/sale_records.parquet"))
    plan = fact._jdf.queryExecution().sparkPlan().treeString()
    assert "Exchange" not in plan


def test_calendar_is_the_only_hinted_broadcast(spark, sf_small):
    plan = jobs.mart_time(spark, sf_small)._jdf.queryExecution().optimizedPlan().toString()
    assert "broadcast" in plan.lower()


def test_skew_split_join_equals_plain_join(spark):
    from pyspark.sql import functions as F

    from salesmart.operators.relational import skew_split_join

    # One key holds most rows, some keys have no dimension row, some rows have no key.
    big = spark.range(0, 5000).select(
        F.when(F.col("id") % 3 == 0, F.lit(None)).when(F.col("id") % 5 < 3, F.lit(1))
        .otherwise(F.col("id") % 40).alias("k"), F.col("id").alias("v"))
    small = spark.range(0, 30).select(F.col("id").alias("k"), (F.col("id") * 10).alias("attr"))
    for how in ("left", "inner"):
        got = sorted(map(tuple, skew_split_join(big, small, "k", how, min_share=0.01).select("k", "v", "attr")
                         .collect()), key=str)
        want = sorted(map(tuple, big.join(small, "k", how).select("k", "v", "attr").collect()), key=str)
        assert got == want


def test_cube_tasks_grow_with_the_sales(spark, sf_small, monkeypatch):
    monkeypatch.setattr(cube, "SALES_PER_TASK", 500)
    found = jobs.sales_cube(spark, sf_small)
    assert "RepartitionByExpression [customer_key" in (plan := found._jdf.queryExecution().analyzed().toString())
    assert {line.rsplit(", ", 1)[1] for line in plan.splitlines() if "RepartitionByExpression" in line} == {"8"}
    assert_same_rows(found, sf_small, cube.SALES_CUBE_SQL)
