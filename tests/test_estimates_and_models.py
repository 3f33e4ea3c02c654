"""Approximate reports within their stated error, k-means at a fixed point, and forecasts of held-out months."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pytest

from salesmart import jobs
from salesmart.plans import analytics


@pytest.fixture(scope="module")
def facts(spark, sf_medium):
    fact = spark.read.parquet(f"{sf_medium}/fact_sales.parquet").collect()
    dates = {r["date_key"]: r for r in spark.read.parquet(f"{sf_medium}/dim_date.parquet").collect()}
    stores = {r["store_key"] for r in spark.read.parquet(f"{sf_medium}/dim_store.parquet").collect()}
    return fact, dates, stores


def test_distinct_customers_within_five_percent(spark, sf_medium, facts):
    fact, dates, _ = facts
    exact, orders = defaultdict(set), defaultdict(int)
    for r in fact:
        d = dates.get(r["date_key"])
        if d is None:
            continue
        orders[(d["year"], d["month"])] += 1
        if r["customer_key"] is not None:
            exact[(d["year"], d["month"])].add(r["customer_key"])
    got = {(r["year"], r["month"]): r for r in jobs.approx_monthly_distinct_customers(spark, sf_medium).collect()}
    assert set(got) == set(orders)
    for month, row in got.items():
        assert row["orders"] == orders[month]
        assert abs(row["customers"] - len(exact[month])) <= 0.05 * len(exact[month])


def test_store_quantiles_within_rank_error(spark, sf_medium, facts):
    fact, _, stores = facts
    totals = defaultdict(list)
    for r in fact:
        if r["store_key"] in stores and r["sale_total_price"] is not None:
            totals[r["store_key"]].append(float(r["sale_total_price"]))
    got = {r["store_key"]: r for r in jobs.approx_store_total_quantiles(spark, sf_medium).collect()}
    assert set(got) == set(totals)
    for key, values in totals.items():
        values.sort()
        n = len(values)
        row = got[key]
        assert row["n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == row[col]]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9


def test_top_products_meet_the_share_bounds(spark, sf_medium, facts):
    fact, _, _ = facts
    counts = defaultdict(int)
    for r in fact:
        if r["product_key"] is not None:
            counts[r["product_key"]] += 1
    n = sum(counts.values())
    got = {r["product_key"]: r["est_rows"] for r in jobs.approx_top_products(spark, sf_medium).collect()}
    assert {k for k, c in counts.items() if c >= 0.01 * n} <= set(got)
    assert all(counts[k] >= 0.009 * n and abs(v - counts[k]) <= 0.001 * n for k, v in got.items())


def test_kmeans_segments_are_a_fixed_point(spark, sf_medium):
    rows = jobs.customer_segments_kmeans(spark, sf_medium).collect()
    assert len(rows) == jobs.customer_rfm(spark, sf_medium).count()
    x = np.array([[r["recency_days"], math.log1p(r["frequency"]), math.log1p(max(r["monetary"] or 0.0, 0.0))]
                  for r in rows], dtype=float)
    x = (x - x.mean(axis=0)) / x.std(axis=0, ddof=1)
    labels = np.array([r["segment"] for r in rows])
    assert sorted(set(labels)) == [0, 1, 2, 3]
    centers = np.array([x[labels == k].mean(axis=0) for k in range(4)])
    nearest = np.argmin(((x[:, None, :] - centers[None, :, :]) ** 2).sum(axis=2), axis=1)
    assert (nearest == labels).mean() > 0.98
    monetary = [np.mean([(r["monetary"] or 0.0) for r in rows if r["segment"] == k]) for k in range(4)]
    assert monetary == sorted(monetary, reverse=True)


def test_top_products_of_skewed_sales(spark):
    """Among very many rare products, those above the share are found and their counts are close."""
    rare = spark.range(300_000).selectExpr("id + 1000 AS product_key")
    common = spark.range(200_000).selectExpr("CASE WHEN id % 2 = 0 THEN 1 ELSE id % 40 END AS product_key")
    n = 500_000
    got = {r["product_key"]: r["est_rows"] for r in analytics.approx_top_products(rare.unionByName(common)).collect()}
    exact = {r["product_key"]: r["count"] for r in common.groupBy("product_key").count().collect()}
    assert {k for k, c in exact.items() if c >= 0.01 * n} <= set(got)
    assert all(exact[k] >= 0.009 * n and abs(v - exact[k]) <= 0.001 * n for k, v in got.items())
    assert analytics.approx_top_products(rare.limit(0)).count() == 0


def test_forecast_follows_trend_and_season(spark):
    """Made-up stores: one grows with a busy December, one closed years ago, one has a single month."""
    rows = []
    for at in range(2019 * 12, 2022 * 12 + 11):
        season = 2.0 if at % 12 == 11 else 1.0
        rows.append((1, "open", at // 12, at % 12 + 1, (1000.0 + at - 2019 * 12) * season))
        if at < 2020 * 12:
            rows.append((2, "closed", at // 12, at % 12 + 1, 10.0 * season))
    rows.append((3, "new", 2022, 11, 50.0))
    history = spark.createDataFrame(rows, "store_key long, store_name string, year int, month int, revenue double")
    got = {(r["store_key"], r["year"], r["month"]): r["forecast_revenue"]
           for r in analytics.forecast_months(history).collect()}
    assert {k[1:] for k in got} == {(2022, 12), (2023, 1), (2023, 2)} and len(got) == 9
    assert got[1, 2022, 12] == pytest.approx(2 * 1047, rel=0.1)
    assert got[1, 2023, 1] == pytest.approx(1048, rel=0.1)
    assert got[2, 2023, 1] == 0
    assert got[3, 2023, 1] == pytest.approx(50, rel=0.15)
    assert analytics.forecast_months(history.limit(0)).count() == 0


def test_forecast_beats_repeating_the_last_month(spark, sf_medium):
    """Over three held-out months the forecast is closer than each store's last known month."""
    history = jobs.store_monthly_revenue(spark, sf_medium)
    months = {(r["store_key"], r["year"] * 12 + r["month"] - 1): r["revenue"] or 0.0 for r in history.collect()}
    last = max(at for _, at in months) - 3
    got = analytics.forecast_months(history.where(f"year * 12 + month - 1 <= {last}")).collect()
    ours = naive = 0.0
    for r in got:
        actual = months.get((r["store_key"], r["year"] * 12 + r["month"] - 1), 0.0)
        ours += abs(r["forecast_revenue"] - actual)
        naive += abs(months.get((r["store_key"], last), 0.0) - actual)
    assert got and ours < naive
