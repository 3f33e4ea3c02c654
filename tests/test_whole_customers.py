"""Customers by person, recovered emails, nested documents and incremental marts against plain Python versions."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from salesmart import jobs
from salesmart.functions.dates import parse_us_date
from salesmart.operators.relational import dense_row_ids
from salesmart.plans import customer_documents, email_recovery, marts, refresh, win_back
from salesmart.schemas import STAGING
from salesmart.sources.tables import output_root
from salesmart.sources.versions import read_layer
from tests.test_identity_clusters import brute_force_clusters


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_sales_follow_their_person(spark, folder, request):
    tables = request.getfixturevalue(folder)
    staging = spark.read.schema(STAGING).parquet(f"{tables}/sale_records.parquet")
    rows = staging.withColumn("day", parse_us_date("sale_date")).collect()
    clusters = brute_force_clusters(rows)
    emails, totals = defaultdict(list), defaultdict(list)
    for email, (person, _) in clusters.items():
        emails[person].append(email)
    for r in rows:
        if r["day"] is not None and r["customer_email"]:
            totals[clusters[r["customer_email"]][0]].append(r["sale_total_price"])
    found = {r["person_id"]: r for r in jobs.unify_customers(spark, tables).collect()}
    assert found.keys() == totals.keys()
    for person, r in found.items():
        known = [t for t in totals[person] if t is not None]
        assert r["emails"] == sorted(emails[person]) and r["orders"] == len(totals[person])
        assert r["revenue"] == (float(sum(known)) if known else None)
    written = read_layer(spark, f"{output_root(spark)}/persons", dict.fromkeys(("dim_customer", "fact_sales", "customer_key_map")))
    assert written["dim_customer"].count() == written["dim_customer"].select("customer_key").distinct().count() == len(emails)
    assert written["fact_sales"].select("sales_key").distinct().count() == sum(r["day"] is not None for r in rows)
    assert written["customer_key_map"].count() == len(clusters)


def test_recovery_changes_only_missing_emails(spark, sf_small):
    staging = spark.read.schema(STAGING).parquet(f"{sf_small}/sale_records.parquet")
    filled, recovered = email_recovery.recover_emails(staging)
    filled = filled.checkpoint()
    assert recovered.count() > 0 and filled.schema.names == staging.schema.names and filled.count() == staging.count()
    assert email_recovery.recover_emails(filled)[1].isEmpty()
    others = [c for c in staging.columns if c not in {f"{e}_email" for e in email_recovery.ENTITIES}]
    assert filled.select(others).exceptAll(staging.select(others)).isEmpty()


@pytest.mark.parametrize("per_document", [3, 1000])
def test_documents_hold_every_purchase_once(spark, sf_small, per_document):
    star = refresh.read_star(spark, sf_small)
    days = {r["date_key"]: r["full_date"] for r in star["dim_date"].collect()}
    products = {r["product_key"]: (r["product_name"], r["category"]) for r in star["dim_product"].collect()}
    expected = {r["customer_key"]: [] for r in star["dim_customer"].collect()}
    for r in star["fact_sales"].collect():
        if r["customer_key"] in expected:
            expected[r["customer_key"]].append((r["sales_key"], days.get(r["date_key"]), *products.get(r["product_key"], (None, None)),
                                                r["sale_quantity"], r["sale_total_price"]))
    found = {(r["customer_key"], r["part"]): [tuple(p) for p in r["purchases"]]
             for r in customer_documents.customer_documents(star, per_document).collect()}
    wanted = {}
    for customer, sales in expected.items():
        sales.sort(key=lambda s: (s[1] is None, s[1] or 0, s[0]))
        for n in range(0, max(1, len(sales)), per_document):
            wanted[customer, n // per_document + 1] = sales[n:n + per_document]
    assert found == wanted


def test_only_customers_with_many_purchases_are_numbered(spark, sf_small, monkeypatch):
    """Sales of customers with one document take a single shuffle; only the others are sorted across tasks."""
    star, numbered = refresh.read_star(spark, sf_small), []
    monkeypatch.setattr(customer_documents, "dense_row_ids", lambda df, **names: numbered.append(df) or dense_row_ids(df, **names))
    customer_documents.customer_documents(star, 50)
    sales = Counter(r[0] for r in star["fact_sales"].select("customer_key").collect() if r[0] is not None)
    assert numbered[0].count() == sum(n for n in sales.values() if n > 50) < sum(sales.values())


def test_written_documents_read_back(spark, odd_dir):
    star = refresh.read_star(spark, odd_dir)
    for _ in range(2):
        found = jobs.export_customer_documents(spark, odd_dir)
        expected = customer_documents.customer_documents(star)
        assert found.schema.simpleString() == expected.schema.simpleString()
        assert found.exceptAll(expected).isEmpty() and expected.exceptAll(found).isEmpty()


def test_incremental_marts_equal_a_full_build(spark, sf_small, scratch):
    batch = spark.read.schema(STAGING).parquet(f"{sf_small}/sale_records.parquet")
    root = f"{scratch}/incremental"
    first = refresh.incremental_refresh(spark, batch, sf_small, root).collect()
    merged = refresh.read_star(spark, f"{root}/star")
    assert merged["fact_sales"].count() > refresh.read_star(spark, sf_small)["fact_sales"].count()
    full = marts.mart_summary(marts.build_marts(merged)).collect()
    again = refresh.incremental_refresh(spark, batch.orderBy(F.rand(1)), sf_small, root).collect()
    assert sorted(first) == sorted(full) == sorted(again)


def test_repurchases_are_foreseen(spark, sf_medium):
    star = refresh.read_star(spark, sf_medium)
    dated = star["fact_sales"].join(star["dim_date"].select("date_key", "full_date"), "date_key")
    cut = dated.agg(F.date_sub(F.max("full_date"), 90)).first()[0]
    known = dated.where(F.col("full_date") <= F.lit(cut)).drop("full_date")
    buyers = {r[0] for r in dated.where(F.col("full_date") > F.lit(cut)).select("customer_key").distinct().collect()}
    found = {r["customer_key"]: r["probability"] for r in win_back.repurchase_probability(
        known, star["dim_customer"], star["dim_date"]).collect()}
    share = sum(c in buyers for c in found) / len(found)
    error = sum((p - (c in buyers)) ** 2 for c, p in found.items()) / len(found)
    assert error < 0.85 * share * (1 - share)


def test_repurchases_of_few_sales(spark, sf_small):
    star = refresh.read_star(spark, sf_small)
    customer = star["dim_customer"].first()[0]
    for date_keys, probabilities in (("20240105",), {0.5}), (("20190105", "20240105"), None), ((), set()):
        fact = star["fact_sales"].limit(1).select(*[
            F.explode(F.array(*[F.lit(int(d)) for d in date_keys]).cast("array<int>")).alias(c) if c == "date_key"
            else F.lit(customer).alias(c) if c == "customer_key" else F.col(c) for c in star["fact_sales"].columns])
        rows = win_back.repurchase_probability(fact, star["dim_customer"], star["dim_date"]).collect()
        assert [r["purchases"] for r in rows] == [len(date_keys)] * bool(date_keys)
        assert all(0 <= r["probability"] <= 1 for r in rows) and probabilities in (None, {r["probability"] for r in rows})


def test_odd_tables_give_marts_and_probabilities(spark, odd_dir):
    summary = {r["mart_name"]: r["row_count"] for r in jobs.incremental_refresh(spark, odd_dir).collect()}
    assert summary.keys() == set(refresh.MART_TABLES) and all(summary.values())
    rows = jobs.repurchase_probability(spark, odd_dir).collect()
    assert rows and len({r["customer_key"] for r in rows}) == len(rows)
    assert all(0 <= r["probability"] <= 1 and r["last_purchase"] and r["purchases"] > 0 for r in rows)
