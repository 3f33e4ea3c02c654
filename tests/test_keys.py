"""Surrogate keys recomputed with an independent XXH64, and the key check refusing bad tables."""

from __future__ import annotations

import os

import pytest
import xxhash
from pyspark.sql import functions as F

from salesmart.plans import checks, refresh, star
from salesmart.schemas import STAGING


def xxh64_signed(text: str) -> int:
    value = xxhash.xxh64_intdigest(text.encode("utf-8"), seed=42)
    return value - (1 << 64) if value >= (1 << 63) else value


def test_entity_keys_match_independent_hash(spark, sf_small):
    staging = spark.read.schema(STAGING).parquet(f"{sf_small}/sale_records.parquet")
    rows = staging.collect()
    expected = set()
    for r in rows:
        for entity, cols in (("customer", ["customer_email"]), ("seller", ["seller_email"]),
                             ("store", ["store_email"]), ("supplier", ["supplier_email"]),
                             ("product", ["product_name", "product_category", "product_brand", "supplier_email"])):
            nk = "||".join(r[c] or "" for c in cols)
            expected.add((entity, nk, xxh64_signed(nk)))
    got = {tuple(r) for r in star.entity_keys(staging).collect()}
    assert got == expected


def test_dimension_rows_take_one_source_row(spark, sf_small):
    staging = spark.read.schema(STAGING).parquet(f"{sf_small}/sale_records.parquet")
    rows = staging.where("customer_email IS NOT NULL").collect()
    sources = {}
    for r in rows:
        sources.setdefault(r["customer_email"], set()).add(
            (r["customer_first_name"], r["customer_last_name"], r["customer_age"], r["customer_country"],
             r["customer_postal_code"], r["customer_pet_type"], r["customer_pet_name"], r["customer_pet_breed"]))
    dim = star.dim_customer(staging).collect()
    assert len(dim) == len(sources)
    for d in dim:
        assert d["customer_key"] == xxh64_signed(d["customer_email"])
        attrs = (d["first_name"], d["last_name"], d["age"], d["country"], d["postal_code"], d["pet_type"],
                 d["pet_name"], d["pet_breed"])
        assert attrs in sources[d["customer_email"]]


def test_key_check_reports_and_refuses(spark, sf_small, scratch):
    good = spark.read.parquet(f"{sf_small}/dim_store.parquet")
    bad = good.unionByName(good.limit(2)).unionByName(good.limit(1).withColumn("store_key", F.lit(None).cast("long")))
    report = {r["table_name"]: r for r in checks.key_report({"dim_store": bad, "dim_seller": good.withColumnRenamed(
        "store_key", "seller_key")}).collect()}
    assert (report["dim_store"]["null_keys"], report["dim_store"]["repeated_keys"], report["dim_store"]["ok"]) == (
        1, 2, False)
    assert report["dim_seller"]["ok"]
    with pytest.raises(checks.KeyViolation):
        checks.require_valid_keys({"dim_store": bad})


@pytest.mark.parametrize("repeat", ["NULL", "sales_key", "sales_key + 1"])
def test_generated_keys_are_checked_without_a_shuffle(spark, sf_small, repeat):
    fact = star.fact_sales(spark.read.schema(STAGING).parquet(f"{sf_small}/sale_records.parquet").repartition(3))
    checks.require_generated_keys(fact, "sales_key")
    checks.require_generated_keys(fact.limit(0), "sales_key")
    with pytest.raises(checks.KeyViolation):
        checks.require_generated_keys(fact.unionByName(fact.limit(1).withColumn("sales_key", F.expr(repeat))), "sales_key")
    with pytest.raises(checks.KeyViolation):
        checks.require_generated_keys(fact.withColumn("sales_key", F.expr("sales_key div 2")), "sales_key")


def test_star_write_stops_before_any_table_on_a_bad_key(spark, sf_small, scratch, monkeypatch):
    staging = spark.read.schema(STAGING).parquet(f"{sf_small}/sale_records.parquet")
    original = star.BUILDERS["dim_store"]
    # A store builder that repeats its rows, so the store key is not unique.
    monkeypatch.setitem(star.BUILDERS, "dim_store", lambda s: original(s).unionByName(original(s)))
    root = f"{scratch}/refused-star"
    with pytest.raises(checks.KeyViolation):
        refresh.write_star(staging, root)
    assert not os.path.exists(root)
