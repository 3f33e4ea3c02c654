"""Customer history and erasure on rows made up for the tests."""

from __future__ import annotations

import glob
from datetime import date, datetime

from pyspark.sql import functions as F

from salesmart.plans import erasure, refresh
from salesmart.plans.customer_history import customer_history
from salesmart.schemas import STAGING, STAR_SCHEMAS
from salesmart.sources.versions import unused_paths


def test_versions_follow_the_loads(spark):
    def at(day, hour):
        return datetime(2024, 1, day, hour)

    loads = [(at(1, 1), "Ann", 30), (at(1, 1), "Ann", 29), (at(1, 1), None, 1), (at(1, 2), "Ann", 29), (at(1, 3), "Ann", None),
             (at(2, 1), "Ann", None), (at(3, 1), "Ann", 29), (at(3, 1), "Ann", 29), (at(3, 2), None, None), (at(9, 1), None, None)]
    columns = [F.lit(None).cast(f.dataType).alias(f.name) if f.name not in ("ingested_at", "customer_first_name", "customer_age")
               else F.col(f.name).cast(f.dataType) for f in STAGING.fields]
    rows = spark.createDataFrame(loads, "ingested_at timestamp_ntz, customer_first_name string, customer_age int").select(columns)
    rows = rows.withColumn("customer_email", F.lit("")).unionByName(rows)
    found = customer_history(rows).orderBy("valid_from").select("first_name", "age", "valid_from", "valid_to").collect()
    assert [tuple(r) for r in found] == [
        ("Ann", 29, at(1, 1), at(1, 3)), ("Ann", None, at(1, 3), at(3, 1)), ("Ann", 29, at(3, 1), at(3, 2)),
        (None, None, at(3, 2), None)]


def made_up_star(spark, last_sales: list[tuple]) -> dict:
    """A customer for each (key, day of a sale or None), with all personal data filled in."""
    days = sorted({d for _, d in last_sales if d})
    calendar = spark.createDataFrame([(int(d.strftime("%Y%m%d")), d, d.year, 1, d.month, d.day) for d in days], STAR_SCHEMAS["dim_date"])
    customers = [(k, f"secret-{k}@example.com", "F", "L", 40, "DE", "123", "cat", "Tom", "tabby") for k in {k for k, _ in last_sales}]
    facts = [(n, int(d.strftime("%Y%m%d")) if d else None, k, 1, 1, 1, 1, None, 1, 1, 1) for n, (k, d) in enumerate(last_sales)]
    return {"dim_customer": spark.createDataFrame(customers, STAR_SCHEMAS["dim_customer"]), "dim_date": calendar,
            "fact_sales": spark.createDataFrame(facts, STAR_SCHEMAS["fact_sales"])}


def test_no_file_keeps_an_erased_email(spark, scratch):
    star = made_up_star(spark, [(1, date(2024, 12, 31)), (2, date(2022, 1, 1)), (3, date(2022, 1, 2)), (4, None), (4, date(2019, 5, 5))])
    root = f"{scratch}/erasure"
    for _ in range(2):  # the second run starts from the first one's result
        found = erasure.erase_inactive_customers(spark, star, f"{root}/star", f"{root}/marts")
        assert {r["customer_key"]: r["customer_email"] for r in found.collect()} == {
            1: "secret-1@example.com", 2: None, 3: "secret-3@example.com", 4: None}
        assert {tuple(r) for r in found.where("customer_key = 4").collect()} == {(4, None, None, None, 40, "DE", None, "cat", None, "tabby")}
        star["dim_customer"] = found
    assert len(unused_paths(spark, f"{root}/star")) == 1
    stored = spark.read.parquet(*glob.glob(f"{root}/marts/versions/*/mart_customers.parquet"))
    assert {r["customer_email"] for r in stored.collect()} == {"secret-1@example.com", None, "secret-3@example.com"}
    assert stored.agg(F.sum("orders")).first()[0] == 2 * 5


def test_nobody_is_inactive_without_dated_sales(spark):
    star = made_up_star(spark, [(1, None), (2, None)])
    assert erasure.without_inactive_customers(*(star[n] for n in ("dim_customer", "fact_sales", "dim_date"))).where(
        "customer_email IS NULL").isEmpty()
