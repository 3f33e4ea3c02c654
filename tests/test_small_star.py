"""Star and marts built from eight hand-made staging rows, checked value by value.

The rows are made up for the test.  They cover padded and unpadded dates, an
impossible date, case-sensitive emails, NULL and empty key parts, a NULL total
and conflicting attributes.
"""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import pytest

from pyspark.sql import functions as F

from salesmart.plans import marts, reports, star
from salesmart.schemas import STAGING

E = "@example.com"
COLUMNS = ("id sale_date customer_email customer_country seller_email store_email product_name product_category "
           "product_brand supplier_email product_price product_rating product_reviews sale_quantity "
           "sale_total_price ingested_at").split()
ROWS = [
    (1, "1/5/2021", "ann" + E, "US", "sel" + E, "st1" + E, "Leash", "Gear", "Acme", "s1" + E, "10.00", "4.50", 100, 2, "20.00", 1),
    (2, "01/20/2021", "ann" + E, "CA", "sel" + E, "st1" + E, "Leash", "Gear", "Acme", "s1" + E, "12.00", "3.00", 900, 1, "12.00", 2),
    (3, "2/3/2021", "Ann" + E, "US", "sel" + E, "st2" + E, "Bowl", "Gear", "Acme", "s1" + E, "5.00", "4.50", 300, 3, "15.00", 3),
    (4, "2/3/2021", None, "US", None, None, "Leash", "Gear", "Acme", "s2" + E, "11.00", None, None, 1, "11.00", 4),
    (5, "2/30/2021", "bob" + E, "DE", "sel" + E, "st3" + E, "Cage", "Home", "Acme", "s3" + E, "99.00", "5.00", 1, 1, "99.00", 5),
    (6, "12/31/2021", "cy" + E, None, "sel" + E, "st2" + E, None, "Gear", "Acme", "s2" + E, "7.00", "1.00", 5, 1, "7.00", 6),
    (7, "12/31/2021", "cy" + E, None, "sel" + E, "st2" + E, "Ball", "Toy", None, None, "3.00", "2.00", 10, 4, None, 7),
    (8, "1/1/2022", "dee" + E, "FR", "sel" + E, "st1" + E, "Ball", "Toy", "", None, "4.00", "1.00", 20, 2, "8.00", 8),
]


@pytest.fixture(scope="module")
def staging(spark):
    records = []
    for row in ROWS:
        values = dict(zip(COLUMNS, row))
        record = {}
        for field in STAGING.fields:
            v = values.get(field.name)
            if field.name == "ingested_at":
                v = datetime(2022, 1, 10, 0, 0, v)
            elif field.name == "source_file":
                v = "made-up.csv"
            elif v is not None and field.dataType.typeName() == "decimal":
                v = Decimal(v)
            record[field.name] = v
        records.append(tuple(record[f.name] for f in STAGING.fields))
    return spark.createDataFrame(records, STAGING)


@pytest.fixture(scope="module")
def built(staging):
    return star.build_star(staging)


def test_row_counts(built):
    counts = {name: df.count() for name, df in built.items()}
    assert counts == {"dim_customer": 5, "dim_seller": 1, "dim_store": 3, "dim_supplier": 3,
                      "dim_product": 5, "dim_date": 5, "fact_sales": 7}


def test_survivor_is_the_latest_loaded_row(built):
    ann = built["dim_customer"].where("customer_email = 'ann@example.com'").collect()[0]
    assert ann["country"] == "CA"
    leash = built["dim_product"].where("product_name = 'Leash' AND supplier_key = xxhash64('s1@example.com')")
    row = leash.collect()[0]
    assert (row["price"], row["rating"], row["reviews"]) == (Decimal("12.00"), Decimal("3.00"), 900)


def test_fact_keys_are_unique_and_positive(built):
    keys = [r[0] for r in built["fact_sales"].select("sales_key").collect()]
    assert len(set(keys)) == 7 and min(keys) > 0


def _by_name(df, name_col, *cols):
    return sorted(tuple(r[c] for c in (name_col, *cols)) for r in df.collect())


def test_customer_mart(built):
    m = marts.mart_customers(built["fact_sales"], built["dim_customer"])
    assert _by_name(m, "customer_email", "country", "revenue", "orders", "avg_check") == sorted([
        ("Ann" + E, "US", 15.0, 1, 15.0), ("ann" + E, "CA", 32.0, 2, 16.0),
        ("cy" + E, None, 7.0, 2, 3.5), ("dee" + E, "FR", 8.0, 1, 8.0)])


def test_time_mart_holds_every_dated_sale(built):
    m = marts.mart_time(built["fact_sales"], built["dim_date"])
    rows = sorted(tuple(r) for r in m.collect())
    assert rows == [(2021, 1, 2, 32.0, 16.0), (2021, 2, 2, 26.0, 13.0), (2021, 12, 2, 7.0, 3.5),
                    (2022, 1, 1, 8.0, 8.0)]


def test_product_and_quality_marts(built):
    m = marts.mart_products(built["fact_sales"], built["dim_product"])
    got = sorted((r["product_name"], r["revenue"], r["qty"]) for r in m.collect())
    assert got == sorted([("Leash", 32.0, 3), ("Bowl", 15.0, 3), ("Leash", 11.0, 1), ("Ball", 8.0, 6)])
    q = marts.mart_quality(built["fact_sales"], built["dim_product"])
    assert sum(r["revenue"] for r in q.collect()) == 66.0


def test_supplier_mart_weights_price_by_sales(built):
    m = marts.mart_suppliers(built["fact_sales"], built["dim_product"], built["dim_supplier"])
    got = {r["supplier_name"] if r["supplier_name"] else r["supplier_key"]: (r["revenue"], r["avg_product_price"])
           for r in m.collect()}
    values = sorted(got.values())
    # s1: Leash (price 12.00, survivor) twice and Bowl 5.00 once -> 29 / 3.
    assert values == sorted([(47.0, round(29 / 3, 6)), (11.0, 11.0)])


def test_store_mart_and_top_report(built):
    m = marts.mart_stores(built["fact_sales"], built["dim_store"])
    top = reports.top_stores(m).collect()
    assert [(r["orders"], r["revenue"]) for r in top] == [(3, 40.0), (3, 22.0)]


def test_orphan_sales_join_the_empty_email_row(spark, staging):
    variant = staging.withColumn(
        "customer_email", F.when(F.col("id") == 8, "").otherwise(F.col("customer_email")))
    b = star.build_star(variant)
    m = marts.mart_customers(b["fact_sales"], b["dim_customer"]).where("customer_email = ''").collect()
    assert [(r["country"], r["revenue"], r["orders"], r["avg_check"]) for r in m] == [("FR", 19.0, 2, 9.5)]
