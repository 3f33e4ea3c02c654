"""Invariants of the star and marts over generated staging rows (hypothesis).

Rows are drawn from small value pools, so keys repeat, attributes conflict and
NULLs and empty strings appear in every key part; the values are made up.
"""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from salesmart.plans import marts, star
from salesmart.schemas import STAGING

EMAILS = st.sampled_from([None, "", "a@x.org", "A@x.org", " a@x.org", "b@x.org"])
NAMES = st.sampled_from([None, "", "Leash", "Bowl", "a||b"])
TEXT = st.sampled_from([None, "", "x", "y"])
DATES = st.sampled_from([None, "", "1/5/2021", "01/05/2021", " 2/29/2020", "2/30/2021", "5/4/21", "12/31/2021 10:00",
                         "2021-01-05", "junk"])
MONEY = st.one_of(st.none(), st.integers(-5000, 50000).map(lambda c: Decimal(c).scaleb(-2)))


@st.composite
def staging_row(draw):
    values = {
        "customer_email": draw(EMAILS), "seller_email": draw(EMAILS), "store_email": draw(EMAILS),
        "supplier_email": draw(EMAILS), "product_name": draw(NAMES), "product_category": draw(TEXT),
        "product_brand": draw(TEXT), "sale_date": draw(DATES), "sale_total_price": draw(MONEY),
        "product_price": draw(MONEY), "sale_quantity": draw(st.one_of(st.none(), st.integers(0, 20))),
        "customer_country": draw(TEXT), "product_rating": draw(st.sampled_from([None, Decimal("4.50")])),
        "id": draw(st.integers(1, 5)),
    }
    values["ingested_at"] = datetime(2022, 1, 1, 0, 0, draw(st.integers(0, 59)))
    values["source_file"] = "generated.csv"
    return tuple(values.get(f.name) for f in STAGING.fields)


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=st.lists(staging_row(), min_size=1, max_size=40))
def test_star_and_mart_invariants(spark, rows):
    staging = spark.createDataFrame(rows, STAGING)
    built = star.build_star(staging)
    for name, key in (("dim_customer", "customer_key"), ("dim_product", "product_key"), ("dim_date", "date_key"),
                      ("fact_sales", "sales_key")):
        df = built[name]
        assert df.select(key).distinct().count() == df.count()
        assert df.where(F.col(key).isNull()).count() == 0

    dated = staging.where(star.parse_us_date("sale_date").isNotNull())
    fact = built["fact_sales"]
    assert fact.count() == dated.count()

    fact_total = fact.agg(F.sum("sale_total_price")).collect()[0][0]
    time_total = marts.mart_time(fact, built["dim_date"]).agg(
        F.sum(F.col("revenue").cast("decimal(38,2)"))).collect()[0][0]
    assert time_total == fact_total

    products = {r["product_key"]: (r["qty"], r["revenue"])
                for r in marts.mart_products(fact, built["dim_product"]).collect()}
    quality = {r["product_key"]: (r["qty"], r["revenue"])
               for r in marts.mart_quality(fact, built["dim_product"]).collect()}
    assert products == quality

    shuffled = staging.repartition(3).orderBy(F.rand(5))
    again = star.build_star(shuffled)
    for name in ("dim_customer", "dim_store", "dim_product", "dim_date"):
        assert sorted(map(tuple, again[name].collect()), key=str) == sorted(map(tuple, built[name].collect()), key=str)
    columns = [c for c in fact.columns if c != "sales_key"]
    assert sorted(map(tuple, again["fact_sales"].select(columns).collect()), key=str) == sorted(
        map(tuple, fact.select(columns).collect()), key=str)
