"""Runnable jobs: each reads the tables it needs from a table directory and returns a DataFrame.

Every function takes ``(spark, tables_dir)``, where ``tables_dir`` holds one
Parquet table per name (``sale_records.parquet``, ``fact_sales.parquet``, ...).
Jobs that write tables put them under the session's output root (see
``salesmart.sources.tables.output_root``) and return a summary of what they wrote.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from salesmart.plans import analytics, anomalies, checks, cross_selling, marts, reports, staging_audit, star, stock
from salesmart.plans import cube, customer_documents, customer_history, email_recovery, erasure, merge, persons, refresh, win_back
from salesmart.schemas import LOADED_STAGING, STAGING, STAR_SCHEMAS
from salesmart.sources import csv_exports
from salesmart.sources.sinks import write_table
from salesmart.sources.tables import checkpoint_root, location_tag, output_root, read_table, table_path
from salesmart.sources.versions import new_version_dir, publish_tables, read_layer
from salesmart.streaming import records as records_stream


def _staging(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "sale_records", STAGING)


def _star(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, tables_dir, n, STAR_SCHEMAS[n]) for n in names]


# Star builders over staging ---------------------------------------------------------------

def _build_one(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Build one star table from staging, check its key, write it, and return the written table."""
    built = star.BUILDERS[name](_staging(spark, tables_dir))
    try:
        if name == "fact_sales":
            checks.require_generated_keys(built, "sales_key")
        else:
            # A dimension is small next to staging: keep it for the write after the key check.
            built = built.persist(StorageLevel.MEMORY_AND_DISK)
            checks.require_valid_keys({name: built})
        stored = refresh.date_clustered(built) if name == "fact_sales" else built
        root = f"{output_root(spark)}/star"
        path = write_table(stored, new_version_dir(root), name)
        publish_tables(spark, root, {name: path})
    finally:
        built.unpersist()
    return spark.read.parquet(path)


def build_dim_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer dimension from staging: one row per exact email, from its latest record; written, then returned."""
    return _build_one(spark, tables_dir, "dim_customer")


def build_dim_seller(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seller dimension from staging: one row per exact seller email; written, then returned."""
    return _build_one(spark, tables_dir, "dim_seller")


def build_dim_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store dimension from staging: one row per exact store email, with its address; written, then returned."""
    return _build_one(spark, tables_dir, "dim_store")


def build_dim_supplier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Supplier dimension from staging: one row per exact supplier email, with its contact; written, then returned."""
    return _build_one(spark, tables_dir, "dim_supplier")


def build_dim_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product dimension from staging: one row per name, category, brand and supplier email, with parsed dates."""
    return _build_one(spark, tables_dir, "dim_product")


def build_dim_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar of the valid sale dates seen in staging, keyed yyyymmdd; written, then returned."""
    return _build_one(spark, tables_dir, "dim_date")


def build_fact_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales fact from staging: every record with a valid sale date, with hashed keys; written, then returned."""
    return _build_one(spark, tables_dir, "fact_sales")


def build_star(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All seven star tables from staging, key-checked then written; rows per table."""
    root = f"{output_root(spark)}/star"
    refresh.write_star(_staging(spark, tables_dir), root)
    return refresh.star_summary(spark, root)


def build_customer_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer dimension with every version of a customer's attributes and when it held; written, then returned."""
    root = f"{output_root(spark)}/star"
    path = write_table(customer_history.customer_history(_staging(spark, tables_dir)), new_version_dir(root), "dim_customer_history")
    publish_tables(spark, root, {"dim_customer_history": path})
    return spark.read.parquet(path)


def entity_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lookup table of every natural key in staging for the five entities, with its surrogate key."""
    return star.entity_keys(_staging(spark, tables_dir))


# Marts over the warehouse star ------------------------------------------------------------

def mart_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue, units, rating and reviews per sold product."""
    return marts.mart_products(*_star(spark, tables_dir, "fact_sales", "dim_product"))


def mart_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue, orders and average check per customer."""
    return marts.mart_customers(*_star(spark, tables_dir, "fact_sales", "dim_customer"))


def mart_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders, revenue and average order per calendar month."""
    return marts.mart_time(*_star(spark, tables_dir, "fact_sales", "dim_date"))


def mart_stores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders, revenue and average check per store."""
    return marts.mart_stores(*_star(spark, tables_dir, "fact_sales", "dim_store"))


def mart_suppliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue and sales-weighted product price per supplier, reached through the product."""
    return marts.mart_suppliers(*_star(spark, tables_dir, "fact_sales", "dim_product", "dim_supplier"))


def mart_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rating, reviews, units and revenue per sold product."""
    return marts.mart_quality(*_star(spark, tables_dir, "fact_sales", "dim_product"))


def mart_sellers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders, revenue and average check per seller, the mart the seller dimension otherwise lacks."""
    return marts.mart_sellers(*_star(spark, tables_dir, "fact_sales", "dim_seller"))


def mart_customers_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The customer mart with NULL text as '' and NULL numbers as 0, for sinks that reject NULLs."""
    return marts.mart_customers_strict(*_star(spark, tables_dir, "fact_sales", "dim_customer"))


def _warehouse_marts(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """The six marts over the given star, sharing one checkpointed fact rollup."""
    star_tables = {name: read_table(spark, tables_dir, name, STAR_SCHEMAS[name]) for name in refresh.STAR_TABLES}
    checkpoint_root(spark)
    rollup = marts.fact_rollup(star_tables["fact_sales"]).checkpoint()
    return marts.build_marts(star_tables, rollup)


def build_marts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The six marts from the warehouse star, each published in sort-key order; rows and revenue per mart."""
    root = f"{output_root(spark)}/marts"
    refresh.publish_marts(refresh.read_star(spark, tables_dir), root)
    return refresh.marts_summary(spark, root)


# Reports ----------------------------------------------------------------------------------

def top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten products with the most revenue."""
    return reports.top_products(mart_products(spark, tables_dir))


def top_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten customers with the most revenue."""
    return reports.top_customers(mart_customers(spark, tables_dir))


def top_stores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five stores with the most revenue."""
    return reports.top_stores(mart_stores(spark, tables_dir))


def top_suppliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five suppliers with the most revenue."""
    return reports.top_suppliers(mart_suppliers(spark, tables_dir))


def top_rated_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best-rated sold products, more reviews first among equal ratings."""
    return reports.top_rated_products(mart_quality(spark, tables_dir))


def monthly_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every month with sales, oldest first."""
    return reports.monthly_trend(mart_time(spark, tables_dir))


def monthly_yoy_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each month's revenue next to the same month a year earlier, with the growth rate."""
    return reports.monthly_yoy_growth(mart_time(spark, tables_dir))


def store_rank_in_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each store's revenue rank within its country."""
    return reports.store_rank_in_country(mart_stores(spark, tables_dir))


def top_products_from_staging(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw staging to the top-ten product report in one plan, without writing the star."""
    staging = _staging(spark, tables_dir)
    fact = star.fact_rows(staging)
    return reports.top_products(marts.mart_products(fact, star.dim_product(staging)))


# Analytics --------------------------------------------------------------------------------

def country_year_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue, orders and distinct customers per customer country and year."""
    return analytics.country_year_revenue(*_star(spark, tables_dir, "fact_sales", "dim_customer", "dim_date"))


def customer_rfm(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recency, frequency and monetary value per customer."""
    return analytics.customer_rfm(*_star(spark, tables_dir, "fact_sales", "dim_customer", "dim_date"))


def customer_cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly cohorts by first purchase and how many of each buy again in later months."""
    return analytics.customer_cohort_retention(
        *_star(spark, tables_dir, "fact_sales", "dim_customer", "dim_date"))


def customer_segments_kmeans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer segments by k-means over recency, frequency and monetary value."""
    return analytics.customer_segments_kmeans(
        *_star(spark, tables_dir, "fact_sales", "dim_customer", "dim_date"))


def store_monthly_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue and orders per store and calendar month."""
    return analytics.store_monthly_revenue(*_star(spark, tables_dir, "fact_sales", "dim_store", "dim_date"))


def monthly_revenue_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue forecast for each store's next three months from its monthly trend."""
    return analytics.monthly_revenue_forecast(*_star(spark, tables_dir, "fact_sales", "dim_store", "dim_date"))


def category_quarter_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue and units per product category and quarter, with each category's share."""
    return analytics.category_quarter_revenue(*_star(spark, tables_dir, "fact_sales", "dim_product", "dim_date"))


def expired_product_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products sold after their expiry date: how often, from when, and for how much."""
    return analytics.expired_product_sales(*_star(spark, tables_dir, "fact_sales", "dim_product", "dim_date"))


def supplier_catalog_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per supplier: catalogue size, list-price mean, sold products and sales-weighted price."""
    fact, product, supplier = _star(spark, tables_dir, "fact_sales", "dim_product", "dim_supplier")
    return analytics.supplier_catalog_summary(product, supplier, fact)


def refund_share_by_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refunds per store and month: count, amount and share of orders."""
    return analytics.refund_share_by_store(*_star(spark, tables_dir, "fact_sales", "dim_store", "dim_date"))


def seller_store_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders and revenue per seller and store pair."""
    return analytics.seller_store_matrix(*_star(spark, tables_dir, "fact_sales", "dim_seller", "dim_store"))


def customer_lifetime_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer: revenue to date, first and last purchase, purchase days and mean gap."""
    return analytics.customer_lifetime_value(*_star(spark, tables_dir, "fact_sales", "dim_customer", "dim_date"))


def product_affinity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of products that the same customer bought in the same month, with support."""
    return cross_selling.product_affinity(
        *_star(spark, tables_dir, "fact_sales", "dim_customer", "dim_product", "dim_date"))


def recommend_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten products for every customer that they haven't bought yet, learned from all purchases."""
    return cross_selling.recommend_products(*_star(spark, tables_dir, "fact_sales", "dim_customer", "dim_product"))


def sales_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders, customers and revenue by year, store country and product category, with every subtotal."""
    return cube.sales_cube(*_star(spark, tables_dir, "fact_sales", "dim_date", "dim_store", "dim_product"))


def stores_sharing_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store names used by several stores, with their cities, so reports never group by name."""
    return analytics.stores_sharing_names(*_star(spark, tables_dir, "dim_store"))


def sales_enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every sale with its date, customer, store, product and supplier attributes, for analysts."""
    return analytics.sales_enriched(*_star(
        spark, tables_dir, "fact_sales", "dim_date", "dim_customer", "dim_store", "dim_product", "dim_supplier"))


def approx_monthly_distinct_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct buying customers per month, estimated with HyperLogLog++, with exact orders."""
    return analytics.approx_monthly_distinct_customers(*_star(spark, tables_dir, "fact_sales", "dim_date"))


def approx_store_total_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of sale totals per store, from quantile sketches."""
    return analytics.approx_store_total_quantiles(*_star(spark, tables_dir, "fact_sales", "dim_store"))


def approx_top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products with at least one percent of all sales rows, with their row counts."""
    return analytics.approx_top_products(*_star(spark, tables_dir, "fact_sales"))


# Load checks ------------------------------------------------------------------------------

def check_star_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, NULL keys and repeated keys of the seven star tables, and whether each is valid."""
    return checks.key_report(
        {name: read_table(spark, tables_dir, name, STAR_SCHEMAS[name]) for name in refresh.STAR_TABLES})


def layer_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts of staging, the fact, the customer and the product dimension, as a load check."""
    return checks.row_counts({
        "sale_records": read_table(spark, tables_dir, "sale_records"),
        "fact_sales": read_table(spark, tables_dir, "fact_sales"),
        "dim_customer": read_table(spark, tables_dir, "dim_customer"),
        "dim_product": read_table(spark, tables_dir, "dim_product"),
    })


def orphan_fact_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per dimension: sales whose key has no dimension row, and the revenue that hides."""
    return checks.orphan_fact_keys(*_star(
        spark, tables_dir, "fact_sales", "dim_customer", "dim_seller", "dim_store", "dim_product", "dim_date",
        "dim_supplier"))


def mart_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each mart's revenue total against the fact total, and what the mart loses."""
    fact = read_table(spark, tables_dir, "fact_sales", STAR_SCHEMAS["fact_sales"])
    return checks.mart_reconciliation(fact, _warehouse_marts(spark, tables_dir))


# Staging audits ---------------------------------------------------------------------------

def staging_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per staging column: rows, NULLs and empty strings."""
    return staging_audit.staging_null_profile(_staging(spark, tables_dir))


def repeated_staging_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staging records loaded more than once, with their number of copies."""
    return staging_audit.repeated_staging_records(_staging(spark, tables_dir))


def conflicting_customer_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer emails whose staging rows disagree, with the attributes that do."""
    return staging_audit.conflicting_customer_attributes(_staging(spark, tables_dir))


def unparsed_sale_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sale-date texts that are not valid dates, with the records each keeps out of the fact."""
    return staging_audit.unparsed_sale_dates(_staging(spark, tables_dir))


def parse_date_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct date text of staging, parsed to a date and yyyymmdd key."""
    return staging_audit.parse_date_texts(_staging(spark, tables_dir))


def customer_email_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Emails equal after trimming and lower-casing, which exact keys count as several customers."""
    return staging_audit.customer_email_variants(_staging(spark, tables_dir))


def customer_identity_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer emails grouped into people by spelling or by shared name and postal code."""
    return staging_audit.customer_identity_clusters(_staging(spark, tables_dir))


def unify_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One customer per person instead of per email, with their sales; written, then sales per person returned."""
    return persons.unify_customers(spark, _staging(spark, tables_dir), f"{output_root(spark)}/persons")


def recover_missing_emails(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write staging with missing emails filled in from records of the same entity; returns the filled ones."""
    filled, recovered = email_recovery.recover_emails(_staging(spark, tables_dir))
    root = f"{output_root(spark)}/recovered"
    publish_tables(spark, root, {"sale_records": write_table(filled, new_version_dir(root), "sale_records")})
    return recovered


def late_loads_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per export file: dated records, those loaded too late for the daily figures, longest delay."""
    return staging_audit.late_loads_by_file(_staging(spark, tables_dir))


def staging_total_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per export file: missing, negative and inconsistent sale totals, and the exact total."""
    return staging_audit.staging_total_audit(_staging(spark, tables_dir))


def product_price_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products whose staging records carry more than one list price, with the range."""
    return staging_audit.product_price_drift(_staging(spark, tables_dir))


def stock_cover(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product: last known stock, recent sales, and for how many days the stock lasts."""
    return stock.stock_cover(_staging(spark, tables_dir))


# CSV exports ------------------------------------------------------------------------------

def _exports(spark: SparkSession, tables_dir: str, name: str = "sale_csv_files") -> DataFrame:
    return read_table(spark, tables_dir, name).select("file_name", "body")


def reload_staging(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-or-nothing load of the cleaned CSV exports; fails, leaving staging untouched, on any bad record."""
    root = f"{output_root(spark)}/loaded"
    path = csv_exports.reload_staging(spark, _exports(spark, tables_dir, "clean_csv_files"), root)
    return spark.read.schema(LOADED_STAGING).parquet(path)


def load_staging_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CSV load that quarantines bad records; returns the loaded staging rows."""
    root = f"{output_root(spark)}/quarantined"
    staging_path, _ = csv_exports.load_with_quarantine(spark, _exports(spark, tables_dir), root)
    return spark.read.schema(LOADED_STAGING).parquet(staging_path)


def store_day_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store days with revenue far outside the store's usual range, with that range."""
    return anomalies.store_day_anomalies(_staging(spark, tables_dir))


def end_to_end_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CSV exports to staging (with quarantine) to star to marts; rows and revenue per mart."""
    return refresh.end_to_end_refresh(spark, _exports(spark, tables_dir), f"{output_root(spark)}/end_to_end")


# Erasure ----------------------------------------------------------------------------------

def erase_inactive_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer dimension and mart without personal data of customers inactive for three years; written, then returned.

    The given tables stay as they are; the erased ones are published under the output root.
    """
    root = f"{output_root(spark)}/erased/{location_tag(tables_dir)}"
    return erasure.erase_inactive_customers(spark, refresh.read_star(spark, tables_dir), f"{root}/star", f"{root}/marts")


def export_customer_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers with their purchases as JSON documents; written, then returned."""
    star_tables = refresh.read_star(spark, tables_dir)
    return customer_documents.export_customer_documents(spark, star_tables, f"{output_root(spark)}/documents")


def repurchase_probability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer: last purchase, number of purchases, and how likely another one is within 90 days."""
    return win_back.repurchase_probability(*_star(spark, tables_dir, "fact_sales", "dim_customer", "dim_date"))


# Incremental merge ------------------------------------------------------------------------

def merge_batch_into_star(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge all of staging, as one batch, into the warehouse star; returns the merged customer dimension.

    The maintained star lives under the output root; before the first merge it
    starts from the star tables in ``tables_dir``.  A rerun adds nothing twice.
    """
    star_root = f"{output_root(spark)}/merged_star/{location_tag(tables_dir)}"
    merge.merge_batch(spark, _staging(spark, tables_dir), tables_dir, star_root)
    return read_layer(spark, star_root, {"dim_customer": STAR_SCHEMAS["dim_customer"]})["dim_customer"]


def incremental_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge all of staging into the warehouse star and bring the six marts up to date; rows and revenue per mart.

    The maintained star and marts lie under the output root, as for ``merge_batch_into_star``.
    """
    root = f"{output_root(spark)}/incremental/{location_tag(tables_dir)}"
    return refresh.incremental_refresh(spark, _staging(spark, tables_dir), tables_dir, root)


# Streaming jobs over the sale-record feed -------------------------------------------------

def _records(tables_dir: str) -> str:
    return table_path(tables_dir, "sale_records")


def stream_staging_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streams arriving records into staging, each distinct record once; returns staging."""
    return records_stream.run_staging_ingest(spark, _records(tables_dir))


def stream_fact_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streams arriving records into fact rows, exactly once across restarts; returns the fact."""
    return records_stream.run_fact_append(spark, _records(tables_dir))


def stream_monthly_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keeps the monthly mart current as records arrive, late sales included; returns it."""
    return records_stream.run_monthly_revenue(spark, _records(tables_dir))


def stream_store_daily_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily revenue per store from on-time records, late ones set aside; returns every day."""
    return records_stream.run_store_daily_revenue(spark, _records(tables_dir))


def stream_late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sale month, records arriving too late for the daily figures; returns the table."""
    return records_stream.run_late_arrivals(spark, _records(tables_dir))


def stream_new_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers when first seen in the feed, with first load, first sale day and records."""
    return records_stream.run_new_customers(spark, _records(tables_dir))


def stream_top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A live top ten of products by revenue as records arrive; returns the current list."""
    return records_stream.run_top_products(spark, _records(tables_dir))


# Refresh chains ---------------------------------------------------------------------------

def nightly_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staging to a written star to published marts; rows and revenue per mart."""
    return refresh.nightly_refresh(spark, _staging(spark, tables_dir), f"{output_root(spark)}/nightly")
