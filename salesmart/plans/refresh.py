"""Batch refresh chains: staging to star, star to marts, and both in a row.

Every chain reads its inputs, checks what must hold before anything is written,
writes each table anew and then publishes the whole layer in one step, so a failed
write leaves the earlier tables in place.  Later layers are built from the written
tables, which also cuts the lineage between layers.  All plans are deterministic, so
a rerun, or a restart after a stop, gives the same tables.
"""

from __future__ import annotations

from functools import partial

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.plans import marts as mart_plans
from salesmart.plans import star as star_plans
from salesmart.plans.checks import require_generated_keys, require_valid_keys
from salesmart.schemas import MART_SORT_KEYS, STAR_SCHEMAS
from salesmart.sources.sinks import write_all, write_sorted, write_table
from salesmart.sources.versions import new_version_dir, publish_tables, read_layer

STAR_TABLES = ("dim_customer", "dim_seller", "dim_store", "dim_supplier", "dim_product", "dim_date", "fact_sales")
MART_TABLES = ("mart_products", "mart_customers", "mart_time", "mart_stores", "mart_suppliers", "mart_quality")


def read_star(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The star under ``root`` as last published, or its plain tables."""
    return read_layer(spark, root, {name: STAR_SCHEMAS[name] for name in STAR_TABLES})


def write_star(staging: DataFrame, star_root: str) -> dict[str, str]:
    """Build the seven star tables from staging, check their keys, then write and publish them.

    The key check runs before the first write; a NULL or repeated key raises
    and leaves every existing table untouched.
    """
    star = star_plans.build_star(staging)
    # Dimensions are small next to staging: keep them for the write after the check.  The
    # fact is a scan with row-wise steps and is cheaper to recompute than to keep.
    dims = {name: df.persist(StorageLevel.MEMORY_AND_DISK) for name, df in star.items() if name != "fact_sales"}
    try:
        require_valid_keys(dims)
        require_generated_keys(star["fact_sales"], "sales_key")
        tables = {**dims, "fact_sales": date_clustered(star["fact_sales"])}
        folder = new_version_dir(star_root)
        paths = write_all({name: partial(write_table, tables[name], folder, name) for name in STAR_TABLES})
        publish_tables(staging.sparkSession, star_root, paths)
        return paths
    finally:
        for df in dims.values():
            df.unpersist()


def date_clustered(fact: DataFrame) -> DataFrame:
    """The fact sorted by date within each task, with no shuffle.

    Sales arrive mostly in date order, so each file already covers a narrow date
    range; sorting within the file tightens its row groups' min/max statistics,
    which lets date filters skip files and row groups.
    """
    return fact.sortWithinPartitions("date_key")


def publish_marts(star: dict[str, DataFrame], mart_root: str) -> dict[str, str]:
    """Compute the six marts from a star and publish each in its sort-key order."""
    # One scan of the fact for all six marts; the per-key rollup is small and kept for the six writes.
    rollup = mart_plans.fact_rollup(star["fact_sales"]).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        marts = mart_plans.build_marts(star, rollup)
        folder = new_version_dir(mart_root)
        paths = write_all({name: partial(write_sorted, marts[name], folder, name, MART_SORT_KEYS[name])
                           for name in MART_TABLES})
        publish_tables(rollup.sparkSession, mart_root, paths)
        return paths
    finally:
        rollup.unpersist()


def star_summary(spark: SparkSession, star_root: str) -> DataFrame:
    """Rows per written star table."""
    from salesmart.plans.checks import row_counts

    return row_counts(read_star(spark, star_root))


def marts_summary(spark: SparkSession, mart_root: str) -> DataFrame:
    """Rows and revenue per published mart."""
    return mart_plans.mart_summary(read_layer(spark, mart_root, dict.fromkeys(MART_TABLES)))


def nightly_refresh(spark: SparkSession, staging: DataFrame, out_root: str) -> DataFrame:
    """Staging to a written star, then the six marts from the written star.

    Returns rows and revenue per mart.
    """
    star_root, mart_root = f"{out_root}/star", f"{out_root}/marts"
    write_star(staging, star_root)
    publish_marts(read_star(spark, star_root), mart_root)
    return marts_summary(spark, mart_root)


def incremental_refresh(spark: SparkSession, batch: DataFrame, base_dir: str, out_root: str) -> DataFrame:
    """Merge a staging batch into the maintained star, then publish the six marts from it.

    Staging of earlier loads is not needed.  A batch that the star already holds adds
    nothing, and after a stop between the two steps a rerun publishes the missing marts.
    Returns rows and revenue per mart.
    """
    from salesmart.plans.merge import merge_batch

    star_root, mart_root = f"{out_root}/star", f"{out_root}/marts"
    merge_batch(spark, batch, base_dir, star_root)
    publish_marts(read_star(spark, star_root), mart_root)
    return marts_summary(spark, mart_root)


def end_to_end_refresh(spark: SparkSession, exports: DataFrame, out_root: str) -> DataFrame:
    """Raw CSV exports to published marts: quarantining load, star build, mart build.

    Each layer is written and the next one is built from the written table.
    Returns rows and revenue per mart.
    """
    from salesmart.schemas import LOADED_STAGING
    from salesmart.sources.csv_exports import load_with_quarantine

    staging_path, _ = load_with_quarantine(spark, exports, out_root)
    staging = spark.read.schema(LOADED_STAGING).parquet(staging_path)
    return nightly_refresh(spark, staging, out_root)


def _nightly_refresh_sql() -> str:
    from salesmart.functions.dates import us_date_sql

    product = ("coalesce(product_name, '') || '||' || coalesce(product_category, '') || '||' || "
               "coalesce(product_brand, '') || '||' || coalesce(supplier_email, '')")
    return f"""
WITH f AS (
  SELECT *, {us_date_sql('sale_date')} AS d, {product} AS product_nk FROM sale_records),
fact AS (SELECT * FROM f WHERE d IS NOT NULL),
products AS (SELECT DISTINCT product_nk FROM f WHERE product_name IS NOT NULL),
customers AS (SELECT DISTINCT customer_email FROM sale_records WHERE customer_email IS NOT NULL),
stores AS (SELECT DISTINCT store_email FROM sale_records WHERE store_email IS NOT NULL),
suppliers AS (SELECT DISTINCT supplier_email FROM sale_records WHERE supplier_email IS NOT NULL),
per_product AS (SELECT product_nk, any_value(coalesce(supplier_email, '')) AS supplier,
                       sum(sale_total_price) AS r FROM fact WHERE product_nk IN (SELECT product_nk FROM products)
                GROUP BY product_nk),
per_customer AS (SELECT coalesce(customer_email, '') AS k, sum(sale_total_price) AS r FROM fact
                 WHERE coalesce(customer_email, '') IN (SELECT customer_email FROM customers) GROUP BY 1),
per_month AS (SELECT year(d) AS y, month(d) AS m, sum(sale_total_price) AS r FROM fact GROUP BY 1, 2),
per_store AS (SELECT coalesce(store_email, '') AS k, sum(sale_total_price) AS r FROM fact
              WHERE coalesce(store_email, '') IN (SELECT store_email FROM stores) GROUP BY 1),
per_supplier AS (SELECT supplier AS k, sum(r) AS r FROM per_product
                 WHERE supplier IN (SELECT supplier_email FROM suppliers) GROUP BY 1)
SELECT 'mart_products' AS mart_name, CAST(count(*) AS BIGINT) AS row_count,
       CAST(sum(CAST(CAST(r AS DOUBLE) AS DECIMAL(38,2))) AS DOUBLE) AS revenue FROM per_product
UNION ALL SELECT 'mart_customers', count(*), CAST(sum(CAST(CAST(r AS DOUBLE) AS DECIMAL(38,2))) AS DOUBLE) FROM per_customer
UNION ALL SELECT 'mart_time', count(*), CAST(sum(CAST(CAST(r AS DOUBLE) AS DECIMAL(38,2))) AS DOUBLE) FROM per_month
UNION ALL SELECT 'mart_stores', count(*), CAST(sum(CAST(CAST(r AS DOUBLE) AS DECIMAL(38,2))) AS DOUBLE) FROM per_store
UNION ALL SELECT 'mart_suppliers', count(*), CAST(sum(CAST(CAST(r AS DOUBLE) AS DECIMAL(38,2))) AS DOUBLE) FROM per_supplier
UNION ALL SELECT 'mart_quality', count(*), CAST(sum(CAST(CAST(r AS DOUBLE) AS DECIMAL(38,2))) AS DOUBLE) FROM per_product
"""


# Rows and revenue per mart after a refresh from staging (DuckDB equivalent SQL on natural keys).
NIGHTLY_REFRESH_SQL = _nightly_refresh_sql()
