"""Load checks over the star: key validation, row counts, orphan keys and mart reconciliation."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.schemas import STAR_KEYS
from salesmart.sources.tables import checkpoint_root


# One task's keys: the first and last, and whether each is larger than the one before.
_RANGE = pa.schema([("first", pa.int64()), ("last", pa.int64()), ("ascending", pa.bool_())])


class KeyViolation(RuntimeError):
    """A star table has a NULL or repeated primary key."""


def _union_all(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def key_report(tables: dict[str, DataFrame], keys: dict[str, str] = STAR_KEYS) -> DataFrame:
    """Per table: rows, NULL keys, key values held by more than one row, and whether all is well.

    Each table costs one aggregation by key (combined map-side); the per-table
    results are one row each and are unioned into a single job.
    """
    parts = []
    for name, df in tables.items():
        key = keys[name]
        per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
        summary = per_key.agg(
            F.sum("_n").alias("row_count"),
            F.sum(F.when(F.col(key).isNull(), F.col("_n")).otherwise(0)).alias("null_keys"),
            F.count(F.when(F.col(key).isNotNull() & (F.col("_n") > 1), 1)).alias("repeated_keys"),
        )
        parts.append(summary.select(
            F.lit(name).alias("table_name"),
            F.coalesce(F.col("row_count"), F.lit(0)).cast("long").alias("row_count"),
            F.coalesce(F.col("null_keys"), F.lit(0)).cast("long").alias("null_keys"),
            F.col("repeated_keys").cast("long").alias("repeated_keys"),
        ))
    report = _union_all(parts)
    return report.withColumn("ok", (F.col("null_keys") == 0) & (F.col("repeated_keys") == 0))


def require_valid_keys(tables: dict[str, DataFrame], keys: dict[str, str] = STAR_KEYS) -> list:
    """Raise ``KeyViolation`` unless every table's key is present and unique; return the report rows."""
    rows = key_report(tables, keys).collect()
    bad = [r for r in rows if not r["ok"]]
    if bad:
        detail = ", ".join(f"{r['table_name']}: {r['null_keys']} NULL, {r['repeated_keys']} repeated"
                           for r in bad)
        raise KeyViolation(f"primary key check failed ({detail}); nothing was written")
    return rows


def require_generated_keys(df: DataFrame, key: str) -> None:
    """Raise ``KeyViolation`` unless the keys that tasks numbered in ascending ranges of their own are unique.

    Each task looks at its keys in order and returns their range, so no row is shuffled: keys
    are unique if they ascend within every task and no two ranges overlap.
    """

    def ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = last = None
        ascending = True
        for batch in batches:
            keys = batch.column(0)
            if keys.null_count:
                ascending = False
            elif len(keys):
                values = keys.to_numpy()
                ascending &= bool((values[1:] > values[:-1]).all()) and (last is None or last < values[0])
                first, last = values[0] if first is None else first, values[-1]
        if first is not None or not ascending:
            yield pa.RecordBatch.from_pylist([{"first": first, "last": last, "ascending": ascending}], _RANGE)

    found = df.select(F.col(key).cast("long")).mapInArrow(ranges, "first long, last long, ascending boolean").collect()
    found.sort(key=lambda r: r["first"] or 0)
    if not all(r["ascending"] for r in found) or any(b["first"] <= a["last"] for a, b in zip(found, found[1:])):
        raise KeyViolation(f"primary key check failed ({key} is NULL or repeated); nothing was written")


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table with its row count, repeats counted."""
    return _union_all([
        df.agg(F.count(F.lit(1)).cast("long").alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count")
        for name, df in tables.items()
    ])


def fact_key_sales(fact: DataFrame) -> DataFrame:
    """Fact rows and exact revenue per (dimension, key) for all five fact keys, in one pass.

    Each fact row is expanded into one row per dimension and combined map-side,
    so one scan of the fact serves every dimension.
    """
    pairs = F.array(*[
        F.struct(F.lit(dim).alias("dimension"), F.col(col).cast("long").alias("key"))
        for dim, col in (("customer", "customer_key"), ("seller", "seller_key"), ("store", "store_key"),
                         ("product", "product_key"), ("date", "date_key"))
    ])
    exploded = fact.select(F.inline(pairs), "sale_total_price")
    return exploded.groupBy("dimension", "key").agg(
        F.count(F.lit(1)).alias("fact_rows"), F.sum("sale_total_price").alias("revenue_exact")
    )


def orphan_fact_keys(
    fact: DataFrame,
    dim_customer: DataFrame,
    dim_seller: DataFrame,
    dim_store: DataFrame,
    dim_product: DataFrame,
    dim_date: DataFrame,
    dim_supplier: DataFrame,
) -> DataFrame:
    """Per dimension: sales whose key has no dimension row, and the revenue they hide.

    NULL keys count as orphans.  For suppliers, a sale counts when its product
    exists but the product's supplier key (possibly NULL) has no supplier row.
    The per-key sales are one pass over the fact, checkpointed (one row per key)
    so that the six checks read them instead of the fact.
    """
    checkpoint_root(fact.sparkSession)
    per_key = fact_key_sales(fact).checkpoint()
    dims = {
        "customer": dim_customer.select(F.col("customer_key").alias("key")),
        "seller": dim_seller.select(F.col("seller_key").alias("key")),
        "store": dim_store.select(F.col("store_key").alias("key")),
        "product": dim_product.select(F.col("product_key").alias("key")),
        "date": dim_date.select(F.col("date_key").cast("long").alias("key")),
    }
    parts = []
    for name, keys in dims.items():
        mine = per_key.where(F.col("dimension") == name)
        parts.append(mine.join(keys, "key", "left_anti").select("dimension", "fact_rows", "revenue_exact"))
    product_sales = per_key.where(F.col("dimension") == "product").select(
        F.col("key").alias("product_key"), "fact_rows", "revenue_exact"
    )
    supplier_orphans = (
        product_sales.join(dim_product.select("product_key", "supplier_key"), "product_key")
        .join(dim_supplier.select("supplier_key"), "supplier_key", "left_anti")
        .select(F.lit("supplier").alias("dimension"), "fact_rows", "revenue_exact")
    )
    parts.append(supplier_orphans)
    orphans = _union_all(parts).groupBy("dimension").agg(
        F.sum("fact_rows").alias("fact_rows"), F.sum("revenue_exact").alias("revenue_exact")
    )
    names = fact.sparkSession.createDataFrame(
        [(d,) for d in ("customer", "seller", "store", "product", "date", "supplier")], "dimension string"
    )
    return names.join(orphans, "dimension", "left").select(
        "dimension",
        F.coalesce(F.col("fact_rows"), F.lit(0)).cast("long").alias("fact_rows"),
        F.col("revenue_exact").cast("double").alias("revenue"),
    )


def mart_reconciliation(fact: DataFrame, marts: dict[str, DataFrame]) -> DataFrame:
    """Each mart's revenue total against the fact total, and the revenue it loses."""
    # One scan of the fact for its exact total, a single value kept as a literal.
    fact_exact = fact.agg(F.sum("sale_total_price").cast("decimal(38,2)")).collect()[0][0]
    totals = _union_all([
        df.agg(F.sum(F.col("revenue").cast("decimal(38,2)")).alias("mart_exact"))
        .select(F.lit(name).alias("mart_name"), "mart_exact")
        for name, df in marts.items()
    ])
    joined = totals.withColumn("fact_exact", F.lit(fact_exact).cast("decimal(38,2)"))
    return joined.select(
        "mart_name",
        F.col("mart_exact").cast("double").alias("mart_revenue"),
        F.col("fact_exact").cast("double").alias("fact_revenue"),
        (F.col("fact_exact") - F.col("mart_exact")).cast("double").alias("missing_revenue"),
    )


# Equivalent SQL (DuckDB) for the checks.

def _key_report_sql() -> str:
    parts = [
        f"""SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(*) FILTER (WHERE {k} IS NULL) AS BIGINT) AS null_keys,
       CAST((SELECT count(*) FROM (SELECT {k} FROM {t} WHERE {k} IS NOT NULL GROUP BY {k} HAVING count(*) > 1))
            AS BIGINT) AS repeated_keys
FROM {t}"""
        for t, k in STAR_KEYS.items()
    ]
    body = "\nUNION ALL\n".join(parts)
    return f"SELECT *, null_keys = 0 AND repeated_keys = 0 AS ok FROM ({body}) r"


CHECK_STAR_KEYS_SQL = _key_report_sql()

LAYER_ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM {t}"
    for t in ("sale_records", "fact_sales", "dim_customer", "dim_product")
)

ORPHAN_FACT_KEYS_SQL = """
SELECT 'customer' AS dimension, CAST(count(*) AS BIGINT) AS fact_rows, CAST(sum(sale_total_price) AS DOUBLE) AS revenue
FROM fact_sales f WHERE NOT EXISTS (SELECT 1 FROM dim_customer d WHERE d.customer_key = f.customer_key)
UNION ALL
SELECT 'seller', count(*), CAST(sum(sale_total_price) AS DOUBLE)
FROM fact_sales f WHERE NOT EXISTS (SELECT 1 FROM dim_seller d WHERE d.seller_key = f.seller_key)
UNION ALL
SELECT 'store', count(*), CAST(sum(sale_total_price) AS DOUBLE)
FROM fact_sales f WHERE NOT EXISTS (SELECT 1 FROM dim_store d WHERE d.store_key = f.store_key)
UNION ALL
SELECT 'product', count(*), CAST(sum(sale_total_price) AS DOUBLE)
FROM fact_sales f WHERE NOT EXISTS (SELECT 1 FROM dim_product d WHERE d.product_key = f.product_key)
UNION ALL
SELECT 'date', count(*), CAST(sum(sale_total_price) AS DOUBLE)
FROM fact_sales f WHERE NOT EXISTS (SELECT 1 FROM dim_date d WHERE d.date_key = f.date_key)
UNION ALL
SELECT 'supplier', count(*), CAST(sum(f.sale_total_price) AS DOUBLE)
FROM fact_sales f JOIN dim_product p ON p.product_key = f.product_key
WHERE NOT EXISTS (SELECT 1 FROM dim_supplier s WHERE s.supplier_key = p.supplier_key)
"""


def _mart_reconciliation_sql() -> str:
    from salesmart.plans.marts import SIX_MARTS_SQL

    totals = "\nUNION ALL\n".join(
        f"SELECT '{name}' AS mart_name, sum(CAST(revenue AS DECIMAL(38,2))) AS mart_exact FROM ({sql}) m_{i}"
        for i, (name, sql) in enumerate(SIX_MARTS_SQL.items())
    )
    return f"""
SELECT mart_name, CAST(mart_exact AS DOUBLE) AS mart_revenue, CAST(fact_exact AS DOUBLE) AS fact_revenue,
       CAST(fact_exact - mart_exact AS DOUBLE) AS missing_revenue
FROM ({totals}) t, (SELECT sum(sale_total_price) AS fact_exact FROM fact_sales) ft
"""


MART_RECONCILIATION_SQL = _mart_reconciliation_sql()
