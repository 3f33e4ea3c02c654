"""Staging to star: five entity dimensions, the date dimension and the sales fact.

Each entity dimension holds one row per natural key with a non-NULL key column;
its attributes are taken together from one staging row (see ``pick_survivor``),
preferring the most recently loaded record.  The fact keeps every staging row
with a valid sale date, repeats included, and looks nothing up: its keys are
hashes computed from the row itself, so it is a scan with row-wise steps and no
shuffle.  Sales whose natural key is NULL keep the hash of '' and so join only
a dimension row built from an empty key.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions.dates import calendar_parts, date_key, parse_us_date
from salesmart.functions.keys import entity_key, surrogate_key
from salesmart.operators.relational import pick_survivor, unique_row_ids


@dataclass(frozen=True)
class EntitySpec:
    """How one entity dimension is cut out of staging."""

    table: str
    key: str
    entity: str
    required: str
    columns: tuple[tuple[str, str], ...]  # (output column, staging column)


CUSTOMER = EntitySpec(
    "dim_customer", "customer_key", "customer", "customer_email",
    (("customer_email", "customer_email"), ("first_name", "customer_first_name"),
     ("last_name", "customer_last_name"), ("age", "customer_age"), ("country", "customer_country"),
     ("postal_code", "customer_postal_code"), ("pet_type", "customer_pet_type"),
     ("pet_name", "customer_pet_name"), ("pet_breed", "customer_pet_breed")),
)
SELLER = EntitySpec(
    "dim_seller", "seller_key", "seller", "seller_email",
    (("seller_email", "seller_email"), ("first_name", "seller_first_name"),
     ("last_name", "seller_last_name"), ("country", "seller_country"),
     ("postal_code", "seller_postal_code")),
)
STORE = EntitySpec(
    "dim_store", "store_key", "store", "store_email",
    (("store_email", "store_email"), ("store_name", "store_name"), ("location", "store_location"),
     ("city", "store_city"), ("state", "store_state"), ("country", "store_country"),
     ("phone", "store_phone")),
)
SUPPLIER = EntitySpec(
    "dim_supplier", "supplier_key", "supplier", "supplier_email",
    (("supplier_email", "supplier_email"), ("supplier_name", "supplier_name"),
     ("contact_name", "supplier_contact"), ("phone", "supplier_phone"),
     ("address", "supplier_address"), ("city", "supplier_city"), ("country", "supplier_country")),
)
PRODUCT = EntitySpec(
    "dim_product", "product_key", "product", "product_name",
    (("product_name", "product_name"), ("category", "product_category"), ("brand", "product_brand"),
     ("material", "product_material"), ("color", "product_color"), ("size", "product_size"),
     ("pet_category", "pet_category"), ("price", "product_price"), ("weight", "product_weight"),
     ("description", "product_description"), ("rating", "product_rating"),
     ("reviews", "product_reviews"), ("release_text", "product_release_date"),
     ("expiry_text", "product_expiry_date"), ("supplier_email", "supplier_email")),
)

ENTITY_SPECS: dict[str, EntitySpec] = {s.table: s for s in (CUSTOMER, SELLER, STORE, SUPPLIER, PRODUCT)}


def survivor_preference(staging: DataFrame) -> list[Column]:
    """Which of several conflicting staging rows wins: the latest loaded one."""
    return [F.col(c) for c in ("ingested_at", "source_file", "id") if c in staging.columns]


def _entity_dimension(staging: DataFrame, spec: EntitySpec) -> DataFrame:
    rows = staging.where(F.col(spec.required).isNotNull()).withColumn(spec.key, entity_key(spec.entity))
    return pick_survivor(
        rows,
        spec.key,
        [(out, F.col(src)) for out, src in spec.columns],
        prefer=survivor_preference(staging),
    )


def dim_customer(staging: DataFrame) -> DataFrame:
    """One row per distinct non-NULL customer email (exact string), keyed by its hash."""
    return _entity_dimension(staging, CUSTOMER)


def dim_seller(staging: DataFrame) -> DataFrame:
    """One row per distinct non-NULL seller email."""
    return _entity_dimension(staging, SELLER)


def dim_store(staging: DataFrame) -> DataFrame:
    """One row per distinct non-NULL store email."""
    return _entity_dimension(staging, STORE)


def dim_supplier(staging: DataFrame) -> DataFrame:
    """One row per distinct non-NULL supplier email."""
    return _entity_dimension(staging, SUPPLIER)


def dim_product(staging: DataFrame) -> DataFrame:
    """One row per product natural key among rows with a product name.

    NULL and '' parts of the key are the same product.  Release and expiry dates
    are parsed after the survivor is chosen, so only one text per product is parsed.
    """
    survivors = _entity_dimension(staging, PRODUCT)
    return survivors.select(
        "product_key", "product_name", "category", "brand", "material", "color", "size",
        "pet_category", "price", "weight", "description", "rating", "reviews",
        parse_us_date("release_text").alias("release_date"),
        parse_us_date("expiry_text").alias("expiry_date"),
        surrogate_key("supplier_email").alias("supplier_key"),
    )


def dim_date(staging: DataFrame) -> DataFrame:
    """One row per distinct valid sale date; days without sales are absent."""
    days = (
        staging.select(F.col("sale_date"))
        .distinct()
        .select(parse_us_date("sale_date").alias("full_date"))
        .where(F.col("full_date").isNotNull())
        .distinct()
    )
    return days.select(date_key("full_date").alias("date_key"), "full_date", *calendar_parts("full_date"))


def fact_rows(staging: DataFrame) -> DataFrame:
    """Fact columns for every staging row with a valid sale date, without ``sales_key``."""
    parsed = staging.withColumn("_sale_day", parse_us_date("sale_date")).where(
        F.col("_sale_day").isNotNull()
    )
    return parsed.select(
        date_key("_sale_day").alias("date_key"),
        entity_key("customer").alias("customer_key"),
        entity_key("seller").alias("seller_key"),
        entity_key("store").alias("store_key"),
        entity_key("product").alias("product_key"),
        "sale_quantity",
        "sale_total_price",
        "sale_customer_id",
        "sale_seller_id",
        "sale_product_id",
    )


def fact_sales(staging: DataFrame, first_key: int | Column = 0) -> DataFrame:
    """The sales fact: one row per dated staging row, with unique positive keys above ``first_key``.

    Keys are assigned where the rows are read, each task in a range of its own,
    so the fact never shuffles and needs no extra pass.
    """
    rows = fact_rows(staging)
    keyed = unique_row_ids(rows, first_key, "sales_key")
    return keyed.select(
        "sales_key", "date_key", "customer_key", "seller_key", "store_key", "product_key",
        "sale_quantity", "sale_total_price", "sale_customer_id", "sale_seller_id", "sale_product_id",
    )


def build_star(staging: DataFrame) -> dict[str, DataFrame]:
    """All seven star tables from one staging table."""
    return {name: build(staging) for name, build in BUILDERS.items()}


# The builder of each star table.
BUILDERS = {
    "dim_customer": dim_customer,
    "dim_seller": dim_seller,
    "dim_store": dim_store,
    "dim_supplier": dim_supplier,
    "dim_product": dim_product,
    "dim_date": dim_date,
    "fact_sales": fact_sales,
}


def entity_keys(staging: DataFrame) -> DataFrame:
    """Every natural key seen in staging for the five entities, with its surrogate key.

    NULL parts are made empty first, so a NULL email and '' share one row.
    """
    from salesmart.functions.keys import NATURAL_KEY_COLUMNS, natural_key

    pairs = F.array(*[
        F.struct(F.lit(entity).alias("entity"), natural_key(*cols).alias("natural_key"))
        for entity, cols in NATURAL_KEY_COLUMNS.items()
    ])
    keys = staging.select(F.inline(pairs)).distinct()
    return keys.select("entity", "natural_key", F.xxhash64("natural_key").alias("surrogate_key"))


def _star_row_counts_sql() -> str:
    from salesmart.functions.dates import us_date_sql

    product_key = ("coalesce(product_name, '') || '||' || coalesce(product_category, '') || '||' || "
                   "coalesce(product_brand, '') || '||' || coalesce(supplier_email, '')")
    return f"""
SELECT 'dim_customer' AS table_name, CAST(count(DISTINCT customer_email) AS BIGINT) AS row_count FROM sale_records
UNION ALL SELECT 'dim_seller', count(DISTINCT seller_email) FROM sale_records
UNION ALL SELECT 'dim_store', count(DISTINCT store_email) FROM sale_records
UNION ALL SELECT 'dim_supplier', count(DISTINCT supplier_email) FROM sale_records
UNION ALL SELECT 'dim_product', count(DISTINCT {product_key}) FROM sale_records WHERE product_name IS NOT NULL
UNION ALL SELECT 'dim_date', count(DISTINCT {us_date_sql('sale_date')}) FROM sale_records
UNION ALL SELECT 'fact_sales', count(*) FROM sale_records WHERE ({us_date_sql('sale_date')}) IS NOT NULL
"""


# Rows per star table built from staging (DuckDB equivalent SQL; hashes are not needed to count).
STAR_ROW_COUNTS_SQL = _star_row_counts_sql()
