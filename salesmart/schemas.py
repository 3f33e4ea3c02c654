"""Table schemas of the three layers: staging, warehouse star and reporting marts.

Every table has one fixed ``StructType``; nothing is inferred.  The staging
column order is the CSV export order, because exports are loaded by position.
"""

from __future__ import annotations

from pyspark.sql import types as T

_STR = T.StringType()
_INT = T.IntegerType()
_LONG = T.LongType()
_DOUBLE = T.DoubleType()
_DATE = T.DateType()
MONEY = T.DecimalType(12, 2)
WEIGHT = T.DecimalType(12, 3)
RATING = T.DecimalType(3, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# The 50 staging columns, in CSV export order.
STAGING_FIELDS: tuple[tuple[str, T.DataType], ...] = (
    ("id", _INT),
    ("customer_first_name", _STR),
    ("customer_last_name", _STR),
    ("customer_age", _INT),
    ("customer_email", _STR),
    ("customer_country", _STR),
    ("customer_postal_code", _STR),
    ("customer_pet_type", _STR),
    ("customer_pet_name", _STR),
    ("customer_pet_breed", _STR),
    ("seller_first_name", _STR),
    ("seller_last_name", _STR),
    ("seller_email", _STR),
    ("seller_country", _STR),
    ("seller_postal_code", _STR),
    ("product_name", _STR),
    ("product_category", _STR),
    ("product_price", MONEY),
    ("product_quantity", _INT),
    ("sale_date", _STR),
    ("sale_customer_id", _INT),
    ("sale_seller_id", _INT),
    ("sale_product_id", _INT),
    ("sale_quantity", _INT),
    ("sale_total_price", MONEY),
    ("store_name", _STR),
    ("store_location", _STR),
    ("store_city", _STR),
    ("store_state", _STR),
    ("store_country", _STR),
    ("store_phone", _STR),
    ("store_email", _STR),
    ("pet_category", _STR),
    ("product_weight", WEIGHT),
    ("product_color", _STR),
    ("product_size", _STR),
    ("product_brand", _STR),
    ("product_material", _STR),
    ("product_description", _STR),
    ("product_rating", RATING),
    ("product_reviews", _INT),
    ("product_release_date", _STR),
    ("product_expiry_date", _STR),
    ("supplier_name", _STR),
    ("supplier_contact", _STR),
    ("supplier_email", _STR),
    ("supplier_phone", _STR),
    ("supplier_address", _STR),
    ("supplier_city", _STR),
    ("supplier_country", _STR),
)
STAGING_COLUMNS: tuple[str, ...] = tuple(name for name, _ in STAGING_FIELDS)

# Staging as loaded from CSV exports: the 50 columns plus the export file name.
LOADED_STAGING = _schema(*STAGING_FIELDS, ("source_file", _STR))

# Staging as delivered by the record feed: also the load time of each record.
STAGING = _schema(*STAGING_FIELDS, ("source_file", _STR), ("ingested_at", T.TimestampNTZType()))

DIM_CUSTOMER = _schema(
    ("customer_key", _LONG), ("customer_email", _STR), ("first_name", _STR), ("last_name", _STR),
    ("age", _INT), ("country", _STR), ("postal_code", _STR), ("pet_type", _STR),
    ("pet_name", _STR), ("pet_breed", _STR),
)
DIM_SELLER = _schema(
    ("seller_key", _LONG), ("seller_email", _STR), ("first_name", _STR), ("last_name", _STR),
    ("country", _STR), ("postal_code", _STR),
)
DIM_STORE = _schema(
    ("store_key", _LONG), ("store_email", _STR), ("store_name", _STR), ("location", _STR),
    ("city", _STR), ("state", _STR), ("country", _STR), ("phone", _STR),
)
DIM_SUPPLIER = _schema(
    ("supplier_key", _LONG), ("supplier_email", _STR), ("supplier_name", _STR),
    ("contact_name", _STR), ("phone", _STR), ("address", _STR), ("city", _STR), ("country", _STR),
)
DIM_PRODUCT = _schema(
    ("product_key", _LONG), ("product_name", _STR), ("category", _STR), ("brand", _STR),
    ("material", _STR), ("color", _STR), ("size", _STR), ("pet_category", _STR),
    ("price", MONEY), ("weight", WEIGHT), ("description", _STR), ("rating", RATING),
    ("reviews", _INT), ("release_date", _DATE), ("expiry_date", _DATE), ("supplier_key", _LONG),
)
DIM_DATE = _schema(
    ("date_key", _INT), ("full_date", _DATE), ("year", _INT), ("quarter", _INT),
    ("month", _INT), ("day", _INT),
)
FACT_SALES = _schema(
    ("sales_key", _LONG), ("date_key", _INT), ("customer_key", _LONG), ("seller_key", _LONG),
    ("store_key", _LONG), ("product_key", _LONG), ("sale_quantity", _INT),
    ("sale_total_price", MONEY), ("sale_customer_id", _INT), ("sale_seller_id", _INT),
    ("sale_product_id", _INT),
)

STAR_SCHEMAS: dict[str, T.StructType] = {
    "dim_customer": DIM_CUSTOMER,
    "dim_seller": DIM_SELLER,
    "dim_store": DIM_STORE,
    "dim_supplier": DIM_SUPPLIER,
    "dim_product": DIM_PRODUCT,
    "dim_date": DIM_DATE,
    "fact_sales": FACT_SALES,
}

# Primary key of every star table.
STAR_KEYS: dict[str, str] = {
    "dim_customer": "customer_key",
    "dim_seller": "seller_key",
    "dim_store": "store_key",
    "dim_supplier": "supplier_key",
    "dim_product": "product_key",
    "dim_date": "date_key",
    "fact_sales": "sales_key",
}

MART_PRODUCTS = _schema(
    ("product_key", _LONG), ("product_name", _STR), ("category", _STR), ("revenue", _DOUBLE),
    ("qty", _LONG), ("avg_rating", _DOUBLE), ("reviews", _LONG),
)
MART_CUSTOMERS = _schema(
    ("customer_key", _LONG), ("customer_email", _STR), ("country", _STR), ("revenue", _DOUBLE),
    ("orders", _LONG), ("avg_check", _DOUBLE),
)
MART_TIME = _schema(
    ("year", _INT), ("month", _INT), ("orders", _LONG), ("revenue", _DOUBLE), ("avg_order", _DOUBLE),
)
MART_STORES = _schema(
    ("store_key", _LONG), ("store_name", _STR), ("city", _STR), ("country", _STR),
    ("orders", _LONG), ("revenue", _DOUBLE), ("avg_check", _DOUBLE),
)
MART_SUPPLIERS = _schema(
    ("supplier_key", _LONG), ("supplier_name", _STR), ("country", _STR), ("revenue", _DOUBLE),
    ("avg_product_price", _DOUBLE),
)
MART_QUALITY = _schema(
    ("product_key", _LONG), ("product_name", _STR), ("rating", _DOUBLE), ("reviews", _LONG),
    ("qty", _LONG), ("revenue", _DOUBLE),
)

MART_SCHEMAS: dict[str, T.StructType] = {
    "mart_products": MART_PRODUCTS,
    "mart_customers": MART_CUSTOMERS,
    "mart_time": MART_TIME,
    "mart_stores": MART_STORES,
    "mart_suppliers": MART_SUPPLIERS,
    "mart_quality": MART_QUALITY,
}

# Storage order of each published mart: the columns it is range-partitioned and sorted by.
MART_SORT_KEYS: dict[str, tuple[str, ...]] = {
    "mart_products": ("product_key",),
    "mart_customers": ("customer_key",),
    "mart_time": ("year", "month"),
    "mart_stores": ("store_key",),
    "mart_suppliers": ("supplier_key",),
    "mart_quality": ("product_key",),
}
