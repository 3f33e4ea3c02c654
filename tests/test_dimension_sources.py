"""Each dimension row takes all its attributes from the right columns of one staging row."""

from __future__ import annotations

import pytest

from salesmart.plans import star
from salesmart.schemas import STAGING
from tests.compare import duckdb_rows

# Dimension column -> staging column.
SOURCES = {
    "dim_seller": {"seller_email": "seller_email", "first_name": "seller_first_name", "last_name": "seller_last_name",
                   "country": "seller_country", "postal_code": "seller_postal_code"},
    "dim_store": {"store_email": "store_email", "store_name": "store_name", "location": "store_location",
                  "city": "store_city", "state": "store_state", "country": "store_country", "phone": "store_phone"},
    "dim_supplier": {"supplier_email": "supplier_email", "supplier_name": "supplier_name",
                     "contact_name": "supplier_contact", "phone": "supplier_phone", "address": "supplier_address",
                     "city": "supplier_city", "country": "supplier_country"},
}


@pytest.mark.parametrize("name", sorted(SOURCES))
@pytest.mark.parametrize("tables", ["sf_small", "odd_dir"])
def test_attributes_come_from_one_staging_row(spark, request, name, tables):
    folder, sources = request.getfixturevalue(tables), SOURCES[name]
    staging = spark.read.schema(STAGING).parquet(f"{folder}/sale_records.parquet")
    built = {tuple(r) for r in star.BUILDERS[name](staging).select(*sources).collect()}
    _, rows = duckdb_rows(folder, f"SELECT DISTINCT {', '.join(sources.values())} FROM sale_records")
    assert built and built <= {tuple(r) for r in rows}
