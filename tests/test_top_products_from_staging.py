"""The report straight from staging against a plain grouping of the staging rows."""

from __future__ import annotations

import pytest

from salesmart import jobs
from salesmart.functions.dates import us_date_sql
from tests.compare import duckdb_rows

# A product is told apart by name, category, brand and supplier, a missing part counting as empty.
PRODUCT_TOTALS_SQL = f"""
SELECT max(product_name) AS product_name, CAST(sum(sale_total_price) FILTER (WHERE d IS NOT NULL) AS DOUBLE) AS revenue,
       CAST(sum(sale_quantity) FILTER (WHERE d IS NOT NULL) AS BIGINT) AS qty
FROM (SELECT *, {us_date_sql("sale_date")} AS d FROM sale_records) r
GROUP BY coalesce(product_name, ''), coalesce(product_category, ''), coalesce(product_brand, ''),
         coalesce(supplier_email, '')
HAVING max(product_name) IS NOT NULL AND count(d) > 0
ORDER BY revenue DESC NULLS LAST LIMIT 10
"""


@pytest.mark.parametrize("tables", ["sf_small", "sf_medium", "odd_dir"])
def test_top_products_match_plain_grouping(spark, request, tables):
    folder = request.getfixturevalue(tables)
    _, expected = duckdb_rows(folder, PRODUCT_TOTALS_SQL)
    got = jobs.top_products_from_staging(spark, folder).collect()
    assert [r["revenue"] for r in got] == [r[1] for r in expected]
    assert sorted((r["product_name"], r["revenue"], r["qty"]) for r in got[:9] if r["revenue"] != got[-1]["revenue"]) == sorted(
        tuple(r) for r in expected[:9] if r[1] != expected[-1][1])
