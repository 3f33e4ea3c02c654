"""Resetting layers of the catalog, whatever their tables held or looked like before."""

from __future__ import annotations

from salesmart.plans.layers import LAYERS, reset_layers
from salesmart.schemas import MART_TIME, STAR_SCHEMAS


def test_every_table_is_new_empty_and_typed(spark, scratch):
    layers = {"new_stg": LAYERS["stg"], "new_dw": STAR_SCHEMAS, "new_marts": {"mart_time": MART_TIME}}
    spark.sql("CREATE NAMESPACE new_dw")
    other = spark.range(3).toDF("wrong_column")
    other.write.saveAsTable("new_dw.dim_date")
    other.write.option("path", f"{scratch}/outside").saveAsTable("new_dw.dim_store")
    spark.sql("CREATE VIEW new_dw.dim_seller AS SELECT 1 AS x")

    first = {(r["layer"], r["table_name"]): r for r in reset_layers(spark, f"{scratch}/layers", layers).collect()}
    assert len(first) == 9
    removed = {name: r["rows_removed"] for (_, name), r in first.items() if r["rows_removed"]}
    assert removed == {"dim_date": 3, "dim_store": 3, "dim_seller": 1}
    for layer, tables in layers.items():
        for name, schema in tables.items():
            table = spark.table(f"{layer}.{name}")
            assert [(f.name, f.dataType) for f in table.schema] == [(f.name, f.dataType) for f in schema]
            assert table.count() == first[layer, name]["row_count"] == 0
    assert "price decimal(12,2)" in first["new_dw", "dim_product"]["column_types"]
    assert spark.read.parquet(f"{scratch}/outside").count() == 3
    kept = [t.name for t in spark.catalog.listTables("new_dw") if t.name.startswith("dim_date_before_")]
    assert len(kept) == 1 and spark.table(f"new_dw.{kept[0]}").count() == 3

    spark.table("new_dw.dim_date").write.insertInto("new_dw.dim_date")
    again = reset_layers(spark, f"{scratch}/layers", layers).collect()
    assert {r["rows_removed"] for r in again} == {0}
