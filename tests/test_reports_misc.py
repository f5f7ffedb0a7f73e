"""Schema report and feature-kind inference on the listing tables."""

from __future__ import annotations

from pricewell.plans import listing_reports as L
from pricewell.plans import price_jobs as P

from table_comparison import duck


def test_schema_report(spark, data_dir):
    rows = L.schema_report_table(spark, data_dir).collect()
    raw = [(r.position, r.column_name, r.data_type) for r in rows if r.table_name == "raw"]
    con = duck(data_dir)
    want = [(i + 1, name, "bigint" if t == "BIGINT" else "string")
            for i, (name, t) in enumerate(con.execute("SELECT column_name, column_type FROM "
                                                      "(DESCRIBE house_listings)").fetchall())]
    assert raw == want
    clean = {r.column_name: r.data_type for r in rows if r.table_name == "clean"}
    assert clean["sold_price"] == "double" and clean["sold_on"] == "date" and clean["bedrooms"] == "bigint"
    assert clean["type"] == "string" and len(clean) == 16


def test_auto_feature_kinds(spark, data_dir):
    kinds = {r.column_name: r.kind for r in P.auto_features_table(spark, data_dir).collect()}
    assert kinds["sold_on"] == "date" and kinds["listed_on"] == "date"
    assert kinds["listed_price"] == "money" and kinds["annual_tax_amount"] == "money"
    assert kinds["lot_size"] == "area" and kinds["total_interior_livable_area"] == "area"
    assert kinds["bedrooms"] == "number" and kinds["bathrooms"] == "number"
    assert kinds["type"] == "category"
    assert kinds["summary"] == "text" and kinds["address"] == "text"
    assert "heating" not in kinds


def test_auto_feature_fills_are_training_medians(spark, data_dir):
    rows = {r.column_name: r for r in P.auto_features_table(spark, data_dir).collect()}
    assert rows["bedrooms"].fill_value is not None and rows["bedrooms"].fill_value >= 1
    assert rows["type"].levels >= 2 and rows["type"].fill_value is None
