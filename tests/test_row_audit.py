"""Stage sizes of both price jobs against DuckDB SQL."""

from __future__ import annotations

from pricewell.plans import listing_reports as L

from table_comparison import assert_same_rows, duck


def test_row_audit_matches_sql(spark, data_dir):
    assert_same_rows(L.row_audit_table(spark, data_dir), duck(data_dir), L.ROW_AUDIT_SQL)
