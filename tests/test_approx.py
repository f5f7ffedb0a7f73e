"""Approximate reports stay within their stated error of the exact answers computed in DuckDB."""

from __future__ import annotations

from pricewell.plans import listing_reports as L

from table_comparison import duck


def _within_rank(values, v, p, tol=0.01):
    n = len(values)
    ranks = [i + 1 for i, x in enumerate(values) if x == v]
    return bool(ranks) and min(abs(r - p * n) for r in ranks) <= tol * n + 1


def test_region_deciles(spark, data_dir):
    got = {r.region: r for r in L.region_price_quantiles_approx_table(spark, data_dir).collect()}
    con = duck(data_dir)
    sql = (f"SELECT region, list(p ORDER BY p) FROM (SELECT region, {L.R.money('sold_price')} AS p "
           "FROM house_listings) WHERE p BETWEEN 10000 AND 100000000 GROUP BY region")
    rows = con.execute(sql).fetchall()
    assert len(rows) == len(got)
    for region, ps in rows:
        g = got[region]
        assert g.rows == len(ps)
        for p, v in ((0.1, g.p10), (0.5, g.p50), (0.9, g.p90)):
            assert _within_rank(ps, v, p)


def test_numeric_quartiles(spark, data_dir):
    approx = {r.column_name: r for r in L.describe_numeric_approx_table(spark, data_dir).collect()}
    exact = {r.column_name: r for r in L.describe_numeric_table(spark, data_dir).collect()}
    con = duck(data_dir)
    for c, a in approx.items():
        e = exact[c]
        assert (a["count"], a["min"], a["max"]) == (e["count"], e["min"], e["max"])
        if e["count"]:
            assert abs(a["mean"] - e["mean"]) <= 1e-9 * max(1.0, abs(e["mean"]))
        vals = [v for (v,) in con.execute(
            f"SELECT {c} FROM ({L.CLEAN_LISTINGS_SQL}) WHERE {c} IS NOT NULL ORDER BY {c}").fetchall()]
        for p, v in ((0.25, a.q1), (0.5, a.median), (0.75, a.q3)):
            assert _within_rank(vals, v, p)


def test_distinct_estimates(spark, data_dir):
    got = {r.column_name: r.distinct_estimate for r in L.distinct_values_approx_table(spark, data_dir).collect()}
    con = duck(data_dir)
    for c, est in got.items():
        exact = con.execute(f"SELECT count(DISTINCT {c}) FROM house_listings").fetchone()[0]
        assert abs(est - exact) <= 0.05 * exact
