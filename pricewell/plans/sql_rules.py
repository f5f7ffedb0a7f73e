"""The listing cleaning rules written as DuckDB SQL expressions.

They restate `pricewell.functions.text` in a second engine so that tests can
check every query against an independent SQL statement over the same tables.
"""

from __future__ import annotations


def trim(x: str) -> str:
    return rf"regexp_replace({x}, '^\s+|\s+$', '', 'g')"


def number(x: str) -> str:
    t = trim(x)
    return rf"(CASE WHEN regexp_matches({t}, '^[0-9]+(\.[0-9]+)?$') THEN CAST({t} AS DOUBLE) END)"


def money(x: str) -> str:
    return number(f"regexp_replace({x}, '[$,-]', '', 'g')")


def money_blank(x: str) -> str:
    return rf"regexp_matches(regexp_replace({x}, '[$,-]', '', 'g'), '^\s*$')"


def blank(x: str) -> str:
    return rf"regexp_matches({x}, '^\s*$')"


def area(x: str) -> str:
    n = number(f"regexp_replace({x}, ' sqft| Acres|,', '', 'g')")
    return f"(CASE WHEN coalesce(contains({x}, 'Acres'), false) THEN {n} * 43560.0 ELSE {n} END)"


def sale_date(x: str) -> str:
    t = trim(x)
    return (f"(CASE WHEN regexp_matches({t}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') THEN TRY_CAST({t} AS DATE) "
            f"WHEN regexp_matches({t}, '^[0-9]{{2}}/[0-9]{{2}}/[0-9]{{2}}$') THEN "
            f"TRY_CAST('20' || substr({t}, 7, 2) || '-' || substr({t}, 1, 2) || '-' || substr({t}, 4, 2) AS DATE) END)")


def iso_date(x: str) -> str:
    t = trim(x)
    return f"(CASE WHEN regexp_matches({t}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') THEN TRY_CAST({t} AS DATE) END)"


def whole(x: str) -> str:
    t = trim(x)
    return f"(CASE WHEN regexp_matches({t}, '^[0-9]+$') THEN TRY_CAST({t} AS BIGINT) END)"


def lot_outlier(x: str) -> str:
    a = area(x)
    return f"coalesce({a} < 10 OR {a} > 10000, false)"


def label(price_sql: str, offset: float) -> str:
    return f"(CASE WHEN {price_sql} + {offset} > 0 THEN log10({price_sql} + {offset}) END)"


RAW_COLUMNS = ("id", "address", "sold_price", "sold_on", "summary", "type", "year_built", "heating",
               "cooling", "parking", "lot_size", "bedrooms", "bathrooms", "total_interior_livable_area",
               "region", "zip", "elementary_school_score", "listed_on", "listed_price", "last_sold_on",
               "last_sold_price", "tax_assessed_value", "annual_tax_amount")


def job_rows(job: str, source: str = "house_listings") -> str:
    """SELECT of a price job's labelled, split rows: id, type, region, listed_price text, sold_on, label, split."""
    if job == "baseline":
        offset, start, outlier = 1.0, "2021-01-01", "true"
    else:
        offset, start, outlier = 0.0, "2020-06-01", f"NOT {lot_outlier('lot_size')}"
    lab = label(money("sold_price"), offset)
    d = sale_date("sold_on")
    split = (f"CASE WHEN {d} >= DATE '{start}' AND {d} < DATE '2021-02-15' THEN 'train' "
             f"WHEN {d} >= DATE '2021-02-15' AND {d} < DATE '2021-03-01' THEN 'test' END")
    return (f"SELECT * FROM (SELECT *, {lab} AS label, {d} AS sold_date, {split} AS split FROM {source} "
            f"WHERE {outlier}) WHERE label BETWEEN 4 AND 8 AND split IS NOT NULL")
