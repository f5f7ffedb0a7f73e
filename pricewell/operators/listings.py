"""Cleaning, labelling and splitting of the scraped listings table.

All steps are narrow projections and filters over whole tables; none shuffles
except the two row-identity operators (`count_copies`, `distinct_rows`).
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewell import config
from pricewell.functions import text
from pricewell.operators import columns


# ---------------------------------------------------------------- cleaning

def clean_listings(df: DataFrame) -> DataFrame:
    """Typed copy of the scraped listings: numbers, square feet and dates.

    One output row per input row; unreadable values become NULL.
    """
    cols = [F.col("id")]
    cols += [text.money(c).alias(c) for c in config.ALL_MONEY_COLUMNS]
    cols += [text.area_sqft(raw).alias(out) for raw, out in config.AREA_COLUMNS.items()]
    cols += [text.sale_date("sold_on").alias("sold_on")]
    cols += [text.iso_date(c).alias(c) for c in config.ISO_DATE_COLUMNS]
    cols += [text.whole_number(c).alias(c) for c in config.COUNT_COLUMNS]
    cols += [F.col("type"), F.col("region")]
    return df.select(*cols)


def clean_inputs(df: DataFrame, inputs, keep=("id",)) -> DataFrame:
    """Typed values of the given raw columns by their role (money, area, date, count, text)."""
    cols = [F.col(k) for k in keep]
    for c in inputs:
        if c in config.ALL_MONEY_COLUMNS:
            cols.append(text.money(c).alias(c))
        elif c in config.AREA_COLUMNS:
            cols.append(text.area_sqft(c).alias(config.AREA_COLUMNS[c]))
        elif c == "sold_on":
            cols.append(text.sale_date(c).alias(c))
        elif c in config.ISO_DATE_COLUMNS:
            cols.append(text.iso_date(c).alias(c))
        elif c in config.COUNT_COLUMNS:
            cols.append(text.whole_number(c).alias(c))
        else:
            cols.append(F.col(c))
    return df.select(*cols)


def _rules(names) -> list[tuple[str, Column, Column]]:
    """(raw column, is-blank test, parsed value) for every checked column present."""
    out = []
    for c in config.ALL_MONEY_COLUMNS:
        out.append((c, text.money_is_blank(c), text.money(c)))
    for raw in config.AREA_COLUMNS:
        out.append((raw, text.is_blank(raw), text.area_sqft(raw)))
    out.append(("sold_on", text.is_blank("sold_on"), text.sale_date("sold_on")))
    for c in config.COUNT_COLUMNS:
        out.append((c, text.is_blank(c), text.whole_number(c)))
    present = set(names)
    return [r for r in out if r[0] in present]


def bad_value(raw: str, blank: Column, parsed: Column) -> Column:
    """Present, non-blank text that its rule cannot read."""
    return F.col(raw).isNotNull() & ~blank & parsed.isNull()


def quarantine_bad_values(df: DataFrame, id_col: str = "id") -> DataFrame:
    """One row per (row, unreadable value): id, column_name, raw_value.

    A single pass: each row builds an array of its bad cells, which is
    exploded, so the table is scanned once for all checked columns.
    """
    cells = [
        F.when(bad_value(raw, blank, parsed),
               F.struct(F.lit(raw).alias("column_name"), F.col(raw).alias("raw_value")))
        for raw, blank, parsed in _rules(df.columns)
    ]
    bad = F.filter(F.array(*cells), lambda x: x.isNotNull())
    return (df.select(F.col(id_col), bad.alias("bad"))
              .where(F.size("bad") > 0)
              .select(id_col, F.inline("bad")))


def quality_report(df: DataFrame) -> DataFrame:
    """Per model-job column: rows, nulls, blanks, bad values and out-of-range values."""
    rules = {r[0]: r for r in _rules(df.columns)}
    order = ["sold_price", "listed_price", "tax_assessed_value", "annual_tax_amount",
             "last_sold_price", "total_interior_livable_area", "lot_size", "sold_on",
             "year_built", "bedrooms", "bathrooms"]
    lo, hi = config.LOT_RANGE
    plo, phi = 10 ** config.LABEL_RANGE[0], 10 ** config.LABEL_RANGE[1]
    aggs = [F.count(F.lit(1)).alias("rows")]
    entries = []
    for i, c in enumerate(order):
        _, blank, parsed = rules[c]
        if c == "lot_size":
            oor = text.outside(parsed, lo, hi)
        elif c == "sold_price":
            oor = text.outside(parsed, plo, phi)
        else:
            oor = F.lit(False)
        aggs += [F.count_if(F.col(c).isNull()).alias(f"n{i}"),
                 F.count_if(F.col(c).isNotNull() & blank).alias(f"b{i}"),
                 F.count_if(bad_value(c, blank, parsed)).alias(f"x{i}"),
                 F.count_if(oor).alias(f"o{i}")]
        entries.append(F.struct(F.lit(c).alias("column_name"), F.col("rows"),
                                F.col(f"n{i}").alias("nulls"), F.col(f"b{i}").alias("blanks"),
                                F.col(f"x{i}").alias("bad"), F.col(f"o{i}").alias("out_of_range")))
    return df.agg(*aggs).select(F.inline(F.array(*entries)))


# ------------------------------------------------------------ row identity

def count_copies(df: DataFrame, name: str = "copies") -> DataFrame:
    """One row per distinct row (nulls equal), with how often it occurs.

    Hash aggregation with map-side combine: a row repeated very often is
    collapsed inside each input partition before the shuffle.
    """
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(name)).select(*df.columns, name)


def row_fingerprint(df: DataFrame) -> Column:
    """SHA-256 of an unambiguous JSON encoding of every column of the row."""
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in df.columns])), 256)


def distinct_rows(df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Drop exact repeated rows, keeping only the `keep` columns.

    Rows are compared on all columns through a 256-bit fingerprint, so the
    shuffle carries only the kept columns and the digest instead of every wide
    text column.
    """
    keep = list(df.columns) if keep is None else list(keep)
    if set(keep) == set(df.columns):
        return df.distinct()
    return (df.select(*keep, row_fingerprint(df).alias("_row_fp"))
              .distinct().drop("_row_fp"))


# ----------------------------------------------------- outliers and labels

def lot_outlier(lot_sqft: Column, bounds=config.LOT_RANGE) -> Column:
    """Outlier flag: lot below the lower or above the upper bound; NULL is False."""
    return text.outside(lot_sqft, *bounds)


def with_price_label(df: DataFrame, offset: float, price_col: str = "sold_price",
                     label_range=config.LABEL_RANGE) -> DataFrame:
    """Add `price` (money rule) and `label` = log10(price + offset); keep labels in range."""
    out = columns.computed_once(df, price=text.money(price_col)).withColumn("label", F.log10(F.col("price") + F.lit(float(offset))))
    return columns.filter_range(out, "label", *label_range)


def drop_lot_outliers(df: DataFrame) -> DataFrame:
    lots = columns.computed_once(df, _lot_sqft=text.area_sqft("lot_size"))
    return columns.drop_outside(lots, F.col("_lot_sqft"), *config.LOT_RANGE).drop("_lot_sqft")


def job_rows(df: DataFrame, job: config.PriceJob, sizes: columns.StageSizes | None = None) -> DataFrame:
    """Raw listings reduced to the labelled, split rows of one price job.

    Keeps all raw columns and adds `price`, `label`, `sold_date` and `split`.
    Outlier removal (enriched job) precedes labelling; rows outside both
    windows or without a readable sale date are dropped. `sizes` counts the rows
    after each of these stages.
    """
    watch = sizes.watch if sizes else lambda rows, stage: rows
    df = watch(df, "raw")
    if job.drop_lot_outliers:
        df = watch(drop_lot_outliers(df), "outliers_removed")
    df = watch(with_price_label(df, job.label_offset), "price_filtered")
    df = columns.computed_once(df, sold_date=text.sale_date("sold_on"))
    return watch(columns.time_split(df, "sold_date", job.train_start, job.test_start, job.test_end), "split")


def time_split(df: DataFrame, job: config.PriceJob) -> DataFrame:
    return job_rows(df, job).select("id", "split", F.col("sold_date").alias("sold_on"), "label")
