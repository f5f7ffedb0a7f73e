"""Generic column and row operators used to assemble any table's cleaning job.

They take column names and thresholds as arguments, so the same steps serve
tables other than the scraped listings.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricewell.functions import text


def _value(col: str | Column) -> Column:
    return F.col(f"`{col}`") if isinstance(col, str) else col


def _check(df: DataFrame, cols) -> None:
    missing = [c for c in cols if c not in df.columns]
    if missing:
        raise ValueError(f"columns {missing} are not in the table (it has {df.columns})")


def select_columns(df: DataFrame, cols: list[str]) -> DataFrame:
    """Keep `cols` in the given order; a missing name is an error."""
    _check(df, cols)
    return df.select(*[F.col(f"`{c}`") for c in cols])


def drop_columns(df: DataFrame, cols: list[str]) -> DataFrame:
    """Drop `cols`; unlike `DataFrame.drop`, an unknown name is an error."""
    _check(df, cols)
    return df.drop(*cols)


_TYPES = {"string": T.StringType, "double": T.DoubleType, "bigint": T.LongType, "int": T.IntegerType,
          "date": T.DateType, "boolean": T.BooleanType, "timestamp": T.TimestampType,
          "timestamp_ntz": T.TimestampNTZType}


def select_by_type(df: DataFrame, dtype: str) -> list[str]:
    """Names of the columns of one Spark SQL type (no job runs)."""
    cls = _TYPES[dtype]
    return [f.name for f in df.schema.fields if isinstance(f.dataType, cls)]


def replace_columns(df: DataFrame, exprs: dict[str, Column]) -> DataFrame:
    """Overwrite (or add) several columns in one projection."""
    return df.withColumns(exprs)


def computed_once(df: DataFrame, **values: Column) -> DataFrame:
    """The rows with new columns, each computed once per row however many later filters and columns use it.

    A plain new column would be computed again inside every filter on it, which costs
    most of a job's time when it reads text.
    """
    cells = F.struct(*[value.alias(name) for name, value in values.items()])
    return df.select(*[F.col(f"`{c}`") for c in df.columns if c not in values], F.inline(F.array(cells)))


def filter_range(df: DataFrame, col: str | Column, lo: float, hi: float) -> DataFrame:
    """Rows whose value lies in [lo, hi], both ends included; NULL and NaN are dropped."""
    return df.where(text.nan_to_null(_value(col)).between(lo, hi))


def flag_outside(df: DataFrame, col: str | Column, lo: float, hi: float, name: str = "is_outlier") -> DataFrame:
    """Add a never-NULL flag: value below lo or above hi (NULL and NaN are not flagged)."""
    return df.withColumn(name, text.outside(_value(col), lo, hi))


def drop_outside(df: DataFrame, col: str | Column, lo: float, hi: float) -> DataFrame:
    """Remove rows whose value lies outside [lo, hi]; rows with no value are kept."""
    return df.where(~text.outside(_value(col), lo, hi))


def count_flagged(df: DataFrame, flag: Column) -> DataFrame:
    """One row: rows and rows where `flag` is true."""
    return df.agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.coalesce(flag, F.lit(False))).alias("flagged"))


def time_window(ts: Column, train_start: date | None, test_start: date, test_end: date) -> Column:
    """'train' / 'test' for half-open date windows, NULL elsewhere; without a start, training takes all earlier dates."""
    started = F.lit(True) if train_start is None else ts >= F.lit(train_start)
    return (F.when(started & (ts < F.lit(test_start)), F.lit("train"))
             .when((ts >= F.lit(test_start)) & (ts < F.lit(test_end)), F.lit("test")))


def time_split(df: DataFrame, ts: str, train_start: date | None, test_start: date, test_end: date,
               name: str = "split") -> DataFrame:
    """Label rows `train` / `test` by half-open date windows and drop the others."""
    out = df.withColumn(name, time_window(F.col(f"`{ts}`"), train_start, test_start, test_end))
    return out.where(F.col(name).isNotNull())


def strict(value: Column, raw: Column, what: str) -> Column:
    """`value`, or a job failure naming the text when present raw text could not be read.

    Turns a coercing rule into the raising behaviour of `errors='raise'`.
    """
    bad = raw.isNotNull() & ~text.is_blank(raw) & value.isNull()
    return F.when(bad, F.raise_error(F.concat(F.lit(f"unreadable {what}: "), raw))).otherwise(value)


def clean_currency(df: DataFrame, cols, errors: str = "coerce") -> DataFrame:
    """Money text columns to doubles; `errors='raise'` fails on unreadable, non-blank text."""
    exprs = {}
    for c in cols:
        v = text.money(c)
        if errors == "raise":
            v = strict(v, F.regexp_replace(F.col(f"`{c}`"), text.MONEY_STRIP, ""), f"money in {c}")
        exprs[c] = v
    return df.withColumns(exprs)


def normalize_area(df: DataFrame, cols, errors: str = "coerce") -> DataFrame:
    """Area text columns to square feet in place; `errors='raise'` fails on unreadable text."""
    exprs = {}
    for c in cols:
        v = text.area_sqft(c)
        if errors == "raise":
            v = strict(v, F.col(f"`{c}`"), f"area in {c}")
        exprs[c] = v
    return df.withColumns(exprs)


def parse_timestamp(col: Column, formats: list[str]) -> Column:
    """First format that parses the trimmed text, as a zone-less timestamp; NULL if none does."""
    t = text.utrim(col)
    return F.coalesce(*[F.try_to_timestamp(t, F.lit(f)) for f in formats]).cast("timestamp_ntz")


class StageSizes:
    """Rows after each stage of a job, counted while the job writes its result; no scan of their own."""

    def __init__(self) -> None:
        self._seen: dict[str, Observation] = {}

    def watch(self, df: DataFrame, stage: str) -> DataFrame:
        """The same rows, counted as they pass."""
        self._seen[stage] = Observation()
        return df.observe(self._seen[stage], F.count(F.lit(1)).alias("rows"))

    def rows(self) -> dict[str, int]:
        """Rows by stage, once the result is written."""
        return {stage: seen.get.get("rows", 0) for stage, seen in self._seen.items()}
