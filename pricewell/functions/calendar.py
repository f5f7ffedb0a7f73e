"""Calendar features of a date column, all native expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = "1970-01-01"


def iso_weekday(d: Column) -> Column:
    """1 for Monday through 7 for Sunday."""
    return (F.weekday(d) + 1).cast("int")


def days_since_epoch(d: Column) -> Column:
    return F.datediff(d, F.lit(EPOCH).cast("date")).cast("int")


def date_parts(d: Column) -> list[Column]:
    """year, month, day, weekday, day_of_year, days_since_epoch (all NULL for a NULL date)."""
    return [F.year(d).alias("year"), F.month(d).alias("month"), F.dayofmonth(d).alias("day"),
            iso_weekday(d).alias("weekday"), F.dayofyear(d).alias("day_of_year"),
            days_since_epoch(d).alias("days_since_epoch")]
