"""CSV exports read as all-text tables.

Every column stays a string (no type inference), quoted values may hold the
delimiter, doubled quotes and line breaks, and the usual missing-value tokens
read as NULL. Parsing is multi-line aware, so each file is one task; a folder
of many files reads in parallel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Field values read as missing (besides the empty field).
NA_TOKENS = ("NA", "N/A", "NaN", "null")


def null_tokens(c: Column, tokens=NA_TOKENS) -> Column:
    """NULL for a missing-value token or an empty field, the text otherwise."""
    return F.when(c.isin(*tokens) | (c == F.lit("")), F.lit(None).cast("string")).otherwise(c)


def read_csv_text(spark: SparkSession, path: str, tokens=NA_TOKENS) -> DataFrame:
    """Read CSV files with a header row; every column as text, missing tokens as NULL.

    All files must have the same columns in the same order; a file that differs stops the job.
    """
    df = (spark.read.option("header", True).option("inferSchema", False).option("multiLine", True)
               .option("enforceSchema", False)
               .option("quote", '"').option("escape", '"').option("mode", "FAILFAST")
               .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
               .csv(path))
    return df.select(*[null_tokens(F.col(f"`{c}`"), tokens).alias(c) for c in df.columns])


def write_csv_text(df: DataFrame, path: str, null_token: str = "NA") -> str:
    """Write a table as CSV files into a new folder: header row, values quoted, quotes doubled, NULL as `null_token`."""
    text = df.select(*[F.col(f"`{c}`").cast("string").alias(c) for c in df.columns])
    (text.write.option("header", True).option("quoteAll", True).option("escape", '"')
         .option("nullValue", null_token).option("ignoreLeadingWhiteSpace", False)
         .option("ignoreTrailingWhiteSpace", False).csv(path))
    return path
