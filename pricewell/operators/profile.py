"""Column profiles: null counts, text and numeric summaries, schema and sparsity.

Each profile is one aggregation pass whose single wide result row is turned
into one row per column with `inline`, so these profiles read a table once. The
text summary counts values, whose number grows with the table, column by column.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricewell import config, storage
from pricewell.operators.columns import select_by_type
from pricewell.operators.joins import broadcast_if_small


def _per_column(df: DataFrame, aggs: list, entries: list) -> DataFrame:
    return df.agg(*aggs).select(F.inline(F.array(*entries)))


def null_counts(df: DataFrame) -> DataFrame:
    """position, column_name, nulls, rows for every column, in table order."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    entries = []
    for i, c in enumerate(df.columns):
        aggs.append(F.count_if(F.col(f"`{c}`").isNull()).alias(f"_n{i}"))
        entries.append(F.struct(F.lit(i + 1).alias("position"), F.lit(c).alias("column_name"),
                                F.col(f"_n{i}").alias("nulls"), F.col("_rows").alias("rows")))
    return _per_column(df, aggs, entries)


def sparse_columns(df: DataFrame, max_null_share: float = config.SPARSE_NULL_SHARE) -> DataFrame:
    """Null share per raw column and whether it is kept (null count not above the share)."""
    nc = null_counts(df)
    return nc.select(
        "column_name", "position", F.col("nulls").alias("null_count"), "rows",
        (F.col("nulls") / F.col("rows")).alias("null_share"),
        (~(F.col("nulls") > F.col("rows") * F.lit(max_null_share))).alias("kept"))


def kept_columns(df: DataFrame, max_null_share: float = config.SPARSE_NULL_SHARE) -> list[str]:
    """Columns that survive the sparsity rule, in table order (one small result row)."""
    rows = sparse_columns(df, max_null_share).where("kept").select("column_name", "position").collect()
    return [r.column_name for r in sorted(rows, key=lambda r: r.position)]


HEAD = 32
"""Characters of a value that are shuffled with its digest, to tell equally frequent values apart."""


def _values(df: DataFrame, cols: list[str]) -> DataFrame:
    """(column_name, value) of every value, each column read by tasks of its own."""
    cells = [df.select(F.lit(c).alias("column_name"), F.col(f"`{c}`").alias("value")) for c in cols]
    return reduce(DataFrame.union, cells).where(F.col("value").isNotNull())


def describe_text(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """count, distinct, top (ties: smallest value) and freq for each text column.

    Values are counted by 128-bit digests, so whole texts are not shuffled. A task
    reads one column of its part of the table, as it holds that part's different
    digests in memory. Only values that are as frequent as any and start like the
    smallest of those are then read again for `top`, and each task passes on its
    smallest. Columns with no values still get a row.
    """
    spark = df.sparkSession
    cols = cols or select_by_type(df, "string")
    long = _values(df, cols).withColumns({"a": F.xxhash64("value"), "b": F.xxhash64(F.lit(1), "value")})
    counts = long.groupBy("column_name", "a", "b", F.substring("value", 1, HEAD).alias("head")).agg(F.count(F.lit(1)).alias("n"))
    counts = storage.stage(counts, f"{storage.scratch_folder(spark, 'describe_text')}/counts")
    # One summary row per column: as long as the table is wide, a proven-small broadcast.
    summary = F.broadcast(counts.groupBy("column_name").agg(
        F.sum("n").alias("count"), F.count(F.lit(1)).alias("distinct"), F.max("n").alias("freq"),
        F.min(F.struct(-F.col("n"), "head"))["head"].alias("first")))
    best = (counts.join(summary, "column_name").where((F.col("n") == F.col("freq")) & (F.col("head") == F.col("first")))
            .select("column_name", "a", "b"))
    top = long.join(broadcast_if_small(best), ["column_name", "a", "b"]).groupBy("column_name").agg(F.min("value").alias("top"))
    all_cols = spark.createDataFrame([(c, i) for i, c in enumerate(cols)], "column_name string, _pos int")
    return (all_cols.join(summary, "column_name", "left").join(F.broadcast(top), "column_name", "left")
                    .select("column_name",
                            F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
                            F.coalesce("distinct", F.lit(0)).cast("bigint").alias("distinct"),
                            "top", F.col("freq").cast("bigint").alias("freq")))


_NUMERIC = (T.DoubleType, T.FloatType, T.LongType, T.IntegerType, T.ShortType, T.DecimalType)


def numeric_columns(df: DataFrame, exclude=("id",)) -> list[str]:
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, _NUMERIC) and f.name not in exclude]


def describe_numeric(df: DataFrame, cols: list[str] | None = None, exact: bool = True,
                     accuracy: int = 10000) -> DataFrame:
    """count, mean, std (n-1), min, q1, median, q3, max per numeric column.

    `exact=True` interpolates quartiles between order statistics (position
    p(n-1)) by the exact ranks of `operators.quantiles`;
    `exact=False` uses the bounded-memory quantile sketch alone, with rank
    error about 1/accuracy. Both start from one unpivot of the columns.
    """
    from pricewell.operators.quantiles import exact_quantiles
    cols = cols or numeric_columns(df)
    cells = [F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast("double").alias("v")) for c in cols]
    long = df.select(F.inline(F.array(*cells)))
    stats = {"mean": F.avg, "std": F.stddev_samp, "min": F.min, "max": F.max}
    names = ["q1", "median", "q3"]
    ps = [0.25, 0.5, 0.75]
    if exact:
        q = exact_quantiles(long, ["column_name"], "v", ps, names=names, value_aggs=stats)
    else:
        x = F.nanvl(F.col("v"), F.lit(None).cast("double"))
        q = long.groupBy("column_name").agg(
            F.count(x).alias("n"), *[fn(x).alias(k) for k, fn in stats.items()],
            F.percentile_approx(x, ps, accuracy).cast("array<double>").alias("_q")).select(
            "column_name", "n", *stats, *[F.col("_q")[i].alias(nm) for i, nm in enumerate(names)])
    all_cols = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    return all_cols.join(F.broadcast(q), "column_name", "left").select(
        "column_name", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("count"),
        "mean", "std", "min", "q1", "median", "q3", "max")


def distinct_estimates(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct-value estimate per column (standard error `rsd`)."""
    aggs, entries = [], []
    for i, c in enumerate(df.columns):
        aggs.append(F.approx_count_distinct(F.col(f"`{c}`"), rsd).alias(f"d{i}"))
        entries.append(F.struct(F.lit(c).alias("column_name"),
                                F.col(f"d{i}").cast("bigint").alias("distinct_estimate")))
    return _per_column(df, aggs, entries)


def schema_rows(df: DataFrame, table_name: str) -> list[tuple]:
    """(table_name, position, column_name, data_type) from a DataFrame's schema; no job runs."""
    return [(table_name, i + 1, f.name, f.dataType.simpleString().lower())
            for i, f in enumerate(df.schema.fields)]


SCHEMA_REPORT_SCHEMA = "table_name string, position int, column_name string, data_type string"
