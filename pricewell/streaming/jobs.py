"""Structured Streaming jobs over files that keep arriving in a folder.

Every job keeps its progress in a checkpoint folder and writes each
micro-batch with `foreachBatch` into a folder named after the batch id, so a
batch replayed after a crash overwrites its own output instead of adding it
twice: stopping and restarting a job never loses or repeats rows. Aggregating
jobs publish versioned snapshots that readers take only once committed.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pricewell import config
from pricewell.functions import text
from pricewell.operators import listings, store_item
from pricewell.streaming import snapshots


def file_stream(spark: SparkSession, folder: str, pattern: str, schema, max_files: int | None = None) -> DataFrame:
    """Parquet files matching `pattern` in `folder`, read as a stream (each file once)."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", pattern)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def _run(writer, once: bool) -> StreamingQuery:
    writer = writer.trigger(once=True) if once else writer.trigger(availableNow=True)
    q = writer.start()
    q.awaitTermination()
    return q


def clean_listings_stream(stream: DataFrame, out: str, checkpoint: str, once: bool = False) -> StreamingQuery:
    """Append cleaned rows to `out/listings` and unreadable values to `out/quarantine`."""
    def write(batch: DataFrame, batch_id: int):
        batch.persist()
        listings.clean_listings(batch).write.mode("overwrite").parquet(f"{out}/listings/batch={batch_id}")
        listings.quarantine_bad_values(batch).write.mode("overwrite").parquet(f"{out}/quarantine/batch={batch_id}")
        batch.unpersist()
    return _run(stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint), once)


def read_appended(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(folder).drop("batch")


def score_listings_stream(stream: DataFrame, predictor, out: str, checkpoint: str, once: bool = False):
    """Append price estimates of arriving listings, with a predictor loaded once per run."""
    from pricewell.plans.price_jobs import score_listings

    def write(batch: DataFrame, batch_id: int):
        score_listings(predictor, batch).write.mode("overwrite").parquet(f"{out}/batch={batch_id}")
    return _run(stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint), once)


def weekly_sales(stream: DataFrame) -> DataFrame:
    """Weekly (Monday) sale count and mean label per region of labelled, dated rows."""
    rows = listings.with_price_label(stream.select("region", "sold_price", "sold_on"),
                                     config.ENRICHED.label_offset)
    d = text.sale_date("sold_on")
    return (rows.select(F.date_trunc("week", d).cast("date").alias("week"), "region", "label")
                .where(F.col("week").isNotNull())
                .groupBy("week", "region").agg(F.count(F.lit(1)).alias("sales"), F.avg("label").alias("mean_label")))


def weekly_sales_stream(stream: DataFrame, out: str, checkpoint: str, once: bool = False):
    """Keep a snapshot table of weekly sales current.

    Complete output mode: late rows, however late, update their week. The
    state holds one entry per (week, region), bounded by calendar x cities.
    """
    def write(batch: DataFrame, batch_id: int):
        snapshots.publish(batch, out, batch_id)
    agg = weekly_sales(stream)
    return _run(agg.writeStream.outputMode("complete").foreachBatch(write)
                   .option("checkpointLocation", checkpoint), once)


def daily_totals_stream(stream: DataFrame, out: str, checkpoint: str, once: bool = False):
    """Running totals per (date, store); resent (date, store, item) rows count once.

    The deduplication state keeps every key seen, across restarts; each
    micro-batch writes only the changed (date, store) totals.
    """
    one = stream.dropDuplicates(list(store_item.KEY))
    totals = one.groupBy("date", "store").agg(F.sum("sales").alias("sales"), F.count("sales").alias("items"))

    def write(batch: DataFrame, batch_id: int):
        snapshots.add_changes(batch, out, batch_id)
    return _run(totals.writeStream.outputMode("update").foreachBatch(write)
                      .option("checkpointLocation", checkpoint), once)


def model_errors(predictor, rows: DataFrame) -> DataFrame:
    """Sums of the chosen model's and the per-type mean's errors per Monday-to-Sunday week of sale."""
    scored = predictor.predict_all(rows, keep=["label", "sold_date"])
    error = F.col(f"pred_{predictor.chosen}") - F.col("label")
    base = F.col("pred_type_mean") - F.col("label")
    return scored.groupBy(F.date_trunc("week", "sold_date").cast("date").alias("week")).agg(
        F.count("*").alias("sales"), F.sum(error).alias("error"), F.sum(error * error).alias("squares"),
        F.count(base).alias("base_sales"), F.sum(base * base).alias("base_squares"))


def model_monitor_stream(stream: DataFrame, predictor, launch: date, out: str, checkpoint: str, once: bool = False):
    """Keep a table of a price model's weekly error current as sales from `launch` on arrive.

    Each batch writes its error sums, a few rows, into a folder of its own, so a
    replayed batch counts once. The published snapshot adds up all batches; late
    rows count in the week of their sale.
    """
    def write(batch: DataFrame, batch_id: int):
        rows = listings.with_price_label(listings.drop_lot_outliers(batch), config.ENRICHED.label_offset)
        rows = rows.withColumn("sold_date", text.sale_date("sold_on")).where(F.col("sold_date") >= F.lit(launch))
        model_errors(predictor, rows).write.mode("overwrite").parquet(f"{out}/sums/batch={batch_id}")
        sums = batch.sparkSession.read.parquet(f"{out}/sums").where(F.col("batch") <= batch_id)
        n = F.sum("sales")
        snapshots.publish(sums.groupBy("week").agg(
            n.alias("sales"), F.sqrt(F.sum("squares") / n).alias("rmse"), (F.sum("error") / n).alias("bias"),
            F.sqrt(F.try_divide(F.sum("base_squares"), F.sum("base_sales"))).alias("type_mean_rmse")),
            f"{out}/result", batch_id)
    return _run(stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint), once)
