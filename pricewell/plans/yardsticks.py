"""Closed-form predictors and error reports that every learned model is measured against.

All are exact: group means, a one-variable least-squares line, medians and
the asking price itself, each computed with a few aggregations over the split
rows of a price job.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewell import config, storage
from pricewell.functions import text
from pricewell.models import blend
from pricewell.models.predictor import GroupMean
from pricewell.operators import listings
from pricewell.plans import sql_rules as R
from pricewell.sources import tables

TEST_WINDOW = (config.ENRICHED.test_start, config.ENRICHED.test_end)


# Columns of a job's split rows that the yardsticks read.
_YARDSTICK_COLUMNS = ("id", "type", "region", "split", "label", "sold_date", "listed_price", "annual_tax_amount",
                      "total_interior_livable_area", "lot_size", "year_built", "bedrooms", "bathrooms")


def _job(spark: SparkSession, data_dir: str, job: config.PriceJob, raw: DataFrame | None = None) -> DataFrame:
    """A job's labelled split rows (narrow columns), staged once: fitting and scoring both read the files."""
    raw = tables.listings(spark, data_dir) if raw is None else raw
    rows = listings.job_rows(raw, job).select(*_YARDSTICK_COLUMNS)
    return storage.stage(rows, f"{storage.scratch_folder(spark, f'{job.name}_split_rows')}/rows")


def type_mean_predictions(rows: DataFrame) -> DataFrame:
    """Test rows with the training mean label of their `type` (unseen: overall training mean)."""
    gm = GroupMean.fit(rows.where(F.col("split") == "train").select("type", "label"), "type")
    test = rows.where(F.col("split") == "test").select("id", "type", "label")
    return gm.apply(test, "prediction")


def type_mean_baseline_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return type_mean_predictions(_job(spark, data_dir, config.ENRICHED))


def _type_mean_sql(job: str) -> str:
    return (f"WITH r AS ({R.job_rows(job)}), m AS (SELECT type, avg(label) AS m FROM r WHERE split = 'train' GROUP BY type) "
            "SELECT r.id, r.type, r.label, coalesce(m.m, (SELECT avg(label) FROM r WHERE split = 'train')) AS prediction "
            "FROM r LEFT JOIN m ON r.type IS NOT DISTINCT FROM m.type WHERE r.split = 'test'")


TYPE_MEAN_BASELINE_SQL = _type_mean_sql("enriched")


def rmse_report(pred: DataFrame, job: str) -> DataFrame:
    """job, test_rows, missing, rmse (NULL when there are no rows or any prediction is missing)."""
    err = F.pow(F.col("prediction") - F.col("label"), 2)
    return pred.agg(F.lit(job).alias("job"), F.count(F.lit(1)).alias("test_rows"),
                    F.count_if(F.col("prediction").isNull()).alias("missing"),
                    F.sqrt(F.avg(err)).alias("_rmse")).select(
        "job", "test_rows", "missing",
        F.when((F.col("test_rows") > 0) & (F.col("missing") == 0), F.col("_rmse")).alias("rmse"))


def type_mean_rmse_table(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = tables.listings(spark, data_dir)
    parts = [rmse_report(type_mean_predictions(_job(spark, data_dir, j, raw)), j.name)
             for j in (config.BASELINE, config.ENRICHED)]
    return parts[0].unionByName(parts[1])


TYPE_MEAN_RMSE_SQL = " UNION ALL ".join(
    f"SELECT '{j}' AS job, count(*)::BIGINT AS test_rows, count_if(prediction IS NULL)::BIGINT AS missing, "
    f"CASE WHEN count(*) > 0 AND count_if(prediction IS NULL) = 0 THEN sqrt(avg(pow(prediction - label, 2))) END "
    f"AS rmse FROM ({_type_mean_sql(j)})" for j in ("baseline", "enriched"))


def listed_price_rmsle_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error of log10(asking price) as a predictor of the label, per type and overall (one rollup)."""
    raw = tables.listings(spark, data_dir).select("type", "sold_price", "listed_price")
    rows = listings.with_price_label(raw, config.ENRICHED.label_offset)
    listed = text.money("listed_price")
    pred = F.when(listed > 0, F.log10(listed))
    r = rows.select("type", "label", pred.alias("prediction"))
    out = r.rollup("type").agg(
        F.grouping_id().alias("_g"), F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("prediction").isNull()).alias("missing"),
        F.sqrt(F.avg(F.pow(F.col("prediction") - F.col("label"), 2))).alias("rmsle"))
    return out.select(F.when(F.col("_g") == 1, F.lit("ALL")).otherwise(F.col("type")).alias("type"),
                      "rows", "missing", "rmsle")


LISTED_PRICE_RMSLE_SQL = (
    f"WITH r AS (SELECT type, {R.label(R.money('sold_price'), 0.0)} AS label, "
    f"CASE WHEN {R.money('listed_price')} > 0 THEN log10({R.money('listed_price')}) END AS prediction "
    f"FROM house_listings) "
    "SELECT type, count(*)::BIGINT AS rows, count_if(prediction IS NULL)::BIGINT AS missing, "
    "sqrt(avg(pow(prediction - label, 2))) AS rmsle FROM r WHERE label BETWEEN 4 AND 8 GROUP BY type "
    "UNION ALL SELECT 'ALL', count(*)::BIGINT, count_if(prediction IS NULL)::BIGINT, "
    "sqrt(avg(pow(prediction - label, 2))) FROM r WHERE label BETWEEN 4 AND 8")


def align_predictions_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer pairing by id of stored predictions (log asking price) and test labels."""
    raw = tables.listings(spark, data_dir)
    rows = listings.distinct_rows(raw, ["id", "sold_price", "sold_on", "lot_size", "listed_price"])
    labels = listings.job_rows(rows, config.ENRICHED).where(F.col("split") == "test").select("id", "label")
    listed = text.money("listed_price")
    d = text.sale_date("sold_on")
    preds = rows.where((d >= F.lit(TEST_WINDOW[0])) & (d < F.lit(TEST_WINDOW[1])) & (listed > 0)) \
                .select("id", F.log10(listed).alias("prediction"))
    return listings_align(preds, labels)


def listings_align(preds: DataFrame, labels: DataFrame, id_col: str = "id") -> DataFrame:
    p, lab = preds.alias("p"), labels.alias("l")
    j = p.join(lab, F.col(f"p.{id_col}") == F.col(f"l.{id_col}"), "full_outer")
    return j.select(F.coalesce(F.col(f"p.{id_col}"), F.col(f"l.{id_col}")).alias(id_col),
                    F.col("p.prediction").alias("prediction"), F.col("l.label").alias("label"),
                    (F.col("p.prediction") - F.col("l.label")).alias("residual"))


ALIGN_PREDICTIONS_SQL = (
    f"WITH d AS (SELECT DISTINCT * FROM house_listings), "
    f"l AS (SELECT id, label FROM ({R.job_rows('enriched', 'd')}) WHERE split = 'test'), "
    f"p AS (SELECT id, log10({R.money('listed_price')}) AS prediction FROM d WHERE "
    f"{R.sale_date('sold_on')} >= DATE '2021-02-15' AND {R.sale_date('sold_on')} < DATE '2021-03-01' "
    f"AND {R.money('listed_price')} > 0) "
    "SELECT coalesce(p.id, l.id) AS id, p.prediction, l.label, p.prediction - l.label AS residual "
    "FROM p FULL OUTER JOIN l ON p.id = l.id")


def _log_listed() -> F.Column:
    listed = text.money("listed_price")
    return F.when(listed > 0, F.log10(listed))


def ols_fit(train: DataFrame) -> dict:
    """Least-squares line of label on x (rows with x present); one aggregation."""
    s = train.where(F.col("x").isNotNull()).agg(
        F.count(F.lit(1)).alias("n"), F.avg("x").alias("mx"), F.avg("label").alias("my"),
        F.covar_pop("x", "label").alias("cxy"), F.var_pop("x").alias("vx"),
        F.min("x").alias("lo"), F.max("x").alias("hi")).first()
    ok = s["n"] and s["lo"] is not None and s["lo"] < s["hi"]
    slope = s["cxy"] / s["vx"] if ok else None
    intercept = s["my"] - slope * s["mx"] if ok else None
    return {"rows": int(s["n"] or 0), "slope": slope, "intercept": intercept}


def ols_price_on_listed_table(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _job(spark, data_dir, config.ENRICHED).select("split", "label", _log_listed().alias("x"))
    fit = ols_fit(rows.where(F.col("split") == "train"))
    a = F.lit(fit["intercept"]).cast("double")
    b = F.lit(fit["slope"]).cast("double")
    err = F.pow(a + b * F.col("x") - F.col("label"), 2)
    has_x = F.col("x").isNotNull()
    return rows.agg(
        F.lit(fit["rows"]).cast("bigint").alias("rows"), a.alias("intercept"), b.alias("slope"),
        F.sqrt(F.avg(F.when(has_x & (F.col("split") == "train"), err))).alias("train_rmse"),
        F.sqrt(F.avg(F.when(has_x & (F.col("split") == "test"), err))).alias("test_rmse"))


OLS_PRICE_ON_LISTED_SQL = (
    f"WITH r AS (SELECT split, label, CASE WHEN {R.money('listed_price')} > 0 THEN log10({R.money('listed_price')}) END AS x "
    f"FROM ({R.job_rows('enriched')})), "
    "f AS (SELECT count(*) AS n, CASE WHEN min(x) < max(x) THEN covar_pop(x, label) / var_pop(x) END AS b, "
    "avg(label) AS my, avg(x) AS mx FROM r WHERE split = 'train' AND x IS NOT NULL) "
    "SELECT n::BIGINT AS rows, my - b * mx AS intercept, b AS slope, "
    "(SELECT sqrt(avg(pow(my - b * mx + b * x - label, 2))) FROM r WHERE split = 'train' AND x IS NOT NULL) AS train_rmse, "
    "(SELECT sqrt(avg(pow(my - b * mx + b * x - label, 2))) FROM r WHERE split = 'test' AND x IS NOT NULL) AS test_rmse "
    "FROM f")

_IMPUTED = {"listed_price": text.money, "annual_tax_amount": text.money,
            "livable_area_sqft": lambda _: text.area_sqft("total_interior_livable_area"),
            "lot_size_sqft": lambda _: text.area_sqft("lot_size"),
            "year_built": text.whole_number, "bedrooms": text.whole_number, "bathrooms": text.whole_number}


def impute_medians_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-middle median of each numeric feature over training rows, and the nulls it fills."""
    from pricewell.operators.quantiles import exact_quantiles
    rows = _job(spark, data_dir, config.ENRICHED)
    vals = rows.select("split", *[fn(name).cast("double").alias(name) for name, fn in _IMPUTED.items()])
    train = F.col("split") == "train"
    aggs, entries = [F.count_if(train).alias("_n")], []
    for i, c in enumerate(_IMPUTED):
        aggs += [F.count_if(train & F.col(c).isNull()).alias(f"tn{i}"),
                 F.count_if((F.col("split") == "test") & F.col(c).isNull()).alias(f"xn{i}")]
        entries.append(F.struct(F.lit(c).alias("feature"), F.col("_n").alias("train_rows"),
                                F.col(f"tn{i}").alias("train_nulls"), F.col(f"xn{i}").alias("test_nulls")))
    counts = vals.agg(*aggs).select(F.inline(F.array(*entries)))
    cells = [F.struct(F.lit(c).alias("feature"), F.col(c).alias("v")) for c in _IMPUTED]
    long = vals.where(train).select(F.inline(F.array(*cells)))
    med = exact_quantiles(long, ["feature"], "v", [0.5], discrete=True, names=["median"])
    return counts.join(med.select("feature", "median"), "feature", "left").select(
        "feature", "train_rows", "train_nulls", "median", "test_nulls")


_IMPUTED_SQL = {"listed_price": R.money("listed_price"), "annual_tax_amount": R.money("annual_tax_amount"),
                "livable_area_sqft": R.area("total_interior_livable_area"), "lot_size_sqft": R.area("lot_size"),
                "year_built": R.whole("year_built"), "bedrooms": R.whole("bedrooms"), "bathrooms": R.whole("bathrooms")}

IMPUTE_MEDIANS_SQL = (
    f"WITH r AS (SELECT split, " + ", ".join(f"({e})::DOUBLE AS {c}" for c, e in _IMPUTED_SQL.items())
    + f" FROM ({R.job_rows('enriched')})) " + " UNION ALL ".join(
        f"SELECT '{c}' AS feature, count_if(split = 'train')::BIGINT AS train_rows, "
        f"count_if(split = 'train' AND {c} IS NULL)::BIGINT AS train_nulls, "
        f"quantile_disc(CASE WHEN split = 'train' THEN {c} END, 0.5)::DOUBLE AS median, "
        f"count_if(split = 'test' AND {c} IS NULL)::BIGINT AS test_nulls FROM r" for c in _IMPUTED_SQL))


CLOSED_FORM_NAMES = ("listed", "ols", "type_mean")


def closed_form_predictions(rows: DataFrame) -> DataFrame:
    """Train rows with `type_mean`, `listed` and `ols` predictions (missing ones replaced by type_mean)."""
    rows = rows.withColumn("x", _log_listed())
    train = rows.where(F.col("split") == "train")
    fit = ols_fit(train)
    gm = GroupMean.fit(train.select("type", "label"), "type")
    scored = gm.apply(train.select("id", "type", "label", "x"), "type_mean")
    line = F.lit(fit["intercept"]).cast("double") + F.lit(fit["slope"]).cast("double") * F.col("x")
    return scored.select("id", "label", "type_mean",
                         F.coalesce(F.col("x"), F.col("type_mean")).alias("listed"),
                         F.coalesce(line, F.col("type_mean")).alias("ols"))


def ensemble_selection_closed_form_table(spark: SparkSession, data_dir: str, rounds: int = 25) -> DataFrame:
    preds = closed_form_predictions(_job(spark, data_dir, config.ENRICHED))
    names = list(CLOSED_FORM_NAMES)
    n, e = blend.residual_products(preds, {m: F.col(m) for m in names}, F.col("label"))
    sel = blend.greedy_selection(names, e, rounds) if n else {"picks": {m: 0 for m in names}, "round": 0}
    r = sel["round"]
    rows = [(m, int(sel["picks"][m]), (sel["picks"][m] / r) if r else None,
             math.sqrt(e[i][i]) if n else None) for i, m in enumerate(names)]
    return spark.createDataFrame(rows, "model string, picks bigint, weight double, rmse double")
