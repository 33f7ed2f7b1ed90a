"""Evaluation reports of stored model scores on the hold-out trips.

Test rows are feature rows starting on or after the hold-out date. For each
model, a ride's score is its latest-scored row (exact repeats count once; among
equal latest times the larger non-null prediction). All reports share one
scored DataFrame of (model_name, ride_id, y, p).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokewise.functions.time import bucket_rank, duration_bucket_from_minutes, month_label
from spokewise.operators.quantiles import exact_percentiles
from spokewise.operators.versions import latest_per_key
from spokewise.plans import features
from spokewise.sources.tables import read_raw

HOLDOUT_START = dt.datetime(2026, 1, 1)


def test_rows(feature_table: DataFrame, start: dt.datetime = HOLDOUT_START) -> DataFrame:
    return feature_table.where(F.col("started_at") >= F.lit(start))


def latest_scores(scores: DataFrame) -> DataFrame:
    """Per (model_name, ride_id), the prediction of the latest-scored row."""
    return latest_per_key(scores, ["model_name", "ride_id"], ["scored_at", "predicted_log_duration"],
                          ["predicted_log_duration"])


def scored_test_rows(feature_table: DataFrame, scores: DataFrame) -> DataFrame:
    """(model_name, ride_id, y, p) for test rides whose chosen score is non-null."""
    t = test_rows(feature_table).select("ride_id", F.col("log_duration").alias("y"))
    s = latest_scores(scores).where(F.col("predicted_log_duration").isNotNull())
    return s.join(t, "ride_id", "inner").select("model_name", "ride_id", "y",
                                                F.col("predicted_log_duration").alias("p"))


def _scored(spark: SparkSession, root: str) -> DataFrame:
    return scored_test_rows(features.features_from_root(spark, root), read_raw(spark, root, "trip_scores"))


def regression_report(scored: DataFrame, keys=("model_name",)) -> DataFrame:
    """Six log-space metrics per group: MAE, MSE, MSLE, median AE, R², explained variance."""
    keys = list(keys)
    err = scored.withColumn("_ae", F.abs(F.col("p") - F.col("y")))
    agg = err.groupBy(*keys).agg(
        F.count("*").alias("n_rows"),
        F.avg("_ae").alias("mean_absolute_error"),
        F.avg(F.pow(F.col("p") - F.col("y"), 2)).alias("mean_squared_error"),
        F.avg(F.pow(F.log1p("p") - F.log1p("y"), 2)).alias("mean_squared_log_error"),
        F.var_pop("y").alias("_vy"),
        F.var_pop(F.col("y") - F.col("p")).alias("_ve"))
    med = exact_percentiles(err, keys, "_ae", {"median_absolute_error": 0.5}).drop("n")
    out = agg.join(med, keys, "left")
    return out.select(
        *keys, "n_rows", "mean_absolute_error", "mean_squared_error", "mean_squared_log_error",
        "median_absolute_error",
        (F.lit(1.0) - F.try_divide(F.col("mean_squared_error"), F.when(F.col("_vy") > 0, F.col("_vy"))))
        .alias("r2_score"),
        (F.lit(1.0) - F.try_divide(F.col("_ve"), F.when(F.col("_vy") > 0, F.col("_vy"))))
        .alias("explained_variance"))


def regression_metrics(spark: SparkSession, root: str) -> DataFrame:
    return regression_report(_scored(spark, root))


def model_drift_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Per model and hold-out month, the mean absolute log error and its change from the model's first month."""
    table = features.features_from_root(spark, root)
    months = table.select("ride_id", month_label("started_at").alias("month_label"))
    by_month = (scored_test_rows(table, read_raw(spark, root, "trip_scores")).join(months, "ride_id")
                .groupBy("model_name", "month_label")
                .agg(F.count("*").alias("n_rows"), F.avg(F.abs(F.col("p") - F.col("y"))).alias("mean_absolute_error")))
    first = F.first("mean_absolute_error").over(Window.partitionBy("model_name").orderBy("month_label"))
    return by_month.withColumn("change_from_first", F.col("mean_absolute_error") - first)


def duration_report(scored: DataFrame) -> DataFrame:
    """RMSE and MAE in log space, MAPE on seconds, and explained variance (sample variances)."""
    agg = scored.groupBy("model_name").agg(
        F.sqrt(F.avg(F.pow(F.col("p") - F.col("y"), 2))).alias("rmse_log"),
        F.avg(F.abs(F.col("p") - F.col("y"))).alias("mae_log"),
        (F.lit(100.0) * F.avg(F.abs(F.exp("p") - F.exp("y")) / F.exp("y"))).alias("mape_pct"),
        F.var_samp(F.col("p") - F.col("y")).alias("_ve"), F.var_samp("y").alias("_vy"))
    return agg.select("model_name", "rmse_log", "mae_log", "mape_pct",
                      (F.lit(1.0) - F.try_divide(F.col("_ve"), F.when(F.col("_vy") > 0, F.col("_vy"))))
                      .alias("r_squared"))


def duration_metrics(spark: SparkSession, root: str) -> DataFrame:
    return duration_report(_scored(spark, root))


def error_by_bucket(scored: DataFrame) -> DataFrame:
    """Mean actual, predicted and signed error minutes per model and actual-length bucket."""
    s = scored.withColumns({"_a": F.exp("y") / 60.0, "_b": F.exp("p") / 60.0})
    s = s.withColumn("trip_length_bucket", duration_bucket_from_minutes("_a"))
    out = s.groupBy("model_name", "trip_length_bucket").agg(
        F.count("*").alias("num_trips"),
        F.round(F.avg("_a"), 2).alias("avg_actual_minutes"),
        F.round(F.avg("_b"), 2).alias("avg_predicted_minutes"),
        F.round(F.avg(F.col("_b") - F.col("_a")), 2).alias("avg_error_minutes"))
    return out.orderBy("model_name", bucket_rank("trip_length_bucket"))


def error_by_duration(spark: SparkSession, root: str) -> DataFrame:
    return error_by_bucket(_scored(spark, root))


def sample_predictions(scored: DataFrame, n: int = 40) -> DataFrame:
    """The n rows with the smallest ride_id per model, in log, seconds and minutes.

    `row_number() <= n` lets Spark insert a partial per-group limit before the
    shuffle, so each model ships at most n rows per task.
    """
    w = Window.partitionBy("model_name").orderBy("ride_id")
    s = scored.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n)
    ay, ap = F.exp("y"), F.exp("p")
    return s.select(
        "model_name", "ride_id",
        F.round("y", 4).alias("actual_log"), F.round("p", 4).alias("predicted_log"),
        F.round(ay, 1).alias("actual_seconds"), F.round(ap, 1).alias("predicted_seconds"),
        F.round(ay / 60.0, 2).alias("actual_minutes"), F.round(ap / 60.0, 2).alias("predicted_minutes"),
        F.round((ap - ay) / 60.0, 2).alias("error_minutes"),
        F.round(F.lit(100.0) * F.abs(ap - ay) / ay, 2).alias("abs_pct_error"))


def prediction_sample(spark: SparkSession, root: str) -> DataFrame:
    return sample_predictions(_scored(spark, root))


def score_coverage_report(spark: SparkSession, root: str) -> DataFrame:
    """Per model: hold-out rides scored, re-scored, left with a null latest score, and other rides."""
    f = features.features_from_root(spark, root)
    tests = test_rows(f).select("ride_id").withColumn("_test", F.lit(True))
    n_test = tests.count()
    scores = read_raw(spark, root, "trip_scores")
    per = scores.groupBy("model_name", "ride_id").agg(
        F.count_distinct(F.struct("predicted_log_duration", "scored_at")).alias("_versions"),
        F.max(F.struct("scored_at", "predicted_log_duration")).alias("_latest"))
    j = per.join(tests, "ride_id", "left")
    is_test = F.col("_test").isNotNull()
    return j.groupBy("model_name").agg(
        F.count_if(is_test).alias("scored"),
        F.count_if(is_test & (F.col("_versions") >= 2)).alias("rescored"),
        F.count_if(is_test & F.col("_latest.predicted_log_duration").isNull()).alias("null_latest"),
        F.count_if(~is_test).alias("other_rides")).select(
        "model_name", F.lit(n_test).cast("bigint").alias("test_rides"), "scored", "rescored",
        "null_latest", "other_rides")
