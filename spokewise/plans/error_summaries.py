"""Errors of the stored models over any run of months, from one small summary for each model and month.

A summary is a quantile sketch. Sketches of several months add up to that of the
whole period, so months that were summarised once needn't be read again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spokewise import tables
from spokewise.functions.time import month_label
from spokewise.plans import features
from spokewise.plans.score_reports import scored_test_rows, test_rows
from spokewise.session import scratch_path, stored
from spokewise.sources.tables import read_raw

#: Size of a sketch: ranks are off by a few thousandths of the rows at most.
SKETCH_K = 2000
SUMMARY_SCHEMA = T.StructType([T.StructField("model_name", T.StringType()), T.StructField("n_rows", T.LongType()),
                               T.StructField("errors", T.BinaryType()), T.StructField("month_label", T.StringType())])


def summarise_errors(feature_table: DataFrame, scores: DataFrame, path: str, months: Sequence[str] | None = None) -> list[str]:
    """Store the summaries of some months' scored hold-out rides at `path`, by default of those not there yet; return these months.

    `feature_table` and `scores` are read for these months only.
    """
    spark = feature_table.sparkSession
    tables.ensure_table(spark, path, SUMMARY_SCHEMA, ["month_label"])
    rows = test_rows(feature_table).withColumn("month_label", month_label("started_at"))
    if months is None:
        known = {r[0] for r in tables.read_table(spark, path, SUMMARY_SCHEMA).select("month_label").distinct().collect()}
        months = sorted({r[0] for r in rows.select("month_label").distinct().collect()} - known)
    if months:
        rows = stored(rows.where(F.col("month_label").isin(list(months))).select("ride_id", "started_at", "log_duration", "month_label"), "month-rides")
        scored = scored_test_rows(rows, scores).join(rows.select("ride_id", "month_label"), "ride_id").where(~F.isnan(F.col("p") - F.col("y")))
        summaries = scored.groupBy("model_name", "month_label").agg(
            F.count("*").alias("n_rows"), F.kll_sketch_agg_double(F.abs(F.col("p") - F.col("y")), F.lit(SKETCH_K)).alias("errors"))
        tables.replace_partitions(summaries.select(*SUMMARY_SCHEMA.fieldNames()), path, "month_label", months)
    return list(months)


def errors_by_period(summaries: DataFrame) -> DataFrame:
    """Rows, median and 90th percentile of the absolute error for each model and period, whose ends are months with rows."""
    ends = summaries.select("model_name", "month_label")
    periods = (ends.withColumnRenamed("month_label", "first_month").join(ends.withColumnRenamed("month_label", "last_month"), "model_name")
               .where("first_month <= last_month"))
    whole = (summaries.join(periods, "model_name").where("month_label BETWEEN first_month AND last_month")
             .groupBy("model_name", "first_month", "last_month").agg(F.sum("n_rows").alias("n_rows"), F.kll_merge_agg_double("errors").alias("errors")))
    return whole.select("model_name", "first_month", "last_month", "n_rows", *(
        F.kll_sketch_get_quantile_double("errors", F.lit(q)).alias(name) for name, q in (("median_absolute_error", 0.5), ("p90_absolute_error", 0.9))))


def model_error_by_period(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Typical and large errors over every run of hold-out months. With a lasting `path`, only new months are read."""
    path = path or scratch_path(spark, "error-summaries")
    summarise_errors(features.features_from_root(spark, root), read_raw(spark, root, "trip_scores"), path)
    return errors_by_period(tables.read_table(spark, path, SUMMARY_SCHEMA))
