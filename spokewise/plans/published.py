"""Evaluation reports as named views for analysts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.plans import score_reports, tuning_reports
from spokewise.session import stored

REPORT_VIEWS = {
    "trip_eval_default": score_reports.regression_metrics,
    "trip_eval_original_scale": score_reports.duration_metrics,
    "trip_eval_bucketed": score_reports.error_by_duration,
    "trip_predictions_sanity_check": score_reports.prediction_sample,
    "hpt_results": tuning_reports.best_trials,
}


def publish_model_reports(spark: SparkSession, root: str) -> DataFrame:
    """Publish each report as a view of the session, replacing an earlier one, and return the rows of each view.

    The reports are written first, so reading a view doesn't compute its report again.
    """
    for view, report in REPORT_VIEWS.items():
        stored(report(spark, root), view).createOrReplaceTempView(view)
    return reduce(DataFrame.unionAll, [
        spark.table(view).agg(F.count("*").alias("row_count")).select(F.lit(view).alias("view_name"), "row_count") for view in REPORT_VIEWS])
