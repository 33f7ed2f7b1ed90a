"""How wide a range around a predicted trip time holds nine of ten trips.

The range of a month is learned from the months before it: it reaches as far as the
k-th smallest absolute log error of their n trips, with k the least whole number not
below 9 (n + 1) / 10. Fine bins of the errors are counted once for each month and
added up over the months before; only trips in the bin that holds the k-th error are
then ranked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokewise.functions.time import duration_bucket_from_minutes, month_label
from spokewise.plans import features
from spokewise.plans.score_reports import scored_test_rows, test_rows
from spokewise.session import stored
from spokewise.sources.tables import read_raw

#: Bins of the absolute log error per unit; they decide the work of the ranking, not its result.
BINS = 4096


def reach_of_past_errors(rows: DataFrame) -> DataFrame:
    """`n_rows`, `n_past` and `reach`, the error that nine of ten earlier trips kept to, for each model, bucket and month.

    `rows` has `model_name`, `predicted_bucket`, `month_label` and `error`, and is
    read several times. `reach` is null where the past holds fewer than nine trips.
    """
    group = ["model_name", "predicted_bucket"]
    by_month = Window.partitionBy(*group).orderBy("month_label").rowsBetween(Window.unboundedPreceding, -1)
    months = rows.groupBy(*group, "month_label").agg(F.count("*").alias("n_rows"))
    months = months.withColumn("n_past", F.coalesce(F.sum("n_rows").over(by_month), F.lit(0)))
    months = stored(months.withColumn("k", F.expr("(9 * (n_past + 1) + 9) div 10")), "range-months")

    goals = months.where("k <= n_past").select(*group, F.col("month_label").alias("goal"), "k")
    binned = rows.withColumn("bin", F.floor(F.col("error") * BINS))
    counts = binned.groupBy(*group, "month_label", "bin").agg(F.count("*").alias("n"))
    upwards = Window.partitionBy(*group, "goal")
    past = (counts.join(goals, group).where("month_label < goal").groupBy(*group, "goal", "k", "bin").agg(F.sum("n").alias("n"))
            .withColumn("below", F.sum("n").over(upwards.orderBy("bin")) - F.col("n")))
    chosen = stored(past.where("below < k AND k <= below + n").select(*group, "goal", "k", "bin", "below"), "range-bins")
    # Equal errors are counted before they are ranked.
    near = (binned.join(chosen, [*group, "bin"]).where("month_label < goal").groupBy(*group, "goal", "k", "below", "error").agg(F.count("*").alias("n"))
            .withColumn("upto", F.col("below") + F.sum("n").over(upwards.orderBy("error"))))
    reach = near.where("upto >= k").groupBy(*group, F.col("goal").alias("month_label")).agg(F.min("error").alias("reach"))
    return months.join(reach, [*group, "month_label"], "left").select(*group, "month_label", "n_rows", "n_past", "reach")


def ranges(scored: DataFrame) -> DataFrame:
    """Per model, predicted trip length and month: the factor of the range, and the share of the month's trips inside it.

    `scored` has `model_name`, `month_label` and the log durations `y` (actual) and
    `p` (predicted). A trip should take between the predicted time divided by
    `range_factor` and the predicted time multiplied by it.
    """
    rows = stored(scored.select("model_name", duration_bucket_from_minutes(F.exp("p") / 60.0).alias("predicted_bucket"), "month_label",
                                F.abs(F.col("p") - F.col("y")).alias("error")), "range-errors")
    keys = ["model_name", "predicted_bucket", "month_label"]
    reach = stored(reach_of_past_errors(rows), "ranges")
    return (rows.join(reach, keys).groupBy(*keys, "n_rows", "n_past", "reach")
            .agg(F.avg((F.col("error") <= F.col("reach")).cast("double")).alias("coverage"))
            .select(*keys, "n_rows", "n_past", F.exp("reach").alias("range_factor"), "coverage"))


def prediction_ranges(spark: SparkSession, root: str) -> DataFrame:
    """Ranges of the stored models' predictions for the hold-out rides."""
    rides = test_rows(features.features_from_root(spark, root)).select("ride_id", "started_at", "log_duration")
    rides = stored(rides, "hold-out-rides")
    scored = scored_test_rows(rides, read_raw(spark, root, "trip_scores"))
    return ranges(scored.join(rides.select("ride_id", month_label("started_at").alias("month_label")), "ride_id"))
