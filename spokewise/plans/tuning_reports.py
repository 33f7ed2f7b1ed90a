"""Reports over recorded hyperparameter-tuning trials."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokewise.functions.time import duration_seconds
from spokewise.sources.tables import read_raw


def flatten_trials(trials: DataFrame) -> DataFrame:
    """Trial rows with settings and error as plain columns."""
    return trials.select(
        "study_id", "trial_id",
        F.col("hyperparameters.learn_rate").alias("learn_rate"),
        F.col("hyperparameters.max_tree_depth").alias("max_tree_depth"),
        F.col("hyperparameters.l1_reg").alias("l1_reg"),
        F.col("hyperparameters.l2_reg").alias("l2_reg"),
        F.col("hparam_tuning_evaluation_metrics.mean_absolute_error").alias("mae"),
        "status", "start_time", "end_time")


def top_trials(trials: DataFrame, k: int = 5) -> DataFrame:
    """Per study, the k successful trials with the lowest error, ties by trial_id."""
    t = flatten_trials(trials.dropDuplicates(["study_id", "trial_id"])).where(F.col("mae").isNotNull())
    w = Window.partitionBy("study_id").orderBy("mae", "trial_id")
    return (t.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
            .select("study_id", "trial_id", "learn_rate", "max_tree_depth", "l1_reg", "l2_reg", "mae", "rank"))


def best_trials(spark: SparkSession, root: str) -> DataFrame:
    return top_trials(read_raw(spark, root, "tuning_trials"))


def trial_study_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per study: trials, failures, best error and trial, mean error and wall time."""
    t = flatten_trials(read_raw(spark, root, "tuning_trials").dropDuplicates(["study_id", "trial_id"]))
    agg = t.groupBy("study_id").agg(
        F.count("*").alias("trials"),
        F.count_if(F.col("status") == "FAILED").alias("failed_trials"),
        F.min(F.when(F.col("mae").isNotNull(), F.struct("mae", "trial_id"))).alias("_best"),
        F.avg("mae").alias("mean_mae"),
        F.min("start_time").alias("_s"), F.max("end_time").alias("_e"))
    return agg.select("study_id", "trials", "failed_trials", F.col("_best.mae").alias("best_mae"),
                      F.col("_best.trial_id").alias("best_trial_id"), "mean_mae",
                      duration_seconds("_s", "_e").alias("wall_seconds"))
