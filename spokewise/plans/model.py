"""Trip-duration model: split, sample, tune, train, score and explain, on pyspark.ml.

The model is boosted regression trees of `log_duration` on 19 predictors. The
two cell predictors are categories, one-hot encoded with a slot for cells
unseen in training (a split then separates one cell from the rest, rather than
an arbitrary subset of hundreds of cells, which memorises the training rows).
Training itself works on the cells' codes, see `operators/boosting.py`;
booleans enter as 0/1; missing numeric values are mean-imputed.

The final model trains for up to 300 rounds and stops early once a round hardly
improves the training loss for its learning rate, with no validation split. A
tuning trial trains for up to 100 rounds, the fewer the higher its rate. Models are saved under a name in a model
folder beneath the checkpoint root and reloaded by the scoring jobs.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import math
import os
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import Imputer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spokewise import tables
from spokewise.functions.time import hour_bucket
from spokewise.operators.boosting import BoostedTrees
from spokewise.operators.quantiles import exact_percentiles
from spokewise.operators.sampling import stratified_sample
from spokewise.plans import features, requests as request_plans
from spokewise.plans.feature_reports import correlations
from spokewise.plans.score_reports import (
    duration_report, error_by_bucket, regression_report, sample_predictions,
)
from spokewise.schemas import CATEGORICAL_PREDICTORS, LABEL, PREDICTORS
from spokewise.session import lasting_root, scratch_path, stored

TRAIN_START = dt.datetime(2025, 1, 1)
TEST_START = dt.datetime(2026, 1, 1)
STRATA = ["month", "is_weekend", "hour_bucket", "is_ebike", "is_member"]
SAMPLE_FRACTION = 0.1

# Final model settings: rate 0.2, depth 8, up to 300 rounds, no validation split.
FINAL_PARAMS = {"learn_rate": 0.2, "max_tree_depth": 8, "max_rounds": 300}
# Early stop: a round must cut the training loss by at least this fraction of its learning rate,
# so that slow and fast learners train equally far.
MIN_PROGRESS_BY_RATE = 0.05
# Search space of the tuning trials.
TUNE_TRIALS = 10
TUNE_PARALLELISM = 3
#: Trials that a report lists as the best.
BEST_TRIALS = 5
ROWS_PER_TASK = 100_000
TUNE_MAX_ROUNDS = 100
# Rounds times learning rate of a trial: at 3, about a twentieth is left to learn.
TUNE_DISTANCE = 3.0
LEARN_RATE_RANGE = (0.01, 0.2)
DEPTH_RANGE = (3, 8)

DEFAULT_MODEL = "duration_gbt"
NUMERIC_PREDICTORS = [p for p in PREDICTORS if p not in CATEGORICAL_PREDICTORS]


# ------------------------------------------------------------------ data views

def split_by_time(feature_table: DataFrame, train_start=TRAIN_START, test_start=TEST_START):
    """Temporal hold-out: (train, test); half-open ranges so Parquet filters push down."""
    train = feature_table.where((F.col("started_at") >= F.lit(train_start))
                                & (F.col("started_at") < F.lit(test_start)))
    test = feature_table.where(F.col("started_at") >= F.lit(test_start))
    return train, test


def model_input(df: DataFrame, keep_id: bool = False) -> DataFrame:
    """The label and the 19 predictors (and ride_id when sampling needs it)."""
    return df.select(*(["ride_id"] if keep_id else []), LABEL, *PREDICTORS)


def tuning_sample(train: DataFrame, fraction: float = SAMPLE_FRACTION) -> DataFrame:
    """Exactly ceil(fraction * n) rows per stratum of the training rows, by MD5 of ride_id."""
    t = model_input(train, keep_id=True).withColumn("hour_bucket", hour_bucket("hour"))
    return stratified_sample(t, STRATA, "ride_id", fraction).drop("hour_bucket")


def stratified_tuning_sample(spark: SparkSession, root: str) -> DataFrame:
    train, _ = split_by_time(features.features_from_root(spark, root))
    return tuning_sample(train)


def sample_strata(sample: DataFrame) -> DataFrame:
    """Rows per stratum and each stratum's share of the sample, ordered by the strata."""
    s = sample.withColumn("hour_bucket", hour_bucket("hour"))
    counts = s.groupBy(*STRATA).agg(F.count("*").alias("sampled_rows"))
    # The counts hold one row per stratum (a few hundred at most), so a window
    # over all of them is small.
    total = F.sum("sampled_rows").over(Window.partitionBy())
    return (counts.withColumn("pct_of_sample", F.round(F.lit(100.0) * F.col("sampled_rows") / total, 4))
            .orderBy(*STRATA))


def sample_distribution(spark: SparkSession, root: str) -> DataFrame:
    return sample_strata(stratified_tuning_sample(spark, root))


# ---------------------------------------------------------------- the pipeline

def prepared(df: DataFrame) -> DataFrame:
    """Booleans as 0/1 doubles; everything numeric as double."""
    return df.withColumns({p: F.col(p).cast("double") for p in NUMERIC_PREDICTORS})


def duration_pipeline(learn_rate: float, max_depth: int, max_rounds: int, stop: Callable[[list[float]], int | None] | None = None) -> Pipeline:
    """The predictors' encoding and the trees; `stop` may end the training early, see `BoostedTrees`."""
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep",
                              stringOrderType="alphabetAsc") for c in CATEGORICAL_PREDICTORS]
    onehot = OneHotEncoder(inputCols=[f"{c}_idx" for c in CATEGORICAL_PREDICTORS],
                           outputCols=[f"{c}_ohe" for c in CATEGORICAL_PREDICTORS],
                           handleInvalid="keep", dropLast=False)
    imputer = Imputer(inputCols=NUMERIC_PREDICTORS, outputCols=[f"{c}_imp" for c in NUMERIC_PREDICTORS],
                      strategy="mean")
    inputs = [f"{c}_ohe" if c in CATEGORICAL_PREDICTORS else f"{c}_imp" for c in PREDICTORS]
    assembler = VectorAssembler(inputCols=inputs, outputCol="features", handleInvalid="keep")
    trees = BoostedTrees(LABEL, "predicted_log_duration", [f"{c}_imp" for c in NUMERIC_PREDICTORS],
                         {f"{c}_idx": f"{c}_ohe" for c in CATEGORICAL_PREDICTORS}, learn_rate, max_depth, max_rounds, stop)
    return Pipeline(stages=[*indexers, onehot, imputer, assembler, trees])


def early_stop_rounds(losses: list[float], min_rel_progress: float) -> int | None:
    """Trees to keep: stop before the first round whose relative loss cut is below the bound."""
    for i in range(1, len(losses)):
        prev = losses[i - 1]
        if prev <= 0 or (prev - losses[i]) / prev < min_rel_progress:
            return i
    return None


def model_path(spark: SparkSession, root: str, model_name: str) -> str:
    """Where a model trained on the tables at `root` is saved for this and later sessions."""
    return f"{lasting_root(spark)}/spokewise/models/{model_name}-{_tag(root)}"


def scores_path(spark: SparkSession, root: str) -> str:
    """The table that `score_trips` appends to: ride_id, model_name, predicted_log_duration, scored_at."""
    return f"{lasting_root(spark)}/spokewise/trip_scores-{_tag(root)}"


def _tag(root: str) -> str:
    return hashlib.md5(root.rstrip("/").encode("utf-8")).hexdigest()[:10]


def fit_model(train: DataFrame, learn_rate: float, max_depth: int, max_rounds: int,
              progress_by_rate: float = MIN_PROGRESS_BY_RATE) -> PipelineModel:
    """Fit with early stopping on training loss, up to `max_rounds` trees."""
    data = prepared(model_input(train)).persist()
    try:
        return duration_pipeline(learn_rate, max_depth, max_rounds,
                                 lambda losses: early_stop_rounds(losses, progress_by_rate * learn_rate)).fit(data)
    finally:
        data.unpersist()


def predict(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Input columns plus `predicted_log_duration`."""
    out = model.transform(prepared(df))
    keep = df.columns + ["predicted_log_duration"]
    return out.select(*keep)


# ------------------------------------------------------------------------ jobs

def _train_and_save(spark: SparkSession, root: str, model_name: str, params: dict) -> tuple[str, DataFrame, DataFrame]:
    f = features.features_from_root(spark, root)
    train, test = split_by_time(f)
    model = fit_model(train, params["learn_rate"], params["max_tree_depth"], params["max_rounds"])
    path = model_path(spark, root, model_name)
    model.write().overwrite().save(path)
    return path, train, test


def load_or_train(spark: SparkSession, root: str, model_name: str = DEFAULT_MODEL) -> PipelineModel:
    path = model_path(spark, root, model_name)
    if not tables.path_exists(spark, path):
        _train_and_save(spark, root, model_name, FINAL_PARAMS)
    return PipelineModel.load(path)


def median_baseline_mae(train: DataFrame, test: DataFrame) -> DataFrame:
    """One row: mean |m - y| over test rows, m the exact median training label."""
    m = exact_percentiles(train, [], LABEL, {"m": 0.5}).select("m")
    return test.join(F.broadcast(m), how="inner").agg(
        F.avg(F.abs(F.col("m") - F.col(LABEL))).alias("baseline_mae"))


def train_duration_model(spark: SparkSession, root: str, model_name: str = DEFAULT_MODEL) -> DataFrame:
    """Train the final model on 2025 rows, save it, and check the reloaded model on 2026 rows."""
    path, train, test = _train_and_save(spark, root, model_name, FINAL_PARAMS)
    # Stored, as counts, errors and the median each read them again.
    train, test = stored(train.select(LABEL), "training-labels"), stored(test.select(LABEL, *PREDICTORS), "hold-out")
    model = PipelineModel.load(path)
    scored = predict(model, test)
    mae = scored.agg(F.count("*").alias("n_test"),
                     F.avg(F.abs(F.col("predicted_log_duration") - F.col(LABEL))).alias("mean_absolute_error"))
    n_train = train.agg(F.count("*").alias("n_train"))
    base = median_baseline_mae(train, test)
    return (n_train.join(mae, how="inner").join(base, how="inner")
            .select(F.lit(model_name).alias("model_name"), "n_train", "n_test",
                    "mean_absolute_error", "baseline_mae"))


def score_trips(spark: SparkSession, root: str, model_name: str = DEFAULT_MODEL) -> DataFrame:
    """Score every hold-out feature row with the saved model; store the scores with name and time."""
    model = load_or_train(spark, root, model_name)
    _, test = split_by_time(features.features_from_root(spark, root))
    scored = predict(model, test.select("ride_id", LABEL, *[p for p in PREDICTORS if p != LABEL]))
    out = stored(scored.select("ride_id", LABEL, "predicted_log_duration"), "scores")
    store = out.select("ride_id", F.lit(model_name).alias("model_name"), "predicted_log_duration",
                       F.localtimestamp().alias("scored_at"))
    store.write.mode("append").parquet(scores_path(spark, root))
    return out


def vector_slots(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """Map each slot of the assembled feature vector to its predictor."""
    probe = spark.createDataFrame([], predictor_schema())
    out = model.transform(probe)
    attrs = out.schema["features"].metadata["ml_attr"]["attrs"]
    rows = []
    for kind in attrs.values():
        for a in kind:
            name = a["name"]
            pred = next(p for p in PREDICTORS if name.startswith(f"{p}_ohe") or name == f"{p}_imp")
            rows.append((int(a["idx"]), pred))
    return spark.createDataFrame(rows, "idx int, feature string")


def predictor_schema() -> T.StructType:
    out = [T.StructField(LABEL, T.DoubleType())]
    for p in PREDICTORS:
        out.append(T.StructField(p, T.StringType() if p in CATEGORICAL_PREDICTORS else T.DoubleType()))
    return T.StructType(out)


def saved_nodes(spark: SparkSession, path: str) -> DataFrame:
    """All nodes of all trees of the model saved at `path`, as Spark stores them."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(f"{path}/stages")
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    gbt_dir = [s.getPath().toString() for s in fs.listStatus(jpath) if "GBTRegress" in s.getPath().getName()][0]
    return spark.read.parquet(f"{gbt_dir}/data").select("treeID", "nodeData.*")


def tree_importance(spark: SparkSession, path: str) -> DataFrame:
    """Per predictor: splits, mean gain and mean cover over all trees of a saved model.

    Read from the saved tree nodes (internal nodes have children). A one-hot
    cell predictor adds up the splits of all its slots. Predictors never split
    on get zeros.
    """
    model = PipelineModel.load(path)
    nodes = saved_nodes(spark, path)
    internal = nodes.where(F.col("leftChild") >= 0).select(
        F.col("split.featureIndex").alias("idx"), "gain", "rawCount")
    slots = F.broadcast(vector_slots(spark, model))
    per = internal.join(slots, "idx").groupBy("feature").agg(
        F.count("*").alias("importance_weight"), F.avg("gain").alias("importance_gain"),
        F.avg("rawCount").alias("importance_cover"))
    names = spark.createDataFrame([(p,) for p in PREDICTORS], "feature string")
    out = names.join(per, "feature", "left").select(
        "feature",
        F.coalesce("importance_weight", F.lit(0)).cast("bigint").alias("importance_weight"),
        F.coalesce("importance_gain", F.lit(0.0)).alias("importance_gain"),
        F.coalesce("importance_cover", F.lit(0.0)).cast("double").alias("importance_cover"))
    return out.orderBy(F.desc("importance_weight"), "feature")


def feature_importance(spark: SparkSession, root: str, model_name: str = DEFAULT_MODEL) -> DataFrame:
    load_or_train(spark, root, model_name)
    return tree_importance(spark, model_path(spark, root, model_name))


def trial_settings(n: int = TUNE_TRIALS, seed: int = 2025) -> list[tuple[float, int]]:
    """Seeded (learn_rate, max_tree_depth) draws from the search space."""
    import random
    rnd = random.Random(seed)
    return [(round(rnd.uniform(*LEARN_RATE_RANGE), 6), rnd.randint(*DEPTH_RANGE)) for _ in range(n)]


def trial_rounds(learn_rate: float, max_rounds: int = TUNE_MAX_ROUNDS) -> int:
    """Rounds of a trial. Each leaves a share of about 1 - rate to learn, so rounds go by 1 / rate and all trials train equally far."""
    return min(max_rounds, math.ceil(TUNE_DISTANCE / learn_rate))


def held_out_for_tuning(share: float) -> Column:
    """Whether a ride of the sample is held out. The sample is chosen by the plain hash of ride_id, so this one is salted."""
    digits = F.substring(F.md5(F.concat(F.lit("held-out-"), "ride_id")), 1, 4)
    return F.conv(digits, 16, 10).cast("int") / F.lit(65536.0) < share


def tune(sample: DataFrame, trials: int = TUNE_TRIALS, parallelism: int = TUNE_PARALLELISM,
         max_rounds: int = TUNE_MAX_ROUNDS, holdout: float = 0.2) -> DataFrame:
    """One row per trial: settings, held-out MAE, and which trial is optimal.

    The sample is split once by a hash of ride_id other than the one that chose
    the sample, whose rows all have a low value of that one; each trial fits on the larger part and is scored on the
    held-out part. Trials run `parallelism` at a time as concurrent Spark jobs.
    """
    spark = sample.sparkSession
    marked = sample.withColumn("_held", held_out_for_tuning(holdout)).persist()
    # A round of boosting runs several small jobs over the rows, so they lie in as few tasks as they need.
    fit_rows = prepared(model_input(marked.where(~F.col("_held")))).coalesce(1 + marked.count() // ROWS_PER_TASK).persist()
    held = prepared(model_input(marked.where(F.col("_held"))))
    settings = trial_settings(trials)

    def run(setting):
        lr, depth = setting
        model = duration_pipeline(lr, depth, trial_rounds(lr, max_rounds)).fit(fit_rows)
        error = F.avg(F.abs(F.col("predicted_log_duration") - F.col(LABEL)))
        return model.transform(held).agg(error).first()[0]

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        maes = list(pool.map(run, settings))
    marked.unpersist()
    fit_rows.unpersist()
    rows = [(i + 1, float(lr), int(d), float(m)) for i, ((lr, d), m) in enumerate(zip(settings, maes))]
    best = min(rows, key=lambda r: (r[3], r[0]))[0]
    schema = T.StructType([T.StructField("trial_id", T.LongType()), T.StructField("learn_rate", T.DoubleType()),
                           T.StructField("max_tree_depth", T.LongType()), T.StructField("mae", T.DoubleType())])
    return spark.createDataFrame(rows, schema).withColumn("is_optimal", F.col("trial_id") == F.lit(best))


def tune_duration_model(spark: SparkSession, root: str) -> DataFrame:
    return tune(stratified_tuning_sample(spark, root))


def train_and_evaluate(spark: SparkSession, root: str, model_name: str = "duration_gbt_tuned") -> DataFrame:
    """Split, check, sample, tune, train with the best trial, score the hold-out and write reports.

    Publishes the split, model input and sample as temp views; writes the
    trials, the reports and the importance table under a fresh report folder.
    """
    out_dir = scratch_path(spark, "model-reports")
    f = stored(features.features_from_root(spark, root), "features")
    train, test = split_by_time(f)
    train.createOrReplaceTempView("train_rows")
    test.createOrReplaceTempView("test_rows")
    model_input(train).createOrReplaceTempView("train_input")
    model_input(test).createOrReplaceTempView("test_input")
    correlations(f).write.mode("overwrite").parquet(f"{out_dir}/feature_correlations")
    sample = stored(tuning_sample(train), "tuning-sample")
    sample.createOrReplaceTempView("tuning_sample")
    sample_strata(sample).write.mode("overwrite").parquet(f"{out_dir}/sample_distribution")
    trials = stored(tune(sample), "trials")
    trials.write.mode("overwrite").parquet(f"{out_dir}/tuning_trials")
    trials.orderBy("mae", "trial_id").limit(BEST_TRIALS).write.mode("overwrite").parquet(f"{out_dir}/best_trials")
    best = trials.where("is_optimal").first()
    params = {"learn_rate": best["learn_rate"], "max_tree_depth": best["max_tree_depth"],
              "max_rounds": FINAL_PARAMS["max_rounds"]}
    model = fit_model(train, params["learn_rate"], params["max_tree_depth"], params["max_rounds"])
    path = model_path(spark, root, model_name)
    model.write().overwrite().save(path)
    scored = predict(PipelineModel.load(path), test).select(
        F.lit(model_name).alias("model_name"), "ride_id", F.col(LABEL).alias("y"),
        F.col("predicted_log_duration").alias("p"))
    scored = stored(scored, "hold-out-scores")
    duration_report(scored).write.mode("overwrite").parquet(f"{out_dir}/duration_metrics")
    error_by_bucket(scored).write.mode("overwrite").parquet(f"{out_dir}/error_by_duration")
    sample_predictions(scored).write.mode("overwrite").parquet(f"{out_dir}/prediction_sample")
    tree_importance(spark, path).write.mode("overwrite").parquet(f"{out_dir}/feature_importance")
    report = regression_report(scored)
    report.write.mode("overwrite").parquet(f"{out_dir}/regression_metrics")
    return spark.read.parquet(f"{out_dir}/regression_metrics")


def score_requests(spark: SparkSession, root: str, model_name: str = DEFAULT_MODEL) -> DataFrame:
    """Predicted minutes per servable planned trip, with distance and departure weather."""
    model = load_or_train(spark, root, model_name)
    feats = request_plans.build_request_features(spark, root)
    scored = predict(model, feats)
    return scored.select("request_id", (F.exp("predicted_log_duration") / 60.0).alias("predicted_minutes"),
                         (F.col("euclidean_dist_m") / 1000.0).alias("distance_km"),
                         "actual_temp", "precipitation_mm", "windspeed")
