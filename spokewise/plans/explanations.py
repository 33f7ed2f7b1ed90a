"""What each predictor adds to a predicted trip duration.

A node of a tree stands for the mean output of its tree over the training rides
that reach it. On a ride's way from the root to a leaf, each step changes this
mean, and the change belongs to the predictor that the node splits on. The changes
depend on the leaf alone, so they are added up once for each leaf of the saved
model; a ride then only adds up the leaves it falls into, one per tree.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.plans import features
from spokewise.plans.model import DEFAULT_MODEL, load_or_train, model_path, prepared, saved_nodes, split_by_time, vector_slots
from spokewise.schemas import PREDICTORS


def leaf_effects(nodes: pd.DataFrame, weights: list[float], predictor_of: dict[int, int]) -> tuple[float, np.ndarray, np.ndarray]:
    """The base value, the effects of every leaf (a row each, a column per predictor), and the row of each tree's first leaf.

    `nodes` are those of all trees, with `treeID`, `id` (in preorder), `prediction`,
    `rawCount`, `leftChild`, `rightChild` and `feature`, the slot split on;
    `predictor_of` gives the column of a slot.
    """
    base, effects, first = 0.0, [], []
    for tree, part in nodes.sort_values(["treeID", "id"]).groupby("treeID"):
        left, right, slot = (part[c].to_numpy() for c in ("leftChild", "rightChild", "feature"))
        rides, mean = part["rawCount"].to_numpy(float), part["prediction"].to_numpy(float).copy()
        # Children come after their parent in preorder: means pass upwards from the end, effects downwards from the start.
        for i in range(len(part) - 1, -1, -1):
            if left[i] >= 0:
                mean[i] = np.average(mean[[left[i], right[i]]], weights=rides[[left[i], right[i]]])
        effect = np.zeros((len(part), len(PREDICTORS)))
        for i in range(len(part)):
            for child in (left[i], right[i]) if left[i] >= 0 else ():
                effect[child] = effect[i]
                effect[child, predictor_of[slot[i]]] += weights[tree] * (mean[child] - mean[i])
        base += weights[tree] * mean[0]
        first.append(sum(map(len, effects)))
        effects.append(effect[left < 0])
    return base, np.concatenate(effects), np.array(first)


def explain(spark: SparkSession, path: str, rides: DataFrame) -> DataFrame:
    """`ride_id`, the prediction of the model saved at `path`, its base value and `<predictor>_effect` for each predictor.

    Base value and effects add up to the prediction. Only the model's trees pass
    through the driver; their size is bounded by the training rounds and depth.
    """
    model = PipelineModel.load(path)
    position = {p: i for i, p in enumerate(PREDICTORS)}
    slots = {r["idx"]: position[r["feature"]] for r in vector_slots(spark, model).collect()}
    nodes = saved_nodes(spark, path).select("treeID", "id", "prediction", "rawCount", "leftChild", "rightChild",
                                            F.col("split.featureIndex").alias("feature")).toPandas()
    base, effects, first = leaf_effects(nodes, model.stages[-1].treeWeights, slots)

    @F.pandas_udf("array<double>")
    def added_up(leaves: pd.Series) -> pd.Series:
        total = np.zeros((len(leaves), effects.shape[1]))
        if len(leaves):
            for start, leaf in zip(first, np.stack(leaves.to_numpy()).astype(np.int64).T):
                total += effects[start + leaf]
        return pd.Series(list(total))

    model.stages[-1].setLeafCol("leaves")
    scored = model.transform(prepared(rides)).withColumn("effects", added_up(vector_to_array("leaves")))
    return scored.select("ride_id", "predicted_log_duration", F.lit(base).alias("base_value"),
                         *(F.col("effects")[i].alias(f"{p}_effect") for i, p in enumerate(PREDICTORS)))


def explain_trip_predictions(spark: SparkSession, root: str, model_name: str = DEFAULT_MODEL) -> DataFrame:
    """Explain the saved model's prediction for every hold-out ride."""
    load_or_train(spark, root, model_name)
    _, test = split_by_time(features.features_from_root(spark, root))
    return explain(spark, model_path(spark, root, model_name), test.select("ride_id", *PREDICTORS))
