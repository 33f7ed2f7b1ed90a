"""How far each numeric feature can be computed from the others."""

from __future__ import annotations

import numpy as np
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.stat import Correlation
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.plans import features
from spokewise.session import stored

COLUMNS = [
    "is_member", "is_ebike", "hour", "month", "is_weekend", "is_rush_hour", "is_holiday", "euclidean_dist_m", "manhattan_dist_m", "dist_ratio",
    "actual_temp", "apparent_temp", "precipitation_mm", "windspeed", "snowfall", "snow_depth", "precip_last_3h", "mins_since_rain",
]
#: Share of a column's variance from which the others are taken to determine it.
DETERMINED = 0.999999999


def collinearity(table: DataFrame, columns: list[str] = COLUMNS) -> DataFrame:
    """`vif`, the variance inflation factor, of each column, and the column that it correlates with most.

    Only rows without a null in any column count. One pass over them gives the
    matrix of correlations; the rest is arithmetic on that small matrix. The
    factor is null for a column that the others determine, and everything is for a constant one.
    """
    spark = table.sparkSession
    rows = stored(table.select(*(F.col(c).cast("double").alias(c) for c in columns)).dropna(), "predictors")
    spread = rows.agg(*(F.max(c) - F.min(c) for c in columns)).first()
    varied = sorted(c for c, width in zip(columns, spread) if width)
    found = dict.fromkeys(columns, (None, None, None))
    if varied:
        vectors = VectorAssembler(inputCols=varied, outputCol="all").transform(rows).select("all")
        r = np.atleast_2d(Correlation.corr(vectors, "all").first()[0].toArray())
        for i, name in enumerate(varied):
            others = np.delete(np.arange(len(varied)), i)
            if not len(others):
                found[name] = (1.0, None, None)
                continue
            explained = float(r[i, others] @ np.linalg.lstsq(r[np.ix_(others, others)], r[i, others], rcond=1e-12)[0])
            # The columns are in alphabetical order, so the first of equals is the one wanted.
            closest = others[np.argmax(np.round(np.abs(r[i, others]), 6))]
            found[name] = (None if explained > DETERMINED else 1 / (1 - explained), varied[closest], float(r[i, closest]))
    return spark.createDataFrame([(name, *found[name]) for name in columns], "predictor string, vif double, closest_predictor string, correlation double")


def predictor_collinearity(spark: SparkSession, root: str) -> DataFrame:
    return collinearity(features.features_from_root(spark, root))
