"""How far the predictors built for planned trips stray from what the model was trained on.

Serving takes the weather at the request's own location, cuts rain history at a
day and knows federal holidays only; training averages the city's weather, looks
back over the whole series and knows all holidays. The other predictors are built alike.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.functions.time import hour_floor
from spokewise.plans import features, ingest
from spokewise.plans.requests import request_features
from spokewise.session import stored
from spokewise.sources.tables import read_raw

COMPARED = ["is_holiday", "actual_temp", "precipitation_mm", "windspeed", "snowfall", "snow_depth", "precip_last_3h", "mins_since_rain"]
#: Smaller differences come from the order of additions.
TOLERANCE = 0.000001


def skew(served: DataFrame, times: DataFrame, weather: DataFrame, holidays: DataFrame) -> DataFrame:
    """One row per predictor in `COMPARED`: requests with both values, how many differ, and the mean differences.

    `served` holds the predictors of each request and `times` its `selected_time`.
    Requests for an hour without the city's temperature are left out, since
    training has no such rides.
    """
    city = features.average_hourly_weather(weather).where("temperature_2m IS NOT NULL").withColumnRenamed("temperature_2m", "actual_temp")
    city = city.select(F.col("datetime").alias("hour_start"), *(F.col(c).alias(f"trained_{c}") for c in COMPARED[1:]))
    days = holidays.select(F.col("date").alias("day")).distinct().withColumn("on_holiday", F.lit(True))
    asked = times.select("request_id", hour_floor("selected_time").alias("hour_start"), F.to_date("selected_time").alias("day"))
    both = (served.select("request_id", *COMPARED).join(asked, "request_id").join(city, "hour_start").join(days, "day", "left")
            .withColumn("trained_is_holiday", F.col("on_holiday").isNotNull()))

    def report(name: str):
        gap = F.col(name).cast("double") - F.col(f"trained_{name}").cast("double")
        return F.struct(F.lit(name).alias("predictor"), F.count(gap).alias("requests"), F.count_if(F.abs(gap) > TOLERANCE).alias("differing"),
                        F.avg(gap).alias("mean_difference"), F.avg(F.abs(gap)).alias("mean_absolute_difference")).alias(name)

    return both.agg(*(report(c) for c in COMPARED)).select(F.inline(F.array(*COMPARED)))


def serving_skew_report(spark: SparkSession, root: str) -> DataFrame:
    requests, weather, holidays = read_raw(spark, root, "trip_requests"), stored(ingest.weather(spark, root), "weather"), ingest.holidays(spark, root)
    served, _ = request_features(requests, ingest.stations(spark, root), weather, holidays)
    return skew(served, requests, weather, holidays)
