"""Planned-trip requests: the serving side of the model, as batch jobs over a table.

A request names its stations as typed, a departure time, rider choices and a
weather location. These jobs resolve the names, look up the weather known at
departure (a backward as-of lookup over the prior 24 hours), build the 19
model predictors the way serving builds them, and score them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokewise.functions import geo
from spokewise.functions.hashing import md5_mod, od_pair
from spokewise.functions.time import hour_floor, hour_of, is_rush_hour, is_weekend, month_of
from spokewise.plans import features, ingest
from spokewise.schemas import PREDICTORS
from spokewise.session import stored
from spokewise.sources.tables import read_raw

CONTENT = ["start_station", "end_station", "selected_time", "is_ebike", "is_member", "location"]
LOOKBACK_HOURS = 24
RAIN_THRESHOLD = 0.1


def resubmissions(requests: DataFrame) -> DataFrame:
    """Groups of two or more requests with identical content (nulls equal, text exact)."""
    g = requests.groupBy(*CONTENT).agg(
        F.min("request_id").alias("first_request_id"), F.count("*").alias("requests"),
        F.min("submitted_at").alias("first_submitted"), F.max("submitted_at").alias("last_submitted"))
    return g.where(F.col("requests") >= 2).select("first_request_id", "requests", "first_submitted",
                                                  "last_submitted")


def request_resubmissions(spark: SparkSession, root: str) -> DataFrame:
    return resubmissions(read_raw(spark, root, "trip_requests"))


def normalise_name(c) -> Column:
    """Trim white space at both ends and lower-case."""
    c = F.col(c) if isinstance(c, str) else c
    return F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))


def stations_by_name(stations: DataFrame) -> DataFrame:
    """One station per normalised name: among equal names the greatest short_name wins."""
    s = stations.where(F.col("name").isNotNull() & F.col("lat").isNotNull() & F.col("lon").isNotNull())
    g = s.groupBy(normalise_name("name").alias("_key")).agg(
        F.max(F.struct("short_name", "lat", "lon")).alias("_s"))
    return g.select("_key", F.col("_s.short_name").alias("short_name"), F.col("_s.lat").alias("lat"),
                    F.col("_s.lon").alias("lon"))


def resolve_stations(requests: DataFrame, stations: DataFrame) -> DataFrame:
    """Status and, for 'ok' requests, both resolved stations with coordinates."""
    names = stored(stations_by_name(stations), "station-names")
    st = names.select(F.col("_key").alias("_sk"), F.col("short_name").alias("_ss"),
                      F.col("lat").alias("_sla"), F.col("lon").alias("_slo"))
    en = names.select(F.col("_key").alias("_ek"), F.col("short_name").alias("_es"),
                      F.col("lat").alias("_ela"), F.col("lon").alias("_elo"))
    r = requests.withColumns({"_rs": normalise_name("start_station"), "_re": normalise_name("end_station")})
    r = r.join(st, r["_rs"] == st["_sk"], "left").join(en, r["_re"] == en["_ek"], "left")
    status = (F.when(F.col("start_station").isNull() | F.col("end_station").isNull(), "missing_name")
              .when(F.col("_sk").isNull() | F.col("_ek").isNull(), "unknown_station")
              .when(F.col("_sk") == F.col("_ek"), "same_station").otherwise("ok"))
    r = r.withColumn("status", status)
    ok = F.col("status") == "ok"

    def keep(c):
        return F.when(ok, F.col(c))
    return r.select("request_id", "status",
                    keep("_ss").alias("start_short_name"), keep("_sla").alias("start_lat"),
                    keep("_slo").alias("start_lon"), keep("_es").alias("end_short_name"),
                    keep("_ela").alias("end_lat"), keep("_elo").alias("end_lon"))


def resolve_request_stations(spark: SparkSession, root: str) -> DataFrame:
    return resolve_stations(read_raw(spark, root, "trip_requests"), ingest.stations(spark, root))


def as_of_series(requests: DataFrame, weather: DataFrame, series: str, hours: int = LOOKBACK_HOURS,
                 threshold: float = RAIN_THRESHOLD) -> DataFrame:
    """Latest reading in (t - hours, t] of the request's hourly series, t = departure hour.

    `series` names the column of both tables that tells the series apart, such as
    the location. The answer depends on series and hour alone, so it is found once for each
    pair that any request asks for and joined to the requests. The range join is
    an equi-join: each pair expands to its `hours` hour keys, which meet the
    readings on series and hour. Rain history is computed inside the
    window only (unrounded): the sum over up to three window rows before the
    latest, and 60 times the rows back to the latest rainy one. Requests with an
    empty window are absent.
    """
    asked = [series, "_t"]
    r = requests.where(F.col("selected_time").isNotNull() & F.col(series).isNotNull())
    r = r.select("request_id", series, hour_floor("selected_time").alias("_t"))
    keys = r.select(*asked).distinct().select(*asked, F.explode(F.sequence(F.lit(0), F.lit(hours - 1))).alias("_k"))
    keys = keys.select(*asked, (F.col("_t") - F.make_dt_interval(hours=F.col("_k"))).alias("datetime"))
    measures = ["temperature_2m", "precipitation_mm", "windspeed", "snowfall", "snow_depth"]
    j = keys.join(weather.select(series, "datetime", *measures), [series, "datetime"])
    j = j.withColumn("_rn", F.row_number().over(Window.partitionBy(*asked).orderBy(F.desc("datetime"))))
    known = j.groupBy(*asked).agg(
        F.max(F.when(F.col("_rn") == 1, F.struct("datetime", *measures))).alias("_l"),
        F.sum(F.when(F.col("_rn").between(2, 4), F.col("precipitation_mm"))).alias("_p3"),
        F.min(F.when(F.col("precipitation_mm") > threshold, F.col("_rn"))).alias("_rain"))
    return r.join(stored(known, "weather-as-of"), asked).select(
        "request_id", series, F.col("_l.datetime").alias("weather_time"),
        F.col("_l.temperature_2m").alias("actual_temp"), F.col("_l.precipitation_mm").alias("precipitation_mm"),
        F.col("_l.windspeed").alias("windspeed"), F.col("_l.snowfall").alias("snowfall"),
        F.col("_l.snow_depth").alias("snow_depth"),
        F.coalesce(F.col("_p3"), F.lit(0.0)).alias("precip_last_3h"),
        F.coalesce((F.col("_rain") - 1).cast("double") * F.lit(60.0), F.lit(0.0)).alias("mins_since_rain"))


def weather_as_of(requests: DataFrame, weather: DataFrame) -> DataFrame:
    """Weather at each planned departure, by the readings at the request's location."""
    return as_of_series(requests, weather, "location").drop("location")


def request_weather_as_of(spark: SparkSession, root: str) -> DataFrame:
    return weather_as_of(read_raw(spark, root, "trip_requests"), ingest.weather(spark, root))


def request_features(requests: DataFrame, stations: DataFrame, weather: DataFrame,
                     holidays: DataFrame, holiday_types=("federal",)) -> tuple[DataFrame, DataFrame]:
    """(features, rejected): the 19 predictors per servable request, and the others with a reason.

    Serving marks only federal holidays, takes the weather at the request's own
    location, and cuts rain history at the look-back window; callers can pass
    other holiday types, series or look-backs to align it with training.
    """
    res = resolve_stations(requests, stations)
    wx = weather_as_of(requests, weather)
    cells = stored(features.station_cells(stations).select("short_name", "h3_r8", "h3_r9"), "station-cells")
    days = (holidays.where(F.col("holiday_type").isin(list(holiday_types)))
            .select(F.col("date").alias("_d")).distinct().withColumn("is_holiday", F.lit(True)))
    r = requests.join(res, "request_id", "inner").join(wx, "request_id", "left")
    reason = (F.when(F.col("status") != "ok", F.col("status"))
              .when(F.col("selected_time").isNull(), F.lit("missing_time"))
              .when(F.col("weather_time").isNull(), F.lit("no_weather")))
    r = r.withColumn("reason", reason)
    rejected = r.where(F.col("reason").isNotNull()).select("request_id", "reason")
    ok = r.where(F.col("reason").isNull())
    ok = ok.join(cells.select(F.col("short_name").alias("start_short_name"), F.col("h3_r8").alias("origin_h3_r8"),
                              F.col("h3_r9").alias("origin_h3_r9")), "start_short_name", "left")
    ok = ok.join(cells.select(F.col("short_name").alias("end_short_name"), F.col("h3_r8").alias("dest_h3_r8"),
                              F.col("h3_r9").alias("dest_h3_r9")), "end_short_name", "left")
    ok = ok.withColumn("_d", F.to_date("selected_time")).join(days, "_d", "left")
    eu = geo.haversine_m("start_lat", "start_lon", "end_lat", "end_lon")
    mh = geo.manhattan_m("start_lat", "start_lon", "end_lat", "end_lon")
    ok = ok.withColumns({
        "hour": hour_of("selected_time"), "month": month_of("selected_time"),
        "is_weekend": is_weekend("selected_time"), "is_rush_hour": is_rush_hour("selected_time"),
        "is_holiday": F.coalesce(F.col("is_holiday"), F.lit(False)),
        "od_encoded": md5_mod(od_pair("origin_h3_r9", "dest_h3_r9")),
        "euclidean_dist_m": eu, "_m": mh,
    }).withColumn("dist_ratio", geo.dist_ratio("euclidean_dist_m", "_m"))
    return ok.select("request_id", *PREDICTORS), rejected


def _request_inputs(spark: SparkSession, root: str):
    return (read_raw(spark, root, "trip_requests"), ingest.stations(spark, root),
            ingest.weather(spark, root), ingest.holidays(spark, root))


def build_request_features(spark: SparkSession, root: str) -> DataFrame:
    feats, _ = request_features(*_request_inputs(spark, root))
    return feats


def rejected_requests(spark: SparkSession, root: str) -> DataFrame:
    _, rejected = request_features(*_request_inputs(spark, root))
    return rejected
