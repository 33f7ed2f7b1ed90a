"""Declared schemas of the raw inputs and of the stored tables.

Nothing is ever inferred: raw tables are read with these schemas, and stored
tables are created with them.
"""

from pyspark.sql import types as T

TRIP_ROW_SCHEMA = T.StructType([
    T.StructField("ride_id", T.StringType()),
    T.StructField("rideable_type", T.StringType()),
    T.StructField("started_at", T.TimestampNTZType()),
    T.StructField("ended_at", T.TimestampNTZType()),
    T.StructField("start_station_name", T.StringType()),
    T.StructField("start_station_id", T.StringType()),
    T.StructField("end_station_name", T.StringType()),
    T.StructField("end_station_id", T.StringType()),
    T.StructField("start_lat", T.DoubleType()),
    T.StructField("start_lng", T.DoubleType()),
    T.StructField("end_lat", T.DoubleType()),
    T.StructField("end_lng", T.DoubleType()),
    T.StructField("member_casual", T.StringType()),
    T.StructField("archive", T.StringType()),
    T.StructField("entry", T.StringType()),
])

# The seven trip columns kept by the trip table, in canonical order.
TRIP_COLUMNS = [
    "ride_id", "rideable_type", "started_at", "ended_at",
    "start_station_id", "end_station_id", "member_casual",
]

# Columns a trip row must have to be loaded (besides both station ids).
TRIP_REQUIRED = ["ride_id", "rideable_type", "started_at", "ended_at", "member_casual"]

#: Where the weather is read.
WEATHER_LOCATIONS = ["uptown", "central", "harbor"]

STATION_ENTRY = T.StructType([
    T.StructField("station_id", T.StringType()),
    T.StructField("short_name", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("capacity", T.LongType()),
    T.StructField("region_id", T.StringType()),
])

STATION_FEED_SCHEMA = T.StructType([
    T.StructField("snapshot_id", T.LongType()),
    T.StructField("last_updated", T.TimestampNTZType()),
    T.StructField("ttl", T.LongType()),
    T.StructField("version", T.StringType()),
    T.StructField("data", T.StructType([
        T.StructField("stations", T.ArrayType(STATION_ENTRY)),
    ])),
])

HOURLY_MEASURES = [
    "temperature_2m", "apparent_temperature", "precipitation",
    "wind_speed_10m", "snowfall", "snow_depth",
]

WEATHER_DOC_SCHEMA = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("location", T.StructType([
        T.StructField("name", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
    ])),
    T.StructField("timezone", T.StringType()),
    T.StructField("hourly", T.StructType(
        [T.StructField("time", T.ArrayType(T.StringType()))]
        + [T.StructField(m, T.ArrayType(T.DoubleType())) for m in HOURLY_MEASURES]
    )),
])

# Forecasts come without the apparent temperature.
FORECAST_MEASURES = [m for m in HOURLY_MEASURES if m != "apparent_temperature"]

WEATHER_FORECAST_SCHEMA = T.StructType([
    T.StructField("forecast_id", T.LongType()),
    T.StructField("issued_at", T.TimestampNTZType()),
    WEATHER_DOC_SCHEMA["location"],
    T.StructField("hourly", T.StructType(
        [T.StructField("time", T.ArrayType(T.StringType()))]
        + [T.StructField(m, T.ArrayType(T.DoubleType())) for m in FORECAST_MEASURES]
    )),
])

DOCK_OUTAGE_SCHEMA = T.StructType([
    T.StructField("outage_id", T.LongType()),
    T.StructField("short_name", T.StringType()),
    T.StructField("dock_number", T.LongType()),
    T.StructField("reported_at", T.TimestampNTZType()),
    T.StructField("repaired_at", T.TimestampNTZType()),
])

HOLIDAY_ENTRY_SCHEMA = T.StructType([
    T.StructField("calendar", T.StringType()),
    T.StructField("holiday_date", T.DateType()),
    T.StructField("name", T.StringType()),
    T.StructField("year", T.LongType()),
])

TRIP_REQUEST_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("start_station", T.StringType()),
    T.StructField("end_station", T.StringType()),
    T.StructField("selected_time", T.TimestampNTZType()),
    T.StructField("is_ebike", T.BooleanType()),
    T.StructField("is_member", T.BooleanType()),
    T.StructField("location", T.StringType()),
    T.StructField("submitted_at", T.TimestampNTZType()),
])

TRIP_SCORE_SCHEMA = T.StructType([
    T.StructField("ride_id", T.StringType()),
    T.StructField("model_name", T.StringType()),
    T.StructField("predicted_log_duration", T.DoubleType()),
    T.StructField("scored_at", T.TimestampNTZType()),
])

TUNING_TRIAL_SCHEMA = T.StructType([
    T.StructField("study_id", T.LongType()),
    T.StructField("trial_id", T.LongType()),
    T.StructField("hyperparameters", T.StructType([
        T.StructField("learn_rate", T.DoubleType()),
        T.StructField("max_tree_depth", T.LongType()),
        T.StructField("l1_reg", T.DoubleType()),
        T.StructField("l2_reg", T.DoubleType()),
    ])),
    T.StructField("hparam_tuning_evaluation_metrics", T.StructType([
        T.StructField("mean_absolute_error", T.DoubleType()),
    ])),
    T.StructField("status", T.StringType()),
    T.StructField("start_time", T.TimestampNTZType()),
    T.StructField("end_time", T.TimestampNTZType()),
])

RAW_SCHEMAS = {
    "trip_rows": TRIP_ROW_SCHEMA,
    "station_feed": STATION_FEED_SCHEMA,
    "weather_docs": WEATHER_DOC_SCHEMA,
    "weather_forecasts": WEATHER_FORECAST_SCHEMA,
    "dock_outages": DOCK_OUTAGE_SCHEMA,
    "holiday_entries": HOLIDAY_ENTRY_SCHEMA,
    "trip_requests": TRIP_REQUEST_SCHEMA,
    "trip_scores": TRIP_SCORE_SCHEMA,
    "tuning_trials": TUNING_TRIAL_SCHEMA,
}

# Stored trip table: the seven trip columns, the partition label, and the
# archive coordinates of the loaded version (kept so that an upsert can decide
# which version is current whatever order archives are loaded in).
TRIP_TABLE_SCHEMA = T.StructType(
    [f for f in TRIP_ROW_SCHEMA.fields if f.name in TRIP_COLUMNS]
    + [T.StructField("source_archive", T.StringType()),
       T.StructField("source_entry", T.StringType()),
       T.StructField("month_label", T.StringType())]
)

STATION_TABLE_SCHEMA = T.StructType([
    T.StructField("short_name", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
])

WEATHER_TABLE_SCHEMA = T.StructType([
    T.StructField("datetime", T.TimestampNTZType()),
    T.StructField("location", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("temperature_2m", T.DoubleType()),
    T.StructField("apparent_temp", T.DoubleType()),
    T.StructField("precipitation_mm", T.DoubleType()),
    T.StructField("windspeed", T.DoubleType()),
    T.StructField("snowfall", T.DoubleType()),
    T.StructField("snow_depth", T.DoubleType()),
    T.StructField("is_rainy", T.BooleanType()),
    T.StructField("precip_last_3h", T.DoubleType()),
    T.StructField("mins_since_rain", T.DoubleType()),
])

HOLIDAY_TABLE_SCHEMA = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("name", T.StringType()),
    T.StructField("year", T.LongType()),
    T.StructField("holiday_type", T.StringType()),
])

FEATURE_SCHEMA = T.StructType([
    T.StructField("ride_id", T.StringType()),
    T.StructField("log_duration", T.DoubleType()),
    T.StructField("rideable_type", T.StringType()),
    T.StructField("is_member", T.BooleanType()),
    T.StructField("is_ebike", T.BooleanType()),
    T.StructField("started_at", T.TimestampNTZType()),
    T.StructField("hour", T.LongType()),
    T.StructField("is_weekend", T.BooleanType()),
    T.StructField("is_rush_hour", T.BooleanType()),
    T.StructField("month", T.LongType()),
    T.StructField("is_holiday", T.BooleanType()),
    T.StructField("origin_h3_r9", T.StringType()),
    T.StructField("origin_h3_r8", T.StringType()),
    T.StructField("origin_h3_r7", T.StringType()),
    T.StructField("dest_h3_r9", T.StringType()),
    T.StructField("dest_h3_r8", T.StringType()),
    T.StructField("dest_h3_r7", T.StringType()),
    T.StructField("od_pair_r9", T.StringType()),
    T.StructField("od_pair_r8", T.StringType()),
    T.StructField("od_encoded", T.DoubleType()),
    T.StructField("euclidean_dist_m", T.DoubleType()),
    T.StructField("manhattan_dist_m", T.DoubleType()),
    T.StructField("dist_ratio", T.DoubleType()),
    T.StructField("actual_temp", T.DoubleType()),
    T.StructField("apparent_temp", T.DoubleType()),
    T.StructField("precipitation_mm", T.DoubleType()),
    T.StructField("is_raining", T.BooleanType()),
    T.StructField("windspeed", T.DoubleType()),
    T.StructField("snowfall", T.DoubleType()),
    T.StructField("snow_depth", T.DoubleType()),
    T.StructField("precip_last_3h", T.DoubleType()),
    T.StructField("mins_since_rain", T.DoubleType()),
])

FEATURE_COLUMNS = [f.name for f in FEATURE_SCHEMA.fields]
FEATURE_BOOLEANS = [f.name for f in FEATURE_SCHEMA.fields if isinstance(f.dataType, T.BooleanType)]

# The model's label and its 19 predictors, in the order the model sees them.
LABEL = "log_duration"
PREDICTORS = [
    "is_member", "is_ebike", "hour", "month", "is_weekend", "is_rush_hour", "is_holiday",
    "origin_h3_r8", "dest_h3_r8", "od_encoded", "euclidean_dist_m", "dist_ratio",
    "actual_temp", "precipitation_mm", "windspeed", "snowfall", "snow_depth",
    "precip_last_3h", "mins_since_rain",
]
CATEGORICAL_PREDICTORS = ["origin_h3_r8", "dest_h3_r8"]
