"""Calendar and duration expressions on zone-less (TIMESTAMP_NTZ) times.

Times are wall-clock local time without a zone. Everything here stays in
TIMESTAMP_NTZ so that no session time zone or daylight-saving rule moves them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Hours of day that count as rush hour, on weekends too.
RUSH_HOURS = [7, 8, 9, 17, 18, 19]

# Trip-length bucket labels and their upper bounds in minutes (exclusive).
DURATION_BUCKETS = [
    ("under 5 min", 5.0),
    ("5–10 min", 10.0),
    ("10–20 min", 20.0),
    ("20–40 min", 40.0),
]
LONGEST_BUCKET = "over 40 min"
BUCKET_ORDER = [label for label, _ in DURATION_BUCKETS] + [LONGEST_BUCKET]


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hour_floor(ts) -> Column:
    """The start of the hour, as TIMESTAMP_NTZ (no daylight-saving shift)."""
    ts = col_(ts)
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts),
                                F.lit(0), F.lit(0))


def month_label(ts) -> Column:
    """'yyyy-MM' of a time; the partition label of month-partitioned tables."""
    return F.date_format(col_(ts), "yyyy-MM")


def wall_clock_micros(ts) -> Column:
    """Microseconds of a zone-less time since 1970, whatever the session's time zone."""
    ts = col_(ts)
    seconds = F.unix_date(F.to_date(ts)).cast("bigint") * 86_400 + F.hour(ts) * 3_600 + F.minute(ts) * 60
    return seconds * 1_000_000 + (F.date_part(F.lit("SECOND"), ts) * 1_000_000).cast("bigint")


def duration_seconds(start, end) -> Column:
    """Elapsed wall-clock seconds from start to end, fractions kept."""
    return (wall_clock_micros(end) - wall_clock_micros(start)) / F.lit(1e6)


def log_duration(start, end) -> Column:
    """Natural log of elapsed seconds with a floor of one second.

    Zero and negative durations give 0; a missing end gives null.
    """
    secs = duration_seconds(start, end)
    return F.when(secs.isNull(), F.lit(None).cast("double")).otherwise(
        F.log(F.when(secs < 1.0, F.lit(1.0)).otherwise(secs)))


def hour_of(ts) -> Column:
    return F.hour(col_(ts)).cast("bigint")


def month_of(ts) -> Column:
    return F.month(col_(ts)).cast("bigint")


def is_weekend(ts) -> Column:
    """Saturday or Sunday (weekday() counts Monday as 0)."""
    return F.weekday(col_(ts)) >= 5


def is_rush_hour(ts) -> Column:
    return F.hour(col_(ts)).isin(RUSH_HOURS)


def hour_bucket(hour) -> Column:
    """Hours 0-5 night, 6-10 morning, 11-15 midday, otherwise evening."""
    h = col_(hour)
    return (F.when(h <= 5, "night").when(h <= 10, "morning")
            .when(h <= 15, "midday").otherwise("evening"))


def duration_bucket_from_minutes(minutes) -> Column:
    """Trip-length bucket of a duration in minutes, upper bounds exclusive."""
    m = col_(minutes)
    expr = None
    for label, upper in DURATION_BUCKETS:
        expr = F.when(m < upper, label) if expr is None else expr.when(m < upper, label)
    return expr.otherwise(LONGEST_BUCKET)


def bucket_rank(bucket) -> Column:
    """Position of a bucket label from shortest (0) to longest (4)."""
    b = col_(bucket)
    expr = None
    for i, label in enumerate(BUCKET_ORDER):
        expr = F.when(b == label, i) if expr is None else expr.when(b == label, i)
    return expr
