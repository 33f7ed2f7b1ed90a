"""Holiday calendars generated from holiday rules, with observed days.

A stand-in for a holiday library: each rule names a date in a year (a fixed
day, the n-th weekday of a month, or the last weekday of a month, plus an
optional day offset). Rules marked `observed` also give an "(observed)" day
when they fall on a weekend: Saturday moves to Friday, Sunday to Monday.

The federal calendar `US` holds the federal rules; the state calendar
`US-NY` holds the federal rules and the state rules.

Every (calendar, year) is expanded by exploding the rule list on the years'
rows and computing dates with column expressions, so no join is needed and
the work grows only with the number of years asked for.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.sources.tables import read_raw

# Holiday rules: (name, scope, month, kind, day or weekday, n, day offset, observed).
# kind "fixed": day of month; "nth": the n-th given weekday (1=Sunday .. 7=Saturday);
# "last": the last given weekday of the month. scope "federal" or "state".
HOLIDAY_RULES = [
    ("Year Opening Day", "federal", 1, "fixed", 1, 0, 0, True),
    ("Civic Founders Day", "federal", 1, "nth", 2, 3, 0, False),
    ("State Charter Day", "state", 2, "fixed", 12, 0, 0, True),
    ("Suffrage Pioneers Day", "state", 2, "fixed", 15, 0, 0, False),
    ("Charter Heritage Day", "federal", 2, "nth", 2, 3, 0, False),
    ("Remembrance Day", "federal", 5, "last", 2, 0, 0, False),
    ("Liberation Day", "federal", 6, "fixed", 19, 0, 0, True),
    ("Republic Day", "federal", 7, "fixed", 4, 0, 0, True),
    ("Workers Day", "federal", 9, "nth", 2, 1, 0, False),
    ("Navigators Day", "federal", 10, "nth", 2, 2, 0, False),
    ("Ballot Day", "state", 11, "nth", 2, 1, 1, False),
    ("Service Members Day", "federal", 11, "fixed", 11, 0, 0, True),
    ("Harvest Thanks Day", "federal", 11, "nth", 5, 4, 0, False),
    ("Midwinter Day", "federal", 12, "fixed", 25, 0, 0, True),
]

# Calendars and the rule scopes each one holds.
CALENDAR_SCOPES = [("US", ["federal"]), ("US-NY", ["federal", "state"])]

_RULE_FIELDS = ["name", "scope", "month", "kind", "day", "n", "offset", "observed"]


def _rule_literals() -> Column:
    return F.array(*[F.struct(*[F.lit(v).alias(k) for k, v in zip(_RULE_FIELDS, rule)])
                     for rule in HOLIDAY_RULES])


def _calendar_literals() -> Column:
    return F.array(*[F.struct(F.lit(c).alias("calendar"), F.array(*map(F.lit, scopes)).alias("scopes"))
                     for c, scopes in CALENDAR_SCOPES])


def _rule_date(year: Column) -> Column:
    """The date a rule gives in `year` (rule fields are columns of the row)."""
    first = F.make_date(year, F.col("month"), F.lit(1))
    last = F.last_day(first)
    nth = F.date_add(first, F.pmod(F.col("day") - F.dayofweek(first), F.lit(7)) + F.lit(7) * (F.col("n") - 1))
    final = F.date_sub(last, F.pmod(F.dayofweek(last) - F.col("day"), F.lit(7)))
    base = (F.when(F.col("kind") == "fixed", F.make_date(year, F.col("month"), F.col("day")))
            .when(F.col("kind") == "nth", nth)
            .otherwise(final))
    return F.date_add(base, F.col("offset"))


def holiday_calendar(years: DataFrame) -> DataFrame:
    """(calendar, year, holiday_date, name, is_observed) for every distinct `year` of `years`."""
    y = years.select(F.col("year").cast("int").alias("year")).where(F.col("year").isNotNull()).distinct()
    rows = (y.select("year", F.explode(_calendar_literals()).alias("c"))
            .select("year", "c.*")
            .select("year", "calendar", "scopes", F.explode(_rule_literals()).alias("r"))
            .where(F.array_contains(F.col("scopes"), F.col("r.scope")))
            .select("year", "calendar", "r.*"))
    rows = rows.withColumn("holiday_date", _rule_date(F.col("year")))
    dow = F.dayofweek("holiday_date")
    shifted = F.when(dow == 7, F.date_sub("holiday_date", 1)).when(dow == 1, F.date_add("holiday_date", 1))
    actual = rows.select("calendar", "year", "holiday_date", "name", F.lit(False).alias("is_observed"))
    observed = (rows.where(F.col("observed") & shifted.isNotNull())
                .select("calendar", "year", shifted.alias("holiday_date"),
                        F.concat(F.col("name"), F.lit(" (observed)")).alias("name"),
                        F.lit(True).alias("is_observed")))
    return actual.unionByName(observed)


def holiday_calendar_rules(spark: SparkSession, root: str) -> DataFrame:
    """Calendars generated by rule for every year the holiday table covers."""
    return holiday_calendar(read_raw(spark, root, "holiday_entries").select("year"))
