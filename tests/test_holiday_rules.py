"""Rule-generated holiday calendars against the holiday table and known weekend shifts."""

import datetime as dt
import os

from pyspark.sql import functions as F

from spokewise.plans.holiday_rules import holiday_calendar, holiday_calendar_rules


def test_rules_reproduce_the_holiday_table(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    got = holiday_calendar_rules(spark, root).select("calendar", "year", "holiday_date", "name")
    want = spark.read.parquet(f"{root}/holiday_entries.parquet").select(
        "calendar", F.col("year").cast("int"), F.col("holiday_date").cast("date"), "name").distinct()
    assert got.exceptAll(want).count() == 0
    assert want.exceptAll(got).count() == 0


def test_weekend_holidays_get_observed_days(spark):
    years = spark.createDataFrame([(2021,), (2022,), (2022,), (None,)], "year int")
    rows = holiday_calendar(years).where("calendar = 'US' and is_observed").collect()
    days = {(r["year"], r["holiday_date"]) for r in rows}
    # 2022-01-01 is a Saturday, 2022-12-25 a Sunday, 2021-07-04 a Sunday.
    assert (2022, dt.date(2021, 12, 31)) in days
    assert (2022, dt.date(2022, 12, 26)) in days
    assert (2021, dt.date(2021, 7, 5)) in days
    all_2022 = holiday_calendar(years).where("calendar = 'US-NY' and year = 2022 and not is_observed")
    assert all_2022.count() == 14
