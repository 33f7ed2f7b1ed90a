"""A sample extended by months equals one drawn from all rides at once."""

import os

import pytest

from spokewise.functions.time import month_label
from spokewise.plans.features import features_from_root
from spokewise.plans.model import tuning_sample
from spokewise.plans.sample_store import extend_sample
from spokewise.session import stored


@pytest.fixture(scope="module")
def table(spark, data_dir):
    return stored(features_from_root(spark, os.path.join(data_dir, "sf0.001")), "sample-store")


def ids(df):
    return sorted(r["ride_id"] for r in df.select("ride_id").collect())


def test_later_months_join_without_the_old_rides(table, scratch_dir):
    months = sorted(r[0] for r in table.select(month_label("started_at")).distinct().collect())
    old, new = table.where("started_at < '2026-01-01'"), table.where("started_at >= '2026-01-01'")
    assert ids(extend_sample(old, scratch_dir, [m for m in months if m < "2026"])) == ids(tuning_sample(old))
    both = extend_sample(new, scratch_dir, [m for m in months if m >= "2026"])
    assert ids(both) == ids(tuning_sample(table)) and set(both.columns) == set(tuning_sample(table).columns)


def test_months_that_kept_too_little_are_read_again(spark, table, scratch_dir):
    """One stratum over two Januaries, of which the first holds nearly all small hashes."""
    row = table.where("started_at >= '2025-01-01' AND started_at < '2025-02-01'").limit(1).drop("ride_id")
    rides = spark.range(300).selectExpr("cast(id AS string) AS ride_id").crossJoin(row)
    small = "md5(ride_id) < '4'"
    rides = stored(rides.selectExpr(*(f"CASE WHEN {small} THEN started_at ELSE started_at + INTERVAL 1 YEAR END AS started_at" if c == "started_at" else c
                                      for c in table.columns)), "two-januaries")
    extend_sample(rides, scratch_dir, ["2025-01"], margin=1, spare=0)
    assert ids(extend_sample(rides, scratch_dir, ["2026-01"], margin=1, spare=0)) == ids(tuning_sample(rides))
