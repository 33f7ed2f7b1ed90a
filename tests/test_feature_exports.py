"""Feature CSV exports: exact round trip and reading files written by other tools."""

import datetime as dt
import os

import pytest

from spokewise.plans import ingest
from spokewise.plans.feature_exports import export_features_csv, read_feature_exports
from spokewise.plans.features import build_features
from spokewise.schemas import FEATURE_SCHEMA


def test_round_trip_equals_feature_build(spark, data_dir, scratch_dir):
    feats = build_features(spark, os.path.join(data_dir, "odd"))
    export_features_csv(feats, f"{scratch_dir}/exports")
    back = read_feature_exports(spark, f"{scratch_dir}/exports")
    assert back.columns == feats.columns
    assert back.exceptAll(feats).count() == 0
    assert feats.exceptAll(back).count() == 0


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def test_header_names_booleans_bom_and_text_ids(spark, scratch_dir):
    cols = FEATURE_SCHEMA.fieldNames()
    values = {c: "1.5" for c in cols}
    values.update(ride_id="6740.10", rideable_type="classic_bike", started_at="2025-03-01 08:15:30.123",
                  hour="8", month="3", origin_h3_r9="9:1:2", is_member=" TRUE ", is_ebike="false",
                  is_weekend="yes", is_rush_hour="", is_holiday="False", is_raining="true")
    reordered = list(reversed(cols)) + ["extra"]
    # Made-up export file: reversed column order, an unknown column and a byte-order mark.
    line = ",".join(values.get(c, "zzz") for c in reordered)
    _write(f"{scratch_dir}/in/month_label=2025-03/a.csv", "﻿" + ",".join(reordered) + "\n" + line + "\n")
    _write(f"{scratch_dir}/in/month_label=2025-03/b.csv", ",".join(cols) + "\n"
           + ",".join(values[c] for c in cols) + "\n")
    rows = read_feature_exports(spark, f"{scratch_dir}/in").collect()
    assert len(rows) == 2
    for r in rows:
        assert r["ride_id"] == "6740.10"
        assert r["started_at"] == dt.datetime(2025, 3, 1, 8, 15, 30, 123000)
        assert r["hour"] == 8 and r["log_duration"] == 1.5
        assert (r["is_member"], r["is_ebike"], r["is_weekend"], r["is_rush_hour"], r["is_holiday"]) == \
            (True, False, None, None, False)


def test_file_missing_a_column_is_rejected(spark, scratch_dir):
    cols = FEATURE_SCHEMA.fieldNames()[1:]
    _write(f"{scratch_dir}/bad/x.csv", ",".join(cols) + "\n" + ",".join("1" for _ in cols) + "\n")
    with pytest.raises(ValueError, match="ride_id"):
        read_feature_exports(spark, f"{scratch_dir}/bad")


def test_features_are_computed_once_for_their_export(spark, data_dir, scratch_dir):
    root = os.path.join(data_dir, "sf0.001")
    computed = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            computed.add(batch.num_rows)
            yield batch

    feats = build_features(spark, root)
    export_features_csv(feats.mapInArrow(count, feats.schema), scratch_dir, rides=ingest.ride_starts(spark, root))
    assert computed.value == feats.count() == read_feature_exports(spark, scratch_dir).count()
