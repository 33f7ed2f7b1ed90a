"""A short search over the smallest tables, and early stopping."""

import os

from pyspark.ml import Pipeline, PipelineModel

from spokewise.plans import model
from spokewise.plans.model import stratified_tuning_sample, trial_rounds, tune


def test_one_trial_wins(spark, data_dir):
    trials = tune(stratified_tuning_sample(spark, os.path.join(data_dir, "sf0.001")), trials=2, max_rounds=4).collect()
    assert [t["trial_id"] for t in trials] == [1, 2]
    assert [t["mae"] for t in trials if t["is_optimal"]] == [min(t["mae"] for t in trials)]


def test_slow_learners_get_more_rounds():
    assert [trial_rounds(rate) for rate in (0.2, 0.1, 0.05, 0.03, 0.01)] == [15, 30, 60, 100, 100]


def test_early_stopping_keeps_the_first_trees_without_another_fit(spark, data_dir, scratch_dir, monkeypatch):
    rows = stratified_tuning_sample(spark, os.path.join(data_dir, "sf0.001")).persist()
    want = model.duration_pipeline(0.3, 3, 2).fit(model.prepared(model.model_input(rows)))
    fits, fit = [], Pipeline.fit
    monkeypatch.setattr(Pipeline, "fit", lambda self, data: fits.append(1) or fit(self, data))
    monkeypatch.setattr(model, "early_stop_rounds", lambda losses, bound: 2)
    got = model.fit_model(rows, 0.3, 3, 5)
    assert len(fits) == 1 and got.stages[-1].getNumTrees == 2
    got.save(f"{scratch_dir}/model")
    scores = [[r["predicted_log_duration"] for r in model.predict(m, rows.orderBy("ride_id")).collect()]
              for m in (want, got, PipelineModel.load(f"{scratch_dir}/model"))]
    assert scores[0] == scores[1] == scores[2]
    rows.unpersist()
