"""Activity recognition: out-of-fold predictions against numpy, and odd groups."""

from __future__ import annotations

import numpy as np

from tablekit.plans import records

EXAMPLES = "run string, position long, label double, features array<double>"


def test_predictions_match_numpy(spark):
    random = np.random.default_rng(2)
    rows = [(f"run{i % 7}", i, float(i % 3 + 1), [float(i % 3 + random.normal()), float(random.normal()), 5.0])
            for i in range(600)]
    got = records.recognise_activities(spark.createDataFrame(rows, EXAMPLES)).collect()
    assert len(got) == len(rows)
    fold = {r.position: r.fold for r in got}
    features = np.array([row[3][:2] for row in rows])
    labels, folds = np.array([row[2] for row in rows]), np.array([fold[row[1]] for row in rows])
    assert (np.bincount(folds) > 150).all()
    for r in got:
        scores = {}
        for label in (1.0, 2.0, 3.0):
            known = features[(labels == label) & (folds != r.fold)]
            mean, variance = known.mean(0), known.var(0)
            scores[label] = np.log(len(known)) - (
                np.log(variance) + (features[r.position] - mean) ** 2 / variance).sum() / 2
        assert r.prediction == max(scores, key=scores.get)


def test_lone_example_has_no_prediction(spark):
    rows = [("a", 1, 2.0, [1.0])] + [("b", i, 4.0, [1.0, 2.0]) for i in range(30)]
    got = {(r.run, r.position): r.prediction
           for r in records.recognise_activities(spark.createDataFrame(rows, EXAMPLES)).collect()}
    assert got.pop(("a", 1)) is None
    assert set(got.values()) == {4.0}


def test_beats_guessing_on_recorded_runs(spark, sf_small):
    got = records.recognise_activities_at(spark, sf_small).toPandas()
    assert (got.prediction == got.label).mean() > 1.3 * got.label.value_counts(normalize=True).max()


def test_no_examples(spark):
    assert records.recognise_activities(spark.createDataFrame([], EXAMPLES)).collect() == []
