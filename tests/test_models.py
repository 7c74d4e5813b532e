"""Yield models on small made-up feature tables: exact fits and held-out accuracy."""

from __future__ import annotations

import numpy as np
import pytest

from cropflow.plans import models
from cropflow.schema import MODEL_FEATURES, TARGET


def _features(n, seed, noise=0.05):
    rnd = np.random.default_rng(seed)
    dev = rnd.normal(0, 20, n)
    stress = rnd.normal(0, 3, n)
    temp = rnd.uniform(10, 35, n)
    days = rnd.integers(60, 150, n)
    fert = rnd.uniform(10, 80, n)
    support = rnd.integers(0, 3, n)
    weather = rnd.integers(0, 4, n)
    sunny, rainy, cloudy = (weather == 0).astype(int), (weather == 1).astype(int), (weather == 2).astype(int)
    y = (
        2.0 + 0.01 * dev - 0.05 * stress + 0.02 * temp + 0.003 * days + 0.01 * fert
        + 1.2 * support + 0.3 * sunny - 0.2 * rainy + 0.1 * cloudy
        + 0.5 * np.sin(dev / 10.0) * (support == 2)
        + rnd.normal(0, noise, n)
    )
    cols = [dev, stress, temp, days, fert, support, sunny, rainy, cloudy]
    rows = [tuple(float(c[i]) if j not in (3, 5, 6, 7, 8) else int(c[i]) for j, c in enumerate(cols)) + (float(y[i]),) for i in range(n)]
    return rows, np.column_stack(cols).astype(float), y


SCHEMA = (
    "Rainfall_Deviation double, Climate_Stress_Index double, Temperature_C double, Days_to_Harvest int, "
    "Soil_Fertility_Index double, Support_Level int, Weather_Sunny int, Weather_Rainy int, Weather_Cloudy int, "
    "Yield_tons_per_hectare double"
)


def test_linear_model_and_predictions_match_numpy(spark):
    rows, x, y = _features(400, 1)
    gold = spark.createDataFrame(rows, SCHEMA)
    fit = {r["term"]: r["coefficient"] for r in models.yield_linear_model(gold).collect()}
    design = np.column_stack([np.ones(len(y)), x])
    ref = np.linalg.lstsq(design, y, rcond=None)[0]
    assert [fit["intercept"]] + [fit[f] for f in MODEL_FEATURES] == pytest.approx(list(ref), rel=1e-7, abs=1e-9)

    silver = spark.createDataFrame([(i,) + r for i, r in enumerate(rows)], "obs_id long, " + SCHEMA)
    scored = {r["obs_id"]: (r["predicted_yield"], r["residual"]) for r in
              models.yield_model_predictions(silver, models.yield_linear_model(gold)).collect()}
    pred = design @ ref
    for i in (0, 17, 399):
        assert scored[i][0] == pytest.approx(pred[i], rel=1e-9)
        assert scored[i][1] == pytest.approx(y[i] - pred[i], abs=1e-9)


def test_linear_model_without_unique_fit_is_empty(spark):
    rows, _, _ = _features(100, 2)
    # Every row sunny: the indicator is constant, so the intercept is not identified.
    rows = [r[:6] + (1, 0, 0) + r[9:] for r in rows]
    gold = spark.createDataFrame(rows, SCHEMA)
    assert models.yield_linear_model(gold).count() == 0


def test_boosted_trees_beat_the_mean_on_held_out_rows(spark):
    rows, _, _ = _features(3000, 3, noise=0.2)
    gold = spark.createDataFrame(rows, SCHEMA)
    metrics = {r["metric"]: r["value"] for r in models.yield_boosted_tree_model(gold, max_iter=20).collect()}
    assert metrics["train_rows"] + metrics["test_rows"] == 3000
    assert 0.1 * 3000 < metrics["test_rows"] < 0.3 * 3000
    assert metrics["test_rmse"] < 0.5 * metrics["baseline_rmse"]
    assert metrics["test_r2"] > 0.7
    assert sum(metrics[f"importance_{f}"] for f in MODEL_FEATURES) == pytest.approx(1.0)
    assert TARGET == "Yield_tons_per_hectare"


def test_rows_of_one_large_partition_are_spread_for_a_fit(spark):
    rows = spark.range(1000).coalesce(1)
    sizes = [len(part) for part in models.spread_rows(rows, 1000, most=100).rdd.glom().collect()]
    assert sum(sizes) == 1000 and max(sizes) <= 110
    assert models.spread_rows(rows, 1000, most=1000).rdd.getNumPartitions() == 1
