"""The tree-model flow on a made-up panel with a planted rate signal."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadstat.plans.forecast import (
    actual_vs_predicted,
    box_stats_by_method,
    fit_forecast_models,
    forecast_future,
    model_eval,
    rate_driver_importances,
    rolling_prediction_comparison,
    test_rows as scored_test_rows,
)
from roadstat.schema import PANEL_COLUMNS, PANEL_MEASURES


@pytest.fixture(scope="module")
def synthetic_panel(spark):
    # Made-up panel rows: the rate depends on vct_vehicle only; other measures are noise.
    rng = np.random.default_rng(11)
    pairs = [(1, 1), (2, 3), (27, 2), (34, 22)]
    rows = []
    for district in (1, 2, 3):
        for year in range(2019, 2025):
            for month in range(1, 13):
                for vc, code in pairs:
                    values = {m: int(rng.integers(0, 1000)) for m in PANEL_MEASURES}
                    values["no_valid_lic_type4"] = None if rng.random() < 0.05 else values["no_valid_lic_type4"]
                    rate = 0.0005 * values["vct_vehicle"] + rng.normal(scale=0.005)
                    rows.append({**values, "district_id": district, "date_str": f"{year}/{month}/1",
                                 "vehicle_class_code": vc, "code": code, "accident_rate": float(rate)})
    rows.append({**{m: 1 for m in PANEL_MEASURES}, "district_id": 1, "date_str": "2020/1/1",
                 "vehicle_class_code": 1, "code": 1, "accident_rate": None})  # unlabelled row
    schema = ", ".join(f"{c} {'string' if c == 'date_str' else 'double' if c == 'accident_rate' else 'bigint'}"
                       for c in PANEL_COLUMNS)
    return spark.createDataFrame([tuple(r[c] for c in PANEL_COLUMNS) for r in rows], schema)


@pytest.fixture(scope="module")
def models(spark, synthetic_panel):
    return fit_forecast_models(spark, synthetic_panel, rounds=10, trees=20)


def test_held_out_accuracy(spark, models):
    metrics = {r["split"]: r for r in model_eval(spark, models, "rf_prediction").collect()}
    assert metrics["test"]["r2"] > 0.8 and metrics["train"]["r2"] > 0.8
    assert metrics["train"]["n"] + metrics["test"]["n"] == 3 * 6 * 12 * 4  # the unlabelled row is dropped
    gbt = {r["split"]: r for r in model_eval(spark, models, "gbt_prediction").collect()}
    assert gbt["test"]["r2"] > 0.8


def test_forest_predictions_within_training_labels(spark, models):
    scored = spark.read.parquet(models.test_path)
    bounds = scored.where(F.col("split") == "train").agg(F.min("accident_rate"), F.max("accident_rate")).first()
    preds = scored.agg(F.min("rf_prediction"), F.max("rf_prediction")).first()
    assert bounds[0] <= preds[0] and preds[1] <= bounds[1]


def test_forecast_rows_and_comparisons(spark, models, synthetic_panel):
    forecasts = forecast_future(spark, models, synthetic_panel)
    assert forecasts.count() == 3 * 4 * 12 * 2
    assert {r[0] for r in forecasts.select("model").distinct().collect()} == {"rf", "gbt"}
    test = scored_test_rows(spark, models)
    by_date = actual_vs_predicted(test)
    assert by_date.agg(F.sum("n")).first()[0] == test.count()
    boxes = box_stats_by_method(test)
    assert {r[0] for r in boxes.select("method").distinct().collect()} == {"Actual", "RF Prediction", "GBT Prediction"}
    rolled = rolling_prediction_comparison(test, forecasts)
    assert rolled.count() == 3 * test.count() + forecasts.count()


def test_importances_rank_planted_feature_first(synthetic_panel):
    imp = rate_driver_importances(synthetic_panel, trees=20).orderBy("rank").collect()
    assert len(imp) == 35 and imp[0]["feature"] == "vct_vehicle"
    assert sum(r["importance"] for r in imp) == pytest.approx(1.0)
    assert all(r["importance"] >= 0 for r in imp)


def test_backtest_by_model(spark, synthetic_panel):
    from roadstat.plans.forecast import backtest_by_model

    out = {(r["district_id"], r["model"]): r for r in backtest_by_model(synthetic_panel, 2024, rounds=5, trees=10).collect()}
    assert {m for _, m in out} == {"rf", "gbt", "seasonal"}
    for d in (1, 2, 3):
        assert out[(d, "rf")]["n"] == 48 and out[(d, "seasonal")]["n"] == 48
        # the planted signal is learnable, the seasonal mean is not
        assert out[(d, "rf")]["rmse"] < out[(d, "seasonal")]["rmse"]
