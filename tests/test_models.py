import numpy as np
import pytest
from pyspark.sql import functions as F

from roadstat.operators.models import fit_kmeans, fit_linear, linear_coefficients, regression_metrics, spread_rows
from roadstat.plans.forecast import prediction_residuals


def test_linear_recovers_planted_coefficients(spark):
    rng = np.random.default_rng(0)
    x1, x2 = rng.normal(size=500), rng.normal(size=500)
    y = 0.5 + 2.0 * x1 - 1.0 * x2 + rng.normal(scale=0.01, size=500)
    df = spark.createDataFrame([(float(a), float(b), float(c)) for a, b, c in zip(x1, x2, y)], "x1 double, x2 double, y double")
    coef = linear_coefficients(fit_linear(df, ["x1", "x2"], "y"), ["x1", "x2"])
    assert coef["intercept"] == pytest.approx(0.5, abs=0.01)
    assert coef["x1"] == pytest.approx(2.0, abs=0.01) and coef["x2"] == pytest.approx(-1.0, abs=0.01)


def test_linear_fitted_values_with_collinear_features(spark):
    rng = np.random.default_rng(1)
    a, b = rng.integers(0, 50, 300).astype(float), rng.integers(0, 50, 300).astype(float)
    total = a + b  # exactly collinear third feature
    y = 0.01 * a + 0.02 * b + rng.normal(scale=0.001, size=300)
    df = spark.createDataFrame([tuple(map(float, r)) for r in zip(a, b, total, y)], "a double, b double, t double, y double")
    model = fit_linear(df, ["a", "b", "t"], "y")
    pred = np.array([r["prediction"] for r in model.transform(df).select("prediction").collect()])
    X = np.column_stack([np.ones(300), a, b, total])
    expected = X @ np.linalg.lstsq(X, y, rcond=None)[0]
    assert np.abs(pred - expected).max() < 1e-4


def test_regression_metrics_formula(spark):
    df = spark.createDataFrame([(1.0, 1.5), (2.0, 2.0), (3.0, 2.5), (4.0, 4.0)], "y double, p double")
    m = regression_metrics(df, "y", "p").first()
    sse = 0.25 + 0 + 0.25 + 0
    assert m["rmse"] == pytest.approx((sse / 4) ** 0.5) and m["r2"] == pytest.approx(1 - sse / 5.0)


def test_kmeans_separates_clusters(spark):
    rng = np.random.default_rng(2)
    centres = [(0, 0), (100, 100), (0, 100)]
    data = [(float(cx + rng.normal()), float(cy + rng.normal()), i) for i, (cx, cy) in enumerate(centres) for _ in range(50)]
    df = spark.createDataFrame(data, "x double, y double, truth int")
    out = fit_kmeans(df, ["x", "y"], k=3, seed=1).transform(df)
    pairs = {(r["truth"], r["cluster"]) for r in out.select("truth", "cluster").distinct().collect()}
    assert len(pairs) == 3 and len({p[1] for p in pairs}) == 3


def test_residual_line(spark):
    df = spark.createDataFrame([(1, None, 1, 1, 0.1, 0.15), (1, None, 1, 1, 0.2, 0.19), (1, None, 1, 1, 0.3, 0.33)],
                               "district_id long, date date, vehicle_class_code long, code long, accident_rate double, prediction double")
    out = prediction_residuals(df).collect()
    assert sum(r["line_residual"] for r in out) == pytest.approx(0.0, abs=1e-12)
    assert [r["error"] for r in out] == pytest.approx([-0.05, 0.01, -0.03])
    flat = df.withColumn("accident_rate", F.lit(0.2))
    assert [r["line_residual"] for r in prediction_residuals(flat).collect()] == pytest.approx(
        [0.15 - 0.67 / 3, 0.19 - 0.67 / 3, 0.33 - 0.67 / 3])


def test_least_squares_exact_with_collinear_features(spark):
    from roadstat.operators.models import least_squares

    rng = np.random.default_rng(4)
    a, b = rng.integers(0, 500, 2000).astype(float), rng.integers(0, 500, 2000).astype(float)
    total = a + b
    total[:5] += 1  # nearly, not exactly, collinear
    y = 0.001 * a + 0.002 * b + rng.normal(scale=0.01, size=2000)
    df = spark.createDataFrame([tuple(map(float, r)) for r in zip(a, b, total, y)], "a double, b double, t double, y double")
    fit = least_squares(df, ["a", "b", "t"], "y")
    pred = np.array([r[0] for r in df.select(fit.prediction()).collect()])
    X = np.column_stack([np.ones(2000), a, b, total])
    expected = X @ np.linalg.lstsq(X, y, rcond=None)[0]
    assert np.abs(pred - expected).max() < 1e-9


def test_long_partitions_are_spread_before_a_fit(spark):
    df = spark.range(1000).coalesce(1).select("id", (F.col("id") % 7).cast("double").alias("y"))
    parts = spread_rows(df, most=100).rdd.glom().collect()
    assert len(parts) == 10 and max(map(len, parts)) <= 110
    assert sorted(r["id"] for p in parts for r in p) == list(range(1000))
    assert parts == spread_rows(df, most=100).rdd.glom().collect()
    assert spread_rows(df, most=1000).rdd.getNumPartitions() == 1
