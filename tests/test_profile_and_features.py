import math

import numpy as np
import pytest

from roadstat.operators.features import category_index, fill_median, standardize
from roadstat.operators.profile import (
    approx_medians,
    constant_columns,
    correlation_matrix,
    describe,
    dispersion,
    pair_density,
)
from roadstat.operators.quantiles import lower_medians


def test_lower_median_and_fill(spark):
    df = spark.createDataFrame([(v, "t") for v in (1, 2, 4, 10, None)], "x long, s string")
    assert lower_medians(df, ["x"]) == {"x": 2}
    filled = fill_median(df, ["x"])
    assert filled.schema["x"].dataType.simpleString() == "bigint"
    assert sorted(r["x"] for r in filled.collect()) == [1, 2, 2, 4, 10]


def test_fill_median_all_null_column_stays_null(spark):
    df = spark.createDataFrame([(None, 1), (None, 2)], "x long, y long")
    assert [r["x"] for r in fill_median(df, ["x", "y"]).collect()] == [None, None]


def test_category_index_frequency_order(spark):
    df = spark.createDataFrame([(v,) for v in (10, 10, 2, 2, 7, None)], "c long")
    got = {r["label"]: (r["n"], r["idx"]) for r in category_index(df, ["c"]).collect()}
    assert got == {"10": (2, 0.0), "2": (2, 1.0), "7": (1, 2.0), None: (0, 3.0)}


def test_standardize_constant_is_zero(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0), (None, 5.0)], "x double, k double")
    out = standardize(df, ["x", "k"]).collect()
    assert [r["z_k"] for r in out] == [0.0, 0.0, 0.0, 0.0]
    zs = [r["z_x"] for r in out if r["z_x"] is not None]
    assert zs == pytest.approx([-1.0, 0.0, 1.0]) and out[3]["z_x"] is None


def test_correlation_against_numpy_with_nulls_and_constants(spark):
    rng = np.random.default_rng(3)
    n = 200
    a = rng.normal(size=n)
    b = 2 * a + rng.normal(size=n)
    c = np.full(n, 7.0)
    data = [(float(x), float(y) if i % 7 else None, float(z)) for i, (x, y, z) in enumerate(zip(a, b, c))]
    df = spark.createDataFrame(data, "a double, b double, c double")
    got = {(r["x"], r["y"]): (r["n"], r["r"]) for r in correlation_matrix(df, ["c", "b", "a"]).collect()}
    mask = np.array([i % 7 != 0 for i in range(n)])
    expected = np.corrcoef(a[mask], b[mask])[0, 1]
    assert got[("a", "b")][0] == mask.sum() and got[("a", "b")][1] == pytest.approx(expected, abs=1e-12)
    assert got[("a", "c")] == (n, None) and got[("b", "c")][1] is None


def test_describe_dispersion_constant(spark):
    df = spark.createDataFrame([(1, 1, "a"), (1, 2, None), (2, 2, "b"), (2, 2, "c")], "g long, x long, s string")
    d = {r["column_name"]: r for r in describe(df).collect()}
    assert d["s"]["data_type"] == "string" and d["s"]["n"] == 3 and d["s"]["mean"] is None
    assert d["x"]["mean"] == pytest.approx(1.75) and d["x"]["min_value"] == 1.0
    v = {r["column_name"]: r for r in dispersion(df, ["x"]).collect()}
    assert v["x"]["variance"] == pytest.approx(0.25) and v["x"]["stddev"] == pytest.approx(0.5)
    const = [(r["g"], r["column_name"], r["value"], r["n"]) for r in constant_columns(df, ["g"], ["x"]).collect()]
    assert const == [(2, "x", 2.0, 2)]


def test_approx_median_is_observed(spark):
    df = spark.createDataFrame([(float(v),) for v in (1, 2, 4, 10)] + [(None,)], "x double")
    r = approx_medians(df, ["x"]).first()
    assert r["n"] == 4 and r["median"] == 2.0


def test_pair_density_counts_sum_to_rows(spark):
    data = [(float(i), float(i % 5), 0.1 * (i % 3)) for i in range(100)] + [(None, 1.0, 0.2)]
    df = spark.createDataFrame(data, "a double, b double, r double")
    out = pair_density(df, ["a", "b", "r"], "r", bins=20).collect()
    per_pair = {}
    for row in out:
        per_pair[(row["x"], row["y"])] = per_pair.get((row["x"], row["y"]), 0) + row["n"]
        assert 1 <= row["x_bin"] <= 20 and 1 <= row["y_bin"] <= 20
    assert per_pair == {("a", "b"): 100, ("a", "r"): 100, ("b", "r"): 101}
    assert max(r["x_bin"] for r in out if r["x"] == "a") == 20
    assert not math.isnan(out[0]["mean_rate"])
