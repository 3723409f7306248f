import pytest

from roadstat.operators.quantiles import box_stats, iqr_filter, iqr_outliers, lower_medians, quartile_fences


def test_interpolated_fences(spark):
    df = spark.createDataFrame([(1, v) for v in (1, 2, 4, 10, None)], "g long, v long")
    r = quartile_fences(df, ["g"], ["v"]).first()
    assert (r["n"], r["q1"], r["q3"], r["iqr"]) == (4, 1.75, 5.5, 3.75)
    assert r["lower"] == pytest.approx(-3.875) and r["upper"] == pytest.approx(11.125)


def test_approx_fences_observed_values(spark):
    df = spark.createDataFrame([(1, float(v)) for v in range(1, 2001)], "g long, v double")
    r = quartile_fences(df, ["g"], ["v"], exact=False).first()
    assert abs(r["q1"] - 500) <= 2 and abs(r["q3"] - 1500) <= 2


def test_filter_keeps_fence_values_and_drops_nulls(spark):
    # fences of 1, 2, 4, 10 are -3.875 and 11.125; 11.125 lies on the fence
    data = [(1, 1.0, 1.0), (1, 2.0, 2.0), (1, 4.0, 4.0), (1, 10.0, 10.0), (1, None, 3.0)]
    df = spark.createDataFrame(data, "g long, a double, b double")
    kept = iqr_filter(df, ["g"], ["a"])
    assert kept.count() == 4
    df2 = spark.createDataFrame([(1, v) for v in (1.0, 2.0, 4.0, 10.0, 11.125, 30.0)], "g long, a double")
    fenced = quartile_fences(df2, ["g"], ["a"]).first()
    kept2 = sorted(r["a"] for r in iqr_filter(df2, ["g"], ["a"]).collect())
    assert all(fenced["lower"] <= v <= fenced["upper"] for v in kept2)
    assert 30.0 not in kept2


def test_outlier_reasons(spark):
    data = [(1, v, v) for v in range(1, 21)] + [(1, 1000, 5), (1, 5, 1000), (1, 1000, 1000), (1, None, 5)]
    df = spark.createDataFrame(data, "district_id long, n long, d long")
    out = sorted(((r["n"], r["d"], r["reason"]) for r in iqr_outliers(df, ["district_id"], "n", "d").collect()),
                 key=lambda r: (r[0] is None, r))
    assert out == sorted([(1000, 5, "numerator"), (5, 1000, "denominator"), (1000, 1000, "both"),
                          (None, 5, "null")], key=lambda r: (r[0] is None, r))


def test_box_stats(spark):
    df = spark.createDataFrame([(1, float(v)) for v in (1, 2, 3, 4, 5, 6, 7, 8, 9, 100)], "m int, v double")
    r = box_stats(df, ["m"], "v").first()
    assert r["median"] == 5.5 and r["whisker_high"] == 9.0 and r["whisker_low"] == 1.0 and r["n_outliers"] == 1


def test_exact_quantiles_match_percentile_with_ties(spark):
    import numpy as np
    from pyspark.sql import functions as F

    from roadstat.operators.quantiles import exact_quantiles

    rng = np.random.default_rng(5)
    data = [(int(g), float(v)) for g in range(3) for v in np.round(rng.normal(size=700 * (g + 1)), 1)]
    data += [(3, 2.5)] + [(4, 1.0), (4, 1.0), (4, 3.0)]  # a single value; repeated values
    df = spark.createDataFrame(data, "g long, v double")
    probs = [0.0, 0.25, 0.5, 0.75, 1.0]
    got = {r["g"]: (r["n"], r["q"]) for r in exact_quantiles(df, ["g"], "v", probs, slices=16).collect()}
    want = {r["g"]: (r["n"], r["q"]) for r in df.groupBy("g").agg(
        F.count("v").alias("n"), F.percentile("v", probs).alias("q")).collect()}
    assert got.keys() == want.keys()
    for g in want:
        assert got[g][0] == want[g][0]
        assert got[g][1] == pytest.approx(want[g][1], abs=1e-12)


def test_medians_and_box_stats_equal_a_sort_however_rows_are_spread(spark):
    import numpy as np

    rng = np.random.default_rng(11)
    data = [(float(x) if rng.random() > 0.1 else None, int(i), 7, None) for x, i in
            zip(np.round(rng.lognormal(sigma=4, size=3000), 3), rng.integers(0, 40, 3000))]
    df = spark.createDataFrame(data, "x double, i long, same long, none long")
    x, i = sorted(r[0] for r in data if r[0] is not None), sorted(r[1] for r in data)
    want = {"x": x[(len(x) + 1) // 2 - 1], "i": i[1499], "same": 7, "none": None}
    boxes = set()
    for parts in (1, 3, 7):
        spread = df.repartition(parts, "x")
        assert lower_medians(spread, df.columns) == want
        assert lower_medians(spread, df.columns, accuracy=10, most=5) == want  # several rounds of narrowing
        boxes.add(tuple(box_stats(spread, ["same"], "x").first()))
    q1, median, q3 = np.percentile(x, [25, 50, 75])
    inside = [v for v in x if q1 - 1.5 * (q3 - q1) <= v <= q3 + 1.5 * (q3 - q1)]
    assert len(boxes) == 1
    assert boxes.pop() == pytest.approx((7, len(x), q1, median, q3, inside[0], inside[-1], len(x) - len(inside)))
