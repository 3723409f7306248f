import math

import numpy as np
import pytest

from roadstat.operators.redundancy import explained_by_others
from roadstat.plans.monthly_series import decompose_rates
from roadstat.plans.panel_measures import recover_panel_measures, redundant_measures
from roadstat.plans.rate_table import read_rate_sources
from roadstat.schema import PANEL_COLUMNS, PANEL_MEASURES


def panel_of(spark, rows):
    """Panel rows with 1 in every column that a row does not name."""
    schema = ", ".join(f"{c} {'string' if c == 'date_str' else 'double' if c == 'accident_rate' else 'bigint'}"
                       for c in PANEL_COLUMNS)
    base = {**dict.fromkeys(PANEL_COLUMNS, 1), "date_str": "2020/1/1", "accident_rate": 0.5}
    return spark.createDataFrame([tuple({**base, **row}[c] for c in PANEL_COLUMNS) for row in rows], schema)


def test_missing_values_come_from_agreeing_rows_of_the_same_date(spark):
    panel = panel_of(spark, [
        {"pds": None, "psg": None, "code": 1, "no_exp_learner": None}, {"pds": 7, "psg": 1, "code": 2},
        {"date_str": "2020-01-01", "psg": 2, "pds": 7, "accident_rate": None, "code": 3},
        {"date_str": None, "pds": None, "code": 4}, {"district_id": None, "pds": None, "code": 5}])
    once = recover_panel_measures(panel)
    got = {r["code"]: (r["pds"], r["psg"], r["no_exp_learner"], r["accident_rate"], r["n_recovered"]) for r in once.collect()}
    assert got == {1: (7, None, None, 0.5, 1), 2: (7, 1, 1, 0.5, 0), 3: (7, 2, 1, 0.5, 1),
                   4: (None, 1, 1, 0.5, 0), 5: (None, 1, 1, 0.5, 0)}
    again = recover_panel_measures(once.drop("n_recovered"))
    assert again.agg({"n_recovered": "sum"}).first()[0] == 0


def test_explained_share_equals_a_direct_fit(spark):
    draw = np.random.default_rng(5)
    x = draw.integers(10 ** 6, 10 ** 6 + 50, size=(300, 3))  # whole numbers, so that sums are exact
    values = np.column_stack([x, x[:, 0] + draw.integers(0, 20, size=300), x[:, 1] + 2 * x[:, 2], np.full(300, 4.0)])
    names = list("abcdef")
    rows = spark.createDataFrame([tuple(map(float, v)) for v in values] + [(None,) * 6], ", ".join(f"{c} double" for c in names))
    got = {name: (n, r2) for name, n, r2 in explained_by_others(rows.repartition(7), names)}
    centred = values - values.mean(axis=0)
    for i, name in enumerate("abcde"):
        others = np.delete(centred, [i, 5], axis=1)
        rest = centred[:, i] - others @ np.linalg.lstsq(others, centred[:, i], rcond=1e-12)[0]
        assert got[name] == (300, pytest.approx(1 - (rest @ rest) / (centred[:, i] @ centred[:, i]), abs=1e-9))
    assert got["e"][1] == pytest.approx(1) and got["f"] == (300, None)


def test_redundancy_of_an_empty_panel_lists_all_measures(spark):
    rows = redundant_measures(panel_of(spark, []).limit(0)).collect()
    assert [(r["measure"], r["n"], r["r2"]) for r in rows] == [(m, 0, None) for m in PANEL_MEASURES]


def test_planted_trend_and_season_are_found(spark):
    def season(month):
        return 0.1 * math.sin(math.pi * month / 6)

    months = [(y, m) for y in (2018, 2019, 2020) for m in range(1, 13)]
    panel = panel_of(spark, [{"date_str": f"{y}/{m}/9", "accident_rate": 0.2 + 0.01 * i + season(m)}
                             for i, (y, m) in enumerate(months)]
                     + [{"district_id": 2, "date_str": "2020/1/1"}])
    rows = decompose_rates(panel).orderBy("district_id", "date").collect()
    assert rows[-1]["trend"] is None and rows[-1]["seasonal"] is None and rows[-1]["rate"] == 0.5
    for i, row in enumerate(rows[:-1]):
        assert row["seasonal"] == pytest.approx(season(months[i][1]), abs=1e-9)
        if 6 <= i < 30:
            assert row["trend"] == pytest.approx(0.2 + 0.01 * i) and row["residual"] == pytest.approx(0, abs=1e-9)
        else:
            assert row["trend"] is None and row["residual"] is None
