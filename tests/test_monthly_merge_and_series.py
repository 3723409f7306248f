import datetime as dt

import pytest

from roadstat.plans.monthly_merge import merge_monthly_tables, read_monthly_csv
from roadstat.plans.monthly_series import fill_missing_months, lagged_rate_drivers, rate_change_points
from roadstat.schema import COLLISION_MEASURES, PANEL_COLUMNS


def collision_rows(spark, rows):
    """Raw collision rows with the same text count in every measure."""
    schema = "district_id long, yr_mth string, " + ", ".join(f"{c} string" for c in COLLISION_MEASURES)
    return spark.createDataFrame([(d, m) + (v,) * len(COLLISION_MEASURES) for d, m, v in rows], schema)


def panel_rows(spark, rows):
    """Panel rows of one district; ``rows`` are (date text, rate, pds)."""
    schema = ", ".join(f"{c} {'string' if c == 'date_str' else 'double' if c == 'accident_rate' else 'bigint'}"
                       for c in PANEL_COLUMNS)
    base = {**dict.fromkeys(PANEL_COLUMNS, 1)}
    return spark.createDataFrame([tuple({**base, "date_str": d, "accident_rate": r, "pds": p}[c] for c in PANEL_COLUMNS)
                                  for d, r, p in rows], schema)


def test_gaps_lie_on_a_line_and_ends_stay_null(spark):
    raw = collision_rows(spark, [(1, "202001", "10"), (1, "202004", "16"), (1, "202005", None), (2, "202001", "3")])
    got = {(r["district_id"], r["date"].month): (r["vct_obj"], r["n_filled"]) for r in fill_missing_months(raw).collect()}
    assert got == {(1, 1): (10, 0), (1, 2): (12, 7), (1, 3): (14, 7), (1, 4): (16, 0), (1, 5): (None, 0), (2, 1): (3, 0)}


def test_change_point_is_the_one_large_shift(spark):
    rates = [0.1, 0.1, 0.1, 0.1, 0.1, 0.1, 0.1, 0.5, 0.5, 0.5]
    panel = panel_rows(spark, [(f"2020/{m}/1", r, 1) for m, r in enumerate(rates, 1)])
    (point,) = rate_change_points(panel).collect()
    assert point["date"] == dt.date(2020, 8, 1) and point["shift"] == pytest.approx(0.4)
    assert rate_change_points(panel, factor=5.0).count() == 0


def test_leading_measure_correlates_at_its_lag(spark):
    counts = [3, 9, 4, 1, 7, 7, 2, 8, 5, 6, 1, 9]
    rates = [0.0, 0.0] + [c / 10 for c in counts[:-2]]  # follows the count by two months
    panel = panel_rows(spark, [(f"2020/{m}/1", r, c) for m, (r, c) in enumerate(zip(rates, counts), 1)])
    got = {(r["measure"], r["lag"]): (r["n"], r["r"]) for r in lagged_rate_drivers(panel).collect()}
    assert len(got) == 31 * 13
    assert got["pds", 2] == (10, pytest.approx(1.0)) and abs(got["pds", 0][1]) < 0.9
    assert got["psg", 2] == (10, None) and got["pds", 12] == (0, None)


def test_any_monthly_table_joins_the_merge(spark):
    a = spark.createDataFrame([(1, "202001", 5, "#"), (1, "bad", 6, "")], "district_id long, yr_mth string, n long, n_indi string")
    b = spark.createDataFrame([(1, "202001", 7), (1, "202001", 8), (2, "202002", 9)], "district_id long, yr_mth string, n long")
    merged = merge_monthly_tables({"a": a, "b": b})
    assert merged.columns == ["district_id", "date", "n_a", "n_b"]
    assert sorted((r["district_id"], r["n_a"] or 0, r["n_b"]) for r in merged.collect()) == [(1, 5, 7), (1, 5, 8), (2, 0, 9)]


def test_published_file_is_read_by_column_names(spark, tmp_path):
    # Made-up publisher file: a byte-order mark, blanks around names, another column order.
    path = tmp_path / "counts.csv"
    path.write_text('﻿note, PDS ,CCYY_YR_MTH,district_id\n"say ""hi"", ok\nbye","1,108",202001,3\n,NA,202002,3\n')
    got = [tuple(r) for r in read_monthly_csv(spark, str(path), ["pds"]).collect()]
    assert got == [('say "hi", ok\nbye', 1108, "202001", 3), (None, None, "202002", 3)]
    with pytest.raises(ValueError, match="counts.csv: missing columns psg"):
        read_monthly_csv(spark, str(path), ["pds", "psg"])
    path.write_text("district_id,pds\n1,2\n")
    with pytest.raises(ValueError, match="counts.csv: no period column"):
        read_monthly_csv(spark, str(path), ["pds"])


def test_later_rates_are_found_without_a_join(spark):
    panel = panel_rows(spark, [(f"2020/{m}/1", m / 10, m) for m in range(1, 5)])
    plan = lagged_rate_drivers(panel)._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan and "Window" in plan
