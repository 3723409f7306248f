"""Jobs whose results are sketches or draws, checked against their stated bounds."""

import glob
import math
import os

import duckdb
import pytest

from roadstat.plans import panel, rate_table


def _con(folder):
    con = duckdb.connect()
    for p in glob.glob(f"{folder}/*.parquet"):
        con.execute(f"CREATE VIEW {os.path.basename(p)[:-8]} AS SELECT * FROM read_parquet('{p}')")
    return con


def _rank_ok(con, sql_values, value, target, tolerance):
    below, at_most = con.execute(
        f"SELECT count(*) FILTER (WHERE v < ?), count(*) FILTER (WHERE v <= ?) FROM ({sql_values})",
        [value, value]).fetchone()
    # some rank in [below + 1, at_most] must lie within tolerance of the target rank
    return below + 1 - tolerance <= target <= at_most + tolerance


def test_approx_medians_rank_error(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    con = _con(folder)
    for r in panel.approx_medians_job(spark, folder).collect():
        c, n, m = r["column_name"], r["n"], r["median"]
        values = f"SELECT {c}::DOUBLE AS v FROM indicator_panel WHERE {c} IS NOT NULL"
        assert n == con.execute(f"SELECT count(*) FROM ({values})").fetchone()[0]
        assert con.execute(f"SELECT count(*) FROM ({values}) WHERE v = ?", [m]).fetchone()[0] > 0
        assert _rank_ok(con, values, m, math.ceil(n / 2), 0.001 * n), c


def test_approx_rate_deciles_rank_error(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    con = _con(folder)
    rows = panel.approx_rate_deciles_job(spark, folder).collect()
    by_year = {}
    for r in rows:
        by_year.setdefault(r["year"], []).append((r["p"], r["value"], r["n"]))
        values = (f"SELECT accident_rate AS v FROM ({panel_sql_dated()}) WHERE year = {r['year']}")
        assert _rank_ok(con, values, r["value"], math.ceil(r["p"] * r["n"]), 0.01 * r["n"])
    for year, items in by_year.items():
        vals = [v for _, v, _ in sorted(items)]
        assert vals == sorted(vals) and len(items) == 9


def panel_sql_dated():
    from roadstat.plans.panel_sql import DATED_SQL

    return (f"SELECT accident_rate, CAST(year(date) AS INTEGER) AS year FROM ({DATED_SQL}) "
            f"WHERE date IS NOT NULL AND accident_rate IS NOT NULL")


def test_approx_quartile_fences_rank_error(spark, data_dir):
    from roadstat.plans.rate_table_sql import MERGED_ROWS_SQL

    folder = f"{data_dir}/sf0.01"
    con = _con(folder)
    con.execute(f"CREATE TEMP TABLE merged AS {MERGED_ROWS_SQL}")
    for r in rate_table.approx_quartile_fences_job(spark, folder).collect():
        values = (f"SELECT {r['measure']}::DOUBLE AS v FROM merged "
                  f"WHERE district_id = {r['district_id']} AND {r['measure']} IS NOT NULL")
        n = con.execute(f"SELECT count(*) FROM ({values})").fetchone()[0]
        assert r["n"] == n
        if n:
            assert _rank_ok(con, values, r["q1"], math.ceil(0.25 * n), 0.001 * n)
            assert _rank_ok(con, values, r["q3"], math.ceil(0.75 * n), 0.001 * n)
            assert r["iqr"] == pytest.approx(r["q3"] - r["q1"])
            assert r["lower"] == pytest.approx(r["q1"] - 1.5 * r["iqr"])


def test_capped_sample_size_and_repeatability(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    a = panel.capped_sample_job(spark, folder)
    n = a.count()
    assert 4750 <= n <= 5250
    b = panel.capped_sample_job(spark, folder)
    key = lambda r: tuple((x is None, x if x is not None else 0) for x in r)
    assert sorted((tuple(r) for r in a.collect()), key=key) == sorted((tuple(r) for r in b.collect()), key=key)
    assert a.columns == panel.read_panel(spark, folder).columns


def test_bootstrap_interval_near_normal_interval(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    normal = {r["year"]: r for r in panel.yearly_rate_trend_job(spark, folder).collect()}
    for r in panel.bootstrap_trend_job(spark, folder).collect():
        ref = normal[r["year"]]
        assert r["n"] == ref["n"] and r["mean_rate"] == pytest.approx(ref["mean_rate"])
        assert r["ci_low"] <= r["mean_rate"] <= r["ci_high"]
        if r["n"] >= 100:
            tol = 0.3 * ref["stddev"] / math.sqrt(ref["n"])
            assert abs(r["ci_low"] - ref["ci_low"]) <= tol and abs(r["ci_high"] - ref["ci_high"]) <= tol
