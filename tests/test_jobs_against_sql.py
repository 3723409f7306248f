"""Jobs over the sf0.001 tables against their check SQL (DuckDB)."""

import glob
import math
import os

import duckdb
import pytest

from roadstat.plans import (
    panel,
    quality,
    rate_table,
)


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6) + 0.0
    if hasattr(v, "isoformat"):
        return v.isoformat()[:10]
    return v


def _canon(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows),
                  key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def _duck(folder, sql):
    con = duckdb.connect()
    for p in glob.glob(f"{folder}/*.parquet"):
        con.execute(f"CREATE VIEW {os.path.basename(p)[:-8]} AS SELECT * FROM read_parquet('{p}')")
    return con.execute(sql).fetchall()


def test_odd_tables_stop_on_conflicting_licence_rows(spark, data_dir):
    with pytest.raises(Exception, match="conflicting rows"):
        rate_table.pivot_licence_holders_job(spark, f"{data_dir}/odd").collect()


def test_strict_period_check_names_bad_values(spark, data_dir):
    with pytest.raises(ValueError, match="collision_counts: .*TOTAL|collision_counts: .*2013"):
        quality.validate_periods_job(spark, f"{data_dir}/sf0.01", strict=True)


def test_declared_table_is_named_and_typed(spark, data_dir):
    df = panel.load_declared_panel_job(spark, f"{data_dir}/sf0.001")
    table = spark.table("indicator_panel_declared")
    assert table.schema == df.schema and table.columns[5] == "date_str"
    assert dict(table.dtypes)["vehicle_class_code"] == "bigint"
