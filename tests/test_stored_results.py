"""Results that must not depend on file layout, arrival order or earlier calls."""

import pytest
from roadstat.session import ensure_work_dir
from roadstat.sources.csv import read_text_csv, write_csv

from .conftest import rows

FLEET = "district_id long, yr_mth string, vehicle_class_code string, no_vehicle long"


def test_csv_keeps_quotes_commas_and_line_breaks(spark, tmp_path):
    df = spark.createDataFrame([('say "hi", ok', "1"), ("two\nlines", "2"), ("back\\slash", "3")], "a string, b string")
    path = write_csv(df, str(tmp_path / "csv"))
    assert rows(read_text_csv(spark, path, multi_line=True)) == rows(df)


def test_declared_table_can_be_protected(spark, data_dir):
    from roadstat.plans.panel import load_declared_panel_job

    load_declared_panel_job(spark, f"{data_dir}/sf0.001", "protected_panel")
    with pytest.raises(Exception, match="(?i)exists"):
        load_declared_panel_job(spark, f"{data_dir}/sf0.001", "protected_panel", overwrite=False)
    spark.sql("drop table protected_panel")


def test_work_folder_that_is_set_stays(spark, tmp_path):
    folder = spark.sparkContext.getCheckpointDir()
    assert ensure_work_dir(spark, str(tmp_path)) == folder
