import datetime as dt

from pyspark.sql import functions as F

from roadstat.functions.periods import month_start
from roadstat.operators.cleaning import drop_marker_columns
from roadstat.sources.csv import read_clean_csv, read_inferred_csv, read_text_csv, write_csv
from roadstat.sources.tables import read_table


def test_dirty_csv_ingest(spark, tmp_path):
    # Made-up publisher file: BOM, CRLF line ends, quoted header, separators and NA tokens.
    text = ('﻿"YR_MTH","SOA_FATAL","SOA_FATAL_INDI"\r\n'
            '"201301","1,234",""\r\n"201302","12.0",#\r\n"201303","NA",\r\n"201304"," ",""\r\n')
    path = tmp_path / "dirty.csv"
    path.write_bytes(text.encode("utf-8"))
    raw = read_text_csv(spark, str(path))
    assert raw.columns == ["YR_MTH", "SOA_FATAL", "SOA_FATAL_INDI"]
    clean = read_clean_csv(spark, str(path), ["soa_fatal"])
    assert clean.columns == ["yr_mth", "soa_fatal", "soa_fatal_indi"]
    assert [r["soa_fatal"] for r in clean.orderBy("yr_mth").collect()] == [1234, 12, None, None]
    assert drop_marker_columns(clean).columns == ["soa_fatal"]
    inferred = read_inferred_csv(spark, str(path))
    assert dict(inferred.dtypes)["SOA_FATAL"] == "string"  # the separators defeat inference


def test_csv_sink_round_trip(spark, tmp_path):
    df = spark.createDataFrame([(1, " 48 ", None), (2, "", "x")], "id long, a string, b string")
    out = write_csv(df, str(tmp_path / "out"))
    back = read_text_csv(spark, out)
    rows = {r["id"]: (r["a"], r["b"]) for r in back.withColumn("id", F.col("id").cast("long")).collect()}
    assert rows[1][0] == " 48 " and rows[1][1] is None and rows[2][1] == "x"


def test_month_start(spark):
    df = spark.createDataFrame([(2025, 3)], "y int, m int")
    assert df.select(month_start("y", "m")).first()[0] == dt.date(2025, 3, 1)
    assert df.select(month_start(2025, 12)).first()[0] == dt.date(2025, 12, 1)


def test_tasks_read_small_parts_of_a_table(spark, tmp_path):
    numbers = spark.range(0, 5_000_000, 1, 8).select(F.xxhash64("id").alias("n"))
    numbers.write.parquet(str(tmp_path / "numbers.parquet"))  # 8 files of 5 MB
    table = read_table(spark, str(tmp_path), "numbers")
    sizes = [r["n"] for r in table.groupBy(F.spark_partition_id()).agg(F.count("*").alias("n")).collect()]
    assert len(sizes) == 8 and sum(sizes) == 5_000_000
