"""Data-quality jobs over the raw source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadstat.operators.cleaning import (
    check_periods,
    clean_collision_counts,
    infer_column_types,
    invalid_period_rows,
    provisional_months,
    repeated_rows,
    valid_period_rows,
    validate_periods,
)
from roadstat.operators.merge import missing_months
from roadstat.schema import CALENDAR_END, CALENDAR_START, MONTHLY_SOURCES, PANEL
from roadstat.session import table_path
from roadstat.sources.csv import read_text_csv, write_csv
from roadstat.sources.tables import read_table, read_tables


def validate_periods_job(spark: SparkSession, folder: str, strict: bool = False) -> DataFrame:
    """Invalid period values per source table with their row counts.

    In strict mode the job fails instead, naming up to 20 bad values per source.
    """
    report = validate_periods(read_tables(spark, folder, MONTHLY_SOURCES))
    if strict:
        check_periods(report)
    return report


def clean_collision_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Typed, de-duplicated collision counts; invalid-period rows go to quarantine."""
    raw = read_table(spark, folder, "collision_counts")
    invalid_period_rows(raw, "collision_counts").write.parquet(
        table_path(spark, "collision_counts_quarantine"))
    return clean_collision_counts(raw)


def infer_column_types_job(spark: SparkSession, folder: str) -> DataFrame:
    return infer_column_types(read_table(spark, folder, "collision_counts"))


def repeated_rows_job(spark: SparkSession, folder: str) -> DataFrame:
    return repeated_rows(read_tables(spark, folder, MONTHLY_SOURCES + (PANEL,)))


def provisional_months_job(spark: SparkSession, folder: str) -> DataFrame:
    return provisional_months(read_table(spark, folder, "collision_counts"))


def missing_months_job(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar months each source lacks per district (districts of any source)."""
    keys = {name: valid_period_rows(df).select("district_id", "date")
            for name, df in read_tables(spark, folder, MONTHLY_SOURCES).items()}
    return missing_months(keys, CALENDAR_START, CALENDAR_END).select(
        "source", "district_id", F.col("date"))


def collision_csv_round_trip_job(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the raw collision table as CSV, ingest the CSV back and clean it.

    Every column travels as text, so the ingest sees the table as the
    publisher writes it; the cleaned result equals cleaning the table directly.
    """
    raw = read_table(spark, folder, "collision_counts")
    path = write_csv(raw, table_path(spark, "collision_counts_csv"))
    text = read_text_csv(spark, path)
    return clean_collision_counts(text.withColumn("district_id", F.col("district_id").cast("bigint")))
