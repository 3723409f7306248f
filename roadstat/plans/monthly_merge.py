"""Merging any set of monthly tables, and building the rate table from published CSV files."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadstat.functions.counts import parse_count
from roadstat.operators.cleaning import drop_empty_columns, drop_marker_columns, valid_period_rows
from roadstat.operators.merge import outer_merge
from roadstat.plans.indicators import registration_rows
from roadstat.plans.rate_table import (
    ALWAYS_EMPTY,
    PREPARATIONS,
    build_rate_table,
    period_quarantine,
    write_rate_table,
)
from roadstat.schema import (
    CASUALTY_MEASURES,
    CLASS_CODE,
    COLLISION_MEASURES,
    EXPIRED_LICENCES,
    HOLDER_CODE,
    KEY,
    LICENCE_MEASURES,
    MONTHLY_SOURCES,
    OFFENCE_MEASURES,
    PAIR_CODE,
    PERIOD,
    PROBATION_MEASURES,
    RATE_SOURCES,
    VEHICLE_CLASSES,
    VEHICLE_COUNT,
)
from roadstat.session import table_path
from roadstat.sources.csv import read_text_csv
from roadstat.sources.tables import read_tables

# Columns that each published file must have besides its period: codes stay text, counts are parsed.
CODES = {"licence_holders": (HOLDER_CODE,), "probation_licences": (CLASS_CODE, PAIR_CODE)}
COUNTS = {
    "collision_counts": COLLISION_MEASURES,
    "casualty_counts": CASUALTY_MEASURES,
    "offence_points": OFFENCE_MEASURES,
    "licence_holders": LICENCE_MEASURES + (EXPIRED_LICENCES,),
    "probation_licences": PROBATION_MEASURES,
}


def monthly_rows(raw: DataFrame) -> DataFrame:
    """Any monthly table as its rows: valid periods only, without markers and the period text."""
    rows = drop_marker_columns(valid_period_rows(raw))
    return rows.select(*KEY, *[c for c in rows.columns if c not in KEY])


def wide_rows(rows: DataFrame, category: str, categories: Sequence[str], measures: Sequence[str],
              label: str) -> DataFrame:
    """One row per district and month, with the sum of each measure for each category.

    Columns are named ``<measure>_<label><category>``; other categories are left out.
    """
    return rows.where(F.col(category).isin(*categories)).groupBy(*KEY).agg(
        *[F.sum(F.when(F.col(category) == c, F.col(m))).alias(f"{m}_{label}{c}")
          for m in measures for c in categories])


def wide_registrations(raw: DataFrame) -> DataFrame:
    """Registered vehicles per district and month, one column per vehicle class."""
    return wide_rows(registration_rows(raw), CLASS_CODE, VEHICLE_CLASSES, [VEHICLE_COUNT], "class")


def merge_monthly_tables(raw: Mapping[str, DataFrame],
                         prepare: Mapping[str, Callable[[DataFrame], DataFrame]] | None = None) -> DataFrame:
    """Full outer join of any named monthly tables per district and month.

    Known tables are prepared as in the rate table, and registrations in
    wide form; any other table is joined as its rows.  ``prepare`` adds or
    replaces preparations by table name.  Repeated keys multiply, and a column
    name found in two tables gets the table's name as a suffix.
    """
    steps = {**PREPARATIONS, "vehicle_registrations": wide_registrations, **(prepare or {})}
    return outer_merge({name: steps.get(name, monthly_rows)(df) for name, df in raw.items()}, KEY) \
        .drop(*ALWAYS_EMPTY)


def merge_monthly_sources_job(spark: SparkSession, folder: str,
                              names: Sequence[str] = ("casualty_counts",) + tuple(
                                  n for n in MONTHLY_SOURCES if n != "casualty_counts")) -> DataFrame:
    """Merge the named tables of ``folder``; rows with an invalid period go to quarantine.

    The merged rows are written before columns without any value are dropped,
    so that looking for such columns doesn't merge a second time.
    """
    raw = read_tables(spark, folder, names)
    period_quarantine(raw).write.parquet(table_path(spark, "monthly_quarantine"))
    path = table_path(spark, "monthly_merge")
    merge_monthly_tables(raw).write.parquet(path)
    return drop_empty_columns(spark.read.parquet(path))


def read_monthly_csv(spark: SparkSession, path: str, counts: Sequence[str], codes: Sequence[str] = (),
                     multi_line: bool = True) -> DataFrame:
    """Read one published monthly file: counts parsed, codes and period as text.

    Columns are found by their name, whatever its case.  The period is the
    first column whose name contains ``yr_mth``.  A file without it, or without
    one of the named columns, fails with the file and the columns.  Other
    columns stay as text.  ``multi_line`` is needed for values with line breaks.
    """
    text = read_text_csv(spark, path, multi_line)
    names = [c.lower() for c in text.columns]
    period = next((i for i, c in enumerate(names) if PERIOD in c), None)
    if period is None:
        raise ValueError(f"{path}: no period column ({PERIOD})")
    names = [PERIOD if i == period else f"other_{c}" if c == PERIOD else c for i, c in enumerate(names)]
    missing = [c for c in ("district_id", *counts, *codes) if c not in names]
    if missing:
        raise ValueError(f"{path}: missing columns {', '.join(missing)}")
    parsed = {"district_id", *counts}
    return text.toDF(*names).select(*[parse_count(c).alias(c) if c in parsed else F.col(f"`{c}`") for c in names])


def rate_table_from_csv_job(spark: SparkSession, folder: str) -> DataFrame:
    """Build and write the rate table from the published files ``<folder>/<name>.csv``."""
    raw = {name: read_monthly_csv(spark, f"{folder.rstrip('/')}/{name}.csv", COUNTS[name], CODES.get(name, ()))
           for name in RATE_SOURCES}
    paths = write_rate_table(spark, build_rate_table(raw, materialize=True), period_quarantine(raw),
                             table_path(spark, "rate_table"))
    return spark.read.parquet(paths["table"])
