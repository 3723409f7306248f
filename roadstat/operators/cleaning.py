"""Cleaning and data-quality operators for the monthly source tables.

Every source table carries a ``yr_mth`` period text.  Rows whose period is
missing or invalid are set aside (quarantined), never silently coerced.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadstat.functions.counts import parse_count
from roadstat.functions.periods import is_valid_period, period_date
from roadstat.schema import COLLISION_MEASURES, PERIOD


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    """Union by column name, keeping duplicates."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def drop_marker_columns(df: DataFrame, marker: str = "_indi", period: str | None = PERIOD) -> DataFrame:
    """Drop marker columns (names containing ``marker``) and the raw period text."""
    drop = [c for c in df.columns if marker in c.lower()] + ([period] if period in df.columns else [])
    return df.drop(*drop)


def non_empty_columns(df: DataFrame) -> list[str]:
    """Columns with at least one non-null value (one aggregate pass)."""
    counts = df.agg(*[F.count(F.col(c)).alias(c) for c in df.columns]).first()
    return [c for c in df.columns if counts[c] > 0]


def drop_empty_columns(df: DataFrame) -> DataFrame:
    """Drop columns without any value; costs one aggregate pass."""
    return df.select(*non_empty_columns(df))


def valid_period_rows(df: DataFrame, period: str = PERIOD, date: str = "date") -> DataFrame:
    """Rows with a valid period, with the first-of-month ``date`` added."""
    return df.where(is_valid_period(period)).withColumn(date, period_date(period, validated=True))


def invalid_period_rows(df: DataFrame, source: str, period: str = PERIOD) -> DataFrame:
    """Rows with a missing or invalid period, tagged with their source."""
    return df.where(~is_valid_period(period)).select(F.lit(source).alias("source"), "*")


def keyed_rows(df: DataFrame, columns: Sequence[str], distinct: bool = True,
               period: str = PERIOD) -> DataFrame:
    """Valid-period rows as (district_id, date, columns...), optionally distinct."""
    rows = valid_period_rows(df, period).select("district_id", "date", *columns)
    return rows.dropDuplicates() if distinct else rows


def clean_collision_counts(raw: DataFrame, distinct: bool = True) -> DataFrame:
    """Typed collision counts per district and month.

    Counts are parsed from text, markers and the period text are dropped and
    rows with an invalid period are left out.  With ``distinct`` rows that
    are identical after cleaning count once.
    """
    rows = raw.where(is_valid_period(PERIOD)).select(
        "district_id",
        period_date(PERIOD, validated=True).alias("date"),
        *[parse_count(c).alias(c) for c in COLLISION_MEASURES],
    )
    return rows.dropDuplicates() if distinct else rows


def validate_periods(tables: Mapping[str, DataFrame], period: str = PERIOD) -> DataFrame:
    """One row per table and distinct invalid period value, with its row count."""
    parts = [
        df.where(~is_valid_period(period)).select(
            F.lit(name).alias("source"), F.col(period).alias("raw_period"))
        for name, df in tables.items()
    ]
    return union_all(parts).groupBy("source", "raw_period").agg(F.count(F.lit(1)).alias("n_rows"))


def check_periods(report: DataFrame, max_values: int = 20) -> None:
    """Raise if the period report has rows, naming up to ``max_values`` per source."""
    from pyspark.sql import Window

    w = Window.partitionBy("source").orderBy(F.col("n_rows").desc(), F.col("raw_period").asc_nulls_first())
    rows = (report.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= max_values).orderBy("source", "rank").collect())
    if rows:
        by_source: dict[str, list] = {}
        for r in rows:
            by_source.setdefault(r["source"], []).append(r["raw_period"])
        detail = "; ".join(f"{s}: {vals!r}" for s, vals in by_source.items())
        raise ValueError(f"invalid periods (expected yyyyMM): {detail}")


def repeated_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Exact repeated rows per table (all columns compared, nulls equal)."""
    parts = []
    for name, df in tables.items():
        groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))
        parts.append(groups.agg(
            F.lit(name).alias("source"),
            F.coalesce(F.sum("copies"), F.lit(0)).cast("bigint").alias("n_rows"),
            F.count(F.lit(1)).alias("n_distinct"),
            F.count_if(F.col("copies") > 1).alias("n_repeated_groups"),
        ))
    return union_all(parts).select(
        "source", "n_rows", "n_distinct",
        (F.col("n_rows") - F.col("n_distinct")).alias("n_repeated"), "n_repeated_groups")


def provisional_months(raw: DataFrame, marker_suffix: str = "_indi") -> DataFrame:
    """District-months whose marker cells hold a provisional ``#`` or a note."""
    markers = [c for c in raw.columns if c.endswith(marker_suffix)]
    trimmed = [F.trim(F.col(c)) for c in markers]
    provisional = [F.when(t == "#", 1).otherwise(0) for t in trimmed]
    note_len = [F.when(F.length(t) > 1, F.length(t)) for t in trimmed]
    n_prov = reduce(lambda a, b: a + b, provisional)
    n_notes = reduce(lambda a, b: a + b, [F.when(n.isNotNull(), 1).otherwise(0) for n in note_len])
    longest = F.greatest(*note_len) if len(note_len) > 1 else note_len[0]
    flagged = (raw.where(is_valid_period(PERIOD))
               .select("district_id", period_date(PERIOD, validated=True).alias("date"),
                       n_prov.alias("p"), n_notes.alias("n"), longest.alias("l"))
               .where((F.col("p") > 0) | (F.col("n") > 0)))
    return flagged.groupBy("district_id", "date").agg(
        F.sum("p").cast("bigint").alias("n_provisional"),
        F.sum("n").cast("bigint").alias("n_notes"),
        F.max("l").cast("int").alias("max_note_chars"))


# Text that type inference reads as a whole number or as a decimal number.
WHOLE_PATTERN = r"^[+-]?[0-9]+$"
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def infer_column_types(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Narrowest type each column supports, as CSV type inference would find.

    Stored numeric columns keep their type.  Text columns are ``bigint`` when
    every value is a whole number in the 64-bit range, ``double`` when every
    value is a decimal number, else ``string``.  Nulls fit every type.  One
    pass over the table; with ``by``, types are found for each group of rows.
    """
    aggs, specs = [], []
    for i, field in enumerate(f for f in df.schema.fields if f.name not in by):
        c = F.col(field.name)
        aggs += [F.count(c).alias(f"v{i}"), F.count_if(c.isNull()).alias(f"z{i}")]
        if isinstance(field.dataType, T.StringType):
            whole = c.rlike(WHOLE_PATTERN) & c.try_cast("bigint").isNotNull()
            aggs += [F.count_if(~c.rlike(DECIMAL_PATTERN)).alias(f"x{i}"),
                     F.count_if(c.isNotNull() & ~whole).alias(f"w{i}")]
        specs.append((i, field))
    stats = df.groupBy(*by).agg(*aggs)
    rows = []
    for i, field in specs:
        n_values = F.col(f"v{i}")
        if isinstance(field.dataType, T.StringType):
            inferred = (F.when(n_values == 0, "string")
                        .when(F.col(f"w{i}") == 0, "bigint")
                        .when(F.col(f"x{i}") == 0, "double")
                        .otherwise("string"))
            not_numeric = F.col(f"x{i}")
        else:
            inferred = F.lit(field.dataType.simpleString())
            not_numeric = F.lit(0).cast("bigint")
        rows.append(F.struct(
            F.lit(field.name).alias("column_name"), inferred.alias("inferred_type"),
            n_values.alias("n_values"), F.col(f"z{i}").alias("n_null"),
            not_numeric.cast("bigint").alias("n_not_numeric")))
    return stats.select(*by, F.inline(F.array(*rows)))
