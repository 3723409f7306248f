"""The merged monthly rate table and the jobs built on it.

Five sources (collision, casualty and offence counts, the pivoted licence
holders and the probationary licences) are fully joined per district and
month.  Per district, rows outside the IQR fences of the rate's numerator
(``vct_vehicle``) or denominator (``no_issue_warn_8_14pt``) are removed, and
the accident rate is derived and clamped to [0, 1].
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadstat.functions.counts import bounded_rate
from roadstat.operators.cleaning import (
    clean_collision_counts,
    drop_empty_columns,
    invalid_period_rows,
    keyed_rows,
    union_all,
    valid_period_rows,
)
from roadstat.operators.merge import merge_audit, outer_merge
from roadstat.operators.ranking import percent_rank_within
from roadstat.operators.quantiles import iqr_filter, iqr_outliers, quartile_fences
from roadstat.operators.reshape import pivot_by_code
from roadstat.schema import (
    CASUALTY_MEASURES,
    CLASS_CODE,
    COLLISION_MEASURES,
    DENOMINATOR,
    EXPIRED_LICENCES,
    HOLDER_CODE,
    HOLDER_TYPES,
    LICENCE_MEASURES,
    NUMERATOR,
    OFFENCE_MEASURES,
    PAIR_CODE,
    PERIOD,
    PROBATION_MEASURES,
    RATE,
    RATE_SOURCES,
    pivoted_licence_columns,
)
from roadstat.session import stored, table_path
from roadstat.sources.tables import read_tables

# Pivoted columns that are empty by construction (type 4 has no expiry split).
ALWAYS_EMPTY = ("no_nover_3yr_exp_lic_type4", "no_over_3yr_exp_lic_type4")

RATE_TABLE_COLUMNS = (
    ("district_id", "date") + CASUALTY_MEASURES + COLLISION_MEASURES + OFFENCE_MEASURES
    + tuple(c for c in pivoted_licence_columns() if c not in ALWAYS_EMPTY)
    + (CLASS_CODE, PAIR_CODE) + PROBATION_MEASURES + (RATE,)
)


def read_rate_sources(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return read_tables(spark, folder, RATE_SOURCES)


def pivot_licence_holders(raw: DataFrame) -> DataFrame:
    """One row per district and month, one column per licence measure and holder type.

    Codes are compared as trimmed text; codes other than 1-4 are ignored.
    Identical rows count once; two differing rows for one district, month
    and holder type fail the job, naming them.
    """
    rows = (valid_period_rows(raw)
            .select("district_id", "date", F.trim(F.col(HOLDER_CODE)).alias(HOLDER_CODE),
                    *LICENCE_MEASURES, EXPIRED_LICENCES)
            .where(F.col(HOLDER_CODE).isin(*HOLDER_TYPES)))
    return pivot_by_code(rows, ["district_id", "date"], HOLDER_CODE, HOLDER_TYPES,
                         LICENCE_MEASURES, extra=[EXPIRED_LICENCES])


# How each source becomes rows keyed by district and month.  Identical rows
# are still repeated; the merge counts them once within each source.
PREPARATIONS = {
    "casualty_counts": lambda raw: keyed_rows(raw, CASUALTY_MEASURES, distinct=False),
    "collision_counts": lambda raw: clean_collision_counts(raw, distinct=False),
    "offence_points": lambda raw: keyed_rows(raw, OFFENCE_MEASURES, distinct=False),
    "licence_holders": pivot_licence_holders,
    "probation_licences": lambda raw: keyed_rows(raw, (CLASS_CODE, PAIR_CODE) + PROBATION_MEASURES, distinct=False),
}


def prepared_sources(raw: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """The five sources keyed by (district_id, date), in rate-table column order."""
    return {name: prepare(raw[name]) for name, prepare in PREPARATIONS.items()}


def merged_rows(raw: Mapping[str, DataFrame]) -> DataFrame:
    """Full outer join of the five sources per district and month (before filtering)."""
    return outer_merge(prepared_sources(raw), ["district_id", "date"], distinct=True)


def build_rate_table(raw: Mapping[str, DataFrame], multiplier: float = 1.5,
                     clip: tuple[float, float] = (0.0, 1.0), materialize: bool = True) -> DataFrame:
    """Merged, outlier-filtered rows per district and month with the bounded rate.

    The merged rows feed both the per-district fences and the filter.  With
    ``materialize`` they are stored once, by columns, so the sources are read
    and merged once and the fences read only the columns they need; otherwise
    the plan is fully lazy.
    """
    rows = merged_rows(raw)
    if materialize:
        rows = stored(rows, "merged_rows")
    kept = iqr_filter(rows, ["district_id"], [NUMERATOR, DENOMINATOR], multiplier)
    rated = kept.withColumn(RATE, bounded_rate(NUMERATOR, DENOMINATOR, *clip))
    return rated.select(*RATE_TABLE_COLUMNS)


def period_quarantine(raw: Mapping[str, DataFrame]) -> DataFrame:
    """Rows of every source with a missing or invalid period, with their source."""
    parts = [invalid_period_rows(df, name).select(
        "source", "district_id", F.col(PERIOD).alias("raw_period"),
        F.to_json(F.struct(*[c for c in df.columns if c not in ("district_id", PERIOD)])).alias("row"))
        for name, df in raw.items()]
    return union_all(parts)


def write_rate_table(spark: SparkSession, table: DataFrame, quarantine: DataFrame,
                     out_dir: str) -> dict[str, str]:
    """Write the rate table (sorted by district and date, parquet and CSV) and
    the period quarantine under ``out_dir``.

    Columns left without any value are dropped (one aggregate pass over the
    table, which should come from materialized merged rows); the CSV copy is
    made from the written table.
    """
    paths = {"quarantine": f"{out_dir}/quarantine", "table": f"{out_dir}/table",
             "csv": f"{out_dir}/csv"}
    quarantine.write.mode("errorifexists").parquet(paths["quarantine"])
    final = drop_empty_columns(table).orderBy("district_id", "date")
    final.write.mode("errorifexists").parquet(paths["table"])
    written = spark.read.parquet(paths["table"])
    written.write.mode("errorifexists").option("header", True).csv(paths["csv"])
    return paths


def rate_table_job(spark: SparkSession, folder: str) -> DataFrame:
    """Build the rate table from the tables in ``folder``, write it and read it back."""
    raw = read_rate_sources(spark, folder)
    paths = write_rate_table(spark, build_rate_table(raw, materialize=True), period_quarantine(raw),
                             table_path(spark, "rate_table"))
    return spark.read.parquet(paths["table"])


def district_monthly_rates(collision_raw: DataFrame, offence_raw: DataFrame) -> DataFrame:
    """Unfiltered rate per district and month from the collision and offence tables."""
    merged = outer_merge({
        "collision_counts": clean_collision_counts(collision_raw, distinct=False),
        "offence_points": keyed_rows(offence_raw, OFFENCE_MEASURES, distinct=False),
    }, ["district_id", "date"])
    return merged.select("district_id", "date", NUMERATOR, DENOMINATOR,
                         bounded_rate(NUMERATOR, DENOMINATOR).alias(RATE))


def exact_quartile_fences(raw: Mapping[str, DataFrame], multiplier: float = 1.5) -> DataFrame:
    """Per district, interpolated quartiles and fences of the rate's operands."""
    return quartile_fences(merged_rows(raw), ["district_id"], [NUMERATOR, DENOMINATOR], multiplier)


def approx_quartile_fences(raw: Mapping[str, DataFrame], multiplier: float = 1.5,
                           accuracy: int = 10000) -> DataFrame:
    """As :func:`exact_quartile_fences` with sketch quartiles (rank error 1/accuracy)."""
    return quartile_fences(merged_rows(raw), ["district_id"], [NUMERATOR, DENOMINATOR],
                           multiplier, exact=False, accuracy=accuracy)


def iqr_outlier_months(raw: Mapping[str, DataFrame], multiplier: float = 1.5) -> DataFrame:
    """Joined rows the outlier filter drops, with the reason."""
    merged = merged_rows(raw).select("district_id", "date", CLASS_CODE, PAIR_CODE, NUMERATOR, DENOMINATOR)
    out = iqr_outliers(stored(merged, "merged_keys"), ["district_id"], NUMERATOR, DENOMINATOR, multiplier)
    return out.select("district_id", "date", CLASS_CODE, PAIR_CODE, NUMERATOR, DENOMINATOR, "reason")


def rate_sources_audit(raw: Mapping[str, DataFrame]) -> DataFrame:
    """Audit of the five prepared sources before the merge."""
    prepared = {name: df.dropDuplicates() for name, df in prepared_sources(raw).items()}
    return merge_audit(prepared)


def preview_head(table: DataFrame, n: int = 3) -> DataFrame:
    """The first ``n`` rows by date with the rate and its operands."""
    order = [F.col("date").asc_nulls_last(), F.col("district_id").asc_nulls_last(),
             F.col(CLASS_CODE).asc_nulls_last(), F.col(PAIR_CODE).asc_nulls_last(),
             F.col(RATE).asc_nulls_last()]
    return table.orderBy(*order).limit(n).select("date", "district_id", NUMERATOR, DENOMINATOR, RATE)


def district_year_means(table: DataFrame) -> DataFrame:
    return table.groupBy("district_id", F.year("date").cast("int").alias("year")).agg(
        F.avg(RATE).alias("mean_rate"), F.count(F.lit(1)).alias("n_rows"))


def top_districts(table: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` districts with the highest mean rate per year.

    ``row_number() <= k`` lets Spark insert a per-partition group limit
    before the shuffle, so only ``k`` rows per year and task move.
    """
    means = district_year_means(table)
    w = Window.partitionBy("year").orderBy(F.col("mean_rate").desc(), F.col("district_id").asc())
    return (means.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("year", F.col("rank").cast("int"), "district_id", "mean_rate", "n_rows"))


def district_percentile_rank(table: DataFrame) -> DataFrame:
    """Each district's percentile rank among the year's mean rates (ties share a rank).

    Ranked by range partitioning, so no task sorts all districts of a year.  The
    means are computed once, so that a row always finds its own mean again.
    """
    means = district_year_means(table).checkpoint()
    return percent_rank_within(means, "year", "mean_rate").select(
        "district_id", "year", "mean_rate", "pct_rank")


# Jobs over a folder of tables: (spark, folder) -> DataFrame.

def district_monthly_rates_job(spark: SparkSession, folder: str) -> DataFrame:
    t = read_tables(spark, folder, ["collision_counts", "offence_points"])
    return district_monthly_rates(t["collision_counts"], t["offence_points"])


def pivot_licence_holders_job(spark: SparkSession, folder: str) -> DataFrame:
    return pivot_licence_holders(read_tables(spark, folder, ["licence_holders"])["licence_holders"])


def exact_quartile_fences_job(spark: SparkSession, folder: str) -> DataFrame:
    return exact_quartile_fences(read_rate_sources(spark, folder))


def approx_quartile_fences_job(spark: SparkSession, folder: str) -> DataFrame:
    return approx_quartile_fences(read_rate_sources(spark, folder))


def iqr_outlier_months_job(spark: SparkSession, folder: str) -> DataFrame:
    return iqr_outlier_months(read_rate_sources(spark, folder))


def merge_audit_job(spark: SparkSession, folder: str) -> DataFrame:
    return rate_sources_audit(read_rate_sources(spark, folder))


def preview_rate_head_job(spark: SparkSession, folder: str) -> DataFrame:
    return preview_head(build_rate_table(read_rate_sources(spark, folder), materialize=True))


def top_districts_job(spark: SparkSession, folder: str) -> DataFrame:
    return top_districts(build_rate_table(read_rate_sources(spark, folder), materialize=True))


def district_percentile_rank_job(spark: SparkSession, folder: str) -> DataFrame:
    return district_percentile_rank(build_rate_table(read_rate_sources(spark, folder), materialize=True))
