"""Jobs over the modelling panel (``indicator_panel``).

The panel has four rows per district and month (one per vehicle class
pair), a date as text, 31 measures and the accident rate, the label that
models learn.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadstat.functions.periods import parse_panel_date
from roadstat.operators.features import category_index, fill_median, standardize
from roadstat.operators.intervals import bootstrap_interval, mean_interval
from roadstat.operators.profile import (
    approx_medians,
    constant_columns,
    correlation_matrix,
    describe,
    dispersion,
    numeric_columns,
    pair_density,
)
from roadstat.operators.quantiles import box_stats
from roadstat.operators.sampling import capped_sample, hash_split
from roadstat.operators.timeseries import monthly_means, rolling_time_mean, target_year_rows
from roadstat.schema import (
    CLASS_CODE,
    CLASS_PAIRS,
    PAIR_CODE,
    PANEL,
    PANEL_COLUMNS,
    PANEL_MEASURES,
    RATE,
)
from roadstat.session import table_path
from roadstat.sources.declared import load_declared_table
from roadstat.sources.tables import read_table

FORECAST_YEAR = 2025
SPLIT_SEED = 42
TEST_FRACTION = 0.3
# Columns that identify a panel row's content for hashing; the label is left
# out so that the draw never depends on the value being predicted.
SPLIT_COLUMNS = tuple(c for c in PANEL_COLUMNS if c != RATE)


def read_panel(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, PANEL)


def with_dates(panel: DataFrame) -> DataFrame:
    """Add the parsed ``date`` and its integer ``year`` and ``month``."""
    d = parse_panel_date("date_str")
    return panel.select("*", d.alias("date"), F.year(d).cast("int").alias("year"),
                        F.month(d).cast("int").alias("month"))


def parse_panel_dates(panel: DataFrame) -> DataFrame:
    return with_dates(panel).select("district_id", CLASS_CODE, PAIR_CODE, "date_str", "date",
                                    "year", "month")


def dated_rates(panel: DataFrame) -> DataFrame:
    """Rows with a parsed date and a non-null rate."""
    return with_dates(panel).where(F.col("date").isNotNull() & F.col(RATE).isNotNull())


def history(panel: DataFrame, before_year: int = FORECAST_YEAR, labelled: bool = True) -> DataFrame:
    """Rows dated before January 1 of ``before_year`` (and with a rate, if ``labelled``)."""
    rows = with_dates(panel).where(F.col("date") < F.make_date(F.lit(before_year), F.lit(1), F.lit(1)))
    return rows.where(F.col(RATE).isNotNull()) if labelled else rows


# Row validation --------------------------------------------------------------

RULES = ("date", "label", "label_range", "negative", "class_pair", "repeat")


def classify_panel_rows(panel: DataFrame) -> DataFrame:
    """Distinct panel rows with their copy count and the rules they break.

    One aggregate groups identical rows (``copies``); each distinct row then
    carries ``rules``: the row-level rules it breaks, plus ``repeat`` when it
    has more than one copy (all copies but one break that rule).
    """
    grouped = panel.groupBy(*panel.columns).agg(F.count(F.lit(1)).alias("copies"))
    rate = F.col(RATE)
    pair_ok = reduce(lambda a, b: a | b, [
        (F.col(CLASS_CODE) == F.lit(int(v))) & (F.col(PAIR_CODE) == F.lit(int(c))) for v, c in CLASS_PAIRS])
    negative = reduce(lambda a, b: a | b, [F.coalesce(F.col(m) < 0, F.lit(False)) for m in PANEL_MEASURES])
    checks = {
        "date": parse_panel_date("date_str").isNull(),
        "label": rate.isNull(),
        "label_range": F.coalesce((rate < 0) | (rate > 1) | F.isnan(rate), F.lit(False)),
        "negative": negative,
        "class_pair": ~F.coalesce(pair_ok, F.lit(False)),
        "repeat": F.col("copies") > 1,
    }
    rules = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks.items()]),
                     lambda r: r.isNotNull())
    return grouped.withColumn("rules", rules)


def rule_counts(classified: DataFrame) -> DataFrame:
    """Rows breaking each rule, and the distinct rows breaking no row-level rule."""
    row_rules = F.filter(F.col("rules"), lambda r: r != F.lit("repeat"))
    aggs = [F.coalesce(F.sum(F.when(F.array_contains("rules", r),
                                    F.col("copies") - 1 if r == "repeat" else F.col("copies"))),
                       F.lit(0)).cast("bigint").alias(r) for r in RULES]
    aggs.append(F.count_if(F.size(row_rules) == 0).alias("n_clean"))
    stats = classified.agg(*aggs)
    rows = [F.struct(F.lit(r).alias("rule"), F.col(r).alias("n_rows"), F.col("n_clean").alias("n_clean"))
            for r in RULES]
    return stats.select(F.inline(F.array(*rows)))


def write_validated(classified: DataFrame, out_dir: str) -> str:
    """Write ``clean`` and ``quarantine`` tables under ``out_dir``.

    Clean rows appear once each.  The quarantine holds every other row with the
    rules it breaks and the number of its copies; of a clean row with copies,
    all but one are set aside for the rule ``repeat``.
    """
    columns = [c for c in classified.columns if c not in ("copies", "rules")]
    broken = F.size(F.array_remove("rules", "repeat")) > 0
    classified.where(~broken).select(*columns).write.parquet(f"{out_dir}/clean")
    classified.where(F.size("rules") > 0).select(
        *columns, "rules", F.when(broken, F.col("copies")).otherwise(F.col("copies") - 1).alias("copies")) \
        .write.parquet(f"{out_dir}/quarantine")
    return out_dir


def validate_panel_rows_job(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Count rule breaks and write the clean and the quarantined rows as two tables.

    The rows are classified once; the tables and the counts are made from that copy.
    """
    classified = classify_panel_rows(read_panel(spark, folder)).checkpoint()
    write_validated(classified, out_dir or table_path(spark, "panel_validation"))
    return rule_counts(classified)


# Summaries and profiles ------------------------------------------------------

def panel_global_summary(panel: DataFrame) -> DataFrame:
    return panel.agg(
        F.avg("pds").alias("avg_pds"), F.sum("psg").alias("total_psg"), F.max("dri").alias("max_dri"),
        F.min("t_tfc_acc").alias("min_t_tfc_acc"), F.avg("soa_fatal").alias("avg_soa_fatal"),
        F.sum("soa_serious").alias("total_soa_serious"), F.sum("soa_slight").alias("total_soa_slight"))


def feature_columns(panel: DataFrame) -> list[str]:
    """Numeric columns other than the district and the label (codes included)."""
    return numeric_columns(panel, exclude=("district_id", RATE))


def yearly_rate_trend(panel: DataFrame) -> DataFrame:
    out = mean_interval(dated_rates(panel), ["year"], RATE, count="n", mean="mean_rate")
    return out.select("year", "n", "mean_rate", "stddev", "ci_low", "ci_high")


def bootstrap_rate_trend(panel: DataFrame, replicates: int = 1000, seed: int = 42) -> DataFrame:
    return bootstrap_interval(dated_rates(panel), ["year"], RATE, replicates, seed,
                              count="n", mean="mean_rate")


def monthly_rate_box_stats(panel: DataFrame) -> DataFrame:
    return box_stats(dated_rates(panel), ["month"], RATE)


DECILES = tuple(round(0.1 * i, 1) for i in range(1, 10))


def approx_rate_deciles(panel: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Sketch deciles of the rate per year (rank error at most n / accuracy)."""
    rows = dated_rates(panel)
    q = rows.groupBy("year").agg(F.count(F.lit(1)).alias("n"),
                                 F.percentile_approx(RATE, list(DECILES), accuracy).alias("q"))
    return q.select("year", F.posexplode("q").alias("i", "value"), "n").select(
        "year", F.element_at(F.array(*[F.lit(p) for p in DECILES]), F.col("i") + 1).alias("p"),
        "n", "value")


def rolling_30d_rate(panel: DataFrame, days: int = 30) -> DataFrame:
    rows = dated_rates(panel).select("district_id", "date", CLASS_CODE, PAIR_CODE, RATE)
    out = rolling_time_mean(rows, ["district_id"], "date", RATE, days)
    return out.select("district_id", "date", CLASS_CODE, PAIR_CODE, RATE, "rolling_mean", "n_window")


def seasonal_profile(panel: DataFrame) -> DataFrame:
    return monthly_means(history(panel, labelled=False), ["month"], PANEL_MEASURES + (RATE,))


def seasonal_mean_forecast(panel: DataFrame, year: int = FORECAST_YEAR) -> DataFrame:
    """Each district's forecast for a month: its mean rate in that calendar month."""
    means = history(panel, year).groupBy("district_id", "month").agg(
        F.avg(RATE).alias("forecast"), F.count(F.lit(1)).alias("n_history"))
    return means.select("district_id", F.make_date(F.lit(year), F.col("month"), F.lit(1)).alias("date"),
                        "forecast", "n_history")


def seasonal_forecast_backtest(panel: DataFrame, year: int = 2024) -> DataFrame:
    """Score the seasonal-mean forecast on ``year`` against actual rates, per district."""
    rows = dated_rates(panel)
    forecast = (rows.where(F.col("year") < year).groupBy("district_id", "month")
                .agg(F.avg(RATE).alias("forecast")))
    actual = rows.where(F.col("year") == year).select("district_id", "month", RATE)
    err = actual.join(forecast, ["district_id", "month"], "inner").select(
        "district_id", (F.col(RATE) - F.col("forecast")).alias("e"))
    return err.groupBy("district_id").agg(
        F.count(F.lit(1)).alias("n"), F.sqrt(F.avg(F.col("e") * F.col("e"))).alias("rmse"),
        F.avg(F.abs("e")).alias("mae"), F.avg("e").alias("bias"))


def seasonality_index(panel: DataFrame, before_year: int = FORECAST_YEAR) -> DataFrame:
    """Each district's mean rate per calendar month relative to its overall mean.

    One grouped pass per district and month; the district's overall mean is
    a window over at most twelve monthly rows (from their sums and counts,
    so every history row weighs the same).
    """
    per_month = history(panel, before_year).groupBy("district_id", "month").agg(
        F.count(F.lit(1)).alias("n"), F.sum(RATE).alias("__s"))
    district = Window.partitionBy("district_id")
    overall = F.sum("__s").over(district) / F.sum("n").over(district)
    month_mean = F.col("__s") / F.col("n")
    return per_month.select("district_id", "month", "n", month_mean.alias("month_mean"),
                            overall.alias("district_mean"),
                            F.try_divide(month_mean, overall).alias("seasonality_index"))


def future_frame(panel: DataFrame, year: int = FORECAST_YEAR) -> DataFrame:
    """One row per district, class pair and calendar month with history, dated in ``year``.

    Each measure (and the rate) holds its mean over that month's history rows.
    """
    keys = ["district_id", CLASS_CODE, PAIR_CODE]
    means = monthly_means(history(panel, year, labelled=False), keys + ["month"],
                          PANEL_MEASURES + (RATE,))
    dated = target_year_rows(means, year)
    return dated.select(*keys, "date", "year", "month", *PANEL_MEASURES, RATE)


def panel_sample(spark: SparkSession, folder: str, cap: int = 5000, seed: int = 42) -> DataFrame:
    """About ``cap`` panel rows, repeatable, each stored row drawn independently."""
    return capped_sample(read_panel(spark, folder), cap, seed)


def train_test_split(panel: DataFrame, seed: int = SPLIT_SEED, test_fraction: float = TEST_FRACTION,
                     before_year: int = FORECAST_YEAR) -> DataFrame:
    """History rows labelled 'train' or 'test' by a hash of their values."""
    rows = history(panel, before_year).drop("year", "month")
    return hash_split(rows, SPLIT_COLUMNS, seed, test_fraction)


def panel_fill_median(panel: DataFrame) -> DataFrame:
    return fill_median(panel, feature_columns(panel))


MODEL_FEATURES = ("year", "month") + PANEL_MEASURES


def impute_train_medians(split_rows: DataFrame) -> DataFrame:
    """Fill feature nulls with medians of the training rows; features as double."""
    rows = split_rows.select("district_id", "date", CLASS_CODE, PAIR_CODE, "split", RATE,
                             F.year("date").cast("double").alias("year"),
                             F.month("date").cast("double").alias("month"),
                             *[F.col(m).cast("double").alias(m) for m in PANEL_MEASURES])
    return fill_median(rows, MODEL_FEATURES, fit_on=rows.where(F.col("split") == "train"))


def index_categories(panel: DataFrame) -> DataFrame:
    return category_index(panel, [CLASS_CODE, PAIR_CODE])


def standardize_features(panel: DataFrame) -> DataFrame:
    filled = panel_fill_median(panel)
    z = standardize(filled, PANEL_MEASURES)
    return z.select("district_id", "date_str", CLASS_CODE, PAIR_CODE, RATE,
                    *[f"z_{m}" for m in PANEL_MEASURES])


# Jobs over a folder of tables: (spark, folder) -> DataFrame.

def parse_panel_dates_job(spark: SparkSession, folder: str) -> DataFrame:
    return parse_panel_dates(read_panel(spark, folder))


def load_declared_panel_job(spark: SparkSession, folder: str,
                            name: str = "indicator_panel_declared", overwrite: bool = True) -> DataFrame:
    """Create the named table with the declared schema and load every panel row.

    A table of that name is replaced, or left as it is with an error if
    ``overwrite`` is false.
    """
    if spark.catalog.tableExists(name):
        if not overwrite:
            raise ValueError(f"table {name} already exists")
        spark.sql(f"DROP TABLE {name}")
    return load_declared_table(spark, read_panel(spark, folder), name, table_path(spark, name))


def panel_global_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    return panel_global_summary(read_panel(spark, folder))


def describe_panel_job(spark: SparkSession, folder: str) -> DataFrame:
    return describe(read_panel(spark, folder))


def approx_medians_job(spark: SparkSession, folder: str) -> DataFrame:
    panel = read_panel(spark, folder)
    return approx_medians(panel, numeric_columns(panel, exclude=("district_id",)))


def dispersion_stats_job(spark: SparkSession, folder: str) -> DataFrame:
    panel = read_panel(spark, folder)
    return dispersion(panel, feature_columns(panel))


def constant_columns_job(spark: SparkSession, folder: str) -> DataFrame:
    panel = read_panel(spark, folder)
    return constant_columns(panel, ["district_id"], feature_columns(panel))


def correlation_matrix_job(spark: SparkSession, folder: str) -> DataFrame:
    return correlation_matrix(read_panel(spark, folder), PANEL_MEASURES + (RATE,))


PAIR_VARIABLES = ("pds", "psg", "dri", "t_tfc_acc", "soa_fatal", RATE)


def pair_density_bins_job(spark: SparkSession, folder: str) -> DataFrame:
    return pair_density(read_panel(spark, folder), PAIR_VARIABLES, RATE, bins=20)


def yearly_rate_trend_job(spark: SparkSession, folder: str) -> DataFrame:
    return yearly_rate_trend(read_panel(spark, folder))


def bootstrap_trend_job(spark: SparkSession, folder: str) -> DataFrame:
    return bootstrap_rate_trend(read_panel(spark, folder))


def monthly_rate_box_stats_job(spark: SparkSession, folder: str) -> DataFrame:
    return monthly_rate_box_stats(read_panel(spark, folder))


def approx_rate_deciles_job(spark: SparkSession, folder: str) -> DataFrame:
    return approx_rate_deciles(read_panel(spark, folder))


def rolling_30d_rate_job(spark: SparkSession, folder: str) -> DataFrame:
    return rolling_30d_rate(read_panel(spark, folder))


def seasonal_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    return seasonal_profile(read_panel(spark, folder))


def seasonal_mean_forecast_job(spark: SparkSession, folder: str) -> DataFrame:
    return seasonal_mean_forecast(read_panel(spark, folder))


def seasonal_backtest_job(spark: SparkSession, folder: str) -> DataFrame:
    return seasonal_forecast_backtest(read_panel(spark, folder))


def future_frame_job(spark: SparkSession, folder: str) -> DataFrame:
    return future_frame(read_panel(spark, folder))


def capped_sample_job(spark: SparkSession, folder: str) -> DataFrame:
    return panel_sample(spark, folder)


def train_test_split_job(spark: SparkSession, folder: str) -> DataFrame:
    return train_test_split(read_panel(spark, folder))


def fill_median_job(spark: SparkSession, folder: str) -> DataFrame:
    return panel_fill_median(read_panel(spark, folder))


def impute_train_medians_job(spark: SparkSession, folder: str) -> DataFrame:
    return impute_train_medians(train_test_split(read_panel(spark, folder)))


def index_categories_job(spark: SparkSession, folder: str) -> DataFrame:
    return index_categories(read_panel(spark, folder))


def standardize_features_job(spark: SparkSession, folder: str) -> DataFrame:
    return standardize_features(read_panel(spark, folder))


def seasonality_index_job(spark: SparkSession, folder: str) -> DataFrame:
    return seasonality_index(read_panel(spark, folder))
