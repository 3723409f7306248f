"""Monthly series per district: gaps filled, level shifts found, leading measures ranked."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadstat.operators.cleaning import clean_collision_counts
from roadstat.plans.panel import dated_rates, read_panel, rolling_30d_rate, with_dates
from roadstat.schema import COLLISION_MEASURES, KEY, PANEL_MEASURES, RATE
from roadstat.sources.tables import read_table


def fill_missing_months(collision_raw: DataFrame) -> DataFrame:
    """An unbroken monthly series of collision counts per district.

    A month's value is the mean over its rows.  A missing value between two
    months with values lies on the straight line between them; before the
    first and after the last value it stays null.  ``n_filled`` counts the
    filled values of the row.  Windows see one row per calendar month.
    """
    monthly = clean_collision_counts(collision_raw).groupBy(*KEY).agg(
        *[F.avg(c).alias(c) for c in COLLISION_MEASURES])
    calendar = monthly.groupBy("district_id").agg(
        F.explode(F.sequence(F.min("date"), F.max("date"), F.expr("INTERVAL 1 MONTH"))).alias("date"))
    at = F.year("date") * 12 + F.month("date")
    series = Window.partitionBy("district_id").orderBy("date")
    before = series.rowsBetween(Window.unboundedPreceding, 0)
    after = series.rowsBetween(0, Window.unboundedFollowing)
    columns = []
    for c in COLLISION_MEASURES:
        known = F.when(F.col(c).isNotNull(), F.struct(at.alias("at"), F.col(c).alias("value")))
        columns += [F.last(known, ignorenulls=True).over(before).alias(f"{c}_before"),
                    F.first(known, ignorenulls=True).over(after).alias(f"{c}_after")]
    rows = calendar.join(monthly, list(KEY), "left").select(*KEY, *COLLISION_MEASURES, *columns)

    def value(c):
        a, b = F.col(f"{c}_before"), F.col(f"{c}_after")
        line = a["value"] + (b["value"] - a["value"]) * (at - a["at"]) / F.nullif(b["at"] - a["at"], F.lit(0))
        return F.coalesce(F.col(c), line)

    filled = sum((F.col(c).isNull() & value(c).isNotNull()).cast("int") for c in COLLISION_MEASURES)
    return rows.select(*KEY, *[value(c).alias(c) for c in COLLISION_MEASURES], filled.alias("n_filled"))


def decompose_rates(panel: DataFrame) -> DataFrame:
    """Split each district's monthly mean rate into trend, seasonal part and residual.

    The trend is the mean of the year around a month: 13 months, of which the
    first and last count half.  It is null if one of them has no rate.  The
    seasonal part is a calendar month's mean distance from the trend, shifted
    so that a district's twelve sum to 0; it needs all twelve.

    The rates are grouped first; all windows then share one shuffle by district.
    """
    monthly = dated_rates(panel).groupBy("district_id", F.trunc("date", "month").alias("date")) \
        .agg(F.avg(RATE).alias("rate"))
    district = Window.partitionBy("district_id")
    year = district.orderBy(F.year("date") * 12 + F.month("date")).rangeBetween(-6, 6)
    ends = F.first("rate").over(year) + F.last("rate").over(year)
    trend = F.when(F.count("rate").over(year) == 13, (F.sum("rate").over(year) - ends / 2) / 12)
    month = Window.partitionBy("district_id", F.month("date"))
    with_trend = monthly.withColumn("trend", trend) \
        .withColumn("distance", F.avg(F.col("rate") - F.col("trend")).over(month)) \
        .withColumn("rows", F.count(F.lit(1)).over(month))
    known = F.size(F.collect_set(F.when(F.col("distance").isNotNull(), F.month("date"))).over(district))
    # Each calendar month counts once, however many rows it has.
    seasonal = F.when(known == 12, F.col("distance") - F.sum(F.col("distance") / F.col("rows")).over(district) / 12)
    return with_trend.withColumn("seasonal", seasonal).select(
        *KEY, "rate", "trend", "seasonal", (F.col("rate") - F.col("trend") - F.col("seasonal")).alias("residual"))


def rate_change_points(panel: DataFrame, factor: float = 2.0) -> DataFrame:
    """Dates on which a district's rolling mean rate shifts by more than ``factor`` deviations.

    A shift is the difference to the district's previous date; its deviation is
    taken over all shifts of the district.
    """
    means = rolling_30d_rate(panel).groupBy(*KEY).agg(F.min("rolling_mean").alias("rolling_mean"))
    previous = F.lag("rolling_mean").over(Window.partitionBy("district_id").orderBy("date"))
    shifts = means.withColumn("previous_mean", previous) \
        .withColumn("shift", F.col("rolling_mean") - F.col("previous_mean")) \
        .withColumn("sd", F.stddev_samp("shift").over(Window.partitionBy("district_id")))
    return shifts.where((F.col("sd") >= 1e-9) & (F.abs("shift") > factor * F.col("sd"))) \
        .select(*KEY, "previous_mean", "rolling_mean", "shift", (F.col("shift") / F.col("sd")).alias("n_sd"))


def lagged_rate_drivers(panel: DataFrame, max_lag: int = 12) -> DataFrame:
    """Correlation of the rate with every measure 0 to ``max_lag`` months earlier.

    Works on monthly means per district, less the district's own mean, so that
    only changes within districts count.  A month finds the rates of the months
    after it within its district's window, so no month is copied per lag to be
    joined; only sums per measure and lag are shuffled after that.
    """
    variables = PANEL_MEASURES + (RATE,)
    dated = with_dates(panel).where("date is not null").withColumn("at", F.col("year") * 12 + F.col("month"))
    monthly = dated.groupBy("district_id", "at").agg(*[F.avg(c).alias(c) for c in variables])
    district = Window.partitionBy("district_id")
    centred = monthly.select("district_id", "at", *[(F.col(c) - F.avg(c).over(district)).alias(c) for c in variables])
    # A district has one row per month, so each of these ranges holds one rate or none.
    later = [F.when(F.col("district_id").isNotNull(), F.max(RATE).over(district.orderBy("at").rangeBetween(lag, lag)))
             for lag in range(max_lag + 1)]
    pairs = centred.select(*PANEL_MEASURES, F.array(*later).alias("later")) \
        .select(*PANEL_MEASURES, F.posexplode("later").alias("lag", "y")).select("lag", "y", F.inline(F.array(
            *[F.struct(F.lit(c).alias("measure"), F.col(c).alias("x")) for c in PANEL_MEASURES])))
    x = F.when(F.col("y").isNotNull(), F.col("x"))
    y = F.when(F.col("x").isNotNull(), F.col("y"))
    sums = pairs.select("measure", "lag", x.alias("x"), y.alias("y")).groupBy("measure", "lag").agg(
        F.count("x").alias("n"), F.avg("x").alias("mx"), F.avg("y").alias("my"), F.avg(F.col("x") * F.col("y")).alias("mxy"),
        F.var_pop("x").alias("vx"), F.var_pop("y").alias("vy"),
        (F.max("x") - F.min("x")).alias("dx"), (F.max("y") - F.min("y")).alias("dy"))
    r = F.try_divide(F.col("mxy") - F.col("mx") * F.col("my"), F.sqrt(F.col("vx") * F.col("vy")))
    return sums.select("measure", "lag", "n", F.when(
        (F.col("n") >= 2) & (F.col("dx") >= 1e-9) & (F.col("dy") >= 1e-9),
        F.greatest(F.least(r, F.lit(1.0)), F.lit(-1.0))).alias("r"))


def fill_missing_months_job(spark: SparkSession, folder: str) -> DataFrame:
    return fill_missing_months(read_table(spark, folder, "collision_counts"))


def rate_change_points_job(spark: SparkSession, folder: str) -> DataFrame:
    return rate_change_points(read_panel(spark, folder))


def lagged_rate_drivers_job(spark: SparkSession, folder: str) -> DataFrame:
    return lagged_rate_drivers(read_panel(spark, folder))


def decompose_rates_job(spark: SparkSession, folder: str) -> DataFrame:
    return decompose_rates(read_panel(spark, folder))
