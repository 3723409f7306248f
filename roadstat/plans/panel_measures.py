"""Jobs on the measures of the modelling panel: recover missing ones, find redundant ones."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadstat.functions.periods import parse_panel_date
from roadstat.operators.redundancy import explained_by_others
from roadstat.plans.panel import read_panel
from roadstat.schema import DISTRICT_COLUMNS, PANEL_MEASURES


def recover_panel_measures(panel: DataFrame) -> DataFrame:
    """Fill missing district-level values from other rows of the same district and month.

    All rows of a district and date repeat its district-level measures and its
    rate.  A missing one is taken from the other rows if they agree on it.
    ``n_recovered`` counts the filled values of a row; all else stays as it is.

    Only districts and dates with something to fill take part in the join.
    """
    dated = panel.withColumn("__date", parse_panel_date("date_str"))
    shared = dated.where("district_id is not null and __date is not null").groupBy("district_id", "__date").agg(*[
        F.when((F.min(c) == F.max(c)) & (F.count(c) < F.count(F.lit(1))), F.min(c)).alias(f"__{c}")
        for c in DISTRICT_COLUMNS])
    useful = shared.where(F.coalesce(*[F.col(f"__{c}").cast("double") for c in DISTRICT_COLUMNS]).isNotNull())
    filled = [(F.col(c).isNull() & F.col(f"__{c}").isNotNull()).cast("int") for c in DISTRICT_COLUMNS]
    return dated.join(useful, ["district_id", "__date"], "left").select(
        *[F.coalesce(c, f"__{c}").alias(c) if c in DISTRICT_COLUMNS else c for c in panel.columns],
        reduce(add, filled).alias("n_recovered"))


def redundant_measures(panel: DataFrame) -> DataFrame:
    """Per measure, the share of its variance that all other measures explain together.

    1 means that the measure is a linear combination of others.  Only rows
    without a missing measure count.
    """
    return panel.sparkSession.createDataFrame(explained_by_others(panel, PANEL_MEASURES),
                                              "measure string, n bigint, r2 double")


# Jobs over a folder of tables: (spark, folder) -> DataFrame.

def recover_panel_measures_job(spark: SparkSession, folder: str) -> DataFrame:
    return recover_panel_measures(read_panel(spark, folder))


def redundant_measures_job(spark: SparkSession, folder: str) -> DataFrame:
    return redundant_measures(read_panel(spark, folder))
