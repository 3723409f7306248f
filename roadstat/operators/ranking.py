"""Exact ranks within groups without sorting a whole group in one task.

A window ``partitionBy(group).orderBy(value)`` sends every row of a group to
one task.  :func:`percent_rank_within` cuts each group's value range into
slices at sketch quantiles (one small aggregate), so every slice holds about
the same number of rows and equal values always share a slice.  A row's
rank is its rank inside its slice plus the number of its group's rows in
lower slices, a prefix sum over a table with one row per group and slice.
The slices are stored before use, so every branch of the plan agrees on them.  Ties are counted, not sorted: the windows order the
distinct values of a slice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadstat.session import stored


def percent_rank_within(df: DataFrame, group: str, value: str, output: str = "pct_rank",
                        slices: int | None = None, accuracy: int = 1000) -> DataFrame:
    """(rank - 1) / (m - 1) of ``value`` within ``group``; ties share a rank; 0 when m is 1.

    Rows are first counted per distinct (group, slice, value), combined
    map-side, so a value shared by very many rows becomes one row before
    anything is sorted; the windows then order distinct values only.
    """
    k = max(2, slices or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    probs = [i / k for i in range(1, k)]
    bounds = df.groupBy(group).agg(F.percentile_approx(value, probs, accuracy).alias("__bounds"))
    sliced = df.select(group, value).join(bounds, group, "inner").select(
        group, value, F.size(F.filter("__bounds", lambda b: b < F.col(value))).alias("__slice"))
    per_value = stored(sliced.groupBy(group, "__slice", value).agg(F.count(F.lit(1)).alias("__c")), "sliced_values")
    earlier_values = (Window.partitionBy(group, "__slice").orderBy(value)
                      .rowsBetween(Window.unboundedPreceding, -1))
    in_slice = per_value.withColumn("__below", F.coalesce(F.sum("__c").over(earlier_values), F.lit(0)))
    per_slice = per_value.groupBy(group, "__slice").agg(F.sum("__c").alias("__n"))
    lower = Window.partitionBy(group).orderBy("__slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_slice.select(group, "__slice",
                               F.coalesce(F.sum("__n").over(lower), F.lit(0)).alias("__offset"),
                               F.sum("__n").over(Window.partitionBy(group)).alias("__m"))
    ranked = in_slice.join(offsets, [group, "__slice"], "inner")
    rank = F.col("__below") + F.col("__offset") + 1
    pct = F.when(F.col("__m") > 1, (rank - 1).cast("double") / (F.col("__m") - 1).cast("double")) \
        .otherwise(F.lit(0.0))
    table = ranked.select(F.col(group).alias("__g"), F.col(value).alias("__val"), pct.alias(output))
    joined = df.join(table, (df[group] == table["__g"]) & df[value].eqNullSafe(table["__val"]), "inner")
    return joined.select(*df.columns, output)
