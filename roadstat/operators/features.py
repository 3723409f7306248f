"""Feature preparation: median filling, category indexes and standardising.

Each operator fits small statistics in one aggregate pass (one value per
column, or one row per category label) and applies them as literals or a
small join, so the data itself is never collected.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadstat.operators.quantiles import lower_medians


def fill_nulls(df: DataFrame, values: Mapping[str, object], as_double: bool = False) -> DataFrame:
    """Replace nulls column by column; a ``None`` value leaves the column as is.

    Column types are kept unless ``as_double``.
    """
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if f.name in values:
            target = "double" if as_double else f.dataType
            filled = c.cast(target)
            if values[f.name] is not None:
                filled = F.coalesce(filled, F.lit(values[f.name]).cast(target))
            c = filled
        cols.append(c.alias(f.name))
    return df.select(*cols)


def fill_median(df: DataFrame, columns: Sequence[str], fit_on: DataFrame | None = None,
                as_double: bool = False) -> DataFrame:
    """Fill nulls with each column's lower median (rank ceil(n / 2)).

    Medians are taken over ``fit_on`` (default: ``df`` itself), so training
    rows alone can inform the fill of test rows.
    """
    medians = lower_medians(fit_on if fit_on is not None else df, columns)
    return fill_nulls(df, medians, as_double)


def category_index(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Frequency index of each column's labels (values as text).

    Most frequent label first, ties by label in code-point order; one extra
    row per column (label null, n 0) holds the index for null and unseen
    labels.  The window sorts one row per distinct label only.
    """
    labels = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("label"))
        for c in columns])).alias("l")).select("l.*").where(F.col("label").isNotNull())
    counts = labels.groupBy("column_name", "label").agg(F.count(F.lit(1)).alias("n"))
    order = Window.partitionBy("column_name").orderBy(F.col("n").desc(), F.col("label").asc())
    indexed = counts.withColumn("idx", (F.row_number().over(order) - 1).cast("double"))
    extra = counts.groupBy("column_name").agg(F.count(F.lit(1)).cast("double").alias("idx")).select(
        "column_name", F.lit(None).cast("string").alias("label"), F.lit(0).cast("bigint").alias("n"), "idx")
    listed = F.array(*[F.lit(c) for c in columns])
    missing = (df.sparkSession.range(1).select(F.explode(listed).alias("column_name"))
               .join(extra.select("column_name"), "column_name", "left_anti")
               .select("column_name", F.lit(None).cast("string").alias("label"),
                       F.lit(0).cast("bigint").alias("n"), F.lit(0.0).alias("idx")))
    return indexed.select("column_name", "label", "n", "idx").unionByName(extra).unionByName(missing)


def column_moments(df: DataFrame, columns: Sequence[str]) -> dict[str, tuple]:
    """Mean and sample standard deviation of each column (one pass)."""
    row = df.agg(*[F.avg(F.col(c).cast("double")).alias(f"m{i}") for i, c in enumerate(columns)],
                 *[F.stddev_samp(F.col(c).cast("double")).alias(f"s{i}") for i, c in enumerate(columns)]
                 ).first()
    return {c: (row[f"m{i}"], row[f"s{i}"]) for i, c in enumerate(columns)}


def standardize(df: DataFrame, columns: Sequence[str], moments: Mapping[str, tuple] | None = None,
                prefix: str = "z_") -> DataFrame:
    """Add ``<prefix><column>`` = (x - mean) / stddev; 0 where stddev is 0 or undefined.

    Nulls stay null.  ``moments`` default to those of ``df``.
    """
    moments = moments or column_moments(df, columns)
    out = []
    for c in columns:
        mean, sd = moments[c]
        x = F.col(c).cast("double")
        if mean is None or sd is None or sd == 0 or sd != sd:
            z = F.when(x.isNotNull(), F.lit(0.0))
        else:
            z = (x - F.lit(mean)) / F.lit(sd)
        out.append(z.alias(f"{prefix}{c}"))
    return df.select("*", *out)
