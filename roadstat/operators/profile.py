"""Column profiles: summaries, dispersion, constant columns, medians,
correlations and binned pair densities.

Every profile is one aggregate pass over the table (partial aggregation on
each task, a tiny final merge) whose one-row result is reshaped into one row
per column with ``inline``; no per-column job and nothing collected.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    """Numeric columns in table order, less ``exclude``."""
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, T.NumericType) and f.name not in exclude]


def describe(df: DataFrame) -> DataFrame:
    """Per column: type, non-null count, mean, sample stddev, min and max."""
    aggs, rows = [], []
    for i, f in enumerate(df.schema.fields):
        c = F.col(f.name)
        aggs.append(F.count(c).alias(f"n{i}"))
        numeric = isinstance(f.dataType, T.NumericType)
        if numeric:
            d = c.cast("double")
            aggs += [F.avg(d).alias(f"a{i}"),
                     F.stddev_samp(d).alias(f"s{i}"),
                     F.min(d).alias(f"lo{i}"), F.max(d).alias(f"hi{i}")]
        none = F.lit(None).cast("double")
        rows.append(F.struct(
            F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("data_type"),
            F.col(f"n{i}").alias("n"),
            *[(F.col(f"{p}{i}") if numeric else none).alias(n)
              for p, n in (("a", "mean"), ("s", "stddev"), ("lo", "min_value"), ("hi", "max_value"))]))
    return df.agg(*aggs).select(F.inline(F.array(*rows)))


def dispersion(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per column: non-null count, sample variance and standard deviation."""
    aggs, rows = [], []
    for i, c in enumerate(columns):
        aggs += [F.count(F.col(c)).alias(f"n{i}"), F.var_samp(F.col(c).cast("double")).alias(f"v{i}")]
        rows.append(F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("n"),
                             F.col(f"v{i}").alias("variance"),
                             F.sqrt(F.col(f"v{i}")).alias("stddev")))
    return df.agg(*aggs).select(F.inline(F.array(*rows)))


def constant_columns(df: DataFrame, by: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Per group, the columns with at least two non-null values, all equal."""
    aggs, rows = [], []
    for i, c in enumerate(columns):
        d = F.col(c).cast("double")
        aggs += [F.count(d).alias(f"n{i}"), F.min(d).alias(f"lo{i}"), F.max(d).alias(f"hi{i}")]
        rows.append(F.struct(F.lit(c).alias("column_name"), F.col(f"lo{i}").alias("value"),
                             F.col(f"n{i}").alias("n"),
                             ((F.col(f"n{i}") >= 2) & (F.col(f"lo{i}") == F.col(f"hi{i}"))).alias("constant")))
    stats = df.groupBy(*by).agg(*aggs)
    return (stats.select(*by, F.inline(F.array(*rows))).where("constant")
            .select(*by, "column_name", "value", "n"))


def approx_medians(df: DataFrame, columns: Sequence[str], accuracy: int = 10000) -> DataFrame:
    """Per column: non-null count and a sketch median (an observed value whose
    rank is within n / accuracy of ceil(n / 2))."""
    aggs, rows = [], []
    for i, c in enumerate(columns):
        d = F.col(c).cast("double")
        aggs += [F.count(d).alias(f"n{i}"), F.percentile_approx(d, 0.5, accuracy).alias(f"m{i}")]
        rows.append(F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("n"),
                             F.col(f"m{i}").alias("median")))
    return df.agg(*aggs).select(F.inline(F.array(*rows)))


def _comoment_partials(names: Sequence[str], centers: Sequence[float]):
    """Per task: pairwise-complete co-moments of every column pair.

    For pair (x, y) over the task's rows where both are non-null: count,
    sums and sums of squares and products of the centred values, and the
    min and max of each side (to recognise a constant exactly).  Computed
    with matrix products on Arrow batches; only one row per pair leaves the
    task.
    """
    import numpy as np
    import pandas as pd

    p = len(names)
    iu, ju = np.triu_indices(p, k=1)
    c = np.asarray([0.0 if v is None else v for v in centers], dtype=float)

    def run(batches):
        acc = None
        for pdf in batches:
            x = pdf[list(names)].to_numpy(dtype=float, na_value=np.nan)
            m = ~np.isnan(x)
            mf = m.astype(float)
            x0 = np.where(m, x - c, 0.0)
            big = np.where(m, x, np.inf)
            small = np.where(m, x, -np.inf)
            lo = np.stack([np.where(m[:, [j]], big, np.inf).min(axis=0) for j in range(p)], axis=1)
            hi = np.stack([np.where(m[:, [j]], small, -np.inf).max(axis=0) for j in range(p)], axis=1)
            part = [mf.T @ mf, x0.T @ mf, (x0 * x0).T @ mf, x0.T @ x0, lo, hi]
            if acc is None:
                acc = part
            else:
                acc = [a + b for a, b in zip(acc[:4], part[:4])] + [
                    np.minimum(acc[4], part[4]), np.maximum(acc[5], part[5])]
        if acc is None:
            return
        n, sx, sxx, sxy, lo, hi = acc
        yield pd.DataFrame({
            "i": iu.astype(np.int32), "j": ju.astype(np.int32), "n": n[iu, ju],
            "sx": sx[iu, ju], "sy": sx[ju, iu], "sxx": sxx[iu, ju], "syy": sxx[ju, iu],
            "sxy": sxy[iu, ju], "xlo": lo[iu, ju], "xhi": hi[iu, ju],
            "ylo": lo[ju, iu], "yhi": hi[ju, iu]})
    return run


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson r for every unordered pair (x before y in name order).

    n counts rows where both are non-null.  r is null when n < 2 or either
    variable is constant over those rows.  Two passes: column means (the
    centring constants), then per-task co-moment matrices summed across
    tasks.  A single aggregate with one set of co-moment aggregates per pair
    would generate thousands of aggregate expressions; the matrix form costs
    a few products per batch and ships one row per pair per task.
    """
    names = sorted(columns)
    first = df.agg(*[F.avg(F.col(c).cast("double")).alias(c) for c in names]).first()
    centers = [first[c] for c in names]
    values = df.select(*[F.col(c).cast("double").alias(c) for c in names])
    schema = T.StructType([T.StructField("i", T.IntegerType()), T.StructField("j", T.IntegerType())]
                          + [T.StructField(f, T.DoubleType()) for f in
                             ("n", "sx", "sy", "sxx", "syy", "sxy", "xlo", "xhi", "ylo", "yhi")])
    parts = values.mapInPandas(_comoment_partials(names, centers), schema)
    sums = parts.groupBy("i", "j").agg(
        *[F.sum(f).alias(f) for f in ("n", "sx", "sy", "sxx", "syy", "sxy")],
        F.min("xlo").alias("xlo"), F.max("xhi").alias("xhi"),
        F.min("ylo").alias("ylo"), F.max("yhi").alias("yhi"))
    n = F.col("n")
    cov = F.col("sxy") - F.col("sx") * F.col("sy") / n
    vx = F.col("sxx") - F.col("sx") * F.col("sx") / n
    vy = F.col("syy") - F.col("sy") * F.col("sy") / n
    varies = (F.col("xlo") < F.col("xhi")) & (F.col("ylo") < F.col("yhi"))
    r = F.when((n >= 2) & varies & (vx > 0) & (vy > 0),
               F.least(F.greatest(cov / F.sqrt(vx * vy), F.lit(-1.0)), F.lit(1.0)))
    label = F.array(*[F.lit(c) for c in names])
    return sums.select(F.element_at(label, F.col("i") + 1).alias("x"),
                       F.element_at(label, F.col("j") + 1).alias("y"),
                       n.cast("bigint").alias("n"), r.alias("r"))


def pair_density(df: DataFrame, variables: Sequence[str], rate: str, bins: int = 20) -> DataFrame:
    """Binned joint distribution of each variable pair with the mean rate per cell.

    For each pair, rows with x, y and the rate non-null are used; each
    variable's [min, max] over them is cut into ``bins`` equal bins (the
    maximum in the last bin, a constant variable all in bin 1).
    """
    pairs = list(combinations(variables, 2))
    packed = F.array(*[F.struct(F.lit(x).alias("x"), F.lit(y).alias("y"),
                                F.col(x).cast("double").alias("xv"),
                                F.col(y).cast("double").alias("yv"))
                       for x, y in pairs])
    long = (df.select(F.col(rate).cast("double").alias("__rate"), F.inline(packed))
            .where(F.col("xv").isNotNull() & F.col("yv").isNotNull() & F.col("__rate").isNotNull()))
    # At most one row per pair: the broadcast side is bounded by the pair count.
    ranges = long.groupBy("x", "y").agg(F.min("xv").alias("xlo"), F.max("xv").alias("xhi"),
                                        F.min("yv").alias("ylo"), F.max("yv").alias("yhi"))

    def bin_of(v, lo, hi):
        raw = F.floor((F.col(v) - F.col(lo)) / (F.col(hi) - F.col(lo)) * F.lit(bins)) + 1
        return F.when(F.col(hi) == F.col(lo), F.lit(1)).otherwise(F.least(raw, F.lit(bins))).cast("int")

    binned = long.join(F.broadcast(ranges), ["x", "y"]).select(
        "x", "y", bin_of("xv", "xlo", "xhi").alias("x_bin"), bin_of("yv", "ylo", "yhi").alias("y_bin"),
        "__rate")
    return binned.groupBy("x", "y", "x_bin", "y_bin").agg(
        F.count(F.lit(1)).alias("n"), F.avg("__rate").alias("mean_rate"))
