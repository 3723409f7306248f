"""Quartiles, outlier fences, the IQR filter and box-plot statistics.

Exact quartiles use Spark's ``percentile`` aggregate, which interpolates
linearly at position p * (n - 1) like pandas and merges partial results
map-side; its buffer holds one count per distinct value of a group, which
suits count columns.  For very large groups of continuous values use the
approximate variants (``percentile_approx``, a mergeable sketch with a
bounded rank error).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadstat.session import stored


def _quartiles(v, exact: bool, accuracy: int, probs=(0.25, 0.75)):
    if exact:
        return F.percentile(v, list(probs))
    return F.percentile_approx(v, list(probs), accuracy)


def fences_wide(df: DataFrame, by: Sequence[str], measures: Sequence[str],
                multiplier: float = 1.5, exact: bool = True, accuracy: int = 10000) -> DataFrame:
    """Per group: n, q1, q3, iqr, lower and upper of each measure, as columns."""
    aggs = []
    for m in measures:
        v = F.col(m).cast("double")
        aggs += [F.count(v).alias(f"{m}__n"), _quartiles(v, exact, accuracy).alias(f"{m}__q")]
    stats = df.groupBy(*by).agg(*aggs)
    cols = [F.col(b) for b in by]
    for m in measures:
        q1, q3 = F.col(f"{m}__q")[0], F.col(f"{m}__q")[1]
        iqr = q3 - q1
        cols += [F.col(f"{m}__n").alias(f"{m}__n"), q1.alias(f"{m}__q1"), q3.alias(f"{m}__q3"),
                 iqr.alias(f"{m}__iqr"), (q1 - F.lit(multiplier) * iqr).alias(f"{m}__lower"),
                 (q3 + F.lit(multiplier) * iqr).alias(f"{m}__upper")]
    return stats.select(*cols)


def fences_long(wide: DataFrame, by: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """Reshape :func:`fences_wide` to one row per group and measure."""
    rows = [F.struct(F.lit(m).alias("measure"),
                     *[F.col(f"{m}__{s}").alias(s) for s in ("n", "q1", "q3", "iqr", "lower", "upper")])
            for m in measures]
    return wide.select(*by, F.inline(F.array(*rows)))


def quartile_fences(df: DataFrame, by: Sequence[str], measures: Sequence[str],
                    multiplier: float = 1.5, exact: bool = True, accuracy: int = 10000) -> DataFrame:
    """One row per group and measure: n, q1, q3, iqr, lower, upper."""
    return fences_long(fences_wide(df, by, measures, multiplier, exact, accuracy), by, measures)


def _inside(m: str):
    v = F.col(m)
    return v.isNotNull() & (v >= F.col(f"{m}__lower")) & (v <= F.col(f"{m}__upper"))


def with_fences(df: DataFrame, by: Sequence[str], measures: Sequence[str],
                multiplier: float = 1.5, exact: bool = True) -> DataFrame:
    """Attach each row's group fences (join on the group columns).

    The fences have one row per group and are stored first.  Their size is then
    known before the join, so small ones are broadcast and ``df`` isn't
    shuffled; larger ones take a shuffle join, whose skewed partitions adaptive
    execution splits.
    """
    wide = fences_wide(df, by, measures, multiplier, exact)
    keep = [c for c in wide.columns if c.endswith("__lower") or c.endswith("__upper")]
    return df.join(stored(wide.select(*by, *keep), "fences"), list(by), "inner")


def iqr_filter(df: DataFrame, by: Sequence[str], measures: Sequence[str],
               multiplier: float = 1.5, exact: bool = True) -> DataFrame:
    """Keep rows whose measures are all non-null and within their group's fences.

    Fences come from the unfiltered rows and include their ends.
    """
    fenced = with_fences(df, by, measures, multiplier, exact)
    keep = F.lit(True)
    for m in measures:
        keep = keep & _inside(m)
    return fenced.where(keep).select(*df.columns)


def iqr_outliers(df: DataFrame, by: Sequence[str], numerator: str, denominator: str,
                 multiplier: float = 1.5, exact: bool = True) -> DataFrame:
    """Rows the IQR filter drops, with the reason: null, numerator, denominator or both."""
    fenced = with_fences(df, by, [numerator, denominator], multiplier, exact)
    num_in, den_in = _inside(numerator), _inside(denominator)
    reason = (F.when(F.col(numerator).isNull() | F.col(denominator).isNull(), "null")
              .when(~num_in & ~den_in, "both")
              .when(~num_in, "numerator")
              .when(~den_in, "denominator"))
    return fenced.withColumn("reason", reason).where(F.col("reason").isNotNull()).select(
        *df.columns, "reason")


def value_counts(df: DataFrame, by: Sequence[str], value: str) -> DataFrame:
    """``*by, v, k``: how often each non-null value occurs per group, stored once."""
    v = F.col(value).cast("double")
    return stored(df.where(v.isNotNull()).groupBy(*by, v.alias("v")).agg(F.count(F.lit(1)).alias("k")),
                  "value_counts")


def exact_quantiles(df: DataFrame, by: Sequence[str], value: str, probs: Sequence[float],
                    slices: int = 64, accuracy: int = 10000) -> DataFrame:
    """Per group: ``n`` and the interpolated quantiles ``q`` at ``probs`` (position p * (n - 1)).

    Reads ``df`` once, see :func:`quantiles_of_counts`.
    """
    return quantiles_of_counts(value_counts(df, by, value), by, probs, slices, accuracy)


def quantiles_of_counts(counts: DataFrame, by: Sequence[str], probs: Sequence[float],
                        slices: int = 64, accuracy: int = 10000) -> DataFrame:
    """Quantiles of the groups whose values :func:`value_counts` has counted.

    Exact, without holding a group's distinct values in one task.  They are
    cut into ``slices`` at sketch quantiles, which are stored before use, and
    only the slices that hold the target positions are ordered.  Output: the
    group columns, ``n`` and ``q`` (an array in the order of ``probs``).
    """
    by = list(by)
    cuts = [i / slices for i in range(1, slices)]
    bounds = stored(counts.groupBy(*by).agg(F.percentile_approx("v", cuts, accuracy).alias("b")), "slice_bounds")
    sliced = counts.join(bounds, by, "inner").select(
        *by, "v", "k", F.size(F.filter("b", lambda b: b < F.col("v"))).alias("s"))
    lower = Window.partitionBy(*by).orderBy("s").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sliced.groupBy(*by, "s").agg(F.sum("k").alias("c")).select(
        *by, "s", "c", F.coalesce(F.sum("c").over(lower), F.lit(0)).alias("o"),
        F.sum("c").over(Window.partitionBy(*by)).alias("n"))
    targets = F.array(*[F.struct(F.lit(i).alias("i"), (F.lit(float(p)) * (F.col("n") - 1)).alias("at"))
                        for i, p in enumerate(probs)])
    located = offsets.select("*", F.inline(targets)).select("*", F.explode(F.array_distinct(F.array(
        F.floor("at").cast("bigint"), F.ceil("at").cast("bigint")))).alias("pos")).where("pos >= o and pos < o + c")
    # Distinct values of the wanted slices with the count of rows below each:
    # ties are counted, never sorted row by row.
    earlier = Window.partitionBy(*by, "s").orderBy("v").rowsBetween(Window.unboundedPreceding, -1)
    ordered = sliced.join(located.select(*by, "s").distinct(), by + ["s"], "left_semi") \
        .withColumn("below", F.coalesce(F.sum("k").over(earlier), F.lit(0)))
    picked = located.join(ordered, by + ["s"], "inner").where("pos >= o + below and pos < o + below + k")
    per_target = picked.groupBy(*by, "n", "i", "at").agg(
        F.min("v").alias("a"), F.max("v").alias("b"), F.min("pos").alias("first"))
    q = F.col("a") + (F.col("at") - F.col("first")) * (F.col("b") - F.col("a"))
    return per_target.groupBy(*by).agg(
        F.first("n").alias("n"),
        F.transform(F.array_sort(F.collect_list(F.struct("i", q.alias("q")))), lambda x: x["q"]).alias("q"))


def box_stats(df: DataFrame, by: Sequence[str], value: str, multiplier: float = 1.5) -> DataFrame:
    """Box-plot statistics per group: n, quartiles, whiskers and outlier count.

    Whiskers are the most extreme values within the fences; outliers are
    values beyond the whiskers.  All of it is exact and comes from the counts
    per distinct value, so ``df`` is read once.
    """
    counts = value_counts(df, by, value)
    q = quantiles_of_counts(counts, by, [0.25, 0.5, 0.75]).select(
        *by, "n", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"), F.col("q")[2].alias("q3"))
    fence = F.lit(multiplier) * (F.col("q3") - F.col("q1"))
    q = stored(q.withColumn("lo", F.col("q1") - fence).withColumn("hi", F.col("q3") + fence), "fences")
    whiskers = counts.join(q.select(*by, "lo", "hi"), list(by), "inner").groupBy(*by).agg(
        F.min(F.when(F.col("v") >= F.col("lo"), F.col("v"))).alias("whisker_low"),
        F.max(F.when(F.col("v") <= F.col("hi"), F.col("v"))).alias("whisker_high"),
        F.coalesce(F.sum(F.when((F.col("v") < F.col("lo")) | (F.col("v") > F.col("hi")), F.col("k"))), F.lit(0))
        .alias("n_outliers"))
    return q.join(whiskers, list(by), "inner").select(
        *by, "n", "q1", "median", "q3", "whisker_low", "whisker_high", "n_outliers")


def lower_medians(df: DataFrame, columns: Sequence[str], accuracy: int = 10000,
                  most: int = 100_000) -> dict[str, object]:
    """Exact lower median (rank ceil(n / 2)) of each column; null for a column without values.

    One pass estimates a narrow range around every median, one counts the
    values below and within it, and one orders the distinct values within.
    Only the last pass moves values, ``most`` of a column at a time: a range
    that holds more is narrowed again.  The estimates only choose the ranges,
    so the result doesn't depend on them.
    """
    values = {c: F.col(c).cast("double") for c in columns}
    columns = list(values)
    first = df.agg(*[F.count(v).alias(f"n{i}") for i, v in enumerate(values.values())],
                   *[F.percentile_approx(v, [0.5 - 3 / accuracy, 0.5 + 3 / accuracy], accuracy).alias(f"r{i}")
                     for i, v in enumerate(values.values())]).first()
    wanted = {c: (first[f"n{i}"] + 1) // 2 for i, c in enumerate(columns)}  # rank within the range, from 1
    ranges = {c: first[f"r{i}"] for i, c in enumerate(columns) if wanted[c]}
    within = {c: F.lit(True) for c in ranges}
    found, small = {}, {}
    while ranges:
        counts = df.agg(*[F.struct(
            F.count_if(within[c] & (values[c] < low)).alias("below"),
            F.count_if(within[c] & values[c].between(low, high)).alias("inside"))
            .alias(c) for c, (low, high) in ranges.items()]).first()
        wide = {}
        for c, (low, high) in ranges.items():
            below, inside = counts[c]
            if wanted[c] <= below:
                within[c] = within[c] & (values[c] < low)
            elif wanted[c] > below + inside:
                within[c], wanted[c] = within[c] & (values[c] > high), wanted[c] - below - inside
            else:
                within[c], wanted[c] = within[c] & values[c].between(low, high), wanted[c] - below
                if low == high:
                    found[c] = low
                elif inside <= most:
                    small[c] = within[c]
                if low == high or inside <= most:
                    continue
            wide[c] = F.when(within[c], values[c])
        ranges = {}
        if wide:
            sizes = df.agg(*[F.count(v).alias(c) for c, v in wide.items()]).first()
            cuts = {c: [min(max(wanted[c] / sizes[c] + d / accuracy, 0.0), 1.0) for d in (-3, 0, 3)] for c in wide}
            estimates = df.agg(*[F.struct(F.percentile_approx(v, cuts[c], accuracy), F.min(v), F.max(v)).alias(c)
                                 for c, v in wide.items()]).first()
            for c in wide:
                (low, middle, high), least, greatest = estimates[c]
                # A range that leaves nothing out would never end; its middle value leaves out itself at least.
                ranges[c] = (middle, middle) if (low, high) == (least, greatest) else (low, high)
    if small:
        kept = df.select(F.inline(F.filter(F.array(*[
            F.struct(F.lit(c).alias("c"), F.when(inside, values[c]).alias("v")) for c, inside in small.items()]),
            lambda x: x["v"].isNotNull()))).groupBy("c", "v").agg(F.count(F.lit(1)).alias("k"))
        upto = kept.withColumn("upto", F.sum("k").over(Window.partitionBy("c").orderBy("v")))
        rank = F.element_at(F.create_map(*[F.lit(x) for c in small for x in (c, wanted[c])]), F.col("c"))
        medians = upto.where(F.col("upto") >= rank).groupBy("c").agg(F.min("v").alias("v"))
        found |= {r["c"]: r["v"] for r in medians.collect()}
    whole = {f.name for f in df.schema.fields if isinstance(f.dataType, T.IntegralType)}
    return {c: int(found[c]) if c in whole and c in found else found.get(c) for c in columns}
