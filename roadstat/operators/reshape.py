"""Long-to-wide and wide-to-long reshaping."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pivot_by_code(rows: DataFrame, keys: Sequence[str], code: str, codes: Sequence[str],
                  measures: Sequence[str], extra: Sequence[str] = (),
                  name=lambda measure, code: f"{measure}_type{code}") -> DataFrame:
    """One row per key, one column per (measure, code), grouped by measure.

    ``rows`` must already be limited to ``codes``.  Identical rows count
    once.  Two differing rows for one key and code make the job fail with an
    error naming the key and code; ``extra`` columns take part in that
    comparison without being carried.  De-duplication combines copies
    map-side before any shuffle; the conflict check is part of every output
    column, so it runs in the same pass as the pivot aggregate.
    """
    distinct = rows.select(*keys, code, *measures, *extra).dropDuplicates()
    per_code = [F.count_if(F.col(code) == F.lit(c)).alias(f"__n{c}") for c in codes]
    values = [F.max(F.when(F.col(code) == F.lit(c), F.col(m))).alias(name(m, c))
              for m in measures for c in codes]
    grouped = distinct.groupBy(*keys).agg(*per_code, *values)
    clash = None
    message = None
    for c in codes:
        hit = F.col(f"__n{c}") > 1
        text = F.concat(F.lit(f"conflicting rows for {code} {c} at "),
                        F.to_json(F.struct(*[F.col(k) for k in keys])))
        clash = hit if clash is None else clash | hit
        message = F.when(hit, text) if message is None else message.when(hit, text)
    out = [F.col(k) for k in keys]
    for m in measures:
        for c in codes:
            col = name(m, c)
            out.append(F.when(clash, F.raise_error(message)).otherwise(F.col(col)).cast(
                rows.schema[m].dataType).alias(col))
    return grouped.select(*out)


def melt(df: DataFrame, ids: Sequence[str], values: Sequence[str], variable: str,
         value: str, labels: dict[str, str] | None = None) -> DataFrame:
    """Wide to long; ``labels`` renames the variable values.  Nulls are kept."""
    long = df.unpivot(list(ids), list(values), variable, value)
    if labels:
        long = long.replace(labels, subset=[variable])
    return long
