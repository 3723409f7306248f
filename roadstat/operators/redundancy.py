"""How far each column is a linear combination of the others."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GROUPS = 16  # tasks that combine the triangles of all others
SMALLEST = 1e-10  # relative size below which a direction in the data counts as rounding


def triangle(rows: DataFrame, columns: Sequence[str]) -> np.ndarray:
    """The upper triangle R of the QR decomposition of ``rows``, which must be numbers.

    R has the same column lengths and angles as the rows themselves.  Each task
    reduces its rows to one triangle and a few tasks combine those, so the
    driver gets at most ``GROUPS`` of them.  Unlike sums of products, a triangle
    keeps the differences between nearly equal columns.
    """
    def reduce(batches):
        found = np.empty((0, len(columns)))
        for batch in batches:
            found = np.linalg.qr(np.vstack([found, batch.to_numpy(dtype=float)]), mode="r")
        yield pd.DataFrame(found, columns=list(columns))

    schema = ", ".join(f"`{c}` double" for c in columns)
    combined = rows.select(*columns).mapInPandas(reduce, schema).repartition(GROUPS).mapInPandas(reduce, schema)
    return np.linalg.qr(np.array(combined.collect(), dtype=float).reshape(-1, len(columns)), mode="r")


def explained_by_others(df: DataFrame, columns: Sequence[str]) -> list[tuple[str, int, float | None]]:
    """Per column: its name, the number of rows without nulls, and r2.

    r2 is the share of the column's variance that the best linear fit on all
    other columns explains.  It is null for fewer than two rows and for a
    constant column.
    """
    complete = df.select(*[F.col(c).cast("double").alias(c) for c in columns]).dropna()
    stats = complete.agg(F.count(F.lit(1)).alias("n"), *[f(c).alias(f"{name}_{c}") for c in columns for name, f in
                                                         (("mean", F.avg), ("low", F.min), ("high", F.max))]).first()
    varying = [c for c in columns if stats["n"] >= 2 and stats[f"low_{c}"] < stats[f"high_{c}"]]
    r2: dict[str, float] = {}
    if varying:
        centred = complete.select(*[(F.col(c) - F.lit(stats[f"mean_{c}"])).alias(c) for c in varying])
        sides = triangle(centred, varying)
        sides /= np.linalg.norm(sides, axis=0)
        for i, c in enumerate(varying):
            others = np.delete(sides, i, axis=1)
            rest = sides[:, i] - others @ np.linalg.lstsq(others, sides[:, i], rcond=SMALLEST)[0]
            r2[c] = float(np.clip(1 - rest @ rest, 0, 1))
    return [(c, stats["n"], r2.get(c)) for c in columns]
