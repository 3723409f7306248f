"""Model fitting and evaluation with Spark ML.

Models are stock ``pyspark.ml`` estimators: training aggregates run on the
executors and only model parameters reach the driver.  Metrics are one
aggregate over the scored rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, StringIndexer, StringIndexerModel, VectorAssembler
from pyspark.ml.regression import GBTRegressor, LinearRegression, RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


ROWS_PER_TASK = 100_000  # rows that one task holds while trees are fitted


def spread_rows(rows: DataFrame, most: int = ROWS_PER_TASK) -> DataFrame:
    """Deal ``rows`` evenly over more partitions if any partition holds more than ``most``.

    A compact file becomes few, long partitions, and a fit reads them hundreds
    of times.  The rows of a partition are put into a fixed order, because
    forests draw their samples in that order.
    """
    sizes = rows.groupBy(F.spark_partition_id().alias("part")).agg(F.count(F.lit(1)).alias("n"))
    total, largest = sizes.agg(F.sum("n"), F.max("n")).first()
    if not total or largest <= most:
        return rows
    return rows.repartition(math.ceil(total / most)).sortWithinPartitions(F.xxhash64(*rows.columns))


@contextmanager
def training_rows(featured: DataFrame, label: str, features: str = "features") -> Iterator[DataFrame]:
    """Features and labels to fit on, spread over all cores and kept in memory meanwhile."""
    rows = spread_rows(featured.select(features, label)).persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def regression_metrics(df: DataFrame, label: str, prediction: str, by: Sequence[str] = ()) -> DataFrame:
    """n, RMSE and R-squared (1 - SSE / SST about the group's mean label)."""
    e = F.col(label) - F.col(prediction)
    agg = df.groupBy(*by).agg(F.count(F.lit(1)).alias("n"), F.avg(e * e).alias("__mse"),
                              F.sum(e * e).alias("__sse"), F.var_pop(F.col(label)).alias("__var"))
    sst = F.col("__var") * F.col("n")
    return agg.select(*by, "n", F.sqrt("__mse").alias("rmse"),
                      (F.lit(1.0) - F.try_divide(F.col("__sse"), sst)).alias("r2"))


def fit_linear(train: DataFrame, features: Sequence[str], label: str,
               prediction: str = "prediction") -> PipelineModel:
    """Ordinary least squares with an intercept and no penalty.

    The normal-equation solver aggregates the Gram matrix in one pass; when
    features are collinear it falls back to an iterative solver, and the
    fitted values stay the least-squares ones.
    """
    stages = [VectorAssembler(inputCols=list(features), outputCol="__features", handleInvalid="skip"),
              LinearRegression(featuresCol="__features", labelCol=label, predictionCol=prediction,
                               regParam=0.0, elasticNetParam=0.0, fitIntercept=True, solver="normal")]
    return Pipeline(stages=stages).fit(train)


class LinearFit:
    """Least-squares fit: intercept, coefficients and a prediction column."""

    def __init__(self, intercept: float, coefficients: dict[str, float]):
        self.intercept = intercept
        self.coefficients = coefficients

    def prediction(self) -> Column:
        out = F.lit(self.intercept)
        for name, beta in self.coefficients.items():
            out = out + F.lit(beta) * F.col(name).cast("double")
        return out

    def as_dict(self) -> dict[str, float]:
        return {"intercept": self.intercept, **self.coefficients}


def least_squares(train: DataFrame, features: Sequence[str], label: str) -> LinearFit:
    """Ordinary least squares with an intercept, exact even for collinear features.

    Two aggregate passes over the rows (means, then the centred cross
    products of features and label) bring a (p + 1) x (p + 1) summary to the
    driver; a rank-revealing solve of those normal equations gives the
    minimum-norm least-squares coefficients.  Fitted values are unique even
    when coefficients are not (e.g. one count is the sum of others), where a
    Cholesky solve fails and an iterative fallback stops short of the minimum.
    """
    import numpy as np

    cols = [F.col(c).cast("double") for c in features]
    y = F.col(label).cast("double")
    rows = train.where(y.isNotNull())
    for c in cols:
        rows = rows.where(c.isNotNull())
    means = rows.agg(*[F.avg(c).alias(f"m{i}") for i, c in enumerate(cols)], F.avg(y).alias("my")).first()
    if means["my"] is None:
        raise ValueError("no complete rows to fit")
    centred = [c - F.lit(means[f"m{i}"]) for i, c in enumerate(cols)]
    yc = y - F.lit(means["my"])
    p = len(features)
    sums = [F.sum(centred[i] * centred[j]).alias(f"x{i}_{j}") for i in range(p) for j in range(i, p)]
    sums += [F.sum(centred[i] * yc).alias(f"y{i}") for i in range(p)]
    row = rows.agg(*sums).first()
    gram = np.zeros((p, p))
    for i in range(p):
        for j in range(i, p):
            gram[i, j] = gram[j, i] = row[f"x{i}_{j}"]
    rhs = np.array([row[f"y{i}"] for i in range(p)])
    beta = np.linalg.lstsq(gram, rhs, rcond=1e-12)[0]
    intercept = means["my"] - float(sum(beta[i] * means[f"m{i}"] for i in range(p)))
    return LinearFit(float(intercept), {f: float(b) for f, b in zip(features, beta)})


def linear_coefficients(model: PipelineModel, features: Sequence[str]) -> dict[str, float]:
    lr = model.stages[-1]
    out = {"intercept": float(lr.intercept)}
    out.update({f: float(c) for f, c in zip(features, lr.coefficients.toArray())})
    return out


def fit_kmeans(df: DataFrame, features: Sequence[str], k: int = 3, seed: int = 1,
               max_iter: int = 20, prediction: str = "cluster") -> PipelineModel:
    stages = [VectorAssembler(inputCols=list(features), outputCol="__features"),
              KMeans(featuresCol="__features", predictionCol=prediction, k=k, seed=seed, maxIter=max_iter)]
    return Pipeline(stages=stages).fit(df)


def code_indexer(columns: Sequence[str]) -> StringIndexer:
    """Frequency index of code labels; null and unseen labels share one extra index."""
    return StringIndexer(inputCols=[f"{c}__label" for c in columns],
                         outputCols=[f"{c}_index" for c in columns],
                         handleInvalid="keep", stringOrderType="frequencyDesc")


def with_code_labels(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.select("*", *[F.col(c).cast("string").alias(f"{c}__label") for c in columns])


def feature_pipeline(numeric: Sequence[str], codes: Sequence[str], output: str = "features",
                     indexer: StringIndexer | StringIndexerModel | None = None) -> Pipeline:
    """Index codes, assemble numeric features and code indexes, then standardise
    (training mean and sample deviation; a constant feature becomes 0).

    The codes are indexed by frequency in the fitted rows, or by ``indexer``."""
    inputs = list(numeric) + [f"{c}_index" for c in codes]
    return Pipeline(stages=[
        indexer or code_indexer(codes),
        VectorAssembler(inputCols=inputs, outputCol="__raw", handleInvalid="keep"),
        StandardScaler(inputCol="__raw", outputCol=output, withMean=True, withStd=True),
    ])


def feature_names(numeric: Sequence[str], codes: Sequence[str]) -> list[str]:
    return list(numeric) + [f"{c}_index" for c in codes]


def forest(label: str, trees: int = 50, depth: int = 5, bins: int = 32, seed: int = 42,
           prediction: str = "prediction", features: str = "features") -> RandomForestRegressor:
    return RandomForestRegressor(featuresCol=features, labelCol=label, predictionCol=prediction,
                                 numTrees=trees, maxDepth=depth, maxBins=bins, seed=seed)


def boosted_trees(label: str, rounds: int = 50, depth: int = 5, step: float = 0.1, seed: int = 42,
                  prediction: str = "prediction", features: str = "features") -> GBTRegressor:
    return GBTRegressor(featuresCol=features, labelCol=label, predictionCol=prediction,
                        maxIter=rounds, maxDepth=depth, stepSize=step, lossType="squared", seed=seed)


def importance_table(importances, names: Sequence[str], spark) -> DataFrame:
    """(feature, importance, rank) with rank 1 for the largest, ties by name."""
    from pyspark.sql import Window

    values = importances.toArray().tolist()
    df = spark.createDataFrame([(n, float(v)) for n, v in zip(names, values)],
                               "feature string, importance double")
    w = Window.orderBy(F.col("importance").desc(), F.col("feature").asc())
    return df.withColumn("rank", F.row_number().over(w).cast("int"))
