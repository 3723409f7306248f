"""Learned models of the accident rate: linear fits, clusters, forests,
boosted trees, their evaluation, comparison tables and the 2025 forecast.

The forecast flow splits panel history 70/30 by a row hash (seed 42), fills
feature nulls with training medians, indexes the class codes and
standardises on training rows, then fits a 50-tree forest and 50 rounds of
boosted trees.  The label is never a feature and unlabelled rows are
dropped before fitting.  The shared feature stages are fitted once and the
training rows' features are kept in memory for both fits.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadstat.operators.features import fill_median
from roadstat.operators.intervals import mean_interval
from roadstat.operators.models import (
    LinearFit,
    boosted_trees, code_indexer,
    feature_names,
    feature_pipeline,
    fit_kmeans,
    forest,
    importance_table,
    least_squares,
    regression_metrics,
    training_rows,
    with_code_labels,
)
from roadstat.operators.profile import constant_columns, describe
from roadstat.operators.quantiles import box_stats
from roadstat.operators.reshape import melt
from roadstat.operators.sampling import hash_split
from roadstat.operators.timeseries import rolling_time_mean
from roadstat.plans.panel import (
    MODEL_FEATURES,
    SPLIT_COLUMNS,
    dated_rates,
    feature_columns,
    future_frame,
    impute_train_medians,
    read_panel,
    train_test_split,
    with_dates,
)
from roadstat.schema import CLASS_CODE, PAIR_CODE, PANEL_MEASURES, RATE, SEVEN_COUNTS
from roadstat.session import stored, table_path
from roadstat.sources.tables import files_key

log = logging.getLogger(__name__)

CODES = (CLASS_CODE, PAIR_CODE)
ROW_KEYS = ("district_id", "date", CLASS_CODE, PAIR_CODE)


# Linear least squares -------------------------------------------------------

def complete_counts(df: DataFrame) -> DataFrame:
    keep = F.lit(True)
    for c in SEVEN_COUNTS:
        keep = keep & F.col(c).isNotNull()
    return df.where(keep)


def linear_rate_predictions(split_rows: DataFrame) -> tuple[DataFrame, LinearFit]:
    """Fit OLS of the rate on the seven counts on 'train' rows; predict 'test' rows."""
    rows = complete_counts(split_rows)
    fit = least_squares(rows.where(F.col("split") == "train"), SEVEN_COUNTS, RATE)
    scored = rows.where(F.col("split") == "test").select(*ROW_KEYS, RATE, fit.prediction().alias("prediction"))
    return scored, fit


def prediction_residuals(predictions: DataFrame) -> DataFrame:
    """Error (actual - prediction) and residual around the line of prediction on actual."""
    line = predictions.agg(F.regr_slope("prediction", RATE).alias("b"),
                           F.regr_intercept("prediction", RATE).alias("a"),
                           F.avg("prediction").alias("m")).first()
    a, b = line["a"], line["b"]
    if b is None:
        # A constant actual rate: the line is flat at the mean prediction.
        a, b = line["m"], 0.0
    fitted = F.lit(a) + F.lit(b) * F.col(RATE)
    return predictions.select(*ROW_KEYS, RATE, "prediction",
                              (F.col(RATE) - F.col("prediction")).alias("error"),
                              (F.col("prediction") - fitted).alias("line_residual"))


def panel_linear_regression_eval(panel: DataFrame, seed: int = 1234) -> tuple[DataFrame, dict]:
    """Half/half split of complete rows, OLS on one half, test RMSE and R-squared."""
    rows = complete_counts(panel.where(F.col(RATE).isNotNull()))
    split = hash_split(rows, SPLIT_COLUMNS, seed, 0.5).select(
        "split", RATE, *[F.col(c).cast("double").alias(c) for c in SEVEN_COUNTS])
    fit = least_squares(split.where(F.col("split") == "train"), SEVEN_COUNTS, RATE)
    coefficients = fit.as_dict()
    scored = split.where(F.col("split") == "test").withColumn("prediction", fit.prediction())
    test = regression_metrics(scored, RATE, "prediction")
    sizes = split.groupBy().agg(F.count_if(F.col("split") == "train").alias("n_train"),
                                F.count_if(F.col("split") == "test").alias("n_test")).first()
    out = test.select(F.lit(sizes["n_train"]).cast("bigint").alias("n_train"),
                      F.lit(sizes["n_test"]).cast("bigint").alias("n_test"), "rmse", "r2")
    return out, coefficients


# Clustering ------------------------------------------------------------------

def panel_kmeans_clusters(panel: DataFrame, k: int = 3, seed: int = 1, max_iter: int = 20) -> DataFrame:
    rows = complete_counts(panel).select("district_id", "date_str", CLASS_CODE, PAIR_CODE, *SEVEN_COUNTS)
    features = rows.select("*", *[F.col(c).cast("double").alias(f"__{c}") for c in SEVEN_COUNTS])
    model = fit_kmeans(features, [f"__{c}" for c in SEVEN_COUNTS], k, seed, max_iter)
    return model.transform(features).select(
        "district_id", "date_str", CLASS_CODE, PAIR_CODE, *SEVEN_COUNTS, F.col("cluster").cast("int"))


def cluster_profiles(clustered: DataFrame) -> DataFrame:
    return clustered.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("n"), *[F.avg(F.col(c).cast("double")).alias(c) for c in SEVEN_COUNTS])


# Forest and boosted trees ------------------------------------------------------

@dataclass
class ForecastModels:
    """Fitted stages of the forecast flow and where its outputs were written."""

    features: PipelineModel
    rf: object
    gbt: object
    medians_fit_on: DataFrame
    test_path: str


def prepare_training(panel: DataFrame) -> DataFrame:
    """Split, filled rows with code labels.  The split is stored, as every pass over the rows needs it."""
    return with_code_labels(impute_train_medians(stored(train_test_split(panel), "split_rows")), CODES)


def fit_forecast_models(spark: SparkSession, panel: DataFrame, rounds: int = 50,
                        trees: int = 50) -> ForecastModels:
    """Fit the shared feature stages and both tree models on training rows, and
    write the test rows scored by both models."""
    prepared = prepare_training(panel)
    train = prepared.where(F.col("split") == "train")
    feature_model = feature_pipeline(MODEL_FEATURES, CODES).fit(train)
    with training_rows(feature_model.transform(train), RATE) as fit_rows:
        rf = forest(RATE, trees=trees, prediction="rf_prediction").fit(fit_rows)
        gbt = boosted_trees(RATE, rounds=rounds, prediction="gbt_prediction").fit(fit_rows)
    scored = gbt.transform(rf.transform(feature_model.transform(prepared)))
    test_path = table_path(spark, "forecast_scored_rows")
    (scored.select(*ROW_KEYS, "split", RATE, "rf_prediction", "gbt_prediction")
     .write.parquet(test_path))
    return ForecastModels(feature_model, rf, gbt, train, test_path)


_MODELS: dict[tuple, ForecastModels] = {}


def forecast_models(spark: SparkSession, folder: str) -> ForecastModels:
    """Fitted models for a folder's panel, fitted again when its files have changed."""
    panel = read_panel(spark, folder)
    key = (spark.sparkContext.applicationId, folder, files_key(panel))
    if key not in _MODELS:
        _MODELS[key] = fit_forecast_models(spark, panel)
    return _MODELS[key]


def scored_rows(spark: SparkSession, models: ForecastModels) -> DataFrame:
    return spark.read.parquet(models.test_path)


def model_eval(spark: SparkSession, models: ForecastModels, prediction: str) -> DataFrame:
    return regression_metrics(scored_rows(spark, models), RATE, prediction, by=["split"])


def test_rows(spark: SparkSession, models: ForecastModels) -> DataFrame:
    return scored_rows(spark, models).where(F.col("split") == "test")


def actual_vs_predicted(test: DataFrame) -> DataFrame:
    ci = mean_interval(test, ["date"], RATE, count="n", mean="actual_mean", stddev=None)
    preds = test.groupBy("date").agg(F.avg("rf_prediction").alias("rf_mean"),
                                     F.avg("gbt_prediction").alias("gbt_mean"))
    return ci.join(preds, "date").select(
        "date", "n", "actual_mean", "rf_mean", "gbt_mean",
        F.col("ci_low").alias("actual_ci_low"), F.col("ci_high").alias("actual_ci_high"))


METHOD_LABELS = {RATE: "Actual", "rf_prediction": "RF Prediction", "gbt_prediction": "GBT Prediction"}


def box_stats_by_method(test: DataFrame) -> DataFrame:
    long = melt(test.select(F.month("date").cast("int").alias("month"), RATE, "rf_prediction",
                            "gbt_prediction"),
                ["month"], [RATE, "rf_prediction", "gbt_prediction"], "method", "value", METHOD_LABELS)
    return box_stats(long.where(F.col("value").isNotNull()), ["month", "method"], "value")


def forecast_future(spark: SparkSession, models: ForecastModels, panel: DataFrame) -> DataFrame:
    """Score the 2025 rows (monthly means of history) with both models."""
    future = future_frame(panel)
    rows = future.select("district_id", CLASS_CODE, PAIR_CODE, "date",
                         F.col("year").cast("double").alias("year"),
                         F.col("month").cast("double").alias("month"),
                         *[F.col(m).cast("double").alias(m) for m in PANEL_MEASURES])
    filled = fill_median(rows, MODEL_FEATURES, fit_on=models.medians_fit_on.select(*MODEL_FEATURES))
    featured = models.features.transform(with_code_labels(filled, CODES))
    scored = models.gbt.transform(models.rf.transform(featured))
    long = melt(scored.select("district_id", CLASS_CODE, PAIR_CODE, "date", "rf_prediction",
                              "gbt_prediction"),
                ["district_id", CLASS_CODE, PAIR_CODE, "date"], ["rf_prediction", "gbt_prediction"],
                "model", "prediction", {"rf_prediction": "rf", "gbt_prediction": "gbt"})
    return long


def rolling_prediction_comparison(test: DataFrame, forecasts: DataFrame, days: int = 30) -> DataFrame:
    """Trailing means per series and district; test and forecast series never mix."""
    on_test = melt(test.select("district_id", "date", RATE, "rf_prediction", "gbt_prediction"),
                   ["district_id", "date"], [RATE, "rf_prediction", "gbt_prediction"], "series", "value",
                   {RATE: "actual_test", "rf_prediction": "rf_test", "gbt_prediction": "gbt_test"})
    ahead = forecasts.select(F.concat(F.col("model"), F.lit("_2025")).alias("series"), "district_id",
                             "date", F.col("prediction").alias("value"))
    series = on_test.unionByName(ahead)
    out = rolling_time_mean(series, ["series", "district_id"], "date", "value", days)
    return out.select("series", "district_id", "date", "value", "rolling_mean")


def compare_predictions(test: DataFrame, forecasts: DataFrame) -> DataFrame:
    """The three comparison charts as one table: per segment, method and date,
    the row count, the mean value and a 95% interval of the mean."""
    on_test = melt(test.select("date", RATE, "rf_prediction", "gbt_prediction"), ["date"],
                   [RATE, "rf_prediction", "gbt_prediction"], "method", "value",
                   {RATE: "actual", "rf_prediction": "rf", "gbt_prediction": "gbt"}
                   ).withColumn("segment", F.lit("test"))
    ahead = forecasts.select("date", F.col("model").alias("method"), F.col("prediction").alias("value"),
                             F.lit("forecast_2025").alias("segment"))
    both = on_test.unionByName(ahead)
    out = mean_interval(both, ["segment", "method", "date"], "value", count="n", mean="mean_value",
                        stddev=None)
    return out.select("segment", "method", "date", "n", "mean_value", "ci_low", "ci_high")


# Backtest against the seasonal baseline ------------------------------------------

def time_split(panel: DataFrame, test_year: int) -> DataFrame:
    """Labelled, dated rows before ``test_year`` as 'train' and of that year as 'test'."""
    rows = dated_rates(panel).where(F.col("year") <= test_year)
    return rows.drop("year", "month").withColumn(
        "split", F.when(F.year("date") == test_year, "test").otherwise("train"))


def backtest_by_model(panel: DataFrame, test_year: int = 2024, rounds: int = 50,
                      trees: int = 50) -> DataFrame:
    """Per district and model, the error of forecasts for ``test_year``.

    The forest and boosted trees are fitted on earlier rows only, with the
    forecast's feature stages; 'seasonal' is the district's historical mean
    for the calendar month, the exact baseline.  Test rows of a district
    and month without history have no seasonal forecast and are scored for
    the learned models only.
    """
    prepared = with_code_labels(impute_train_medians(stored(time_split(panel, test_year), "split_rows")), CODES)
    train = prepared.where(F.col("split") == "train")
    feature_model = feature_pipeline(MODEL_FEATURES, CODES).fit(train)
    with training_rows(feature_model.transform(train), RATE) as fit_rows:
        rf = forest(RATE, trees=trees, prediction="rf").fit(fit_rows)
        gbt = boosted_trees(RATE, rounds=rounds, prediction="gbt").fit(fit_rows)
    test = gbt.transform(rf.transform(feature_model.transform(prepared.where(F.col("split") == "test"))))
    seasonal = (train.groupBy("district_id", F.col("month").cast("int").alias("m"))
                .agg(F.avg(RATE).alias("seasonal")))
    scored = test.select("district_id", F.col("month").cast("int").alias("m"), RATE, "rf", "gbt") \
        .join(seasonal, ["district_id", "m"], "left")
    long = melt(scored, ["district_id", RATE], ["rf", "gbt", "seasonal"], "model", "forecast")
    err = long.where(F.col("forecast").isNotNull()).withColumn("e", F.col(RATE) - F.col("forecast"))
    out = err.groupBy("district_id", "model").agg(
        F.count(F.lit(1)).alias("n"), F.sqrt(F.avg(F.col("e") * F.col("e"))).alias("rmse"),
        F.avg(F.abs("e")).alias("mae"), F.avg("e").alias("bias"))
    path = table_path(panel.sparkSession, "forecast_backtest")
    out.write.parquet(path)
    return panel.sparkSession.read.parquet(path)


# Feature importance ------------------------------------------------------------

def importance_features(panel: DataFrame) -> tuple[DataFrame, list[str]]:
    """Dated rows with a rate, nulls filled with the medians of the whole panel, and their numeric features."""
    rows = dated_rates(panel)
    filled = fill_median(rows, feature_columns(rows) + ["year", "month"], fit_on=with_dates(panel))
    return with_code_labels(filled, CODES), list(PANEL_MEASURES) + ["year", "month"]


def rate_driver_importances(panel: DataFrame, trees: int = 20, bins: int = 100,
                            seed: int = 42) -> DataFrame:
    """Importance of each feature for the rate from a forest fitted on all usable rows.

    The class codes are indexed by their frequency in the whole panel.
    """
    indexer = code_indexer(CODES).fit(with_code_labels(panel, CODES))
    rows, numeric = importance_features(panel)
    pipeline_model = feature_pipeline(numeric, CODES, indexer=indexer).fit(rows)
    with training_rows(pipeline_model.transform(rows), RATE) as fit_rows:
        model = forest(RATE, trees=trees, depth=5, bins=bins, seed=seed).fit(fit_rows)
    return importance_table(model.featureImportances, feature_names(numeric, CODES), panel.sparkSession)


# Jobs over a folder of tables: (spark, folder) -> DataFrame.

def report(spark: SparkSession, metrics: DataFrame, name: str) -> DataFrame:
    """Write a small metrics table under the work folder, log it and return it."""
    path = table_path(spark, name)
    metrics.coalesce(1).write.parquet(path)
    written = spark.read.parquet(path)
    for row in written.collect():
        log.info("%s: %s", name, row.asDict())
    return written


def linear_rate_predictions_job(spark: SparkSession, folder: str) -> DataFrame:
    """Test-row predictions; test RMSE and R-squared are written as a metrics table."""
    predictions, _ = linear_rate_predictions(train_test_split(read_panel(spark, folder)))
    path = table_path(spark, "linear_rate_predictions")
    predictions.write.parquet(path)
    written = spark.read.parquet(path)
    report(spark, regression_metrics(written, RATE, "prediction"), "linear_rate_test_metrics")
    return written


def prediction_residuals_job(spark: SparkSession, folder: str) -> DataFrame:
    predictions, _ = linear_rate_predictions(train_test_split(read_panel(spark, folder)))
    return prediction_residuals(predictions)


def panel_linear_regression_job(spark: SparkSession, folder: str) -> DataFrame:
    """Test RMSE and R-squared; the intercept and coefficients go to a table."""
    out, coefficients = panel_linear_regression_eval(read_panel(spark, folder))
    report(spark, spark.createDataFrame(list(coefficients.items()), "term string, estimate double"),
           "panel_linear_coefficients")
    return out


def panel_kmeans_job(spark: SparkSession, folder: str) -> DataFrame:
    return panel_kmeans_clusters(read_panel(spark, folder))


def cluster_profiles_job(spark: SparkSession, folder: str) -> DataFrame:
    return cluster_profiles(panel_kmeans_clusters(read_panel(spark, folder)))


def rf_eval_job(spark: SparkSession, folder: str) -> DataFrame:
    return model_eval(spark, forecast_models(spark, folder), "rf_prediction")


def gbt_eval_job(spark: SparkSession, folder: str) -> DataFrame:
    return model_eval(spark, forecast_models(spark, folder), "gbt_prediction")


def actual_vs_predicted_job(spark: SparkSession, folder: str) -> DataFrame:
    return actual_vs_predicted(test_rows(spark, forecast_models(spark, folder)))


def box_stats_by_method_job(spark: SparkSession, folder: str) -> DataFrame:
    return box_stats_by_method(test_rows(spark, forecast_models(spark, folder)))


def forecast_job(spark: SparkSession, folder: str) -> DataFrame:
    """The 2025 forecast; both models' test RMSE and R-squared are written as a table."""
    models = forecast_models(spark, folder)
    test = test_rows(spark, models)
    metrics = regression_metrics(test, RATE, "rf_prediction").select(F.lit("rf").alias("model"), "*") \
        .unionByName(regression_metrics(test, RATE, "gbt_prediction").select(F.lit("gbt").alias("model"), "*"))
    report(spark, metrics, "forecast_test_metrics")
    return forecast_future(spark, models, read_panel(spark, folder))


def rolling_prediction_job(spark: SparkSession, folder: str) -> DataFrame:
    models = forecast_models(spark, folder)
    return rolling_prediction_comparison(test_rows(spark, models),
                                         forecast_future(spark, models, read_panel(spark, folder)))


def compare_predictions_job(spark: SparkSession, folder: str) -> DataFrame:
    models = forecast_models(spark, folder)
    return compare_predictions(test_rows(spark, models),
                               forecast_future(spark, models, read_panel(spark, folder)))


def rank_rate_drivers_job(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Top ``k`` drivers of the rate; the panel profile and its constant
    features are written beside the result."""
    panel = read_panel(spark, folder)
    describe(panel).write.parquet(table_path(spark, "panel_profile"))
    constant_columns(panel, ["district_id"], feature_columns(panel)).write.parquet(
        table_path(spark, "panel_constant_columns"))
    return rate_driver_importances(panel).where(F.col("rank") <= k)


def feature_importance_all_job(spark: SparkSession, folder: str) -> DataFrame:
    return rate_driver_importances(read_panel(spark, folder))


def backtest_by_model_job(spark: SparkSession, folder: str) -> DataFrame:
    return backtest_by_model(read_panel(spark, folder))
