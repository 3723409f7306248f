"""Run one job from the command line.

    python -m roadstat list
    python -m roadstat run JOB TABLES_FOLDER OUTPUT_FOLDER [--master local[8]] [--work-dir DIR]

The job reads the tables in TABLES_FOLDER (``<name>.parquet``) and its
result is written as parquet to OUTPUT_FOLDER.  Jobs that write tables of
their own (quarantines, checkpoints, stream state) write them under
``spark.checkpoint.dir``; ``--work-dir`` sets it when the session has none.
"""

from __future__ import annotations

import argparse
import sys

from roadstat.plans import (
    exposure,
    forecast,
    indicators,
    model_selection,
    monthly_merge,
    monthly_series,
    panel,
    panel_measures,
    quality,
    rate_table,
    source_forecast,
)
from roadstat.streaming import jobs as streams

JOBS = {
    "build_rate_table": rate_table.rate_table_job,
    "district_monthly_rates": rate_table.district_monthly_rates_job,
    "pivot_licence_holders": rate_table.pivot_licence_holders_job,
    "exact_quartile_fences": rate_table.exact_quartile_fences_job,
    "approx_quartile_fences": rate_table.approx_quartile_fences_job,
    "iqr_outlier_months": rate_table.iqr_outlier_months_job,
    "merge_audit": rate_table.merge_audit_job,
    "preview_rate_head": rate_table.preview_rate_head_job,
    "top_districts_by_rate": rate_table.top_districts_job,
    "district_rate_percentile_rank": rate_table.district_percentile_rank_job,
    "national_monthly_totals": indicators.national_monthly_totals_job,
    "severity_mix_by_year": indicators.severity_mix_job,
    "year_over_year_change": indicators.year_over_year_job,
    "accidents_per_10k_vehicles": indicators.accidents_per_10k_job,
    "fleet_by_class_monthly": indicators.fleet_by_class_job,
    "fleet_share_by_class": indicators.fleet_share_job,
    "running_total_check": indicators.running_total_check_job,
    "accident_total_reconciliation": indicators.reconciliation_job,
    "probation_endorsement_rate": indicators.probation_endorsement_job,
    "licence_holders_by_type": indicators.licence_holders_by_type_job,
    "casualty_role_shares": indicators.casualty_role_shares_job,
    "validate_periods": quality.validate_periods_job,
    "clean_collision_counts": quality.clean_collision_counts_job,
    "infer_column_types": quality.infer_column_types_job,
    "repeated_rows_report": quality.repeated_rows_job,
    "provisional_months": quality.provisional_months_job,
    "missing_months_report": quality.missing_months_job,
    "collision_csv_round_trip": quality.collision_csv_round_trip_job,
    "build_rate_table_from_csv": monthly_merge.rate_table_from_csv_job,
    "merge_monthly_sources": monthly_merge.merge_monthly_sources_job,
    "fill_missing_months": monthly_series.fill_missing_months_job,
    "district_rate_change_points": monthly_series.rate_change_points_job,
    "lagged_rate_drivers": monthly_series.lagged_rate_drivers_job,
    "parse_panel_dates": panel.parse_panel_dates_job,
    "load_declared_panel": panel.load_declared_panel_job,
    "validate_panel_rows": panel.validate_panel_rows_job,
    "panel_global_summary": panel.panel_global_summary_job,
    "describe_panel": panel.describe_panel_job,
    "approx_medians": panel.approx_medians_job,
    "dispersion_stats": panel.dispersion_stats_job,
    "constant_columns": panel.constant_columns_job,
    "correlation_matrix": panel.correlation_matrix_job,
    "pair_density_bins": panel.pair_density_bins_job,
    "yearly_rate_trend_ci": panel.yearly_rate_trend_job,
    "bootstrap_trend_ci": panel.bootstrap_trend_job,
    "monthly_rate_box_stats": panel.monthly_rate_box_stats_job,
    "approx_rate_deciles": panel.approx_rate_deciles_job,
    "rolling_30d_rate": panel.rolling_30d_rate_job,
    "seasonal_profile": panel.seasonal_profile_job,
    "seasonal_mean_forecast": panel.seasonal_mean_forecast_job,
    "seasonal_forecast_backtest": panel.seasonal_backtest_job,
    "monthly_rate_seasonality_index": panel.seasonality_index_job,
    "future_frame_2025": panel.future_frame_job,
    "capped_sample_5000": panel.capped_sample_job,
    "train_test_split": panel.train_test_split_job,
    "fill_median": panel.fill_median_job,
    "impute_train_medians": panel.impute_train_medians_job,
    "index_categories": panel.index_categories_job,
    "standardize_features": panel.standardize_features_job,
    "linear_rate_predictions": forecast.linear_rate_predictions_job,
    "prediction_residuals": forecast.prediction_residuals_job,
    "panel_linear_regression_eval": forecast.panel_linear_regression_job,
    "panel_kmeans_clusters": forecast.panel_kmeans_job,
    "kmeans_cluster_profiles": forecast.cluster_profiles_job,
    "rf_rate_model_eval": forecast.rf_eval_job,
    "gbt_rate_model_eval": forecast.gbt_eval_job,
    "actual_vs_predicted_by_date": forecast.actual_vs_predicted_job,
    "box_stats_by_method": forecast.box_stats_by_method_job,
    "forecast_rate_2025": forecast.forecast_job,
    "rolling_prediction_comparison": forecast.rolling_prediction_job,
    "compare_test_predictions": forecast.compare_predictions_job,
    "rank_rate_drivers": forecast.rank_rate_drivers_job,
    "feature_importance_all": forecast.feature_importance_all_job,
    "forecast_backtest_by_model": forecast.backtest_by_model_job,
    "select_forecast_model": model_selection.select_forecast_model_job,
    "publish_forecast_2025": model_selection.publish_forecast_job,
    "exposure_rate_model": exposure.exposure_rate_model_job,
    "track_forecast_2025": streams.forecast_tracking_job,
    "recover_panel_measures": panel_measures.recover_panel_measures_job,
    "redundant_measures": panel_measures.redundant_measures_job,
    "decompose_rate_series": monthly_series.decompose_rates_job,
    "forecast_from_sources": source_forecast.forecast_from_sources_job,
    "stream_collision_ingest": streams.collision_ingest_job,
    "stream_national_monthly_totals": streams.national_totals_job,
    "stream_fleet_totals": streams.fleet_totals_job,
    "stream_panel_validation": streams.panel_validation_job,
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="roadstat", description="Run a roadstat job.")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run a job and write its result as parquet")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("tables", help="folder of <name>.parquet tables")
    run.add_argument("output", help="folder to write the result to (must not exist)")
    run.add_argument("--master", default=None, help="Spark master, e.g. local[8]; default from spark-submit")
    run.add_argument("--work-dir", default=None, help="spark.checkpoint.dir when the session has none")
    args = parser.parse_args(argv)
    if args.command == "list":
        print("\n".join(sorted(JOBS)))
        return 0
    from roadstat.session import build_session, ensure_work_dir, work_dir

    spark = build_session(args.master)
    if args.work_dir:
        ensure_work_dir(spark, args.work_dir)
    else:
        work_dir(spark)
    JOBS[args.job](spark, args.tables).write.parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
