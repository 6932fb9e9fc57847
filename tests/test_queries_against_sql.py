"""Every query whose result SQL can state, compared with DuckDB over the same tables,
on the small scale and on the copy with nulls, repeated rows and repeated keys."""

import pytest

from tests.oracle import assert_same
from tierline.queries import classify, layers, runlog, scoring, streams

PAIRS = [
    (layers, "silver_transform"), (layers, "gold_aggregate"), (layers, "row_quality_scores"),
    (layers, "specimen_upsert"), (layers, "incremental_bronze_append"), (layers, "bronze_ingest"),
    (layers, "distinct_labels"), (layers, "label_value_counts"), (layers, "null_profile"),
    (layers, "bronze_quality_report"), (layers, "silver_quality_report"), (layers, "gold_quality_report"),
    (layers, "training_input_checks"),
    (runlog, "structure_run_logs"), (runlog, "extract_metrics"), (runlog, "load_log_events"),
    (runlog, "run_durations"), (runlog, "latest_status"), (runlog, "alert_feed"), (runlog, "retain_logs"),
    (runlog, "search_logs"), (runlog, "recent_logs"), (runlog, "daily_run_summary"), (runlog, "status_overview"),
    (runlog, "quality_timeline"), (runlog, "execution_timeline"), (runlog, "metric_trend"),
    (runlog, "error_breakdown"), (runlog, "run_duration_stats"), (runlog, "quality_failure_counts"),
    (runlog, "pipeline_reliability"),
    (classify, "resolve_model"), (classify, "current_model_stages"), (classify, "latest_training_metrics"),
    (classify, "model_metric_trend"),
    (scoring, "prediction_class_shares"), (scoring, "describe_features"), (scoring, "box_stats_by_class"),
    (scoring, "feature_histogram"), (scoring, "feature_correlations"), (scoring, "predicted_class_means"),
    (scoring, "class_points"), (scoring, "preview_predictions"), (scoring, "prediction_run_summary"),
    (layers, "specimen_history"), (layers, "curated_species_summary"), (layers, "quality_check_events"), (runlog, "monitoring_refresh"),
    (runlog, "retention_partition_drop"),
    (scoring, "dot_product_alerts"), (scoring, "scoring_accuracy"), (scoring, "scoring_run_report"), (scoring, "model_drift_report"),
    (streams, "stream_run_rollup"), (streams, "stream_log_structuring"), (streams, "stream_alert_feed"),
    (streams, "stream_latest_status"), (streams, "stream_failure_incidents"), (streams, "stream_overdue_runs"),
    (runlog, "log_records"), (runlog, "failure_causes"), (layers, "incremental_layer_refresh"),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("module,name", PAIRS, ids=[n for _, n in PAIRS])
def test_matches_sql(spark, data_root, fresh_lake, scale, module, name):
    data_dir = f"{data_root}/{scale}"
    assert_same(getattr(module, name)(spark, data_dir), getattr(module, name.upper() + "_SQL"), data_dir)
