"""Declared schemas of the raw inputs and of the tables the jobs write."""

from pyspark.sql import types as T

MEASUREMENTS = ["sepal_length", "sepal_width", "petal_length", "petal_width"]
LABEL = "species"
SCORING_FEATURES = [f"{m}_cm" for m in MEASUREMENTS]

SPECIMENS = T.StructType(
    [
        T.StructField("sample_id", T.LongType()),
        T.StructField("sepal_length", T.DoubleType()),
        T.StructField("sepal_width", T.DoubleType()),
        T.StructField("petal_length", T.DoubleType()),
        T.StructField("petal_width", T.DoubleType()),
        T.StructField("species", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("batch_id", T.StringType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)
SPECIMEN_COLUMNS = SPECIMENS.fieldNames()

LOG_EVENTS = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("level", T.StringType()),
        T.StructField("logger", T.StringType()),
        T.StructField("message", T.StringType()),
        T.StructField("pipeline_name", T.StringType()),
        T.StructField("pipeline_status", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("metric_name", T.StringType()),
        T.StructField("metric_value", T.DoubleType()),
        T.StructField("execution_time_seconds", T.DoubleType()),
        T.StructField("record_count", T.LongType()),
        T.StructField("error_details", T.StringType()),
        T.StructField("environment", T.StringType()),
        T.StructField("host", T.StringType()),
        T.StructField("application", T.StringType()),
    ]
)
LOG_EVENT_COLUMNS = LOG_EVENTS.fieldNames()

LOG_LINES = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file", T.StringType()),
        T.StructField("line", T.StringType()),
    ]
)

SCORE_REQUESTS = T.StructType(
    [T.StructField("sample_id", T.LongType())]
    + [T.StructField(c, T.DoubleType()) for c in SCORING_FEATURES]
    + [T.StructField("requested_at", T.TimestampType()), T.StructField("source", T.StringType())]
)

SCORED_ROWS = T.StructType(
    [T.StructField("run_id", T.StringType()), T.StructField("sample_id", T.LongType())]
    + [T.StructField(c, T.DoubleType()) for c in SCORING_FEATURES]
    + [
        T.StructField("predicted_class", T.StringType()),
        T.StructField("confidence", T.DoubleType()),
        T.StructField("model_name", T.StringType()),
        T.StructField("model_version", T.IntegerType()),
        T.StructField("inference_timestamp", T.TimestampType()),
    ]
)

REQUEST_LABELS = T.StructType(
    [
        T.StructField("sample_id", T.LongType()),
        T.StructField("species", T.StringType()),
        T.StructField("labelled_at", T.TimestampType()),
        T.StructField("labelled_by", T.StringType()),
    ]
)

TRAIN_METRICS = T.StructType(
    [
        T.StructField("model_name", T.StringType()),
        T.StructField("training_date", T.TimestampType()),
        T.StructField("accuracy", T.DoubleType()),
        T.StructField("precision", T.DoubleType()),
        T.StructField("recall", T.DoubleType()),
        T.StructField("f1_score", T.DoubleType()),
        T.StructField("input_table", T.StringType()),
        T.StructField("n_estimators", T.IntegerType()),
        T.StructField("max_depth", T.IntegerType()),
        T.StructField("train_accuracy", T.DoubleType()),
    ]
)

TRACKING_RUNS = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("experiment_id", T.StringType()),
        T.StructField("model_name", T.StringType()),
        T.StructField("start_time", T.TimestampType()),
        T.StructField("end_time", T.TimestampType()),
        T.StructField("status", T.StringType()),
        T.StructField("has_model", T.BooleanType()),
        T.StructField("artifact_uri", T.StringType()),
    ]
)

MODEL_VERSIONS = T.StructType(
    [
        T.StructField("model_name", T.StringType()),
        T.StructField("version", T.IntegerType()),
        T.StructField("stage", T.StringType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("model_uri", T.StringType()),
        T.StructField("changed_at", T.TimestampType()),
    ]
)

VECTOR_PAIRS = T.StructType(
    [
        T.StructField("pair_id", T.LongType()),
        T.StructField("v1", T.ArrayType(T.DoubleType())),
        T.StructField("v2", T.ArrayType(T.DoubleType())),
    ]
)

QUALITY_REPORT = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("check_name", T.StringType()),
        T.StructField("subject", T.StringType()),
        T.StructField("observed", T.DoubleType()),
        T.StructField("severity", T.StringType()),
        T.StructField("passed", T.BooleanType()),
    ]
)

DECLARED = {
    "specimens": SPECIMENS,
    "log_events": LOG_EVENTS,
    "log_lines": LOG_LINES,
    "score_requests": SCORE_REQUESTS,
    "scored_rows": SCORED_ROWS,
    "request_labels": REQUEST_LABELS,
    "train_metrics": TRAIN_METRICS,
    "tracking_runs": TRACKING_RUNS,
    "model_versions": MODEL_VERSIONS,
    "vector_pairs": VECTOR_PAIRS,
}
