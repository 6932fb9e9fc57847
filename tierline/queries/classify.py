"""Split, training, registry and scoring entry points."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tierline.operators import classify, registry as reg
from tierline.operators.refine import clean_measurements
from tierline.plans import retraining, training
from tierline.plans.layers import lakehouse_for_input
from tierline.plans.monitor import RunMonitor
from tierline.plans.registry import ModelNotFoundError, Registry
from tierline.plans.scoring import batch_inference as run_batch_inference
from tierline.plans.scoring import generate_scoring_samples
from tierline.session import materialize
from tierline.sources.schemas import LABEL, MEASUREMENTS
from tierline.sources.sinks import append_rows, read_appended, table_exists, write_append_evolving
from tierline.sources.tables import read_input


def _silver(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_measurements(read_input(spark, data_dir, "specimens"))


def _registry(spark: SparkSession, data_dir: str) -> Registry:
    lake = lakehouse_for_input(spark, data_dir)
    return Registry(spark, lake, read_input(spark, data_dir, "tracking_runs"),
                    read_input(spark, data_dir, "model_versions"))


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct silver rows split 80/20 with per-class quotas (seed 42)."""
    return training.split_input(_silver(spark, data_dir)).select("sample_id", "batch_id", LABEL, "split")


def train_classifier(spark: SparkSession, data_dir: str, model_name: str = training.MODEL_NAME,
                     stage: str = "Production") -> DataFrame:
    """Train the forest on silver, record the run and register a new version in ``stage``."""
    lake = lakehouse_for_input(spark, data_dir)
    result = training.train_classifier(spark, _silver(spark, data_dir), lake, _registry(spark, data_dir),
                                       model_name, stage)
    return result.metrics


def training_class_report(spark: SparkSession, data_dir: str, model_name: str = training.MODEL_NAME) -> DataFrame:
    """Train the forest on silver; precision, recall, F1 and support of each class on the held-out rows."""
    result = training.train_classifier(spark, _silver(spark, data_dir), lakehouse_for_input(spark, data_dir),
                                       _registry(spark, data_dir), model_name)
    return result.class_report.select("scope", "class_name", "precision", "recall", "f1_score", "support")


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gini importance of each measurement in the forest trained on silver."""
    _, model = training.trained_forest(_silver(spark, data_dir), _registry(spark, data_dir))
    return spark.createDataFrame(classify.feature_importance(model, MEASUREMENTS), "feature string, importance double")


def permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """The accuracy that the forest trained on silver loses on the test rows when a measurement is shuffled."""
    silver = _silver(spark, data_dir)
    split = training.stored_split(silver)
    _, model = training.trained_forest(silver, _registry(spark, data_dir), split=split)
    return classify.permutation_importance(model, split.filter("split = 'test'"), MEASUREMENTS, LABEL, training.KEYS)


def retrain_from_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn from reviewed requests, promote the candidate if it is no worse, and score all requests with the better model."""
    return retraining.retrain_from_reviews(spark, _silver(spark, data_dir), read_input(spark, data_dir, "score_requests"),
                                           read_input(spark, data_dir, "request_labels"), lakehouse_for_input(spark, data_dir), _registry(spark, data_dir))


def _scoring_model(spark: SparkSession, data_dir: str, model_name: str, stage: str, pinned_run_id: str | None,
                   trained_here: bool = False) -> tuple[Registry, tuple[Row, PipelineModel]]:
    """The chosen model, loaded; see ``batch_inference``.

    Models of imported runs are not part of the tables. The forest trained on silver stands in for a missing one;
    scoring adds no version and changes no stage.
    """
    registry = _registry(spark, data_dir)
    choice = (reg.resolve_model(registry.runs(), registry.versions(), model_name, stage, pinned_run_id) if trained_here
              else resolve_model(spark, data_dir, model_name, stage, pinned_run_id))
    chosen = choice.first()
    if chosen is None:
        raise ModelNotFoundError(f"no model {model_name!r} in stage {stage!r} and no recent run with a model")
    try:
        return registry, (chosen, PipelineModel.load(registry.artifact_path(chosen["model_uri"], chosen["run_id"])))
    except ModelNotFoundError:
        return registry, (chosen, training.trained_forest(_silver(spark, data_dir), registry, model_name)[1])


def batch_inference(spark: SparkSession, data_dir: str, model_name: str = training.MODEL_NAME, stage: str = "Production",
                    pinned_run_id: str | None = None, trained_here: bool = False) -> DataFrame:
    """Score every waiting request with the resolved or pinned model as a new prediction snapshot.

    The model is chosen from the imported runs and versions; with ``trained_here`` also from those
    that jobs of this library have added, so that a newly promoted model is used.
    """
    registry, resolved = _scoring_model(spark, data_dir, model_name, stage, pinned_run_id, trained_here)
    return run_batch_inference(spark, read_input(spark, data_dir, "score_requests"), registry.lakehouse, registry,
                               model_name, stage, resolved=resolved)


def score_synthetic_samples(spark: SparkSession, data_dir: str, n: int = 100, seed: int = 42,
                            model_name: str = training.MODEL_NAME, stage: str = "Production") -> DataFrame:
    """Score a freshly generated synthetic table and keep it as a snapshot."""
    registry, resolved = _scoring_model(spark, data_dir, model_name, stage, None)
    return run_batch_inference(spark, generate_scoring_samples(spark, n, seed), registry.lakehouse, registry,
                               model_name, stage, pipeline="synthetic_scoring", table="synthetic_predictions",
                               resolved=resolved)


def resolve_model(spark: SparkSession, data_dir: str, model_name: str = training.MODEL_NAME,
                  stage: str = "Production", pinned_run_id: str | None = None) -> DataFrame:
    """The model a scoring run would use, from the tracking runs and the registry history."""
    return reg.resolve_model(read_input(spark, data_dir, "tracking_runs"),
                             read_input(spark, data_dir, "model_versions"), model_name, stage, pinned_run_id)


RESOLVE_MODEL_SQL = """
WITH cur AS (
  SELECT model_name, version, arg_max(stage, changed_at) AS stage, arg_max(run_id, changed_at) AS run_id,
         arg_max(model_uri, changed_at) AS model_uri
  FROM model_versions WHERE model_name = 'species_classifier' GROUP BY model_name, version),
registry AS (SELECT model_name, CAST(version AS INTEGER) AS version, run_id, model_uri, 'registry' AS resolved_by,
                    2 AS r FROM cur WHERE lower(stage) = 'production' ORDER BY version DESC LIMIT 1),
recent AS (SELECT *, row_number() OVER (PARTITION BY experiment_id ORDER BY start_time DESC, run_id DESC) AS rn
           FROM tracking_runs WHERE model_name = 'species_classifier'),
fallback AS (SELECT model_name, CAST(NULL AS INTEGER) AS version, run_id, 'runs:/' || run_id || '/model' AS model_uri,
                    'fallback' AS resolved_by, 3 AS r FROM recent WHERE rn <= 3 AND has_model
             ORDER BY start_time DESC, run_id DESC LIMIT 1)
SELECT model_name, version, run_id, model_uri, resolved_by FROM (
  SELECT * FROM registry UNION ALL SELECT * FROM fallback) ORDER BY r LIMIT 1
"""


def promote_latest_version(spark: SparkSession, data_dir: str, model_name: str = training.MODEL_NAME,
                           stage: str = "Production", at: datetime | None = None) -> DataFrame:
    """Stage change rows for the newest unstaged version, appended to the registry history."""
    registry = _registry(spark, data_dir)
    rows = reg.promote_latest_version(registry.versions(), model_name, stage, at or datetime.now(timezone.utc))
    rows = materialize(rows, "promotion")
    registry.append_versions(rows)
    monitor = RunMonitor(spark, registry.lakehouse)
    for row in rows.collect():  # at most one
        monitor.promoted(model_name, row["version"], stage)
    monitor.flush()
    return rows


def current_model_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current stage of every registered version."""
    return reg.current_model_stages(read_input(spark, data_dir, "model_versions"))


CURRENT_MODEL_STAGES_SQL = """
SELECT model_name, version,
  CASE lower(arg_max(stage, changed_at)) WHEN 'none' THEN 'None' WHEN 'staging' THEN 'Staging'
       WHEN 'production' THEN 'Production' WHEN 'archived' THEN 'Archived' ELSE arg_max(stage, changed_at) END
    AS current_stage,
  min(changed_at) AS registered_at, max(changed_at) AS changed_at,
  arg_max(run_id, changed_at) AS run_id, arg_max(model_uri, changed_at) AS model_uri, count(*) AS changes
FROM model_versions GROUP BY model_name, version
"""


def latest_training_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest training metrics per model from the appended history."""
    return reg.latest_training_metrics(read_input(spark, data_dir, "train_metrics"))


LATEST_TRAINING_METRICS_SQL = """
WITH d AS (SELECT DISTINCT * FROM train_metrics)
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY model_name ORDER BY training_date DESC) AS rn,
         count(*) OVER (PARTITION BY model_name) AS runs FROM d) WHERE rn = 1
"""


def model_metric_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily accuracy and F1 per model from the training history."""
    return reg.model_metric_trend(read_input(spark, data_dir, "train_metrics"))


MODEL_METRIC_TREND_SQL = """
WITH d AS (SELECT DISTINCT * FROM train_metrics)
SELECT model_name, DATE '1970-01-01' + CAST(floor(epoch_us(training_date) / 86400000000) AS INTEGER) AS day,
  count(*) AS runs, avg(accuracy) AS mean_accuracy, min(accuracy) AS min_accuracy, max(accuracy) AS max_accuracy,
  avg(f1_score) AS mean_f1
FROM d GROUP BY ALL
"""


def append_training_run(spark: SparkSession, data_dir: str, new_rows: DataFrame) -> DataFrame:
    """Append ``new_rows`` (which may carry new columns) to the training history and read it back merged.

    The imported history is copied into the lakehouse once; after that, files are only added,
    and a run that is there already is not added again.
    """
    path = lakehouse_for_input(spark, data_dir).table("train_metrics_history")
    imported = read_input(spark, data_dir, "train_metrics")
    if not table_exists(spark, path):
        append_rows(imported, path)
    known = read_appended(spark, path).select("model_name", "training_date")
    write_append_evolving(new_rows.join(known, ["model_name", "training_date"], "left_anti").select(*new_rows.columns), path)
    merged = read_appended(spark, path)
    return merged.select(*imported.columns, *[c for c in merged.columns if c not in imported.columns])
