"""Training job: check the input, split, fit the forest, evaluate, record, save, register, promote."""

from __future__ import annotations


from dataclasses import dataclass
from datetime import datetime, timedelta, timezone

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tierline.operators import classify, quality
from tierline.operators.registry import promote_latest_version
from tierline.plans.layers import SILVER_TABLE, QualityGateError, write_report
from tierline.plans.monitor import RunMonitor, tracked
from tierline.plans.registry import Registry
from tierline.session import Lakehouse, materialize, new_run_id
from tierline.sources.schemas import LABEL, MEASUREMENTS
from tierline.sources.sinks import write_append_evolving

MODEL_NAME = "species_classifier"
KEYS = ["sample_id", "batch_id"]
METRIC_COLUMNS = ["model_name", "training_date", "accuracy", "precision", "recall", "f1_score", "input_table"]


@dataclass
class TrainingResult:
    metrics: DataFrame
    model: PipelineModel
    run_id: str
    version: int
    classes: list[str]
    class_report: DataFrame


def split_input(silver: DataFrame, test_share: float = 0.2, seed: int = 42) -> DataFrame:
    """Distinct silver rows with their train/test assignment."""
    distinct = silver.dropDuplicates(KEYS)
    return classify.stratified_split(distinct, LABEL, KEYS, test_share, seed)


def stored_split(silver: DataFrame, test_share: float = 0.2, seed: int = 42) -> DataFrame:
    """The columns that a training needs of the split rows, written once."""
    return materialize(split_input(silver.select(*KEYS, LABEL, *MEASUREMENTS), test_share, seed), "split")


def fit_forest(split: DataFrame, params: dict | None = None) -> tuple[PipelineModel, list[str]]:
    """The forest fitted on the training part of split rows, and the classes."""
    classes = sorted(r[LABEL] for r in split.select(LABEL).distinct().collect())
    model = classify.train_forest(split.filter(F.col("split") == "train"), MEASUREMENTS, LABEL, classes, params)
    return model, classes


def experiment(model_name: str) -> str:
    """The experiment that trainings on silver belong to."""
    return f"tierline-{model_name}"


def metrics_row(spark: SparkSession, model_name: str, at: datetime, metrics: Row, input_table: str, params: dict, train_accuracy: float | None) -> DataFrame:
    """A row of the training history."""
    return spark.createDataFrame(
        [(model_name, at, metrics["accuracy"], metrics["precision"], metrics["recall"], metrics["f1_score"], input_table, int(params["numTrees"]),
          int(params["maxDepth"]), train_accuracy)],
        "model_name string, training_date timestamp, accuracy double, precision double, recall double, "
        "f1_score double, input_table string, n_estimators int, max_depth int, train_accuracy double")


def save_run(registry: Registry, model: PipelineModel, run_id: str, model_name: str, experiment_id: str, started: datetime) -> None:
    """Save a model with the run that made it."""
    registry.save_model(model, run_id)
    registry.append_run([(run_id, experiment_id, model_name, started, datetime.now(timezone.utc), "FINISHED", True, f"runs:/{run_id}/model")])


def register(registry: Registry, model: PipelineModel, run_id: str, model_name: str, experiment_id: str, started: datetime, at: datetime) -> int:
    """Save a model and register it as the next version, which has no stage yet."""
    save_run(registry, model, run_id, model_name, experiment_id, started)
    version = registry.next_version(model_name)
    registry.append_versions(registry.spark.createDataFrame(
        [(model_name, version, "None", run_id, f"models:/{model_name}/{version}", at)],
        "model_name string, version int, stage string, run_id string, model_uri string, changed_at timestamp"))
    return version


def trained_forest(silver: DataFrame, registry: Registry, model_name: str = MODEL_NAME, split: DataFrame | None = None) -> tuple[str, PipelineModel]:
    """The run and model of the last training on silver. Without one, a forest is fitted and kept as a run, but not registered.

    ``split`` is silver's stored split where the caller has it already.
    """
    if found := registry.latest_run(experiment(model_name)):
        return found
    started, run_id = datetime.now(timezone.utc), new_run_id()
    model, _ = fit_forest(stored_split(silver) if split is None else split)
    save_run(registry, model, run_id, model_name, experiment(model_name), started)
    return run_id, model


def train_classifier(spark: SparkSession, silver: DataFrame, lakehouse: Lakehouse, registry: Registry,
                     model_name: str = MODEL_NAME, stage: str = "Production", input_table: str = SILVER_TABLE,
                     params: dict | None = None, monitor: RunMonitor | None = None,
                     test_share: float = 0.2, seed: int = 42) -> TrainingResult:
    """Train on silver and register the model; returns the one-row metrics table."""
    monitor = monitor or RunMonitor(spark, lakehouse)
    run_id = new_run_id()
    started = datetime.now(timezone.utc)
    with tracked(monitor, "model_training"):
        report = write_report(quality.training_input_checks(silver), lakehouse, "training", run_id)
        if not quality.verdict_of(report):
            raise QualityGateError("training input checks failed")
        forest_params = {**classify.FOREST_PARAMS, **(params or {})}
        split = stored_split(silver, test_share, seed)
        model, classes = fit_forest(split, forest_params)
        # One prediction pass, shared by both evaluations.
        scored = materialize(classify.apply_forest(model, split).select(LABEL, "split", "predicted_class"), "scored")
        acc = {r["split"]: r["accuracy"] for r in
               classify.split_accuracy(scored, LABEL, "predicted_class").collect()}
        test = scored.filter(F.col("split") == "test")
        weighted = classify.weighted_metrics(test, LABEL, "predicted_class").first()
        per_class = write_report(classify.class_report(test, LABEL, "predicted_class", classes), lakehouse, "training_classes", run_id)
        training_date = datetime.now(timezone.utc)
        history_row = metrics_row(spark, model_name, training_date, weighted, input_table, forest_params, acc.get("train"))
        write_append_evolving(history_row, lakehouse.table("train_metrics"))
        version = register(registry, model, run_id, model_name, experiment(model_name), started, training_date)
        promoted = promote_latest_version(registry.versions(), model_name, stage,
                                          training_date + timedelta(microseconds=1))
        registry.append_versions(materialize(promoted, "promotion"))
        metrics = {"accuracy": acc.get("test"), "precision": weighted["precision"],
                   "recall": weighted["recall"], "f1_score": weighted["f1_score"]}
        monitor.model_metrics(model_name, {k: v for k, v in metrics.items() if v is not None}, "model_training")
    out = history_row.select(*METRIC_COLUMNS)
    return TrainingResult(out, model, run_id, version, classes, per_class)
