"""The end-to-end run: layers, training, registration, then batch scoring with its report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tierline.operators.profile import class_shares
from tierline.plans import layers, training
from tierline.plans.monitor import RunMonitor
from tierline.plans.registry import Registry
from tierline.plans.scoring import batch_inference
from tierline.sources.sinks import read_current, write_snapshot
from tierline.sources.tables import read_input


def full_run(spark: SparkSession, data_dir: str, model_name: str = training.MODEL_NAME,
             stage: str = "Production") -> DataFrame:
    """Refresh bronze, silver and gold; train and register a model; score every waiting
    request; write the run's class-share report and return it."""
    lake = layers.lakehouse_for_input(spark, data_dir)
    monitor = RunMonitor(spark, lake)
    layers.layered_refresh(spark, f"{data_dir.rstrip('/')}/specimens.parquet", lake, monitor=monitor)
    silver = read_current(spark, layers.LayerPaths(lake).silver)
    registry = Registry(spark, lake, read_input(spark, data_dir, "tracking_runs"),
                        read_input(spark, data_dir, "model_versions"))
    training.train_classifier(spark, silver, lake, registry, model_name, stage, monitor=monitor)
    predictions = batch_inference(spark, read_input(spark, data_dir, "score_requests"), lake, registry,
                                  model_name, stage, monitor=monitor)
    report = class_shares(predictions, "run_id", "predicted_class").select(
        "run_id", "predicted_class", "row_count", "run_rows", "share_percent")
    scoring_run = predictions.select("run_id").first()["run_id"]
    return write_snapshot(report.drop("run_id"), lake.report("scoring"), scoring_run).select(*report.columns)
