"""Batch scoring: resolve a model, score a table, keep the run as its own snapshot."""

from __future__ import annotations

import math
import uuid
from datetime import datetime, timezone

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tierline.operators import classify
from tierline.operators.registry import resolve_model
from tierline.plans.monitor import RunMonitor, tracked
from tierline.plans.registry import ModelNotFoundError, Registry
from tierline.session import Lakehouse
from tierline.sources.schemas import MEASUREMENTS, SCORING_FEATURES
from tierline.sources.sinks import write_snapshot

PREDICTION_COLUMNS = ["run_id", "sample_id", *SCORING_FEATURES, "predicted_class", "confidence", "model_name",
                      "model_version", "model_uri", "inference_timestamp"]

# Per-feature (mean, standard deviation) of the synthetic scoring table, in the order
# sepal_length, sepal_width, petal_length, petal_width (the classic flower sample).
SYNTHETIC_STATS = [(5.84, 0.83), (3.06, 0.44), (3.76, 1.77), (1.20, 0.76)]
SYNTHETIC_FLOOR = 0.1


def _uniform(seed: int, *parts) -> F.Column:
    """A uniform draw in (0, 1) from a seeded hash: the same for an id whatever the partitioning."""
    h = F.xxhash64(F.lit(seed), *parts)
    return (F.pmod(h, F.lit(1 << 52)).cast("double") + F.lit(0.5)) / F.lit(float(1 << 52))


def generate_scoring_samples(spark: SparkSession, n: int = 100, seed: int = 42,
                             stats: list[tuple[float, float]] = SYNTHETIC_STATS,
                             floor: float = SYNTHETIC_FLOOR) -> DataFrame:
    """``n`` rows of independent normal features (Box-Muller on hashed ids), floored at ``floor``."""
    ids = spark.range(n).withColumnRenamed("id", "sample_id")
    cols = {}
    for i, (name, (mean, sd)) in enumerate(zip(SCORING_FEATURES, stats)):
        u1, u2 = _uniform(seed, F.col("sample_id"), F.lit(i), F.lit(1)), _uniform(seed, F.col("sample_id"),
                                                                                  F.lit(i), F.lit(2))
        z = F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2 * math.pi) * u2)
        cols[name] = F.greatest(F.lit(floor), F.lit(mean) + F.lit(sd) * z)
    return ids.withColumns(cols).select("sample_id", *SCORING_FEATURES)


def scoring_run_id(at: datetime) -> str:
    return f"{at:%Y%m%d_%H%M%S}_{uuid.uuid4().hex[:8]}"


def load_resolved(spark: SparkSession, registry: Registry, model_name: str, stage: str,
                  pinned_run_id: str | None = None):
    """Resolve a model by name and stage and load it; raise when none is usable."""
    chosen = resolve_model(registry.runs(), registry.versions(), model_name, stage, pinned_run_id).first()
    if chosen is None:
        raise ModelNotFoundError(f"no model {model_name!r} in stage {stage!r} and no recent run with a model")
    path = registry.artifact_path(chosen["model_uri"], chosen["run_id"])
    return chosen, PipelineModel.load(path)


def score(model: PipelineModel, requests: DataFrame) -> DataFrame:
    """Score ``*_cm`` feature columns with a model trained on the names without the suffix."""
    to_model = dict(zip(SCORING_FEATURES, MEASUREMENTS))
    scored = classify.predict(model, requests.withColumnsRenamed(to_model), MEASUREMENTS)
    return scored.withColumnsRenamed({v: k for k, v in to_model.items()})


def batch_inference(spark: SparkSession, requests: DataFrame, lakehouse: Lakehouse, registry: Registry,
                    model_name: str, stage: str = "Production", pinned_run_id: str | None = None,
                    monitor: RunMonitor | None = None, pipeline: str = "batch_inference",
                    table: str = "predictions", resolved: tuple[Row, PipelineModel] | None = None) -> DataFrame:
    """Score every request and write the run as its own partition of the predictions table.

    ``resolved`` is the chosen model where the caller has resolved and loaded it already.
    """
    monitor = monitor or RunMonitor(spark, lakehouse)
    with tracked(monitor, pipeline):
        chosen, model = resolved or load_resolved(spark, registry, model_name, stage, pinned_run_id)
        at = datetime.now(timezone.utc)
        run_id = scoring_run_id(at)
        scored = score(model, requests).select(
            "sample_id", *SCORING_FEATURES, "predicted_class", "confidence",
            F.lit(chosen["model_name"]).alias("model_name"),
            F.lit(chosen["version"]).cast("int").alias("model_version"),
            F.lit(chosen["model_uri"]).alias("model_uri"),
            F.lit(at).cast("timestamp").alias("inference_timestamp"))
        written = write_snapshot(scored, lakehouse.table(table), run_id)
    return written.select(*PREDICTION_COLUMNS)
