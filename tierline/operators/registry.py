"""Model registry and training history as append-only tables.

A version's stage history is one row per change; the current stage is the stage
of its latest row (greatest changed_at), compared case-insensitively. Nothing is
ever updated in place, so promotion and registration are appends.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierline.functions import utc_date

CANONICAL_STAGES = ["None", "Staging", "Production", "Archived"]


def canonical_stage(stage: Column) -> Column:
    """'None', 'Staging', 'Production' or 'Archived' whatever the case; other values as stored."""
    out = stage
    for name in reversed(CANONICAL_STAGES):
        out = F.when(F.lower(stage) == name.lower(), F.lit(name)).otherwise(out)
    return out


def current_model_stages(versions: DataFrame) -> DataFrame:
    """Current stage of every (model_name, version) with its first and last change."""
    latest = F.max(F.struct("changed_at", "stage", "run_id", "model_uri")).alias("__l")
    agg = versions.groupBy("model_name", "version").agg(
        latest, F.min("changed_at").alias("registered_at"), F.count(F.lit(1)).alias("changes"))
    return agg.select(
        "model_name", "version", canonical_stage(F.col("__l.stage")).alias("current_stage"), "registered_at",
        F.col("__l.changed_at").alias("changed_at"), F.col("__l.run_id").alias("run_id"),
        F.col("__l.model_uri").alias("model_uri"), "changes")


def promote_latest_version(versions: DataFrame, model_name: str, stage: str, at: datetime) -> DataFrame:
    """The row to append that moves the newest unstaged version of ``model_name`` to ``stage``."""
    current = current_model_stages(versions.filter(F.col("model_name") == model_name))
    unstaged = current.filter(F.lower("current_stage") == "none").orderBy(F.desc("version")).limit(1)
    return unstaged.select("model_name", "version", F.lit(stage).alias("stage"), "run_id", "model_uri",
                           F.lit(at).cast("timestamp").alias("changed_at"))


def resolve_model(runs: DataFrame, versions: DataFrame, model_name: str, stage: str = "Production",
                  pinned_run_id: str | None = None, recent_per_experiment: int = 3) -> DataFrame:
    """The model to score with: pinned run, else registry stage, else newest recent run with a model.

    Each candidate source yields at most one row; the first non-empty one wins.
    """
    cols = ["model_name", "version", "run_id", "model_uri", "resolved_by", "__rank"]
    run_uri = F.concat(F.lit("runs:/"), F.col("run_id"), F.lit("/model"))
    candidates = []
    if pinned_run_id is not None:
        pinned = runs.filter((F.col("run_id") == pinned_run_id) & F.col("has_model")).limit(1)
        candidates.append(pinned.select(
            F.coalesce(F.col("model_name"), F.lit(model_name)).alias("model_name"),
            F.lit(None).cast("int").alias("version"), "run_id", run_uri.alias("model_uri"),
            F.lit("pinned").alias("resolved_by"), F.lit(1).alias("__rank")))
    staged = current_model_stages(versions.filter(F.col("model_name") == model_name)).filter(
        F.lower("current_stage") == stage.lower()).orderBy(F.desc("version")).limit(1)
    candidates.append(staged.select("model_name", F.col("version").cast("int"), "run_id", "model_uri",
                                    F.lit("registry").alias("resolved_by"), F.lit(2).alias("__rank")))
    newest = Window.partitionBy("experiment_id").orderBy(F.desc("start_time"), F.desc("run_id"))
    recent = runs.filter(F.col("model_name") == model_name).withColumn("__rn", F.row_number().over(newest))
    fallback = recent.filter((F.col("__rn") <= recent_per_experiment) & F.col("has_model")).orderBy(
        F.desc("start_time"), F.desc("run_id")).limit(1)
    candidates.append(fallback.select("model_name", F.lit(None).cast("int").alias("version"), "run_id",
                                      run_uri.alias("model_uri"), F.lit("fallback").alias("resolved_by"),
                                      F.lit(3).alias("__rank")))
    union = candidates[0]
    for c in candidates[1:]:
        union = union.unionByName(c)
    return union.select(*cols).orderBy("__rank").limit(1).drop("__rank")


def latest_training_metrics(history: DataFrame) -> DataFrame:
    """Newest row per model of a training history, with the number of distinct runs."""
    distinct = history.dropDuplicates(["model_name", "training_date"])
    others = [c for c in history.columns if c not in ("model_name", "training_date")]
    agg = distinct.groupBy("model_name").agg(F.max(F.struct("training_date", *others)).alias("__l"),
                                             F.count(F.lit(1)).alias("runs"))
    return agg.select("model_name", "__l.*", "runs")


def model_metric_trend(history: DataFrame) -> DataFrame:
    """Per model and UTC day: runs, mean, min and max test accuracy and mean F1."""
    distinct = history.dropDuplicates(["model_name", "training_date"])
    return distinct.groupBy("model_name", utc_date("training_date").alias("day")).agg(
        F.count(F.lit(1)).alias("runs"), F.avg("accuracy").alias("mean_accuracy"),
        F.min("accuracy").alias("min_accuracy"), F.max("accuracy").alias("max_accuracy"),
        F.avg("f1_score").alias("mean_f1"))
