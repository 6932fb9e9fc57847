"""Retraining: learn from reviewed requests, compare with the current model and use the better one."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone
from fractions import Fraction

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tierline.functions import all_of, is_positive
from tierline.operators import classify
from tierline.operators.ranking import with_position
from tierline.plans.monitor import RunMonitor, tracked
from tierline.plans.registry import Registry
from tierline.plans.scoring import batch_inference
from tierline.plans.training import METRIC_COLUMNS, MODEL_NAME, metrics_row, register, stored_split, trained_forest
from tierline.session import Lakehouse, materialize, new_run_id
from tierline.sources.schemas import LABEL, MEASUREMENTS, SCORING_FEATURES
from tierline.sources.sinks import write_append_evolving

INPUT = "reviewed_requests"


def reviewed_requests(requests: DataFrame, reviews: DataFrame, test_share: float = 0.2) -> DataFrame:
    """Usable requests with the species of their latest review; those reviewed last, rounded up, are for the test."""
    truth = classify.latest_reviews(reviews).filter("truth IS NOT NULL").withColumnRenamed("truth", LABEL)
    usable = requests.filter(all_of([is_positive(c) for c in SCORING_FEATURES])).withColumnsRenamed(dict(zip(SCORING_FEATURES, MEASUREMENTS)))
    rows = usable.join(truth, "sample_id").select("sample_id", *MEASUREMENTS, LABEL, "labelled_at")
    placed = with_position(rows, [], [F.col("labelled_at"), F.col("sample_id")], group_size="size")
    share = Fraction(str(test_share))
    tested = F.expr(f"(size * {share.numerator} + {share.denominator - 1}) div {share.denominator}")  # exact, unlike a product of doubles
    return placed.withColumn("is_test", F.col("position") >= F.col("size") - tested).drop("position", "size", "labelled_at")


def retrain_from_reviews(spark: SparkSession, silver: DataFrame, requests: DataFrame, reviews: DataFrame, lakehouse: Lakehouse, registry: Registry,
                         model_name: str = MODEL_NAME, stage: str = "Production") -> DataFrame:
    """Train a candidate on silver and reviewed requests; one row for it and one for the current model.

    The candidate becomes the next version. It is promoted, and scores all requests, if it is at least as accurate on the
    requests reviewed last; otherwise the current model goes on.
    """
    monitor = RunMonitor(spark, lakehouse)
    with tracked(monitor, "retrain_from_reviews"):
        started, run_id = datetime.now(timezone.utc), new_run_id()
        split = stored_split(silver)  # both models learn from it
        current_run, current = trained_forest(silver, registry, model_name, split)
        reviewed = materialize(reviewed_requests(requests, reviews), "reviewed-requests")
        known = split.filter("split = 'train'").select(*MEASUREMENTS, LABEL)
        added = reviewed.filter("NOT is_test").select(*MEASUREMENTS, LABEL)
        training = known.unionByName(added)
        classes = sorted(r[LABEL] for r in training.select(LABEL).distinct().collect())
        candidate = classify.train_forest(training, MEASUREMENTS, LABEL, classes)

        test, at = reviewed.filter("is_test"), datetime.now(timezone.utc)
        metrics: dict[str, Row] = {}
        for name, model in (("current", current), ("candidate", candidate)):
            metrics[name] = classify.weighted_metrics(classify.apply_forest(model, test).select(LABEL, "predicted_class"), LABEL, "predicted_class").first()
            # The history tells runs apart by their time.
            row = metrics_row(spark, model_name, at + timedelta(microseconds=len(metrics)), metrics[name], INPUT, classify.FOREST_PARAMS, None)
            write_append_evolving(row.select(*METRIC_COLUMNS, "n_estimators", "max_depth"), lakehouse.table("train_metrics"))
        better = (metrics["candidate"]["accuracy"] or 0.0) >= (metrics["current"]["accuracy"] or 0.0)

        version = register(registry, candidate, run_id, model_name, f"tierline-{model_name}-reviews", started, at)
        uri = f"models:/{model_name}/{version}"
        if better:
            registry.append_versions(spark.createDataFrame([(model_name, version, stage, run_id, uri, at + timedelta(microseconds=1))],
                                                           "model_name string, version int, stage string, run_id string, model_uri string, changed_at timestamp"))
            monitor.promoted(model_name, version, stage)
        chosen = Row(model_name=model_name, version=version if better else None, model_uri=uri if better else f"runs:/{current_run}/model")
        batch_inference(spark, requests, lakehouse, registry, model_name, stage, monitor=monitor, resolved=(chosen, candidate if better else current))
        sizes = {"current": 0, "candidate": added.count()}
    rows = [(name, sizes[name], m["rows"] or 0, m["accuracy"], m["precision"], m["recall"], m["f1_score"], (name == "candidate") == better) for name, m in metrics.items()]
    return spark.createDataFrame(rows, "model string, added_rows bigint, test_rows bigint, accuracy double, precision double, recall double, f1_score double, in_use boolean")
