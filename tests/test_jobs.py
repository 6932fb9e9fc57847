"""Job behaviour: gates, idempotent reruns, incremental loads, merges and the model."""

import random
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from tierline.operators import classify
from tierline.plans import layers
from tierline.plans.layers import GatePolicy, QualityGateError
from tierline.plans.scoring import generate_scoring_samples, score
from tierline.session import Lakehouse
from tierline.sources.schemas import SPECIMEN_COLUMNS, SPECIMENS

UTC = timezone.utc
T0 = datetime(2026, 3, 1, tzinfo=UTC)


def _rows(n, batch, at, species="setosa", offset=0):
    return [(offset + i, 5.0 + i / 100, 3.0, 1.4, 0.2, species, "src", batch, at) for i in range(n)]


def test_failed_gate_keeps_published_bronze(spark, fresh_lake, tmp_path):
    lake = Lakehouse(fresh_lake)
    good, bad = str(tmp_path / "good"), str(tmp_path / "bad")
    spark.createDataFrame(_rows(120, "b1", T0), SPECIMENS).write.parquet(good)
    spark.createDataFrame(_rows(20, "b2", T0), SPECIMENS).write.parquet(bad)
    strict = GatePolicy(bronze_rows=(100, 200))
    assert layers.bronze_ingest(spark, good, lake, policy=strict).count() == 120
    with pytest.raises(QualityGateError):
        layers.bronze_ingest(spark, bad, lake, policy=strict)
    assert spark.read.parquet(layers.LayerPaths(lake).bronze).count() == 120
    reports = spark.read.parquet(lake.report("bronze"))
    assert reports.select("run_id").distinct().count() == 2


def test_layered_refresh_is_repeatable(spark, fresh_lake, data_root):
    raw = f"{data_root}/sf0.001/specimens.parquet"
    lake = Lakehouse(fresh_lake)
    first = sorted(layers.layered_refresh(spark, raw, lake).collect())
    second = sorted(layers.layered_refresh(spark, raw, lake).collect())
    assert first == second
    events = spark.read.parquet(lake.run_log)
    assert events.filter(F.col("pipeline_status") == "Success").count() == 6


def test_incremental_append_loads_each_batch_once(spark, fresh_lake):
    lake = Lakehouse(fresh_lake)
    b1 = spark.createDataFrame(_rows(3, "b1", T0), SPECIMENS)
    b2 = spark.createDataFrame(_rows(2, "b2", T0 + timedelta(hours=1), offset=10), SPECIMENS)
    layers.incremental_bronze_append(spark, b1, lake)
    layers.incremental_bronze_append(spark, b1, lake)
    out = layers.incremental_bronze_append(spark, b1.unionByName(b2), lake)
    assert out.count() == 5 and out.columns == SPECIMEN_COLUMNS


def test_upsert_is_order_independent_and_idempotent(spark, fresh_lake):
    early = spark.createDataFrame([(1, 1.0, 1.0, 1.0, 1.0, "setosa", "s", "b1", T0)], SPECIMENS)
    late = spark.createDataFrame([(1, 2.0, 2.0, 2.0, 2.0, "virginica", "s", "b2", T0 + timedelta(days=1)),
                                  (2, 3.0, 3.0, 3.0, 3.0, None, "s", "b2", T0 + timedelta(days=1))], SPECIMENS)
    a = Lakehouse(f"{fresh_lake}/a")
    b = Lakehouse(f"{fresh_lake}/b")
    layers.specimen_upsert(spark, early, a)
    one = sorted(layers.specimen_upsert(spark, late, a).collect())
    layers.specimen_upsert(spark, late, b)
    other = sorted(layers.specimen_upsert(spark, early, b).collect())
    again = sorted(layers.specimen_upsert(spark, late, b).collect())
    assert one == other == again
    assert [r["species"] for r in one] == ["virginica", None]


def test_forest_separates_synthetic_classes_and_survives_save(spark, tmp_path):
    centres = {"setosa": (5.0, 3.4, 1.5, 0.2), "versicolor": (5.9, 2.8, 4.3, 1.3), "virginica": (6.6, 3.0, 5.6, 2.0)}
    rng = random.Random(3)
    rows = []
    for k, (c, centre) in enumerate(centres.items()):
        rows += [(100 * k + i, f"b{i}", c, *[m + rng.gauss(0, 0.15) for m in centre]) for i in range(100)]
    df = spark.createDataFrame(rows, "sample_id long, batch_id string, species string, sepal_length double, "
                                     "sepal_width double, petal_length double, petal_width double")
    split = classify.stratified_split(df, "species", ["sample_id", "batch_id"])
    features = ["sepal_length", "sepal_width", "petal_length", "petal_width"]
    model = classify.train_forest(split.filter("split = 'train'"), features, "species", sorted(centres),
                                  {"numTrees": 20})
    test = split.filter("split = 'test'")
    acc = classify.split_accuracy(model.transform(test), "species", "predicted_class").first()["accuracy"]
    assert acc >= 0.9
    model.write().save(str(tmp_path / "m"))
    again = PipelineModel.load(str(tmp_path / "m"))
    before = [r["predicted_class"] for r in model.transform(test).orderBy("sample_id").collect()]
    after = [r["predicted_class"] for r in again.transform(test).orderBy("sample_id").collect()]
    assert before == after
    importances = dict(classify.feature_importance(model, features))
    assert sum(importances.values()) == pytest.approx(1.0) and min(importances.values()) >= 0
    samples = generate_scoring_samples(spark, 50, seed=42)
    scored = score(again, samples)
    assert scored.filter(F.col("predicted_class").isNull()).count() == 0
    assert scored.agg(F.min("confidence")).first()[0] >= 1 / 3
    assert samples.collect() == generate_scoring_samples(spark, 50, seed=42).repartition(3).orderBy(
        "sample_id").collect()
