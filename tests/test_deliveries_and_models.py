"""Layers from new batches, jobs that run twice at once, text deliveries, calibration and retraining."""

import random
import threading

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from tierline.operators import calibrate, classify
from tierline.plans import layers
from tierline.plans.incremental import refresh_new_batches
from tierline.plans.layers import QualityGateError, lakehouse_for_input
from tierline.plans.registry import Registry
from tierline.plans.retraining import retrain_from_reviews
from tierline.queries import classify as model_queries
from tierline.queries import layers as layer_queries
from tierline.queries import runlog
from tierline.session import Lakehouse, materialize
from tierline.sources import sinks
from tierline.sources.schemas import MEASUREMENTS, SCORING_FEATURES, SPECIMENS
from tierline.sources.tables import read_text_records
from tests.oracle import assert_same


def together(*jobs):
    failed = []

    def start(job):
        try:
            job()
        except Exception as error:
            failed.append(error)

    threads = [threading.Thread(target=start, args=(job,)) for job in jobs]
    for thread in threads:
        thread.start()
    for thread in threads:
        thread.join()
    assert not failed


@pytest.mark.parametrize("job,sql", [(layer_queries.specimen_upsert, layer_queries.SPECIMEN_UPSERT_SQL), (layer_queries.incremental_bronze_append, layer_queries.BRONZE_INGEST_SQL),
                                     (runlog.monitoring_refresh, runlog.MONITORING_REFRESH_SQL)], ids=["upsert", "append", "monitoring"])
def test_a_job_that_runs_twice_at_once_gives_the_result_of_one_run(spark, fresh_lake, data_root, job, sql):
    data_dir = f"{data_root}/sf0.001"
    together(lambda: job(spark, data_dir).count(), lambda: job(spark, data_dir).count())
    assert_same(job(spark, data_dir), sql, data_dir)


def test_gold_from_slices_of_batches_equals_one_run(spark, fresh_lake, data_root):
    data_dir, lake = f"{data_root}/sf0.001", Lakehouse(fresh_lake)
    raw = spark.read.schema(SPECIMENS).parquet(f"{data_dir}/specimens.parquet")
    part = F.pmod(F.xxhash64("batch_id"), F.lit(3))
    refresh_new_batches(spark, raw.filter(part < 1), lake)
    # A run that stopped after bronze: the next one takes these batches on from there.
    sinks.append_batches(layers.unloaded_batches(raw.filter(part < 2), lake.table("batched_bronze")), lake.table("batched_bronze"), "batch_id")
    refresh_new_batches(spark, raw.filter(part < 2), lake)
    assert_same(refresh_new_batches(spark, raw, lake), layer_queries.GOLD_AGGREGATE_SQL, data_dir)
    before = sinks.last_write(spark, lake.table("batched_gold"))
    refresh_new_batches(spark, raw, lake)
    assert sinks.last_write(spark, lake.table("batched_gold")) == before
    silver = sinks.read_batches(spark, lake.table("batched_silver"), "batch_id", SPECIMENS)
    assert_same(silver, layer_queries.SILVER_TRANSFORM_SQL, data_dir)


def test_batches_need_no_files_of_their_own(spark, fresh_lake):
    path = f"{fresh_lake}/many"
    rows = spark.range(3000).select("id", F.concat(F.lit("b"), F.col("id") % 300).alias("batch_id"))
    sinks.append_batches(rows.filter("id % 300 < 200"), path, "batch_id")
    sinks.append_batches(rows.filter("id % 300 >= 100"), path, "batch_id")  # half of these were loaded by another job in the meantime
    found = sinks.read_batches(spark, path, "batch_id", "id bigint, batch_id string")
    assert found.count() == found.distinct().count() == 3000 and len(found.inputFiles()) < 100
    seen = spark.range(200).select(F.concat(F.lit("b"), "id").alias("batch_id"))
    later = sinks.read_batches(spark, path, "batch_id", "id bigint, batch_id string", seen)
    read = {file.split("/write=")[1][:20] for file in later.inputFiles() if "/batches/" not in file}
    assert later.count() == 1000 and len(read) == 1  # older writes are not read


def test_gold_that_fails_its_gate_is_made_up_for_later(spark, fresh_lake, data_root):
    lake = Lakehouse(fresh_lake)
    raw = spark.read.schema(SPECIMENS).parquet(f"{data_root}/sf0.001/specimens.parquet")
    with pytest.raises(QualityGateError, match="required_class"):
        refresh_new_batches(spark, raw.filter("species = 'setosa'"), lake)
    assert not sinks.table_exists(spark, lake.table("batched_gold"))
    more = raw.filter("species <> 'setosa'").withColumn("batch_id", F.concat("batch_id", F.lit("-more")))
    assert refresh_new_batches(spark, more, lake).filter("species IN ('setosa', 'virginica')").count() == 2


def test_lineage_accounts_for_every_row(spark, fresh_lake, data_root):
    for scale in ("sf0.001", "odd"):
        data_dir = f"{data_root}/{scale}"
        found = layer_queries.delivery_lineage(spark, data_dir)
        assert found.select("processed_timestamp").distinct().count() == 1
        assert_same(found.drop("processed_timestamp"), layer_queries.DELIVERY_LINEAGE_SQL, data_dir)


@pytest.mark.parametrize("fmt,lines", [
    ("csv", ['1,NaN,2.0,3.0,4.0," Se,tosa ",s,b,2026-03-01T00:00:00.000001Z', '2,\\N,2.0,3.0,4.0,"",s,b,2026-03-01T00:00:00.000001Z', "3,1.0,2.0", "4,x,2.0,3.0,4.0,a,s,b,2026-03-01T00:00:00.000001Z", "?"]),
    ("json", ['{"sample_id":1,"sepal_length":"NaN","sepal_width":2.0,"petal_length":3.0,"petal_width":4.0,"species":" Se,tosa ","source":"s","batch_id":"b","ingested_at":"2026-03-01T00:00:00.000001Z"}',
              '{"sample_id":2,"sepal_length":null,"sepal_width":2.0,"petal_length":3.0,"petal_width":4.0,"species":"","source":"s","batch_id":"b","ingested_at":"2026-03-01T00:00:00.000001Z"}',
              '{"sample_id":3}', '{"sample_id":4,"sepal_length":"x","sepal_width":2.0,"petal_length":3.0,"petal_width":4.0,"species":"a","source":"s","batch_id":"b","ingested_at":"2026-03-01T00:00:00.000001Z"}', '{"sam'])])
def test_broken_records_keep_their_text(spark, tmp_path, fmt, lines):
    (tmp_path / "part.txt").write_text("\n".join(lines) + "\n")  # made-up deliveries, three of them damaged
    rows = read_text_records(spark, str(tmp_path), fmt, SPECIMENS).collect()
    assert [r["broken_text"] for r in rows] == [None, None, *lines[2:]]
    assert [(r["sample_id"], r["species"]) for r in rows] == [(1, " Se,tosa "), (2, ""), (None, None), (None, None), (None, None)]
    assert rows[0]["sepal_length"] != rows[0]["sepal_length"] and rows[1]["sepal_length"] is None
    assert rows[0]["ingested_at"].microsecond == 1


def test_calibration_is_the_isotonic_fit(spark):
    rng = random.Random(5)
    scored = [("m", 1, i, "a", round(rng.random(), 2)) for i in range(200)] + [("m", 1, 900, "a", float("nan")), ("m", 1, 901, "a", None), ("m", 1, 902, None, 0.5), ("n", 1, 903, "a", 0.5)]
    labels = [(i, "a" if rng.random() < s[4] ** 2 else "b", i) for i, s in enumerate(scored[:180])]
    model = ["model_name", "model_version"]
    frame = spark.createDataFrame(scored, "model_name string, model_version int, sample_id long, predicted_class string, confidence double")
    reviews = spark.createDataFrame(labels, "sample_id long, species string, labelled_at long")
    found = {r["sample_id"]: r["calibrated_confidence"] for r in calibrate.calibrated(frame, calibrate.calibration_steps(frame, reviews, model, "species"), model).collect()}
    points = sorted((scored[i][4], label == "a") for i, label, _ in labels)
    xs = sorted({x for x, _ in points})
    mean = lambda low, high: sum(hit for x, hit in points if low <= x <= high) / sum(low <= x <= high for x, _ in points)
    fit = {x: max(min(mean(low, high) for high in xs if high >= x) for low in xs if low <= x) for x in xs}
    assert len(found) == len(scored)
    for _, _, i, _, x in scored[:200]:
        below, above = max((k for k in xs if k <= x), default=xs[0]), min((k for k in xs if k >= x), default=xs[-1])
        share = (x - below) / (above - below) if above > below else 0
        assert found[i] == pytest.approx(fit[below] + share * (fit[above] - fit[below]))
    assert [found[i] for i in (900, 901, 903)] == [None, None, None] and found[902] is not None


def test_rows_of_one_file_are_dealt_out_for_a_forest(spark, monkeypatch):
    monkeypatch.setattr(classify, "ROWS_PER_FOREST_TASK", 1000)
    sizes = [r["count"] for r in classify.spread_for_forest(spark.range(30_000).coalesce(1)).groupBy(F.spark_partition_id()).count().collect()]
    assert len(sizes) == 30 and max(sizes) <= 1100


def test_splitting_does_not_gather_a_class_in_one_task(spark):
    df = spark.range(20_000).select(F.col("id").alias("sample_id"), F.when(F.col("id") % 9 == 0, "x").otherwise("y").alias("species"))
    split = classify.stratified_split(df, "species", ["sample_id"])
    plan = split._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert {tuple(r) for r in split.groupBy("species", "split").count().collect()} == {("x", "test", 445), ("x", "train", 1778), ("y", "test", 3555), ("y", "train", 14222)}


def test_a_large_forest_is_fitted_on_weighted_parcels(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(classify, "ROWS_DRAWN_SINGLY", 500)
    fitted_rows = []

    def noted(df):
        fitted_rows.append(df.agg(F.count("*"), F.sum("__weight")).first() if "__weight" in df.columns else df.count())
        return df

    monkeypatch.setattr(classify, "spread_for_forest", noted)
    rng = random.Random(3)
    rows = [(i, *(m := [rng.gauss(5, 1), rng.choice([1.0, 2.0]), float("inf") if i % 50 == 0 else 1.0, 0.5]), "x" if m[0] + m[1] > 6.5 else "y") for i in range(20_000)]
    df = spark.createDataFrame(rows, ["sample_id", *MEASUREMENTS, "species"])
    model = classify.train_forest(df, MEASUREMENTS, "species", ["x", "y"], {"numTrees": 10})
    assert fitted_rows[0][0] < 1000 and fitted_rows[0][1] == pytest.approx(20_000)
    model.save(f"{tmp_path}/model")
    found = classify.predict(PipelineModel.load(f"{tmp_path}/model"), df.withColumn("petal_width", F.when(F.col("sample_id") > 0, F.col("petal_width"))), MEASUREMENTS)
    assert sorted(found.columns) == sorted([*df.columns, "predicted_class", "confidence"])
    plain = {r["sample_id"]: r["predicted_class"] for r in model.transform(df).select("sample_id", "predicted_class").collect()}
    found = {r["sample_id"]: r for r in found.collect()}
    assert len(found) == 20_000 and found[0]["predicted_class"] is None and all(found[i]["predicted_class"] == plain[i] for i in range(1, 20_000))
    assert sum(found[i]["predicted_class"] == found[i]["species"] for i in found) > 19_000


def test_shuffled_values_are_not_broadcast(spark, monkeypatch):
    plans = []

    def noted(df, name):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return materialize(df, name)

    monkeypatch.setattr(classify, "materialize", noted)
    rows = [(i, "x" if i % 2 else "y", float(i % 2), float(i % 7), 0.0, 0.0) for i in range(50)]
    df = spark.createDataFrame(rows, ["sample_id", "species", *MEASUREMENTS])
    model = classify.train_forest(df, MEASUREMENTS, "species", ["x", "y"], {"numTrees": 2})
    classify.permutation_importance(model, df, MEASUREMENTS, "species", ["sample_id"])
    assert "SortMergeJoin" in plans[-1] and "BroadcastHashJoin" not in plans[-1]


def test_shuffling_hurts_only_features_that_matter(spark):
    rows = [(i, "b", "x" if i % 2 else "y", float(i % 2), float(i % 7), 0.0, 0.0) for i in range(200)]
    df = spark.createDataFrame(rows, ["sample_id", "batch_id", "species", *MEASUREMENTS])
    model = classify.train_forest(df, MEASUREMENTS, "species", ["x", "y"], {"numTrees": 5, "featureSubsetStrategy": "all"})
    found = {r["feature"]: r for r in classify.permutation_importance(model, df, MEASUREMENTS, "species", ["sample_id"]).collect()}
    assert found["sepal_length"]["accuracy"] == 1 and found["sepal_length"]["importance"] > 0.3
    assert {found[m]["importance"] for m in MEASUREMENTS[1:]} == {0.0}


def test_retraining_promotes_and_scores_with_the_better_model(spark, fresh_lake, data_root):
    data_dir = f"{data_root}/sf0.001"
    rows = {r["model"]: r for r in model_queries.retrain_from_reviews(spark, data_dir).collect()}
    assert rows["candidate"]["in_use"] == (rows["candidate"]["accuracy"] >= rows["current"]["accuracy"]) != rows["current"]["in_use"]
    assert all(r["recall"] == pytest.approx(r["accuracy"]) for r in rows.values())
    lake = lakehouse_for_input(spark, data_dir)
    requests = spark.read.parquet(f"{data_dir}/score_requests.parquet").count()
    assert spark.read.parquet(lake.table("predictions")).count() == requests
    assert sinks.read_appended(spark, lake.table("train_metrics")).count() == 2
    # A model promoted here is used once it is asked for; the imported choice stays the default.
    trained = model_queries.train_classifier(spark, data_dir).count()
    versions = {r["model_version"] for r in model_queries.batch_inference(spark, data_dir, trained_here=True).select("model_version").distinct().collect()}
    imported = model_queries.resolve_model(spark, data_dir).first()["version"]
    assert trained == 1 and len(versions) == 1 and versions != {imported}
    assert {r["model_version"] for r in model_queries.batch_inference(spark, data_dir).select("model_version").distinct().collect()} == {imported}


def test_retraining_splits_the_measurements_once(spark, fresh_lake, monkeypatch):
    splits, split = [], classify.stratified_split
    monkeypatch.setattr(classify, "stratified_split", lambda *args: splits.append(args) or split(*args))
    monkeypatch.setitem(classify.FOREST_PARAMS, "numTrees", 2)
    features = [(1.0 + i % 2, 3.0, 1.0 + i % 5, 0.5) for i in range(100)]
    species = ["x" if i % 2 else "y" for i in range(100)]
    silver = spark.createDataFrame([(i, "b", *f, s) for i, (f, s) in enumerate(zip(features, species))], ["sample_id", "batch_id", *MEASUREMENTS, "species"])
    requests = spark.createDataFrame([(i, *f) for i, f in enumerate(features)], ["sample_id", *SCORING_FEATURES])
    reviews = requests.select("sample_id", F.when(F.col("sample_id") % 2 == 1, "x").otherwise("y").alias("species"), F.timestamp_seconds("sample_id").alias("labelled_at"))
    lake = Lakehouse(fresh_lake)
    rows = {r["model"]: r for r in retrain_from_reviews(spark, silver, requests, reviews, lake, Registry(spark, lake)).collect()}
    assert len(splits) == 1 and rows["candidate"]["added_rows"] == 80 and rows["candidate"]["test_rows"] == 20


def test_trainings_at_once_get_two_versions(spark, fresh_lake):
    registry, found = Registry(spark, Lakehouse(fresh_lake)), []
    together(*[lambda: found.append(registry.next_version("m"))] * 4)
    assert sorted(found) == [1, 2, 3, 4]


def test_quality_reports_are_stored_and_logged(spark, fresh_lake, data_root):
    data_dir = f"{data_root}/sf0.001"
    lake = lakehouse_for_input(spark, data_dir)
    for layer, query in (("bronze", layer_queries.bronze_quality_report), ("silver", layer_queries.silver_quality_report), ("gold", layer_queries.gold_quality_report)):
        assert query(spark, data_dir).count() == spark.read.parquet(lake.report(layer)).count()
    events = sinks.read_appended(spark, lake.run_log).select("message").collect()
    assert sorted(r["message"].rsplit(" ", 1)[1] for r in events) == ["FAILED", "FAILED", "PASSED"]
