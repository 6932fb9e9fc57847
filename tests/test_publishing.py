"""Jobs that publish at the same time, appends in slices, streams over part files, and gates that fail."""

import threading
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from tierline.plans.layers import QualityGateError, bronze_ingest as publish_bronze, catalog_database, lakehouse_for_input
from tierline.plans.registry import Registry
from tierline.plans.scoring import resolve_model
from tierline.queries import classify, end_to_end, layers, runlog, streams
from tierline.session import Lakehouse, materialize, path_exists, remove_intermediates
from tierline.sources import sinks


def test_layer_jobs_on_one_input_may_run_together(spark, fresh_lake, data_root):
    jobs = {f: None for f in (layers.bronze_ingest, layers.silver_transform, layers.gold_aggregate, layers.layered_refresh)}

    def start(job):
        try:
            jobs[job] = job(spark, f"{data_root}/sf0.001").count()
        except Exception as error:
            jobs[job] = error

    threads = [threading.Thread(target=start, args=(job,)) for job in jobs]
    for thread in threads:
        thread.start()
    for thread in threads:
        thread.join()
    raw = spark.read.parquet(f"{data_root}/sf0.001/specimens.parquet").count()
    assert jobs[layers.bronze_ingest] == raw
    assert 0 < jobs[layers.silver_transform] < raw
    assert 0 < jobs[layers.gold_aggregate] == jobs[layers.layered_refresh]


def test_unfinished_write_leaves_the_old_table(spark, tmp_path):
    table = str(tmp_path / "t")
    sinks.write_overwrite(spark.range(3), table)
    with pytest.raises(Exception):
        sinks.write_overwrite(spark.range(9).select(F.when(F.col("id") == 8, F.raise_error(F.lit("stop"))).otherwise(F.col("id").cast("string"))), table)
    assert sinks.read_current(spark, table).count() == 3


@pytest.mark.parametrize("order", [(0, 1), (1, 0), (0, 1, 0)])
def test_events_loaded_in_slices_equal_one_load(spark, fresh_lake, data_root, tmp_path, order):
    events = spark.read.parquet(f"{data_root}/sf0.001/log_events.parquet")
    table = str(tmp_path / "events")
    dated = events.dropDuplicates(["event_id"]).withColumn("event_date", F.to_date("ts"))
    for part in order:
        stored = sinks.append_unseen(dated.filter(F.col("event_id") % 2 == part), table, ["event_id"], "event_date")
    assert stored.count() == dated.count() == stored.select("event_id").distinct().count()


def test_streams_read_part_files_late_files_and_resume(spark, fresh_lake, data_root, tmp_path):
    events = spark.read.parquet(f"{data_root}/sf0.001/log_events.parquet")
    lines = spark.read.parquet(f"{data_root}/sf0.001/log_lines.parquet")
    events.repartition(3).write.parquet(f"{tmp_path}/log_events.parquet")
    lines.repartition(2).write.parquet(f"{tmp_path}/log_lines.parquet")
    first = {f: f(spark, str(tmp_path)).count() for f in (streams.stream_run_rollup, streams.stream_alert_feed, streams.stream_latest_status, streams.stream_log_structuring)}
    assert first[streams.stream_log_structuring] == lines.count()
    assert first[streams.stream_alert_feed] == runlog.alert_feed(spark, f"{data_root}/sf0.001").count()
    assert first[streams.stream_latest_status] == runlog.latest_status(spark, f"{data_root}/sf0.001").count()
    # One stored event arrives again, and a new one follows, both in a later file.
    known = events.filter("logger = 'app.monitoring' AND pipeline_status = 'Started' AND pipeline_name IS NOT NULL").orderBy(F.desc("ts")).limit(1)
    later = known.withColumns({"event_id": F.lit(-1).cast("long"), "pipeline_name": F.lit("made-up")})
    known.union(later).write.mode("append").parquet(f"{tmp_path}/log_events.parquet")
    assert streams.stream_alert_feed(spark, str(tmp_path)).count() == first[streams.stream_alert_feed] + 1
    assert streams.stream_latest_status(spark, str(tmp_path)).filter("pipeline_name = 'made-up'").count() == 1
    assert streams.stream_run_rollup(spark, str(tmp_path)).count() == first[streams.stream_run_rollup] + 1


@pytest.mark.parametrize("change", [lambda d: d.drop("petal_width"), lambda d: d.withColumnRenamed("species", "label"),
                                    lambda d: d.select(*reversed(d.columns)), lambda d: d.withColumn("extra", F.lit(1))])
def test_changed_columns_fail_the_gate_and_keep_bronze(spark, data_root, tmp_path, change):
    raw = spark.read.parquet(f"{data_root}/sf0.001/specimens.parquet")
    lake = Lakehouse(str(tmp_path / "lake"))
    publish_bronze(spark, f"{data_root}/sf0.001/specimens.parquet", lake)
    change(raw).write.parquet(f"{tmp_path}/changed.parquet")
    with pytest.raises(QualityGateError, match="exact_columns"):
        publish_bronze(spark, f"{tmp_path}/changed.parquet", lake)
    assert sinks.read_current(spark, lake.table("bronze_specimens")).count() == raw.count()


def test_promotion_changes_the_resolved_version(spark, tmp_path):
    registry = Registry(spark, Lakehouse(str(tmp_path)))
    at = datetime(2026, 1, 1, tzinfo=timezone.utc)
    columns = "model_name string, version int, stage string, run_id string, model_uri string, changed_at timestamp"
    registry.append_versions(spark.createDataFrame([("m", 1, "Production", "r1", "models:/m/1", at), ("m", 2, "None", "r2", "models:/m/2", at)], columns))
    assert resolve_model(registry.runs(), registry.versions(), "m").first()["version"] == 1
    registry.append_versions(spark.createDataFrame([("m", 2, "Production", "r2", "models:/m/2", at.replace(day=2))], columns))
    assert resolve_model(registry.runs(), registry.versions(), "m").first()["version"] == 2


def test_intermediate_copies_can_be_removed(spark):
    copy = materialize(spark.range(5), "kept")
    folder = copy.inputFiles()[0].rsplit("/", 1)[0]
    assert copy.count() == 5 and path_exists(spark, folder)
    remove_intermediates(spark)
    assert not path_exists(spark, folder)


def test_full_run_reports_the_scoring_run(spark, fresh_lake, data_root):
    report = end_to_end.full_run(spark, f"{data_root}/sf0.001")
    assert report.select("run_id").distinct().count() == 1
    # Requests with missing features have no class.
    assert 90 < report.agg(F.sum("share_percent")).first()[0] <= 100


def test_layers_are_readable_by_name_after_each_run(spark, fresh_lake, data_root, tmp_path):
    raw = spark.read.parquet(f"{data_root}/sf0.001/specimens.parquet")
    raw.write.parquet(f"{tmp_path}/specimens.parquet")
    first = {r["layer"]: r for r in layers.publish_named_tables(spark, str(tmp_path)).collect()}
    assert first["bronze"]["row_count"] == raw.count() == spark.table(first["bronze"]["table_name"]).count()
    assert [first[layer]["column_count"] for layer in ("bronze", "silver", "gold")] == [9, 9, 6]
    raw.write.mode("append").parquet(f"{tmp_path}/specimens.parquet")
    second = {r["layer"]: r for r in layers.publish_named_tables(spark, str(tmp_path)).collect()}
    assert second["silver"]["row_count"] == 2 * first["silver"]["row_count"]


def test_expired_dates_leave_the_log_and_live_files_stay(spark, fresh_lake, data_root):
    dates = runlog.retention_partition_drop(spark, f"{data_root}/sf0.001").collect()
    live = {r["event_date"]: r["event_count"] for r in dates if not r["dropped"]}
    name = f"{catalog_database(lakehouse_for_input(spark, f'{data_root}/sf0.001'))}.dated_log"
    assert {r["event_date"]: r["count"] for r in spark.table(name).groupBy("event_date").count().collect()} == live
    assert 0 < len(live) < len(dates)


def test_training_reports_every_class(spark, fresh_lake, data_root):
    rows = classify.training_class_report(spark, f"{data_root}/sf0.001").collect()
    summary = {r["class_name"]: r for r in rows if r["scope"] == "summary"}
    assert sum(r["support"] for r in rows if r["scope"] == "class") == summary["accuracy"]["support"] > 0
    assert summary["weighted avg"]["recall"] == pytest.approx(summary["accuracy"]["f1_score"])
