"""Records over several lines, duration sketches, the log lifecycle, incidents and overdue runs."""

import random
from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from tierline.operators import runlog
from tierline.plans.layers import lakehouse_for_input
from tierline.queries import runlog as queries
from tierline.queries import streams
from tierline.sources.schemas import LOG_EVENTS, LOG_LINES
from tests.oracle import assert_same

T0 = datetime(2026, 3, 1, tzinfo=timezone.utc)


def test_records_equal_a_plain_loop_over_each_file(spark, monkeypatch):
    monkeypatch.setattr(runlog, "LINES_A_CHUNK", 7)  # a trace then goes over several stretches
    rng = random.Random(1)
    rows, expected = [], []
    for file in ("a", "b", "c"):
        current = None
        for i in range(60):
            opens = file != "c" and i > 2 and rng.random() < 0.15
            line = f"2026-03-01 00:00:{i:02d},000 [main] INFO  app - Failed {i}" if opens else rng.choice(["\tat x", "", "Caused by: y"])
            if opens or current is None:
                current = [len(rows), file, "log" if opens else None, []]
                expected.append(current)
            current[3].append(line)
            rows.append((len(rows), file, line + rng.choice(["", "\r"])))
    rng.shuffle(rows)
    found = runlog.log_records(spark.createDataFrame(rows, LOG_LINES).repartition(5)).collect()
    assert sorted((r["first_line_id"], r["file"], r["kind"], r["text"], r["line_count"]) for r in found) == [
        (i, f, k, "\n".join(lines), len(lines)) for i, f, k, lines in expected]


def test_merged_sketches_stay_within_the_rank_error(spark):
    rng = random.Random(2)
    rows = [("p", T0 + timedelta(days=d, seconds=i), round(rng.expovariate(0.01), 3)) for d in range(9) for i in range(3000 if d % 2 else 2)]
    runs = spark.createDataFrame(rows, "pipeline_name string, ended_at timestamp, duration_seconds double")
    found = runlog.duration_trend(runlog.duration_sketches(runs), 7).collect()
    assert len(found) == 9
    for r in found:
        last = (r["day"] - date(2026, 3, 1)).days
        values = [v for _, at, v in rows if last - 7 < (at - T0).days <= last]
        assert r["finished"] == len(values) and r["max_seconds"] == max(values)
        for p, value in ((0.5, r["p50"]), (0.95, r["p95"])):
            assert value in values
            assert sum(v < value for v in values) <= (p + 0.01) * len(values) and sum(v <= value for v in values) >= (p - 0.01) * len(values)


def test_a_date_with_many_events_is_stored_by_many_tasks(spark, fresh_lake, data_root, tmp_path, monkeypatch):
    monkeypatch.setattr(queries, "EVENTS_PER_TASK", 100)
    event = spark.read.parquet(f"{data_root}/sf0.001/log_events.parquet").limit(1).drop("event_id")
    spark.range(3000).withColumnRenamed("id", "event_id").crossJoin(event).write.parquet(f"{tmp_path}/log_events.parquet")
    stored = spark.table(queries._dated_log(spark, str(tmp_path), "busy_log"))
    sizes = [r["count"] for r in stored.groupBy(F.input_file_name()).count().collect()]
    assert sum(sizes) == 3000 and len(sizes) > 20 and max(sizes) < 300


def test_stored_events_are_dealt_out_before_they_are_sorted(spark, fresh_lake, data_root, monkeypatch):
    plans, write = [], queries.write_overwrite

    def noted(df, *args):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return write(df, *args)

    monkeypatch.setattr(queries, "write_overwrite", noted)
    queries.retention_partition_drop(spark, f"{data_root}/sf0.001")
    above, below = plans[0].split("Exchange hashpartitioning(event_id", 1)
    assert "Aggregate" in above and "Aggregate" not in below and "Sort" not in below


def test_lifecycle_compacts_warm_dates_once_and_keeps_the_rest(spark, fresh_lake, data_root):
    data_dir = f"{data_root}/sf0.001"
    first = {r["event_date"]: r for r in queries.log_lifecycle(spark, data_dir).collect()}
    lake = lakehouse_for_input(spark, data_dir)
    name = f"{queries.catalog_database(lake)}.tiered_log"
    assert_same(spark.table(name).drop("event_date"), "SELECT DISTINCT * FROM log_events WHERE ts >= TIMESTAMPTZ '2026-04-01 00:00:00+00'", data_dir)
    files = lambda: {r[0] for r in spark.table(name).select(F.input_file_name()).distinct().collect()}
    before = files()
    again = {r["event_date"]: r for r in queries.apply_lifecycle(spark, name, lake.table("compacted_again"), runlog.DEFAULT_AS_OF).collect()}
    assert files() == before and again == {d: r for d, r in first.items() if r["tier"] != "expired"}
    assert {r["tier"]: r["file_count"] for r in first.values() if r["tier"] != "hot"} == {"warm": 1, "expired": 0}


def event(event_id, minutes, status, pipeline="silver_transform"):
    row = dict.fromkeys(LOG_EVENTS.fieldNames())
    row |= {"event_id": event_id, "ts": T0 + timedelta(minutes=minutes), "level": "INFO", "logger": "app.monitoring", "message": status,
            "pipeline_name": pipeline, "pipeline_status": status, "application": "jobs"}
    return tuple(row.values())


def arrive(spark, folder, *events):
    spark.createDataFrame(list(events), LOG_EVENTS).coalesce(1).write.mode("append").parquet(f"{folder}/log_events.parquet")


def test_overdue_runs_are_reported_once_and_withdrawn_if_they_ended_in_time(spark, fresh_lake, tmp_path):
    found = lambda: sorted(r["start_event_id"] for r in streams.stream_overdue_runs(spark, str(tmp_path)).collect())
    arrive(spark, tmp_path, event(1, 0, "Started"), event(2, 5, "Started", "other"), event(3, 10, "Started", "late"))
    assert found() == []  # the log has not passed any limit yet
    arrive(spark, tmp_path, event(4, 61, "Success", "late"))
    assert found() == [1]
    reports = f"{lakehouse_for_input(spark, str(tmp_path)).stream('overdue_runs')}/reports"
    assert found() == [1] and spark.read.parquet(reports).count() == 1  # a restart repeats nothing
    arrive(spark, tmp_path, event(5, 15, "Success"), event(6, 66, "Success", "other"))  # the first ended in time after all
    assert found() == [2]
    assert spark.read.parquet(reports).count() == 3


def test_a_late_failure_joins_two_incidents(spark, fresh_lake, tmp_path):
    found = lambda: sorted((r["failure_count"], (r["ended_at"] - r["started_at"]).total_seconds() / 60) for r in streams.stream_failure_incidents(spark, str(tmp_path), "1 hour").collect())
    arrive(spark, tmp_path, event(1, 0, "Failed"), event(2, 100, "Failed"), event(2, 100, "Failed"), event(3, 0, "Failed", "other"))
    assert found() == [(1, 0), (1, 0), (1, 0)]
    arrive(spark, tmp_path, event(4, 50, "Failed"), event(1, 0, "Failed"), event(5, 160, "Failed"))
    assert found() == found() == [(1, 0), (1, 0), (3, 100)]  # exactly an hour later is an incident of its own


@pytest.mark.parametrize("stream", [streams.stream_log_structuring, streams.stream_failure_incidents, streams.stream_overdue_runs, streams.stream_run_rollup])
def test_streams_of_an_empty_log(spark, fresh_lake, tmp_path, stream):
    spark.createDataFrame([], LOG_EVENTS).write.parquet(f"{tmp_path}/log_events.parquet")
    spark.createDataFrame([], LOG_LINES).write.parquet(f"{tmp_path}/log_lines.parquet")
    assert stream(spark, str(tmp_path)).count() == 0
