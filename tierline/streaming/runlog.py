"""Streaming run-log jobs. Each one keeps its progress in a checkpoint, so a restart
resumes where it stopped and a finished input is not processed twice."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tierline.functions import interval_micros, utc_date
from tierline.operators import runlog
from tierline.session import Lakehouse
from tierline.streaming.sinks import BatchLog, UpdateLog


def table_stream(spark: SparkSession, table: str, schema: T.StructType, max_files_per_trigger: int = 1000) -> DataFrame:
    """The files of a Parquet table as a stream, oldest first; files that arrive later follow.

    ``table`` is a folder of part files or a single file.
    """
    # As a pattern the path may name a file as well as a folder.
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger)
            .parquet(f"{table[:-1]}[{table[-1]}]"))


def _seconds(interval: str) -> str:
    return f"{interval_micros(interval) // 1_000_000} seconds"


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def run_rollup(events: DataFrame, lakehouse: Lakehouse, interval: str = "1 day", lateness: str = "48 hours",
               name: str = "run_rollup") -> DataFrame:
    """Start and completion counts of closed time buckets per pipeline, each written once when its bucket closes.

    A bucket closes when the newest event is later than its end by more than the lateness bound. Copies of an event_id within
    that bound count once.
    """
    spark = events.sparkSession
    deduped = runlog.run_steps(events).withWatermark("ts", _seconds(lateness)).dropDuplicatesWithinWatermark(["event_id"])
    counts = deduped.groupBy(F.window("ts", _seconds(interval)).alias("w"), "pipeline_name").agg(
        F.count(F.lit(1)).alias("event_count"))
    rows = counts.select(F.col("w.start").alias("bucket_start"), "pipeline_name", "event_count")
    closed = BatchLog(lakehouse.stream(name), "bucket_start timestamp, pipeline_name string, event_count bigint")
    query = (rows.writeStream.outputMode("append").foreachBatch(closed.write)
             .option("checkpointLocation", lakehouse.stream_checkpoint(spark, name))
             .trigger(availableNow=True).start())
    _run(query)
    return closed.rows(spark).drop("batch_id")


def structure_lines(lines: DataFrame, lakehouse: Lakehouse, name: str = "structured_log") -> str:
    """Structure raw lines as they arrive into a date-partitioned table (exactly-once file sink)."""
    spark = lines.sparkSession
    structured = runlog.structure_run_logs(lines).withColumn("log_date", utc_date("ts"))
    path = lakehouse.stream(name)
    query = (structured.writeStream.outputMode("append").format("parquet").partitionBy("log_date")
             .option("path", path).option("checkpointLocation", lakehouse.stream_checkpoint(spark, name))
             .trigger(availableNow=True).start())
    _run(query)
    return path


def alert_stream(events: DataFrame, lakehouse: Lakehouse, lateness: str = "48 hours", name: str = "alerts") -> str:
    """Alerts appended as events arrive; an event_id seen within the lateness bound alerts once."""
    spark = events.sparkSession
    mon = events.filter(F.col("logger") == runlog.MONITORING).select(*runlog.ALERT_INPUT)
    deduped = mon.withWatermark("ts", _seconds(lateness)).dropDuplicatesWithinWatermark(["event_id"])
    path = lakehouse.stream(name)
    query = (runlog.alert_rows(deduped).writeStream.outputMode("append").format("parquet")
             .option("path", path).option("checkpointLocation", lakehouse.stream_checkpoint(spark, name))
             .trigger(availableNow=True).start())
    _run(query)
    return path


def latest_status_stream(events: DataFrame, lakehouse: Lakehouse, name: str = "latest_status") -> UpdateLog:
    """Current state per pipeline, one state row each; a late event wins only if newer."""
    spark = events.sparkSession
    life = runlog.lifecycle_events(events, require_pipeline=True)
    state = life.groupBy("pipeline_name").agg(F.max(F.struct("ts", "event_id", "pipeline_status")).alias("__l"))
    rows = state.select("pipeline_name", F.col("__l.pipeline_status").alias("status"),
                        F.col("__l.ts").alias("ts"), F.col("__l.event_id").alias("event_id"))
    sink = UpdateLog(lakehouse.stream(name), ["pipeline_name"])
    query = (rows.writeStream.outputMode("update").foreachBatch(sink.write_batch)
             .option("checkpointLocation", lakehouse.stream_checkpoint(spark, name))
             .trigger(availableNow=True).start())
    _run(query)
    return sink


def _per_batch(events: DataFrame, lakehouse: Lakehouse, name: str, update: Callable[[DataFrame, int], None]) -> None:
    query = (events.writeStream.foreachBatch(update).option("checkpointLocation", lakehouse.stream_checkpoint(events.sparkSession, name))
             .trigger(availableNow=True).start())
    _run(query)


def incident_stream(events: DataFrame, lakehouse: Lakehouse, gap: str = "24 hours", name: str = "incidents") -> DataFrame:
    """Incidents of repeated failures, kept up to date as events arrive.

    A late failure may belong to any earlier incident or join two. So all failures are kept, which are few,
    and each batch works out the incidents of the pipelines that failed in it anew.
    """
    spark = events.sparkSession
    failures = BatchLog(f"{lakehouse.stream(name)}/failures", "event_id bigint, ts timestamp, pipeline_name string")
    incidents = BatchLog(f"{lakehouse.stream(name)}/incidents", "pipeline_name string, started_at timestamp, ended_at timestamp, failure_count bigint")

    def update(batch: DataFrame, batch_id: int) -> None:
        failures.write(batch, batch_id)
        touched = failures.rows(batch.sparkSession, batch_id, batch_id).select("pipeline_name").distinct()
        known = failures.rows(batch.sparkSession, last=batch_id).join(touched, "pipeline_name", "left_semi")
        incidents.write(runlog.failure_incidents(known.drop("batch_id").dropDuplicates(["event_id"]), gap), batch_id)

    failed = (F.col("logger") == runlog.MONITORING) & (F.col("pipeline_status") == "Failed") & F.col("pipeline_name").isNotNull()
    _per_batch(events.filter(failed).select("event_id", "ts", "pipeline_name"), lakehouse, name, update)
    return incidents.latest(spark, "pipeline_name").select("pipeline_name", "started_at", "ended_at", "failure_count")


RUN = "pipeline_name string, start_event_id bigint, started_at timestamp, overdue_at timestamp"


def overdue_stream(events: DataFrame, lakehouse: Lakehouse, name: str = "overdue_runs") -> DataFrame:
    """Runs that did not end within their time limit, reported once as soon as the log has passed it.

    The log's own newest time is the clock. Each batch works out the late runs of the pipelines it has events of,
    and then reports what is new. An event that comes late and shows that a run ended in time withdraws its report.
    """
    spark, root = events.sparkSession, lakehouse.stream(name)
    steps = BatchLog(f"{root}/steps", "event_id bigint, ts timestamp, logger string, pipeline_name string, pipeline_status string")
    clock = BatchLog(f"{root}/clock", "micros bigint")
    late = BatchLog(f"{root}/late", RUN)
    reports = BatchLog(f"{root}/reports", f"{RUN}, withdrawn boolean")

    def update(batch: DataFrame, batch_id: int) -> None:
        session, seen = batch.sparkSession, Observation()
        steps.write(runlog.lifecycle_events(batch.observe(seen, F.max(F.unix_micros("ts")).alias("micros")), require_pipeline=True), batch_id)
        clock.write(session.createDataFrame([(seen.get.get("micros"),)], "micros bigint"), batch_id)
        touched = steps.rows(session, batch_id, batch_id).select("pipeline_name").distinct()
        known = steps.rows(session, last=batch_id).join(touched, "pipeline_name", "left_semi")
        # A pipeline without late runs keeps a row, so that its earlier ones no longer count.
        late.write(touched.join(runlog.late_runs(known), "pipeline_name", "left"), batch_id)
        now = clock.rows(session, last=batch_id).agg(F.max("micros")).first()[0]
        due = late.latest(session, "pipeline_name", batch_id).filter(F.unix_micros("overdue_at") <= F.lit(now))
        told = reports.latest(session, "start_event_id", batch_id - 1).filter("not withdrawn").drop("withdrawn")
        fresh = due.join(told, "start_event_id", "left_anti").withColumn("withdrawn", F.lit(False))
        wrong = told.join(due, "start_event_id", "left_anti").withColumn("withdrawn", F.lit(True))
        reports.write(fresh.unionByName(wrong), batch_id)

    _per_batch(events.select("event_id", "ts", "logger", "pipeline_name", "pipeline_status"), lakehouse, name, update)
    return reports.latest(spark, "start_event_id").filter("not withdrawn").select("pipeline_name", "start_event_id", "started_at", "overdue_at")
