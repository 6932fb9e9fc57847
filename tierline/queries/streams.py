"""Streaming entry points: each processes every file available under ``data_dir`` and
returns the resulting table; rerunning resumes from the checkpoint."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.functions import bucket_start, token_pattern
from tierline.operators import runlog
from tierline.plans.layers import lakehouse_for_input
from tierline.queries import runlog as batch
from tierline.session import path_exists
from tierline.sources.schemas import LOG_EVENTS, LOG_LINES
from tierline.sources.tables import read_input
from tierline.streaming import runlog as streams


def stream_run_rollup(spark: SparkSession, data_dir: str, interval: str = "1 day") -> DataFrame:
    """Start and completion counts per day and pipeline: the stored closed days, and the days that are still open."""
    lake = lakehouse_for_input(spark, data_dir)
    events = streams.table_stream(spark, f"{data_dir}/log_events.parquet", LOG_EVENTS)
    closed = streams.run_rollup(events, lake, interval)
    last = closed.agg(F.max("bucket_start")).first()[0]
    day = bucket_start("ts", interval).alias("bucket_start")
    steps = runlog.run_steps(read_input(spark, data_dir, "log_events"))
    still_open = steps if last is None else steps.filter(day > F.lit(last))
    return closed.unionByName(runlog.distinct_events(still_open).groupBy(day, "pipeline_name").agg(F.count(F.lit(1)).alias("event_count")))


STREAM_RUN_ROLLUP_SQL = f"""
SELECT to_timestamp(floor(epoch_us(ts) / 86400000000) * 86400) AS bucket_start, pipeline_name,
       count(DISTINCT event_id) AS event_count
FROM log_events
WHERE regexp_matches(lower(message), '{token_pattern(["started", "completed"])}')
  AND pipeline_name IS NOT NULL
GROUP BY ALL
"""


def stream_log_structuring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines structured continuously into the date-partitioned structured log."""
    lake = lakehouse_for_input(spark, data_dir)
    lines = streams.table_stream(spark, f"{data_dir}/log_lines.parquet", LOG_LINES)
    path = streams.structure_lines(lines, lake)
    nothing = runlog.structure_run_logs(spark.createDataFrame([], LOG_LINES))
    if not path_exists(spark, path):
        return nothing
    return spark.read.schema(nothing.schema).parquet(path).select(*runlog.STRUCTURED_COLUMNS)


STREAM_LOG_STRUCTURING_SQL = batch.STRUCTURE_RUN_LOGS_SQL


def stream_alert_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts emitted as events arrive, one per alerted event_id."""
    lake = lakehouse_for_input(spark, data_dir)
    events = streams.table_stream(spark, f"{data_dir}/log_events.parquet", LOG_EVENTS)
    return spark.read.parquet(streams.alert_stream(events, lake))


STREAM_ALERT_FEED_SQL = batch.ALERT_FEED_SQL


def stream_latest_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current state of every pipeline, maintained as lifecycle events arrive."""
    lake = lakehouse_for_input(spark, data_dir)
    events = streams.table_stream(spark, f"{data_dir}/log_events.parquet", LOG_EVENTS)
    sink = streams.latest_status_stream(events, lake)
    return sink.current(spark, ["pipeline_name", "status", "ts", "event_id"])


STREAM_LATEST_STATUS_SQL = batch.LATEST_STATUS_SQL


def stream_failure_incidents(spark: SparkSession, data_dir: str, gap: str = "24 hours") -> DataFrame:
    """Repeated failures of one pipeline as incidents, maintained as events arrive."""
    events = streams.table_stream(spark, f"{data_dir}/log_events.parquet", LOG_EVENTS)
    return streams.incident_stream(events, lakehouse_for_input(spark, data_dir), gap)


STREAM_FAILURE_INCIDENTS_SQL = """
WITH f AS (SELECT DISTINCT event_id, ts, pipeline_name FROM log_events
           WHERE logger = 'app.monitoring' AND pipeline_status = 'Failed' AND pipeline_name IS NOT NULL),
g AS (SELECT *, CASE WHEN epoch_us(ts) - epoch_us(lag(ts) OVER w) < 86400000000 THEN 0 ELSE 1 END AS opens
      FROM f WINDOW w AS (PARTITION BY pipeline_name ORDER BY ts, event_id)),
i AS (SELECT *, sum(opens) OVER (PARTITION BY pipeline_name ORDER BY ts, event_id ROWS UNBOUNDED PRECEDING) AS incident FROM g)
SELECT pipeline_name, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS failure_count FROM i GROUP BY pipeline_name, incident
"""


def stream_overdue_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs that have not ended within their time limit, reported once each as events arrive."""
    events = streams.table_stream(spark, f"{data_dir}/log_events.parquet", LOG_EVENTS)
    return streams.overdue_stream(events, lakehouse_for_input(spark, data_dir))


STREAM_OVERDUE_RUNS_SQL = f"""
WITH r AS (SELECT *, started_at + to_seconds(CASE WHEN pipeline_name IN ('silver_transform', 'gold_aggregate') THEN 900
             WHEN pipeline_name IN ('model_training', 'batch_inference') THEN 1800 ELSE 3600 END) AS overdue_at
           FROM ({batch.RUN_DURATIONS_SQL}) WHERE pipeline_name IS NOT NULL)
SELECT pipeline_name, start_event_id, started_at, overdue_at FROM r
WHERE (ended_at IS NULL OR ended_at > overdue_at) AND overdue_at <= (SELECT max(ts) FROM log_events)
"""
