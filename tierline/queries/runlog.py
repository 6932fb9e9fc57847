"""Run-log analytics over the raw driver log lines and the stored run-log documents."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.functions import token_pattern, utc_date
from tierline.operators import runlog
from tierline.operators.ranking import approx_quantiles, exact_quantiles
from tierline.plans.layers import catalog_database, lakehouse_for_input
from tierline.session import materialize
from tierline.sources.schemas import LOG_EVENT_COLUMNS
from tierline.sources.sinks import (append_unseen, drop_dates, file_counts, move_partitions, publish_partitions, write_overwrite)
from tierline.sources.tables import read_input


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "log_events")


def structured_log_path(spark: SparkSession, data_dir: str) -> str:
    return lakehouse_for_input(spark, data_dir).table("structured_log")


def structure_run_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Structure every raw line and store the result partitioned by UTC date of ts
    (unparsed lines land in the NULL-date partition); returns the stored rows."""
    structured = runlog.structure_run_logs(read_input(spark, data_dir, "log_lines")).withColumn("log_date", utc_date("ts"))
    stored = append_unseen(structured, structured_log_path(spark, data_dir), ["file", "line_id"], "log_date")
    return stored.select(*runlog.STRUCTURED_COLUMNS)


_LOG_RE = runlog.LOG_LINE_RE.replace("'", "''")
_METRIC_RE = runlog.METRIC_LINE_RE.replace("'", "''")

STRUCTURE_RUN_LOGS_SQL = f"""
WITH l AS (SELECT line_id, file, regexp_replace(line, '\\r\\z', '') AS ln FROM log_lines),
k AS (SELECT *, CASE WHEN regexp_matches(ln, '{_LOG_RE}') THEN 'log'
                     WHEN regexp_matches(ln, '{_METRIC_RE}') THEN 'metric' END AS kind FROM l),
f AS (SELECT line_id, file, kind,
  CASE kind WHEN 'log' THEN regexp_extract(ln, '{_LOG_RE}', 1)
            WHEN 'metric' THEN regexp_extract(ln, '{_METRIC_RE}', 1) END AS t,
  upper(CASE kind WHEN 'log' THEN regexp_extract(ln, '{_LOG_RE}', 3)
            WHEN 'metric' THEN regexp_extract(ln, '{_METRIC_RE}', 2) END) AS lv,
  CASE kind WHEN 'log' THEN regexp_extract(ln, '{_LOG_RE}', 4)
            WHEN 'metric' THEN regexp_extract(ln, '{_METRIC_RE}', 3) END AS logger,
  CASE kind WHEN 'log' THEN regexp_extract(ln, '{_LOG_RE}', 5)
            WHEN 'metric' THEN regexp_extract(ln, '{_METRIC_RE}', 4) END AS message
  FROM k),
g AS (SELECT *, CASE WHEN regexp_matches(message, '{runlog.STARTED_RE}') THEN 'Started'
                     WHEN regexp_matches(message, '{runlog.SUCCESS_RE}') THEN 'Success'
                     WHEN regexp_matches(message, '{runlog.FAILED_RE}') THEN 'Failed' END AS st FROM f)
SELECT line_id, file, kind,
  timezone('UTC', try_strptime(t, '%Y-%m-%d %H:%M:%S,%g')) AS ts,
  CASE WHEN lv = 'WARNING' THEN 'WARN' ELSE lv END AS level, logger, message,
  CASE st WHEN 'Started' THEN regexp_extract(message, '{runlog.STARTED_RE}', 1)
          WHEN 'Success' THEN regexp_extract(message, '{runlog.SUCCESS_RE}', 1)
          WHEN 'Failed' THEN regexp_extract(message, '{runlog.FAILED_RE}', 1) END AS pipeline_name,
  st AS pipeline_status,
  CASE WHEN regexp_matches(message, '{runlog.QUALITY_RE}') THEN regexp_extract(message, '{runlog.QUALITY_RE}', 1)
       END AS table_name,
  CASE WHEN regexp_matches(message, '{runlog.QUALITY_RE}') THEN regexp_extract(message, '{runlog.QUALITY_RE}', 2)
       END AS quality_status,
  CASE WHEN st = 'Failed' THEN regexp_extract(message, '{runlog.FAILED_RE}', 2) END AS error_message
FROM g
"""


def extract_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """key=value metric lines of the raw log as scope, subject, name and value."""
    return runlog.extract_metrics(runlog.structure_run_logs(read_input(spark, data_dir, "log_lines")))


EXTRACT_METRICS_SQL = f"""
WITH s AS ({STRUCTURE_RUN_LOGS_SQL}),
m AS (SELECT line_id, ts, logger, split_part(message, '=', 1) AS key,
             substr(message, instr(message, '=') + 1) AS raw_value
      FROM s WHERE kind = 'metric' AND contains(message, '=')),
d AS (SELECT *, CASE WHEN starts_with(key, 'data_quality.') THEN 'data_quality'
                     WHEN starts_with(key, 'model.') THEN 'model' ELSE 'run' END AS scope,
             instr(key, '.') AS first_dot, length(key) - instr(reverse(key), '.') + 1 AS last_dot FROM m)
SELECT line_id, ts, logger, scope,
  CASE WHEN scope <> 'run' THEN substr(key, first_dot + 1, last_dot - first_dot - 1) END AS subject,
  CASE WHEN scope <> 'run' THEN substr(key, last_dot + 1) ELSE key END AS name,
  raw_value,
  CASE WHEN regexp_matches(raw_value, '{runlog.DECIMAL_RE}') THEN TRY_CAST(raw_value AS DOUBLE) END AS value
FROM d
"""


def event_table_path(spark: SparkSession, data_dir: str) -> str:
    return lakehouse_for_input(spark, data_dir).table("log_events_clean")


def load_log_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per event_id plus its UTC event_date, stored partitioned by event_date.

    Events that are stored already are left out, so reloading the same input, or the input
    in slices, gives the same table.
    """
    events = runlog.distinct_events(_events(spark, data_dir)).withColumn("event_date", utc_date("ts"))
    stored = append_unseen(events, event_table_path(spark, data_dir), ["event_id"], "event_date")
    return stored.select(*LOG_EVENT_COLUMNS, "event_date")


_UTC_DAY = "(DATE '1970-01-01' + CAST(floor(epoch_us(ts) / 86400000000) AS INTEGER))"

LOAD_LOG_EVENTS_SQL = f"SELECT DISTINCT *, {_UTC_DAY} AS event_date FROM log_events"


def run_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each pipeline start paired with its end, keeping failed and unfinished runs."""
    return runlog.run_durations(_events(spark, data_dir))


_LIFECYCLE = "logger = 'app.monitoring' AND pipeline_status IN ('Started', 'Success', 'Failed')"

RUN_DURATIONS_SQL = f"""
WITH e AS (SELECT DISTINCT event_id, ts, pipeline_name, pipeline_status FROM log_events WHERE {_LIFECYCLE}),
s AS (SELECT *, lead(event_id) OVER w AS n_id, lead(ts) OVER w AS n_ts, lead(pipeline_status) OVER w AS n_st
      FROM e WINDOW w AS (PARTITION BY pipeline_name ORDER BY ts, event_id))
SELECT pipeline_name, event_id AS start_event_id, ts AS started_at,
  CASE WHEN n_st IN ('Success', 'Failed') THEN n_id END AS end_event_id,
  CASE WHEN n_st IN ('Success', 'Failed') THEN n_ts END AS ended_at,
  CASE WHEN n_st IN ('Success', 'Failed') THEN n_st END AS end_status,
  CASE WHEN n_st IN ('Success', 'Failed') THEN (epoch_us(n_ts) - epoch_us(ts)) / 1000000.0 END
    AS duration_seconds
FROM s WHERE pipeline_status = 'Started'
"""


def latest_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current state of every pipeline."""
    return runlog.latest_status(_events(spark, data_dir))


LATEST_STATUS_SQL = f"""
SELECT pipeline_name, status, ts, event_id FROM (
  SELECT pipeline_name, pipeline_status AS status, ts, event_id,
         row_number() OVER (PARTITION BY pipeline_name ORDER BY ts DESC, event_id DESC) AS rn
  FROM log_events WHERE {_LIFECYCLE} AND pipeline_name IS NOT NULL) WHERE rn = 1
"""


def alert_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts of the run log, appended once per event to the alerts table."""
    alerts = runlog.alert_feed(_events(spark, data_dir)).withColumn("alert_date", utc_date("ts"))
    path = lakehouse_for_input(spark, data_dir).table("alerts")
    return append_unseen(alerts, path, ["event_id"], "alert_date").drop("alert_date")


_QUALITY = runlog.QUALITY_RE
_MODEL = runlog.MODEL_RE

ALERT_FEED_SQL = f"""
WITH e AS (SELECT DISTINCT event_id, ts, message, pipeline_name, pipeline_status FROM log_events
           WHERE logger = 'app.monitoring'),
k AS (SELECT *, CASE WHEN pipeline_status = 'Started' THEN 'started'
                     WHEN pipeline_status = 'Success' THEN 'success'
                     WHEN pipeline_status = 'Failed' THEN 'failed'
                     WHEN regexp_matches(message, '{_QUALITY}')
                          AND regexp_extract(message, '{_QUALITY}', 2) = 'FAILED' THEN 'quality'
                     WHEN regexp_matches(message, '{_MODEL}') THEN 'model' END AS alert_type FROM e)
SELECT event_id, ts, alert_type,
  CASE alert_type WHEN 'started' THEN 'Pipeline Started: ' || pipeline_name
                  WHEN 'success' THEN 'Pipeline Success: ' || pipeline_name
                  WHEN 'failed' THEN 'Pipeline Failed: ' || pipeline_name
                  WHEN 'quality' THEN 'Data Quality Alert: ' || regexp_extract(message, '{_QUALITY}', 1)
                  ELSE 'Model Metrics: ' || regexp_extract(message, '{_MODEL}', 1) END AS title,
  CASE WHEN alert_type IN ('started', 'model') THEN '0078d4' WHEN alert_type = 'success' THEN '36c5f0'
       ELSE 'e74c3c' END AS color,
  CASE WHEN alert_type IN ('started', 'success') THEN MAP {{'Pipeline': pipeline_name, 'Status': pipeline_status}}
       WHEN alert_type = 'failed' THEN MAP {{'Pipeline': pipeline_name, 'Status': pipeline_status,
            'Error': CASE WHEN contains(message, 'failed: ')
                          THEN substr(message, instr(message, 'failed: ') + 8) END}}
       WHEN alert_type = 'quality' THEN MAP {{'Table': regexp_extract(message, '{_QUALITY}', 1), 'Status': 'FAILED'}}
       ELSE MAP {{'Model': regexp_extract(message, '{_MODEL}', 1)}} END AS facts
FROM k WHERE alert_type IS NOT NULL
"""


def retain_logs(spark: SparkSession, data_dir: str, as_of: datetime = runlog.DEFAULT_AS_OF) -> DataFrame:
    """Every event younger than the expiry age, tagged hot or warm; expired dates leave the stored log."""
    retention_partition_drop(spark, data_dir, as_of)
    return runlog.retain_logs(_events(spark, data_dir), as_of)


RETAIN_LOGS_SQL = """
SELECT * FROM (
  SELECT *, CASE WHEN epoch_us(TIMESTAMPTZ '2026-05-01 00:00:00+00') - epoch_us(ts) < 2 * 86400000000 THEN 'hot'
                 WHEN epoch_us(TIMESTAMPTZ '2026-05-01 00:00:00+00') - epoch_us(ts) < 30 * 86400000000 THEN 'warm'
            END AS tier
  FROM log_events) WHERE tier IS NOT NULL
"""


def search_logs(spark: SparkSession, data_dir: str, field: str = "message",
                query: str = "timeout executor") -> DataFrame:
    """Events matching a keyword value exactly or any word of a text query."""
    return runlog.search_logs(_events(spark, data_dir), field, query)


SEARCH_LOGS_SQL = f"""
SELECT DISTINCT event_id, ts, level, pipeline_name, message FROM log_events
WHERE regexp_matches(lower(message), '{token_pattern(["timeout executor"])}')
"""


def recent_logs(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The newest distinct events."""
    return runlog.recent_logs(_events(spark, data_dir), n)


RECENT_LOGS_SQL = """
SELECT DISTINCT event_id, ts, level, logger, pipeline_name, message FROM log_events
ORDER BY ts DESC, event_id DESC LIMIT 10
"""


def daily_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs started, succeeded and failed per pipeline and day, with mean execution time."""
    return runlog.daily_run_summary(_events(spark, data_dir))


DAILY_RUN_SUMMARY_SQL = f"""
WITH e AS (SELECT DISTINCT event_id, ts, pipeline_name, pipeline_status, execution_time_seconds
           FROM log_events WHERE {_LIFECYCLE} AND pipeline_name IS NOT NULL)
SELECT pipeline_name, {_UTC_DAY} AS day,
  count(*) FILTER (WHERE pipeline_status = 'Started') AS started,
  count(*) FILTER (WHERE pipeline_status = 'Success') AS succeeded,
  count(*) FILTER (WHERE pipeline_status = 'Failed') AS failed,
  avg(CASE WHEN pipeline_status = 'Success' THEN execution_time_seconds END) AS mean_execution_seconds
FROM e GROUP BY ALL
"""


def status_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most frequent pipeline statuses of monitoring events."""
    return runlog.status_overview(_events(spark, data_dir))


STATUS_OVERVIEW_SQL = """
SELECT pipeline_status, count(DISTINCT event_id) AS event_count FROM log_events
WHERE logger = 'app.monitoring' AND pipeline_status IS NOT NULL
GROUP BY pipeline_status ORDER BY event_count DESC, pipeline_status LIMIT 10
"""


def quality_timeline(spark: SparkSession, data_dir: str, interval: str = "1 day") -> DataFrame:
    """Quality-check messages per day for the five most active tables of each day."""
    return runlog.quality_timeline(_events(spark, data_dir), interval)


_DAY_BUCKET = "to_timestamp(floor(epoch_us(ts) / 86400000000) * 86400)"


def _timeline_sql(words: list[str], term: str, k: int) -> str:
    return f"""
WITH e AS (SELECT DISTINCT event_id, ts, {term} FROM log_events
           WHERE regexp_matches(lower(message), '{token_pattern(words)}') AND {term} IS NOT NULL),
c AS (SELECT {_DAY_BUCKET} AS bucket_start, {term}, count(*) AS event_count FROM e GROUP BY ALL)
SELECT bucket_start, {term}, event_count FROM (
  SELECT *, row_number() OVER (PARTITION BY bucket_start ORDER BY event_count DESC, {term}) AS rn FROM c)
WHERE rn <= {k}
"""


QUALITY_TIMELINE_SQL = _timeline_sql(["data", "quality", "check"], "table_name", 5)


def execution_timeline(spark: SparkSession, data_dir: str, interval: str = "1 day") -> DataFrame:
    """Start and completion messages per day for the ten most active pipelines of each day."""
    return runlog.execution_timeline(_events(spark, data_dir), interval)


EXECUTION_TIMELINE_SQL = _timeline_sql(["started", "completed"], "pipeline_name", 10)


def metric_trend(spark: SparkSession, data_dir: str, interval: str = "1 day") -> DataFrame:
    """Mean metric value per day and metric, the ten highest per day."""
    return runlog.metric_trend(_events(spark, data_dir), interval)


METRIC_TREND_SQL = f"""
WITH e AS (SELECT DISTINCT event_id, ts, metric_name, metric_value FROM log_events
           WHERE logger = 'app.metrics' AND metric_name IS NOT NULL AND metric_value IS NOT NULL
             AND NOT isnan(metric_value)),
c AS (SELECT {_DAY_BUCKET} AS bucket_start, metric_name, avg(metric_value) AS avg_value,
             count(*) AS event_count FROM e GROUP BY ALL)
SELECT bucket_start, metric_name, avg_value, event_count FROM (
  SELECT *, row_number() OVER (PARTITION BY bucket_start ORDER BY avg_value DESC, metric_name) AS rn FROM c)
WHERE rn <= 10
"""


def error_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten pipelines with most errors and warnings, split by level."""
    return runlog.error_breakdown(_events(spark, data_dir))


ERROR_BREAKDOWN_SQL = """
WITH e AS (SELECT DISTINCT event_id, pipeline_name, CASE WHEN level = 'WARNING' THEN 'WARN' ELSE level END AS level
           FROM log_events WHERE level IN ('ERROR', 'WARN', 'WARNING') AND pipeline_name IS NOT NULL),
c AS (SELECT pipeline_name, level, count(*) AS event_count FROM e GROUP BY ALL),
t AS (SELECT pipeline_name, sum(event_count) AS pipeline_total FROM c GROUP BY ALL
      ORDER BY pipeline_total DESC, pipeline_name LIMIT 10)
SELECT pipeline_name, level, event_count, pipeline_total FROM (
  SELECT c.*, t.pipeline_total,
         row_number() OVER (PARTITION BY c.pipeline_name ORDER BY event_count DESC, level) AS rn
  FROM c JOIN t USING (pipeline_name)) WHERE rn <= 5
"""


def run_duration_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pipeline: runs started, finished and failed; mean, median and p95 duration (exact)."""
    runs = runlog.run_durations(_events(spark, data_dir))
    counts = runs.groupBy("pipeline_name").agg(
        F.count(F.lit(1)).alias("started"), F.count("duration_seconds").alias("finished"),
        F.count_if(F.col("end_status") == "Failed").alias("failed"),
        F.avg("duration_seconds").alias("mean_seconds"))
    quant = exact_quantiles(runs, ["pipeline_name"], "duration_seconds", [0.5, 0.95],
                            ["p50_seconds", "p95_seconds"]).drop("n")
    cond = counts["pipeline_name"].eqNullSafe(quant["pipeline_name"])
    return counts.join(quant, cond, "left").select(
        counts["pipeline_name"], "started", "finished", "failed", "mean_seconds", "p50_seconds", "p95_seconds")


RUN_DURATION_STATS_SQL = f"""
WITH r AS ({RUN_DURATIONS_SQL})
SELECT pipeline_name, count(*) AS started, count(duration_seconds) AS finished,
  count(*) FILTER (WHERE end_status = 'Failed') AS failed, avg(duration_seconds) AS mean_seconds,
  quantile_cont(duration_seconds, 0.5) AS p50_seconds, quantile_cont(duration_seconds, 0.95) AS p95_seconds
FROM r GROUP BY pipeline_name
"""


def approx_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate p50, p90 and p99 of finished run durations per pipeline, exact count and max."""
    runs = runlog.run_durations(_events(spark, data_dir)).filter(F.col("pipeline_name").isNotNull())
    exact = F.count(F.lit(1)).alias("finished"), F.max("duration_seconds").alias("max_seconds")
    found = approx_quantiles(runs, ["pipeline_name"], "duration_seconds", [0.5, 0.9, 0.99], ["p50", "p90", "p99"], also=exact)
    return found.select("pipeline_name", "finished", "p50", "p90", "p99", "max_seconds")


def quality_failure_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality checks run and failed per checked table, with the last check and last failure."""
    return runlog.quality_failure_counts(_events(spark, data_dir))


QUALITY_FAILURE_COUNTS_SQL = f"""
WITH e AS (SELECT DISTINCT event_id, ts, regexp_extract(message, '{_QUALITY}', 1) AS table_name,
                  regexp_extract(message, '{_QUALITY}', 2) = 'FAILED' AS failed
           FROM log_events WHERE regexp_matches(message, '{_QUALITY}'))
SELECT table_name, count(*) AS checks, count(*) FILTER (WHERE failed) AS failed,
  count(*) FILTER (WHERE failed) / count(*) AS failure_rate, max(ts) AS last_checked_at,
  max(CASE WHEN failed THEN ts END) AS last_failed_at
FROM e GROUP BY table_name
"""


def pipeline_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pipeline: runs started, succeeded, failed and unfinished, the failure rate over
    finished runs, mean and longest duration, and when it last failed."""
    runs = runlog.run_durations(_events(spark, data_dir))
    status = F.col("end_status")
    finished = F.count("duration_seconds")
    return runs.groupBy("pipeline_name").agg(
        F.count(F.lit(1)).alias("runs"), F.count_if(status == "Success").alias("succeeded"),
        F.count_if(status == "Failed").alias("failed"), F.count_if(status.isNull()).alias("unfinished"),
        F.when(finished > 0, F.count_if(status == "Failed") / finished).alias("failure_rate"),
        F.avg("duration_seconds").alias("mean_seconds"), F.max("duration_seconds").alias("max_seconds"),
        F.max(F.when(status == "Failed", F.col("ended_at"))).alias("last_failed_at"))


PIPELINE_RELIABILITY_SQL = f"""
WITH r AS ({RUN_DURATIONS_SQL})
SELECT pipeline_name, count(*) AS runs, count(*) FILTER (WHERE end_status = 'Success') AS succeeded,
  count(*) FILTER (WHERE end_status = 'Failed') AS failed, count(*) FILTER (WHERE end_status IS NULL) AS unfinished,
  CASE WHEN count(duration_seconds) > 0
       THEN count(*) FILTER (WHERE end_status = 'Failed') / count(duration_seconds) END AS failure_rate,
  avg(duration_seconds) AS mean_seconds, max(duration_seconds) AS max_seconds,
  max(CASE WHEN end_status = 'Failed' THEN ended_at END) AS last_failed_at
FROM r GROUP BY pipeline_name
"""


#: Each dashboard panel with its operator and the columns that hold its bucket, term, level and value.
PANELS = {
    "status_overview": (runlog.status_overview, None, "pipeline_status", None, "event_count"),
    "quality_timeline": (runlog.quality_timeline, "bucket_start", "table_name", None, "event_count"),
    "execution_timeline": (runlog.execution_timeline, "bucket_start", "pipeline_name", None, "event_count"),
    "metric_trend": (runlog.metric_trend, "bucket_start", "metric_name", None, "avg_value"),
    "error_breakdown": (runlog.error_breakdown, None, "pipeline_name", "level", "event_count"),
}


def monitoring_refresh(spark: SparkSession, data_dir: str, as_of: datetime = runlog.DEFAULT_AS_OF) -> DataFrame:
    """Load the run log, remove expired events and rebuild every dashboard panel from what is kept.

    The kept events are published in one write, which all panels read. They come from the loaded log as a whole,
    to which jobs only add, so refreshes at the same time lose nothing.
    """
    lake = lakehouse_for_input(spark, data_dir)
    kept = runlog.retain_logs(load_log_events(spark, data_dir), as_of).drop("tier")
    kept = kept.repartition("event_date", F.pmod("event_id", F.lit(4)))
    kept = write_overwrite(kept, lake.table("monitored_events"), ["event_date"]).select(*LOG_EVENT_COLUMNS)
    result = None
    for name, (panel, bucket, term, level, value) in PANELS.items():
        rows = write_overwrite(panel(kept), lake.table(f"panel_{name}"))
        rows = rows.select(F.lit(name).alias("panel"), (F.col(bucket) if bucket else F.lit(None)).cast("timestamp").alias("bucket_start"),
                           F.col(term).alias("term"), (F.col(level) if level else F.lit(None)).cast("string").alias("level"),
                           F.col(value).cast("double").alias("value"))
        result = rows if result is None else result.union(rows)
    return result


def _panel_sql(name: str, sql: str) -> str:
    _, bucket, term, level, value = PANELS[name]
    return (f"SELECT '{name}' AS panel, CAST({bucket or 'NULL'} AS TIMESTAMPTZ) AS bucket_start, {term} AS term, "
            f"CAST({level or 'NULL'} AS VARCHAR) AS level, CAST({value} AS DOUBLE) AS value FROM ({sql.replace('FROM log_events', 'FROM kept')})")


MONITORING_REFRESH_SQL = f"""
WITH kept AS (SELECT * FROM log_events WHERE epoch_us(TIMESTAMPTZ '2026-05-01 00:00:00+00') - epoch_us(ts) < 30 * 86400000000)
{" UNION ALL ".join(_panel_sql(name, sql) for name, sql in (
    ("status_overview", STATUS_OVERVIEW_SQL), ("quality_timeline", QUALITY_TIMELINE_SQL), ("execution_timeline", EXECUTION_TIMELINE_SQL),
    ("metric_trend", METRIC_TREND_SQL), ("error_breakdown", ERROR_BREAKDOWN_SQL)))}
"""


EVENTS_PER_TASK = 250_000


def _dated_log(spark: SparkSession, data_dir: str, table: str) -> str:
    """Store the log by date under a catalog name of its own; returns that name.

    Ranges of dates and ids hold about the same number of events each, however many a single date has.
    """
    lake = lakehouse_for_input(spark, data_dir)
    path, name = lake.table(table), f"{catalog_database(lake)}.{table}"
    parts = max(spark.sparkContext.defaultParallelism, -(-_events(spark, data_dir).count() // EVENTS_PER_TASK))
    # Copies are found by sorting, so events are dealt out first; otherwise a task would sort all events of its input file.
    events = runlog.distinct_events(_events(spark, data_dir).repartition(parts, "event_id")).withColumn("event_date", utc_date("ts"))
    write_overwrite(events.repartitionByRange(parts, "event_date", "event_id"), path, ["event_date"])
    publish_partitions(spark, path, name)
    return name


def retention_partition_drop(spark: SparkSession, data_dir: str, as_of: datetime = runlog.DEFAULT_AS_OF, expire: str = "30 days") -> DataFrame:
    """Store the log by date under a catalog name, then drop the dates that have expired as a whole."""
    name = _dated_log(spark, data_dir, "dated_log")
    expired = runlog.date_tier("event_date", as_of, expire=expire) == "expired"
    dates = materialize(spark.table(name).groupBy("event_date").agg(F.count(F.lit(1)).alias("event_count")).withColumn("dropped", expired), "log-dates")
    drop_dates(spark, name, "event_date", [r["event_date"] for r in dates.filter("dropped").collect()])  # one row per day
    return dates


RETENTION_PARTITION_DROP_SQL = f"""
SELECT {_UTC_DAY} AS event_date, count(DISTINCT event_id) AS event_count, {_UTC_DAY} + 1 <= DATE '2026-04-01' AS dropped
FROM log_events GROUP BY ALL
"""


def log_lifecycle(spark: SparkSession, data_dir: str, as_of: datetime = runlog.DEFAULT_AS_OF) -> DataFrame:
    """Store the log by date, then compact its warm dates and drop its expired ones; what became of each date."""
    return apply_lifecycle(spark, _dated_log(spark, data_dir, "tiered_log"), lakehouse_for_input(spark, data_dir).table("tiered_log_compacted"), as_of)


def apply_lifecycle(spark: SparkSession, name: str, compacted: str, as_of: datetime) -> DataFrame:
    """Move a dated log table on to the state that its dates' ages call for.

    Warm dates of several files are written anew as one sorted file each below ``compacted``. The catalog then points
    to these, so a reader sees either the old files of a date or the new one. Hot dates are not touched.
    """
    before = file_counts(spark.table(name), "event_date").withColumn("tier", runlog.date_tier("event_date", as_of))
    before = materialize(before, "log-dates")
    dates = before.collect()  # one row per day
    scattered = [r["event_date"] for r in dates if r["tier"] == "warm" and r["file_count"] > 1]
    if scattered:
        rows = spark.table(name).filter(F.col("event_date").isin(scattered))
        rows = rows.repartition(len(scattered), "event_date").sortWithinPartitions("event_date", "pipeline_name", "ts")
        move_partitions(rows, compacted, name, "event_date", scattered)
    drop_dates(spark, name, "event_date", [r["event_date"] for r in dates if r["tier"] == "expired"])
    after = file_counts(spark.table(name), "event_date").select("event_date", F.col("file_count").alias("left"))
    return before.join(after, "event_date", "left").select("event_date", "tier", "event_count", F.coalesce("left", F.lit(0)).cast("bigint").alias("file_count"))


def log_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log lines put together into whole records, stack traces included."""
    return runlog.log_records(read_input(spark, data_dir, "log_lines"))


LOG_RECORDS_SQL = f"""
WITH l AS (SELECT line_id, file, regexp_replace(line, '\\r\\z', '') AS ln FROM log_lines),
o AS (SELECT *, max(CASE WHEN regexp_matches(ln, '{_LOG_RE}') OR regexp_matches(ln, '{_METRIC_RE}') THEN line_id END)
             OVER (PARTITION BY file ORDER BY line_id ROWS UNBOUNDED PRECEDING) AS opened_by FROM l),
r AS (SELECT file, opened_by, min(line_id) AS first_line_id, count(*) AS line_count, string_agg(ln, chr(10) ORDER BY line_id) AS text
      FROM o GROUP BY ALL),
s AS ({STRUCTURE_RUN_LOGS_SQL})
SELECT first_line_id, r.file, kind, ts, level, logger, message, line_count, text FROM r LEFT JOIN s ON s.line_id = opened_by
"""


def failure_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pipeline failures grouped by their cause."""
    return runlog.failure_causes(_events(spark, data_dir))


FAILURE_CAUSES_SQL = """
WITH e AS (SELECT DISTINCT event_id, ts, pipeline_name, error_details,
             CASE WHEN contains(message, 'failed: ') THEN substr(message, instr(message, 'failed: ') + 8) ELSE message END AS error
           FROM log_events WHERE logger = 'app.monitoring' AND pipeline_status = 'Failed'),
c AS (SELECT *, regexp_replace(regexp_replace(error, '`[^`]*`', '#', 'g'), '[0-9]+', '#', 'g') AS cause,
             row_number() OVER (PARTITION BY regexp_replace(regexp_replace(error, '`[^`]*`', '#', 'g'), '[0-9]+', '#', 'g')
                                ORDER BY ts DESC, event_id DESC) AS place FROM e)
SELECT cause, count(*) AS failure_count, count(DISTINCT pipeline_name) AS pipeline_count, min(ts) AS first_failed_at,
  max(ts) AS last_failed_at, max(CASE WHEN place = 1 THEN event_id END) AS last_event_id,
  max(CASE WHEN place = 1 THEN error_details END) AS error_details
FROM c GROUP BY cause
"""


def duration_percentile_trend(spark: SparkSession, data_dir: str, days: int = 7) -> DataFrame:
    """Approximate median and 95th percentile of each pipeline's run durations over the last seven days, for every day.

    One sketch per pipeline and date is stored; see ``runlog.durations_over`` for other ranges of dates.
    """
    summaries = runlog.duration_sketches(runlog.run_durations(_events(spark, data_dir)))
    stored = write_overwrite(summaries, lakehouse_for_input(spark, data_dir).table("duration_sketches"))
    return runlog.duration_trend(stored, days)
