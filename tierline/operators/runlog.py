"""Run-log analytics: structure raw lines, extract metrics, pair runs, summarise,
alert and retain.

Events may be stored twice (same event_id, identical rows). Every operator that
counts deduplicates by event_id *after* filtering and projecting, so copies that
the filter drops never reach the shuffle.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierline.functions import any_token_matches, bucket_start, interval_micros, utc_date
from tierline.functions.columns import MICROS_PER_DAY

MONITORING = "app.monitoring"
METRICS = "app.metrics"
LIFECYCLE = ["Started", "Success", "Failed"]

# Raw line layouts: '<yyyy-MM-dd HH:mm:ss,SSS> [<thread>] <LEVEL> <logger> - <message>' (one or
# more spaces after level and logger) and 'METRIC <yyyy-MM-dd HH:mm:ss,SSS> <LEVEL> <logger> - <message>'.
LOG_LINE_RE = r"(?s)^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2},\d{3}) \[([^\]]*)\] (\S+) +(\S+) +- (.*)\z"
METRIC_LINE_RE = r"(?s)^METRIC (\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2},\d{3}) (\S+) (\S+) - (.*)\z"
LOG_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss,SSS"

# Message forms of the monitoring logger.
STARTED_RE = r"(?s)^Pipeline (.+) started\z"
SUCCESS_RE = r"(?s)^Pipeline (.+) completed successfully\z"
FAILED_RE = r"(?s)^Pipeline (.+?) failed: (.*)\z"
QUALITY_RE = r"(?s)^Data quality check for (.+): (PASSED|FAILED)\z"
MODEL_RE = r"(?s)^Model metrics logged for (.+)\z"
DECIMAL_RE = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

STRUCTURED_COLUMNS = ["line_id", "file", "kind", "ts", "level", "logger", "message", "pipeline_name",
                      "pipeline_status", "table_name", "quality_status", "error_message"]


def _extract(col: Column, pattern: str, idx: int) -> Column:
    return F.when(col.rlike(pattern), F.regexp_extract(col, pattern, idx))


def normalise_level(level: Column) -> Column:
    """Upper-case a level and spell WARNING as WARN."""
    up = F.upper(level)
    return F.when(up == "WARNING", F.lit("WARN")).otherwise(up)


def parse_log_time(text: Column) -> Column:
    """'yyyy-MM-dd HH:mm:ss,SSS' read as UTC whatever the session zone; NULL when invalid."""
    return F.try_to_timestamp(F.concat(text, F.lit("+0000")), F.lit(LOG_TIME_FORMAT + "Z"))


def structure_run_logs(lines: DataFrame, line_col: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    """One structured row per raw line, with the columns to ``keep``; lines in no known layout keep NULL fields."""
    line = F.regexp_replace(F.col(line_col), r"\r\z", "")
    df = lines.withColumn("__line", line)
    ln = F.col("__line")
    is_log, is_metric = ln.rlike(LOG_LINE_RE), ln.rlike(METRIC_LINE_RE)
    df = df.withColumn("kind", F.when(is_log, F.lit("log")).when(is_metric, F.lit("metric")))
    kind = F.col("kind")

    def pick(log_idx: int, metric_idx: int) -> Column:
        return (F.when(kind == "log", F.regexp_extract(ln, LOG_LINE_RE, log_idx))
                .when(kind == "metric", F.regexp_extract(ln, METRIC_LINE_RE, metric_idx)))

    df = df.withColumns({
        "__time": pick(1, 1), "level": normalise_level(pick(3, 2)), "logger": pick(4, 3), "message": pick(5, 4),
    })
    msg = F.col("message")
    status = (F.when(msg.rlike(STARTED_RE), F.lit("Started"))
              .when(msg.rlike(SUCCESS_RE), F.lit("Success"))
              .when(msg.rlike(FAILED_RE), F.lit("Failed")))
    df = df.withColumn("pipeline_status", status)
    st = F.col("pipeline_status")
    pipeline = (F.when(st == "Started", F.regexp_extract(msg, STARTED_RE, 1))
                .when(st == "Success", F.regexp_extract(msg, SUCCESS_RE, 1))
                .when(st == "Failed", F.regexp_extract(msg, FAILED_RE, 1)))
    return df.select(
        "line_id", "file", "kind", parse_log_time(F.col("__time")).alias("ts"), "level", "logger", "message",
        pipeline.alias("pipeline_name"), "pipeline_status",
        _extract(msg, QUALITY_RE, 1).alias("table_name"), _extract(msg, QUALITY_RE, 2).alias("quality_status"),
        F.when(st == "Failed", F.regexp_extract(msg, FAILED_RE, 2)).alias("error_message"), *keep,
    )


def log_records(lines: DataFrame) -> DataFrame:
    """Lines put together into records: a line in no known layout continues the record before it in its file.

    Lines before a file's first known one form a record of their own. Each record has the fields of its first line.
    """
    line = F.regexp_replace("line", r"\r\z", "")
    opens = F.when(line.rlike(LOG_LINE_RE) | line.rlike(METRIC_LINE_RE), F.col("line_id"))
    known = lines.select("file", "line_id", line.alias("line"), opens.alias("opened_by"))
    joined = with_previous(known, "file", F.col("line_id"), ["line_id"], "opened_by", LINES_A_CHUNK)
    record = F.coalesce("opened_by", "previous_opened_by").alias("record")
    ordered = F.array_sort(F.collect_list(F.struct("line_id", "line")))
    records = joined.groupBy("file", record).agg(ordered.alias("lines")).select(
        "file", F.col("lines")[0]["line_id"].alias("line_id"), F.col("lines")[0]["line"].alias("line"), F.size("lines").cast("bigint").alias("line_count"),
        F.array_join(F.transform("lines", lambda x: x["line"]), "\n").alias("text"))
    return structure_run_logs(records, keep=("line_count", "text")).select(
        F.col("line_id").alias("first_line_id"), "file", "kind", "ts", "level", "logger", "message", "line_count", "text")


def extract_metrics(structured: DataFrame) -> DataFrame:
    """key=value metric lines as scope, subject, name and numeric value."""
    m = structured.filter((F.col("kind") == "metric") & F.col("message").contains("="))
    msg = F.col("message")
    key = F.substring_index(msg, "=", 1)
    raw = F.expr("substr(message, instr(message, '=') + 1)")
    m = m.withColumns({"key": key, "raw_value": raw})
    k = F.col("key")
    scope = (F.when(k.startswith("data_quality."), F.lit("data_quality"))
             .when(k.startswith("model."), F.lit("model")).otherwise(F.lit("run")))
    scoped = F.col("scope") != "run"
    subject = F.when(scoped, F.expr("substr(key, instr(key, '.') + 1, "
                                    "(length(key) - locate('.', reverse(key)) + 1) - instr(key, '.') - 1)"))
    name = F.when(scoped, F.substring_index(k, ".", -1)).otherwise(k)
    value = F.when(F.col("raw_value").rlike(DECIMAL_RE), F.col("raw_value").try_cast("double"))
    return m.withColumn("scope", scope).select(
        "line_id", "ts", "logger", "scope", subject.alias("subject"), name.alias("name"), "raw_value",
        value.alias("value"))


def distinct_events(events: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """One row per event_id (stored copies are identical), keeping only ``cols``."""
    projected = events.select(*cols) if cols else events
    return projected.dropDuplicates(["event_id"])


def lifecycle_events(events: DataFrame, require_pipeline: bool = False) -> DataFrame:
    cond = (F.col("logger") == MONITORING) & F.col("pipeline_status").isin(LIFECYCLE)
    if require_pipeline:
        cond = cond & F.col("pipeline_name").isNotNull()
    return events.filter(cond)


def with_next_in_sequence(df: DataFrame, key: str, ts: str, tie: str, cols: list[str],
                          chunk: str = "1 hour", prefix: str = "next_") -> DataFrame:
    """Add the values of the next row per ``key`` in (ts, tie) order, as ``lead`` would.

    A plain ``lead`` over ``PARTITION BY key`` puts a hot key into one task. Here the
    window is partitioned by (key, time chunk), and the last row of every chunk
    takes its successor from a small table holding each chunk's first row,
    which is itself ordered per key by a window over (key, chunk) rows only.
    """
    width = interval_micros(chunk)
    d = df.withColumn("__chunk", F.floor(F.unix_micros(F.col(ts)) / F.lit(width)))
    inner = Window.partitionBy(key, "__chunk").orderBy(ts, tie)
    d = d.withColumn("__has_next", F.lead(F.lit(True)).over(inner))
    d = d.withColumns({f"__in_{c}": F.lead(c).over(inner) for c in cols})
    firsts = df.withColumn("__chunk", F.floor(F.unix_micros(F.col(ts)) / F.lit(width))).groupBy(
        key, "__chunk").agg(F.min(F.struct(ts, tie, *[F.col(c).alias(f"__v_{c}") for c in cols])).alias("__first"))
    firsts = firsts.withColumn("__following", F.lead("__first").over(Window.partitionBy(key).orderBy("__chunk")))
    firsts = firsts.select(key, "__chunk", "__following")
    cond = [d[key].eqNullSafe(firsts[key]), d["__chunk"] == firsts["__chunk"]]
    joined = d.join(firsts, cond, "left").select(d["*"], firsts["__following"])
    out = joined.withColumns({
        f"{prefix}{c}": F.when(F.col("__has_next"), F.col(f"__in_{c}")).otherwise(F.col(f"__following.__v_{c}"))
        for c in cols
    })
    return out.drop("__chunk", "__has_next", "__following", *[f"__in_{c}" for c in cols])


LINES_A_CHUNK = 10_000


def with_previous(df: DataFrame, key: str, place: Column, order: list[str], value: str, chunk: int) -> DataFrame:
    """Add ``previous_<value>``, the last value before a row in its key's order that is not NULL.

    ``place`` is a whole number that never falls in that order. Windows hold one stretch of ``chunk`` of it each, and
    what goes over from one stretch to the next comes from a table with a row per stretch. So a large key is
    spread over many tasks.
    """
    d = df.withColumn("__chunk", F.floor(place / F.lit(chunk)))
    before = Window.partitionBy(key, "__chunk").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    lasts = d.groupBy(key, "__chunk").agg(F.max(F.when(F.col(value).isNotNull(), F.struct(*order, F.col(value).alias("__value")))).alias("__last"))
    earlier = Window.partitionBy(key).orderBy("__chunk").rowsBetween(Window.unboundedPreceding, -1)
    lasts = lasts.select(F.col(key).alias("__key"), F.col("__chunk").alias("__at"), F.last("__last.__value", True).over(earlier).alias("__carried"))
    d = d.withColumn("__within", F.last(value, True).over(before))
    joined = d.join(lasts, d[key].eqNullSafe(lasts["__key"]) & (d["__chunk"] == lasts["__at"]), "left")
    return joined.withColumn(f"previous_{value}", F.coalesce("__within", "__carried")).drop("__chunk", "__within", "__key", "__at", "__carried")


def failure_incidents(failures: DataFrame, gap: str = "24 hours") -> DataFrame:
    """Failures of one pipeline that follow each other by less than ``gap``, as one incident with start, end and count.

    ``failures`` has ``pipeline_name``, ``ts`` and ``event_id``, one row per event.
    """
    day = 24 * 3_600 * 1_000_000
    micros = F.unix_micros("ts")
    seen = with_previous(failures, "pipeline_name", micros, ["ts", "event_id"], "ts", day)
    apart = F.col("previous_ts").isNull() | (micros - F.unix_micros("previous_ts") >= interval_micros(gap))
    seen = seen.withColumn("start", F.when(apart, F.col("ts")))
    placed = with_previous(seen, "pipeline_name", micros, ["ts", "event_id"], "start", day)
    return placed.groupBy("pipeline_name", F.coalesce("start", "previous_start").alias("started_at")).agg(
        F.max("ts").alias("ended_at"), F.count(F.lit(1)).alias("failure_count"))


#: Seconds a run may take, by pipeline; others have an hour.
TIME_LIMITS = {"silver_transform": 900, "gold_aggregate": 900, "model_training": 1800, "batch_inference": 1800}
OTHER_LIMIT = 3600


def late_runs(events: DataFrame) -> DataFrame:
    """Runs that have no end or ended after their time limit, with the moment that passed (``overdue_at``)."""
    name = F.col("pipeline_name")
    limit = F.coalesce(*[F.when(name == pipeline, seconds) for pipeline, seconds in TIME_LIMITS.items()], F.lit(OTHER_LIMIT))
    runs = run_durations(events.filter(name.isNotNull()))
    runs = runs.withColumn("overdue_at", F.timestamp_micros(F.unix_micros("started_at") + limit.cast("bigint") * 1_000_000))
    return runs.filter(F.col("ended_at").isNull() | (F.col("ended_at") > F.col("overdue_at"))).select(
        "pipeline_name", "start_event_id", "started_at", "overdue_at")


def failure_causes(events: DataFrame) -> DataFrame:
    """Failures grouped by their error text, in which quoted names and numbers count as equal."""
    failed = distinct_events(events.filter((F.col("logger") == MONITORING) & (F.col("pipeline_status") == "Failed")),
                             ["event_id", "ts", "message", "pipeline_name", "error_details"])
    error = F.when(F.col("message").contains("failed: "), F.expr("substr(message, instr(message, 'failed: ') + 8)")).otherwise(F.col("message"))
    cause = F.regexp_replace(F.regexp_replace(error, "`[^`]*`", "#"), "[0-9]+", "#")
    newest = F.max(F.struct("ts", "event_id", "error_details")).alias("newest")
    # Counting per pipeline first keeps the distinct count free of a second shuffle of the failures.
    counts = failed.groupBy(cause.alias("cause"), "pipeline_name").agg(F.count(F.lit(1)).alias("n"), F.min("ts").alias("first"), newest)
    return counts.groupBy("cause").agg(
        F.sum("n").alias("failure_count"), F.count("pipeline_name").alias("pipeline_count"), F.min("first").alias("first_failed_at"),
        F.max("newest").alias("newest")).select(
        "cause", "failure_count", "pipeline_count", "first_failed_at", F.col("newest.ts").alias("last_failed_at"),
        F.col("newest.event_id").alias("last_event_id"), F.col("newest.error_details").alias("error_details"))


SKETCH_SIZE = 1000  # keeps ranks right to about 0.3 percent, also after merging


def duration_sketches(runs: DataFrame) -> DataFrame:
    """Per pipeline and date of the end: the number of finished runs, the longest, and a sketch of all durations."""
    finished = runs.filter(F.col("duration_seconds").isNotNull() & F.col("pipeline_name").isNotNull())
    return finished.groupBy("pipeline_name", utc_date("ended_at").alias("day")).agg(
        F.count(F.lit(1)).alias("finished"), F.max("duration_seconds").alias("max_seconds"),
        F.kll_sketch_agg_double("duration_seconds", F.lit(SKETCH_SIZE)).alias("sketch"))


def durations_over(sketches: DataFrame, keys: list[str]) -> DataFrame:
    """Count, median, 95th percentile and maximum of the durations that some sketches stand for, merged by ``keys``."""
    merged = sketches.groupBy(*keys).agg(F.sum("finished").alias("finished"), F.max("max_seconds").alias("max_seconds"),
                                         F.kll_merge_agg_double("sketch", F.lit(SKETCH_SIZE)).alias("sketch"))
    return merged.select(*keys, "finished", *[F.kll_sketch_get_quantile_double("sketch", F.lit(p)).alias(name) for p, name in ((0.5, "p50"), (0.95, "p95"))],
                         "max_seconds")


def duration_trend(sketches: DataFrame, days: int) -> DataFrame:
    """For every date on which a pipeline finished runs: its durations over the ``days`` dates that end then."""
    covered = F.explode(F.sequence("day", F.date_add("day", days - 1)))
    spread = sketches.withColumn("on", covered).join(
        sketches.select("pipeline_name", F.col("day").alias("on")), ["pipeline_name", "on"], "left_semi").drop("day").withColumnRenamed("on", "day")
    return durations_over(spread, ["pipeline_name", "day"])


def run_durations(events: DataFrame, chunk: str = "1 hour") -> DataFrame:
    """Pair each start with the next lifecycle event of its pipeline.

    A Success or Failed next event ends the run; another start or nothing leaves
    the end columns NULL. Ends without a start right before them give no row.
    """
    life = distinct_events(lifecycle_events(events), ["event_id", "ts", "pipeline_name", "pipeline_status"])
    seq = with_next_in_sequence(life, "pipeline_name", "ts", "event_id", ["event_id", "ts", "pipeline_status"],
                                chunk=chunk)
    ends = F.col("next_pipeline_status").isin("Success", "Failed")
    starts = seq.filter(F.col("pipeline_status") == "Started")
    return starts.select(
        "pipeline_name",
        F.col("event_id").alias("start_event_id"),
        F.col("ts").alias("started_at"),
        F.when(ends, F.col("next_event_id")).alias("end_event_id"),
        F.when(ends, F.col("next_ts")).alias("ended_at"),
        F.when(ends, F.col("next_pipeline_status")).alias("end_status"),
        F.when(ends, (F.unix_micros("next_ts") - F.unix_micros("ts")) / F.lit(1_000_000.0)).alias(
            "duration_seconds"),
    )


def latest_status(events: DataFrame) -> DataFrame:
    """Most recent lifecycle event per pipeline (greatest ts, then event_id).

    A max over a struct aggregates map-side, so copies and hot pipelines are cheap.
    """
    life = lifecycle_events(events, require_pipeline=True)
    latest = life.groupBy("pipeline_name").agg(F.max(F.struct("ts", "event_id", "pipeline_status")).alias("__l"))
    return latest.select("pipeline_name", F.col("__l.pipeline_status").alias("status"),
                         F.col("__l.ts").alias("ts"), F.col("__l.event_id").alias("event_id"))


ALERT_COLORS = {"started": "0078d4", "success": "36c5f0", "failed": "e74c3c", "quality": "e74c3c",
                "model": "0078d4"}


ALERT_INPUT = ["event_id", "ts", "message", "pipeline_name", "pipeline_status"]


def alert_feed(events: DataFrame) -> DataFrame:
    """One alert per start, success, failure, failed quality check and model-metrics event."""
    mon = events.filter(F.col("logger") == MONITORING)
    return alert_rows(distinct_events(mon, ALERT_INPUT))


def alert_rows(mon: DataFrame) -> DataFrame:
    """Alerts of monitoring events that are already one row per event_id (batch or stream)."""
    msg, status, p = F.col("message"), F.col("pipeline_status"), F.col("pipeline_name")
    quality_failed = msg.rlike(QUALITY_RE) & (F.regexp_extract(msg, QUALITY_RE, 2) == "FAILED")
    kind = (F.when(status == "Started", F.lit("started"))
            .when(status == "Success", F.lit("success"))
            .when(status == "Failed", F.lit("failed"))
            .when(quality_failed, F.lit("quality"))
            .when(msg.rlike(MODEL_RE), F.lit("model")))
    alerts = mon.withColumn("alert_type", kind).filter(F.col("alert_type").isNotNull())
    t = F.col("alert_type")
    table = F.regexp_extract(msg, QUALITY_RE, 1)
    model = F.regexp_extract(msg, MODEL_RE, 1)
    error = F.when(msg.contains("failed: "), F.expr("substr(message, instr(message, 'failed: ') + 8)"))
    title = (F.when(t == "started", F.concat(F.lit("Pipeline Started: "), p))
             .when(t == "success", F.concat(F.lit("Pipeline Success: "), p))
             .when(t == "failed", F.concat(F.lit("Pipeline Failed: "), p))
             .when(t == "quality", F.concat(F.lit("Data Quality Alert: "), table))
             .otherwise(F.concat(F.lit("Model Metrics: "), model)))
    color = F.when(t.isin("started", "model"), F.lit("0078d4")).when(t == "success", F.lit("36c5f0")).otherwise(
        F.lit("e74c3c"))
    facts = (F.when(t.isin("started", "success"), F.create_map(F.lit("Pipeline"), p, F.lit("Status"), status))
             .when(t == "failed", F.create_map(F.lit("Pipeline"), p, F.lit("Status"), status, F.lit("Error"), error))
             .when(t == "quality", F.create_map(F.lit("Table"), table, F.lit("Status"), F.lit("FAILED")))
             .otherwise(F.create_map(F.lit("Model"), model)))
    return alerts.select("event_id", "ts", "alert_type", title.alias("title"), color.alias("color"),
                         facts.alias("facts"))


DEFAULT_AS_OF = datetime(2026, 5, 1, tzinfo=timezone.utc)


def retain_logs(events: DataFrame, as_of: datetime = DEFAULT_AS_OF, warm: str = "2 days",
                expire: str = "30 days") -> DataFrame:
    """Tag events hot (age < warm) or warm (< expire) and drop the expired ones."""
    age = F.lit(int(as_of.timestamp() * 1_000_000)) - F.unix_micros(F.col("ts"))
    tier = (F.when(age < interval_micros(warm), F.lit("hot"))
            .when(age < interval_micros(expire), F.lit("warm")))
    oldest = F.lit(as_of - timedelta(microseconds=interval_micros(expire)))  # a plain comparison, so that the scan can skip files
    return events.filter(F.col("ts") > oldest).withColumn("tier", tier)


def date_tier(day: str, as_of: datetime, warm: str = "2 days", expire: str = "30 days") -> Column:
    """'hot', 'warm' or 'expired' by the time since the midnight that ends a UTC date."""
    age = F.lit(int(as_of.timestamp() * 1_000_000)) - (F.unix_date(day) + 1).cast("bigint") * MICROS_PER_DAY
    return F.when(age >= interval_micros(expire), "expired").when(age >= interval_micros(warm), "warm").otherwise("hot")


KEYWORD_FIELDS = ["level", "logger", "pipeline_name", "pipeline_status", "table_name", "metric_name",
                  "environment", "host", "application"]
TEXT_FIELDS = ["message", "error_details"]


def search_logs(events: DataFrame, field: str = "message", query: str = "timeout executor") -> DataFrame:
    """Exact match on a keyword field, any-token match on a text field; no score."""
    if field in KEYWORD_FIELDS:
        cond = F.col(field) == F.lit(query)
    elif field in TEXT_FIELDS:
        cond = any_token_matches(field, [query])
    else:
        raise ValueError(f"unknown search field {field!r}")
    hits = events.filter(F.coalesce(cond, F.lit(False)))
    return distinct_events(hits, ["event_id", "ts", "level", "pipeline_name", "message"])


def recent_logs(events: DataFrame, n: int = 10,
                cols: tuple[str, ...] = ("event_id", "ts", "level", "logger", "pipeline_name", "message")) -> DataFrame:
    """The ``n`` newest distinct events (ts, then event_id, descending).

    Only the 16-byte (ts, event_id) keys are deduplicated and ranked; the full rows
    are fetched back for the ``n`` winners through a broadcast of ``n`` keys.
    """
    keys = events.select("ts", "event_id").distinct().orderBy(F.desc("ts"), F.desc("event_id")).limit(n)
    rows = events.select(*cols).join(F.broadcast(keys), ["ts", "event_id"], "left_semi")
    return distinct_events(rows, list(cols))


def daily_run_summary(events: DataFrame) -> DataFrame:
    """Per pipeline and UTC day: starts, successes, failures and mean reported execution time."""
    life = distinct_events(lifecycle_events(events, require_pipeline=True),
                           ["event_id", "ts", "pipeline_name", "pipeline_status", "execution_time_seconds"])
    s = F.col("pipeline_status")
    return life.groupBy("pipeline_name", utc_date("ts").alias("day")).agg(
        F.count_if(s == "Started").alias("started"),
        F.count_if(s == "Success").alias("succeeded"),
        F.count_if(s == "Failed").alias("failed"),
        F.avg(F.when(s == "Success", F.col("execution_time_seconds"))).alias("mean_execution_seconds"))


def top_terms(df: DataFrame, parent: list[str], term: str, metric: str, k: int,
              metric_desc: bool = True) -> DataFrame:
    """Top ``k`` terms by a metric inside each parent bucket (or globally), ties by term.

    ``row_number() <= k`` lets Spark insert a partial group limit before the shuffle.
    """
    order = [F.col(metric).desc() if metric_desc else F.col(metric).asc(), F.col(term).asc()]
    if not parent:
        return df.filter(F.col(term).isNotNull()).orderBy(*order).limit(k)
    w = Window.partitionBy(*parent).orderBy(*order)
    ranked = df.filter(F.col(term).isNotNull()).withColumn("__rn", F.row_number().over(w))
    return ranked.filter(F.col("__rn") <= k).drop("__rn")


def status_overview(events: DataFrame, k: int = 10) -> DataFrame:
    """Monitoring events per pipeline status, the ``k`` most frequent statuses."""
    mon = events.filter((F.col("logger") == MONITORING) & F.col("pipeline_status").isNotNull())
    counts = distinct_events(mon, ["event_id", "pipeline_status"]).groupBy("pipeline_status").agg(
        F.count(F.lit(1)).alias("event_count"))
    return top_terms(counts, [], "pipeline_status", "event_count", k)


def _bucketed_counts(events: DataFrame, cond: Column, term: str, interval: str, k: int) -> DataFrame:
    selected = events.filter(cond & F.col(term).isNotNull())
    counts = distinct_events(selected, ["event_id", "ts", term]).groupBy(
        bucket_start("ts", interval).alias("bucket_start"), term).agg(F.count(F.lit(1)).alias("event_count"))
    return top_terms(counts, ["bucket_start"], term, "event_count", k)


def quality_timeline(events: DataFrame, interval: str = "1 day", k: int = 5) -> DataFrame:
    """Quality-check messages per time bucket for the ``k`` most active tables of each bucket."""
    return _bucketed_counts(events, any_token_matches("message", ["data", "quality", "check"]), "table_name",
                            interval, k)


def run_steps(events: DataFrame) -> DataFrame:
    """Messages about the start or completion of a pipeline."""
    return events.filter(any_token_matches("message", ["started", "completed"]) & F.col("pipeline_name").isNotNull()).select("event_id", "ts", "pipeline_name")


def execution_timeline(events: DataFrame, interval: str = "1 day", k: int = 10) -> DataFrame:
    """Start and completion messages per time bucket for the ``k`` most active pipelines."""
    return _bucketed_counts(events, any_token_matches("message", ["started", "completed"]), "pipeline_name",
                            interval, k)


def metric_trend(events: DataFrame, interval: str = "1 day", k: int = 10) -> DataFrame:
    """Mean metric value per bucket and name; the ``k`` names with the highest mean per bucket."""
    cond = ((F.col("logger") == METRICS) & F.col("metric_name").isNotNull() & F.col("metric_value").isNotNull()
            & ~F.isnan("metric_value"))
    sel = distinct_events(events.filter(cond), ["event_id", "ts", "metric_name", "metric_value"])
    agg = sel.groupBy(bucket_start("ts", interval).alias("bucket_start"), "metric_name").agg(
        F.avg("metric_value").alias("avg_value"), F.count(F.lit(1)).alias("event_count"))
    return top_terms(agg, ["bucket_start"], "metric_name", "avg_value", k)


def error_breakdown(events: DataFrame, k_pipelines: int = 10, k_levels: int = 5) -> DataFrame:
    """ERROR and WARN events: the pipelines with most of them, split by level."""
    cond = F.col("level").isin("ERROR", "WARN", "WARNING") & F.col("pipeline_name").isNotNull()
    sel = distinct_events(events.filter(cond), ["event_id", "pipeline_name", "level"])
    counts = sel.groupBy("pipeline_name", normalise_level(F.col("level")).alias("level")).agg(
        F.count(F.lit(1)).alias("event_count"))
    totals = counts.groupBy("pipeline_name").agg(F.sum("event_count").alias("pipeline_total"))
    top = top_terms(totals, [], "pipeline_name", "pipeline_total", k_pipelines)
    # ``top`` holds at most k_pipelines rows, so broadcasting it is bounded by construction.
    kept = counts.join(F.broadcast(top), "pipeline_name")
    return top_terms(kept, ["pipeline_name"], "level", "event_count", k_levels).select(
        "pipeline_name", "level", "event_count", "pipeline_total")


def quality_failure_counts(events: DataFrame) -> DataFrame:
    """Per checked table: checks run, failures, failure rate, last check and last failure."""
    q = events.filter(F.col("message").rlike(QUALITY_RE))
    q = distinct_events(q, ["event_id", "ts", "message"]).withColumns({
        "table_name": F.regexp_extract("message", QUALITY_RE, 1),
        "__failed": F.regexp_extract("message", QUALITY_RE, 2) == "FAILED",
    })
    return q.groupBy("table_name").agg(
        F.count(F.lit(1)).alias("checks"), F.count_if("__failed").alias("failed"),
        (F.count_if("__failed") / F.count(F.lit(1))).alias("failure_rate"),
        F.max("ts").alias("last_checked_at"), F.max(F.when(F.col("__failed"), F.col("ts"))).alias("last_failed_at"))
