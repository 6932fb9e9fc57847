"""Run events a job emits, in the same shape as the stored run log.

Each event is appended as one row to ``<lakehouse>/run_log`` (partitioned by UTC
event date) and sent to the Python logger, so the run-log analytics in
``tierline.operators.runlog`` work on our own jobs as well as on imported logs.
"""

from __future__ import annotations

import logging
import socket
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.functions import utc_date
from tierline.session import Lakehouse
from tierline.sources.schemas import LOG_EVENTS
from tierline.sources.sinks import append_rows

MONITORING_LOGGER = "app.monitoring"
METRICS_LOGGER = "app.metrics"


def _now() -> datetime:
    return datetime.now(timezone.utc)


class RunMonitor:
    """Lifecycle, quality and metric events of one application."""

    def __init__(self, spark: SparkSession, lakehouse: Lakehouse, application: str = "tierline",
                 environment: str | None = None, persist: bool = True):
        self.spark = spark
        self.lakehouse = lakehouse
        self.application = application
        self.environment = environment
        self.persist = persist
        self.host = socket.gethostname()
        self.log = logging.getLogger(MONITORING_LOGGER)
        self.metrics_log = logging.getLogger(METRICS_LOGGER)
        self._pending: list[tuple] = []

    def _emit(self, level: str, logger: str, message: str, **fields: object) -> None:
        (self.metrics_log if logger == METRICS_LOGGER else self.log).log(
            logging.WARNING if level == "WARN" else getattr(logging, level, logging.INFO), message)
        if not self.persist:
            return
        row = {name: None for name in LOG_EVENTS.fieldNames()}
        row.update(event_id=uuid.uuid4().int >> 65, ts=_now(), level=level, logger=logger, message=message,
                   environment=self.environment, host=self.host, application=self.application)
        row.update(fields)
        self._pending.append(tuple(row[n] for n in LOG_EVENTS.fieldNames()))

    def flush(self) -> DataFrame | None:
        """Append the pending events to the run log in one small write; returns them."""
        if not self._pending:
            return None
        rows, self._pending = self._pending, []
        df = self.spark.createDataFrame(rows, LOG_EVENTS)
        append_rows(df.withColumn("event_date", utc_date(F.col("ts"))), self.lakehouse.run_log, ["event_date"])
        return df

    def started(self, pipeline: str) -> None:
        self._emit("INFO", MONITORING_LOGGER, f"Pipeline {pipeline} started",
                   pipeline_name=pipeline, pipeline_status="Started")
        self.flush()

    def succeeded(self, pipeline: str, execution_time_seconds: float | None = None,
                  record_count: int | None = None) -> None:
        self._emit("INFO", MONITORING_LOGGER, f"Pipeline {pipeline} completed successfully",
                   pipeline_name=pipeline, pipeline_status="Success",
                   execution_time_seconds=execution_time_seconds, record_count=record_count)
        if execution_time_seconds is not None:
            self.metric("execution_time_seconds", execution_time_seconds, pipeline=pipeline)
        if record_count is not None:
            self.metric("record_count", float(record_count), pipeline=pipeline)

    def failed(self, pipeline: str, error: BaseException | str) -> None:
        text = f"{type(error).__name__}: {error}" if isinstance(error, BaseException) else str(error)
        self._emit("ERROR", MONITORING_LOGGER, f"Pipeline {pipeline} failed: {text}",
                   pipeline_name=pipeline, pipeline_status="Failed", error_details=text)

    def quality(self, table: str, passed: bool, pipeline: str | None = None) -> None:
        status = "PASSED" if passed else "FAILED"
        self._emit("INFO" if passed else "WARN", MONITORING_LOGGER, f"Data quality check for {table}: {status}",
                   table_name=table, pipeline_name=pipeline)

    def quality_results(self, layer: str, passed: bool, results: dict[str, int | bool]) -> DataFrame | None:
        """The verdict on a layer and the result of each check, counts also as metric values; returns the events."""
        self.flush()
        self._emit("INFO" if passed else "WARNING", MONITORING_LOGGER, f"Data quality check for {layer}: {'PASSED' if passed else 'FAILED'}", table_name=layer)
        for check, result in results.items():
            name = f"data_quality.{layer}.{check}"
            self._emit("INFO", METRICS_LOGGER, f"{name}={result}", table_name=layer, metric_name=name,
                       metric_value=None if isinstance(result, bool) else float(result))
        return self.flush()

    def model_metrics(self, model: str, metrics: dict[str, float], pipeline: str | None = None) -> None:
        self._emit("INFO", MONITORING_LOGGER, f"Model metrics logged for {model}", pipeline_name=pipeline)
        for name, value in metrics.items():
            self.metric(f"model.{model}.{name}", value, pipeline=pipeline)

    def promoted(self, model: str, version: int, stage: str) -> None:
        self._emit("INFO", MONITORING_LOGGER, f"Model {model} version {version} moved to {stage}")

    def metric(self, key: str, value: float, pipeline: str | None = None, table: str | None = None) -> None:
        self._emit("INFO", METRICS_LOGGER, f"{key}={value}", pipeline_name=pipeline, table_name=table,
                   metric_name=key, metric_value=float(value))


class tracked:
    """Context manager: a started event, then success (with elapsed seconds) or failure."""

    def __init__(self, monitor: RunMonitor, pipeline: str):
        self.monitor = monitor
        self.pipeline = pipeline
        self.record_count: int | None = None
        self.problem: str | None = None  # set by a job that ends in order but could not publish

    def __enter__(self) -> "tracked":
        self.start = _now()
        self.monitor.started(self.pipeline)
        return self

    def __exit__(self, exc_type, exc, tb) -> bool:
        if exc is None and self.problem:
            self.monitor.failed(self.pipeline, self.problem)
        elif exc is None:
            elapsed = (_now() - self.start).total_seconds()
            self.monitor.succeeded(self.pipeline, elapsed, self.record_count)
        else:
            self.monitor.failed(self.pipeline, exc)
        self.monitor.flush()
        return False
