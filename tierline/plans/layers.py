"""Bronze -> silver -> gold refinement, each layer gated by its quality report.

Order inside every layer job: write the new rows, which also measures them, write the
quality report, and only then let the rows replace the published table. A failed gate
leaves the published table untouched and raises after the report is written.
Reruns on the same input produce the same tables (plain overwrite by path).
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tierline.functions import any_of, utc_date
from tierline.operators.profile import group_summary
from tierline.operators.quality import (
    BRONZE_ROW_BOUNDS,
    ERROR,
    EXPECTED_CLASSES,
    WARN,
    bronze_quality_report,
    gold_quality_report,
    observed_totals,
    silver_quality_report,
    verdict_of,
)
from tierline.operators.refine import (clean_label, clean_measurements, latest_versions, rejection_reasons, row_quality_score, stamp_lineage,
                                       version_history)
from tierline.plans.monitor import RunMonitor, tracked
from tierline.session import Lakehouse, materialize, new_run_id
from tierline.sources.schemas import LABEL, MEASUREMENTS, SPECIMEN_COLUMNS, SPECIMENS
from tierline.sources.sinks import (append_batches, append_unseen, loaded_batches, publish_name, read_batches, read_current, table_exists, write_overwrite,
                                    write_pending, write_snapshot)
from tierline.sources.tables import ingest, read_text_records, stored_columns

BRONZE_TABLE = "main.bronze.specimens"
SILVER_TABLE = "main.silver.specimens"
GOLD_TABLE = "main.gold.species_summary"


class QualityGateError(RuntimeError):
    """A layer's error-severity checks failed; its table was not replaced."""


@dataclass(frozen=True)
class GatePolicy:
    """What a layer job demands before it replaces a table, and what it only warns about.

    The defaults suit deliveries of any size: bronze must be non-empty with the declared columns, silver must
    hold ``silver_min_rows`` clean rows, gold must contain every expected class with positive means. The bounds of
    a clean 150-row sample (100 to 200 rows, 3 labels, positive values, groups of 40 to 60) are
    reported as warnings. ``GatePolicy.sample()`` demands those too.
    """

    bronze_rows: tuple[int | None, int | None] = (1, None)
    silver_min_rows: int = 100
    sample_severity: str = WARN
    gold_classes: list[str] = field(default_factory=lambda: list(EXPECTED_CLASSES))

    @classmethod
    def sample(cls) -> "GatePolicy":
        return cls(bronze_rows=BRONZE_ROW_BOUNDS, sample_severity=ERROR)


@dataclass
class LayerPaths:
    lakehouse: Lakehouse

    @property
    def bronze(self) -> str:
        return self.lakehouse.table("bronze_specimens")

    @property
    def silver(self) -> str:
        return self.lakehouse.table("silver_specimens")

    @property
    def gold(self) -> str:
        return self.lakehouse.table("gold_species_summary")


def lakehouse_for_input(spark: SparkSession, data_dir: str) -> Lakehouse:
    """A lakehouse namespace of its own for each input folder, so runs over
    different inputs never share published tables, ledgers or registries."""
    base = Lakehouse.from_session(spark)
    digest = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return Lakehouse(f"{base.root}/tierline/{digest}")


def catalog_database(lakehouse: Lakehouse) -> str:
    """The catalog database that holds the names of a lakehouse namespace's tables."""
    return f"tierline_{lakehouse.root.rsplit('/', 1)[1]}"


def write_report(report: DataFrame, lakehouse: Lakehouse, layer: str, run_id: str) -> DataFrame:
    """Persist a quality report as the run's own partition and return it read back."""
    return write_snapshot(report, lakehouse.report(layer), run_id).drop("run_id")


def stored_report(report: DataFrame, lakehouse: Lakehouse, layer: str, table: str) -> DataFrame:
    """Write a quality report and log its verdict, whatever that is; returns the report."""
    written = write_report(report, lakehouse, layer, new_run_id())
    monitor = RunMonitor(report.sparkSession, lakehouse)
    monitor.quality(table, verdict_of(written))
    monitor.flush()
    return written


def gate(report: DataFrame, lakehouse: Lakehouse, layer: str, table: str, monitor: RunMonitor,
         run_id: str, pipeline: str) -> DataFrame:
    """Write the report, log the quality event and raise when the verdict is false."""
    written = write_report(report, lakehouse, layer, run_id)
    passed = verdict_of(written)
    monitor.quality(table, passed, pipeline)
    if not passed:
        failed = written.filter((F.col("severity") == ERROR) & ~F.col("passed") & (F.col("check_name") != "verdict"))
        first = failed.first()
        raise QualityGateError(f"{table} failed {failed.count()} checks of its quality gate, such as {first['check_name']}"
                               f"({first['subject']}); the report of run {run_id} in {lakehouse.report(layer)} lists them all")
    return written


def _monitor(spark: SparkSession, lakehouse: Lakehouse, monitor: RunMonitor | None) -> RunMonitor:
    return monitor or RunMonitor(spark, lakehouse)


def publish_checked(rows: DataFrame, path: str, check: Callable[[DataFrame], DataFrame]) -> tuple[DataFrame, int]:
    """Write rows once and replace the table if they pass; returns the published rows and their number.

    The write itself measures what the checks need. ``check`` gets these totals and raises if
    they fail; the written rows are then taken away and the table stays.
    """
    spark, observed = rows.sparkSession, Observation()
    pending = write_pending(rows.observe(observed, *observed_totals(LABEL, rows.columns, MEASUREMENTS)), path)
    try:
        totals = {"rows": 0, "classes": 0, "classes_with_null": 0, **observed.get}
        schema = ", ".join(f"`{name}` {'double' if name.startswith('min__') else 'bigint'}" for name in totals)
        check(spark.createDataFrame([tuple(totals.values())], schema))
    except Exception:
        pending.discard()
        raise
    return pending.publish(), totals["rows"]


def bronze_ingest(spark: SparkSession, raw_path: str, lakehouse: Lakehouse, fmt: str = "parquet",
                  policy: GatePolicy = GatePolicy(), monitor: RunMonitor | None = None,
                  run_id: str | None = None, **read_options: str) -> DataFrame:
    """Load raw deliveries with the declared schema and publish them unchanged as bronze."""
    monitor = _monitor(spark, lakehouse, monitor)
    run_id = run_id or new_run_id()
    with tracked(monitor, "bronze_ingest") as run:
        raw = ingest(spark, raw_path, fmt, SPECIMENS, **read_options)

        def check(totals: DataFrame) -> DataFrame:
            report = bronze_quality_report(raw, row_bounds=policy.bronze_rows, expected_rows=BRONZE_ROW_BOUNDS, content_severity=policy.sample_severity,
                                           stored_columns=stored_columns(spark, raw_path, fmt, **read_options), totals=totals)
            return gate(report, lakehouse, "bronze", BRONZE_TABLE, monitor, run_id, "bronze_ingest")

        bronze, run.record_count = publish_checked(raw, LayerPaths(lakehouse).bronze, check)
    return bronze


def silver_transform(spark: SparkSession, lakehouse: Lakehouse, policy: GatePolicy = GatePolicy(),
                     monitor: RunMonitor | None = None, run_id: str | None = None,
                     bronze: DataFrame | None = None) -> DataFrame:
    """Clean bronze into silver: drop incomplete rows and rows with non-positive measurements.

    ``bronze`` is what this run has published itself; otherwise the current table is read.
    """
    monitor = _monitor(spark, lakehouse, monitor)
    run_id = run_id or new_run_id()
    paths = LayerPaths(lakehouse)
    with tracked(monitor, "silver_transform") as run:
        bronze = bronze if bronze is not None else read_current(spark, paths.bronze)
        if bronze.columns != SPECIMEN_COLUMNS:
            raise QualityGateError(f"bronze columns {bronze.columns} differ from {SPECIMEN_COLUMNS}")
        silver = clean_measurements(bronze)

        def check(totals: DataFrame) -> DataFrame:
            return gate(silver_quality_report(silver, min_rows=policy.silver_min_rows, totals=totals), lakehouse, "silver", SILVER_TABLE, monitor, run_id, "silver_transform")

        published, run.record_count = publish_checked(silver, paths.silver, check)
    return published


GOLD_COLUMNS = ["species"] + [f"avg_{m}" for m in MEASUREMENTS] + ["count_records"]


def gold_aggregate(spark: SparkSession, lakehouse: Lakehouse, policy: GatePolicy = GatePolicy(),
                   monitor: RunMonitor | None = None, run_id: str | None = None,
                   lineage_at: datetime | None = None, source_table: str = SILVER_TABLE,
                   silver: DataFrame | None = None) -> DataFrame:
    """Mean of each measurement and the record count per species, published as gold.

    With ``lineage_at`` the returned rows also have the lineage columns (sample_count,
    aggregation_timestamp, source_table); the table keeps its own columns.
    """
    monitor = _monitor(spark, lakehouse, monitor)
    run_id = run_id or new_run_id()
    paths = LayerPaths(lakehouse)
    with tracked(monitor, "gold_aggregate"):
        silver = silver if silver is not None else read_current(spark, paths.silver)
        # One row per label, materialised so the report and the publish do not re-aggregate silver.
        gold = materialize(group_summary(silver, LABEL, MEASUREMENTS).select(*GOLD_COLUMNS), "gold")
        report = gold_quality_report(gold, required=policy.gold_classes, size_severity=policy.sample_severity)
        gate(report, lakehouse, "gold", GOLD_TABLE, monitor, run_id, "gold_aggregate")
        published = write_overwrite(gold, paths.gold)
    return published if lineage_at is None else with_lineage(published, lineage_at, source_table)


def with_lineage(gold: DataFrame, at: datetime, source_table: str = SILVER_TABLE) -> DataFrame:
    """Gold rows plus sample_count, aggregation_timestamp and source_table."""
    stamped = stamp_lineage(gold.withColumn("sample_count", F.col("count_records")), "gold",
                            source=source_table, at=at)
    return stamped.select(*GOLD_COLUMNS, "sample_count", "aggregation_timestamp", "source_table")


def layered_refresh(spark: SparkSession, raw_path: str, lakehouse: Lakehouse, policy: GatePolicy = GatePolicy(),
                    monitor: RunMonitor | None = None, lineage_at: datetime | None = None) -> DataFrame:
    """Refresh bronze, silver and gold in order; a failed gate stops the later layers."""
    monitor = _monitor(spark, lakehouse, monitor)
    run_id = new_run_id()
    bronze = bronze_ingest(spark, raw_path, lakehouse, policy=policy, monitor=monitor, run_id=run_id)
    silver = silver_transform(spark, lakehouse, policy=policy, monitor=monitor, run_id=run_id, bronze=bronze)
    return gold_aggregate(spark, lakehouse, policy=policy, monitor=monitor, run_id=run_id, lineage_at=lineage_at,
                          silver=silver)


def unloaded_batches(raw: DataFrame, path: str) -> DataFrame:
    """The rows of delivery batches that a table lacks."""
    if not table_exists(raw.sparkSession, path):
        return raw
    return raw.join(loaded_batches(raw.sparkSession, path, "batch_id"), "batch_id", "left_anti").select(*raw.columns)


def incremental_bronze_append(spark: SparkSession, raw: DataFrame, lakehouse: Lakehouse,
                              table: str = "bronze_incremental") -> DataFrame:
    """Append only delivery batches not loaded before; returns the table, in which every batch occurs once.

    All batches of a call land in one write, which counts once it is complete, so a run that stops half-way has loaded nothing.
    """
    path = lakehouse.table(table)
    append_batches(unloaded_batches(raw.select(*SPECIMEN_COLUMNS), path), path, "batch_id")
    return read_batches(spark, path, "batch_id", SPECIMENS)


def stored_deliveries(deliveries: DataFrame, lakehouse: Lakehouse, table: str) -> DataFrame:
    """Keep every delivery of a sample once; returns all that were ever stored."""
    dated = deliveries.select(*SPECIMEN_COLUMNS).dropDuplicates(["sample_id", "batch_id"]).withColumn("delivered_on", utc_date("ingested_at"))
    return append_unseen(dated, lakehouse.table(table), ["sample_id", "batch_id"], "delivered_on").select(*SPECIMEN_COLUMNS)


def specimen_upsert(spark: SparkSession, deliveries: DataFrame, lakehouse: Lakehouse,
                    table: str = "specimen_deliveries") -> DataFrame:
    """Merge deliveries into the stored ones; returns the current table with one row per sample.

    The latest delivery wins: greatest ingested_at, then greatest batch_id. Deliveries are only added and the choice is
    made on reading, so the order of merges, repeated batches and merges at the same time do not matter.
    """
    return latest_versions(stored_deliveries(deliveries, lakehouse, table), "sample_id", ["ingested_at", "batch_id"])


def specimen_history(deliveries: DataFrame, lakehouse: Lakehouse, table: str = "specimen_deliveries") -> DataFrame:
    """All versions of every sample with the time each was valid.

    Validity follows from the stored deliveries, so a batch that arrives late takes its place by
    time without any stored row being changed.
    """
    return version_history(stored_deliveries(deliveries, lakehouse, table), "sample_id", "ingested_at", "batch_id")


def curated_species_summary(deliveries: DataFrame, lakehouse: Lakehouse, monitor: RunMonitor | None = None) -> DataFrame:
    """Mean measurements per species over each sample's newest row, with labels cleaned.

    Publishes the accepted rows, the quarantined ones with their reasons, and the summary. The
    published summary is only replaced if every expected class is present.
    """
    with tracked(_monitor(deliveries.sparkSession, lakehouse, monitor), "curated_species_summary") as run:
        current = latest_versions(deliveries, "sample_id", ["ingested_at", "batch_id"]).withColumn(LABEL, clean_label(LABEL))
        judged = materialize(current.withColumn("reasons", rejection_reasons(MEASUREMENTS, LABEL, EXPECTED_CLASSES)), "judged-specimens")
        accepted = write_overwrite(judged.filter(F.size("reasons") == 0).drop("reasons"), lakehouse.table("curated_specimens"))
        write_overwrite(judged.filter(F.size("reasons") > 0), lakehouse.table("quarantined_specimens"))
        summary = materialize(group_summary(accepted, LABEL, MEASUREMENTS).select(*GOLD_COLUMNS), "curated-summary")
        missing = set(EXPECTED_CLASSES) - {r[LABEL] for r in summary.select(LABEL).collect()}  # three rows at most
        if missing:
            run.problem = f"no accepted rows of {', '.join(sorted(missing))}; the published summary stays"
        else:
            write_overwrite(summary, lakehouse.table("curated_species_summary"))
    return summary


def publish_named_tables(spark: SparkSession, raw_path: str, lakehouse: Lakehouse, database: str,
                         policy: GatePolicy = GatePolicy()) -> dict[str, str]:
    """Refresh the layers and give each its name in the catalog once it has passed its gate; returns layer to name."""
    monitor, paths = RunMonitor(spark, lakehouse), LayerPaths(lakehouse)
    names = {layer: f"{database}.{layer}_{kind}" for layer, kind in (("bronze", "specimens"), ("silver", "specimens"), ("gold", "species_summary"))}
    bronze = bronze_ingest(spark, raw_path, lakehouse, policy=policy, monitor=monitor)
    publish_name(spark, paths.bronze, names["bronze"])
    silver = silver_transform(spark, lakehouse, policy=policy, monitor=monitor, bronze=bronze)
    publish_name(spark, paths.silver, names["silver"])
    gold_aggregate(spark, lakehouse, policy=policy, monitor=monitor, silver=silver)
    publish_name(spark, paths.gold, names["gold"])
    return names


def log_quality_checks(report: DataFrame, monitor: RunMonitor, layer: str = "bronze") -> DataFrame:
    """Write a layer's quality report to the run log: one verdict and one event per kind of check; returns the events."""
    rows = report.collect()  # one row per check and column

    def passed(*checks: str) -> bool:
        return all(r["passed"] for r in rows if r["check_name"] in checks)

    def observed(check: str) -> int:
        return int(next(r["observed"] for r in rows if r["check_name"] == check))

    return monitor.quality_results(layer, passed("verdict"), {
        "record_count": observed("row_count"), "species_count": observed("class_count"), "null_checks_passed": passed("null_count"),
        "schema_valid": passed("exact_columns"), "positive_values": passed("min_positive")})


def delivery_lineage(deliveries: DataFrame, lakehouse: Lakehouse, at: datetime) -> DataFrame:
    """Publish bronze and silver with their lineage columns; what became of the rows of each delivery.

    Bronze says when a row arrived, from where and in which batch, silver also when it was processed and its quality score.
    """
    scored = row_quality_score(deliveries.withColumnRenamed("ingested_at", "ingestion_timestamp"))
    missing = any_of([F.col(c).isNull() for c in scored.columns] + [F.isnan(m) for m in MEASUREMENTS])
    low = any_of([F.col(m) <= 0 for m in MEASUREMENTS])
    judged = scored.withColumn("outcome", F.when(missing, "incomplete").when(low, "nonpositive").otherwise("silver"))
    bronze = write_overwrite(judged, lakehouse.table("bronze_with_lineage"))
    processed = F.lit(at).cast("timestamp").alias("processed_timestamp")
    write_overwrite(bronze.filter("outcome = 'silver'").select(*scored.columns, processed), lakehouse.table("silver_with_lineage"))
    outcome = F.col("outcome")
    return bronze.groupBy("batch_id", "source", "ingestion_timestamp").agg(
        F.count(F.lit(1)).alias("bronze_rows"), F.count_if(outcome == "silver").alias("silver_rows"), F.count_if(outcome == "incomplete").alias("incomplete_rows"),
        F.count_if(outcome == "nonpositive").alias("nonpositive_rows"), F.avg("quality_score").alias("quality_score")).withColumn("processed_timestamp", processed)


def text_delivery_ingest(spark: SparkSession, path: str, fmt: str, lakehouse: Lakehouse, monitor: RunMonitor | None = None) -> DataFrame:
    """Load text deliveries: sound rows go to bronze, broken records with their text and file to quarantine; returns both."""
    with tracked(_monitor(spark, lakehouse, monitor), "text_delivery_ingest") as run:
        table = lakehouse.table("text_deliveries")
        records = write_overwrite(read_text_records(spark, path, fmt, SPECIMENS), table)
        sound, broken = F.col("broken_text").isNull(), F.col("broken_text").isNotNull()
        write_overwrite(records.filter(sound).select(*SPECIMEN_COLUMNS), lakehouse.table("bronze_text_deliveries"))
        write_overwrite(records.filter(broken).select("broken_text", "file"), lakehouse.table("quarantined_deliveries"))
        counts = records.agg(F.count_if(sound).alias("sound"), F.count_if(broken).alias("broken")).first()
        for name in ("sound", "broken"):
            run.monitor.metric(f"{name}_records", float(counts[name]), pipeline=run.pipeline)
        run.record_count = counts["sound"]
    return records.select(*SPECIMEN_COLUMNS, "broken_text")
