"""Bronze, silver and gold from newly delivered batches only."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.operators.quality import bronze_quality_report, gold_quality_report, silver_quality_report
from tierline.operators.refine import clean_measurements
from tierline.plans.layers import BRONZE_TABLE, GOLD_COLUMNS, GOLD_TABLE, SILVER_TABLE, GatePolicy, gate, unloaded_batches
from tierline.plans.monitor import RunMonitor, tracked
from tierline.session import Lakehouse, materialize, new_run_id
from tierline.sources.schemas import LABEL, MEASUREMENTS, SPECIMENS
from tierline.sources.sinks import append_batches, last_write, loaded_batches, read_batches, read_current, table_exists, write_overwrite

PIPELINE = "incremental_layer_refresh"
#: Per batch and class: the sum of each measurement and the number of rows. Means follow from these without the rows.
SUMMARIES = ", ".join([f"{LABEL} string", *[f"sum_{m} double" for m in MEASUREMENTS], "count_records bigint", "batch_id string"])


def batch_summaries(silver: DataFrame, batches: DataFrame) -> DataFrame:
    """Sums and counts per batch and class, and for each batch a row of zeros, which shows that it was seen."""
    sums = silver.groupBy(LABEL, "batch_id").agg(*[F.sum(m).alias(f"sum_{m}") for m in MEASUREMENTS], F.count(F.lit(1)).alias("count_records"))
    seen = batches.select(F.lit(None).cast("string").alias(LABEL), *[F.lit(0.0).alias(f"sum_{m}") for m in MEASUREMENTS],
                          F.lit(0).cast("bigint").alias("count_records"), "batch_id")
    return sums.unionByName(seen)


def merged_summary(summaries: DataFrame) -> DataFrame:
    """The gold rows that the summaries of all batches add up to."""
    totals = summaries.filter(F.col("count_records") > 0).groupBy(LABEL).agg(
        *[F.sum(f"sum_{m}").alias(f"sum_{m}") for m in MEASUREMENTS], F.sum("count_records").alias("count_records"))
    return totals.select(LABEL, *[(F.col(f"sum_{m}") / F.col("count_records")).alias(f"avg_{m}") for m in MEASUREMENTS], "count_records")


def refresh_new_batches(spark: SparkSession, raw: DataFrame, lakehouse: Lakehouse, policy: GatePolicy = GatePolicy(),
                        monitor: RunMonitor | None = None) -> DataFrame:
    """Bring all layers up to date with the batches that they lack; returns the published gold rows.

    Every layer takes what the one before it has and itself has not, so a run goes on where an
    earlier one has stopped. Gold stays as it is while it fails its gate or nothing is new.
    """
    monitor, run_id = monitor or RunMonitor(spark, lakehouse), new_run_id()
    bronze, silver, summary, gold = (lakehouse.table(f"batched_{name}") for name in ("bronze", "silver", "summaries", "gold"))
    with tracked(monitor, PIPELINE) as run:
        fresh = unloaded_batches(raw.select(*SPECIMENS.fieldNames()), bronze)
        if not fresh.isEmpty():
            gate(bronze_quality_report(fresh, row_bounds=policy.bronze_rows, content_severity=policy.sample_severity), lakehouse, "bronze", BRONZE_TABLE, monitor, run_id, PIPELINE)
            append_batches(fresh, bronze, "batch_id")

        waiting = read_batches(spark, bronze, "batch_id", SPECIMENS, seen=loaded_batches(spark, summary, "batch_id"))
        batches = materialize(waiting.select("batch_id").distinct(), "waiting-batches")
        if not batches.isEmpty():
            clean = materialize(clean_measurements(waiting), "clean-batches")
            # One batch may hold few sound rows, so the least number of rows is not asked of it.
            gate(silver_quality_report(clean, min_rows=0), lakehouse, "silver", SILVER_TABLE, monitor, run_id, PIPELINE)
            append_batches(clean, silver, "batch_id")
            append_batches(batch_summaries(clean, batches), summary, "batch_id")

        if not table_exists(spark, gold) or last_write(spark, gold) < last_write(spark, summary):
            rows = materialize(merged_summary(read_batches(spark, summary, "batch_id", SUMMARIES)).select(*GOLD_COLUMNS), "merged-gold")
            report = gold_quality_report(rows, required=policy.gold_classes, size_severity=policy.sample_severity)
            gate(report, lakehouse, "gold", GOLD_TABLE, monitor, run_id, PIPELINE)
            write_overwrite(rows, gold)
        published = read_current(spark, gold)
        run.record_count = published.agg(F.sum("count_records")).first()[0]
    return published
