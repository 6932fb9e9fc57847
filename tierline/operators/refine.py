"""Row-level refinement: projections, cleaning filters, lineage stamps and row scores."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierline.functions import all_of, is_positive
from tierline.sources.schemas import LABEL, MEASUREMENTS


def silver_condition(measurements: list[str] = MEASUREMENTS, columns: list[str] | None = None) -> Column:
    """The silver rule as one filter predicate: no NULL anywhere, no NaN, every measurement > 0.

    Written without ``coalesce`` (a NULL comparison already drops the row in a
    filter) so that ``IS NOT NULL`` and ``> 0`` are pushed down to the Parquet scan.
    """
    cols = columns or []
    complete = [F.col(c).isNotNull() for c in cols if c not in measurements]
    positive = [(F.col(m) > 0) & ~F.isnan(m) for m in measurements]
    return all_of(complete + positive)


def clean_measurements(df: DataFrame, measurements: list[str] = MEASUREMENTS) -> DataFrame:
    """Silver rule: drop incomplete rows, then rows with a non-positive measurement.

    Written as one filter so the predicates reach the Parquet scan together; labels
    are kept exactly as stored and nothing is deduplicated.
    """
    return df.filter(silver_condition(measurements, df.columns))


def row_rules(measurements: list[str] = MEASUREMENTS, label: str = LABEL) -> list[Column]:
    """One boolean per row rule: each measurement present and positive, the label present."""
    return [is_positive(m) for m in measurements] + [F.col(label).isNotNull()]


def row_quality_score(df: DataFrame, rules: list[Column] | None = None, name: str = "quality_score") -> DataFrame:
    """Share of the row rules a row passes, in [0, 1]."""
    rules = rules if rules is not None else row_rules()
    passed = sum((F.when(r, 1).otherwise(0) for r in rules), F.lit(0))
    return df.withColumn(name, passed.cast("double") / F.lit(float(len(rules))))


def stamp_lineage(df: DataFrame, layer: str, source: str | None = None, batch_id: str | None = None,
                  at: datetime | None = None) -> DataFrame:
    """Add the documented lineage columns of a layer (source, batch and per-layer time)."""
    time_col = {"bronze": "ingestion_timestamp", "silver": "processed_timestamp",
                "gold": "aggregation_timestamp"}.get(layer, f"{layer}_timestamp")
    cols: dict[str, Column] = {}
    if source is not None:
        cols["source_table" if layer == "gold" else "source"] = F.lit(source)
    if batch_id is not None:
        cols["batch_id"] = F.lit(batch_id)
    cols[time_col] = F.lit(at).cast("timestamp") if at is not None else F.current_timestamp()
    return df.withColumns(cols)


def clean_label(col: str) -> Column:
    """A label in lower case without invisible format characters and white space around it."""
    visible = F.regexp_replace(col, r"\p{Cf}", "")
    return F.lower(F.regexp_replace(visible, r"(?U)^\s+|\s+$", ""))


def rejection_reasons(measurements: list[str], label: str, classes: list[str]) -> Column:
    """Why a row with a cleaned label cannot be used; empty for a good row."""
    def measured(m: str) -> Column:
        missing = F.when(F.col(m).isNull() | F.isnan(m), F.lit(f"{m} is missing"))
        return missing.when(F.col(m) == float("inf"), F.lit(f"{m} is infinite")).when(F.col(m) <= 0, F.lit(f"{m} is not positive"))

    labelled = F.when(F.col(label).isNull(), F.lit(f"{label} is missing")).when(~F.col(label).isin(classes), F.lit(f"{label} is unknown"))
    return F.array_compact(F.array(*[measured(m) for m in measurements], labelled))


def latest_versions(deliveries: DataFrame, key: str, order: list[str]) -> DataFrame:
    """Each key's newest row. A max over a struct aggregates before the shuffle, so a key delivered often is cheap."""
    rest = [c for c in deliveries.columns if c != key and c not in order]
    newest = deliveries.groupBy(key).agg(F.max(F.struct(*order, *rest)).alias("__row"))
    return newest.select(key, "__row.*").select(*deliveries.columns)


def version_history(deliveries: DataFrame, key: str, at: str, batch: str) -> DataFrame:
    """Number the versions of each key and add how long each was valid.

    A key has one version per batch at most, so no window holds more rows than there are batches.
    """
    versions = Window.partitionBy(key).orderBy(at, batch)
    numbered = deliveries.dropDuplicates([key, batch]).withColumns({
        "version_no": F.row_number().over(versions).cast("long"), "valid_to": F.lead(at).over(versions),
        "is_current": F.lead(F.lit(True)).over(versions).isNull()})
    return numbered.select(*deliveries.columns, "version_no", "valid_to", "is_current")
