"""Layer refresh, cleaning rules and label profiles over the raw measurement deliveries."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from tierline.operators import quality
from tierline.operators.profile import distinct_values, group_summary, rank_counts, value_counts
from tierline.operators.refine import clean_measurements, row_quality_score
from tierline.plans import layers
from tierline.plans.incremental import refresh_new_batches
from tierline.plans.monitor import RunMonitor
from tierline.sources.schemas import LABEL, MEASUREMENTS, SPECIMEN_COLUMNS
from tierline.sources.tables import read_input, scan_table, stored_columns


def _raw_path(data_dir: str) -> str:
    return f"{data_dir.rstrip('/')}/specimens.parquet"


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the raw deliveries unchanged as bronze, gated by the bronze checks."""
    lake = layers.lakehouse_for_input(spark, data_dir)
    return layers.bronze_ingest(spark, _raw_path(data_dir), lake)


BRONZE_INGEST_SQL = "SELECT * FROM specimens"


def silver_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze, then the silver cleaning rule, published when the silver gate passes."""
    lake = layers.lakehouse_for_input(spark, data_dir)
    layers.bronze_ingest(spark, _raw_path(data_dir), lake)
    return layers.silver_transform(spark, lake)


SILVER_RULE = """
    sample_id IS NOT NULL AND species IS NOT NULL AND source IS NOT NULL
    AND batch_id IS NOT NULL AND ingested_at IS NOT NULL
    AND sepal_length > 0 AND NOT isnan(sepal_length)
    AND sepal_width > 0 AND NOT isnan(sepal_width)
    AND petal_length > 0 AND NOT isnan(petal_length)
    AND petal_width > 0 AND NOT isnan(petal_width)
"""

SILVER_TRANSFORM_SQL = f"SELECT * FROM specimens WHERE {SILVER_RULE}"


def gold_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze, silver, then the per-species summary published as gold."""
    return layered_refresh(spark, data_dir)


GOLD_AGGREGATE_SQL = f"""
SELECT species,
       avg(sepal_length) AS avg_sepal_length, avg(sepal_width) AS avg_sepal_width,
       avg(petal_length) AS avg_petal_length, avg(petal_width) AS avg_petal_width,
       count(*) AS count_records
FROM specimens WHERE {SILVER_RULE}
GROUP BY species
"""


def layered_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh bronze, silver and gold in order and return the gold rows."""
    lake = layers.lakehouse_for_input(spark, data_dir)
    return layers.layered_refresh(spark, _raw_path(data_dir), lake)


LAYERED_REFRESH_SQL = GOLD_AGGREGATE_SQL


def gold_with_lineage(spark: SparkSession, data_dir: str, at: datetime | None = None,
                      source_table: str = layers.SILVER_TABLE) -> DataFrame:
    """Gold rows plus sample count, aggregation time and source table."""
    lake = layers.lakehouse_for_input(spark, data_dir)
    at = at or datetime.now(timezone.utc)
    return layers.layered_refresh(spark, _raw_path(data_dir), lake, lineage_at=at).select(
        *layers.GOLD_COLUMNS, "sample_count", "aggregation_timestamp", "source_table")


def incremental_bronze_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every delivery batch not loaded before into the incremental bronze table."""
    lake = layers.lakehouse_for_input(spark, data_dir)
    return layers.incremental_bronze_append(spark, read_input(spark, data_dir, "specimens"), lake)


INCREMENTAL_BRONZE_APPEND_SQL = BRONZE_INGEST_SQL


def specimen_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all deliveries into the current one-row-per-sample table."""
    lake = layers.lakehouse_for_input(spark, data_dir)
    return layers.specimen_upsert(spark, read_input(spark, data_dir, "specimens"), lake)


SPECIMEN_UPSERT_SQL = """
SELECT sample_id, sepal_length, sepal_width, petal_length, petal_width, species, source, batch_id, ingested_at
FROM (
  SELECT *, row_number() OVER (PARTITION BY sample_id ORDER BY ingested_at DESC, batch_id DESC) AS rn
  FROM specimens
) WHERE rn = 1
"""


def row_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw row with the share of the five row rules it passes."""
    return row_quality_score(read_input(spark, data_dir, "specimens"))


ROW_QUALITY_SCORES_SQL = """
SELECT *,
  ((CASE WHEN sepal_length > 0 AND NOT isnan(sepal_length) THEN 1 ELSE 0 END)
 + (CASE WHEN sepal_width > 0 AND NOT isnan(sepal_width) THEN 1 ELSE 0 END)
 + (CASE WHEN petal_length > 0 AND NOT isnan(petal_length) THEN 1 ELSE 0 END)
 + (CASE WHEN petal_width > 0 AND NOT isnan(petal_width) THEN 1 ELSE 0 END)
 + (CASE WHEN species IS NOT NULL THEN 1 ELSE 0 END)) / 5.0 AS quality_score
FROM specimens
"""


def _bronze_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.bronze_quality_report(read_input(spark, data_dir, "specimens"),
                                         stored_columns=stored_columns(spark, _raw_path(data_dir)))


def bronze_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every bronze check on the raw deliveries, with the default 150-row sample bounds; stored and logged."""
    return layers.stored_report(_bronze_report(spark, data_dir), layers.lakehouse_for_input(spark, data_dir), "bronze", layers.BRONZE_TABLE)


def silver_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every silver check on the cleaned rows; stored and logged."""
    report = quality.silver_quality_report(clean_measurements(read_input(spark, data_dir, "specimens")),
                                           stored_columns=stored_columns(spark, _raw_path(data_dir)))
    return layers.stored_report(report, layers.lakehouse_for_input(spark, data_dir), "silver", layers.SILVER_TABLE)


def gold_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every gold check on the per-species summary of the cleaned rows; stored and logged."""
    silver = clean_measurements(read_input(spark, data_dir, "specimens"))
    report = quality.gold_quality_report(group_summary(silver, LABEL, MEASUREMENTS))
    return layers.stored_report(report, layers.lakehouse_for_input(spark, data_dir), "gold", layers.GOLD_TABLE)


def training_input_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The checks that must pass before a model is fitted on silver."""
    return quality.training_input_checks(clean_measurements(read_input(spark, data_dir, "specimens")),
                                         stored_columns=stored_columns(spark, _raw_path(data_dir)))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per column of the raw deliveries against the 5% limit."""
    return quality.null_profile(read_input(spark, data_dir, "specimens"))


def column_type_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schema-only check that measurements are numeric and the label is text."""
    return quality.column_type_check(spark.read.parquet(f"{data_dir.rstrip('/')}/specimens.parquet"))


def distinct_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct stored labels, NULL included, no normalisation."""
    return distinct_values(read_input(spark, data_dir, "specimens"), LABEL)


DISTINCT_LABELS_SQL = "SELECT DISTINCT species FROM specimens"


def label_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per non-NULL stored label, ranked by frequency."""
    counts = value_counts(read_input(spark, data_dir, "specimens"), LABEL)
    return rank_counts(counts, LABEL).select(LABEL, "row_count", "rank")


LABEL_VALUE_COUNTS_SQL = """
SELECT species, count(*) AS row_count,
       CAST(row_number() OVER (ORDER BY count(*) DESC, species ASC) AS INTEGER) AS rank
FROM specimens WHERE species IS NOT NULL GROUP BY species
"""


NULL_PROFILE_SQL = """
WITH t AS (SELECT count(*) AS n,
  count(*) FILTER (WHERE sample_id IS NULL) AS n_sample_id,
  count(*) FILTER (WHERE sepal_length IS NULL) AS n_sepal_length,
  count(*) FILTER (WHERE isnan(sepal_length)) AS x_sepal_length,
  count(*) FILTER (WHERE sepal_width IS NULL) AS n_sepal_width,
  count(*) FILTER (WHERE isnan(sepal_width)) AS x_sepal_width,
  count(*) FILTER (WHERE petal_length IS NULL) AS n_petal_length,
  count(*) FILTER (WHERE isnan(petal_length)) AS x_petal_length,
  count(*) FILTER (WHERE petal_width IS NULL) AS n_petal_width,
  count(*) FILTER (WHERE isnan(petal_width)) AS x_petal_width,
  count(*) FILTER (WHERE species IS NULL) AS n_species,
  count(*) FILTER (WHERE source IS NULL) AS n_source,
  count(*) FILTER (WHERE batch_id IS NULL) AS n_batch_id,
  count(*) FILTER (WHERE ingested_at IS NULL) AS n_ingested_at
  FROM specimens),
c AS (
  SELECT 'sample_id' AS column_name, n, n_sample_id AS nulls, 0 AS nans FROM t UNION ALL
  SELECT 'sepal_length', n, n_sepal_length, x_sepal_length FROM t UNION ALL
  SELECT 'sepal_width', n, n_sepal_width, x_sepal_width FROM t UNION ALL
  SELECT 'petal_length', n, n_petal_length, x_petal_length FROM t UNION ALL
  SELECT 'petal_width', n, n_petal_width, x_petal_width FROM t UNION ALL
  SELECT 'species', n, n_species, 0 FROM t UNION ALL
  SELECT 'source', n, n_source, 0 FROM t UNION ALL
  SELECT 'batch_id', n, n_batch_id, 0 FROM t UNION ALL
  SELECT 'ingested_at', n, n_ingested_at, 0 FROM t)
SELECT column_name, n AS row_count, nulls AS null_count, CAST(nans AS BIGINT) AS nan_count,
       CASE WHEN n > 0 THEN (nulls + nans) / n END AS missing_ratio,
       CASE WHEN n > 0 THEN (nulls + nans) / n <= 0.05 END AS within_limit
FROM c
"""

_MINIMA = """
  min(CASE WHEN NOT isnan(sepal_length) THEN sepal_length END) AS m1,
  min(CASE WHEN NOT isnan(sepal_width) THEN sepal_width END) AS m2,
  min(CASE WHEN NOT isnan(petal_length) THEN petal_length END) AS m3,
  min(CASE WHEN NOT isnan(petal_width) THEN petal_width END) AS m4
"""

_NULLS = """
  count(*) FILTER (WHERE sample_id IS NULL) AS z1, count(*) FILTER (WHERE sepal_length IS NULL) AS z2,
  count(*) FILTER (WHERE sepal_width IS NULL) AS z3, count(*) FILTER (WHERE petal_length IS NULL) AS z4,
  count(*) FILTER (WHERE petal_width IS NULL) AS z5, count(*) FILTER (WHERE species IS NULL) AS z6,
  count(*) FILTER (WHERE source IS NULL) AS z7, count(*) FILTER (WHERE batch_id IS NULL) AS z8,
  count(*) FILTER (WHERE ingested_at IS NULL) AS z9
"""


def _specimen_report_sql(table: str, source: str, rows_ok: str, null_severity: str, extra: str,
                         extra_passed: str) -> str:
    null_rows = " UNION ALL ".join(
        f"SELECT '{table}', 'null_count', '{c}', CAST(z{i} AS DOUBLE), '{null_severity}', z{i} = 0 FROM a"
        for i, c in enumerate(["sample_id", "sepal_length", "sepal_width", "petal_length", "petal_width",
                               "species", "source", "batch_id", "ingested_at"], start=1))
    min_rows = " UNION ALL ".join(
        f"SELECT '{table}', 'min_positive', '{c}', m{i}, 'error', coalesce(m{i} > 0, false) FROM a"
        for i, c in enumerate(["sepal_length", "sepal_width", "petal_length", "petal_width"], start=1))
    error_ok = f"({rows_ok}) AND coalesce(m1 > 0, false) AND coalesce(m2 > 0, false) " \
               f"AND coalesce(m3 > 0, false) AND coalesce(m4 > 0, false) {extra_passed}"
    if null_severity == "error":
        error_ok += " AND z1 + z2 + z3 + z4 + z5 + z6 + z7 + z8 + z9 = 0"
    return f"""
WITH a AS (SELECT count(*) AS n, {_NULLS}, {_MINIMA} {extra} FROM ({source}))
SELECT '{table}' AS table_name, 'row_count' AS check_name, CAST(NULL AS VARCHAR) AS subject,
       CAST(n AS DOUBLE) AS observed, 'error' AS severity, {rows_ok} AS passed FROM a
UNION ALL SELECT '{table}', 'exact_columns', NULL, NULL, 'error', true FROM a
UNION ALL {null_rows}
UNION ALL {min_rows}
{{class_row}}
UNION ALL SELECT '{table}', 'verdict', NULL, NULL, 'error', {error_ok} FROM a
"""


BRONZE_QUALITY_REPORT_SQL = _specimen_report_sql(
    "bronze", "SELECT * FROM specimens", "n BETWEEN 100 AND 200", "warn",
    ", count(DISTINCT species) + max(CASE WHEN species IS NULL THEN 1 ELSE 0 END) AS k",
    "AND k = 3").replace(
    "{class_row}", "UNION ALL SELECT 'bronze', 'class_count', 'species', CAST(k AS DOUBLE), 'error', k = 3 FROM a")

SILVER_QUALITY_REPORT_SQL = _specimen_report_sql(
    "silver", f"SELECT * FROM specimens WHERE {SILVER_RULE}", "n >= 100", "error", "", "").replace(
    "{class_row}", "")

TRAINING_INPUT_CHECKS_SQL = f"""
WITH s AS (SELECT * FROM specimens WHERE {SILVER_RULE}),
a AS (SELECT count(*) AS n,
  count(*) FILTER (WHERE sepal_length IS NULL OR isnan(sepal_length)) AS z1,
  count(*) FILTER (WHERE sepal_width IS NULL OR isnan(sepal_width)) AS z2,
  count(*) FILTER (WHERE petal_length IS NULL OR isnan(petal_length)) AS z3,
  count(*) FILTER (WHERE petal_width IS NULL OR isnan(petal_width)) AS z4,
  count(*) FILTER (WHERE species IS NULL) AS z5,
  count(DISTINCT species) AS k FROM s)
SELECT 'training' AS table_name, 'row_count' AS check_name, CAST(NULL AS VARCHAR) AS subject,
       CAST(n AS DOUBLE) AS observed, 'error' AS severity, n > 0 AS passed FROM a
UNION ALL SELECT 'training', 'required_column', 'sepal_length', 1.0, 'error', true FROM a
UNION ALL SELECT 'training', 'required_column', 'sepal_width', 1.0, 'error', true FROM a
UNION ALL SELECT 'training', 'required_column', 'petal_length', 1.0, 'error', true FROM a
UNION ALL SELECT 'training', 'required_column', 'petal_width', 1.0, 'error', true FROM a
UNION ALL SELECT 'training', 'required_column', 'species', 1.0, 'error', true FROM a
UNION ALL SELECT 'training', 'null_count', 'sepal_length', CAST(z1 AS DOUBLE), 'error', z1 = 0 FROM a
UNION ALL SELECT 'training', 'null_count', 'sepal_width', CAST(z2 AS DOUBLE), 'error', z2 = 0 FROM a
UNION ALL SELECT 'training', 'null_count', 'petal_length', CAST(z3 AS DOUBLE), 'error', z3 = 0 FROM a
UNION ALL SELECT 'training', 'null_count', 'petal_width', CAST(z4 AS DOUBLE), 'error', z4 = 0 FROM a
UNION ALL SELECT 'training', 'null_count', 'species', CAST(z5 AS DOUBLE), 'error', z5 = 0 FROM a
UNION ALL SELECT 'training', 'class_count', 'species', CAST(k AS DOUBLE), 'error', k >= 2 FROM a
UNION ALL SELECT 'training', 'verdict', NULL, NULL, 'error',
  n > 0 AND z1 + z2 + z3 + z4 + z5 = 0 AND k >= 2 FROM a
"""

GOLD_QUALITY_REPORT_SQL = f"""
WITH g AS ({GOLD_AGGREGATE_SQL}),
a AS (SELECT count(*) AS n,
  coalesce(max(CASE WHEN species = 'setosa' THEN 1 END), 0) AS h1,
  coalesce(max(CASE WHEN species = 'versicolor' THEN 1 END), 0) AS h2,
  coalesce(max(CASE WHEN species = 'virginica' THEN 1 END), 0) AS h3,
  min(avg_sepal_length) AS m1, min(avg_sepal_width) AS m2,
  min(avg_petal_length) AS m3, min(avg_petal_width) AS m4,
  coalesce(bool_and(count_records BETWEEN 40 AND 60), true) AS groups_ok FROM g)
SELECT 'gold' AS table_name, 'row_count' AS check_name, CAST(NULL AS VARCHAR) AS subject,
       CAST(n AS DOUBLE) AS observed, 'error' AS severity, n = 3 AS passed FROM a
UNION ALL SELECT 'gold', 'required_class', 'setosa', CAST(h1 AS DOUBLE), 'error', h1 = 1 FROM a
UNION ALL SELECT 'gold', 'required_class', 'versicolor', CAST(h2 AS DOUBLE), 'error', h2 = 1 FROM a
UNION ALL SELECT 'gold', 'required_class', 'virginica', CAST(h3 AS DOUBLE), 'error', h3 = 1 FROM a
UNION ALL SELECT 'gold', 'min_positive', 'avg_sepal_length', m1, 'error', coalesce(m1 > 0, false) FROM a
UNION ALL SELECT 'gold', 'min_positive', 'avg_sepal_width', m2, 'error', coalesce(m2 > 0, false) FROM a
UNION ALL SELECT 'gold', 'min_positive', 'avg_petal_length', m3, 'error', coalesce(m3 > 0, false) FROM a
UNION ALL SELECT 'gold', 'min_positive', 'avg_petal_width', m4, 'error', coalesce(m4 > 0, false) FROM a
UNION ALL SELECT 'gold', 'group_size', species, CAST(count_records AS DOUBLE), 'error',
  count_records BETWEEN 40 AND 60 FROM g
UNION ALL SELECT 'gold', 'verdict', NULL, NULL, 'error',
  n = 3 AND h1 = 1 AND h2 = 1 AND h3 = 1 AND coalesce(m1 > 0 AND m2 > 0 AND m3 > 0 AND m4 > 0, false)
  AND groups_ok FROM a
"""


def specimen_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivered version of a sample with the time it was valid."""
    return layers.specimen_history(read_input(spark, data_dir, "specimens"), layers.lakehouse_for_input(spark, data_dir))


SPECIMEN_HISTORY_SQL = """
WITH d AS (SELECT DISTINCT ON (sample_id, batch_id) * FROM specimens)
SELECT *, row_number() OVER w AS version_no, lead(ingested_at) OVER w AS valid_to, lead(true) OVER w IS NULL AS is_current
FROM d WINDOW w AS (PARTITION BY sample_id ORDER BY ingested_at, batch_id)
"""


def curated_species_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean measurements of the three species over each sample's newest usable row."""
    return layers.curated_species_summary(read_input(spark, data_dir, "specimens"), layers.lakehouse_for_input(spark, data_dir))


_SPACES = r"[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+"

CURATED_SPECIES_SUMMARY_SQL = f"""
WITH c AS (SELECT * REPLACE (lower(regexp_replace(regexp_replace(species, '\\p{{Cf}}', '', 'g'), '^{_SPACES}|{_SPACES}$', '', 'g')) AS species)
           FROM ({SPECIMEN_UPSERT_SQL}))
SELECT species, avg(sepal_length) AS avg_sepal_length, avg(sepal_width) AS avg_sepal_width, avg(petal_length) AS avg_petal_length,
       avg(petal_width) AS avg_petal_width, count(*) AS count_records
FROM c WHERE species IN ('setosa', 'versicolor', 'virginica') AND {" AND ".join(f"isfinite({m}) AND {m} > 0" for m in MEASUREMENTS)}
GROUP BY species
"""


def publish_named_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the three layers under catalog names; returns what a reader finds under each."""
    lake = layers.lakehouse_for_input(spark, data_dir)
    names = layers.publish_named_tables(spark, _raw_path(data_dir), lake, layers.catalog_database(lake))
    found = [(layer, name, scan_table(spark, name).count(), len(scan_table(spark, name).columns)) for layer, name in names.items()]
    return spark.createDataFrame(found, "layer string, table_name string, row_count bigint, column_count int")


def quality_check_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the outcome of the bronze checks to the run log and return the events."""
    monitor = RunMonitor(spark, layers.lakehouse_for_input(spark, data_dir))
    events = layers.log_quality_checks(_bronze_report(spark, data_dir), monitor)
    return events.select("logger", "level", "message", "metric_name", "metric_value")


def _check_sql(name: str, value: str, number: str = "NULL") -> str:
    key = f"data_quality.bronze.{name}"
    return f"SELECT 'app.metrics', 'INFO', '{key}=' || {value}, '{key}', CAST({number} AS DOUBLE) FROM r"


def _all_passed_sql(check: str) -> str:
    return f"CASE WHEN bool_and(passed) FILTER (WHERE check_name = '{check}') THEN 'True' ELSE 'False' END"


def _observed_sql(check: str) -> str:
    return f"max(observed) FILTER (WHERE check_name = '{check}')"


QUALITY_CHECK_EVENTS_SQL = f"""
WITH r AS ({BRONZE_QUALITY_REPORT_SQL})
SELECT 'app.monitoring' AS logger, CASE WHEN passed THEN 'INFO' ELSE 'WARNING' END AS level,
  'Data quality check for bronze: ' || CASE WHEN passed THEN 'PASSED' ELSE 'FAILED' END AS message,
  CAST(NULL AS VARCHAR) AS metric_name, CAST(NULL AS DOUBLE) AS metric_value FROM r WHERE check_name = 'verdict'
UNION ALL {_check_sql("record_count", f"CAST({_observed_sql('row_count')} AS BIGINT)", _observed_sql("row_count"))}
UNION ALL {_check_sql("species_count", f"CAST({_observed_sql('class_count')} AS BIGINT)", _observed_sql("class_count"))}
UNION ALL {_check_sql("null_checks_passed", _all_passed_sql("null_count"))}
UNION ALL {_check_sql("schema_valid", _all_passed_sql("exact_columns"))}
UNION ALL {_check_sql("positive_values", _all_passed_sql("min_positive"))}
"""


def incremental_layer_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring bronze, silver and gold up to date with new delivery batches only; returns the gold rows."""
    return refresh_new_batches(spark, read_input(spark, data_dir, "specimens"), layers.lakehouse_for_input(spark, data_dir))


INCREMENTAL_LAYER_REFRESH_SQL = GOLD_AGGREGATE_SQL


def delivery_lineage(spark: SparkSession, data_dir: str, at: datetime | None = None) -> DataFrame:
    """How many rows of each delivery reached silver, and why others did not."""
    return layers.delivery_lineage(read_input(spark, data_dir, "specimens"), layers.lakehouse_for_input(spark, data_dir), at or datetime.now(timezone.utc))


DELIVERY_LINEAGE_SQL = f"""
WITH q AS ({ROW_QUALITY_SCORES_SQL}),
r AS (SELECT *, {" OR ".join(f"{c} IS NULL" for c in SPECIMEN_COLUMNS)} OR {" OR ".join(f"isnan({m})" for m in MEASUREMENTS)} AS missing,
             coalesce({SILVER_RULE}, false) AS sound FROM q)
SELECT batch_id, source, ingested_at AS ingestion_timestamp, count(*) AS bronze_rows, count(*) FILTER (WHERE sound) AS silver_rows,
  count(*) FILTER (WHERE missing) AS incomplete_rows, count(*) FILTER (WHERE NOT missing AND NOT sound) AS nonpositive_rows,
  avg(quality_score) AS quality_score
FROM r GROUP BY ALL
"""
