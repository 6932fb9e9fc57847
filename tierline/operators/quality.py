"""Data-quality checks that gate each layer.

A report has one row per check: ``(table_name, check_name, subject, observed,
severity, passed)`` plus a final ``verdict`` row that is true only when every
error-severity check passed. Every check is reported, none stops at the first
failure. All scalar checks of a table share one scan: rows are first
aggregated per label (a map-side-combined hash aggregate, so a hot label costs
nothing extra), then the few per-label rows are folded into the report.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierline.functions import all_of
from tierline.sources.schemas import LABEL, MEASUREMENTS, QUALITY_REPORT, SPECIMEN_COLUMNS

ERROR = "error"
WARN = "warn"

# Default bounds, sized for a clean 150-row sample of three classes; callers pass their own.
BRONZE_ROW_BOUNDS = (100, 200)
SILVER_MIN_ROWS = 100
GOLD_ROWS = 3
GOLD_GROUP_BOUNDS = (40, 60)
EXPECTED_CLASSES = ["setosa", "versicolor", "virginica"]
MAX_NULL_RATIO = 0.05

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


@dataclass
class CheckSet:
    """Checks over one aggregated row, turned into report rows in a single projection."""

    table_name: str
    checks: list[tuple[str, str | None, Column, str, Column]] = field(default_factory=list)

    def add(self, check_name: str, subject: str | None, observed: Column | float | None, severity: str,
            passed: Column | bool) -> None:
        obs = observed if isinstance(observed, Column) else F.lit(observed)
        ok = passed if isinstance(passed, Column) else F.lit(bool(passed))
        self.checks.append((check_name, subject, obs.cast("double"), severity, F.coalesce(ok, F.lit(False))))

    def _struct(self, name: str, subject: str | None, observed: Column, severity: str, passed: Column) -> Column:
        return F.struct(
            F.lit(self.table_name).alias("table_name"),
            F.lit(name).alias("check_name"),
            F.lit(subject).cast("string").alias("subject"),
            observed.alias("observed"),
            F.lit(severity).alias("severity"),
            passed.alias("passed"),
        )

    def verdict(self) -> Column:
        errors = [ok for _, _, _, sev, ok in self.checks if sev == ERROR]
        return all_of(errors) if errors else F.lit(True)

    def report(self, aggregated: DataFrame, with_verdict: bool = True) -> DataFrame:
        """``aggregated`` is a one-row DataFrame the check expressions refer to."""
        rows = [self._struct(*c) for c in self.checks]
        if with_verdict:
            rows.append(self._struct("verdict", None, F.lit(None).cast("double"), ERROR, self.verdict()))
        return aggregated.select(F.inline(F.array(*rows))).select(*QUALITY_REPORT.fieldNames())


def label_partials(df: DataFrame, label: str, columns: list[str], measurements: list[str],
                   nan_in_nulls: bool = False) -> DataFrame:
    """Per-label partial counts: rows, NULL (optionally NaN) count per column, minimum per measurement."""
    doubles = {f.name for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))}

    def missing(c: str) -> Column:
        cond = F.col(c).isNull()
        if nan_in_nulls and c in doubles:
            cond = cond | F.isnan(c)
        return cond

    aggs = [F.count(F.lit(1)).alias("__rows")]
    aggs += [F.count_if(missing(c)).alias(f"__null__{c}") for c in columns]
    aggs += [F.min(F.when(~F.isnan(m), F.col(m))).alias(f"__min__{m}") for m in measurements]
    return df.groupBy(label).agg(*aggs)


def fold_partials(partials: DataFrame, label: str, columns: list[str], measurements: list[str]) -> DataFrame:
    """Fold the per-label rows into one row; an empty input gives zero counts and NULL minima."""
    aggs = [F.coalesce(F.sum("__rows"), F.lit(0)).alias("rows"),
            F.count(F.lit(1)).alias("classes_with_null"),
            F.count(label).alias("classes")]
    aggs += [F.coalesce(F.sum(f"__null__{c}"), F.lit(0)).alias(f"null__{c}") for c in columns]
    aggs += [F.min(f"__min__{m}").alias(f"min__{m}") for m in measurements]
    return partials.agg(*aggs)


def observed_totals(label: str, columns: list[str], measurements: list[str]) -> list[Column]:
    """What ``fold_partials`` gives, as measures that a write can take of its own rows while it runs.

    Labels are counted with a sketch, which is exact for up to some hundred of them.
    """
    labels = F.hll_sketch_estimate(F.hll_sketch_agg(label))
    return [F.count(F.lit(1)).alias("rows"), F.coalesce(labels, F.lit(0)).alias("classes"),
            (F.coalesce(labels, F.lit(0)) + F.coalesce(F.max(F.col(label).isNull().cast("int")), F.lit(0))).alias("classes_with_null"),
            *[F.count_if(F.col(c).isNull()).alias(f"null__{c}") for c in columns],
            *[F.min(F.when(~F.isnan(m), F.col(m))).alias(f"min__{m}") for m in measurements]]


def within(col: Column, bounds: tuple[int | None, int | None]) -> Column:
    """Inclusive bounds, either side optional."""
    lo, hi = bounds
    conds = ([col >= lo] if lo is not None else []) + ([col <= hi] if hi is not None else [])
    return all_of(conds) if conds else F.lit(True)


def bronze_quality_report(df: DataFrame, table_name: str = "bronze", label: str = LABEL,
                          measurements: list[str] = MEASUREMENTS,
                          expected_columns: list[str] = SPECIMEN_COLUMNS,
                          row_bounds: tuple[int | None, int | None] = BRONZE_ROW_BOUNDS,
                          n_classes: int | None = 3, content_severity: str = ERROR, expected_rows: tuple[int | None, int | None] | None = None,
                          stored_columns: list[str] | None = None, totals: DataFrame | None = None) -> DataFrame:
    """Bronze checks: row count within bounds, exact columns, NULL counts (warn only),
    number of distinct stored labels (NULL counts as one value) and positive minima.

    ``content_severity`` sets the severity of the label-count and minimum checks;
    raw deliveries that are cleaned downstream may report them as warnings.
    ``expected_rows`` are bounds whose breach is only a warning, next to ``row_bounds``.
    ``n_classes=None`` reports the label count without a target (it then always passes).
    ``stored_columns`` are the columns of the file itself, where ``df`` was read with a declared schema.
    ``totals`` holds what ``observed_totals`` measured, if the rows were written already.
    """
    columns = list(df.columns)
    agg = totals if totals is not None else fold_partials(label_partials(df, label, columns, measurements), label, columns, measurements)
    checks = CheckSet(table_name)
    checks.add("row_count", None, F.col("rows"), ERROR, within(F.col("rows"), row_bounds))
    if expected_rows is not None:
        checks.add("expected_row_count", None, F.col("rows"), WARN, within(F.col("rows"), expected_rows))
    checks.add("exact_columns", None, None, ERROR, (stored_columns or columns) == list(expected_columns))
    for c in columns:
        checks.add("null_count", c, F.col(f"null__{c}"), WARN, F.col(f"null__{c}") == 0)
    classes_ok = F.col("classes_with_null") == n_classes if n_classes is not None else F.lit(True)
    checks.add("class_count", label, F.col("classes_with_null"), content_severity, classes_ok)
    for m in measurements:
        checks.add("min_positive", m, F.col(f"min__{m}"), content_severity, F.col(f"min__{m}") > 0)
    return checks.report(agg)


def silver_quality_report(df: DataFrame, table_name: str = "silver", label: str = LABEL,
                          measurements: list[str] = MEASUREMENTS,
                          expected_columns: list[str] = SPECIMEN_COLUMNS,
                          min_rows: int = SILVER_MIN_ROWS, stored_columns: list[str] | None = None,
                          totals: DataFrame | None = None) -> DataFrame:
    """Silver checks: enough rows, exact columns (of the file, where given), no NULL anywhere (error), positive minima.

    ``totals`` as for bronze.
    """
    columns = list(df.columns)
    agg = totals if totals is not None else fold_partials(label_partials(df, label, columns, measurements), label, columns, measurements)
    checks = CheckSet(table_name)
    checks.add("row_count", None, F.col("rows"), ERROR, F.col("rows") >= min_rows)
    checks.add("exact_columns", None, None, ERROR, (stored_columns or columns) == list(expected_columns))
    for c in columns:
        checks.add("null_count", c, F.col(f"null__{c}"), ERROR, F.col(f"null__{c}") == 0)
    for m in measurements:
        checks.add("min_positive", m, F.col(f"min__{m}"), ERROR, F.col(f"min__{m}") > 0)
    return checks.report(agg)


def training_input_checks(df: DataFrame, table_name: str = "training", label: str = LABEL,
                          features: list[str] = MEASUREMENTS, min_classes: int = 2,
                          stored_columns: list[str] | None = None) -> DataFrame:
    """Training checks: not empty, required columns present, no NULL or NaN, at least two classes."""
    required = [*features, label]
    df = df.select(*[c for c in df.columns if c in (stored_columns or df.columns)])
    present = [c for c in required if c in df.columns]
    if label in df.columns:
        agg = fold_partials(label_partials(df, label, present, [], nan_in_nulls=True), label, present, [])
    else:
        agg = df.agg(F.count(F.lit(1)).alias("rows"), F.lit(0).alias("classes"),
                     *[F.count_if(F.col(c).isNull() | F.isnan(c)).alias(f"null__{c}") for c in present])
    checks = CheckSet(table_name)
    checks.add("row_count", None, F.col("rows"), ERROR, F.col("rows") > 0)
    for c in required:
        checks.add("required_column", c, 1.0 if c in df.columns else 0.0, ERROR, c in df.columns)
    for c in required:
        if c in df.columns:
            checks.add("null_count", c, F.col(f"null__{c}"), ERROR, F.col(f"null__{c}") == 0)
        else:
            checks.add("null_count", c, None, ERROR, False)
    checks.add("class_count", label, F.col("classes"), ERROR, F.col("classes") >= min_classes)
    return checks.report(agg)


def gold_quality_report(gold: DataFrame, table_name: str = "gold", key: str = LABEL,
                        count_col: str = "count_records", expected_rows: int | None = GOLD_ROWS,
                        required: list[str] = EXPECTED_CLASSES,
                        group_bounds: tuple[int | None, int | None] = GOLD_GROUP_BOUNDS, size_severity: str = ERROR) -> DataFrame:
    """Gold checks: row count, every required class present, group sizes within bounds,
    positive means. Extra classes do not fail the required-class check.
    ``expected_rows=None`` reports the row count without a target; ``size_severity`` is that of
    the row count and the group sizes."""
    avg_cols = [c for c in gold.columns if c.startswith("avg_")]
    aggs = [F.count(F.lit(1)).alias("rows")]
    aggs += [F.coalesce(F.max(F.when(F.col(key) == F.lit(v), 1)), F.lit(0)).alias(f"has__{i}")
             for i, v in enumerate(required)]
    aggs += [F.min(c).alias(f"min__{c}") for c in avg_cols]
    scalar = CheckSet(table_name)
    rows_ok = F.col("rows") == expected_rows if expected_rows is not None else F.lit(True)
    scalar.add("row_count", None, F.col("rows"), size_severity, rows_ok)
    for i, v in enumerate(required):
        scalar.add("required_class", v, F.col(f"has__{i}"), ERROR, F.col(f"has__{i}") == 1)
    for c in avg_cols:
        scalar.add("min_positive", c, F.col(f"min__{c}"), ERROR, F.col(f"min__{c}") > 0)
    scalar_rows = scalar.report(gold.agg(*aggs), with_verdict=False)
    group_rows = gold.select(
        F.lit(table_name).alias("table_name"),
        F.lit("group_size").alias("check_name"),
        F.col(key).cast("string").alias("subject"),
        F.col(count_col).cast("double").alias("observed"),
        F.lit(size_severity).alias("severity"),
        F.coalesce(within(F.col(count_col), group_bounds), F.lit(False)).alias("passed"),
    )
    rows = scalar_rows.unionByName(group_rows)
    verdict = rows.agg(
        F.lit(table_name).alias("table_name"), F.lit("verdict").alias("check_name"),
        F.lit(None).cast("string").alias("subject"), F.lit(None).cast("double").alias("observed"),
        F.lit(ERROR).alias("severity"),
        F.coalesce(F.bool_and(F.when(F.col("severity") == ERROR, F.col("passed"))), F.lit(True)).alias("passed"),
    )
    return rows.unionByName(verdict)


def null_profile(df: DataFrame, max_ratio: float = MAX_NULL_RATIO) -> DataFrame:
    """NULL and NaN count per column, missing share and whether it stays within ``max_ratio``."""
    doubles = {f.name for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))}
    aggs = [F.count(F.lit(1)).alias("row_count")]
    for c in df.columns:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"null__{c}"))
        aggs.append((F.count_if(F.isnan(c)) if c in doubles else F.lit(0).cast("long")).alias(f"nan__{c}"))
    rows = [
        F.struct(F.lit(c).alias("column_name"), F.col(f"null__{c}").alias("null_count"),
                 F.col(f"nan__{c}").cast("long").alias("nan_count"))
        for c in df.columns
    ]
    out = df.agg(*aggs).select("row_count", F.inline(F.array(*rows)))
    ratio = F.try_divide(F.col("null_count") + F.col("nan_count"), F.col("row_count").cast("double"))
    ratio = F.when(F.col("row_count") > 0, ratio)
    return out.select(
        "column_name", "row_count", "null_count", "nan_count",
        ratio.alias("missing_ratio"),
        F.when(ratio.isNotNull(), ratio <= F.lit(max_ratio)).alias("within_limit"),
    )


def column_type_check(df: DataFrame, expected: dict[str, str] | None = None) -> DataFrame:
    """From the schema alone: measurement columns numeric, label text. No rows are read."""
    expected = expected or {**{m: "numeric" for m in MEASUREMENTS}, LABEL: "string"}
    types = {f.name: f.dataType for f in df.schema.fields}
    rows = []
    for name, kind in expected.items():
        dtype = types.get(name)
        if dtype is None:
            ok = False
        elif kind == "numeric":
            ok = isinstance(dtype, NUMERIC_TYPES)
        else:
            ok = isinstance(dtype, (T.StringType, T.VarcharType, T.CharType))
        rows.append((name, kind, dtype.simpleString().lower() if dtype is not None else None, ok))
    schema = "column_name string, expected_kind string, actual_type string, passed boolean"
    return df.sparkSession.createDataFrame(rows, schema)


def verdict_of(report: DataFrame) -> bool:
    """Read the verdict row of a (small, already written) report."""
    row = report.filter(F.col("check_name") == "verdict").select("passed").first()
    return bool(row and row["passed"])
