"""Scans of raw inputs and published tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierline.sources.schemas import DECLARED


def ingest(spark: SparkSession, path: str, fmt: str = "parquet", schema: T.StructType | None = None,
           **options: str) -> DataFrame:
    """Load a raw dataset with a declared schema (types are never inferred when one is given).

    CSV, JSON and Parquet all go through the same reader, so filters and column
    pruning reach the scan.
    """
    reader = spark.read.format(fmt).options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def stored_columns(spark: SparkSession, path: str, fmt: str = "parquet", **options: str) -> list[str]:
    """Column names as the files have them, whatever schema is declared for them."""
    return spark.read.format(fmt).options(**options).load(path).columns


def scan_table(spark: SparkSession, name: str) -> DataFrame:
    """Read a catalog table in full."""
    return spark.table(name)


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with the table's declared schema when known."""
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    schema = DECLARED.get(name)
    return ingest(spark, path, "parquet", schema)


#: How text deliveries spell values, so that NULL, empty text and NaN stay apart and spaces are kept.
TEXT_OPTIONS = {
    "csv": {"nullValue": "\\N", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "escape": '"'},
    "json": {"ignoreNullFields": "false"},
}
TEXT_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def text_options(fmt: str) -> dict[str, str]:
    """Options for writing and reading records as 'csv' or 'json' text."""
    if fmt not in TEXT_OPTIONS:
        raise ValueError(f"unknown text format {fmt!r}")
    return {**TEXT_OPTIONS[fmt], "timestampFormat": TEXT_TIME_FORMAT, "mode": "PERMISSIVE", "columnNameOfCorruptRecord": "broken_text"}


def read_text_records(spark: SparkSession, path: str, fmt: str, schema: T.StructType) -> DataFrame:
    """One row per line of CSV or JSON files: the declared columns, or the line in ``broken_text`` if it does not fit them.

    A line fits if it has every column and each value can be read as the column's type. ``file`` is where it stands.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(F.col("value"), F.col("_metadata.file_path").alias("file"))
    declared = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields) + ", broken_text string"
    parse = F.from_csv if fmt == "csv" else F.from_json
    row = lines.withColumn("row", parse("value", declared, text_options(fmt)))
    broken = F.col("row").isNull() | F.col("row.broken_text").isNotNull()
    if fmt == "json":
        wanted = F.array(*[F.lit(f.name) for f in schema.fields])
        broken = broken | F.coalesce(F.size(F.array_except(wanted, F.json_object_keys("value"))) > 0, F.lit(True))
    row = row.withColumn("broken", broken)
    return row.select(*[F.when(~F.col("broken"), F.col(f"row.{f.name}")).alias(f.name) for f in schema.fields],
                      F.when(F.col("broken"), F.col("value")).alias("broken_text"), "file")
