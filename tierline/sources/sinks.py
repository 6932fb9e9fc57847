"""Sinks: how jobs publish tables.

Parquet by path keeps the jobs independent of a metastore. Every write gets a folder of its own,
which counts once it is complete, so jobs may write and read one table at the same time. A
replaced table is its newest write, an appended one all of them. Appends may add columns, which
older files read as NULL.
"""

from __future__ import annotations

import time
import uuid
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierline.session import matching_paths, remove_folder, touch_file


class SchemaConflictError(ValueError):
    """A column of the same name but a different type was offered for append."""


def _write_folder(path: str) -> str:
    return f"{path}/write={time.time_ns():020d}-{uuid.uuid4().hex[:12]}"


def _finished_writes(spark: SparkSession, path: str) -> list[str]:
    """Folders of the writes that were committed as a whole, oldest first."""
    return [marker.rsplit("/", 1)[0] for marker in matching_paths(spark, f"{path}/write=*/_SUCCESS")]


def _write(df: DataFrame, path: str, partition_by: list[str] | None) -> str:
    folder = _write_folder(path)
    writer = df.write.partitionBy(*partition_by) if partition_by else df.write
    writer.parquet(folder)
    return folder


@dataclass
class PendingWrite:
    """Rows that are written but do not count yet, so that they can be checked before a table is replaced."""

    spark: SparkSession
    folder: str

    def publish(self) -> DataFrame:
        """Let the write count; returns its rows."""
        touch_file(self.spark, f"{self.folder}/_SUCCESS")
        return self.spark.read.parquet(self.folder)

    def discard(self) -> None:
        remove_folder(self.spark, self.folder)


def write_pending(df: DataFrame, path: str) -> PendingWrite:
    """Write the rows of a table's next state without replacing the present one."""
    folder = _write_folder(path)
    df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(folder)
    return PendingWrite(df.sparkSession, folder)


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether any write to the table has finished."""
    return bool(_finished_writes(spark, path))


def write_overwrite(df: DataFrame, path: str, partition_by: list[str] | None = None, keep_schema: bool = False) -> DataFrame:
    """Replace a table's rows and schema; returns the rows of this very write.

    keep_schema: read with the types of ``df``, so that partition values that look like numbers stay text.

    The newest finished write is the table, so readers and other writers are never in the way,
    and a write that stops half-way leaves the old rows in place.
    """
    reader = df.sparkSession.read.schema(df.schema) if keep_schema else df.sparkSession.read
    return reader.parquet(_write(df, path, partition_by))


def read_current(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """The rows of a table that is published with ``write_overwrite``."""
    writes = _finished_writes(spark, path)
    if not writes:
        raise FileNotFoundError(f"nothing was published at {path}")
    return (spark.read.schema(schema) if schema else spark.read).parquet(writes[-1])


def append_rows(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Add rows to a table; several jobs may do so at once, and no existing file is touched."""
    _write(df, path, partition_by)


def _all_appends(spark: SparkSession, path: str, schema: T.StructType | None) -> DataFrame:
    """All finished appends with the name of the write that each row is from."""
    writes = _finished_writes(spark, path)
    if not writes:
        if schema is None:
            raise FileNotFoundError(f"nothing was appended to {path}")
        return spark.createDataFrame([], schema).withColumn("write", F.lit(None).cast("string"))
    reader = spark.read.option("basePath", path)
    reader = reader.schema(schema) if schema else reader.option("mergeSchema", "true")
    return reader.parquet(*writes)


def read_appended(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """All finished appends; columns that a file lacks are NULL. Without any, the schema's empty table."""
    return _all_appends(spark, path, schema).drop("write")


def append_batches(df: DataFrame, path: str, batch: str) -> None:
    """Add whole batches to a table; a write counts as a whole or not at all.

    A list of its batches is kept beside each write. So batches are told apart without reading rows, and the
    number of files follows from the amount of data, not from the number of batches.
    """
    pending = write_pending(df, path)
    rows = df.sparkSession.read.schema(df.schema).parquet(pending.folder)
    rows.select(batch).distinct().write.parquet(pending.folder.replace(f"{path}/", f"{path}/batches/"))
    pending.publish()


def loaded_batches(spark: SparkSession, path: str, batch: str) -> DataFrame:
    """The batches of a table, each with the first write that has it."""
    folders = [folder.rsplit("/", 1)[1] for folder in _finished_writes(spark, path)]
    schema = T.StructType([T.StructField(batch, T.StringType()), T.StructField("write", T.StringType())])
    if not folders:
        return spark.createDataFrame([], schema)
    lists = spark.read.schema(schema).option("basePath", f"{path}/batches").parquet(*[f"{path}/batches/{folder}" for folder in folders])
    return lists.groupBy(batch).agg(F.min("write").alias("write"))


def last_write(spark: SparkSession, path: str) -> str:
    """Name of the newest finished write; later ones have greater names, whatever their table."""
    return _finished_writes(spark, path)[-1].rsplit("/", 1)[1]


def read_batches(spark: SparkSession, path: str, batch: str, schema: T.StructType | str, seen: DataFrame | None = None) -> DataFrame:
    """Every batch once, without those in ``seen``. Jobs that ran at the same time may each have loaded a batch; the first write that has it counts.

    Writes that only have batches in ``seen`` are not read.
    """
    schema = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
    firsts = loaded_batches(spark, path, batch)
    if seen is not None:
        firsts = firsts.join(seen, batch, "left_anti")
    writes = [f"{path}/write={r['write']}" for r in firsts.select("write").distinct().collect()]  # one a load
    if not writes:
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(schema).option("basePath", path).parquet(*writes)
    return rows.join(firsts, [batch, "write"], "left_semi").select(*schema.fieldNames())


def append_unseen(df: DataFrame, path: str, keys: list[str], partition_by: str) -> DataFrame:
    """Append the rows whose keys the table does not hold yet; returns the whole table. ``df`` has each key once.

    Loading an input again, or in slices in any order, gives the table of a single load. The
    partition column must follow from the keys' row; only partitions that the input touches are compared.
    """
    spark, columns = df.sparkSession, df.columns
    if table_exists(spark, path):
        stored = read_appended(spark, path).select(*keys, partition_by)
        touched = df.select(F.col(partition_by).alias("__touched")).distinct()
        stored = stored.join(touched, stored[partition_by].eqNullSafe(touched["__touched"]), "left_semi").select(*keys)
        df = df.join(stored, keys, "left_anti").select(*columns)
    append_rows(df, path, [partition_by])
    # Two loads at the same time may both have added a row. Only partitions that several writes
    # have added to can hold such copies; finding those reads no rows.
    rows, part = _all_appends(spark, path, None), F.col(partition_by)
    shared = rows.groupBy(part).agg(F.min("write") != F.max("write")).toDF("part", "shared").filter("shared").collect()
    if not shared:
        return rows.select(*columns)
    several = part.isin([r["part"] for r in shared if r["part"] is not None])
    several = F.coalesce(several, F.lit(any(r["part"] is None for r in shared)))
    return rows.filter(~several).select(*columns).unionByName(rows.filter(several).dropDuplicates(keys).select(*columns))


def check_append_schema(existing: T.StructType, incoming: T.StructType) -> None:
    """Reject an append that would change the type of an existing column."""
    known = {f.name: f.dataType for f in existing.fields}
    clashes = [f.name for f in incoming.fields if f.name in known and known[f.name] != f.dataType]
    if clashes:
        raise SchemaConflictError(f"columns change type on append: {', '.join(clashes)}")


def write_append_evolving(df: DataFrame, path: str) -> None:
    """Append rows that may bring new columns, without rewriting existing files."""
    if table_exists(df.sparkSession, path):
        check_append_schema(read_appended(df.sparkSession, path).schema, df.schema)
    append_rows(df, path)


def write_snapshot(df: DataFrame, path: str, run_id: str, run_col: str = "run_id") -> DataFrame:
    """Keep one run's output in its own folder and return it; rerunning the same run replaces just it."""
    folder = f"{path}/{run_col}={run_id}"
    df.write.mode("overwrite").parquet(folder)
    return df.sparkSession.read.parquet(folder).withColumn(run_col, F.lit(run_id))


def publish_name(spark: SparkSession, path: str, name: str) -> None:
    """Let ``name`` (database.table) stand for the newest finished write of the table at ``path``."""
    database = name.split(".")[0]
    folder = _finished_writes(spark, path)[-1].replace("`", "``")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM parquet.`{folder}`")


def publish_partitions(spark: SparkSession, path: str, name: str) -> None:
    """Register the newest finished write as a partitioned table that the catalog only points to."""
    folder = _finished_writes(spark, path)[-1]
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name.split('.')[0]}")
    spark.sql(f"DROP TABLE IF EXISTS {name}")  # external, so its files stay
    spark.catalog.createTable(name, path=folder, source="parquet")
    spark.catalog.recoverPartitions(name)


def drop_dates(spark: SparkSession, name: str, column: str, dates: list[date]) -> None:
    """Take whole dates out of a partitioned table; no file is read, changed or deleted."""
    if dates:
        spark.sql(f"ALTER TABLE {name} DROP IF EXISTS " + ", ".join(f"PARTITION ({column} = DATE '{d}')" for d in dates))


def file_counts(table: DataFrame, partition: str) -> DataFrame:
    """Rows and data files of each partition of a table."""
    files = table.groupBy(partition, F.input_file_name().alias("__file")).agg(F.count(F.lit(1)).alias("n"))
    return files.groupBy(partition).agg(F.sum("n").alias("event_count"), F.count(F.lit(1)).alias("file_count"))


def move_partitions(rows: DataFrame, path: str, name: str, column: str, dates: list[date]) -> None:
    """Write whole dates of a partitioned table to ``path`` and let the catalog point there, one date after the other."""
    folder = _write(rows, path, [column])
    for day in dates:
        location = f"{folder}/{column}={day}".replace("'", "\\'")
        rows.sparkSession.sql(f"ALTER TABLE {name} PARTITION ({column} = DATE '{day}') SET LOCATION '{location}'")
    rows.sparkSession.catalog.refreshTable(name)
