"""Session helpers: a configured SparkSession and the shared folders a job writes to."""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

LAKEHOUSE_CONF = "spark.tierline.lakehouse"
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def build_session(master: str = "local[*]", app_name: str = "tierline", **conf: str) -> SparkSession:
    """A session with the settings the jobs assume: UTC clock, AQE on, no UI."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Only a local session may leave ``spark.checkpoint.dir`` unset and gets a folder under the
    warehouse; on a cluster the warehouse of an unconfigured session lies on the driver's machine.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    return f"{lakehouse_root(spark)}/_checkpoints"


def lakehouse_root(spark: SparkSession) -> str:
    """Root folder of the published tables: ``spark.tierline.lakehouse`` or the warehouse dir."""
    root = spark.conf.get(LAKEHOUSE_CONF, None) or spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


@dataclass(frozen=True)
class Lakehouse:
    """Folder layout of everything the jobs publish.

    tables/<name>     published layer and history tables (Parquet)
    reports/<table>   quality reports, one partition per run
    run_log           run events the jobs emit, partitioned by event_date
    models/<name>/<v> saved pipeline models, one folder per registered version
    registry/*        model versions and tracking runs appended by our jobs
    streams/<name>    streaming sinks and their checkpoints
    """

    root: str

    @classmethod
    def from_session(cls, spark: SparkSession) -> "Lakehouse":
        return cls(lakehouse_root(spark))

    def table(self, name: str) -> str:
        return f"{self.root}/tables/{name}"

    def report(self, table: str) -> str:
        return f"{self.root}/reports/{table}"

    @property
    def run_log(self) -> str:
        return f"{self.root}/run_log"

    def model(self, name: str, version: int) -> str:
        return f"{self.root}/models/{name}/{version}"

    def run_model(self, run_id: str) -> str:
        return f"{self.root}/runs/{run_id}/model"

    def registry(self, name: str) -> str:
        return f"{self.root}/registry/{name}"

    def stream(self, name: str) -> str:
        return f"{self.root}/streams/{name}"

    def stream_checkpoint(self, spark: SparkSession, name: str) -> str:
        """Progress of a streaming job, kept in the shared checkpoint folder."""
        digest = hashlib.sha1(self.root.encode()).hexdigest()[:12]
        return f"{checkpoint_root(spark)}/tierline-streams/{digest}/{name}"


_intermediates: list[str] = []


def _file_system(spark: SparkSession, path: str):
    """The Hadoop file system that holds ``path``, and the path as it knows it."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


@contextmanager
def shuffle_files_removed(spark: SparkSession) -> Iterator[None]:
    """Let Spark delete an action's shuffle files as soon as it has ended, instead of at some later time."""
    before = spark.conf.get(SHUFFLE_CLEANUP_CONF, "false")
    spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_CONF, before)


def materialize(df: DataFrame, label: str = "stage") -> DataFrame:
    """Write ``df`` once as Parquet under the shared checkpoint folder and read it back.

    This cuts the lineage (a lost executor re-reads files instead of recomputing the
    plan) and pins nondeterministic values such as partition ids computed before the
    write. Each call takes a fresh folder, which goes when the session ends, or earlier with
    ``remove_intermediates``; frames that read it must have been used by then.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/tierline-materialized/{label}-{uuid.uuid4().hex}"
    file_system, hadoop_path = _file_system(spark, path)
    with shuffle_files_removed(spark):
        df.write.parquet(path)
    file_system.deleteOnExit(hadoop_path)
    _intermediates.append(path)
    return spark.read.parquet(path)


def discard(*copies: DataFrame) -> None:
    """Delete copies that ``materialize`` has returned as soon as nothing reads them any more."""
    for copy in copies:
        folders = {file.rsplit("/", 2)[1] for file in copy.inputFiles()}
        for path in [p for p in _intermediates if p.rsplit("/", 1)[1] in folders]:
            _intermediates.remove(path)
            remove_folder(copy.sparkSession, path)


def remove_intermediates(spark: SparkSession) -> None:
    """Delete the copies that ``materialize`` has written in this process so far."""
    while _intermediates:
        file_system, hadoop_path = _file_system(spark, _intermediates.pop())
        file_system.delete(hadoop_path, True)


def new_run_id() -> str:
    """A 32-hex-digit run id."""
    return uuid.uuid4().hex


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on the file system Spark uses for it."""
    file_system, hadoop_path = _file_system(spark, path)
    return bool(file_system.exists(hadoop_path))


def touch_file(spark: SparkSession, path: str) -> None:
    """Create an empty file."""
    file_system, hadoop_path = _file_system(spark, path)
    file_system.create(hadoop_path, True).close()


def claim_file(spark: SparkSession, path: str) -> bool:
    """Create a file unless another job has; whether this one did."""
    file_system, hadoop_path = _file_system(spark, path)
    try:
        return bool(file_system.createNewFile(hadoop_path))
    except Py4JJavaError:  # some file systems say so in this way if another job was faster
        if not file_system.exists(hadoop_path):
            raise
        return False


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller has made itself."""
    file_system, hadoop_path = _file_system(spark, path)
    file_system.delete(hadoop_path, True)


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Existing paths that match a glob pattern, in the order of their names."""
    file_system, hadoop_path = _file_system(spark, pattern)
    return sorted(str(status.getPath()) for status in file_system.globStatus(hadoop_path) or [])
