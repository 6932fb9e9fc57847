"""Tracking runs and model versions: imported history plus what our jobs append."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.session import Lakehouse, claim_file, new_run_id
from tierline.sources.schemas import MODEL_VERSIONS, TRACKING_RUNS
from tierline.sources.sinks import append_rows, read_appended, read_current, table_exists, write_overwrite


class ModelNotFoundError(LookupError):
    """No usable model could be resolved or its artifact is missing."""


class Registry:
    """Append-only registry tables under the lakehouse, optionally on top of an imported history."""

    def __init__(self, spark: SparkSession, lakehouse: Lakehouse, runs: DataFrame | None = None,
                 versions: DataFrame | None = None):
        self.spark = spark
        self.lakehouse = lakehouse
        self.imported_runs = runs
        self.imported_versions = versions

    def _read(self, name: str, schema, imported: DataFrame | None) -> DataFrame:
        frames = [read_appended(self.spark, self.lakehouse.registry(name), schema)]
        if imported is not None:
            frames.append(imported.select(*schema.fieldNames()))
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f)
        return out

    def runs(self) -> DataFrame:
        return self._read("tracking_runs", TRACKING_RUNS, self.imported_runs)

    def versions(self) -> DataFrame:
        return self._read("model_versions", MODEL_VERSIONS, self.imported_versions)

    def append_run(self, rows: list[tuple]) -> None:
        append_rows(self.spark.createDataFrame(rows, TRACKING_RUNS), self.lakehouse.registry("tracking_runs"))

    def append_versions(self, df: DataFrame) -> None:
        append_rows(df.select(*MODEL_VERSIONS.fieldNames()), self.lakehouse.registry("model_versions"))

    def next_version(self, model_name: str) -> int:
        """A version number that no other training gets, also when two run at the same time."""
        row = self.versions().filter(F.col("model_name") == model_name).agg(F.max("version")).first()
        version = int(row[0] or 0) + 1
        while not claim_file(self.spark, f"{self.lakehouse.registry('claimed_versions')}/{model_name}/{version}"):
            version += 1
        return version

    def latest_run(self, experiment: str) -> tuple[str, PipelineModel] | None:
        """The newest run of an experiment of our own that left a model, and that model."""
        runs = read_appended(self.spark, self.lakehouse.registry("tracking_runs"), TRACKING_RUNS)
        found = runs.filter((F.col("experiment_id") == experiment) & F.col("has_model")).orderBy(F.desc("start_time")).first()
        return found and (found["run_id"], PipelineModel.load(self.artifact_path(found["artifact_uri"], found["run_id"])))

    def artifact_path(self, model_uri: str, run_id: str | None) -> str:
        """Where a model URI's saved pipeline lives: 'runs:/<id>/model' or 'models:/<name>/<v>'."""
        if model_uri.startswith("runs:/"):
            run = model_uri[len("runs:/"):].split("/", 1)[0]
            path = self.lakehouse.run_model(run)
        elif model_uri.startswith("models:/") and run_id:
            path = self.lakehouse.run_model(run_id)
        else:
            raise ModelNotFoundError(f"cannot locate model {model_uri}")
        if not table_exists(self.spark, f"{path}/saved"):
            raise ModelNotFoundError(f"artifact of {model_uri} is not available at {path}")
        return read_current(self.spark, f"{path}/saved").first()["path"]

    def save_model(self, model: PipelineModel, run_id: str) -> None:
        """Keep a run's model; it counts once it is saved as a whole, and the last one saved is used."""
        root = self.lakehouse.run_model(run_id)
        path = f"{root}/{new_run_id()}"
        model.save(path)
        write_overwrite(self.spark.createDataFrame([(path,)], "path string"), f"{root}/saved")
