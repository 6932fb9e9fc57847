"""The update log of streaming jobs."""

from pyspark import TaskContext

from tierline.streaming.sinks import UpdateLog


def test_a_batch_is_computed_in_parallel(spark, tmp_path):
    def with_task(rows):
        for frame in rows:
            yield frame.assign(task=TaskContext.get().partitionId())

    batch = spark.range(0, 40, 1, 4).selectExpr("id AS key").mapInPandas(with_task, "key long, task long")
    log = UpdateLog(str(tmp_path / "log"), ["key"])
    log.write_batch(batch, 0)
    rows = log.current(spark, ["key", "task"]).collect()
    assert len(rows) == 40 and {r["task"] for r in rows} == {0, 1, 2, 3}
