"""Operator tests on small rows built here, including the odd cases."""

from datetime import datetime, timedelta, timezone

import numpy as np
import pytest
from pyspark.sql import functions as F

from tierline.operators import classify, profile, quality, runlog, vectors
from tierline.operators.ranking import exact_quantiles
from tierline.operators.refine import clean_measurements, row_quality_score
from tierline.sources.schemas import SPECIMENS

UTC = timezone.utc
T0 = datetime(2026, 3, 1, tzinfo=UTC)
INF, NAN = float("inf"), float("nan")


def specimens(spark, rows):
    full = [(i, *r, "src", "b1", T0) if len(r) == 5 else r for i, r in enumerate(rows)]
    return spark.createDataFrame(full, SPECIMENS)


def test_quartiles_interpolate_linearly(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 2.0), ("a", 4.0), ("a", 8.0), ("b", 5.0)], "g string, v double")
    got = {r["g"]: r for r in exact_quantiles(df, ["g"], "v", [0.25, 0.5, 0.75], ["q1", "q2", "q3"]).collect()}
    assert (got["a"]["q1"], got["a"]["q2"], got["a"]["q3"]) == (1.75, 3.0, 5.0)
    assert (got["b"]["n"], got["b"]["q2"]) == (1, 5.0)


def test_quantiles_match_numpy_on_a_skewed_group(spark):
    rng = np.random.default_rng(7)
    values = rng.exponential(size=5000)
    groups = np.where(rng.random(5000) < 0.8, "hot", "cold")
    df = spark.createDataFrame([(str(g), float(v)) for g, v in zip(groups, values)], "g string, v double")
    got = {r["g"]: r for r in exact_quantiles(df.repartition(7), ["g"], "v", [0.05, 0.5, 0.95]).collect()}
    for g in ("hot", "cold"):
        expect = np.quantile(values[groups == g], [0.05, 0.5, 0.95])
        assert np.allclose([got[g]["q0_05"], got[g]["q0_5"], got[g]["q0_95"]], expect)


def test_silver_rule_drops_missing_and_non_positive_rows(spark):
    rows = [(5.0, 3.0, 1.5, 0.2, "setosa"), (None, 3.0, 1.5, 0.2, "setosa"), (NAN, 3.0, 1.5, 0.2, "setosa"),
            (5.0, 0.0, 1.5, 0.2, "setosa"), (5.0, 3.0, -1.0, 0.2, "setosa"), (INF, 3.0, 1.5, 0.2, "setosa"),
            (5.0, 3.0, 1.5, 0.2, None), (5.0, 3.0, 1.5, 0.2, "setosa")]
    df = specimens(spark, rows)
    silver = clean_measurements(df)
    assert sorted(r["sample_id"] for r in silver.collect()) == [0, 5, 7]
    assert clean_measurements(silver).count() == silver.count()
    scores = {r["sample_id"]: r["quality_score"] for r in row_quality_score(df).collect()}
    assert scores[0] == 1.0 and scores[1] == 0.8 and scores[6] == 0.8 and scores[5] == 1.0


def test_empty_silver_report_fails_without_raising(spark):
    empty = spark.createDataFrame([], SPECIMENS)
    report = {(r["check_name"], r["subject"]): r for r in quality.silver_quality_report(empty).collect()}
    assert report[("row_count", None)]["observed"] == 0 and not report[("row_count", None)]["passed"]
    assert report[("min_positive", "sepal_length")]["observed"] is None
    assert not report[("verdict", None)]["passed"]


def test_gold_group_size_bounds(spark):
    gold = spark.createDataFrame(
        [("setosa", 1.0, 1.0, 1.0, 1.0, 39), ("versicolor", 1.0, 1.0, 1.0, 1.0, 40),
         ("virginica", 1.0, 1.0, 1.0, 1.0, 60), ("hybrid", 1.0, 1.0, 1.0, 1.0, 61)],
        "species string, avg_a double, avg_b double, avg_c double, avg_d double, count_records long")
    rows = {(r["check_name"], r["subject"]): r["passed"] for r in quality.gold_quality_report(gold).collect()}
    assert [rows[("group_size", s)] for s in ("setosa", "versicolor", "virginica", "hybrid")] == [
        False, True, True, False]
    assert rows[("required_class", "setosa")] and not rows[("row_count", None)] and not rows[("verdict", None)]


def test_exact_and_required_columns(spark):
    df = spark.createDataFrame([(1.0, 2.0, 3.0, 4.0, "x", 7)],
                               "petal_width double, sepal_length double, sepal_width double, petal_length double, "
                               "species string, extra int")
    checks = {(r["check_name"], r["subject"]): r["passed"] for r in quality.training_input_checks(df).collect()}
    assert all(v for (name, _), v in checks.items() if name == "required_column")
    types = {r["column_name"]: r["passed"] for r in quality.column_type_check(df.drop("species")).collect()}
    assert types["sepal_length"] and not types["species"]


def test_histogram_constant_column_and_counts(spark):
    df = spark.createDataFrame([(2.0, 2.0), (2.0, None), (2.0, NAN), (2.0, INF)], "a double, b double")
    hist = profile.histogram(df, ["a", "b"], bins=15).collect()
    assert len(hist) == 30
    counts = {}
    for r in hist:
        counts[r["feature"]] = counts.get(r["feature"], 0) + r["count"]
    assert counts == {"a": 4, "b": 1}
    assert min(r["bin_start"] for r in hist) == 1.5


def test_histogram_maximum_in_last_bin(spark):
    df = spark.createDataFrame([(0.0,), (1.5,), (15.0,)], "a double")
    bins = {r["bin"]: r["count"] for r in profile.histogram(df, ["a"], bins=15).collect()}
    assert bins[1] == 1 and bins[2] == 1 and bins[15] == 1


def test_correlation_constant_column_is_null(spark):
    df = spark.createDataFrame([(1.0, 5.0, 2.0), (2.0, 5.0, 4.1), (3.0, 5.0, None), (4.0, 5.0, 8.0)],
                               "a double, b double, c double")
    corr = {(r["feature_a"], r["feature_b"]): r for r in profile.correlation_matrix(df, ["a", "b", "c"]).collect()}
    assert corr[("a", "b")]["correlation"] is None and corr[("b", "b")]["correlation"] is None
    assert corr[("a", "a")]["correlation"] == 1.0 and corr[("a", "c")]["n"] == 3
    assert corr[("a", "c")]["correlation"] == pytest.approx(np.corrcoef([1, 2, 4], [2, 4.1, 8])[0, 1])
    assert corr[("a", "c")]["correlation"] == corr[("c", "a")]["correlation"]


def test_class_quotas_follow_largest_remainder(spark):
    def quotas(counts):
        rows = spark.createDataFrame(list(counts.items()), "species string, count long")
        return {r["species"]: r["__q"] for r in classify.class_quotas(rows, "species", 0.2).collect()}

    assert quotas({"a": 50, "b": 50, "c": 50}) == {"a": 10, "b": 10, "c": 10}
    assert quotas({"a": 7, "b": 7, "c": 1}) == {"a": 2, "b": 1, "c": 0}
    assert sum(quotas({"a": 3, "b": 4, "c": 8}).values()) == 3


def test_stratified_split_is_exact_and_partition_independent(spark):
    rows = [(i, f"b{i % 3}", c) for c in ("x", "y", "z") for i in range(50 * "xyz".index(c), 50 * "xyz".index(c) + 50)]
    df = spark.createDataFrame(rows, "sample_id long, batch_id string, species string")
    one = classify.stratified_split(df, "species", ["sample_id", "batch_id"])
    counts = {r["species"]: r["count"] for r in one.filter(F.col("split") == "test").groupBy("species").count().collect()}
    assert counts == {"x": 10, "y": 10, "z": 10}
    assert one.count() == 150 and one.select("sample_id", "batch_id").distinct().count() == 150
    other = classify.stratified_split(df.repartition(5), "species", ["sample_id", "batch_id"])
    assert _test_ids(one) == _test_ids(other)


def _test_ids(df):
    return sorted(r["sample_id"] for r in df.filter(F.col("split") == "test").collect())


def test_metrics_with_a_never_predicted_class(spark):
    df = spark.createDataFrame([("a", "a"), ("a", "a"), ("b", "a"), ("c", "c"), ("c", "b")], "y string, p string")
    per = {r["class_name"]: r for r in classify.per_class_metrics(df, "y", "p").collect()}
    assert per["b"]["precision"] == 0.0 and per["b"]["recall"] == 0.0
    w = classify.weighted_metrics(df, "y", "p").first()
    assert w["recall"] == pytest.approx(w["accuracy"]) and w["accuracy"] == pytest.approx(3 / 5)
    report = {r["class_name"]: r for r in classify.classification_report(df, "y", "p").collect()}
    assert report["accuracy"]["support"] == 5 and report["macro avg"]["precision"] == pytest.approx((2 / 3 + 0 + 1) / 3)


def _event(i, ts, pipeline, status, logger="app.monitoring", message=None):
    return (i, ts, "INFO", logger, message or f"Pipeline {pipeline} {status}", pipeline, status)


EVENT_SCHEMA = ("event_id long, ts timestamp, level string, logger string, message string, pipeline_name string, "
                "pipeline_status string")


def test_run_durations_pairs_across_time_chunks(spark):
    h = timedelta(hours=1)
    rows = [
        _event(1, T0, "p", "Started"), _event(2, T0 + 3 * h, "p", "Success"),        # spans chunks
        _event(3, T0 + 4 * h, "p", "Started"), _event(4, T0 + 5 * h, "p", "Started"),  # start without end
        _event(5, T0 + 9 * h, "p", "Failed"), _event(5, T0 + 9 * h, "p", "Failed"),    # stored twice
        _event(6, T0 + 10 * h, "p", "Success"),                                         # end without start
        _event(7, T0, "q", "Started"),                                                  # never ends
    ]
    runs = {r["start_event_id"]: r for r in runlog.run_durations(spark.createDataFrame(rows, EVENT_SCHEMA)).collect()}
    assert set(runs) == {1, 3, 4, 7}
    assert runs[1]["end_event_id"] == 2 and runs[1]["duration_seconds"] == 3 * 3600
    assert runs[3]["end_event_id"] is None and runs[7]["duration_seconds"] is None
    assert runs[4]["end_status"] == "Failed" and runs[4]["duration_seconds"] == 4 * 3600


def test_structure_keeps_malformed_lines(spark):
    # Log lines made up for the test, in the two layouts and a few broken forms.
    lines = [
        (1, "f", "2026-03-01 10:00:00,123 [main] WARNING  app.monitoring  - Pipeline bronze_ingest failed: boom\r"),
        (2, "f", "METRIC 2026-03-01 10:00:01,000 INFO metrics - data_quality.main.bronze.specimens.record_count=12"),
        (3, "f", "2026-02-30 10:00:00,000 [main] INFO x - Data quality check for a.b.c: FAILED"),
        (4, "f", "2026-03-01 10:00:00,000 [Thr"),
        (5, "f", ""),
    ]
    df = spark.createDataFrame(lines, "line_id long, file string, line string")
    out = {r["line_id"]: r for r in runlog.structure_run_logs(df).collect()}
    assert out[1]["kind"] == "log" and out[1]["level"] == "WARN" and out[1]["error_message"] == "boom"
    assert out[1]["pipeline_name"] == "bronze_ingest" and out[1]["pipeline_status"] == "Failed"
    assert out[1]["ts"] == datetime(2026, 3, 1, 10, 0, 0, 123000, tzinfo=UTC).astimezone().replace(tzinfo=None)
    assert out[3]["kind"] == "log" and out[3]["ts"] is None and out[3]["table_name"] == "a.b.c"
    assert out[4]["kind"] is None and out[4]["message"] is None and out[5]["kind"] is None
    metric = runlog.extract_metrics(runlog.structure_run_logs(df)).first()
    assert (metric["scope"], metric["subject"], metric["name"], metric["value"]) == (
        "data_quality", "main.bronze.specimens", "record_count", 12.0)


def test_dot_product_edges(spark):
    rows = [(1, [1.0, 1.0], [5.0, 5.0]), (2, [1.0], [1.0, 2.0]), (3, [], []), (4, None, [1.0]),
            (5, [NAN], [1.0]), (6, [None, 1.0], [1.0, 1.0]), (7, [2.0, 3.0], [4.0, 1.0])]
    df = spark.createDataFrame(rows, "pair_id long, v1 array<double>, v2 array<double>")
    out = {r["pair_id"]: r for r in vectors.dot_product_alerts(df, "v1", "v2", 10.0).collect()}
    assert out[1]["dot"] == 10.0 and not out[1]["alert"]
    assert out[2]["dot"] is None and out[3]["dot"] == 0.0 and out[4]["dot"] is None
    assert np.isnan(out[5]["dot"]) and not out[5]["alert"] and out[6]["dot"] is None
    assert out[7]["dot"] == 11.0 and out[7]["alert"]


def test_top_terms_breaks_ties_by_term(spark):
    df = spark.createDataFrame([("d", "b", 3), ("d", "a", 3), ("d", "c", 5), ("e", "z", 1)],
                               "bucket string, term string, n long")
    top = sorted((r["bucket"], r["term"]) for r in runlog.top_terms(df, ["bucket"], "term", "n", 2).collect())
    assert top == [("d", "a"), ("d", "c"), ("e", "z")]
