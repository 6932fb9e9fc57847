"""Approximate quantiles against the sorted values they stand for."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from math import isnan

import pytest

from tierline.queries import layers, runlog, scoring


def assert_ranks(values: list[float], found: dict[float, float]) -> None:
    """Each quantile is one of the values, and its rank is off by a thousandth of them at most, or by one."""
    values = sorted(values)
    for p, value in found.items():
        first, last = bisect_left(values, value), bisect_right(values, value)
        assert first < last
        assert first - 1 - len(values) / 1000 <= p * len(values) <= last + 1 + len(values) / 1000


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_durations_of_each_pipeline(spark, data_root, fresh_lake, scale):
    durations = defaultdict(list)
    for run in runlog.run_durations(spark, f"{data_root}/{scale}").collect():
        if run["duration_seconds"] is not None and run["pipeline_name"] is not None:
            durations[run["pipeline_name"]].append(run["duration_seconds"])
    found = runlog.approx_duration_percentiles(spark, f"{data_root}/{scale}").collect()
    assert sorted(r["pipeline_name"] for r in found) == sorted(durations)
    for row in found:
        own = durations[row["pipeline_name"]]
        assert (row["finished"], row["max_seconds"]) == (len(own), max(own))
        assert_ranks(own, {0.5: row["p50"], 0.9: row["p90"], 0.99: row["p99"]})


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_measurements_of_each_class(spark, data_root, fresh_lake, scale):
    values = defaultdict(list)
    for row in layers.silver_transform(spark, f"{data_root}/{scale}").collect():
        for feature in ("sepal_length", "sepal_width", "petal_length", "petal_width"):
            if not isnan(row[feature]):
                values[row["species"], feature].append(row[feature])
    found = scoring.approx_feature_quantiles(spark, f"{data_root}/{scale}").collect()
    assert sorted((r["species"], r["feature"]) for r in found) == sorted(values)
    for row in found:
        own = values[row["species"], row["feature"]]
        assert (row["n"], row["min"], row["max"]) == (len(own), min(own), max(own))
        assert_ranks(own, {0.25: row["q25"], 0.5: row["q50"], 0.75: row["q75"]})
