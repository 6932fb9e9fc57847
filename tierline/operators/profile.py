"""Profiling: group summaries, frequencies, descriptive statistics, box statistics,
histograms and correlations.

All of them are aggregations with map-side partial aggregation; exact quantiles go
through ``tierline.operators.ranking`` so that no column or class is ever sorted
inside a single task.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierline.functions import is_present
from tierline.operators.ranking import approx_quantiles, exact_quantiles, with_position


def distinct_values(df: DataFrame, col: str) -> DataFrame:
    """Distinct stored values of a column, NULL included, compared exactly."""
    return df.select(col).distinct()


def group_summary(df: DataFrame, key: str, cols: list[str], prefix: str = "avg_",
                  count_name: str = "count_records") -> DataFrame:
    """Mean of each column per key and the number of rows per key.

    Means skip NULLs, the count does not. Partial aggregation runs before the
    shuffle, so a key holding a third of the rows sends one partial row per task.
    """
    aggs = [F.avg(c).alias(f"{prefix}{c}") for c in cols] + [F.count(F.lit(1)).alias(count_name)]
    return df.groupBy(key).agg(*aggs)


def value_counts(df: DataFrame, col: str, count_name: str = "row_count") -> DataFrame:
    """Rows per non-NULL value."""
    return df.filter(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias(count_name))


def rank_counts(counts: DataFrame, value_col: str, count_col: str = "row_count", rank_name: str = "rank") -> DataFrame:
    """Dense 1-based rank by count descending, ties by value ascending (binary order).

    The rank is computed by a range-partitioned sort, not a single-partition window.
    """
    ranked = with_position(counts, [], [F.col(count_col).desc(), F.col(value_col).asc()], name="__pos")
    return ranked.withColumn(rank_name, (F.col("__pos") + 1).cast("int")).drop("__pos")


def _present(col: str) -> Column:
    return F.when(is_present(col), F.col(col))


def _long_values(df: DataFrame, cols: list[str], keys: list[str] | None = None,
                 finite: bool = False) -> DataFrame:
    """Unpivot ``cols`` into (keys..., feature, value), dropping NULL/NaN (and infinite) values."""
    keys = keys or []
    long = df.select(*keys, *cols).unpivot(keys, cols, "feature", "value")
    keep = is_present("value")
    if finite:
        keep = keep & (F.abs(F.col("value")) != F.lit(float("inf")))
    return long.filter(keep)


def describe_numeric(df: DataFrame, cols: list[str]) -> DataFrame:
    """count, mean, sample std, min, linearly interpolated quartiles and max per column.

    NULL and NaN are missing; each column uses its own present values.
    """
    long = _long_values(df, cols)
    moments = long.groupBy("feature").agg(
        F.count(F.lit(1)).alias("count"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"), F.min("value").alias("min"), F.max("value").alias("max"))
    quart = exact_quantiles(long, ["feature"], "value", [0.25, 0.5, 0.75], ["q25", "q50", "q75"],
                            max_groups=len(cols))
    features = df.sparkSession.createDataFrame([(c, i) for i, c in enumerate(cols)], "feature string, __ord int")
    out = F.broadcast(features).join(moments, "feature", "left").join(quart.drop("n"), "feature", "left")
    return out.orderBy("__ord").select(
        "feature", F.coalesce("count", F.lit(0)).cast("long").alias("count"), "mean",
        F.when(F.col("count") >= 2, F.col("std")).alias("std"),
        "min", "q25", "q50", "q75", "max")


def box_stats(df: DataFrame, key: str, cols: list[str], whis: float = 1.5) -> DataFrame:
    """Per key and feature: quartiles, whiskers at the furthest values within
    ``whis`` interquartile ranges of the box, and the number of values outside."""
    long = _long_values(df.filter(F.col(key).isNotNull()), cols, [key])
    quart = exact_quantiles(long, [key, "feature"], "value", [0.25, 0.5, 0.75], ["q1", "median", "q3"])
    fences = quart.withColumn("iqr", F.col("q3") - F.col("q1")).withColumns({
        "__lo": F.col("q1") - F.lit(whis) * F.col("iqr"),
        "__hi": F.col("q3") + F.lit(whis) * F.col("iqr"),
    })
    # One row per (key, feature): small, and joined back by key so the values are not re-sorted.
    marked = long.join(fences.select(key, "feature", "__lo", "__hi"), [key, "feature"])
    inside = (F.col("value") >= F.col("__lo")) & (F.col("value") <= F.col("__hi"))
    whiskers = marked.groupBy(key, "feature").agg(
        F.min(F.when(inside, F.col("value"))).alias("lower_whisker"),
        F.max(F.when(inside, F.col("value"))).alias("upper_whisker"),
        F.count_if(~inside).alias("outliers"))
    return fences.join(whiskers, [key, "feature"]).select(
        key, "feature", "n", "q1", "median", "q3", "iqr", "lower_whisker", "upper_whisker", "outliers")


def histogram(df: DataFrame, cols: list[str], bins: int = 15) -> DataFrame:
    """Equal-width bins over one range shared by all columns; the maximum falls in the last bin.

    NULL, NaN and infinite values are skipped. A constant range is widened by 0.5 on
    each side. Empty bins are kept with count 0. The range is one aggregate row read
    back to the driver (two numbers), so the binning itself runs with literals.
    """
    long = _long_values(df, cols, finite=True)
    bounds = long.agg(F.min("value").alias("lo"), F.max("value").alias("hi")).first()
    spark = df.sparkSession
    grid = spark.createDataFrame([(c, b) for c in cols for b in range(1, bins + 1)], "feature string, bin int")
    if bounds is None or bounds["lo"] is None:
        return grid.select("feature", "bin", F.lit(None).cast("double").alias("bin_start"),
                           F.lit(None).cast("double").alias("bin_end"), F.lit(0).cast("long").alias("count"))
    lo, hi = float(bounds["lo"]), float(bounds["hi"])
    if hi == lo:
        lo, hi = lo - 0.5, hi + 0.5
    width = (hi - lo) / bins
    idx = F.least(F.floor((F.col("value") - F.lit(lo)) / F.lit(width)) + 1, F.lit(bins)).cast("int")
    counts = long.groupBy("feature", idx.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    out = F.broadcast(grid).join(counts, ["feature", "bin"], "left")
    start = F.lit(lo) + (F.col("bin") - 1) * F.lit(width)
    return out.select("feature", "bin", start.alias("bin_start"), (start + F.lit(width)).alias("bin_end"),
                      F.coalesce("count", F.lit(0)).cast("long").alias("count"))


def correlation_matrix(df: DataFrame, cols: list[str]) -> DataFrame:
    """Pearson correlation for every ordered pair on pairwise-complete rows; one aggregate pass.

    NULL when fewer than two rows or either column is constant over them; the
    diagonal is exactly 1 otherwise, and the matrix is symmetric by construction.
    """
    aggs = []
    pairs = list(combinations(range(len(cols)), 2)) + [(i, i) for i in range(len(cols))]
    for i, j in pairs:
        a, b = cols[i], cols[j]
        both = is_present(a) & is_present(b)
        xa, xb = F.when(both, F.col(a)), F.when(both, F.col(b))
        aggs += [F.count_if(F.coalesce(both, F.lit(False))).alias(f"n_{i}_{j}"),
                 F.covar_samp(xa, xb).alias(f"c_{i}_{j}"),
                 F.stddev_samp(xa).alias(f"sa_{i}_{j}"), F.stddev_samp(xb).alias(f"sb_{i}_{j}")]
    row = df.agg(*aggs)
    structs = []
    for i, j in pairs:
        n, c, sa, sb = (F.col(f"{p}_{i}_{j}") for p in ("n", "c", "sa", "sb"))
        valid = (n >= 2) & (sa > 0) & (sb > 0)
        value = F.when(valid, F.lit(1.0) if i == j else F.try_divide(c, sa * sb))
        structs.append(F.struct(F.lit(cols[i]).alias("feature_a"), F.lit(cols[j]).alias("feature_b"),
                                n.alias("n"), value.alias("correlation")))
        if i != j:
            structs.append(F.struct(F.lit(cols[j]).alias("feature_a"), F.lit(cols[i]).alias("feature_b"),
                                    n.alias("n"), value.alias("correlation")))
    return row.select(F.inline(F.array(*structs)))


def class_means(df: DataFrame, key: str, cols: list[str], prefix: str = "mean_",
                count_name: str = "row_count") -> DataFrame:
    """Row count and mean of each present (not NULL, not NaN) value per non-NULL key."""
    aggs = [F.count(F.lit(1)).alias(count_name)] + [F.avg(_present(c)).alias(f"{prefix}{c}") for c in cols]
    return df.filter(F.col(key).isNotNull()).groupBy(key).agg(*aggs)


def class_points(df: DataFrame, label: str, x: str, y: str, classes: list[str],
                 keep: list[str] | None = None) -> DataFrame:
    """Per-class (x, y) points behind a scatter plot; absent classes give no rows."""
    return df.filter(F.col(label).isin(classes)).select(*(keep or []), label, F.col(x).alias("x"),
                                                        F.col(y).alias("y"))


def class_shares(df: DataFrame, run_col: str, label: str) -> DataFrame:
    """Per run and predicted class: rows, all rows of the run, and the class's share in percent."""
    per_class = df.filter(F.col(run_col).isNotNull()).groupBy(run_col, label).agg(F.count(F.lit(1)).alias("row_count"))
    # The window sees one row per class of a run, not the rows themselves.
    out = per_class.withColumn("run_rows", F.sum("row_count").over(Window.partitionBy(run_col))).filter(F.col(label).isNotNull())
    return out.withColumn("share_percent", F.lit(100.0) * F.col("row_count") / F.col("run_rows"))


def preview(df: DataFrame, n: int, order_by: list[Column]) -> DataFrame:
    """First ``n`` rows in a fixed order (a distributed top-k, no global sort)."""
    return df.orderBy(*order_by).limit(n)


def approx_group_quantiles(df: DataFrame, key: str, cols: list[str], probs: list[float],
                           names: list[str], relative_error: float = 0.001) -> DataFrame:
    """Exact n, min and max and approximate quantiles per key and column."""
    long = df.select(key, *cols).unpivot([key], cols, "feature", "value")
    long = long.filter(F.col(key).isNotNull() & ~F.isnan("value"))
    exact = F.count(F.lit(1)).alias("n"), F.min("value").alias("min"), F.max("value").alias("max")
    return approx_quantiles(long, [key, "feature"], "value", probs, names, relative_error, exact)


def run_report(df: DataFrame, run_col: str, label: str, cols: list[str]) -> DataFrame:
    """Per run, as (section, subject, statistic, value): its rows, the count and percentage of each
    class, and count, mean, std, min, quartiles and max of each column's present values."""
    runs = df.groupBy(run_col).agg(F.count(F.lit(1)).alias("row_count"), *[
        F.struct(F.lit(c).alias("subject"), F.count(_present(c)).alias("count"), F.avg(_present(c)).alias("mean"), F.stddev_samp(_present(c)).alias("std"),
                 F.min(_present(c)).alias("min"), F.max(_present(c)).alias("max")).alias(f"__{c}") for c in cols])

    def statistics(section: str, subject: Column, values: dict[str, str]) -> list[Column]:
        rows = [F.struct(F.lit(name).alias("statistic"), F.col(c).cast("double").alias("value")) for name, c in values.items()]
        return [F.lit(section).alias("section"), subject.cast("string").alias("subject"), F.inline(F.array(*rows))]

    shares = class_shares(df, run_col, label)
    features = runs.select(run_col, F.inline(F.array(*[F.col(f"__{c}") for c in cols])))
    quartiles = exact_quantiles(_long_values(df, cols, [run_col]), [run_col, "feature"], "value", [0.25, 0.5, 0.75], ["q25", "q50", "q75"])
    same = features[run_col].eqNullSafe(quartiles[run_col]) & (features["subject"] == quartiles["feature"])
    features = features.join(quartiles, same, "left").select(features["*"], "q25", "q50", "q75")
    features = features.withColumn("std", F.when(F.col("count") >= 2, F.col("std")))
    return (runs.select(run_col, *statistics("run", F.lit(None), {"row_count": "row_count"}))
            .union(shares.select(run_col, *statistics("class", F.col(label), {"count": "row_count", "percent": "share_percent"})))
            .union(features.select(run_col, *statistics("feature", F.col("subject"), {
                "count": "count", "mean": "mean", "std": "std", "min": "min", "25%": "q25", "50%": "q50", "75%": "q75", "max": "max"}))))


def label_shares(sides: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Share of each non-NULL label on each side, 0 where only the other side has it, NULL where a side has none at all."""
    counts = None
    for side, (df, col) in sides.items():
        own = df.filter(F.col(col).isNotNull()).groupBy(F.col(col).alias("subject")).agg(F.count(F.lit(1)).alias("n")).withColumn("side", F.lit(side))
        counts = own if counts is None else counts.union(own)
    by_label = counts.groupBy("subject").agg(*[F.coalesce(F.sum(F.when(F.col("side") == s, F.col("n"))), F.lit(0)).alias(s) for s in sides])
    totals = counts.agg(*[F.sum(F.when(F.col("side") == s, F.col("n"))).alias(s) for s in sides]).first()
    return by_label.select("subject", *[F.try_divide(F.col(s), F.lit(totals[s]).cast("long")).alias(s) for s in sides])


def finite_means(df: DataFrame, cols: list[str]) -> list[float | None]:
    """Mean of each column's finite values."""
    finite = {c: F.when(is_present(c) & (F.abs(c) != F.lit(float("inf"))), F.col(c)) for c in cols}
    return list(df.agg(*[F.avg(v).alias(c) for c, v in finite.items()]).first())
