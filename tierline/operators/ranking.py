"""Positions and exact quantiles without putting a whole group into one task.

A window ``row_number() OVER (PARTITION BY g ORDER BY v)`` sends every row of a
group to one task, so a group holding a third of the data serialises a third of
the job. Here rows are range-partitioned on ``(g, v)`` instead: a large group is
spread over many consecutive partitions, each partition is sorted locally, and a
small per-(partition, group) table of counts turns local row numbers into ranks.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierline.session import materialize

BROADCAST_ROWS = 100_000  # a few MB of counts

_PID = "__pid"
_MID = "__mid"
_CNT = "__cnt"
_FIRST = "__first"
_BEFORE = "__before"
_N = "__n"


def _null_safe_join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    cond = [left[k].eqNullSafe(right[k]) if k != _PID else left[k] == right[k] for k in keys]
    joined = left.join(right, cond, "inner")
    return joined.select(left["*"], *[right[c] for c in right.columns if c not in keys])


def with_position(df: DataFrame, partition_cols: list[str], order: list[Column], name: str = "position",
                  group_size: str | None = None, num_partitions: int | None = None,
                  max_groups: int | None = None) -> DataFrame:
    """Add the 0-based position of each row within ``partition_cols`` under ``order``.

    Ties in ``order`` get distinct consecutive positions in an unspecified order, so
    callers break ties with enough columns when the choice matters. ``group_size``
    optionally names a column holding the group's row count.

    The per-(partition, group) span table has at most ``partitions + groups - 1``
    rows. When the caller bounds the number of groups with ``max_groups`` it is
    broadcast if it stays below ``BROADCAST_ROWS``, so the sorted rows are never shuffled
    a second time; otherwise the join is left to adaptive execution, which broadcasts it only at a measured size.
    """
    spark = df.sparkSession
    parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(c).asc_nulls_first() for c in partition_cols]
    ordered = df.repartitionByRange(parts, *keys, *order).sortWithinPartitions(*keys, *order)
    tagged = ordered.withColumn(_PID, F.spark_partition_id()).withColumn(_MID, F.monotonically_increasing_id())
    # Range bounds come from sampling the input, whose row order after a shuffle is
    # not fixed, so partition ids and row ids are pinned by writing them once to the
    # shared checkpoint folder; span counts and rows then agree by construction.
    tagged = materialize(tagged, "positions")
    spans = tagged.groupBy(_PID, *partition_cols).agg(F.count(F.lit(1)).alias(_CNT), F.min(_MID).alias(_FIRST))
    by_group = Window.partitionBy(*partition_cols)
    spans = spans.withColumn(_BEFORE, F.sum(_CNT).over(by_group.orderBy(_PID)) - F.col(_CNT))
    if group_size:
        spans = spans.withColumn(_N, F.sum(_CNT).over(by_group))
    if max_groups is not None and parts + max_groups <= BROADCAST_ROWS:
        spans = F.broadcast(spans)
    ranked = _null_safe_join(tagged, spans, [_PID, *partition_cols])
    ranked = ranked.withColumn(name, F.col(_BEFORE) + F.col(_MID) - F.col(_FIRST))
    if group_size:
        ranked = ranked.withColumnRenamed(_N, group_size)
    return ranked.drop(_PID, _MID, _CNT, _FIRST, _BEFORE)


def _suffix(p: float) -> str:
    text = f"{p:g}".replace(".", "_")
    return text


def exact_quantiles(df: DataFrame, group_cols: list[str], value_col: str, probs: list[float],
                    names: list[str] | None = None, max_groups: int | None = None) -> DataFrame:
    """Exact quantiles per group by linear interpolation between order statistics.

    For probability p and n values, the position is p * (n - 1) from 0 in sorted
    order (values 1, 2, 4, 8 give 1.75, 3, 5 for the quartiles). Rows whose value is
    NULL are ignored; the caller masks NaN. Output: group columns, ``n`` and one
    column per probability (``names`` or ``q<p>``). Groups without values give no row.
    ``max_groups`` is an upper bound on the number of groups, when the caller knows one.
    """
    names = names or [f"q{_suffix(p)}" for p in probs]
    values = df.select(*group_cols, F.col(value_col).alias("__v")).filter(F.col("__v").isNotNull())
    ranked = with_position(values, group_cols, [F.col("__v").asc()], name="__r", group_size="__size",
                           max_groups=max_groups)
    wanted = []
    picks = []
    for p, out in zip(probs, names):
        pos = F.lit(p) * (F.col("__size") - 1)
        lo, hi = F.floor(pos), F.ceil(pos)
        wanted += [F.col("__r") == lo, F.col("__r") == hi]
        picks.append((out, p))
    keep = wanted[0]
    for cond in wanted[1:]:
        keep = keep | cond
    aggs = [F.max("__size").alias("n")]
    for out, p in picks:
        pos = F.lit(p) * (F.col("__size") - 1)
        aggs.append(F.max(F.when(F.col("__r") == F.floor(pos), F.col("__v"))).alias(f"{out}__lo"))
        aggs.append(F.max(F.when(F.col("__r") == F.ceil(pos), F.col("__v"))).alias(f"{out}__hi"))
        aggs.append(F.max(pos - F.floor(pos)).alias(f"{out}__frac"))
    picked = ranked.filter(keep).groupBy(*group_cols).agg(*aggs)
    cols = [F.col(c) for c in group_cols] + [F.col("n")]
    for out, _ in picks:
        lo, hi, frac = F.col(f"{out}__lo"), F.col(f"{out}__hi"), F.col(f"{out}__frac")
        cols.append(F.when(frac == 0, lo).otherwise(lo + (hi - lo) * frac).alias(out))
    return picked.select(*cols)


def approx_quantiles(df: DataFrame, group_cols: list[str], value_col: str, probs: list[float],
                     names: list[str] | None = None, relative_error: float = 0.001, also: tuple[Column, ...] = ()) -> DataFrame:
    """Approximate quantiles per group with Spark's mergeable quantile sketch.

    Each returned value is a value of the group whose rank is within
    ``relative_error * n`` of the exact rank; partial sketches merge map-side, so a
    hot group costs no more than a cold one. ``also``: named aggregates of the same
    non-NULL rows, computed in the same pass.
    """
    names = names or [f"q{_suffix(p)}" for p in probs]
    accuracy = max(1, int(math.ceil(1.0 / relative_error)))
    est = F.percentile_approx(F.col(value_col), list(probs), accuracy)
    out = df.filter(F.col(value_col).isNotNull()).groupBy(*group_cols).agg(est.alias("__q"), *also)
    return out.select("*", *[F.col("__q")[i].alias(n) for i, n in enumerate(names)]).drop("__q")
