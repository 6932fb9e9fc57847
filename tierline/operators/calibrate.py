"""Calibration: how often a model is right at each confidence it states, by isotonic regression."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierline.operators.classify import latest_reviews

BANDS = 64  # stretches of confidence that are pooled on their own first
BUCKETS = 1024  # stretches that scored rows and steps are matched by

POOL = "low double, high double, hits double, n double"


def pool_violators(points: pd.DataFrame) -> pd.DataFrame:
    """Merge neighbours until the share of hits rises from each pool to the next.

    The order of merging makes no difference, so points may be pooled in stretches first.
    """
    pools: list[list[float]] = []
    for low, high, hits, n in points.sort_values("low")[["low", "high", "hits", "n"]].itertuples(index=False):
        pools.append([low, high, hits, n])
        while len(pools) > 1 and pools[-2][2] * pools[-1][3] >= pools[-1][2] * pools[-2][3]:
            _, high, hits, n = pools.pop()
            pools[-1][1:] = [high, pools[-1][2] + hits, pools[-1][3] + n]
    return pd.DataFrame(pools, columns=["low", "high", "hits", "n"])


def stretch(confidence: str, count: int) -> Column:
    return F.least(F.floor(F.greatest(F.least(F.col(confidence), F.lit(1.0)), F.lit(0.0)) * count), F.lit(count - 1)).cast("int")


def calibration_steps(scored: DataFrame, reviews: DataFrame, model: list[str], label: str) -> DataFrame:
    """Per model, the stretches [x0, x1) of confidence over which accuracy goes from y0 to y1 in a straight line."""
    truth = latest_reviews(reviews, label).filter("truth IS NOT NULL")
    judged = scored.filter(F.col("predicted_class").isNotNull() & F.col("confidence").isNotNull() & ~F.isnan("confidence")).join(truth, "sample_id")
    hit = (F.col("predicted_class") == F.col("truth")).cast("double")
    points = judged.groupBy(*model, F.col("confidence").alias("low")).agg(F.sum(hit).alias("hits"), F.count(F.lit(1)).cast("double").alias("n"))
    points = points.withColumns({"high": F.col("low"), "band": stretch("low", BANDS)})
    keys = ", ".join(f"`{c}` {scored.schema[c].dataType.simpleString()}" for c in model)

    def pooled(rows: pd.DataFrame) -> pd.DataFrame:
        pools = pool_violators(rows)
        for place, name in enumerate(model):
            pools.insert(place, name, rows[name].iloc[0])
        return pools

    pools = points.groupBy(*model, "band").applyInPandas(pooled, f"{keys}, {POOL}").groupBy(*model).applyInPandas(pooled, f"{keys}, {POOL}")
    order = Window.partitionBy(*model).orderBy("low")
    pools = pools.withColumn("share", F.col("hits") / F.col("n"))
    pools = pools.withColumns({"following": F.lead("low").over(order), "next_share": F.lead("share").over(order), "opens": F.row_number().over(order) == 1})
    step = lambda x0, x1, y1: F.struct(x0.alias("x0"), x1.alias("x1"), F.col("share").alias("y0"), y1.alias("y1"))
    far = F.lit(math.inf)
    steps = F.array(step(F.when(F.col("opens"), -far).otherwise(F.col("low")), F.col("high"), F.col("share")),
                    step(F.col("high"), F.coalesce("following", far), F.coalesce("next_share", "share")))
    return pools.select(*model, F.inline(steps)).filter("x0 < x1")


def calibrated(scored: DataFrame, steps: DataFrame, model: list[str]) -> DataFrame:
    """Add ``calibrated_confidence``; NULL where the confidence is missing or the model has no steps."""
    near = steps.withColumn("bucket", F.explode(F.sequence(stretch("x0", BUCKETS), stretch("x1", BUCKETS)))).withColumnsRenamed({c: f"__{c}" for c in model})
    x = F.col("confidence")
    rows = scored.withColumn("__bucket", F.when(~F.isnan(x), stretch("confidence", BUCKETS)))
    same = [F.col(c) == F.col(f"__{c}") for c in model] + [F.col("__bucket") == F.col("bucket"), x >= F.col("x0"), (x < F.col("x1"))]
    slope = F.when(F.col("y0") == F.col("y1"), F.lit(0.0)).otherwise((x - F.col("x0")) * (F.col("y1") - F.col("y0")) / (F.col("x1") - F.col("x0")))
    return rows.join(near, same, "left").select(*scored.columns, (F.col("y0") + slope).alias("calibrated_confidence"))
