"""Hard negatives for contrastive training: vectors of another label that score nearly as high as a positive.

An angle differs from another by at most the angle between their vectors. So from the angles that
two vectors have to a common reference direction follows an interval for the angle between them,
and with the norms one for their score. Vectors are kept in windows of similar angle, and an anchor
is only compared with windows whose interval overlaps the scores it looks for.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierline.operators.ranking import with_position
from tierline.session import materialize

REFERENCES = 8
SAMPLED = 2000  # vectors that the reference directions are chosen from; they decide on speed, not on results
WINDOW_ROWS = 8192
WINDOWS_A_CHUNK = 4096
ANCHORS_A_BLOCK = 2048
AT_ONCE = 256  # anchors compared with a window in one product
ANGLE_MARGIN = 1e-6  # more than the arc cosine of a rounded cosine can be wrong by

POINTS = "id bigint, label string, part string, vector binary, norm double, angle double"
SCORED = "anchor bigint, wanted int, id bigint, score bigint"


def matrix(packed: pa.ChunkedArray) -> np.ndarray:
    """Rows of equal length from packed vectors."""
    parts = packed.to_pylist()
    return np.frombuffer(b"".join(parts)).reshape(len(parts), -1)


def angles(rows: np.ndarray, directions: np.ndarray) -> np.ndarray:
    """Angle of each row to each direction of length one; 0 for a row of zeros, whose scores are 0 anyway."""
    norms = np.linalg.norm(rows, axis=1, keepdims=True)
    return np.arccos(np.clip(np.divide(rows @ directions.T, norms, out=np.ones((len(rows), len(directions))), where=norms > 0), -1, 1))


def reference_directions(sample: list[np.ndarray]) -> dict[int, np.ndarray]:
    """For each vector length, directions of sampled vectors that lie as far apart as possible."""
    found = {}
    for length in {len(v) for v in sample}:
        units = np.stack([v / np.linalg.norm(v) for v in sample if len(v) == length])
        chosen = [0]
        nearest = units @ units[0]
        while len(chosen) < min(REFERENCES, len(units)):
            chosen.append(int(nearest.argmin()))
            nearest = np.maximum(nearest, units @ units[chosen[-1]])
        found[length] = units[chosen]
    return found


def directions_for(references: dict[int, np.ndarray], length: int) -> np.ndarray:
    """The directions for vectors of a length; the first axis where the sample held none."""
    return references.get(length, np.eye(1, length))


def placed_points(df: DataFrame, scale: int, vec_id: str, vector: str, label: str) -> tuple[DataFrame, dict[int, np.ndarray]]:
    """One row per usable vector with its nearest reference direction (in ``part``) and its angle to that."""
    usable = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))) & (F.size(vector) > 0)
    whole = F.transform(vector, lambda c: F.floor(F.lit(float(scale)) * c.cast("double")).cast("double"))
    rows = df.filter(usable & F.col(label).isNotNull() & F.col(vec_id).isNotNull()).select(
        F.col(vec_id).cast("bigint").alias("id"), F.col(label).cast("string").alias("label"), whole.alias("x"))
    rows = rows.groupBy("id").agg(F.min(F.struct("label", "x")).alias("v")).select("id", "v.label", "v.x")
    rows = materialize(rows, "scored-vectors")
    sample = rows.filter(F.exists("x", lambda c: c != 0)).orderBy(F.xxhash64("id"), "id").limit(SAMPLED).collect()
    references = reference_directions([np.array(r["x"]) for r in sample])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.array([len(x) for x in batch.column(2).to_pylist()])
            whole, starts = np.array(batch.column(2).flatten()), np.r_[0, sizes.cumsum()]
            parts, nearest, norms = np.empty(len(sizes), object), np.zeros(len(sizes)), np.zeros(len(sizes))
            for size in np.unique(sizes):
                places = np.flatnonzero(sizes == size)
                x = whole[starts[places][:, None] + np.arange(size)]
                to_each = angles(x, directions_for(references, size))
                parts[places] = [f"{size}/{r}" for r in to_each.argmin(axis=1)]
                nearest[places], norms[places] = to_each.min(axis=1), np.linalg.norm(x, axis=1)
            packed = [whole[a:b].tobytes() for a, b in zip(starts[:-1], starts[1:])]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(parts, pa.string()), pa.array(packed, pa.binary()), pa.array(norms), pa.array(nearest)],
                                             names=["id", "label", "part", "vector", "norm", "angle"])

    return rows.mapInArrow(place, POINTS), references


def windowed(points: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The points with the window each is in, and one row per window with its range of angles and norms."""
    ranked = with_position(points, ["label", "part"], [F.col("angle"), F.col("id")])
    window = F.xxhash64("label", "part", F.floor(F.col("position") / WINDOW_ROWS))
    rows = materialize(ranked.withColumn("window", window).drop("position"), "windowed-vectors")
    ranges = rows.groupBy("window", "label", "part").agg(
        F.min("angle").alias("from"), F.max("angle").alias("to"), F.min("norm").alias("short"), F.max("norm").alias("long"), F.count("*").alias("size"))
    return rows, materialize(ranges, "vector-windows")


def score_ranges(anchors: np.ndarray, windows: dict[str, np.ndarray], references: dict[int, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """For each anchor and window, the least and the greatest score that a vector of the window can have.

    Both are widened by more than rounding can amount to. Windows of vectors of another length get an empty range.
    """
    length = anchors.shape[1]
    place = [p.split("/") for p in windows["part"]]
    fits = np.array([int(p[0]) == length for p in place])
    own = angles(anchors, directions_for(references, length))[:, [int(p[1]) if f else 0 for p, f in zip(place, fits)]]
    least = np.maximum(np.maximum(windows["from"] - own, own - windows["to"]) - ANGLE_MARGIN, 0)
    most = np.minimum(np.minimum(own + windows["to"], 2 * np.pi - own - windows["from"]) + ANGLE_MARGIN, np.pi)
    norms = np.linalg.norm(anchors, axis=1)[:, None]
    high, low = np.cos(least), np.cos(most)
    high = norms * np.where(high > 0, windows["long"], windows["short"]) * high
    low = norms * np.where(low > 0, windows["short"], windows["long"]) * low
    slack = 1 + 1e-9 * norms * windows["long"]
    return np.where(fits, low - slack, np.inf), np.where(fits, high + slack, -np.inf)


def columns(table: pa.Table, names: list[str]) -> dict[str, np.ndarray]:
    return {n: np.array(table.column(n).to_pylist()) for n in names}


def by_length(table: pa.Table) -> Iterator[pa.Table]:
    """The anchors in runs of equal vector length that can be compared at once."""
    sizes = np.array([len(v) for v in table.column("vector").to_pylist()])
    for size in np.unique(sizes):
        rows = np.flatnonzero(sizes == size)
        for start in range(0, len(rows), AT_ONCE):
            yield table.take(rows[start:start + AT_ONCE])


Need = Callable[[pa.Table, dict[str, np.ndarray], np.ndarray, np.ndarray], np.ndarray]
Pick = Callable[[pa.Table, pa.Table, np.ndarray], Iterator[tuple[np.ndarray, int, np.ndarray]]]


def search(anchors: DataFrame, rows: DataFrame, windows: DataFrame, references: dict[int, np.ndarray], need: Need, pick: Pick) -> DataFrame:
    """Score anchors with the windows they need and return what ``pick`` selects.

    Anchors come in blocks of a bounded size, and so do windows; a task holds one of each. ``need`` tells from the
    score ranges which anchors a window may matter to; no other pair is scored.
    """
    blocks = max(1, -(-anchors.count() // ANCHORS_A_BLOCK))
    chunks = max(1, -(-windows.count() // WINDOWS_A_CHUNK))
    asked = anchors.withColumn("block", F.pmod(F.xxhash64("label", "id"), F.lit(blocks)))
    in_chunks = windows.withColumn("chunk", F.pmod("window", F.lit(chunks)))

    def plan(questions: pa.Table, ranges: pa.Table) -> pa.Table:
        stats = columns(ranges, ["window", "label", "part", "from", "to", "short", "long", "size"])
        hit = np.zeros(ranges.num_rows, bool)
        if ranges.num_rows:
            for some in by_length(questions):
                hit |= need(some, stats, *score_ranges(matrix(some.column("vector")), stats, references)).any(axis=0)
        kept = ranges.filter(pa.array(hit)).select(["window", "label", "part", "from", "to", "short", "long", "size"])
        block = questions.column("block")[0].as_py() if questions.num_rows else 0
        return kept.append_column("block", pa.array([block] * kept.num_rows, pa.int64()))

    every = lambda n: F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(n - 1).cast("bigint")))
    pairs = asked.withColumn("chunk", every(chunks)).groupBy("block", "chunk").cogroup(
        in_chunks.withColumn("block", every(blocks)).groupBy("block", "chunk")).applyInArrow(
        plan, "window bigint, label string, part string, from double, to double, short double, long double, size bigint, block bigint")
    pairs = materialize(pairs, "window-pairs")

    def score(questions: pa.Table, members: pa.Table) -> pa.Table:
        found: list[tuple[np.ndarray, ...]] = []
        if members.num_rows:
            x, ids = matrix(members.column("vector")), np.array(members.column("id"))
            own = {n: np.array(members.column(n).slice(0, 1).to_pylist()) for n in ("label", "part", "from", "to", "short", "long", "size")}
            for some in by_length(questions):
                a = matrix(some.column("vector"))
                needed = need(some, own, *score_ranges(a, own, references))[:, 0]
                if a.shape[1] == x.shape[1] and needed.any():
                    some = some.filter(pa.array(needed))
                    for anchor, wanted, chosen, scores in pick(some, ids, a[needed] @ x.T):
                        found.append((np.full(len(chosen), anchor), np.full(len(chosen), wanted), ids[chosen], scores[chosen]))
        parts = [np.concatenate(p) if found else np.zeros(0) for p in (zip(*found) if found else [()] * 4)]
        return pa.table({n: pa.array(p.astype(t)) for n, p, t in zip(("anchor", "wanted", "id", "score"), parts, (np.int64, np.int32, np.int64, np.int64))})

    met = rows.select("window", "id", "vector").join(pairs, "window")
    return asked.join(pairs.select("block", "window"), "block").groupBy("block", "window").cogroup(met.groupBy("block", "window")).applyInArrow(score, SCORED)


def first_ones(scores: np.ndarray, ids: np.ndarray, among: np.ndarray, count: int) -> np.ndarray:
    """Positions of the ``count`` highest scores among some rows, the smaller id first where scores are equal."""
    if len(among) > 4 * count:
        least = np.partition(scores[among], len(among) - count)[len(among) - count]
        among = among[scores[among] >= least]
    return among[np.lexsort((ids[among], -scores[among]))][:count]


def ranked(found: DataFrame, keys: list[str], count: int) -> DataFrame:
    """The best rows of each key, numbered from 1."""
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= count)


def hard_negatives(df: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, floor_percent: int = 80, ceiling_percent: int = 100,
                   scale: int = 256, vec_id: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """For every anchor and each of its positives, the hardest usable negatives.

    A score is the inner product of two vectors after each part c became floor(scale * c). An
    anchor's positives are the highest scoring other vectors of its label. A negative has another label
    and between ``floor_percent`` and ``ceiling_percent`` of the positive's score, so that it is hard but not a likely mistake
    in the labels. Higher scores come first, then smaller ids. ``is_anchor`` is a condition on the id column.

    Null ids or labels, null or empty vectors and those with null or non-finite parts take no part. Rows that
    repeat an id count once, with the smallest label and vector. Vectors of different lengths are never compared. Scores
    are exact up to 2^53. An anchor without positives, or a positive without negatives, has no row.
    """
    points, references = placed_points(df, scale, vec_id, vector, label)
    rows, windows = windowed(points)
    anchors = materialize(rows.filter(is_anchor).select("id", "label", "vector"), "anchors")

    def holds_positives(some: pa.Table, stats: dict, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        same = (np.array(some.column("label").to_pylist())[:, None] == stats["label"][None, :]) & (high > -np.inf)
        if len(stats["label"]) == 1:
            return same
        # At least this score is reached by enough vectors, one more than needed as the anchor may be among them.
        order = np.argsort(np.where(same, -low, np.inf), axis=1)
        held = np.take_along_axis(np.where(same, stats["size"], 0), order, axis=1).cumsum(axis=1) > positives
        floor = np.where(same, low, -np.inf)
        reached = np.where(held.any(axis=1), np.take_along_axis(floor, order, axis=1)[np.arange(len(floor)), held.argmax(axis=1)], -np.inf)
        return same & (high >= reached[:, None])

    def pick_positives(some: pa.Table, ids: np.ndarray, scores: np.ndarray) -> Iterator[tuple]:
        for anchor, row in zip(some.column("id").to_pylist(), scores):
            yield anchor, 0, first_ones(row, ids, np.flatnonzero(ids != anchor), positives), row

    found = search(anchors, rows, windows, references, holds_positives, pick_positives)
    best = materialize(ranked(found, ["anchor"], positives).select("anchor", F.col("rank").alias("wanted"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")

    def holds_negatives(some: pa.Table, stats: dict, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        other = np.array(some.column("label").to_pylist())[:, None] != stats["label"][None, :]
        hit = np.zeros(other.shape, bool)
        asked = some.column("scores").to_pylist()
        for place in range(max(map(len, asked), default=0)):
            score = np.array([float(s[place]) if place < len(s) else np.nan for s in asked])[:, None]
            hit |= (100 * high >= floor_percent * score) & (100 * low <= ceiling_percent * score)
        return other & hit

    def pick_negatives(some: pa.Table, ids: np.ndarray, scores: np.ndarray) -> Iterator[tuple]:
        for anchor, asked, row in zip(some.column("id").to_pylist(), some.column("scores").to_pylist(), scores):
            for place, score in enumerate(asked, start=1):
                fits = np.flatnonzero((100 * row >= floor_percent * score) & (100 * row <= ceiling_percent * score))
                if len(fits):
                    yield anchor, place, first_ones(row, ids, fits, negatives), row

    asked = best.groupBy("anchor").agg(F.transform(F.array_sort(F.collect_list(F.struct("wanted", "positive_score"))), lambda p: p["positive_score"]).alias("scores"))
    questions = materialize(anchors.join(asked, anchors["id"] == asked["anchor"]).select("id", "label", "vector", "scores"), "asking-anchors")
    found = search(questions, rows, windows, references, holds_negatives, pick_negatives)
    return ranked(found, ["anchor", "wanted"], negatives).join(best, ["anchor", "wanted"]).select(
        F.col("anchor").alias("anchor_id"), "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))


def embedding_negatives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Hard negatives for every hundredth embedding, after a seventh of the vectors moved on to the next of the ten labels."""
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(spark.read.parquet(f"{sf_dir}/embeddings.parquet").withColumn("label", moved), F.col("id") % 100 == 0)
