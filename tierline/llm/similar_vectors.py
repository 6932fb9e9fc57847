"""Near-duplicate vectors by NN-descent.

Equal vectors are searched for once. Labels that fit into one leaf are compared whole. In
larger ones a neighbour graph starts from leaves of random hyperplane trees and is refined by
joining each vector's neighbours with one another: a neighbour of a neighbour is often a
neighbour. Whenever vectors meet in a task, those at or above the threshold are also joined by
links. A list that is full of links grows from round to round, and each group of linked vectors
is at last compared whole, block by block in double precision. A fixed number of vectors is
compared with the whole table to audit the recall; while it is too low, new trees are drawn.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.llm.components import connected_components, joined_roots
from tierline.session import materialize

LEAF = 1024  # vectors a leaf is cut down to; up to twice as many stay together
NEIGHBOURS = 8
MISSED = 0.01  # share of pairs at the threshold that may share no leaf of any tree
TREES = 32  # drawn at a time, at most
PLANES = 12  # drawn for one cut, at most
BLOCK = 1024
AUDITED = 2000
FOUND_SCHEMA = "id bigint, other bigint, cosine float, link boolean"


def unit_rows(packed: list[bytes]) -> np.ndarray:
    rows = np.stack([np.frombuffer(p, np.float64) for p in packed])
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def usable_vectors(df: DataFrame, vec_id: str, vector: str, label: str) -> DataFrame:
    """``id``, ``part`` (label and length), the vector as packed doubles and a digest of both, for vectors that can link."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [np.array([np.nan if x is None else x for x in v], np.float64) for v in batch.column(2).to_pylist()]
            kept = [i for i, r in enumerate(rows) if len(r) and np.isfinite(r).all() and r.any()]
            scaled = [rows[i] / np.abs(rows[i]).max() + 0.0 for i in kept]  # has no negative zeros, keeps squares in range and every cosine as it is
            taken = batch.take(pa.array(kept, pa.int64()))
            parts = [f"{p}/{len(r)}" for p, r in zip(taken.column(1).to_pylist(), scaled)]
            packed = [r.tobytes() for r in scaled]
            digests = [hashlib.blake2b(p.encode() + b"|" + v, digest_size=16).digest() for p, v in zip(parts, packed)]
            yield pa.RecordBatch.from_arrays([taken.column(0), pa.array(parts, pa.string()), pa.array(packed, pa.binary()), pa.array(digests, pa.binary())], names=["id", "part", "vector", "digest"])

    kept = df.filter(F.col(vec_id).isNotNull() & F.col(label).isNotNull() & F.col(vector).isNotNull())
    rows = kept.select(F.col(vec_id).cast("bigint"), F.col(label).cast("string"), F.col(vector).cast("array<double>"))
    return rows.mapInArrow(pack, "id bigint, part string, vector binary, digest binary")


def first_reached(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix of links, the first row it reaches."""
    roots = np.where(linked.any(axis=1), -1, np.arange(len(linked)))
    for row in np.flatnonzero(roots < 0):
        reached = np.array([row] if roots[row] < 0 else [], np.int64)
        while len(reached):
            roots[reached] = row
            reached = np.flatnonzero(linked[reached].any(axis=0) & (roots < 0))
    return roots


def found_rows(ids: np.ndarray, cosines: np.ndarray, threshold: float, nearest: int) -> pa.Table:
    """Each vector's nearest others, and edges that join the linked ones."""
    np.fill_diagonal(cosines, -2)
    nearest = min(nearest, len(ids) - 1)
    best = np.argpartition(-cosines, nearest - 1, axis=1)[:, :nearest] if nearest > 0 else np.zeros((len(ids), 0), int)
    rows = np.repeat(np.arange(len(ids)), best.shape[1])
    linked = cosines >= threshold - 1e-6
    np.fill_diagonal(linked, False)
    y = first_reached(linked)
    x = np.flatnonzero(y != np.arange(len(ids)))
    y = y[x]
    return pa.table({
        "id": pa.array(np.concatenate([ids[rows], ids[x]])), "other": pa.array(np.concatenate([ids[best.ravel()], ids[y]])),
        "cosine": pa.array(np.concatenate([cosines[rows, best.ravel()], cosines[x, y]]).astype(np.float32)),
        "link": pa.array(np.concatenate([np.zeros(len(rows), bool), np.ones(len(x), bool)]))})


def random_leaves(points: DataFrame, threshold: float, turn: int) -> DataFrame:
    """``id``, ``part``, ``tree`` and ``leaf``: small parts are one leaf, large ones are cut by random hyperplanes.

    The hyperplanes go through the medians of a leaf, and leaves are cut until none is large. A
    part has as many trees as it takes for pairs at the threshold to share a leaf. Each turn
    draws other hyperplanes.
    """
    together = min(max(1 - math.acos(min(max(threshold, -1), 1)) / math.pi, 0.5), 0.999)
    cuts = F.ceil(F.log2(F.col("size") / LEAF))
    trees = F.ceil(math.log(MISSED) / F.log(1 - F.pow(F.lit(together), cuts)))
    parts = points.groupBy("part").agg(F.count("*").alias("size"))
    parts = parts.withColumn("trees", F.when(F.col("size") <= 2 * LEAF, 1).otherwise(F.least(trees, F.lit(TREES))).cast("int"))
    cells = points.select("id", "part").join(parts, "part").select("id", "part", F.explode(F.sequence(F.lit(1), "trees")).alias("tree"), F.lit("").alias("leaf"), "size")
    leaves, step = cells.filter(F.col("size") <= 2 * LEAF), 0
    while True:
        large = cells.filter(F.col("size") > 2 * LEAF)
        if large.isEmpty():
            return leaves.drop("size")

        def project(batches: Iterator[pa.RecordBatch], step: int = step) -> Iterator[pa.RecordBatch]:
            planes: dict[tuple[int, int], np.ndarray] = {}
            for batch in batches:
                sides = []
                for packed, tree, size in zip(*(batch.column(i).to_pylist() for i in (4, 2, 5))):
                    row = np.frombuffer(packed, np.float64)
                    if (tree, len(row)) not in planes:
                        planes[tree, len(row)] = np.random.default_rng([turn, step, tree, len(row)]).standard_normal((PLANES, len(row)))
                    count = min(PLANES, math.ceil(math.log2(size / LEAF)))
                    sides.append(planes[tree, len(row)][:count] @ row / np.linalg.norm(row))
                yield pa.RecordBatch.from_arrays([*batch.columns[:4], pa.array(sides, pa.list_(pa.float64()))], names=["id", "part", "tree", "leaf", "sides"])

        placed = large.join(points.select("id", "vector"), "id").select("id", "part", "tree", "leaf", "vector", "size")
        placed = materialize(placed.mapInArrow(project, "id bigint, part string, tree int, leaf string, sides array<double>"), "leaf-sides")
        key = ["part", "tree", "leaf"]
        medians = placed.groupBy(key).agg(F.array(*[F.percentile_approx(F.get("sides", F.lit(i)), 0.5) for i in range(PLANES)]).alias("medians"))
        above = F.array_join(F.zip_with("sides", "medians", lambda s, m: F.when(s > m, "1").otherwise("0")), "")
        cells = placed.join(medians, key).select("id", "part", "tree", F.concat_ws("/", "leaf", above).alias("leaf"))
        cells = materialize(cells.join(cells.groupBy(key).agg(F.count("*").alias("size")), key).select("id", *key, "size"), "leaves")
        leaves, step = leaves.unionByName(cells.filter(F.col("size") <= 2 * LEAF)), step + 1


def first_neighbours(points: DataFrame, threshold: float, turn: int) -> DataFrame:
    """Compare all vectors that share a leaf; those of a part that is one leaf need no lists."""

    def compare(key: tuple, table: pa.Table) -> pa.Table:
        units = unit_rows(table.column("vector").to_pylist())
        return found_rows(np.array(table.column("id")), units @ units.T, threshold, NEIGHBOURS if key[2].as_py() else 0)

    dealt = random_leaves(points, threshold, turn).join(points.select("id", "vector"), "id")
    return dealt.groupBy("part", "tree", "leaf").applyInArrow(compare, FOUND_SCHEMA)


def nearest_lists(found: DataFrame, threshold: float, longest: int) -> DataFrame:
    """The best neighbours of each vector, as rows; a list that is full of links goes on with links up to ``longest``."""
    ranked = found.filter("not link").groupBy("id").agg(F.sort_array(F.collect_set(F.struct("cosine", "other")), asc=False).alias("best"))
    listed = ranked.select("id", F.posexplode(F.slice("best", 1, longest)).alias("place", "n"))
    return listed.filter((F.col("place") < NEIGHBOURS) | (F.col("n.cosine") >= threshold)).select("id", "n.other", "n.cosine")


def neighbours_of_neighbours(points: DataFrame, lists: DataFrame, threshold: float, turn: int) -> DataFrame:
    """Compare the vectors that meet in somebody's neighbour list, in either direction."""
    around = lists.select(F.col("id").alias("centre"), F.col("other").alias("id"), F.lit(1).alias("own")).union(lists.select("other", "id", F.lit(0)))
    # A vector that is near to very many others introduces another hashed choice of them in each round.
    met = around.groupBy("centre").agg(F.array_sort(F.collect_set(F.struct(F.xxhash64("id", "centre", F.lit(turn)).alias("h"), "id"))).alias("all"), F.sum("own").cast("int").alias("own"))
    members = met.select("centre", F.explode(F.slice("all", F.lit(1), 2 * F.greatest("own", F.lit(NEIGHBOURS)))).alias("m")).select("centre", F.col("m.id").alias("id"))
    groups = max(8, 4 * int(points.sparkSession.conf.get("spark.sql.shuffle.partitions")))

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("centre")
        centres, ids, packed = np.array(table.column("centre")), np.array(table.column("id")), table.column("vector").to_pylist()
        bounds = np.flatnonzero(np.r_[True, centres[1:] != centres[:-1], True])
        parts = []
        for a, b in zip(bounds[:-1], bounds[1:]):
            units = unit_rows(packed[a:b])
            parts.append(found_rows(ids[a:b], units @ units.T, threshold, 2))
        return pa.concat_tables(parts)

    spread = members.join(points.select("id", "vector"), "id").withColumn("group", F.pmod(F.xxhash64("centre"), F.lit(groups)))
    return spread.groupBy("group").applyInArrow(compare, FOUND_SCHEMA)


def whole_groups(points: DataFrame, links: DataFrame, threshold: float) -> DataFrame:
    """Per vector and block: the vectors it links to there (``n``), their copies (``n_links``), and an edge that keeps the group joined."""
    groups = materialize(connected_components(links), "vector-groups")
    sizes = groups.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    other = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1))
    dealt = (points.join(groups.join(sizes, "component"), points["id"] == groups["node"])
             .withColumn("block", F.pmod(F.xxhash64("id"), "blocks")).withColumn("with", other)
             .select("component", F.least("block", "with").alias("low"), F.greatest("block", "with").alias("high"), "id", "block", "vector", "copies"))

    def count(key: tuple, table: pa.Table) -> pa.Table:
        ids, block, units = np.array(table.column("id")), np.array(table.column("block")), unit_rows(table.column("vector").to_pylist())
        linked = units @ units.T >= threshold
        linked &= (block[:, None] != block[None, :]) | (key[1].as_py() == key[2].as_py())
        np.fill_diagonal(linked, False)
        roots = joined_roots(zip(*(x.tolist() for x in np.nonzero(np.triu(linked)))))
        return pa.table({"id": pa.array(ids), "n": pa.array(linked.sum(axis=1).astype(np.int64)), "n_links": pa.array(linked @ np.array(table.column("copies"))), "root": pa.array([int(ids[roots.get(i, i)]) for i in range(len(ids))], pa.int64())})

    return dealt.groupBy("component", "low", "high").applyInArrow(count, "id bigint, n bigint, n_links bigint, root bigint")


def audited_recall(points: DataFrame, counted: DataFrame, threshold: float) -> float:
    """Mean share, over a fixed number of vectors, of the links found by comparing one with all others that the counts contain."""
    queries = points.orderBy(F.xxhash64("id"), "id").limit(AUDITED).collect()
    parts: dict[str, tuple[np.ndarray, np.ndarray]] = {}
    for part in {q["part"] for q in queries}:
        own = [q for q in queries if q["part"] == part]
        parts[part] = np.array([q["id"] for q in own]), unit_rows([bytes(q["vector"]) for q in own])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, owners, packed = np.array(batch.column(0)), np.array(batch.column(1).to_pylist(), object), batch.column(2).to_pylist()
            hits = [np.zeros(0, np.int64)]
            for part, (known, units) in parts.items():
                rows = np.flatnonzero(owners == part)
                if len(rows):
                    near = unit_rows([packed[i] for i in rows]) @ units.T >= threshold
                    hits.append(known[np.nonzero(near & (ids[rows][:, None] != known[None, :]))[1]])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(hits))], names=["id"])

    truth = points.mapInArrow(compare, "id bigint").groupBy("id").agg(F.count("*").alias("truth"))
    share = F.least("truth", F.coalesce("n", F.lit(0))) / F.col("truth")
    mean = truth.join(counted, "id", "left").agg(F.avg(share)).first()[0]
    return 1.0 if mean is None else mean


def linked_groups(points: DataFrame, threshold: float, min_recall: float, max_rounds: int) -> DataFrame:
    """The counted links of different vectors, searched for until the audit reaches ``min_recall``."""
    large = points.join(points.groupBy("part").count().filter(F.col("count") > 2 * LEAF), "part", "left_semi")
    found = materialize(first_neighbours(points, threshold, 0), "neighbours")
    links = found.filter("link").select("id", "other")
    if large.isEmpty():
        return materialize(whole_groups(points, links, threshold), "counted-links")
    known, recall = links.select("id").union(links.select("other")).distinct().count(), 0.0
    for turn in range(1, max_rounds + 1):
        lists = materialize(nearest_lists(found, threshold, NEIGHBOURS << turn), "neighbour-lists")
        fresh = materialize(neighbours_of_neighbours(large, lists, threshold, turn), "neighbours")
        found = lists.withColumn("link", F.lit(False)).unionByName(fresh)
        links = links.union(fresh.filter("link").select("id", "other")).distinct()
        linked = links.select("id").union(links.select("other")).distinct().count()
        if linked > known and turn < max_rounds:
            known = linked
            continue
        blocks = materialize(whole_groups(points, links, threshold), "counted-links")
        recall = audited_recall(large, blocks.groupBy("id").agg(F.sum("n").alias("n")), threshold)
        if recall >= min_recall:
            return blocks
        if turn < max_rounds:
            more = materialize(first_neighbours(large, threshold, turn), "neighbours")
            found, links = found.unionByName(more), links.union(more.filter("link").select("id", "other"))
    raise RuntimeError(f"the search found {recall:.3f} of the audited links after {max_rounds} rounds, less than {min_recall}")


def similar_vector_groups(df: DataFrame, threshold: float = 0.98, min_recall: float = 0.95, max_rounds: int = 8,
                          vec_id: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """Per row: ``n_links``, ``component_id`` (the smallest id it reaches over links) and ``kept`` (it is that id).

    Vectors link when labels and lengths agree and their cosine reaches the threshold. Null and
    zero vectors, those with null or non-finite parts, null labels and null ids link with
    nothing. Ids are whole numbers; rows that repeat an id must be equal and count as one vector.
    Rounds go on until one finds no further linked vector and the audit reaches ``min_recall``;
    if it does not within ``max_rounds``, a RuntimeError tells the recall.
    """
    rows = materialize(usable_vectors(df, vec_id, vector, label).dropDuplicates(["id"]), "vectors")
    firsts = rows.groupBy("digest").agg(F.min("id").alias("id"), F.count("*").alias("copies")).drop("digest")
    points = materialize(rows.join(firsts, "id"), "distinct-vectors")
    blocks = linked_groups(points, threshold, min_recall, max_rounds)
    counted = blocks.groupBy("id").agg(F.sum("n_links").alias("n"))
    groups = connected_components(blocks.filter("id != root").select("id", "root")).withColumnRenamed("node", "id")
    placed = (points.select("id", "digest", "copies").join(counted, "id", "left").join(groups, "id", "left")
              .select("digest", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component")))
    known = rows.select("id", "digest").join(placed, "digest").drop("digest")
    ids = df.select(F.col(vec_id).cast("bigint").alias(vec_id))
    return (ids.join(known, ids[vec_id] == known["id"], "left")
            .select(vec_id, F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"), F.coalesce("component", vec_id).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col(vec_id) == F.col("component_id"), F.lit(True))))


def embedding_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups among all embeddings, within each label."""
    return similar_vector_groups(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
