"""Exact Jaccard join of texts on their word shingles.

Two texts link when their sets of five-word shingles have a Jaccard similarity of 0.8 or
more. The search follows the T-occurrence view: a partner of a text must occur in at least T
of the text's inverted lists. Lists are divided into short and long ones:

* If enough shingles of a text are rare, every partner shares one of the first few of
  them, so merging these short lists finds it. The lists are shuffled as groups of bounded
  length, and a parity sketch drops nearly all false candidates before sets are compared.
* Texts that consist almost only of frequent shingles belong to large groups of near copies.
  Their groups are dealt into blocks, and each pair of blocks is searched with inverted
  lists in one task: short lists are merged and counted, long ones are only probed for
  the texts that can still reach T.

Texts with equal sets are joined first and searched once.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierline.llm.components import connected_components, joined_roots
from tierline.llm.frames import map_texts
from tierline.llm.marks import Marks, corpus_marks
from tierline.llm.words import LOWER, mix, sequence_hashes, text_pieces, word_hashes, word_spans
from tierline.session import materialize

SHINGLE_WORDS = 5
SHORT_LIST = 20
BLOCK_TEXTS = 512

NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[9, 10, 11, 12, 13, 32]] = False


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text; a text below five words is one shingle, one without words has none."""
    sets = []
    for _, _, data, bounds in text_pieces(texts):
        data = LOWER[data]
        starts, ends, at = word_spans(data, bounds, NOT_SPACE)
        words = word_hashes(data, starts, ends)
        grams = sequence_hashes(words, SHINGLE_WORDS)
        for a, b in zip(at[:-1].tolist(), at[1:].tolist()):
            if b - a >= SHINGLE_WORDS:
                sets.append(np.unique(grams[a : b - SHINGLE_WORDS + 1]))
            else:
                sets.append(sequence_hashes(words[a:b], b - a) if b > a else np.zeros(0, np.uint64))
    return sets


def parity_sketch(hashes: np.ndarray) -> bytes:
    """For each of 2**p equal ranges of hashes, whether it holds an odd number; ranges are about twice the hashes."""
    bits = max(6, int(2 * len(hashes)).bit_length())
    counts = np.bincount((hashes >> np.uint64(64 - bits)).astype(np.int64), minlength=1 << bits)
    return np.packbits(counts.astype(np.uint8) & 1).tobytes()


def least_difference(a: bytes, b: bytes) -> int:
    """A lower bound of the number of hashes in only one of two sets, from their sketches."""
    short, long = sorted((np.unpackbits(np.frombuffer(s, np.uint8)) for s in (a, b)), key=len)
    return int((np.bitwise_xor.reduce(long.reshape(len(short), -1), axis=1) ^ short).sum())


def linked(shared: np.ndarray | int, size_a: np.ndarray | int, size_b: np.ndarray | int) -> np.ndarray | bool:
    """Jaccard similarity of at least 0.8, in whole numbers."""
    return 100 * shared >= 80 * (size_a + size_b - shared)


def divide_skip(query: np.ndarray, needed: int, tokens: np.ndarray, bounds: np.ndarray, postings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Texts of an inverted index that occur in at least ``needed`` lists of the query, with their counts.

    tokens: sorted distinct shingles; the list of tokens[i] is postings[bounds[i]:bounds[i+1]], sorted.
    """
    at = np.searchsorted(tokens, query)
    at = at[tokens[np.minimum(at, len(tokens) - 1)] == query]
    sizes = bounds[at + 1] - bounds[at]
    order = np.argsort(sizes, kind="stable")
    at, sizes = at[order], sizes[order]
    longest = int(sizes[-1]) if len(sizes) else 0
    set_aside = min(max(needed - 1, 0), int(needed / (0.1 * np.log2(longest + 2) + 1)), len(at))
    short, long = at[: len(at) - set_aside], at[len(at) - set_aside :]
    lists = [postings[bounds[i] : bounds[i + 1]] for i in short]
    found, counts = np.unique(np.concatenate(lists), return_counts=True) if lists else (np.zeros(0, postings.dtype), np.zeros(0, np.int64))
    for left, i in zip(range(set_aside, 0, -1), long):
        alive = counts + left >= needed
        found, counts = found[alive], counts[alive]
        if not len(found):
            break
        members = postings[bounds[i] : bounds[i + 1]]
        place = np.minimum(np.searchsorted(members, found), len(members) - 1)
        counts = counts + (members[place] == found)
    reached = counts >= needed
    return found[reached], counts[reached]


def block_links(ids: np.ndarray, sets: list[np.ndarray], in_first: np.ndarray, in_second: np.ndarray) -> list[tuple[int, int]]:
    """Edges that join the linked texts of two blocks (or of one with itself) as all their links would."""
    sizes = np.array([len(s) for s in sets])
    indexed = np.flatnonzero(in_second)
    tokens = np.concatenate([sets[i] for i in indexed])
    owners = np.repeat(indexed, sizes[indexed])
    order = np.argsort(tokens, kind="stable")
    distinct, first = np.unique(tokens[order], return_index=True)
    bounds, postings = np.append(first, len(tokens)), owners[order]
    pairs = []
    for i in np.flatnonzero(in_first):
        found, shared = divide_skip(sets[i], int(-(-4 * sizes[i] // 5)), distinct, bounds, postings)
        pairs += [(int(ids[i]), int(ids[j])) for j in found[linked(shared, sizes[i], sizes[found])] if j != i]
    return [(a, b) for a, b in joined_roots(pairs).items() if a != b]


INDEX_FIELDS = [T.StructField("n_shingles", T.LongType()), T.StructField("set_a", T.LongType()), T.StructField("set_b", T.LongType()),
                T.StructField("rare", T.ArrayType(T.LongType())), T.StructField("common", T.ArrayType(T.LongType())), T.StructField("sketch", T.BinaryType())]


def index_entries(texts: pa.Array, shared: Marks, frequent: Marks) -> dict:
    """Per text: the size and identity of its set, its first rare shingles that other texts have too,
    frequent ones where the rare ones are too few to find every partner, and a sketch."""
    rows: dict[str, list] = {f.name: [] for f in INDEX_FIELDS}
    for hashes in shingle_sets(texts):
        n = len(hashes)
        first = n - -(-4 * n // 5) + 1 if n else 0
        often = frequent.has(hashes)
        rare = hashes[~often][:first]
        rows["n_shingles"].append(n)
        rows["set_a"].append(int(mix(hashes).sum(dtype=np.uint64).view(np.int64)))
        rows["set_b"].append(int(np.bitwise_xor.reduce(mix(~hashes)).view(np.int64)) if n else 0)
        rows["rare"].append(rare[shared.has(rare)].view(np.int64))
        rows["common"].append(hashes[often][: first - len(rare)].view(np.int64))
        rows["sketch"].append(parity_sketch(hashes))
    kinds = {"rare": pa.list_(pa.int64()), "common": pa.list_(pa.int64()), "sketch": pa.binary()}
    return {n: pa.array(v, kinds.get(n, pa.int64())) for n, v in rows.items()}


def shared_and_frequent(df: DataFrame, text: str) -> list[Marks]:
    """Shingles that occur in two texts at least, and those in more texts than a short list may hold."""

    def judge(values: np.ndarray) -> list[np.ndarray]:
        distinct, counts = np.unique(values, return_counts=True)
        return [distinct[counts > 1], distinct[counts > SHORT_LIST]]

    def hashes(texts: pa.Array) -> np.ndarray:
        return np.concatenate([np.zeros(0, np.uint64), *shingle_sets(texts)])

    return corpus_marks(df, text, hashes, 4, judge, 2)


@F.pandas_udf(T.BooleanType())
def may_link(a: pd.Series, b: pd.Series, size_a: pd.Series, size_b: pd.Series) -> pd.Series:
    """False where the sketches alone rule the link out."""
    return pd.Series([9 * least_difference(x, y) <= n + m for x, y, n, m in zip(a, b, size_a, size_b)], dtype=bool)


@F.pandas_udf(T.BooleanType())
def do_link(a: pd.Series, b: pd.Series) -> pd.Series:
    """The exact comparison of two packed sets."""
    sets = ((np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)) for x, y in zip(a, b))
    return pd.Series([linked(len(np.intersect1d(x, y, assume_unique=True)), len(x), len(y)) for x, y in sets], dtype=bool)


def candidate_pairs(entries: DataFrame) -> DataFrame:
    """Pairs of texts that share a short list and whose sizes and sketches allow a link."""
    members = entries.select(F.explode("rare").alias("token"), F.struct(F.col("n_shingles").alias("n"), F.col("id")).alias("m"))
    lists = members.groupBy("token").agg(F.array_sort(F.collect_set("m")).alias("texts")).filter(F.size("texts") > 1)
    pairs = (lists.select("texts", F.posexplode("texts").alias("i", "a"))
             .select("a", F.explode(F.slice("texts", F.col("i") + 2, F.size("texts"))).alias("b"))
             .filter(4 * F.col("b.n") <= 5 * F.col("a.n")).filter("a.id != b.id").distinct())
    for side in ("a", "b"):
        sketches = entries.select(F.struct(F.col("n_shingles").alias("n"), "id").alias(side), F.col("sketch").alias(f"sketch_{side}"))
        pairs = pairs.join(sketches, side)
    return pairs.filter(may_link("sketch_a", "sketch_b", F.col("a.n"), F.col("b.n"))).select(F.col("a.id").alias("a"), F.col("b.id").alias("b")).distinct()


def dense_blocks(entries: DataFrame) -> DataFrame:
    """Group and block of each text that consists of frequent shingles and shares some with another such text."""
    tokens = entries.select("id", F.explode("common").alias("token"))
    groups = connected_components(tokens.join(tokens.groupBy("token").agg(F.min("id").alias("first")), "token").select("id", "first"))
    sizes = groups.groupBy("component").agg(F.ceil(F.count("*") / BLOCK_TEXTS).alias("blocks"))
    return groups.join(sizes, "component").select(F.col("node").alias("id"), F.col("component").alias("group"), "blocks",
                                                  F.pmod(F.xxhash64("node"), "blocks").alias("block"))


def links_in_blocks(sets: DataFrame, blocks: DataFrame) -> DataFrame:
    """Search every pair of blocks of a group; a text goes to as many tasks as its group has blocks."""

    def search(key: tuple, table: pa.Table) -> pa.Table:
        block, low, high = np.array(table.column("block")), key[1].as_py(), key[2].as_py()
        sets_here = [np.frombuffer(h, np.uint64) for h in table.column("hashes").to_pylist()]
        edges = block_links(np.array(table.column("id")), sets_here, block == low, block == high)
        return pa.table({"a": pa.array([e[0] for e in edges], pa.int64()), "b": pa.array([e[1] for e in edges], pa.int64())})

    other = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1))
    dealt = sets.join(blocks, "id").withColumn("other", other).select(
        "group", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "id", "block", "hashes")
    return dealt.groupBy("group", "low", "high").applyInArrow(search, "a bigint, b bigint")


def similar_text_groups(df: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``n_shingles`` and ``component_id`` of every row: the smallest id it reaches over links, itself included.

    Words are runs of characters other than ASCII white space, with A-Z in lower case. A text
    below five words is one shingle; null texts and texts without words have none and link with nothing.
    Ids are whole numbers. Rows that repeat an id are one node; a null id links with nothing and has no component.
    """
    rows = df.select(F.col(f"`{doc_id}`").cast("bigint").alias("id"), F.col(f"`{text}`").alias("text"))
    shared, frequent = shared_and_frequent(rows, "text")

    def prepare() -> Callable[[pa.Array], dict]:
        return lambda texts: index_entries(texts, shared, frequent)

    index = materialize(map_texts(rows, "text", ["id"], INDEX_FIELDS, prepare), "shingle-index")
    entries = index.filter((F.col("n_shingles") > 0) & F.col("id").isNotNull())
    same = ["n_shingles", "set_a", "set_b"]
    firsts = entries.groupBy(*same).agg(F.min("id").alias("first"), F.count("*").alias("copies")).filter("copies > 1").drop("copies")
    copies = materialize(entries.select("id", *same).join(firsts, same).filter("id != first"), "equal-sets")
    entries = entries.filter((F.size("rare") > 0) | (F.size("common") > 0)).join(copies.select("id", *same), ["id", *same], "left_anti")

    pairs = materialize(candidate_pairs(entries), "similar-candidates")
    blocks = materialize(dense_blocks(entries), "dense-texts")
    wanted = pairs.select(F.col("a").alias("id")).union(pairs.select("b")).union(blocks.select("id")).distinct()
    sets = materialize(packed_sets(rows.join(wanted.hint("shuffle_hash"), "id", "left_semi")), "shingle-sets")
    close = pairs.join(sets.toDF("a", "set_a"), "a").join(sets.toDF("b", "set_b"), "b").filter(do_link("set_a", "set_b"))
    links = close.select("a", "b").union(links_in_blocks(sets, blocks)).union(copies.select("id", "first"))
    groups = connected_components(links)
    return index.join(groups, index["id"] == groups["node"], "left").select(
        F.col("id").alias(doc_id), "n_shingles", F.coalesce("component", "id").alias("component_id"))


def packed_sets(rows: DataFrame) -> DataFrame:
    def prepare() -> Callable[[pa.Array], dict]:
        return lambda texts: {"hashes": pa.array([s.tobytes() for s in shingle_sets(texts)], pa.binary())}

    return map_texts(rows, "text", ["id"], [T.StructField("hashes", T.BinaryType())], prepare)


def document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of near copies among all documents."""
    return similar_text_groups(spark.read.parquet(f"{sf_dir}/documents.parquet"))
