"""Splitting a table into shards of nearly equal bytes with a k-d tree over row metadata.

Each step cuts every unfinished node along the dimension in which its rows spread widest,
at the weighted median of the row sizes (at the matching share when a node is to hold an
odd number of shards). All nodes of a level are cut together: their rows are summed into
a histogram of bounded size, the bin that holds the cut is opened again, and so on until
the rest of the bin no longer matters. Only histograms of a fixed size reach the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierline.session import materialize

KEY_BITS = 62
BIN_BITS = 10


@dataclass
class Cut:
    """A node that is being cut: rows with a key below ``low`` surely go left."""

    node: int
    shards: int
    axis: int
    total: int
    low: int = 0
    below: int = 0
    bits: int = KEY_BITS

    @property
    def left_shards(self) -> int:
        return self.shards // 2

    @property
    def wanted(self) -> int:
        return self.total * self.left_shards // self.shards


def spread_key(value: Column, low: Column, high: Column, tie: Column) -> Column:
    """A 62-bit key in the order of ``value``; equal values are told apart by 30 bits of ``tie``."""
    scaled = F.when(high > low, F.least(F.greatest((value - low) / (high - low), F.lit(0.0)), F.lit(1.0))).otherwise(0.0)
    place = F.floor(F.coalesce(scaled, F.lit(0.0)) * F.lit((1 << 32) - 1))
    return F.shiftleft(place.cast("long"), 30).bitwiseOR(F.pmod(tie, F.lit(1 << 30)))


def pick(node: Column, values: dict[int, object], otherwise: object) -> Column:
    """A literal per node; the number of nodes is at most the number of shards."""
    out = F.lit(otherwise)
    for key, value in values.items():
        out = F.when(node == key, F.lit(value)).otherwise(out)
    return out


def kd_shards(rows: DataFrame, dimensions: list[str], size: str, row_key: str, shards: int, tolerance: float = 0.002) -> DataFrame:
    """Add ``shard``, 0 to shards-1, so that the summed sizes differ by little.

    dimensions: numeric metadata columns; a null counts as the smallest value.
    size: a positive whole number per row. row_key: tells rows of equal metadata apart.
    Rows that agree in all of these columns have the same place in every order and stay together.
    A cut is settled when the unassigned rest is below ``tolerance`` of one shard, or one row.
    An empty table gives an empty result.
    """
    spans = rows.agg(*[f(F.col(d).cast("double")).alias(f"{n}{i}") for i, d in enumerate(dimensions) for n, f in (("a", F.min), ("b", F.max))])
    limits = spans.first().asDict()
    low_high = [(F.lit(limits[f"a{i}"]).cast("double"), F.lit(limits[f"b{i}"]).cast("double")) for i in range(len(dimensions))]
    keyed = rows.select("*", *[spread_key(F.col(d).cast("double"), *low_high[i], F.xxhash64(row_key, F.lit(i))).alias(f"__k{i}")
                               for i, d in enumerate(dimensions)])
    keyed = materialize(keyed.withColumn("__node", F.lit(1).cast("long")), "shard-keys")
    axes = [f"__k{i}" for i in range(len(dimensions))]
    node, leaves, open_nodes = F.lit(1).cast("long"), {}, {1: shards}
    while open_nodes:
        leaves |= {n: 1 for n, s in open_nodes.items() if s == 1}
        open_nodes = {n: s for n, s in open_nodes.items() if s > 1}
        if not open_nodes:
            break
        placed = keyed.withColumn("__node", node).filter(F.col("__node").isin(list(open_nodes)))
        widths = placed.groupBy("__node").agg(F.sum(size).alias("total"), *[(F.max(a) - F.min(a)).alias(a) for a in axes]).collect()
        cuts = [Cut(r["__node"], open_nodes[r["__node"]], max(range(len(axes)), key=lambda i: r[axes[i]]), int(r["total"])) for r in widths]
        settle(placed, cuts, axes, size, tolerance)
        axis = pick(node, {c.node: c.axis for c in cuts}, -1)
        key = F.lit(0).cast("long")
        for i, a in enumerate(axes):
            key = F.when(axis == i, F.col(a)).otherwise(key)
        child = node * 2 + (key >= pick(node, {c.node: c.low for c in cuts}, 0)).cast("long")
        keyed = materialize(keyed.withColumn("__node", F.when(node.isin([c.node for c in cuts]), child).otherwise(node)), "shard-nodes")
        node = F.col("__node")
        open_nodes = {k: s for c in cuts for k, s in ((2 * c.node, c.left_shards), (2 * c.node + 1, c.shards - c.left_shards))}
    order = sorted(leaves, key=lambda n: bin(n)[2:].ljust(64, "0"))
    return keyed.withColumn("shard", pick(F.col("__node"), {n: i for i, n in enumerate(order)}, 0).cast("int")).drop("__node", *axes)


def settle(placed: DataFrame, cuts: list[Cut], axes: list[str], size: str, tolerance: float) -> None:
    """Move each cut's ``low`` up to its weighted quantile, opening one histogram bin after the other."""
    unsettled = list(cuts)
    while unsettled:
        parts = []
        for i, a in enumerate(axes):
            here = [c for c in unsettled if c.axis == i]
            if here:
                shift = {c.node: max(c.bits - BIN_BITS, 0) for c in here}
                start = pick(F.col("__node"), {c.node: c.low for c in here}, 0).cast("long")
                bits = pick(F.col("__node"), shift, 0).cast("int")
                inside = F.call_function("shiftright", F.col(a) - start, bits)
                parts.append(placed.filter(F.col("__node").isin([c.node for c in here]))
                             .select("__node", inside.alias("bin"), F.col(size).alias("size")).filter(F.col("bin").between(0, (1 << BIN_BITS) - 1)))
        joined = parts[0]
        for part in parts[1:]:
            joined = joined.unionByName(part)
        bins: dict[int, list] = {}
        for r in joined.groupBy("__node", "bin").agg(F.sum("size").alias("s")).collect():  # at most shards x 2**BIN_BITS rows
            bins.setdefault(r["__node"], []).append((r["bin"], int(r["s"])))
        still = []
        for cut in unsettled:
            cut.bits = max(cut.bits - BIN_BITS, 0)
            for place, held in sorted(bins.get(cut.node, [])):
                if cut.below + held > cut.wanted:
                    rest = cut.wanted - cut.below
                    cut.low += place << cut.bits
                    if cut.bits and held > tolerance * cut.total / cut.shards:
                        still.append(cut)
                    elif rest > held - rest:
                        cut.low += 1 << cut.bits
                    break
                cut.below += held
            else:
                cut.low += 1 << (cut.bits + BIN_BITS)
        unsettled = still


def with_slots(rows: DataFrame, group: str, order: str, slots_per_part: int = 1_000_000) -> DataFrame:
    """Add ``slot``: 0, 1, 2 … within each group, numbered in parts so that no task holds a whole large group."""
    held = rows.groupBy(group).count().agg(F.max("count")).first()[0] or 0
    parts = max(1, -(-held // slots_per_part), int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")) // 8)
    spread = rows.withColumn("__part", F.pmod(F.xxhash64(order), F.lit(parts)))
    counts = spread.groupBy(group, "__part").agg(F.count("*").alias("__n"))
    before = counts.withColumn("__before", F.sum("__n").over(Window.partitionBy(group).orderBy("__part")) - F.col("__n")).drop("__n")
    numbered = spread.withColumn("__at", F.row_number().over(Window.partitionBy(group, "__part").orderBy(order)) - 1)
    return numbered.join(before, [group, "__part"]).withColumn("slot", (F.col("__before") + F.col("__at")).cast("long")).drop("__part", "__at", "__before")


def document_shards(documents: DataFrame, shards: int = 24, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Deal documents into shards of nearly equal bytes, split along id, length, language and source.

    A document weighs its UTF-8 bytes plus 8; a null text has none. Null metadata sorts first.
    Repeated rows are placed together. Shards of an empty table are empty.
    """
    columns = {c: F.col(f"`{c}`") if c in documents.columns else F.lit(None) for c in ("lang", "source")}
    body = F.col(f"`{text}`").cast("string")
    rows = documents.select(
        F.col(f"`{doc_id}`").alias("doc_id"),
        (F.coalesce(F.octet_length(body), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(F.coalesce(body, F.lit("")).cast("binary")).alias("text_crc32"),
        *[F.coalesce(F.crc32(c.cast("string").cast("binary")), F.lit(-1)).alias(f"__{n}") for n, c in columns.items()])
    placed = kd_shards(rows, ["doc_id", "size", "__lang", "__source"], "size", "doc_id", shards)
    return with_slots(placed.drop("__lang", "__source"), "shard", "doc_id")


def balanced_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents in 24 shards of nearly equal bytes."""
    placed = document_shards(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
