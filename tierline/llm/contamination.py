"""Benchmark passages inside training documents, found by winnowing.

Both sides keep, of every window of consecutive word k-grams, the one with the smallest
hash. A span of 13 words holds one whole window, so two texts that share such a span
always keep a common k-gram in it. Kept k-grams are joined, and every hit is extended
word by word to both sides; runs of 13 or more words are contamination.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierline.llm.frames import map_texts
from tierline.llm.words import LOWER, mix, sequence_hashes, text_pieces, word_hashes, word_spans
from tierline.session import materialize

SPAN_WORDS = 13
GRAM_WORDS = 5
REACH = SPAN_WORDS - GRAM_WORDS
SLOTS = 1 << 22

LETTERS_AND_DIGITS = np.zeros(256, bool)
LETTERS_AND_DIGITS[[*range(48, 58), *range(97, 123), *range(128, 256)]] = True

ANCHOR = T.ArrayType(T.StructType([
    T.StructField("gram", T.LongType()), T.StructField("start", T.IntegerType()), T.StructField("size", T.IntegerType()),
    T.StructField("before", T.ArrayType(T.LongType())), T.StructField("after", T.ArrayType(T.LongType()))]))


def kept_grams(words: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Starts of the k-grams with the smallest hash of some window; the first one wins a tie.

    begins, ends: per document, its first word and the word after its last.
    """
    window = REACH + 1
    grams = sequence_hashes(words, GRAM_WORDS)
    if len(grams) < window:
        return np.zeros(0, np.int64)
    places = np.uint64((1 << 26) - 1)
    ranked = (grams & ~places) | np.arange(len(grams), dtype=np.uint64)
    lowest = np.lib.stride_tricks.sliding_window_view(ranked, window).min(axis=1)
    usable = np.zeros(len(words) + 1, np.int64)
    long_enough = ends - begins >= SPAN_WORDS
    np.add.at(usable, begins[long_enough], 1)
    np.add.at(usable, ends[long_enough] - SPAN_WORDS + 1, -1)
    chosen = (lowest & places)[np.cumsum(usable)[: len(lowest)] > 0]
    return np.unique(chosen).astype(np.int64)


def find_anchors(texts: pa.Array, short_sizes: list[int], slots: np.ndarray | None, items: bool) -> dict:
    """Per text: its number of words and its anchors, the k-grams that may link it with an item.

    short_sizes: word counts of benchmark items below a span, which are matched as a whole.
    slots: only anchors that fall into one of these hash slots are kept.
    items: the texts are benchmark items, so a short one has exactly one anchor.
    """
    counts, owners, parts = [], [], []
    row = 0
    for first, end, data, bounds in text_pieces(texts):
        data = LOWER[data]
        starts, ends, at = word_spans(data, bounds, LETTERS_AND_DIGITS)
        words = word_hashes(data, starts, ends)
        begins, stops = at[:-1], at[1:]
        counts.append(stops - begins)
        found = []
        picked = kept_grams(words, begins, stops)
        found.append((picked, sequence_hashes(words, GRAM_WORDS)[picked], GRAM_WORDS))
        for size in short_sizes:
            whole = begins[stops - begins == size] if items else np.arange(max(len(words) - size + 1, 0))
            doc = np.searchsorted(stops, whole, "right")
            whole = whole[whole + size <= stops[np.minimum(doc, len(stops) - 1)]]
            found.append((whole, mix(sequence_hashes(words, size)[whole] ^ np.uint64(size)), size))
        padded = np.concatenate([np.zeros(REACH, np.uint64), words, np.zeros(2 * SPAN_WORDS, np.uint64)])
        for place, grams, size in found:
            if slots is not None:
                near = slots[(grams % np.uint64(SLOTS)).astype(np.int64)]
                place, grams = place[near], grams[near]
            doc = np.searchsorted(stops, place, "right")
            for p, g, d in zip(place.tolist(), grams.view(np.int64).tolist(), doc.tolist()):
                begin, stop = int(begins[d]), int(stops[d])
                reach = REACH if size == GRAM_WORDS else 0
                left = padded[REACH + max(p - reach, begin) : REACH + p][::-1].view(np.int64).tolist()
                right = padded[REACH + p + size : REACH + min(p + size + reach, stop)].view(np.int64).tolist()
                owners.append(row + d)
                parts.append({"gram": g, "start": p - begin, "size": size, "before": left, "after": right})
        row += end - first
    order = np.argsort(np.array(owners, np.int64), kind="stable")
    offsets = np.searchsorted(np.array(owners, np.int64)[order], np.arange(len(texts) + 1)).astype(np.int32)
    values = pa.array([parts[i] for i in order], ANCHOR_VALUES)
    return {"n_words": pa.array(np.concatenate(counts) if counts else [], pa.int64()),
            "anchors": pa.ListArray.from_arrays(pa.array(offsets), values)}


ANCHOR_VALUES = pa.struct([("gram", pa.int64()), ("start", pa.int32()), ("size", pa.int32()),
                      ("before", pa.list_(pa.int64())), ("after", pa.list_(pa.int64()))])
ANCHOR_FIELDS = [T.StructField("n_words", T.LongType()), T.StructField("anchors", ANCHOR)]


def with_anchors(df: DataFrame, text: str, keep: list[str], short_sizes: list[int], slots: np.ndarray | None, items: bool) -> DataFrame:
    def prepare() -> Callable[[pa.Array], dict]:
        return lambda texts: find_anchors(texts, short_sizes, slots, items)

    return map_texts(df, text, keep, ANCHOR_FIELDS, prepare)


def equal_run(left: F.Column, right: F.Column) -> F.Column:
    """How many leading words of two lists agree."""
    shared = F.least(F.size(left), F.size(right))
    differs = F.array_position(F.zip_with(left, right, lambda a, b: (a != b) | a.isNull() | b.isNull()), True)
    return F.when(differs > 0, differs - 1).otherwise(shared).cast("int")


def contamination_report(documents: DataFrame, benchmark: DataFrame, words_per_hit: int = 20, text: str = "text",
                         doc_id: str = "doc_id", item_id: str = "item_id") -> DataFrame:
    """Per document: words, words inside a benchmark window, the items found, and the verdict.

    A window is 13 consecutive words of an item, or all words of a shorter item. Words are
    runs of ASCII letters and digits and of non-ASCII characters, in lower case. A document
    is contaminated when it has hit words and they are at least one in ``words_per_hit`` of its words.
    Null and empty texts have no words and no hits; items without words are ignored;
    repeated rows each get their own result, and other columns are ignored.
    """
    items = materialize(with_anchors(benchmark, text, [item_id], list(range(1, SPAN_WORDS)), None, True), "benchmark-anchors")
    grams = items.select(F.col(item_id).cast("string").alias("item"), F.explode("anchors").alias("i"),
                         F.least(F.col("n_words"), F.lit(SPAN_WORDS)).alias("needed"))
    # Both collected results have a fixed bound: 2**22 hash slots and 12 short sizes.
    used = grams.select(F.pmod("i.gram", F.lit(SLOTS)).cast("int").alias("slot")).distinct().toPandas()["slot"].to_numpy()
    slots = np.zeros(SLOTS, bool)
    slots[used] = True
    short = sorted(r[0] for r in items.filter(F.col("n_words").between(1, SPAN_WORDS - 1)).select("n_words").distinct().collect())

    scanned = with_anchors(documents.withColumn("__row", F.monotonically_increasing_id()), text, ["__row", doc_id], short, slots, False)
    scanned = materialize(scanned, "document-anchors")
    hits = (scanned.filter(F.size("anchors") > 0).select("__row", F.explode("anchors").alias("d"))
            .join(grams, (F.col("d.gram") == F.col("i.gram")) & (F.col("d.size") == F.col("i.size")))
            .select("__row", "item", "needed", "d.start", "d.size",
                    equal_run(F.col("d.before"), F.col("i.before")).alias("left"), equal_run(F.col("d.after"), F.col("i.after")).alias("right"))
            .filter(F.col("left") + F.col("size") + F.col("right") >= F.col("needed")))
    runs = hits.select("__row", "item", F.struct((F.col("start") - F.col("left")).alias("a"),
                                                 (F.col("start") + F.col("size") + F.col("right")).alias("b")).alias("run"))
    merged = F.aggregate(F.array_sort(F.collect_set("run")), F.struct(F.lit(0).alias("n"), F.lit(0).alias("upto")),
                         lambda s, r: F.struct((s["n"] + F.greatest(r["b"] - F.greatest(r["a"], s["upto"]), F.lit(0))).alias("n"),
                                               F.greatest(s["upto"], r["b"]).alias("upto")))
    per_row = runs.groupBy("__row").agg(merged["n"].cast("long").alias("n_hit"), F.array_sort(F.collect_set("item")).alias("items"))
    return (scanned.drop("anchors").join(per_row, "__row", "left").drop("__row")
            .withColumn("n_hit", F.coalesce("n_hit", F.lit(0).cast("long")))
            .withColumn("items", F.coalesce("items", F.array().cast("array<string>")))
            .withColumn("contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") * words_per_hit >= F.col("n_words"))))


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Hit words and benchmark items of every document."""
    report = contamination_report(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return report.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                         F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), "contaminated", "items")
