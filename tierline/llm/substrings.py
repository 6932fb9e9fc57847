"""Removing every long substring that an earlier document already contains.

All suffixes of a large corpus cannot be sorted, and most need not be: two equal
substrings of 50 bytes share an anchor, the smallest hashed 20-gram inside them. Each text is
cut into segments, the starts that share an anchor. A segment that an earlier document
repeats as a whole goes as a whole. Where copies begin and end, segments share an anchor but
differ; only these go into enhanced suffix arrays, whose common-prefix intervals are scanned
with a stack. An interval whose occurrences have different bytes to their left is a maximal
repeat, and all its occurrences but those in the earliest document are removed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierline.llm.frames import explode_texts
from tierline.llm.marks import Marks, corpus_marks, mark_bits, value_marks
from tierline.llm.words import BASE, BASE_INVERSE, BYTE_CODES, mix, powers, text_pieces
from tierline.session import discard, materialize

SPAN = 50
GRAM = 20
GROUP_SEGMENTS = 40_000
COMMON_SEGMENTS = 1000  # a segment is common if its copies exceed this part of all, so there are fewer than this
LOW = np.uint64((1 << 32) - 1)
TEXT_PART = np.uint64((1 << 24) - 1)
BLOCK_BITS = np.uint64(14)  # leading bits that all places of a key have in common
PROBES = 3
BROADCAST_COPIES = 2_000_000  # their ids take some 64 MB in each executor


def segments(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
    """Document, first byte, end, anchor hash, text hash and two context keys of each segment.

    A segment covers all 50-byte windows whose smallest 20-gram (the first one on a tie) is the
    same. Equal windows also agree in 15 more bytes before or after that anchor, so segments
    that have such a window in common have a context in common. A key holds 40 bits of context and 24 of text.
    """
    if len(data) < SPAN:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, *[np.uint64] * 4))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_CODES[data] * powers(BASE, len(data)), out=sums[1:])
    unscaled = powers(BASE_INVERSE, len(data) + 1)
    grams = mix((sums[GRAM:] - sums[:-GRAM]) * unscaled[: len(data) - GRAM + 1])
    lowest = (grams & ~LOW) | np.arange(len(grams), dtype=np.uint64)
    width = 1
    while width < SPAN - GRAM + 1:
        step = min(width, SPAN - GRAM + 1 - width)
        lowest = np.minimum(lowest[:-step], lowest[step:])
        width += step
    cuts = np.flatnonzero(lowest[1:] != lowest[:-1]) + 1
    starts = np.union1d(np.append(cuts, 0), bounds[:-1][bounds[:-1] < len(lowest)])
    doc = np.searchsorted(bounds, starts, "right") - 1
    ends = np.minimum(np.append(starts[1:], len(lowest)) - 1, bounds[doc + 1] - SPAN) + SPAN
    real = ends - starts >= SPAN
    doc, starts, ends = doc[real], starts[real], ends[real]
    at = (lowest[starts] & LOW).astype(np.int64)
    whole = mix((sums[ends] - sums[starts]) * unscaled[starts] + (ends - starts).astype(np.uint64))
    more = (SPAN - GRAM) // 2
    head, tail = at - more, at + GRAM + more
    has_head, has_tail = head >= bounds[doc], tail <= bounds[doc + 1]
    head, tail = np.where(has_head, head, at), np.where(has_tail, tail, at + GRAM)
    before = mix((sums[at + GRAM] - sums[head]) * unscaled[head] + np.uint64(1))
    after = mix((sums[tail] - sums[at]) * unscaled[at])
    keys = [(np.where(there, own, other) & ~TEXT_PART) | (whole & TEXT_PART) for there, own, other in ((has_head, before, after), (has_tail, after, before))]
    return doc, starts, ends, grams[at], whole, *keys


def bitmap_places(keys: np.ndarray) -> list[np.ndarray]:
    """Where a bitmap marks each key: several places, so that few keys are found marked by chance."""
    rest = mix(keys)
    block = keys & ~(~np.uint64(0) >> BLOCK_BITS)
    return [block | ((rest << np.uint64(16 * n)) >> BLOCK_BITS) for n in range(PROBES)]


def all_marked(marks: Marks, keys: np.ndarray) -> np.ndarray:
    """Whether all places of each key are marked."""
    return np.logical_and.reduce([marks.has(at) for at in bitmap_places(keys)])


def repeated_and_varied(df: DataFrame, text: str, size_bits: int) -> list[Marks]:
    """Keys of segments in two documents or more, and of contexts with different segments."""

    def hashes(texts: pa.Array) -> np.ndarray:
        found = [np.zeros(0, np.uint64)]
        for _, _, data, bounds in text_pieces(texts):
            doc, _, _, _, _, *keys = segments(data, bounds)
            for own in keys:
                order = np.lexsort((own, doc))
                doc_of, own = doc[order], own[order]
                found.append(own[np.r_[True, (doc_of[1:] != doc_of[:-1]) | (own[1:] != own[:-1])][: len(own)]])
        return np.concatenate(found)

    def judge(values: np.ndarray) -> list[np.ndarray]:
        distinct, counts = np.unique(values, return_counts=True)
        contexts = distinct & ~TEXT_PART
        varied = np.unique(contexts[1:][contexts[1:] == contexts[:-1]])
        return [np.concatenate(bitmap_places(picked)) for picked in (distinct[counts > 1], varied)]

    return corpus_marks(df, text, hashes, 8, judge, 2, size_bits)


SEGMENT_FIELDS = [T.StructField("anchor", T.LongType()), T.StructField("segment", T.LongType())]
PLACE_FIELDS = [T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())]
BODY_FIELDS = [T.StructField("starts", T.ArrayType(T.IntegerType())), T.StructField("body", T.BinaryType())]


def picked_segments(df: DataFrame, text: str, pick: Callable[..., np.ndarray]) -> DataFrame:
    """Places of the segments that ``pick`` chooses by anchor and context keys."""

    def prepare() -> Callable[[pa.Array], tuple]:
        def compute(texts: pa.Array) -> tuple:
            parts: list[list] = [[np.zeros(0, np.int64)] for _ in range(5)]
            for first, _, data, bounds in text_pieces(texts):
                doc, starts, ends, anchor, whole, *keys = segments(data, bounds)
                marked = pick(anchor, *keys)
                doc, starts, ends = doc[marked], starts[marked], ends[marked]
                for part, values in zip(parts, (doc + first, anchor[marked].view(np.int64), whole[marked].view(np.int64), starts - bounds[doc], ends - bounds[doc])):
                    part.append(values)
            owner, anchors, wholes, *places = (np.concatenate(p) for p in parts)
            return owner, {"anchor": pa.array(anchors), "segment": pa.array(wholes)} | {n: pa.array(c.astype(np.int32)) for n, c in zip(("start", "end"), places)}

        return compute

    return explode_texts(df, text, ["doc"], SEGMENT_FIELDS + PLACE_FIELDS, prepare)


def segment_bodies(df: DataFrame, text: str, pick: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
    """The segments that ``pick`` chooses by anchor, once per document, with their bytes and all their places there."""

    def prepare() -> Callable[[pa.Array], tuple]:
        def compute(texts: pa.Array) -> tuple:
            parts: list[list] = [[np.zeros(0, np.int64)] for _ in range(5)]
            bodies: list[bytes] = []
            for first, _, data, bounds in text_pieces(texts):
                doc, starts, ends, anchor, whole, *_ = segments(data, bounds)
                marked = np.flatnonzero(pick(anchor))
                marked = marked[np.lexsort((starts[marked], anchor[marked], whole[marked], doc[marked]))]
                before, after = marked[:-1], marked[1:]
                new = np.append(True, (doc[after] != doc[before]) | (whole[after] != whole[before]) | (anchor[after] != anchor[before]))[: len(marked)]
                own, raw = marked[new], data.tobytes()
                bodies += [raw[a:b] for a, b in zip(starts[own].tolist(), ends[own].tolist())]
                copies = np.diff(np.append(np.flatnonzero(new), len(marked)))
                for part, values in zip(parts, (doc[own] + first, anchor[own].view(np.int64), whole[own].view(np.int64), copies, starts[marked] - bounds[doc[marked]])):
                    part.append(values)
            owner, anchors, wholes, copies, starts = (np.concatenate(p) for p in parts)
            places = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(copies)).astype(np.int32)), pa.array(starts.astype(np.int32)))
            return owner, {"anchor": pa.array(anchors), "segment": pa.array(wholes), "starts": places, "body": pa.array(bodies, pa.binary())}

        return compute

    return explode_texts(df, text, ["doc"], SEGMENT_FIELDS + BODY_FIELDS, prepare)


def suffix_array(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of the given suffixes, each up to its own end, and the common prefix of each with the one before it."""
    padded = np.concatenate([data, np.zeros(16, np.uint8)])
    eight = np.lib.stride_tricks.sliding_window_view(padded, 8)
    sizes = ends - starts
    words = []
    for at in range(0, int(sizes.max(initial=0)), 8):
        inside = np.clip(sizes - at, 0, 8)
        word = np.ascontiguousarray(eight[np.minimum(starts + at, len(data))]).view(">u8").ravel().astype(np.uint64)
        keep = np.where(inside == 0, np.uint64(0), ~np.uint64(0) << ((8 - np.maximum(inside, 1)) * 8).astype(np.uint64))
        words.append(word & keep)
    order = np.lexsort([sizes, *words[::-1]])
    common = np.zeros(len(order), np.int64)
    equal = np.ones(max(len(order) - 1, 0), bool)
    for word in words:
        differ = word[order[1:]] ^ word[order[:-1]]
        bytes_equal = np.full(len(differ), 8)
        for n in range(8):
            bytes_equal[(differ >> np.uint64(8 * n)) != 0] = 7 - n
        common[1:] += np.where(equal, bytes_equal, 0)
        equal &= differ == 0
    common[1:] = np.minimum(common[1:], np.minimum(sizes[order[1:]], sizes[order[:-1]]))
    return order, common


def common_prefix_intervals(common: np.ndarray, least: int) -> Iterator[tuple[int, int, int]]:
    """(first, last, length) of every maximal range of the suffix array that shares ``length`` >= ``least`` bytes."""
    stack: list[tuple[int, int]] = []
    for at, shared in enumerate([*common.tolist(), 0]):
        first = at - 1
        while stack and stack[-1][0] > shared:
            length, first = stack.pop()
            yield first, at - 1, length
        if shared >= least and (not stack or stack[-1][0] < shared):
            stack.append((shared, first))


def maximal_repeats(bodies: list[bytes], usable: np.ndarray, least: int = SPAN) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(length, body numbers, offsets) of each repeat that no longer repeat explains, with all occurrences.

    usable: how many leading offsets of each body may start a repeat.
    """
    data = np.frombuffer(b"".join(bodies), np.uint8)
    sizes = np.array([len(b) for b in bodies])
    begins = np.cumsum(sizes) - sizes
    body = np.repeat(np.arange(len(bodies)), usable)
    offset = np.arange(len(body)) - np.repeat(np.cumsum(usable) - usable, usable)
    starts = begins[body] + offset
    order, common = suffix_array(data, starts, begins[body] + sizes[body])
    left = np.where(offset > 0, data[starts - 1].astype(np.int64), -1 - np.arange(len(starts)))[order]
    changes = np.concatenate([[0], np.cumsum(left[1:] != left[:-1])])
    for first, last, length in common_prefix_intervals(common, least):
        if changes[last] > changes[first]:
            members = order[first : last + 1]
            yield length, body[members], offset[members]


def later_occurrences(table: pa.Table) -> pa.Table:
    """Spans of maximal repeats outside the earliest document that has them."""
    docs, places = np.array(table.column("doc")), table.column("starts").combine_chunks()
    copies, starts = np.array(places.value_lengths()).astype(np.int64), np.array(places.flatten()).astype(np.int64)
    firsts = np.cumsum(copies) - copies
    bodies = table.column("body").to_pylist()
    lengths = np.array([len(b) for b in bodies])
    usable = np.where(np.array(table.column("alone")), 1, lengths - SPAN + 1)
    found = [np.zeros((3, 0), np.int64)]
    for length, members, offsets in maximal_repeats(bodies, usable):
        later = docs[members] > docs[members].min()
        if later.any():
            members, offsets = members[later], offsets[later]
            every = np.repeat(np.arange(len(members)), copies[members])  # a segment may recur inside its document
            nth = np.arange(len(every)) - np.repeat(np.cumsum(copies[members]) - copies[members], copies[members])
            begin = starts[firsts[members[every]] + nth] + offsets[every]
            found.append(np.stack([docs[members[every]], begin, begin + length]))
    doc, begin, end = np.concatenate(found, axis=1)
    return pa.table({"doc": pa.array(doc), "start": pa.array(begin.astype(np.int32)), "end": pa.array(end.astype(np.int32))})


def whole_repeats(found: DataFrame) -> DataFrame:
    """``doc``, ``start`` and ``end`` of the segments that an earlier document repeats from end to end.

    Segments are the same if both the hash of their anchor and that of their whole text agree. Those
    that make up a large share of all are few, so their first documents go to every task and no task gets all copies.
    """
    same = ["anchor", "segment"]
    firsts = found.groupBy(*same).agg(F.min("doc").alias("first"), F.max("doc").alias("last"), F.count("*").alias("copies")).filter("last > first")
    firsts = materialize(firsts.drop("last"), "first-segments")
    often = F.col("copies") * COMMON_SEGMENTS > found.count()
    common, others = F.broadcast(firsts.filter(often)), firsts.filter(~often)
    places = found.select(*same, "doc", "start", "end")
    joined = places.join(common, same).unionByName(places.join(common, same, "left_anti").join(others, same))
    repeats = materialize(joined.filter("doc > first").select("doc", "start", "end"), "whole-segments")
    discard(firsts)
    return repeats


def partial_repeats(found: DataFrame) -> DataFrame:
    """Repeats between different segments of one anchor, given with their bytes.

    Each distinct segment stands for all its places in its earliest document; later ones go as a whole. An anchor
    with very many segments is dealt out by the first 50 bytes of every suffix instead, so that
    no group grows with the corpus.
    """
    distinct = found.groupBy("anchor", "segment").agg(F.min(F.struct("doc", "starts", "body")).alias("s"))
    distinct = materialize(distinct.select("anchor", "s.*"), "varied-segments")
    counts = distinct.groupBy("anchor").count().filter("count > 1")
    groups = max(1, -(-distinct.count() // GROUP_SEGMENTS))
    shared = distinct.join(counts, "anchor")
    whole = shared.filter(F.col("count") <= GROUP_SEGMENTS).select(F.pmod("anchor", F.lit(groups)).alias("group"), "doc", "starts", "body", F.lit(False).alias("alone"))
    offsets = F.explode(F.sequence(F.lit(0), F.octet_length("body") - SPAN))
    suffixes = shared.filter(F.col("count") > GROUP_SEGMENTS).select("anchor", "doc", "starts", "body", offsets.alias("offset"))
    window = F.substring("body", F.col("offset") + 1, F.lit(SPAN))
    split = suffixes.select(F.pmod(F.xxhash64(window), F.lit(groups)).alias("group"), "doc", F.transform("starts", lambda start: start + F.col("offset")).alias("starts"),
                            window.alias("body"), F.lit(True).alias("alone"))
    repeats = materialize(whole.unionByName(split).groupBy("group").applyInArrow(later_occurrences, "doc bigint, start int, end int"), "partial-repeats")
    discard(distinct)
    return repeats


def merged(spans: list[int] | None) -> list[tuple[int, int]]:
    """Disjoint runs that cover the packed spans (start in the upper half, end in the lower)."""
    runs: list[tuple[int, int]] = []
    for packed in sorted(spans or ()):
        start, end = packed >> 32, packed & 0xFFFFFFFF
        if runs and start <= runs[-1][1]:
            runs[-1] = runs[-1][0], max(runs[-1][1], end)
        else:
            runs.append((start, end))
    return runs


def later_copies(rows: DataFrame) -> tuple[DataFrame, int]:
    """``doc``, ``start`` and ``end`` of the texts that an earlier document repeats from end to end, and the bytes of all texts."""
    digests = rows.select("doc", F.octet_length("text").alias("end"), F.xxhash64("text").alias("a"), F.xxhash64(F.lit(1), "text").alias("b")).filter(F.col("end") >= SPAN)
    digests = materialize(digests, "text-digests")
    first = digests.groupBy("a", "b").agg(F.min("doc").alias("first"), F.max("doc").alias("last")).filter("last > first").drop("last")
    copies = materialize(digests.join(first, ["a", "b"]).filter("doc > first").select("doc", F.lit(0).alias("start"), "end").distinct(), "whole-copies")
    total = digests.agg(F.sum("end")).first()[0] or 0
    discard(digests)
    return copies, total


def repeated_spans(df: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc`` and ``spans``: per document id, the byte ranges that earlier documents contain.

    Whole copies are found first and need no closer look, as their originals have all their strings.
    What a step has written is deleted as soon as the next ones have read it, so that disk use stays low.
    """
    rows = df.select(F.coalesce(F.col(f"`{doc_id}`").cast("bigint"), F.lit(-(1 << 63))).alias("doc"), F.col(f"`{text}`").alias("text"))
    copies, total = later_copies(rows)
    size_bits = mark_bits(total)
    # The texts are read three times below, so they are not to be shuffled and sorted for this.
    rows = rows.join(copies.select("doc").hint("broadcast" if copies.count() <= BROADCAST_COPIES else "shuffle_hash"), "doc", "left_anti")
    repeated, varied = repeated_and_varied(rows, "text", size_bits)

    def maybe_repeated(anchor: np.ndarray, before: np.ndarray, after: np.ndarray) -> np.ndarray:
        return np.logical_or.reduce([all_marked(repeated, key) | all_marked(varied, key & ~TEXT_PART) for key in (before, after)])

    found = materialize(picked_segments(rows, "text", maybe_repeated), "repeated-segments")
    # Each part is written on its own, so that its shuffle files are gone before the next one starts.
    whole = whole_repeats(found)
    # Bytes are only needed where an anchor has different segments; most hashes that were marked by chance end here.
    differing = found.groupBy("anchor").agg(F.min("segment").alias("low"), F.max("segment").alias("high")).filter("low < high")
    anchors = value_marks(differing, "anchor", bitmap_places, size_bits)
    discard(found)
    partial = partial_repeats(segment_bodies(rows, "text", lambda anchor: all_marked(anchors, anchor)))
    spans = whole.unionByName(partial).unionByName(copies)
    packed = F.shiftleft(F.col("start").cast("bigint"), 32) + F.col("end")
    spans = materialize(spans.select("doc", packed.alias("span")).groupBy("doc").agg(F.collect_set("span").alias("spans")), "removed-spans")
    discard(whole, partial, copies)
    return spans


REMOVAL_FIELDS = {
    "n_bytes": T.LongType(), "n_removed": T.LongType(), "n_spans": T.LongType(), "kept_sha256": T.StringType(),
    "removed": T.ArrayType(T.StructType([T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())])), "kept": T.BinaryType(),
}


def remove_repeated_substrings(df: DataFrame, outputs: tuple[str, ...] = ("removed", "kept"), doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Cut out each byte inside a 50-byte string that also starts in a document with a smaller id.

    outputs: any of ``REMOVAL_FIELDS``. ``removed`` are byte ranges of the original UTF-8 text and
    ``kept`` its remaining bytes, which may end inside a character. Strings are compared on the
    input, never across documents. Null texts are empty; a null id is the smallest; rows that
    repeat an id are one document and must hold the same text.
    """
    spans = repeated_spans(df, doc_id, text)
    joined = df.select(F.col(f"`{doc_id}`"), F.col(f"`{text}`").cast("string").alias("text"), F.coalesce(F.col(f"`{doc_id}`").cast("bigint"), F.lit(-(1 << 63))).alias("doc"))
    joined = joined.join(spans.hint("shuffle_hash"), "doc", "left").select(F.col(f"`{doc_id}`"), "text", "spans")
    schema = T.StructType([joined.schema[doc_id]] + [T.StructField(n, REMOVAL_FIELDS[n]) for n in outputs])
    kinds = {"kept": pa.binary(), "kept_sha256": pa.string(), "removed": pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made: dict[str, list] = {n: [] for n in REMOVAL_FIELDS}
            for body, packed in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                raw, runs, at, kept = (body or "").encode(), merged(packed), 0, []
                for start, end in runs:
                    kept.append(raw[at:start])
                    at = end
                rest = b"".join([*kept, raw[at:]])
                values = len(raw), len(raw) - len(rest), len(runs), hashlib.sha256(rest).hexdigest(), [{"start": a, "end": b} for a, b in runs], rest
                for name, value in zip(REMOVAL_FIELDS, values):
                    made[name].append(value)
            yield pa.RecordBatch.from_arrays([batch.column(0), *[pa.array(made[n], kinds.get(n, pa.int64())) for n in outputs]], names=[doc_id, *outputs])

    return joined.mapInArrow(run, schema)


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of each document earlier documents already contain, and the digest of what is left."""
    return remove_repeated_substrings(spark.read.parquet(f"{sf_dir}/documents.parquet"), ("n_bytes", "n_removed", "n_spans", "kept_sha256"))
