"""Counting hashes over the whole corpus and keeping the answer in a bitmap of bounded size.

Tasks send sorted hashes to the bucket of their leading bits as packed arrays, which costs a
few bytes a hash. Each bucket counts its own and sets bits for those that matter. The
bitmaps are small enough to go to every task: 16 MB each, or up to 64 MB where the caller gives the
size of the corpus. A false mark only costs work, because callers check what they find.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline.llm.frames import TEXT, slices_by_bytes
from tierline.session import shuffle_files_removed

MARK_BITS = 27
MOST_MARK_BITS = 29
FLUSH = 1_000_000
BUCKET_SCHEMA = "bucket int, marks array<binary>"


class Marks:
    """A set of hashes by their leading bits."""

    def __init__(self, packed: np.ndarray) -> None:
        self.packed = packed
        self.shift = np.uint64(64 - (len(packed) * 8).bit_length() + 1)

    def has(self, hashes: np.ndarray) -> np.ndarray:
        at = hashes >> self.shift
        return (self.packed[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 > 0


def packed_marks(places: np.ndarray, size: int) -> bytes:
    """Bitmap of ``size`` bits with the given places set."""
    flags = np.zeros(size, np.uint8)
    flags[places] = 1
    return np.packbits(flags, bitorder="little").tobytes()


def mark_bits(corpus_bytes: int) -> int:
    """Size of a bitmap, as a power of two, that leaves most places free: a place for every eight bytes of text."""
    return min(MOST_MARK_BITS, max(MARK_BITS, (corpus_bytes // 8).bit_length()))


def bucket_bits(df: DataFrame) -> int:
    """Leading bits that name a bucket: eight buckets or more for each shuffle partition, so that one is small."""
    return min(14, max(4, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")).bit_length() + 3))


def corpus_marks(df: DataFrame, text: str, hashes: Callable[[pa.Array], np.ndarray], width: int,
                 judge: Callable[[np.ndarray], list[np.ndarray]], count: int, size_bits: int = MARK_BITS) -> list[Marks]:
    """Bitmaps of the hashes that ``judge`` picks.

    hashes: all 64-bit hashes of a run of texts. width: the bytes kept of each after the bucket bits.
    judge: gets all hashes of a bucket, sorted, and returns ``count`` arrays of picked ones.
    """
    bits = bucket_bits(df)
    kind, low = np.dtype(f"<u{width}"), np.uint64(64 - bits - 8 * width if bits + 8 * width < 64 else 0)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, total = [], 0

        def flushed() -> pa.RecordBatch:
            values = np.sort(np.concatenate(held))
            bounds = np.searchsorted(values >> np.uint64(64 - bits), np.arange((1 << bits) + 1, dtype=np.uint64))
            used = np.flatnonzero(np.diff(bounds))
            parts = (values >> low).astype(kind)
            return pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array([parts[bounds[b] : bounds[b + 1]].tobytes() for b in used], pa.binary())],
                                              names=["bucket", "hashes"])

        for batch in batches:
            for first, rows in slices_by_bytes(batch.column(0)):
                held.append(hashes(batch.column(0).slice(first, rows)))
                total += len(held[-1])
                if total >= FLUSH:
                    yield flushed()
                    held, total = [], 0
        if total:
            yield flushed()

    def receive(key: tuple, table: pa.Table) -> pa.Table:
        bucket = key[0].as_py()
        own = np.uint64(bucket) << np.uint64(64 - bits)
        values = np.concatenate([np.frombuffer(b, kind) for b in table.column("hashes").to_pylist()]).astype(np.uint64)
        values <<= low
        values &= np.uint64((1 << (64 - bits)) - 1)
        values |= own
        values.sort()
        span = 1 << (size_bits - bits)
        picked = [packed_marks(((v - own) >> np.uint64(64 - size_bits)).astype(np.int64), span) for v in judge(values)]
        return pa.table({"bucket": pa.array([bucket], pa.int32()), "marks": pa.array([picked], pa.list_(pa.binary()))})

    sent = df.select(F.col(f"`{text}`").cast("string").alias(TEXT)).mapInArrow(send, "bucket int, hashes binary")
    return gathered_marks(sent.groupBy("bucket").applyInArrow(receive, BUCKET_SCHEMA), bits, count, size_bits)


def value_marks(df: DataFrame, column: str, places: Callable[[np.ndarray], list[np.ndarray]], size_bits: int = MARK_BITS) -> Marks:
    """Bitmap of the hashes in a column of distinct bigints, each marked at all its ``places``, which share its leading bits."""
    bits = bucket_bits(df)

    def receive(key: tuple, table: pa.Table) -> pa.Table:
        own = np.uint64(key[0].as_py()) << np.uint64(64 - bits)
        values = table.column("value").to_numpy().view(np.uint64)
        marks = packed_marks(((np.concatenate(places(values)) - own) >> np.uint64(64 - size_bits)).astype(np.int64), 1 << (size_bits - bits))
        return pa.table({"bucket": pa.array([key[0].as_py()], pa.int32()), "marks": pa.array([[marks]], pa.list_(pa.binary()))})

    dealt = df.select(F.shiftrightunsigned(column, 64 - bits).cast("int").alias("bucket"), F.col(column).alias("value"))
    return gathered_marks(dealt.groupBy("bucket").applyInArrow(receive, BUCKET_SCHEMA), bits, 1, size_bits)[0]


def gathered_marks(buckets: DataFrame, bits: int, count: int, size_bits: int) -> list[Marks]:
    """Join the parts that the buckets have made."""
    bitmaps = np.zeros((count, 1 << (size_bits - 3)), np.uint8)
    size = 1 << (size_bits - 3 - bits)
    with shuffle_files_removed(buckets.sparkSession):
        rows = buckets.select("*").collect()  # a frame keeps the setting of the moment it was made
    while rows:
        row = rows.pop()
        for i, part in enumerate(row["marks"]):
            bitmaps[i, row["bucket"] * size : (row["bucket"] + 1) * size] = np.frombuffer(bytes(part), np.uint8)
    return [Marks(b) for b in bitmaps]
