"""Packing tokenised documents into rows of a fixed length for training.

Documents longer than a row are split, without losing a token, into full rows and a rest.
Rests and short documents are packed best-fit: longest first, each into the fullest row
that still has room. Token counts bound the number of different room sizes, so a segment
tree over room sizes finds that row in log(row length) steps.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.llm.frames import TEXT

# The public split pattern that belongs to the byte-level rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PACKED_SCHEMA = "ids binary, cu_seqlens array<int>, position_ids binary, doc_ids array<bigint>, doc_offsets array<bigint>"


LONG_SPACE = 100_000  # the split pattern fails on white space of several hundred thousand characters


class TextEncoder:
    """Token ids of whole texts, also of those with endless white space."""

    def __init__(self, ranks: dict[bytes, int], long_space: int = LONG_SPACE) -> None:
        self.split = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.unsplit = tiktoken.Encoding("one-piece", pat_str="(?s).+", mergeable_ranks=ranks, special_tokens={})
        self.gap = re.compile(rf"\s{{{long_space},}}")

    def encode(self, text: str) -> list[int]:
        """The pattern makes one piece of white space, but for its last character if a word follows. So long gaps are cut out there."""
        ids, at = [], 0
        for gap in self.gap.finditer(text) if len(text) >= 2 else ():
            end = gap.end() - (gap.end() < len(text))
            ids += self.split.encode_ordinary(text[at:gap.start()]) + self.unsplit.encode_ordinary(text[gap.start():end])
            at = end
        return ids + self.split.encode_ordinary(text[at:])


class RoomTree:
    """Which room sizes have an open row; ``smallest(n)`` is the smallest size of at least n."""

    def __init__(self, largest: int) -> None:
        self.leaves = 1 << largest.bit_length()
        self.filled = [0] * (2 * self.leaves)

    def add(self, room: int, rows: int) -> None:
        at = self.leaves + room
        while at:
            self.filled[at] += rows
            at >>= 1

    def smallest(self, room: int) -> int | None:
        at = self.leaves + room
        if self.filled[at]:
            return room
        while at > 1 and (at & 1 or not self.filled[at + 1]):
            at >>= 1
        if at <= 1:
            return None
        at += 1
        while at < self.leaves:
            at = 2 * at if self.filled[2 * at] else 2 * at + 1
        return at - self.leaves


def best_fit_decreasing(lengths: np.ndarray, row_length: int) -> list[list[int]]:
    """Indexes of the segments in each row; every length is between 1 and row_length."""
    rows: list[list[int]] = []
    open_rows: dict[int, list[int]] = {}
    rooms = RoomTree(row_length)
    for segment in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[segment])
        room = rooms.smallest(length)
        if room is None:
            row, room = len(rows), row_length
            rows.append([])
        else:
            row = open_rows[room].pop()
            rooms.add(room, -1)
        rows[row].append(segment)
        if room > length:
            open_rows.setdefault(room - length, []).append(row)
            rooms.add(room - length, 1)
    return rows


def position_ids(cu_seqlens: np.ndarray, row_length: int) -> np.ndarray:
    """Positions of one packed row, restarting with every segment and with the padding."""
    bounds = np.append(cu_seqlens, row_length) if cu_seqlens[-1] < row_length else cu_seqlens
    return np.arange(row_length) - np.repeat(bounds[:-1], np.diff(bounds))


def packed_batch(documents: list[tuple[int | None, np.ndarray]], row_length: int, padding: int) -> pa.RecordBatch:
    """Pack one block of tokenised documents; the last part of a row may be padding."""
    segments = [(doc, start, ids[start : start + row_length]) for doc, ids in documents for start in range(0, len(ids), row_length)]
    rows = best_fit_decreasing(np.array([len(s[2]) for s in segments], np.int64), row_length)
    out: dict[str, list] = {"ids": [], "cu_seqlens": [], "position_ids": [], "doc_ids": [], "doc_offsets": []}
    for row in rows:
        parts = [segments[i] for i in row]
        ids = np.full(row_length, padding, "<i4")
        ends = np.cumsum([0] + [len(p[2]) for p in parts])
        ids[: ends[-1]] = np.concatenate([p[2] for p in parts])
        out["ids"].append(ids.tobytes())
        out["cu_seqlens"].append(ends.tolist())
        out["position_ids"].append(position_ids(ends, row_length).astype("<i4").tobytes())
        out["doc_ids"].append([p[0] for p in parts])
        out["doc_offsets"].append([p[1] for p in parts])
    kinds = {"ids": pa.binary(), "cu_seqlens": pa.list_(pa.int32()), "position_ids": pa.binary(),
             "doc_ids": pa.list_(pa.int64()), "doc_offsets": pa.list_(pa.int64())}
    return pa.RecordBatch.from_arrays([pa.array(out[n], kinds[n]) for n in out], names=list(out))


def pack_documents(df: DataFrame, rank_file: str, row_length: int = 2048, block_tokens: int = 4_000_000,
                   doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Tokenise every whole text and pack the ids into rows of ``row_length``.

    Each output row is one line of the id matrix (little-endian 32-bit), with the cumulative
    lengths of its segments, position ids that restart with every segment, and for each
    segment its document and the token offset in that document. Every document ends with the
    end-of-text id, one above the largest rank; padding uses it too and lies past the last
    cumulative length. Each task packs blocks of about ``block_tokens`` tokens, so memory
    does not depend on the table and a block's loss is at most its few unfilled rows.

    Null and empty texts give a single end-of-text token, repeated rows are packed once
    each, and a null id is kept as null. Other columns are ignored.
    """
    with open(rank_file, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in file if line.strip())}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(ranks)
        end_of_text = max(ranks.values()) + 1
        block: list[tuple[int | None, np.ndarray]] = []
        tokens = 0
        for batch in batches:
            for doc, value in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encoder.encode(value.as_py() or "")
                block.append((doc, np.array(ids + [end_of_text], np.int32)))
                tokens += len(ids) + 1
                if tokens >= block_tokens:
                    yield packed_batch(block, row_length, end_of_text)
                    block, tokens = [], 0
        if block:
            yield packed_batch(block, row_length, end_of_text)

    return df.select(F.col(f"`{doc_id}`").cast("bigint"), F.col(f"`{text}`").cast("string").alias(TEXT)).mapInArrow(run, PACKED_SCHEMA)


def packed_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents, tokenised with the public 50k byte-level vocabulary, in rows of 2,048 tokens."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return pack_documents(documents, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
