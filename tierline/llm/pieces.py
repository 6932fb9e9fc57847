"""SentencePiece encoding that keeps, for every piece, the bytes of the source it stands for.

A SentencePiece model rewrites a text before it splits it: a compiled character map
replaces the longest matching prefix at each position, spaces become a visible mark and
one may be put in front. ``aligned_normalisation`` replays those rewrites and records for
every byte of the normalised text where it came from. Piece lengths then give each
piece's place in the normalised text, and the record projects it to a span of source bytes.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from sentencepiece import sentencepiece_model_pb2 as model_format

from tierline.llm.frames import map_texts

SPACE_MARK = "▁".encode()
ENCODED_FIELDS = {
    "n_tokens": T.LongType(),
    "ids": T.ArrayType(T.IntegerType(), False),
    "span_starts": T.ArrayType(T.IntegerType(), False),
    "span_ends": T.ArrayType(T.IntegerType(), False),
    "n_spanned_bytes": T.LongType(),
    "ids_sha256": T.StringType(),
    "decoded": T.StringType(),
    "decoded_sha256": T.StringType(),
}


@dataclass
class CharacterMap:
    """Longest-prefix rewriting rules, stored as a double-array trie and a pool of replacements."""

    compiled: bytes
    units: list[int] = field(init=False)
    pool: bytes = field(init=False)

    def __post_init__(self) -> None:
        size = int.from_bytes(self.compiled[:4], "little")
        self.units = np.frombuffer(self.compiled[4 : 4 + size], "<u4").tolist()
        self.pool = self.compiled[4 + size :]

    def longest_prefix(self, text: bytes, at: int) -> tuple[int, bytes] | None:
        """(bytes matched, replacement) of the longest rule that matches at this place."""
        if not self.units:
            return None

        def child_base(unit: int) -> int:
            return (unit >> 10) << ((unit & 0x200) >> 6)

        found = None
        node = child_base(self.units[0])
        for end in range(at, len(text)):
            node ^= text[end]
            if node >= len(self.units) or self.units[node] & 0x800000FF != text[end]:
                break
            unit = self.units[node]
            node ^= child_base(unit)
            if unit & 0x100:
                start = self.units[node] & 0x7FFFFFFF
                found = end + 1 - at, self.pool[start : self.pool.index(b"\0", start)]
        return found


def aligned_normalisation(text: bytes, rules: CharacterMap, dummy_prefix: bool, squeeze_spaces: bool) -> tuple[bytes, np.ndarray]:
    """The normalised text and the source position of each of its bytes, with the source length at the end."""
    out, source = bytearray(), []
    width = {0: 1, 1: 1, 2: 1, 3: 1, 4: 1, 5: 1, 6: 1, 7: 1, 12: 2, 13: 2, 14: 3, 15: 4}
    at, end = 0, len(text)
    if squeeze_spaces:
        end = at + len(text.rstrip(b" "))
    after_space = squeeze_spaces
    while at < end:
        size, piece = rules.longest_prefix(text, at) or (w := width.get(text[at] >> 4, 1), text[at : at + w])
        for byte in piece:
            if byte == 32 and after_space:
                continue
            shown = SPACE_MARK if byte == 32 else bytes([byte])
            out += shown
            source += [at] * len(shown)
            after_space = squeeze_spaces and byte == 32
        at += size
    while squeeze_spaces and out.endswith(SPACE_MARK):
        del out[-3:], source[-3:]
    if dummy_prefix and out:
        out, source = bytearray(SPACE_MARK) + out, [source[0]] * 3 + source
    return bytes(out), np.array(source + [end], np.int64)


def plain_alignment(text: bytes, dummy_prefix: bool) -> np.ndarray:
    """The same record for a model without rewriting rules, where only spaces change their width."""
    data = np.frombuffer(text, np.uint8)
    source = np.repeat(np.arange(len(data)), np.where(data == 32, 3, 1))
    front = np.zeros(3 if dummy_prefix and len(data) else 0, np.int64)
    return np.concatenate([front, source, [len(data)]])


class SpanEncoder:
    """Encodes and decodes with one model; the model must fall back to bytes, not to an unknown piece."""

    def __init__(self, model: bytes) -> None:
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        spec = model_format.ModelProto()
        spec.ParseFromString(model)
        if not spec.trainer_spec.byte_fallback:
            raise ValueError("the model has no byte pieces, so spans of unknown characters are not defined")
        self.rules = CharacterMap(spec.normalizer_spec.precompiled_charsmap)
        self.dummy_prefix = spec.normalizer_spec.add_dummy_prefix
        self.squeeze_spaces = spec.normalizer_spec.remove_extra_whitespaces
        kinds = model_format.ModelProto.SentencePiece
        self.widths = np.array([1 if p.type == kinds.BYTE else 0 if p.type in (kinds.CONTROL, kinds.UNKNOWN) else len(p.piece.encode())
                                for p in spec.pieces], np.int64)

    def encode(self, text: str) -> np.ndarray:
        return self.processor.encode_as_numpy(text, add_bos=True, add_eos=True)

    def spans(self, text: bytes, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and end source byte of each id; the bytes of one rewritten character share its span's start."""
        if self.rules.units or self.squeeze_spaces:
            _, source = aligned_normalisation(text, self.rules, self.dummy_prefix, self.squeeze_spaces)
        else:
            source = plain_alignment(text, self.dummy_prefix)
        ends = np.cumsum(self.widths[ids])
        if len(ends) and ends[-1] != len(source) - 1:
            raise ValueError(f"pieces cover {ends[-1]} of {len(source) - 1} normalised bytes")
        return source[ends - self.widths[ids]], source[ends]


def int_lists(rows: list[np.ndarray]) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum([len(r) for r in rows])]).astype(np.int32)
    values = np.concatenate(rows).astype(np.int32) if rows else np.zeros(0, np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))


def encode_texts(df: DataFrame, model_path: str, outputs: Iterable[str] = ("ids", "span_starts", "span_ends"),
                 text: str = "text", keep: Iterable[str] = ("doc_id",)) -> DataFrame:
    """Encode every whole text with begin and end ids; one row per input row.

    outputs: any of ``ENCODED_FIELDS``; what is not asked for is not computed. Spans are
    byte positions in the UTF-8 source; begin and end ids have empty spans.
    ``n_spanned_bytes`` is how many source bytes the spans cover. A null text counts as empty. Repeated rows give repeated results, an empty table
    an empty one, and an output replaces a kept column of the same name.
    """
    wanted = [T.StructField(n, ENCODED_FIELDS[n], False) for n in outputs]
    with open(model_path, "rb") as file:
        model = file.read()

    def prepare() -> Callable[[pa.Array], dict]:
        encoder = SpanEncoder(model)
        names = {f.name for f in wanted}

        def compute(texts: pa.Array) -> dict:
            made: dict[str, list] = {n: [] for n in names}

            def put(name: str, value: object) -> None:
                if name in names:
                    made[name].append(value)

            for text_value in texts.fill_null("").to_pylist():
                ids = encoder.encode(text_value)
                put("ids", ids)
                put("n_tokens", len(ids))
                if names & {"span_starts", "span_ends", "n_spanned_bytes"}:
                    starts, ends = encoder.spans(text_value.encode(), ids)
                    put("span_starts", starts)
                    put("span_ends", ends)
                    put("n_spanned_bytes", int((ends - starts).sum()))
                if "ids_sha256" in names:
                    put("ids_sha256", hashlib.sha256(ids.astype("<u4").tobytes()).hexdigest())
                if names & {"decoded", "decoded_sha256"}:
                    decoded = encoder.processor.decode(ids)
                    put("decoded", decoded)
                    put("decoded_sha256", hashlib.sha256(decoded.encode()).hexdigest())
            return {n: int_lists(v) if n in ("ids", "span_starts", "span_ends")
                    else pa.array(v, pa.int64() if n.startswith("n_") else pa.string()) for n, v in made.items()}

        return compute

    return map_texts(df, text, keep, wanted, prepare)


def encoding_digests(documents: DataFrame, model_path: str) -> DataFrame:
    """Token counts and digests of the ids and of the decoded text, per document."""
    return encode_texts(documents, model_path, ("n_tokens", "ids_sha256", "decoded_sha256", "n_spanned_bytes"))


def encode_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode and decode every document with the public 32k model of the tokenizer folder."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return encoding_digests(documents, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
