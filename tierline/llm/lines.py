"""Removing passages that already occurred earlier in the corpus, sentence by sentence or in larger units."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierline.llm.frames import explode_texts
from tierline.session import materialize

UNIT_ENDS = {
    "sentence": re.compile(r"""\n|[.!?…]+["'»”)\]]*\s+|[。！？]+\s*"""),  # lines end sentences too
    "line": re.compile(r"\n"),
    "paragraph": re.compile(r"\n[^\S\n]*\n\s*"),
}
UNIT_FIELDS = [T.StructField("digest", T.BinaryType()), T.StructField("start", T.IntegerType())]


def text_units(body: str, unit: str) -> Iterator[tuple[int, int]]:
    """Start and end of each unit, its separator included, so that the units make up the text."""
    start = 0
    for match in UNIT_ENDS[unit].finditer(body):
        yield start, match.end()
        start = match.end()
    if start < len(body):
        yield start, len(body)


def unit_digest(unit: str) -> bytes | None:
    """128-bit digest of a unit in lower case with single spaces; none for blank units."""
    words = unit.lower().split()
    return hashlib.blake2b(" ".join(words).encode(), digest_size=16).digest() if words else None


def unit_words(unit: str) -> int:
    """Words of a unit; scripts without spaces count one for every ten characters."""
    return max(len(unit.split()), len(unit.strip()) // 10)


def repeated_runs(body: str, unit: str, repeated: set[int], min_words: int) -> Iterator[tuple[int, int]]:
    """Runs of units that start at the repeated places and hold enough words together. Blank units do not end a run."""
    first = last = words = 0
    for start, end in [*text_units(body, unit), (len(body), len(body))]:
        if start in repeated:
            first = first if words else start
            last, words = end, words + unit_words(body[start:end])
        elif start == end or body[start:end].strip():
            if words >= min_words:
                yield first, last
            words = 0


def remove_repeated_units(df: DataFrame, unit: str = "sentence", min_words: int = 20, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Keep the first occurrence of every passage and cut out all later ones.

    A passage is a run of sentences, lines or paragraphs (``unit``) that each occurred before, with at least ``min_words``
    words together; a short line that recurs on its own stays, as such lines also recur by chance. Units are compared
    without regard to case and spacing. The first occurrence is the one in the smallest document id, then at the
    smallest offset. Adds ``removed``, the cut [start, end) character ranges of the original text, and
    ``n_removed``, their number.

    Null and empty texts stay. A null id comes first. Rows that share an id are documents of their own, in a fixed order, unless their
    texts are equal too: then they count as one and are cut alike. Columns called removed or n_removed are replaced.
    """

    def prepare() -> Callable[[pa.Array], tuple]:
        def compute(texts: pa.Array) -> tuple:
            rows, digests, starts = [], [], []
            for row, body in enumerate(texts.to_pylist()):
                for start, end in text_units(body or "", unit):
                    if digest := unit_digest(body[start:end]):
                        rows.append(row)
                        digests.append(digest)
                        starts.append(start)
            return rows, {"digest": pa.array(digests, pa.binary()), "start": pa.array(starts, pa.int32())}

        return compute

    df = df.drop("removed", "n_removed")
    keyed = df.withColumns({"__doc": F.col(f"`{doc_id}`"), "__body": F.xxhash64(f"`{text}`")})
    place = F.struct("__doc", "__body", "start")
    units = explode_texts(keyed, text, ["__doc", "__body"], UNIT_FIELDS, prepare).select("digest", place.alias("place"))
    units = materialize(units, "text-units")
    # Digests that occur once need no second look; the partial sums keep a very common line small.
    first = units.groupBy("digest").agg(F.min("place").alias("first"), F.count("*").alias("n")).filter("n > 1")
    later = units.join(first, "digest").filter("place > first")
    cuts = later.groupBy(F.col("place.__doc").alias("__cut_doc"), F.col("place.__body").alias("__cut_body")).agg(F.collect_set("place.start").alias("__cuts"))
    same = F.col("__doc").eqNullSafe(F.col("__cut_doc")) & (F.col("__body") == F.col("__cut_body"))
    joined = keyed.join(cuts.hint("shuffle_hash"), same, "left").drop("__doc", "__body", "__cut_doc", "__cut_body")
    names = [c for c in joined.columns if c != "__cuts"]
    spans = T.ArrayType(T.StructType([T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())]))
    schema = T.StructType([joined.schema[c] for c in names] + [T.StructField("removed", spans), T.StructField("n_removed", T.IntegerType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = names.index(text)
            bodies, removed = batch.column(at).to_pylist(), []
            for row, cut in enumerate(batch.column(len(names)).to_pylist()):
                body = bodies[row] or ""
                gone = list(repeated_runs(body, unit, set(cut), min_words)) if cut else []
                removed.append([{"start": start, "end": end} for start, end in gone])
                if gone:
                    kept = zip([0, *(end for _, end in gone)], [*(start for start, _ in gone), len(body)])
                    bodies[row] = "".join(body[a:b] for a, b in kept)
            kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
            columns = [pa.array(bodies, batch.column(i).type) if i == at else batch.column(i) for i in range(len(names))]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(removed, kind), pa.array(map(len, removed), pa.int32())], names=[*names, "removed", "n_removed"])

    return joined.select(*[F.col(f"`{c}`") for c in names], "__cuts").mapInArrow(run, schema)


def documents_without_repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents without the passages that already stood earlier."""
    return remove_repeated_units(spark.read.parquet(f"{sf_dir}/documents.parquet"))
