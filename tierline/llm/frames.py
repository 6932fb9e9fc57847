"""Running batch-wise text code inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH_BYTES = 2_000_000
TEXT = "__text"


def slices_by_bytes(texts: pa.Array, limit: int = BATCH_BYTES) -> Iterator[tuple[int, int]]:
    """(first row, row count) of runs holding about ``limit`` bytes; a longer text runs alone."""
    sizes = pc.binary_length(texts).fill_null(0).to_pylist()
    first = total = 0
    for row, size in enumerate(sizes):
        if row > first and total + size > limit:
            yield first, row - first
            first, total = row, 0
        total += size
    if len(sizes) > first:
        yield first, len(sizes) - first


def map_texts(df: DataFrame, text: str, keep: Iterable[str], fields: list[T.StructField],
              prepare: Callable[[], Callable[[pa.Array], dict]]) -> DataFrame:
    """One output row per input row: the kept columns and the computed fields.

    ``prepare`` runs once per task and returns the function from a run of texts to one
    array per field. A computed field replaces a kept column of the same name.
    """
    names = [f.name for f in fields]
    kept = [c for c in dict.fromkeys(keep) if c not in names]
    rows = df.select(*[F.col(f"`{c}`") for c in kept], F.col(f"`{text}`").cast("string").alias(TEXT))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = prepare()
        for batch in batches:
            texts = batch.column(len(kept))
            for first, count in slices_by_bytes(texts):
                made = compute(texts.slice(first, count))
                columns = [batch.column(i).slice(first, count) for i in range(len(kept))]
                yield pa.RecordBatch.from_arrays(columns + [made[n] for n in names], names=kept + names)

    return rows.mapInArrow(run, T.StructType([df.schema[c] for c in kept] + fields))


def explode_texts(df: DataFrame, text: str, keep: Iterable[str], fields: list[T.StructField],
                  prepare: Callable[[], Callable[[pa.Array], tuple]]) -> DataFrame:
    """Any number of output rows per input row.

    The prepared function returns, for a run of texts, the input row of each output row
    (within the run) and one array per field.
    """
    names = [f.name for f in fields]
    kept = [c for c in dict.fromkeys(keep) if c not in names]
    rows = df.select(*[F.col(f"`{c}`") for c in kept], F.col(f"`{text}`").cast("string").alias(TEXT))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = prepare()
        for batch in batches:
            texts = batch.column(len(kept))
            for first, count in slices_by_bytes(texts):
                owner, made = compute(texts.slice(first, count))
                if len(owner):
                    columns = [batch.column(i).slice(first, count).take(pa.array(owner)) for i in range(len(kept))]
                    yield pa.RecordBatch.from_arrays(columns + [made[n] for n in names], names=kept + names)

    return rows.mapInArrow(run, T.StructType([df.schema[c] for c in kept] + fields))
