"""From raw documents to token ids: the stages of the training corpus, each written before the next one reads it."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.llm.contamination import contamination_report
from tierline.llm.languages import UNDETERMINED, identify_languages, learn_languages
from tierline.llm.pieces import encode_texts
from tierline.llm.similar_texts import similar_text_groups
from tierline.llm.surrogates import replace_entities, surrogate_key
from tierline.session import materialize


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a recognisable language; a missing label is filled in.

    Without labelled documents there is nothing to recognise languages by, and all stay.
    """
    field = learn_languages(docs)
    if not field.languages:
        return docs
    predicted = identify_languages(docs, field).filter(F.col("lang_pred") != UNDETERMINED)
    return predicted.withColumn("lang", F.coalesce("lang", "lang_pred")).select(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near copies, and one row of each id."""
    copies = similar_text_groups(docs).filter(F.col("component_id") != F.col("doc_id")).select("doc_id")
    kept = docs.join(copies.distinct().hint("shuffle_hash"), "doc_id", "left_anti")
    unnamed = F.when(F.col("doc_id").isNull(), F.monotonically_increasing_id())  # rows without an id all stay
    return kept.withColumn("__unnamed", unnamed).dropDuplicates(["doc_id", "__unnamed"]).select(*docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that consist of benchmark passages to a notable part."""
    named = docs.withColumn("__document", F.xxhash64("doc_id", "text"))  # rows without an id count on their own too
    report = contamination_report(named, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), doc_id="__document")
    found = report.filter("contaminated").select("__document").distinct()
    return named.join(found.hint("shuffle_hash"), "__document", "left_anti").select(*docs.columns)


def with_surrogates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data and credentials."""
    return replace_entities(docs, surrogate_key(spark)).select(*docs.columns)


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every remaining document, with a digest of what they decode to."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_texts(docs, model, ("n_tokens", "ids", "decoded_sha256"))


STAGES = [
    ("language identification", known_language),
    ("near-copy removal", one_of_each_group),
    ("benchmark decontamination", without_benchmarks),
    ("personal data", with_surrogates),
    ("token ids", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir), "corpus-stage")
    return STAGES[-1][1](spark, docs, sf_dir)
