"""Very long texts and values, texts in several languages, and corpora without labels."""

import itertools
import os
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tierline.llm import languages, packing
from tierline.llm.surrogates import account_checksum, replace_entities, surrogate

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def ranks() -> dict:
    return {packing.base64.b64decode(t): int(r) for t, r in (line.split() for line in open(RANKS, "rb"))}


def test_cutting_out_white_space_changes_no_id():
    short, known = packing.TextEncoder(ranks(), 3), packing.TextEncoder(ranks())
    for parts in itertools.product(["", "a", "a b"], ["   ", "    ", " \n \n", "\t\t\t\t"], ["", "x", "9 ", "!", "\u00a0z"], ["     ", ""]):
        text = "".join(parts)
        assert short.encode(text) == known.split.encode_ordinary(text), repr(text)


def test_a_million_spaces_are_packed(spark):
    rows = packing.pack_documents(spark.createDataFrame([(1, "a" + " " * 1_000_000 + "b")], "doc_id long, text string"), RANKS).collect()
    ids = np.concatenate([np.frombuffer(r["ids"], np.int32)[:r["cu_seqlens"][-1]] for r in sorted(rows, key=lambda r: r["doc_offsets"][0])])
    words = {i: t for t, i in ranks().items()}
    assert b"".join(words[i] for i in ids[:-1].tolist()).decode() == "a" + " " * 1_000_000 + "b"


def test_very_long_values_accounts_and_introductions(spark):
    # Invented people, accounts and keys.
    rows = [(1, f"token={'ab1' * 4000} mail {'x' * 10_000}@example.org"), (2, "My name is Jane Miller. Pay DE89 3704 0044 0532 0130 00, says Miller."), (3, "Order NL00 ABNA 0417 1643 00 by name."), ]
    got = {r["doc_id"]: r["text"] for r in replace_entities(spark.createDataFrame(rows, "doc_id long, text string"), b"k").collect()}
    assert len(got[1]) == len(rows[0][1]) and "ab1ab1" not in got[1] and "xxx" not in got[1]
    new = re.fullmatch(r"My name is (\w+) (\w+)\. Pay (DE\d\d \d{4} \d{4} \d{4} \d{4} \d\d), says (\w+)\.", got[2])
    assert new and new[2] == new[4] != "Miller" and account_checksum(new[3]) == 1 and new[3] != "DE89 3704 0044 0532 0130 00"
    assert got[3] == rows[2][1]  # neither a valid account nor a name


def test_names_beyond_the_lists_are_single_words():
    drawn = {surrogate("family-m", f"name{i}", b"k", 2) for i in range(5000)}
    assert len(drawn) > 4900 and all(re.fullmatch(r"[A-Z][a-z]+", n) for n in drawn)


@pytest.fixture(scope="module")
def field(spark, data_root):
    return languages.learn_languages(spark.read.parquet(f"{data_root}/sf0.01/documents.parquet"))


def test_word_beliefs_are_those_of_all_label_sequences(field):
    text = "the river sand der und que las".encode()
    _, _, at, belief = languages.word_beliefs(np.frombuffer(text, np.uint8), np.array([0, len(text)]), field)
    data = languages.lowered(np.frombuffer(text, np.uint8))
    starts, ends, _ = languages.word_spans(data, np.array([0, len(text)]), languages.LETTERS)
    fits = field.fits(*languages.word_features(data, starts, ends, languages.word_hashes(data, starts, ends)))
    total = np.zeros_like(belief, dtype=float)
    for labels in itertools.product(range(len(field.languages)), repeat=len(fits)):
        weight = np.prod([fits[i, label] for i, label in enumerate(labels)]) * np.exp(sum(field.steps[a, b] for a, b in zip(labels, labels[1:])))
        total[np.arange(len(fits)), labels] += weight
    assert np.allclose(belief, total / total.sum(axis=1, keepdims=True), atol=1e-4)


def test_passages_of_mixed_texts(spark, data_root, field):
    documents = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").filter(languages.held_out(F.col("doc_id")) & F.col("lang").isin("de", "fr", "es"))
    by = {lang: [r["text"] for r in documents.filter(F.col("lang") == lang).filter("n_chars BETWEEN 300 AND 3000").orderBy("doc_id").limit(20).collect()] for lang in ("de", "fr", "es")}
    texts = min(map(len, by.values()))
    assert texts > 5
    rows = [(i, " ".join(by[lang][i].replace("\n", " ") for lang in ("de", "fr", "es"))) for i in range(texts)] + [(90, None), (91, ""), (92, "12 !")]
    right = whole = 0
    for r in languages.label_passages(spark.createDataFrame(rows, "doc_id long, text string").withColumn("passages", F.lit(1)), field).collect():
        assert r["passages"] or r["doc_id"] >= 90
        at = 0
        for lang in ("de", "fr", "es") if r["doc_id"] < 90 else ():
            end = at + len(by[lang][r["doc_id"]].encode())
            right += sum(max(0, min(end, p["end"]) - max(at, p["start"])) for p in r["passages"] if p["lang"] == lang)
            whole, at = whole + end - at, end + 1
    assert right / whole > 0.9


def test_a_corpus_without_labels_keeps_its_documents(spark, odd_documents, odd_rows):
    assert corpus_pipeline.known_language(spark, odd_documents.withColumn("lang", F.lit(None).cast("string")), "").count() == len(odd_rows)


def test_contaminated_rows_without_an_id_go(spark, tmp_path):
    passage = " ".join(f"word{i}" for i in range(20))
    spark.createDataFrame([("q", passage)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.createDataFrame([(None, passage), (None, "clean text"), (3, passage)], "doc_id long, text string")
    assert [r["text"] for r in corpus_pipeline.without_benchmarks(spark, docs, str(tmp_path)).collect()] == ["clean text"]
