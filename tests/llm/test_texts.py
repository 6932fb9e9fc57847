"""Languages, contamination, surrogates, shards, packing, piece spans and the whole pipeline."""

import os
import random
import re
import struct

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as model_format

import corpus_pipeline
from tierline.llm.contamination import contamination_report
from tierline.llm.languages import identify_languages, learn_languages, predicted_languages
from tierline.llm.packing import best_fit_decreasing, pack_documents
from tierline.llm.pieces import CharacterMap, aligned_normalisation, encode_texts
from tierline.llm.shards import document_shards
from tierline.llm.surrogates import keyed_permutation, luhn, replace_entities, surrogate

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def test_held_out_languages(spark, data_root):
    found = predicted_languages(spark, f"{data_root}/sf0.01").join(spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "lang"), "doc_id")
    right = found.filter("held_out").agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("int"))).first()[0]
    assert right > 0.97


def test_texts_without_letters_have_no_language(spark, data_root, no_documents):
    field = learn_languages(spark.read.parquet(f"{data_root}/sf0.001/documents.parquet"))
    rows = spark.createDataFrame([(1, None), (2, ""), (3, "12 …!"), (4, "x"), (4, "x")], "doc_id long, text string").withColumn("lang_pred", F.lit(0))
    got = [(r["doc_id"], r["lang_pred"] == "und", 0 <= r["lang_share"] <= 1) for r in identify_languages(rows, field).collect()]
    assert sorted(got) == [(1, True, True), (2, True, True), (3, True, True), (4, False, True), (4, False, True)]
    assert learn_languages(no_documents).languages == []


def brute_contamination(text, items):
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    words, hit, found = split(text), set(), set()
    for item, body in items:
        own = split(body)
        size = min(13, len(own))
        windows = {tuple(own[i : i + size]) for i in range(len(own) - size + 1)} if own else set()
        for i in range(len(words) - size + 1 if own else 0):
            if tuple(words[i : i + size]) in windows:
                hit |= set(range(i, i + size))
                found.add(str(item))
    return len(words), len(hit), sorted(found)


def test_contamination_equals_all_windows(spark, odd_rows, odd_documents):
    passage = odd_rows[56][1].split("\n")[1]
    items = [(1, passage), (2, " ".join(passage.split()[5:17])), (3, "Kana"), (4, None), (5, "..."), (11, odd_rows[6][1][100:400]), (12, passage), (13, "nothing like it")]
    got = contamination_report(odd_documents, spark.createDataFrame(items, "item_id long, text string")).collect()
    expected = sorted(brute_contamination(r[1], items) for r in odd_rows)
    assert sorted((r["n_words"], r["n_hit"], r["items"]) for r in got) == expected
    assert all(r["contaminated"] == (r["n_hit"] > 0 and 20 * r["n_hit"] >= r["n_words"]) for r in got)


# Invented people, numbers and keys.
LETTER = "Dear Mr. John Smith, write to jo.smith@mail.example.org or +1 (743) 555-3824. Card 4111 1111 1111 1111, host 10.20.30.40. Frau Weber agrees. token = \"{}\""


def test_surrogates_are_consistent_and_keep_the_form(spark, odd_documents):
    secret = "0a1b2c3d4e5f60718293"
    rows = [(1, LETTER.format(secret)), (2, LETTER.format(secret).upper()), (3, "Nothing here. Version 3.0 of 2024."), (4, None), (5, ""), (6, "JO.SMITH@mail.example.org")]
    got = {r["doc_id"]: r for r in replace_entities(spark.createDataFrame(rows, "doc_id long, text string").withColumn("n_replaced", F.lit("x")), b"made up").collect()}
    new = got[1]["text"]
    assert not any(x in new for x in ("Smith", "jo.smith", "555-3824", "4111 1111", "10.20.30.40", "Weber", secret))
    shape = re.fullmatch(r'Dear Mr\. (\w+ [\w-]+), write to ([a-z.]+@[a-z.]+\.org) or (\+1 \(\d{3}\) \d{3}-\d{4})\. Card (\d{4} \d{4} \d{4} \d{4}), host ([\d.]+)\. Frau [\w-]+ agrees\. token = "([0-9a-f]{20})"', new)
    assert shape and luhn(shape[4].replace(" ", "")) == 0
    assert got[6]["text"].lower() == shape[2] and shape[2].upper() in got[2]["text"] and got[1]["n_replaced"] == 7
    assert [got[i]["text"] for i in (3, 4, 5)] == [r[1] for r in rows[2:5]]
    assert replace_entities(odd_documents, b"k").filter("n_replaced > 0").count() == 0


def test_all_forms_of_a_name_are_replaced_alike(spark):
    # Invented people.
    rows = [(1, "Mr. John Smith came. Smith said that John Smith, or JOHN, knew Mrs. Smith."), (2, "Sir John met Ms. Lee\nThe end. Then the smith left."), (3, "Smith and John")]
    got = {r["doc_id"]: r for r in replace_entities(spark.createDataFrame(rows, "doc_id long, text string"), b"made up").collect()}
    new = re.fullmatch(r"Mr\. ([\w-]+) ([\w-]+) came\. ([\w-]+) said that ([\w-]+) ([\w-]+), or ([\w-]+), knew Mrs\. ([\w-]+)\.", got[1]["text"])
    given, family = new[1], new[2]
    assert not {"john", "smith"} & {given.lower(), family.lower()} and given != family and got[1]["n_replaced"] == 5
    assert new.groups() == (given, family, family, given, family, given.upper(), family)
    assert got[2]["text"].startswith(f"Sir {given} met Ms. ") and got[2]["text"].endswith("\nThe end. Then the smith left.")
    assert got[3]["text"] == rows[2][1]


def test_different_values_stay_different():
    assert sorted(keyed_permutation(i, 1000, b"k", "x") for i in range(1000)) == list(range(1000))
    phones = {surrogate("phone", f"555-010-{i:04d}", b"k", 0) for i in range(3000)}
    assert len(phones) == 3000 and all(re.fullmatch(r"\d{3}-\d{3}-\d{4}", p) for p in phones)


def test_names_that_collide_are_drawn_again(spark):
    rows = [(i, f"Mr. {a}{b} came") for i, (a, b) in enumerate((a, b) for a in ("Ab", "Ac", "Ad", "Ar", "As") for b in "abcdefghij")]
    got = [r["text"] for r in replace_entities(spark.createDataFrame(rows, "doc_id long, text string"), b"k").collect()]
    assert len(set(got)) == len(rows)


def test_shards_hold_nearly_equal_bytes(spark, data_root, odd_documents, odd_rows, no_documents):
    placed = document_shards(spark.read.parquet(f"{data_root}/sf0.01/documents.parquet"))
    sums = [r["s"] for r in placed.groupBy("shard").agg(F.sum("size").alias("s")).collect()]
    largest = placed.agg(F.max("size")).first()[0]
    assert len(sums) == 24 and max(sums) - min(sums) <= 2 * largest
    assert placed.groupBy("shard").agg((F.max("slot") - F.count("*")).alias("d"), F.countDistinct("slot").alias("n"), F.count("*").alias("m")).filter("d != -1 OR n != m").count() == 0
    assert document_shards(odd_documents, 5).count() == len(odd_rows) and document_shards(no_documents).count() == 0


def test_packed_rows_give_every_token_back(odd_documents, odd_rows, no_documents):
    parts = {}
    rows = pack_documents(odd_documents, RANKS, row_length=256).collect()
    for row in rows:
        ids, positions = np.frombuffer(row["ids"], "<i4"), np.frombuffer(row["position_ids"], "<i4")
        for a, b, doc, offset in zip(row["cu_seqlens"], row["cu_seqlens"][1:], row["doc_ids"], row["doc_offsets"]):
            assert positions[a:b].tolist() == list(range(b - a))
            parts.setdefault(doc, []).append((offset, ids[a:b].tolist()))
    import tiktoken
    from tierline.llm import packing
    ranks = {packing.base64.b64decode(t): int(r) for t, r in (line.split() for line in open(RANKS, "rb"))}
    encoding = tiktoken.Encoding("ranks", pat_str=packing.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    for doc, text, *_ in odd_rows:
        tokens = encoding.encode_ordinary(text or "") + [50256]
        copies = 2 if sum(r[0] == doc for r in odd_rows) == 2 else 1
        assert sorted(parts[doc]) == sorted([(i, tokens[i : i + 256]) for i in range(0, len(tokens), 256)] * copies)
    assert sum(r["cu_seqlens"][-1] for r in rows) > 0.97 * 256 * (len(rows) - 1)
    assert pack_documents(no_documents, RANKS).count() == 0


def test_best_fit_takes_the_fullest_row_with_room():
    rng = random.Random(1)
    lengths = np.array([rng.randrange(1, 101) for _ in range(500)])
    rows, rooms = [], []
    for i in sorted(range(500), key=lambda i: -lengths[i]):
        fits = [r for r in range(len(rooms)) if rooms[r] >= lengths[i]]
        if fits:
            tightest = min(rooms[r] for r in fits)
            rooms[next(r for r in fits if rooms[r] == tightest)] -= lengths[i]
        else:
            rooms.append(100 - lengths[i])
    packed = best_fit_decreasing(lengths, 100)
    assert sorted(100 - sum(lengths[i] for i in row) for row in packed) == sorted(rooms)


def test_encoding_equals_the_library_and_spans_cover_the_source(odd_documents, odd_rows):
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    got = encode_texts(odd_documents.withColumn("ids", F.lit(1)), MODEL, ("ids", "span_starts", "span_ends", "decoded"), keep=("doc_id", "ids")).collect()
    texts = {r[0]: r[1] or "" for r in odd_rows}
    assert len(got) == len(odd_rows)
    for row in got:
        text = texts[row["doc_id"]]
        assert row["ids"] == library.encode(text, add_bos=True, add_eos=True) and row["decoded"] == text
        spans = list(zip(row["span_starts"], row["span_ends"]))
        assert b"".join(text.encode()[a:b] for a, b in spans) == text.encode() and all(a[1] == b[0] for a, b in zip(spans, spans[1:]))


def compiled_map(rules):
    """A character map as models store it, for rules whose keys are single bytes or share no first byte."""
    units, pool = [0] * 4096, b""
    units[0] = 256 << 10  # children of the root lie at 256 xor byte
    base = 512
    for key, new in rules.items():
        at, children = 256, base
        for i, byte in enumerate(key):
            node = at ^ byte
            last = i == len(key) - 1
            units[node] = byte | (node ^ children) << 10 | last << 8
            at, children = children, children + 256
        units[at] = len(pool) | 1 << 31
        pool += new + b"\0"
        base = children
    return struct.pack("<I", 4 * len(units)) + struct.pack(f"<{len(units)}I", *units) + pool


@pytest.mark.parametrize("squeeze", [False, True])
def test_rewriting_rules_keep_their_source(squeeze):
    spec = model_format.ModelProto()
    spec.ParseFromString(open(MODEL, "rb").read())
    spec.normalizer_spec.precompiled_charsmap = compiled_map({"ﬁ".encode(): b"fi", b"Q": b"qu", b"\t": b" "})
    spec.normalizer_spec.remove_extra_whitespaces = squeeze
    library = sentencepiece.SentencePieceProcessor(model_proto=spec.SerializeToString())
    for text in ("aﬁb Qx\ty", "  Q  é ﬁ ", "plain", " "):
        shown, source = aligned_normalisation(text.encode(), CharacterMap(spec.normalizer_spec.precompiled_charsmap), True, squeeze)
        assert shown.decode() == library.normalize(text)
        assert len(source) == len(shown) + 1 and (np.diff(source) >= 0).all() and source[-1] <= len(text.encode())


def test_pipeline_keeps_clean_documents(spark, data_root):
    documents = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    result = corpus_pipeline.run(spark, f"{data_root}/sf0.001")
    assert 0.8 * documents.count() < result.count() < documents.count()
    assert result.filter("n_tokens != size(ids)").count() == 0


def test_a_document_delivered_twice_stays_once(spark, data_root):
    rows = [(1, "one text of a few words"), (1, "one text of a few words"), (2, "something else"), (None, "without id"), (None, "also without id")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = corpus_pipeline.one_of_each_group(spark, docs, data_root).collect()
    assert sorted(r["text"] for r in got) == sorted({r[1] for r in rows})


def test_every_stage_takes_odd_and_empty_tables(spark, data_root, odd_documents, no_documents):
    for docs in (odd_documents, no_documents):
        for _, stage in corpus_pipeline.STAGES:
            assert stage(spark, docs, f"{data_root}/sf0.001").count() <= docs.count()
