"""Similarity join, substring and line removal and vector groups against brute force."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tierline.llm import similar_texts, similar_vectors, substrings
from tierline.llm.components import connected_components
from tierline.llm.lines import remove_repeated_units
from tierline.llm.marks import mark_bits
from tierline.llm.similar_texts import similar_text_groups
from tierline.llm.similar_vectors import similar_vector_groups
from tierline.llm.substrings import maximal_repeats, remove_repeated_substrings
from tierline.session import discard, materialize, path_exists


def roots(nodes, links):
    smallest = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(smallest[a], smallest[b])
            changed |= smallest[a] != low or smallest[b] != low
            smallest[a] = smallest[b] = low
    return smallest


def test_components_of_a_long_chain(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(0, 300)] + [(900, 800), (5, 5), (None, 3)], "x long, y long").repartition(7)
    found = {r["node"]: r["component"] for r in connected_components(chain).collect()}
    assert found == {**{i: 0 for i in range(301)}, 900: 800, 800: 800}


@pytest.mark.parametrize("short_list, block", [(20, 512), (3, 16)])
def test_text_groups_equal_all_pairs(odd_documents, odd_rows, monkeypatch, short_list, block):
    monkeypatch.setattr(similar_texts, "SHORT_LIST", short_list)
    monkeypatch.setattr(similar_texts, "BLOCK_TEXTS", block)
    sets = {}
    for doc, text, *_ in odd_rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc] = {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()
    known = [d for d in sets if d is not None]
    links = [(a, b) for a in known for b in known if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    expected = {**roots(known, links), None: None}
    got = similar_text_groups(odd_documents.withColumn("component_id", F.lit("clash"))).collect()
    assert len(got) == len(odd_rows)
    assert all((r["n_shingles"], r["component_id"]) == (len(sets[r["doc_id"]]), expected[r["doc_id"]]) for r in got)
    assert len(links) > 100


def removed_bytes(rows):
    first, out = {}, {}
    for doc, text in sorted({(-1 if r[0] is None else r[0], r[1]) for r in rows}, key=lambda r: r[0]):
        raw = (text or "").encode()
        gone = bytearray(len(raw))
        for p in range(len(raw) - 49):
            if first.setdefault(raw[p : p + 50], doc) < doc:
                gone[p : p + 50] = b"\1" * 50
        out[doc] = bytes(b for b, g in zip(raw, gone) if not g), len(re.findall(b"\1+", bytes(gone)))
    return out


@pytest.mark.parametrize("group, common", [(40_000, 1000), (2, 1)])
def test_substring_removal_equals_all_windows(odd_documents, odd_rows, monkeypatch, group, common):
    monkeypatch.setattr(substrings, "GROUP_SEGMENTS", group)
    monkeypatch.setattr(substrings, "COMMON_SEGMENTS", common)
    expected = removed_bytes(odd_rows)
    got = remove_repeated_substrings(odd_documents, ("kept", "n_spans", "kept_sha256", "removed")).collect()
    assert len(got) == len(odd_rows)
    for row in got:
        kept, spans = expected[-1 if row["doc_id"] is None else row["doc_id"]]
        assert (bytes(row["kept"]), row["n_spans"], row["kept_sha256"]) == (kept, spans, hashlib.sha256(kept).hexdigest())
        assert len(row["removed"]) == spans


def test_bitmaps_grow_with_the_corpus_up_to_a_bound():
    assert [mark_bits(n) for n in (0, 500_000_000, 2_000_000_000, 6_000_000_000, 10**12)] == [27, 27, 28, 29, 29]


def test_copies_are_deleted_once_they_are_discarded(spark):
    kept, gone = materialize(spark.range(3), "kept"), materialize(spark.range(3), "gone")
    files = gone.inputFiles()
    discard(gone, spark.range(1))
    assert kept.count() == 3 and not any(path_exists(spark, f) for f in files)


@pytest.mark.parametrize("group", [40_000, 2])
def test_passages_that_recur_inside_a_later_text_are_all_removed(spark, monkeypatch, group):
    monkeypatch.setattr(substrings, "GROUP_SEGMENTS", group)
    rng = random.Random(4)  # made-up texts
    text = lambda n: "".join(rng.choices("abcdefgh ", k=n))
    passages = [text(70) for _ in range(20)]
    rows = [(i, text(30) + p + text(30)) for i, p in enumerate(passages)]
    rows += [(100 + i, (text(25) + p + text(25)) * 3) for i, p in enumerate(passages)]
    expected = removed_bytes(rows)
    got = remove_repeated_substrings(spark.createDataFrame(rows, "doc_id long, text string"), ("kept", "n_spans")).collect()
    assert {r["doc_id"]: (bytes(r["kept"]), r["n_spans"]) for r in got} == expected
    assert all(spans == 3 for doc, (_, spans) in expected.items() if doc >= 100)


def test_maximal_repeats_have_all_occurrences():
    bodies = [b"xxabcdefyy", b"zzabcdefww", b"qqabcdegvv"]
    found = {(length, tuple(sorted(zip(members.tolist(), offsets.tolist())))) for length, members, offsets in maximal_repeats(bodies, np.array([8, 8, 8]), 3)}
    assert found == {(6, ((0, 2), (1, 2))), (5, ((0, 2), (1, 2), (2, 2)))}


def test_repeated_lines_keep_their_first_place(spark):
    rows = [(2, "one two three four five\nown line of the second text\n"), (1, "ONE  two three four five\nshort\nshort\n"), (3, None), (4, ""),
            (5, "own line of the second text"), (None, "first of all by its missing id\n"), (6, "first of all by its missing id\nx")]
    got = {r["doc_id"]: r for r in remove_repeated_units(spark.createDataFrame(rows, "doc_id long, text string").withColumn("removed", F.lit(1)), min_words=5).collect()}
    assert got[1]["text"] == rows[1][1] and got[None]["text"] == rows[5][1] and got[3]["text"] is None and got[4]["text"] == ""
    assert got[2]["text"] == "own line of the second text\n" and [tuple(s) for s in got[2]["removed"]] == [(0, 24)]
    assert got[5]["text"] == "" and got[6]["text"] == "x" and got[6]["n_removed"] == 1


def test_short_lines_and_lines_without_spaces_are_removed_if_asked_for(spark):
    rows = [(1, "Home\n\n版权所有。保留一切权利。\nfirst\n"), (2, "home\n\nsecond\n版权所有。保留一切权利。\nsecond\n")]
    got = {r["doc_id"]: r for r in remove_repeated_units(spark.createDataFrame(rows, "doc_id long, text string"), min_words=1).collect()}
    assert got[1]["text"] == rows[0][1] and got[2]["text"] == "\nsecond\n" and got[2]["n_removed"] == 2  # the last three units are one run


def test_vector_groups_equal_all_pairs(spark):
    rng = np.random.default_rng(5)
    centres = rng.standard_normal((60, 16))
    rows = [(i, (centres[i % 60 if i % 4 else 0] + rng.standard_normal(16) * 0.04).tolist(), int(i % 60 % 3)) for i in range(900)]
    rows += [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] * 16, 1), (903, rows[1][1], None), (904, [None] + [1.0] * 15, 0), (905, [], 0), (906, [1.0, 2.0], 0)]
    got = {r["vec_id"]: r for r in similar_vector_groups(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").withColumn("kept", F.lit(0))).collect()}
    units = np.array([r[1] for r in rows[:900]]) / np.linalg.norm([r[1] for r in rows[:900]], axis=1)[:, None]
    labels = np.array([r[2] for r in rows[:900]])
    linked = (units @ units.T >= 0.98) & (labels[:, None] == labels[None, :]) & ~np.eye(900, dtype=bool)
    smallest = roots(range(900), np.argwhere(np.triu(linked)).tolist())
    counts = np.array([got[i]["n_links"] for i in range(900)])
    assert counts.sum() >= 0.95 * linked.sum() > 0 and (counts <= linked.sum(axis=1)).all()
    assert np.mean([got[i]["component_id"] == smallest[i] for i in range(900)]) > 0.95
    assert all((got[i]["n_links"], got[i]["component_id"], got[i]["kept"]) == (0, i, True) for i in range(900, 907))


def test_pairs_are_found_beside_large_labels_and_many_copies(spark, monkeypatch):
    monkeypatch.setattr(similar_vectors, "LEAF", 32)
    rng = np.random.default_rng(8)
    pairs = np.repeat(rng.standard_normal((320, 24)), 2, axis=0) + rng.standard_normal((640, 24)) * 0.08
    labels = [0] * 580 + [1] * 60
    rows = [(i, v.tolist(), n) for i, (v, n) in enumerate(zip(pairs, labels))] + [(1000 + i, pairs[0].tolist(), 0) for i in range(700)]
    got = {r["vec_id"]: r for r in similar_vector_groups(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    units = np.array([r[1] for r in rows]) / np.linalg.norm([r[1] for r in rows], axis=1)[:, None]
    labels = np.array([r[2] for r in rows])
    links = ((units @ units.T >= 0.98) & (labels[:, None] == labels[None, :])).sum(axis=1) - 1
    counts = np.array([got[r[0]]["n_links"] for r in rows])
    assert (counts[labels == 1] == links[labels == 1]).all() and links[labels == 1].sum() > 20
    assert (counts[640:] == links[640:]).all() and {got[i]["component_id"] for i in range(1000, 1700)} == {0}
    single = (labels == 0) & (links == 1)
    assert single.sum() > 200 and counts[single].mean() >= 0.95


def test_a_search_that_misses_too_much_fails(spark, monkeypatch):
    monkeypatch.setattr(similar_vectors, "LEAF", 32)
    vectors = np.repeat(np.random.default_rng(9).standard_normal((100, 8)), 2, axis=0)
    vectors[::2] += 0.001
    table = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, label int")
    with pytest.raises(RuntimeError, match="audited links"):
        similar_vector_groups(table, min_recall=1.01, max_rounds=2)


def test_empty_tables(spark, no_documents):
    assert similar_text_groups(no_documents).count() == 0
    assert remove_repeated_substrings(no_documents).count() == 0
    assert remove_repeated_units(no_documents).count() == 0
    assert similar_vector_groups(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0
