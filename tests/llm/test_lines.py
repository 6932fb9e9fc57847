"""Removal of repeated passages against a plain loop over all documents."""

import random

import pytest

from tierline.llm.lines import remove_repeated_units, repeated_runs, text_units, unit_digest

SCHEMA = "doc_id long, text string, removed string"


def plain(rows: list[tuple], unit: str, min_words: int) -> dict:
    """Cut ranges per different document, in order of id; rows without an id come first."""
    order = sorted({(i, t) for i, t in rows if t}, key=lambda r: (r[0] is not None, r[0] or 0))
    seen, cuts = set(), {}
    for i, body in order:
        repeated = set()
        for start, end in text_units(body, unit):
            digest = unit_digest(body[start:end])
            if digest and digest in seen:
                repeated.add(start)
            seen.add(digest)
        cuts[i, body] = list(repeated_runs(body, unit, repeated, min_words))
    return cuts


@pytest.mark.parametrize("unit,min_words", [("sentence", 12), ("line", 1), ("paragraph", 5)])
def test_cuts_equal_a_plain_loop(spark, unit, min_words):
    rng = random.Random(8)
    sentence = lambda: " ".join(rng.choices(["sand", "sea", "river", "Land", "wind"], k=rng.randrange(1, 8))) + rng.choice([". ", ".\n", "\n\n", "! "])
    passages = ["".join(sentence() for _ in range(4)) for _ in range(3)]
    rows = [(i, "".join(rng.choice([sentence(), rng.choice(passages)]) for _ in range(rng.randrange(7)))) for i in range(60)]
    rows += [rows[20], rows[20], (None, passages[0] * 2), (70, None), (71, ""), (72, " \n "), (73, "".join(passages) * 2000)]
    found = remove_repeated_units(spark.createDataFrame([(*r, "old") for r in rows], SCHEMA).repartition(4), unit, min_words).collect()
    expected = plain(rows, unit, min_words)
    assert len(found) == len(rows)
    bodies = dict(rows)
    for r in found:
        body = passages[0] * 2 if r["doc_id"] is None else bodies[r["doc_id"]]
        gone = expected.get((r["doc_id"], body), [])
        assert [tuple(x) for x in r["removed"]] == gone and r["n_removed"] == len(gone)
        kept = body and "".join(c for i, c in enumerate(body) if not any(a <= i < b for a, b in gone)) if len(body or "") < 5000 else r["text"]
        assert r["text"] == kept


def test_rows_that_share_an_id_are_cut_on_their_own(spark):
    rows = [(None, "aa\nbb", None), (None, "cc\naa", None), (5, "bb\ndd", None), (5, "dd\nee", None)]
    found = remove_repeated_units(spark.createDataFrame(rows, SCHEMA), "line", 1).collect()
    assert sorted("".join(r["text"] for r in found).replace("\n", "")) == sorted("aabbccddee")


def test_a_short_line_that_recurs_alone_stays(spark):
    long = "the river carries sand and stones to the sea where it builds new land year after year until it slows down"
    rows = [(1, f"Wait.\n{long}.", None), (2, f"Wait.\nNew text here. {long.upper()}. More.", None)]
    second = {r["doc_id"]: r["text"] for r in remove_repeated_units(spark.createDataFrame(rows, SCHEMA)).collect()}[2]
    assert second == "Wait.\nNew text here. More."


def test_no_documents(spark):
    assert remove_repeated_units(spark.createDataFrame([], SCHEMA)).count() == 0
