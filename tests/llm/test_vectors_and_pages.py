"""Whitening, hard negatives and page texts against plain versions on small rows."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tierline.llm import articles, negatives
from tierline.llm.whitening import whiten

NAN, INF = float("nan"), float("inf")
ODD_VECTORS = [None, [], [None, 1.0, 2.0, 3.0], [NAN, 1.0, 1.0, 1.0], [INF, 0.0, 0.0, 0.0], [1.0, 2.0]]


def vectors(seed: int, n: int, clusters: int = 3) -> list[list[float]]:
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(clusters, 4))
    return [[float(c) for c in centres[i % clusters] + rng.normal(scale=0.2, size=4)] for i in range(n)]


@pytest.fixture(scope="module")
def odd_vectors(spark):
    good = vectors(1, 60)
    good += good[:3] + [[0.0] * 4]
    rows = [(i, v, i % 3, i) for i, v in enumerate(good)] + [(100 + i, v, 1, 0) for i, v in enumerate(ODD_VECTORS)]
    rows += [(60, good[60], 0, 5), (200, good[0], None, 5), (None, good[1], 1, 5)]
    return rows, spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int, row long").repartition(3)


def test_whitening_matches_numpy(odd_vectors):
    rows, df = odd_vectors
    kept = [(i, np.array(v, np.float32).astype(float)) for i, v, _, _ in rows if v and len(v) == 4 and None not in v and np.isfinite(v).all()]
    x = np.floor(1024 * np.stack([v for _, v in kept])) + 100_000
    n, total = len(x), x.sum(axis=0)
    centred = x - total / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    whitened = np.abs(centred @ axes[:, ::-1] / np.sqrt(values[::-1]))
    expected = sorted((str(i), k + 1, int(((n * row - total) ** 2).sum()), round(w[k], 6)) for (i, _), row, w in zip(kept, x, whitened) for k in range(4))
    found = whiten(df).collect()
    assert sorted((str(r["vec_id"]), r["component"], int(r["deviation"]), round(abs(r["whitened"]), 6)) for r in found) == expected
    assert {r["n"] for r in found} == {n} and found[0]["identity_error"] < 1e-9
    assert sum({r["component"]: r["explained"] for r in found}.values()) == pytest.approx(1)


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [1.0, 2.0])], [(1, [1.0, 2.0]), (2, [1.0, 2.0])]], ids=["none", "null", "one", "equal"])
def test_vectors_without_variance_have_no_components(spark, rows):
    assert whiten(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).count() == 0


def plain_negatives(rows: list[tuple], every: int) -> list[tuple]:
    points = {}
    for i, v, label, _ in rows:
        if i is not None and label is not None and v and None not in v and np.isfinite(v).all():
            point = str(label), tuple(np.floor(256 * np.array(v, np.float32).astype(float)))
            points[i] = min(points.get(i, point), point)
    found = []
    for a, (label, x) in points.items():
        if a % every:
            continue
        scored = sorted((-int(np.dot(x, y)), i, other) for i, (other, y) in points.items() if i != a and len(y) == len(x))
        for p, positive, _ in [s for s in scored if s[2] == label][:5]:
            fits = [s for s in scored if s[2] != label and 80 * -p <= 100 * -s[0] <= 100 * -p][:5]
            found += [(a, positive, k, i, -p, -s) for k, (s, i, _) in enumerate(fits, start=1)]
    return sorted(found)


@pytest.mark.parametrize("window,block,chunk", [(8192, 2048, 4096), (4, 3, 2)], ids=["whole", "small blocks"])
def test_negatives_match_a_plain_search(odd_vectors, monkeypatch, window, block, chunk):
    rows, df = odd_vectors
    monkeypatch.setattr(negatives, "WINDOW_ROWS", window)
    monkeypatch.setattr(negatives, "ANCHORS_A_BLOCK", block)
    monkeypatch.setattr(negatives, "WINDOWS_A_CHUNK", chunk)
    found = negatives.hard_negatives(df, F.col("id") % 5 == 0)
    expected = plain_negatives(rows, 5)
    assert expected and sorted(tuple(r) for r in found.collect()) == expected


def test_no_vectors_have_no_negatives(spark):
    assert negatives.hard_negatives(spark.createDataFrame([], "vec_id long, embedding array<float>, label int"), F.lit(True)).count() == 0


def test_score_ranges_hold_every_score_and_leave_far_windows_out():
    rng = np.random.default_rng(4)
    x = np.floor(256 * np.concatenate([rng.normal(loc=c, scale=0.1, size=(40, 3)) for c in ((2, 0, 0), (-2, 0, 0), (0, 2, 0))]))
    references = negatives.reference_directions(list(x))
    to_each = negatives.angles(x, references[3])
    nearest = to_each.argmin(axis=1)
    order = np.lexsort((to_each.min(axis=1), nearest))
    windows = [rows for r in np.unique(nearest) for rows in np.array_split(order[nearest[order] == r], 3) if len(rows)]
    stats = {"part": np.array([f"3/{nearest[w[0]]}" for w in windows])}
    for name, values, pick in (("from", to_each.min(axis=1), min), ("to", to_each.min(axis=1), max), ("short", np.linalg.norm(x, axis=1), min), ("long", np.linalg.norm(x, axis=1), max)):
        stats[name] = np.array([pick(values[w]) for w in windows])
    low, high = negatives.score_ranges(x, stats, references)
    for place, rows in enumerate(windows):
        scores = x @ x[rows].T
        assert (low[:, place] <= scores.min(axis=1)).all() and (scores.max(axis=1) <= high[:, place]).all()
    assert (high < 0).mean() > 0.2


def test_best_region_is_the_greatest_of_all_intervals():
    rng = random.Random(2)
    for _ in range(300):
        scores = [float(rng.choice([-3, -1, 1, 2])) for _ in range(rng.randrange(0, 9))]
        first, last = articles.best_region(scores)
        assert sum(scores[first:last]) == max([0.0, *(sum(scores[a:b]) for a in range(len(scores)) for b in range(a, len(scores) + 1))])


STORY = "Rivers carry sand to the sea and build new land where they slow down . " * 3
PAGES = {  # invented pages, some broken on purpose
    "marked": ("<title>no</title><nav><a>Home</a></nav><div class=ad>Buy now</div><article><h1>Ri&amp;vers</h1><p>Sa<b>nd</b> moves<br>on<aside>more</aside></p></article><footer>(c)</footer>", "Ri&vers Sand moves on"),
    "unmarked": (f"<div><a>Home</a> <a>News</a></div><div><p>{STORY}</p></div><div class='commentList'><article>I agree</article></div><div><a>Up</a></div>", " ".join(STORY.split())),
    "unclosed advert": ("<div class='ad'>Buy now<article><p>Sand</article>", "Sand"),
    "comments in the article": ("<article><p>Sand</p><section id=comments><article>I agree</article></section></article>", "Sand"),
    "script with markup": ("<script>write('</p><article>no</article>')</script><article>yes</article><!-- <p>no -->", "yes"),
    "cut off": (f"<article><p>{STORY}</p><p class=\"x", " ".join(STORY.split())),
    "no markup": ("a < b &lt;  c", "a < b < c"),
    "menu only": ("<nav>Home</nav>", ""), "empty": ("", ""), "null": (None, ""),
    "very long": ("<article>" + "<p>Sand &amp; sea" * 50_000 + "</article>", " ".join(["Sand & sea"] * 50_000)),
}


def test_main_text_of_odd_pages(spark):
    rows = [(i, html, "kept", 7) for i, (html, _) in enumerate(PAGES.values())]
    df = spark.createDataFrame(rows + rows[:1], "page_id int, html string, url string, n_chars int")
    found = articles.extract_main_text(df, articles.learn_weights(df)).collect()
    assert len(found) == len(rows) + 1 and {r["url"] for r in found} == {"kept"}
    for r in found:
        assert r["text"] == list(PAGES.values())[r["page_id"]][1], list(PAGES)[r["page_id"]]
        assert r["n_chars"] == len(r["text"])


def test_weights_without_marked_pages_and_without_pages(spark):
    none = spark.createDataFrame([], "html string")
    weights = articles.learn_weights(none)
    assert weights == {"word": 1.0} and articles.extract_main_text(none, weights).count() == 0
    assert articles.main_text("<p>Sand and sea", weights) == "Sand and sea"
