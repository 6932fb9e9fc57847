"""Small made-up tables, with rows that real ones have only now and then."""

import random

import pytest

COLUMNS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture(scope="session")
def odd_rows():
    """Copies, near copies, shared passages, null and empty texts, a repeated row, a null id and one very long text."""
    rng = random.Random(3)
    words = [f"{a}{b}{c}" for a in ("ka", "lo", "mi", "ru") for b in ("n", "st", "r", "é") for c in ("a", "ing", "o", "us")]
    text = lambda n: " ".join(rng.choices(words, k=n))
    base, passage = text(120).split(), text(40)
    texts = [None, "", "   ", "Kana", "?!", text(9000), " ".join(base), " ".join(base)]
    for _ in range(45):
        near = list(base)
        for _ in range(rng.choice([1, 2, 4])):
            near[rng.randrange(len(near))] = rng.choice(words)
        texts.append(" ".join(near))
    texts += [f"{text(30)}\n{passage}\n{text(50)}" for _ in range(12)] + [text(rng.randrange(1, 80)) for _ in range(40)]
    rows = [(i, t, "en", f"s{i % 3}", len(t or "")) for i, t in enumerate(texts)]
    return rows + [rows[20], (None, text(20), None, None, None)]


@pytest.fixture(scope="session")
def odd_documents(spark, odd_rows):
    return spark.createDataFrame(odd_rows, COLUMNS).repartition(3).cache()


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], COLUMNS)
