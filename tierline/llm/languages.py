"""Language of words and documents with a linear-chain conditional random field.

Each word has features: the word itself, its first and last bytes and the byte trigrams
inside it. The field adds learned weights for moving from one language to the next, so a
word that fits two languages takes the one spoken around it, and a passage in another
language inside a text is still seen. Forward-backward gives each word's probability of
each language; a document has the language that most of its words speak.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierline.llm.frames import TEXT, map_texts
from tierline.llm.words import LOWER, mix, text_pieces, word_hashes, word_spans

FEATURES = 1 << 16
UNDETERMINED = "und"
LETTERS = np.zeros(256, bool)
LETTERS[[*range(97, 123), *range(128, 256)]] = True


def lowered(data: np.ndarray) -> np.ndarray:
    """Lower case for ASCII and for the accented letters of western European languages."""
    data = LOWER[data]
    accented = (data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E)
    data[1:][accented] += 0x20
    return data


def word_features(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of each word, one word after the other, and where each word's features begin."""
    sizes = ends - starts
    affixes = [word_hashes(data, starts, np.minimum(starts + n, ends)) ^ np.uint64(n) for n in (2, 3)]
    affixes += [word_hashes(data, np.maximum(ends - n, starts), ends) ^ np.uint64(16 + n) for n in (2, 3, 4)]
    inner = np.maximum(sizes - 2, 0)
    begins = np.concatenate([[0], np.cumsum(inner + 6)])
    features = np.empty(begins[-1], np.uint64)
    for i, column in enumerate([words, *affixes]):
        features[begins[:-1] + i] = column
    owner = np.repeat(np.arange(len(sizes)), inner)
    nth = np.arange(len(owner)) - np.repeat(np.cumsum(inner) - inner, inner)
    at = starts[owner] + nth
    features[begins[owner] + 6 + nth] = data[at].astype(np.uint64) << np.uint64(16) | data[at + 1].astype(np.uint64) << np.uint64(8) | data[at + 2]
    return (mix(features) % np.uint64(FEATURES)).astype(np.int64), begins


@dataclass
class LanguageField:
    """Learned weights: per feature and language, and per step from one language to the next."""

    languages: list[str]
    weights: np.ndarray
    steps: np.ndarray

    def fits(self, features: np.ndarray, begins: np.ndarray) -> np.ndarray:
        """Positive fit of each word to each language, 1 for the best one."""
        if len(begins) < 2:
            return np.zeros((0, len(self.languages)), np.float32)
        scores = np.add.reduceat(self.weights[features], begins[:-1], axis=0)
        return np.exp(np.maximum(scores - scores.max(axis=1, keepdims=True), -30))


def forward_backward(fits: np.ndarray, starts: np.ndarray, sizes: np.ndarray, steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Scaled forward and backward messages of many sequences at once, one position per pass.

    starts, sizes: where each sequence lies in ``fits``. Longer sequences come first, so those
    still running at a position are always a prefix.
    """
    order = np.argsort(-sizes, kind="stable")
    starts, sizes = starts[order], sizes[order]
    running = np.searchsorted(-sizes, -np.arange(int(sizes[0]) if len(sizes) else 0), "left")
    forward, backward = np.empty_like(fits), np.ones_like(fits)
    for t, n in enumerate(running.tolist()):
        at = starts[:n] + t
        message = fits[at] if t == 0 else (message[:n] @ steps) * fits[at]
        message /= message.sum(axis=1, keepdims=True)
        forward[at] = message
    for t in range(len(running) - 2, -1, -1):
        at = starts[: running[t + 1]] + t
        message = (backward[at + 1] * fits[at + 1]) @ steps.T
        backward[at] = message / message.sum(axis=1, keepdims=True)
    return forward, backward


def fit_field(texts: list[str], labels: list[str], rounds: int = 60, sequences: int = 4000, length: int = 48,
              mean_run: int = 24, seed: int = 7) -> LanguageField:
    """Learn all weights by gradient ascent on the likelihood of code-switched sequences.

    The sequences are put together from runs of the given texts, so changes of language occur
    in them about every ``mean_run`` words.
    """
    languages = sorted(set(labels))
    rng = np.random.default_rng(seed)
    hashes, counts, known, spelled = [], [], np.zeros(0, np.uint64), []
    for _, _, data, bounds in text_pieces(pa.array(texts)):
        data = lowered(data)
        starts, ends, at = word_spans(data, bounds, LETTERS)
        hashes.append(word_hashes(data, starts, ends))
        counts.append(np.diff(at))
        distinct, example = np.unique(hashes[-1], return_index=True)
        fresh = ~np.isin(distinct, known)
        known = np.concatenate([known, distinct[fresh]])
        spelled += [data[a:b].tobytes() for a, b in zip(starts[example[fresh]], ends[example[fresh]])]
    order = np.argsort(known)
    kinds = order[np.searchsorted(known[order], np.concatenate(hashes))]
    count = np.concatenate(counts)
    at = np.concatenate([[0], np.cumsum(count)])
    sizes = np.array([len(w) for w in spelled])
    ends = np.cumsum(sizes)
    features, begins = word_features(np.frombuffer(b"".join(spelled), np.uint8), ends - sizes, ends, known)
    k = len(languages)
    by_language = [np.flatnonzero((np.array(labels) == name) & (count > 0)) for name in languages]
    words, truth = np.zeros((sequences, length), np.int64), np.zeros((sequences, length), np.int64)
    usable = [i for i, docs in enumerate(by_language) if len(docs)]
    for row in range(sequences):
        t = 0
        while t < length:
            language = usable[rng.integers(len(usable))]
            doc = rng.choice(by_language[language])
            first = rng.integers(count[doc])
            size = min(int(rng.geometric(1 / mean_run)), length - t, int(count[doc] - first))
            words[row, t : t + size] = kinds[at[doc] + first : at[doc] + first + size]
            truth[row, t : t + size] = language
            t += size
    flat, goal = words.ravel(), np.eye(k, dtype=np.float32)[truth.ravel()]
    seen = np.zeros((k, k))
    np.add.at(seen, (truth[:, :-1].ravel(), truth[:, 1:].ravel()), 1)
    field = LanguageField(languages, np.zeros((FEATURES, k), np.float32), np.zeros((k, k), np.float32))
    moments = [np.zeros_like(field.weights), np.zeros_like(field.steps)]
    owner = np.repeat(np.arange(len(begins) - 1), np.diff(begins))
    row_starts, row_sizes = np.arange(sequences) * length, np.full(sequences, length)
    for _ in range(rounds):
        fits, steps = field.fits(features, begins)[flat], np.exp(field.steps)
        forward, backward = forward_backward(fits, row_starts, row_sizes, steps)
        belief = forward * backward
        belief /= belief.sum(axis=1, keepdims=True)
        after = (backward * fits).reshape(sequences, length, k)[:, 1:].reshape(-1, k)
        before = forward.reshape(sequences, length, k)[:, :-1].reshape(-1, k)
        pairs = before[:, :, None] * steps * after[:, None, :]
        expected = (pairs / pairs.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
        error = goal - belief
        per_word = np.stack([np.bincount(flat, error[:, i], len(begins) - 1) for i in range(k)], 1)
        slope = np.stack([np.bincount(features, per_word[owner, i], FEATURES) for i in range(k)], 1) / len(flat) - 1e-6 * field.weights
        for value, gradient, moment in ((field.weights, slope, moments[0]), (field.steps, (seen - expected) / len(flat), moments[1])):
            moment += gradient**2
            value += (0.3 * gradient / (np.sqrt(moment) + 1e-7)).astype(np.float32)
    return field


def word_beliefs(data: np.ndarray, bounds: np.ndarray, field: LanguageField) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Where the words of some texts start and end, where each text's words begin, and the probability of each language for each word."""
    data = lowered(data)
    starts, ends, at = word_spans(data, bounds, LETTERS)
    hashes = word_hashes(data, starts, ends)
    _, example, kinds = np.unique(hashes, return_index=True, return_inverse=True)
    fits = field.fits(*word_features(data, starts[example], ends[example], hashes[example]))[kinds]
    lines = np.concatenate([np.flatnonzero(data == 10), bounds])
    heads = np.unique(np.searchsorted(starts, lines))
    heads = np.append(heads[heads < len(starts)], len(starts))
    forward, backward = forward_backward(fits, heads[:-1], np.diff(heads), np.exp(field.steps))
    belief = forward * backward
    return starts, ends, at, belief / belief.sum(axis=1, keepdims=True)


def language_passages(texts: pa.Array, field: LanguageField) -> list[list[dict]]:
    """The passages in one language of every whole text: byte offsets of the first word's start and the last one's end."""
    found = []
    for _, _, data, bounds in text_pieces(texts):
        starts, ends, at, belief = word_beliefs(data, bounds, field)
        best = belief.argmax(axis=1)
        for row in range(len(bounds) - 1):
            own = np.arange(at[row], at[row + 1])
            heads = own[np.r_[True, best[own[1:]] != best[own[:-1]]]] if len(own) else own
            lasts = np.r_[heads[1:] - 1, own[-1:]] if len(own) else own
            found.append([{"start": int(starts[a] - bounds[row]), "end": int(ends[b] - bounds[row]), "lang": field.languages[best[a]]} for a, b in zip(heads, lasts)])
    return found


def document_languages(texts: pa.Array, field: LanguageField) -> tuple[list[str], list[float]]:
    """Language and its share of the words, for every whole text."""
    names, shares = [], []
    for first, end, data, bounds in text_pieces(texts):
        _, _, at, belief = word_beliefs(data, bounds, field)
        data = lowered(data)
        sums = np.concatenate([np.zeros((1, len(field.languages))), np.cumsum(belief, axis=0, dtype=np.float64)])
        totals = sums[at[1:]] - sums[at[:-1]]
        for row, total in enumerate(totals):
            words = at[row + 1] - at[row]
            plain = words and (data[bounds[row] : bounds[row + 1]] < 128)[LETTERS[data[bounds[row] : bounds[row + 1]]]].any()
            if words and (plain or any(map(str.isalpha, texts[first + row].as_py()))):
                names.append(field.languages[int(total.argmax())])
                shares.append(float(min(max(total.max() / words, 0.0), 1.0)))
            else:
                names.append(UNDETERMINED)
                shares.append(0.0)
    return names, shares


def held_out(doc_id: Column) -> Column:
    """The quarter of the documents that is never learned from: the checksum of the id leaves 2 when divided by 4."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def learn_languages(df: DataFrame, per_language: int = 250, max_bytes: int = 30_000, doc_id: str = "doc_id", text: str = "text",
                    lang: str = "lang") -> LanguageField:
    """Learn from at most ``per_language`` labelled texts of each language, none above ``max_bytes``.

    The texts are those with the smallest hash of the id, so the choice does not depend on how the table is stored.
    """
    labelled = df.select(F.col(f"`{doc_id}`").alias("id"), F.col(f"`{lang}`").alias("lang"), F.col(f"`{text}`").cast("string").alias(TEXT))
    labelled = labelled.filter(~held_out(F.col("id")) & F.col("lang").isNotNull() & F.octet_length(TEXT).between(1, max_bytes))
    by_hash = Window.partitionBy("lang").orderBy(F.xxhash64("id"), "id")
    chosen = labelled.select("id", "lang").withColumn("nth", F.row_number().over(by_hash)).filter(F.col("nth") <= per_language)
    rows = labelled.join(F.broadcast(chosen.select("id").distinct()), "id", "left_semi").select("lang", TEXT).collect()
    if not rows:
        return LanguageField([], np.zeros((FEATURES, 0), np.float32), np.zeros((0, 0), np.float32))
    rows.sort()
    return fit_field([r[TEXT] for r in rows], [r["lang"] for r in rows])


def identify_languages(df: DataFrame, field: LanguageField, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``lang_pred`` and ``lang_share`` to every row from its whole text alone.

    Null texts and texts without a letter are ``und`` with share 0, as is every text when nothing was
    learned. Repeated rows get equal results; columns of the same names are replaced.
    """

    def prepare() -> Callable[[pa.Array], dict]:
        def compute(texts: pa.Array) -> dict:
            names, shares = document_languages(texts, field) if field.languages else ([UNDETERMINED] * len(texts), [0.0] * len(texts))
            return {"lang_pred": pa.array(names, pa.string()), "lang_share": pa.array(shares, pa.float64())}

        return compute

    fields = [T.StructField("lang_pred", T.StringType()), T.StructField("lang_share", T.DoubleType())]
    return map_texts(df, text, df.columns if keep is None else keep, fields, prepare)


def label_passages(df: DataFrame, field: LanguageField, text: str = "text") -> DataFrame:
    """Add ``passages``, the stretches of each text in one language, as [start, end) byte offsets with ``lang``.

    Texts without words, null and empty ones, and all texts when nothing was learned have none. A column of the same name is replaced.
    """
    fields = [T.StructField("start", T.LongType()), T.StructField("end", T.LongType()), T.StructField("lang", T.StringType())]
    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("lang", pa.string())]))

    def prepare() -> Callable[[pa.Array], dict]:
        return lambda texts: {"passages": pa.array(language_passages(texts, field) if field.languages else [[]] * len(texts), kind)}

    return map_texts(df, text, df.columns, [T.StructField("passages", T.ArrayType(T.StructType(fields)))], prepare)


def predicted_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document, learned from the labelled documents that are not held out."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    predicted = identify_languages(documents, learn_languages(documents), keep=["doc_id"])
    return predicted.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", F.col("lang_share").alias("score"))
