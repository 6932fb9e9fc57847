"""Replacing personal data and credentials by consistent made-up values.

Each detected value gets one replacement for the whole corpus, so mentions of the same
person or address still refer to each other. Letters stay letters, digits stay digits and
punctuation stays: a keyed permutation over all values of the same shape makes two values
of one shape differ after replacement too. Names are replaced word by word, so that all forms
of a name agree, from lists of the same script and gender. Replacements that would collide with each other or with a real value are drawn
again until none does.
"""

from __future__ import annotations

import hashlib
import json
import math
import re
import secrets
from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierline.llm.frames import explode_texts
from tierline.session import materialize

KEY_CONF = "spark.tierline.surrogate.key"
CLASSES = ("0123456789", "abcdefghijklmnopqrstuvwxyz", "абвгдежзийклмнопрстуфхцчшщъыьэюя")
HEX = "0123456789abcdef"

# Forms of address, by the gender they tell.
TITLES = {
    "f": ["Mrs", "Ms", "Miss", "Madam", "Frau", "Madame", "Mme", "Señora", "Sra", "госпожа"],
    "m": ["Mr", "Mister", "Sir", "Herr", "Monsieur", "Señor", "Sr", "господин"],
}
# Common given and family names for replacements, by script and gender.
GIVEN = {
    ("latin", "f"): ["Alice", "Anna", "Clara", "Diana", "Elena", "Emma", "Eva", "Flora", "Greta", "Helen", "Ida", "Julia", "Laura", "Lucia", "Maria", "Nina", "Olga", "Paula", "Rosa", "Sofia"],
    ("latin", "m"): ["Adam", "Albert", "Bruno", "Carl", "Daniel", "David", "Emil", "Felix", "Frank", "Henry", "Hugo", "Jonas", "Leon", "Lucas", "Martin", "Oscar", "Paul", "Peter", "Robert", "Victor"],
    ("cyrillic", "f"): ["Анна", "Вера", "Дарья", "Елена", "Ирина", "Мария", "Нина", "Ольга", "София", "Юлия"],
    ("cyrillic", "m"): ["Алексей", "Борис", "Виктор", "Дмитрий", "Иван", "Максим", "Николай", "Олег", "Павел", "Сергей"],
}
FAMILY = {
    ("latin", "f"): ["Adler", "Bauer", "Becker", "Brown", "Carter", "Costa", "Duran", "Fischer", "Garcia", "Gomez", "Hill", "Keller", "Lambert", "Martin", "Meyer", "Moreau", "Navarro", "Parker", "Reed", "Wagner"],
    ("cyrillic", "f"): ["Белова", "Волкова", "Зайцева", "Козлова", "Лебедева", "Морозова", "Новикова", "Орлова", "Павлова", "Соколова"],
    ("cyrillic", "m"): ["Белов", "Волков", "Зайцев", "Козлов", "Лебедев", "Морозов", "Новиков", "Орлов", "Павлов", "Соколов"],
}
FAMILY["latin", "m"] = FAMILY["latin", "f"]
# Names beyond these lists are put together from syllables (a consonant and a vowel) and an ending of the script, role and gender.
SOUNDS = {"latin": ("bdfgklmnrstv", "aeiou"), "cyrillic": ("бвгдклмнрст", "аеиоу")}
ENDINGS = {
    ("latin", "given-f"): ["lia", "na", "ra", "ta"], ("latin", "given-m"): ["lan", "mir", "rd", "vin"],
    ("latin", "family-f"): ["ley", "mann", "ner", "son"], ("latin", "family-m"): ["ley", "mann", "ner", "son"],
    ("cyrillic", "given-f"): ["ла", "на", "рия", "та"], ("cyrillic", "given-m"): ["лан", "мир", "слав", "тин"],
    ("cyrillic", "family-f"): ["ева", "ина", "нова", "рова"], ("cyrillic", "family-m"): ["ев", "ин", "нов", "ров"],
}
# Words by which people give a name without a form of address.
INTRODUCTIONS = ["my name is", "my name's", "full name:", "name:", "mein Name ist", "ich heiße", "je m'appelle", "mon nom est", "me llamo", "mi nombre es", "меня зовут"]

NAME_WORD = r"[A-ZÀ-ÖØ-ÞА-ЯЁ][a-zß-öø-ÿа-яё]+(?:-[A-ZÀ-ÖØ-ÞА-ЯЁ][a-zß-öø-ÿа-яё]+)?"
PATTERNS = {
    "email": re.compile(r"(?<![\w.+-])[\w+-]+(?:\.[\w+-]+)*@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"),
    "secret": re.compile(r"""(?i)\b(?:token|secret|password|passwd|api[_-]?key|access[_-]?key)\s*[=:]\s*["']?([A-Za-z0-9_\-]{12,})"""),
    "address": re.compile(r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\d|\.\d)"),
    "phone": re.compile(r"(?<![\w+])(?:\+\d{1,3}[ .-]?(?:\(\d{1,4}\)|\d{1,4})(?:[ .-]?\d{2,4}){2,4}|\(\d{3}\) ?\d{3}[ .-]\d{4}|\d{3}-\d{3}-\d{4})(?!\d)"),
    "iban": re.compile(r"(?<![\w-])[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![\w-])"),
    "card": re.compile(r"(?<![\w.-])\d(?:[ -]?\d){12,18}(?![\w]|[.-]\d)"),
    "ssn": re.compile(r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])"),
}
WORD = re.compile(r"\w+")
INTRODUCED = re.compile(rf"(?<!\w)(?i:{'|'.join(INTRODUCTIONS)})\s+({NAME_WORD}(?:\s{NAME_WORD}){{0,2}})")
NAMES = {g: re.compile(rf"(?<!\w)(?:{'|'.join(sorted(t, key=len, reverse=True))})\.?\s+({NAME_WORD}(?:\s{NAME_WORD}){{0,2}})") for g, t in TITLES.items()}


Part = tuple[int, int, str, str]


def find_entities(text: str) -> list[list[Part]]:
    """The parts (start, end, kind, role) of every detected value; only names have several, one for each word.

    Of overlapping values the first kind listed wins. A name is detected after a form of address or words like "my name is";
    its words are then names wherever the text has them with a capital. The role of a
    word is given or family name, with the gender.
    """
    found: list[tuple[int, int, str]] = []
    has_digit = re.search(r"\d", text) is not None
    for kind, pattern in PATTERNS.items():
        if kind == "email" and "@" not in text or kind not in ("email", "secret") and not has_digit:
            continue
        group = pattern.groups
        found += [(*m.span(group), kind) for m in pattern.finditer(text) if kind != "iban" or account_checksum(m.group()) == 1]
    for gender, pattern in NAMES.items():
        found += [(m.start(1), name_end(text, *m.span(1)), f"name-{gender}") for m in pattern.finditer(text)]
    for m in INTRODUCED.finditer(text):
        gender = "f" if m[1].split()[0][-1] in "aая" else "m"  # what most names of the scripts at hand tell by their ending
        found.append((m.start(1), name_end(text, *m.span(1)), f"name-{gender}"))
    order = {k: i for i, k in enumerate(PATTERNS)}
    taken: list[tuple[int, int, str]] = []
    for start, end, kind in sorted(found, key=lambda f: (f[0], order.get(f[2], 9), -f[1])):
        if not taken or start >= taken[-1][1]:
            taken.append((start, end, kind))
        elif order.get(kind, 9) < order.get(taken[-1][2], 9):
            taken[-1] = (start, end, kind)
    entities = [name_words(text, *t) if t[2].startswith("name") else [(*t, t[2])] for t in taken]
    if any(e[0][2] == "name" for e in entities):
        entities = sorted(entities + other_mentions(text, entities))
    return entities


def name_end(text: str, start: int, end: int) -> int:
    """A capital after a line break may begin a sentence: a word there that the text also has in lower case is no name."""
    for m in re.finditer(r"\n(\w+)", text[start:end]):
        if re.search(rf"(?<!\w){m[1].lower()}(?!\w)", text):
            return start + m.start()
    return end


def name_words(text: str, start: int, end: int, kind: str) -> list[Part]:
    """The words of a name after a form of address; the last one is the family name."""
    last = max(m.end() for m in re.finditer(r"\s|^", text[start:end])) + start
    return [(m.start(), m.end(), "name", f"{'family' if m.start() >= last else 'given'}-{kind[-1]}") for m in WORD.finditer(text, start, end)]


def other_mentions(text: str, entities: list[list[Part]]) -> list[list[Part]]:
    """Where else the words of the detected names stand; words in a row are one mention."""
    names = {text[start:end].lower() for parts in entities for start, end, kind, _ in parts if kind == "name"}
    covered, at = sorted((parts[0][0], parts[-1][1]) for parts in entities), 0
    mentions: list[list[Part]] = []
    for m in WORD.finditer(text):
        while at < len(covered) and covered[at][1] <= m.start():
            at += 1
        if not m.group()[0].isupper() or m.group().lower() not in names or at < len(covered) and covered[at][0] < m.end():
            continue
        part = (m.start(), m.end(), "name", "family-f")  # the least of all roles: those after a form of address count
        if mentions and re.fullmatch(r"\s+|-", text[mentions[-1][-1][1]:m.start()]):
            mentions[-1].append(part)
        else:
            mentions.append([part])
    return mentions


def keyed_permutation(value: int, size: int, key: bytes, label: str) -> int:
    """A bijection of 0 .. size-1 chosen by the key: alternating additions on two halves, repeated until in range."""
    if size < 2:
        return value
    a = math.isqrt(size - 1) + 1
    b = -(-size // a)
    width = max(16, (size.bit_length() + 7) // 8 + 8)
    while True:
        left, right = value % a, value // a
        for turn in range(8):
            half = right if turn % 2 == 0 else left
            word = hashlib.shake_256(key + f"|{label}|{size}|{turn}|{half}".encode()).digest(width)
            if turn % 2 == 0:
                left = (left + int.from_bytes(word, "big")) % a
            else:
                right = (right + int.from_bytes(word, "big")) % b
        value = right * a + left
        if value < size:
            return value


PERMUTED_AT_ONCE = 64


def same_shape(value: str, key: bytes, label: str, classes: tuple[str, ...] = CLASSES) -> str:
    """Permute the value among all values with digits and letters of the same alphabet in the same places.

    Long values are permuted in stretches, so the time for one grows with its length only.
    """
    return "".join(permuted(value[at:at + PERMUTED_AT_ONCE], key, f"{label}|{at}", classes) for at in range(0, len(value), PERMUTED_AT_ONCE))


def permuted(value: str, key: bytes, label: str, classes: tuple[str, ...]) -> str:
    kinds = [next((c for c in classes if ch in c), "") for ch in value]
    number, size = 0, 1
    for ch, kind in zip(value, kinds):
        if kind:
            number, size = number * len(kind) + kind.index(ch), size * len(kind)
    shape = "".join(kind[0] if kind else ch for ch, kind in zip(value, kinds))
    number = keyed_permutation(number, size, key, f"{label}|{shape}")
    out = list(value)
    for i in reversed(range(len(value))):
        if kinds[i]:
            number, place = divmod(number, len(kinds[i]))
            out[i] = kinds[i][place]
    return "".join(out)


def luhn(digits: str) -> int:
    """Checksum of a card number; 0 for a valid one."""
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10


def account_checksum(account: str) -> int:
    """Remainder by 97 of an international account number in upper case; 1 for a valid one."""
    plain = account.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97


def surrogate(kind: str, value: str, key: bytes, attempt: int) -> str:
    """The replacement of a lower-case value, for a name of one word in its role; ``attempt`` draws another one."""
    label = f"{kind}|{attempt}"
    if kind.startswith(("given", "family")):
        script = "cyrillic" if re.search("[а-яё]", value) else "latin"
        names = (GIVEN if kind.startswith("given") else FAMILY)[script, kind[-1]]
        draw = int.from_bytes(hashlib.blake2b(f"{label}|{value}".encode(), key=key[:64], digest_size=16).digest(), "big")
        if not attempt:
            return names[draw % len(names)]
        consonants, vowels = SOUNDS[script]
        sounds = []
        for letters in (consonants, vowels) * (attempt + 1):  # every repeated draw adds a syllable, so room never runs out
            draw, i = divmod(draw, len(letters))
            sounds.append(letters[i])
        return "".join([*sounds, ENDINGS[script, kind][draw % 4]]).capitalize()
    if kind == "iban":
        plain = value.replace(" ", "")
        body = same_shape(plain[4:], key, f"{label}|{plain[:2]}")
        fresh = iter(f"{plain[:2]}{98 - account_checksum(f'{plain[:2]}00{body}'):02d}{body}")
        return re.sub(r"\w", lambda _: next(fresh), value)
    if kind == "address":
        number = int.from_bytes(bytes(int(p) for p in value.split(".")), "big")
        return ".".join(map(str, keyed_permutation(number, 1 << 32, key, label).to_bytes(4, "big")))
    if kind == "card":
        digits = re.sub(r"\D", "", value)
        body = same_shape(digits[:-1], key, f"{label}|{luhn(digits)}")
        last = next(d for d in "0123456789" if luhn(body + d) == luhn(digits))
        fresh = iter(body + last)
        return re.sub(r"\d", lambda _: next(fresh), value)
    if kind == "email":
        head, _, ending = value.rpartition(".")
        return f"{same_shape(head, key, label)}.{ending}"
    if kind == "phone" and value.startswith("+"):
        code = re.match(r"\+\d{1,3}(?=[ .(-])|\+\d", value).group()
        return code + same_shape(value[len(code):], key, f"{label}|{code}")
    if kind == "secret" and re.fullmatch("[0-9a-f]+", value):
        return same_shape(value, key, label, (HEX,))
    return same_shape(value, key, label)


def in_case_of(original: str, replacement: str) -> str:
    """Write the replacement in upper case where the original is."""
    if original.isupper():
        return replacement.upper()
    if len(original) == len(replacement):
        return "".join(r.upper() if o.isupper() else r for o, r in zip(original, replacement))
    return replacement


ENTITY_FIELDS = [T.StructField("kind", T.StringType()), T.StructField("value", T.StringType()), T.StructField("role", T.StringType())]


def entity_values(df: DataFrame, text: str, keep: list[str]) -> DataFrame:
    """One row per detected value and role of each text, in lower case and once per text."""

    def prepare() -> Callable[[pa.Array], tuple]:
        def compute(texts: pa.Array) -> tuple:
            rows, kinds, values, roles = [], [], [], []
            for row, body in enumerate(texts.to_pylist()):
                for kind, value, role in dict.fromkeys((k, body[a:b].lower(), r) for parts in find_entities(body or "") for a, b, k, r in parts):
                    rows.append(row)
                    kinds.append(kind)
                    values.append(value)
                    roles.append(role)
            return rows, {"kind": pa.array(kinds, pa.string()), "value": pa.array(values, pa.string()), "role": pa.array(roles, pa.string())}

        return compute

    return explode_texts(df, text, keep, ENTITY_FIELDS, prepare)


def assign_surrogates(entities: DataFrame, key: bytes) -> DataFrame:
    """One replacement per distinct (kind, value), all different and none equal to a real value of the table."""

    @F.pandas_udf("string")
    def draw(role: pd.Series, value: pd.Series, attempt: pd.Series) -> pd.Series:
        return pd.Series([surrogate(r, v, key, a) for r, v, a in zip(role, value, attempt)], dtype=object)

    # A word that is a given name somewhere keeps that role everywhere.
    known = materialize(entities.groupBy("kind", "value").agg(F.max("role").alias("role")), "entities")
    settled, waiting, attempt = None, known, 0
    while True:
        drawn = waiting.withColumn("surrogate", draw("role", "value", F.lit(attempt)))
        folded = F.lower("surrogate")
        first = drawn.groupBy(folded.alias("__s")).agg(F.min(F.struct("kind", "value")).alias("__first"))
        taken = known.select(F.col("value").alias("__s")).distinct()
        if settled is not None:
            taken = taken.union(settled.select(F.lower("surrogate"))).distinct()
        judged = (drawn.withColumn("__s", folded).join(first, "__s").join(taken.withColumn("__taken", F.lit(True)), "__s", "left")
                  .withColumn("free", F.col("__taken").isNull() & (F.col("__first") == F.struct("kind", "value")))
                  .select("kind", "value", "role", "surrogate", "free"))
        judged = materialize(judged, "surrogates")
        good = judged.filter("free").drop("free", "role")
        settled = good if settled is None else settled.unionByName(good)
        waiting, attempt = judged.filter("not free").select("kind", "value", "role"), attempt + 1
        if waiting.isEmpty():
            return settled


def replace_entities(df: DataFrame, key: bytes, text: str = "text") -> DataFrame:
    """Replace every detected value in the text column; other columns and rows stay as they are.

    Adds ``n_replaced``, the number of replaced places. The same key gives the same
    replacements. Texts that are null, empty or without findings are unchanged; repeated rows
    are changed alike; a column that is already called n_replaced is replaced.
    """
    if not key:
        raise ValueError("an empty key would make the replacements public")
    text_key = F.xxhash64(F.col(f"`{text}`"))
    found = materialize(entity_values(df.withColumn("__key", text_key), text, ["__key"]).distinct(), "text-entities")
    surrogates = assign_surrogates(found, key)
    per_text = found.join(surrogates, ["kind", "value"]).groupBy("__key").agg(
        F.to_json(F.map_from_entries(F.collect_set(F.struct(F.concat_ws(" ", "kind", "value"), "surrogate")))).alias("__map"))
    joined = df.drop("n_replaced").withColumn("__key", text_key).join(per_text.hint("shuffle_hash"), "__key", "left").drop("__key")
    names = [c for c in joined.columns if c != "__map"]
    schema = T.StructType([joined.schema[c] for c in names] + [T.StructField("n_replaced", T.IntegerType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = names.index(text)
            bodies, counts = batch.column(at).to_pylist(), [0] * batch.num_rows
            for row, replacements in enumerate(batch.column(len(names)).to_pylist()):
                if replacements:
                    bodies[row], counts[row] = spliced(bodies[row], json.loads(replacements))
            columns = [pa.array(bodies, batch.column(i).type) if i == at else batch.column(i) for i in range(len(names))]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(counts, pa.int32())], names=[*names, "n_replaced"])

    return joined.select(*[F.col(f"`{c}`") for c in names], "__map").mapInArrow(run, schema)


def spliced(body: str, replacements: dict[str, str]) -> tuple[str, int]:
    parts, at, count = [], 0, 0
    for entity in find_entities(body):
        for start, end, kind, _ in entity:
            new = replacements[f"{kind} {body[start:end].lower()}"]
            parts += [body[at:start], in_case_of(body[start:end], new)]
            at = end
        count += 1
    return "".join([*parts, body[at:]]), count


def surrogate_key(spark: SparkSession) -> bytes:
    """The secret in ``spark.tierline.surrogate.key``, or one drawn for this session where it is unset.

    Set it to get the same replacements in every run; whoever knows it can undo them.
    """
    key = spark.conf.get(KEY_CONF, None)
    if not key:
        key = secrets.token_hex(32)
        spark.conf.set(KEY_CONF, key)
    return key.encode()


def pseudonymised_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents with personal data and credentials replaced."""
    return replace_entities(spark.read.parquet(f"{sf_dir}/documents.parquet"), surrogate_key(spark))
