"""Column-level helpers.

They stay inside Catalyst (no Python UDFs), so whole-stage codegen covers them and
they are independent of the session time zone wherever a result is defined in UTC.
"""

from __future__ import annotations

import re
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND

_UNITS = {
    "us": 1, "microsecond": 1, "ms": 1_000, "millisecond": 1_000,
    "s": MICROS_PER_SECOND, "sec": MICROS_PER_SECOND, "second": MICROS_PER_SECOND,
    "m": 60 * MICROS_PER_SECOND, "min": 60 * MICROS_PER_SECOND, "minute": 60 * MICROS_PER_SECOND,
    "h": 3_600 * MICROS_PER_SECOND, "hour": 3_600 * MICROS_PER_SECOND,
    "d": MICROS_PER_DAY, "day": MICROS_PER_DAY, "w": 7 * MICROS_PER_DAY, "week": 7 * MICROS_PER_DAY,
}


def interval_micros(interval: str | timedelta | int) -> int:
    """Length of an interval in microseconds: ``'1 day'``, ``'6 hours'``, ``'30m'``, a timedelta or micros."""
    if isinstance(interval, timedelta):
        return int(interval.total_seconds() * MICROS_PER_SECOND)
    if isinstance(interval, int):
        return interval
    match = re.fullmatch(r"\s*(\d+)\s*([a-zA-Z]+?)s?\s*", interval)
    if not match or match.group(2).lower() not in _UNITS:
        raise ValueError(f"cannot read interval {interval!r}")
    micros = int(match.group(1)) * _UNITS[match.group(2).lower()]
    if micros <= 0:
        raise ValueError("interval must be positive")
    return micros


def is_present(col: str | Column) -> Column:
    """Not NULL and, for floating columns, not NaN."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNotNull() & ~F.isnan(c)


def is_positive(col: str | Column) -> Column:
    """Present and strictly above zero; +infinity passes, NaN and NULL fail (never NULL)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(is_present(c) & (c > 0), F.lit(False))


def all_of(conditions: list[Column]) -> Column:
    return reduce(lambda a, b: a & b, conditions)


def any_of(conditions: list[Column]) -> Column:
    """True when a condition holds, false otherwise, even if some are NULL."""
    return reduce(lambda a, b: a | b, [F.coalesce(c, F.lit(False)) for c in conditions])


def utc_date(ts: str | Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(MICROS_PER_DAY)).cast("int"))


def bucket_start(ts: str | Column, interval: str | timedelta | int) -> Column:
    """``ts`` rounded down to a multiple of ``interval`` counted from 1970-01-01 00:00 UTC."""
    c = F.col(ts) if isinstance(ts, str) else ts
    width = interval_micros(interval)
    micros = F.unix_micros(c)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(width)))


def token_pattern(words: list[str]) -> str:
    """Regex that matches when any of ``words`` is a whole token of lower-cased text.

    Tokens are the maximal runs of ASCII letters, digits and underscore.
    """
    tokens = sorted({t for w in words for t in re.findall(r"[a-z0-9_]+", w.lower())})
    if not tokens:
        return r"(?!)"
    return r"(^|[^a-z0-9_])(" + "|".join(tokens) + r")([^a-z0-9_]|$)"


def any_token_matches(text: str | Column, words: list[str]) -> Column:
    """True when any token of ``words`` is a token of ``text`` (case-insensitive); NULL text gives NULL."""
    c = F.col(text) if isinstance(text, str) else text
    return F.lower(c).rlike(token_pattern(words))
