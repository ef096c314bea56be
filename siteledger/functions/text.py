"""Text helpers: e-mail domains, LIKE patterns, keys and addresses."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholder values that registry extracts use for "no e-mail".
BLANK_SENTINELS = ("", "0.0")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def email_domain(col: Column | str) -> Column:
    """Text after the first '@' and before any second '@', as stored.

    Gives '' when the value holds no '@' and NULL for NULL input.
    """
    return F.split_part(_col(col), F.lit("@"), F.lit(2))


def is_present(col: Column | str, sentinels: Iterable[str] = BLANK_SENTINELS) -> Column:
    """True when the value is not NULL and not one of the placeholder values."""
    c = _col(col)
    return c.isNotNull() & ~c.isin(list(sentinels))


def normalize_text(col: Column | str) -> Column:
    """Upper-case and strip surrounding whitespace."""
    return F.upper(F.trim(_col(col)))


def like_pattern(pattern: str) -> str:
    """Make a LIKE pattern literal about backslashes (Spark uses '\\' as escape)."""
    return pattern.replace("\\", "\\\\")


def like(col: Column | str, pattern: str, ignore_case: bool = False) -> Column:
    """SQL LIKE ('%' any run, '_' one character) with no escape character."""
    c = _col(col)
    p = like_pattern(pattern)
    return c.ilike(p) if ignore_case else c.like(p)


def like_any(col: Column | str, patterns: Iterable[str], ignore_case: bool = False) -> Column:
    """OR of LIKE tests; NULL input matches nothing (the result is NULL/false)."""
    tests = [like(col, p, ignore_case) for p in patterns]
    if not tests:
        return F.lit(False)
    return reduce(lambda a, b: a | b, tests)


def like_all(col: Column | str, patterns: Iterable[str], ignore_case: bool = False) -> Column:
    """AND of LIKE tests: every term must be present, in any order."""
    tests = [like(col, p, ignore_case) for p in patterns]
    if not tests:
        return F.lit(True)
    return reduce(lambda a, b: a & b, tests)


def exclude_patterns(col: Column | str, patterns: Iterable[str], keep_null: bool = True,
                     ignore_case: bool = True) -> Column:
    """Deny list: true for rows matching none of the patterns.

    NULL values stay only when ``keep_null`` is set.
    """
    c = _col(col)
    miss = ~F.coalesce(like_any(c, patterns, ignore_case), F.lit(False))
    return (c.isNull() | miss) if keep_null else (c.isNotNull() & miss)


def contains_ci(col: Column | str, term: str) -> Column:
    """Case-insensitive substring test (NULL for NULL input)."""
    return F.contains(F.lower(_col(col)), F.lit(term.lower()))


def composite_key(cols: Iterable[Column | str], sep: str = "|", skip_nulls: bool = False) -> Column:
    """Join fields into one key; a NULL field voids the key unless skipped."""
    parts = [_col(c) for c in cols]
    if skip_nulls:
        return F.concat_ws(sep, *parts)
    joined = []
    for i, p in enumerate(parts):
        if i:
            joined.append(F.lit(sep))
        joined.append(p)
    return F.concat(*joined)


def street_address(number: Column | str, street: Column | str) -> Column:
    """Trimmed 'number street', skipping NULL parts; '' when both are NULL."""
    return F.trim(F.concat_ws(" ", _col(number), _col(street)))


def code_prefix(col: Column | str, n: int) -> Column:
    """First n characters of a code; NULL when the code is shorter than n."""
    c = _col(col)
    return F.when(F.length(c) >= n, F.substring(c, 1, n))


def url_id(col: Column | str) -> Column:
    """Digits right after the first 'id=' of a link; NULL when absent."""
    return F.nullif(F.regexp_extract(_col(col), r"id=(\d+)", 1), F.lit(""))
