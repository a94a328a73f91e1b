"""Text cleaning expressions used by the audits and the export cleaning."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing white space, Unicode-aware (no-break and other spaces included).
_OUTER_SPACE = r"(?U)^\s+|\s+$"
# A run of letters or a run of anything else.
_LETTER_RUNS = r"(\p{L}+|\P{L}+)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing white space of any kind; NULL stays NULL."""
    return F.regexp_replace(_col(c), _OUTER_SPACE, "")


def strip_to_null(c: Column | str, tokens: Iterable[str] = ("", "nan")) -> Column:
    """Strip white space; a result equal to one of `tokens` becomes NULL."""
    s = strip_ws(c)
    return F.when(~s.isin(*tokens), s)


def title_case(c: Column | str) -> Column:
    """Upper-case a letter that follows a non-letter (or starts the text), lower-case the others.

    Splits the text into runs of letters and runs of other characters and
    capitalises each letter run, so "o'neil mcDONALD" becomes "O'Neil Mcdonald".
    """
    runs = F.regexp_extract_all(_col(c), F.lit(_LETTER_RUNS), 1)
    return F.array_join(F.transform(runs, lambda t: F.initcap(t)), "")


def norm_email(c: Column | str) -> Column:
    """Email key: outer spaces trimmed, lower-cased."""
    return F.lower(F.trim(_col(c)))


def contains_token(c: Column | str, token: str) -> Column:
    """True when the lower-cased text contains `token`; NULL never matches."""
    return F.coalesce(F.lower(_col(c)).contains(token.lower()), F.lit(False))


# The same stripping and title case as DuckDB SQL text, for the SQL forms that test the jobs.
# Outer white space as Unicode defines it (Java's Unicode \s, spelled out for RE2).
SQL_OUTER_SPACE = r"'^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$'"


def sql_strip(col: str) -> str:
    return f"regexp_replace({col}, {SQL_OUTER_SPACE}, '', 'g')"


def sql_title_case(col: str) -> str:
    """A letter is upper-cased when the character before it is not a letter (or it starts the text)."""
    return (f"array_to_string(list_transform(string_split({col}, ''), lambda ch, i: "
            f"CASE WHEN i > 1 AND regexp_matches(string_split({col}, '')[i - 1], '^\\p{{L}}$') "
            f"THEN lower(ch) ELSE upper(ch) END), '')")
