"""License notices in documents, exact and misspelt.

Texts are reduced to lower-case words between single spaces. A notice with up
to k wrong characters still holds one of its k + 1 parts unchanged, so all
parts of all notices are searched at once as exact strings, and only the
neighbourhoods of hits go to the `regex` library's search with bounded errors.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from shoplens.llm.columns import with_any_columns
from shoplens.llm.storage import ship_package

# Short notices and the labels they stand for.
NOTICES = {
    "under the mit license": "mit",
    "permission is hereby granted free of charge": "mit",
    "apache license version 2": "apache-2",
    "licensed under cc by nc": "cc-by-nc",
    "creative commons attribution": "cc",
    "gnu general public license": "gpl",
    "gnu lesser general public license": "lgpl",
    "mozilla public license": "mpl",
    "redistribution and use in source and binary forms": "bsd",
}
# One wrong, missing or extra character is forgiven for every ten of a notice.
CHARACTERS_PER_ERROR = 10
# Words that tell a license from others with the same wording; these and numbers must be right.
EXACT_WORDS = frozenset({"mit", "nc"})

# Bytes that separate words become spaces, A-Z become lower case; bytes beyond ASCII belong to words.
_PLAIN = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
               for b in range(256))
_ADDED = ("n_words", "phrases", "notices")


class Found(NamedTuple):
    """A notice: its label, first word, word after the last, and share of right characters."""

    label: str
    first_word: int
    end_word: int
    score: float


def _is_exact(word: str) -> bool:
    return word in EXACT_WORDS or any(c.isdigit() for c in word)


def _with_errors(notice: str, errors: int) -> str:
    """A pattern of the `regex` library for a notice, with up to `errors` errors in each run of words that allow them."""
    import regex

    parts = []
    for exact, words in groupby(notice.split(), _is_exact):
        run = regex.escape(" ".join(words), literal_spaces=True)
        # In "version 1 2" the 2 is not the version, so a number may not follow another one.
        parts.append(rf"(?<= )(?<! [0-9]+ ){run}(?= )" if exact else f"(?:{run}){{e<={errors}}}")
    return f"(?b){' '.join(parts)}"


class NoticeFinder:
    """Finds phrases exactly and notices with errors in one text after another."""

    def __init__(self, phrases: dict[str, str], notices: dict[str, str]):
        import ahocorasick
        import regex

        self._phrases = [(f" {phrase} ", label) for phrase, label in phrases.items()]
        self._seeds = ahocorasick.Automaton()
        self._search = []
        seeds: dict[str, list[tuple[int, int]]] = {}
        for n, (notice, label) in enumerate(notices.items()):
            errors = len(notice) // CHARACTERS_PER_ERROR
            pattern = regex.compile(_with_errors(notice, errors))
            self._search.append((label, len(notice), errors, pattern))
            cuts = [len(notice) * i // (errors + 1) for i in range(errors + 2)]
            for a, b in zip(cuts, cuts[1:]):
                seeds.setdefault(notice[a:b], []).append((n, b))
        for seed, uses in seeds.items():
            self._seeds.add_word(seed, uses)
        self._seeds.make_automaton()

    def find(self, text: str) -> tuple[int, list[Found], list[Found]]:
        """The number of words, the places of exact phrases, and the notices found with errors allowed."""
        words = text.encode().translate(_PLAIN).split()
        plain = f" {b' '.join(words).decode()} "
        spaces: list[int] = []

        def spaces_before(at: int) -> int:
            if not spaces:
                spaces.extend(m.start() for m in re.finditer(" ", plain))
            return bisect_left(spaces, at)

        exact = []
        for phrase, label in self._phrases:
            at = plain.find(phrase)
            while at >= 0:
                first = spaces_before(at)
                exact.append(Found(label, first, first + phrase.count(" ") - 1, 1.0))
                at = plain.find(phrase, at + 1)
        near, done = [], {}
        for end, uses in self._seeds.iter(plain):
            for n, part_end in uses:
                label, length, errors, pattern = self._search[n]
                if end < done.get(n, 0):
                    continue  # inside a notice that was found already
                begin = end + 1 - part_end - errors
                low = max(0, begin)
                # One character more, to see that an exact word ends there.
                match = pattern.search(plain, low, begin + length + 2 * errors + 1)
                if match and sum(match.fuzzy_counts) <= errors:
                    done[n] = match.end()
                    a, b = match.span()
                    near.append(Found(label, spaces_before(a + 1) - 1, spaces_before(b - 1),
                                      1 - sum(match.fuzzy_counts) / length))
        return len(words), exact, near


def find_licenses(docs: DataFrame, phrases: dict[str, str], notices: dict[str, str] | None = None) -> DataFrame:
    """License notices of every document, with the columns of `docs` but its text.

    `phrases` are looked for word by word and exactly, `notices` (NOTICES by
    default) with errors; both map lower-case words to labels. Adds n_words and
    two lists, `phrases` and `notices`, of (label, first_word, end_word, score).
    NULL and empty texts have no words and empty lists. Existing columns with
    the added names are replaced.
    """
    ship_package(docs.sparkSession)
    notices = NOTICES if notices is None else notices
    return with_any_columns(docs.drop(*_ADDED), ["text"], lambda own: _find_licenses(own, phrases, notices))


def _find_licenses(docs: DataFrame, phrases: dict[str, str], notices: dict[str, str]) -> DataFrame:
    others = [c for c in docs.columns if c != "text"]
    place = pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("end_word", pa.int64()),
                       ("score", pa.float64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = NoticeFinder(phrases, notices)
        for batch in batches:
            rows = [finder.find(text or "") for text in batch.column(len(others)).to_pylist()]
            lists = [pa.array([[f._asdict() for f in row[k]] for row in rows], pa.list_(place)) for k in (1, 2)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array([row[0] for row in rows], pa.int64()), *lists], [*others, *_ADDED])

    found = "array<struct<label string, first_word bigint, end_word bigint, score double>>"
    schema = "".join(f"`{c}` {kind}, " for c, kind in docs.select(*others).dtypes)
    return docs.select(*others, "text").mapInArrow(run, f"{schema}n_words bigint, phrases {found}, notices {found}")
