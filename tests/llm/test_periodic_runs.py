"""Runs of repeating words compared with a search over all stretches and periods."""

from __future__ import annotations

import hashlib
import random
from fractions import Fraction

import numpy as np
import pytest

from shoplens.llm.periodic_runs import collapse_runs, find_runs, run_report
from tests.llm import plain


def all_runs(words: list[str], least: int = 24) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run, trying each period on the whole text."""
    found: dict[tuple[int, int], int] = {}
    for q in range(1, len(words) // 3 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j + q - i >= max(least, 3 * q):
                found.setdefault((i, j + q - i), q)
            i = j + 1
    return sorted((s, n, q) for (s, n), q in found.items())


def collapsed(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    gone = {i for s, n, q in runs for i in range(s + q, s + n)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


@pytest.mark.parametrize("seed", range(6))
def test_runs_of_few_words_equal_a_full_search(seed):
    """Short alphabets make many overlapping and nested runs; the least length is lowered to find more of them."""
    rng = random.Random(seed)
    texts = []
    for _ in range(150):
        words = [rng.choice("abc"[:rng.randint(1, 3)]) for _ in range(rng.randint(0, 60))]
        block = words[:rng.randint(1, 9)]
        texts.append(words + block * rng.randint(0, 8) + words[:rng.randint(0, 5)])
    flat = np.array([ord(w) for t in texts for w in t], np.uint64)
    owner = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    runs = find_runs(flat, owner, 6)
    first = np.cumsum([0] + [len(t) for t in texts])
    got = sorted((int(owner[s]), int(s - first[owner[s]]), int(n), int(q)) for s, n, q in zip(*runs))
    assert got == [(i, *r) for i, t in enumerate(texts) for r in all_runs(t, 6)]


def test_report_on_odd_documents(spark):
    """Made-up texts: NULL, blank, one word over and over, runs within runs, equal periods counts, and long prose."""
    rng = random.Random(3)
    prose = [f"w{rng.randrange(400)}" for _ in range(3000)]
    inner = ["x"] * 30 + ["é"]
    texts = {1: None, 2: "", 3: " \n\t ", 4: "spam\n" * 23, 5: "spam  " * 24, 6: " ".join(inner * 4),
             7: " ".join(prose), 8: " ".join(prose[:40] * 3 + ["end"] + prose[50:90] * 3), 9: " ".join(prose[:9] * 3),
             10: " ".join(prose[:1000] * 3 + prose[:500]), 11: "A a " * 12, 12: "A a " * 11 + "a"}
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()] + [(5, texts[5], None)], "doc_id long, text string, runs string")
    got = sorted(map(tuple, run_report(docs).collect()))
    want = []
    for i, text in [*texts.items(), (5, texts[5])]:
        words = plain.SPACED.findall(text or "")
        runs = all_runs(words)
        most = max(runs, key=lambda r: (Fraction(r[1], r[2]), -r[0], -r[2]), default=None)
        best = (*most, 1000 * most[1] // most[2]) if most else (None,) * 4
        lines = "".join(f"{s},{n},{q}\n" for s, n, q in runs)
        want.append((i, len(runs), *best, hashlib.sha256(lines.encode()).hexdigest(),
                     hashlib.sha256(collapsed(words, runs).encode()).hexdigest()))
    assert got == sorted(want)
    assert {r[0]: r[1] for r in want}[6] == 5 and collapse_runs(docs.limit(0)).count() == 0
