"""Plain single-process versions of the corpus reports, written from their definitions, to compare results with."""

from __future__ import annotations

import hashlib
import re
import zlib
from base64 import b32encode
from collections import Counter

import numpy as np

SPACED = re.compile(r"[^\x20\x09-\x0D]+")
ALPHANUMERIC = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def lower(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def quality_counts(text: str | None) -> tuple[int, int, int, int, int]:
    """n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words."""
    words = SPACED.findall(text or "")
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    times = Counter(windows)
    covered = {j for i, w in enumerate(windows) if times[w] > 1 for j in range(i, i + 5)}
    lines = [x for x in (text or "").split("\n") if SPACED.search(x)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""),
            len(lines) - len(set(lines)), len(covered))


def leaks(text: str | None, items: dict[int, str | None], window: int = 10) -> tuple[int, int, int, str]:
    """n_words, n_hit, n_items, items_sha256."""
    words = ALPHANUMERIC.findall(lower(text))
    places: dict[tuple[str, ...], list[int]] = {}
    for n in {window, *(len(ALPHANUMERIC.findall(lower(t))) for t in items.values())}:
        if 0 < n <= window:
            for i in range(len(words) - n + 1):
                places.setdefault(tuple(words[i:i + n]), []).append(i)
    hit, found = set(), set()
    for item, own in items.items():
        own = ALPHANUMERIC.findall(lower(own))
        size = min(len(own), window)
        for i in range(len(own) - size + 1 if own else 0):
            for at in places.get(tuple(own[i:i + size]), ()):
                hit.update(range(at, at + size))
                found.add(str(item))
    return len(words), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()


def phrases(text: str | None, labels: dict[str, str]) -> tuple[int, int, int | None, int | None, str]:
    """n_words, n_base, first_word, last_word, base_labels."""
    words = ALPHANUMERIC.findall(lower(text))
    at = [(i, label) for phrase, label in labels.items() for i in range(len(words))
          if words[i:i + len(phrase.split())] == phrase.split()]
    first = [i for i, _ in at]
    return len(words), len(at), min(first, default=None), max(first, default=None), ",".join(sorted({x for _, x in at}))


def digest(payload: bytes) -> str:
    return b32encode(hashlib.sha1(payload).digest()).decode()


def crc(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def shingles(text: str | None) -> frozenset[tuple[str, ...]]:
    words = SPACED.findall(lower(text))
    return frozenset(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def near_groups(texts: dict[int, str | None]) -> dict[int, tuple[int, int]]:
    """doc_id -> (n_shingles, smallest doc_id linked to it), comparing all pairs that share a shingle."""
    sets = {d: shingles(t) for d, t in texts.items()}
    root = {d: d for d in sets}

    def top(d: int) -> int:
        while root[d] != d:
            root[d] = root[root[d]]
            d = root[d]
        return d

    holders: dict[tuple[str, ...], list[int]] = {}
    for d, own in sets.items():
        for s in own:
            holders.setdefault(s, []).append(d)
    shared = Counter(d for some in holders.values() if len(some) > 1 for d in some)
    for d in shared:
        for e, both in Counter(e for s in sets[d] for e in holders[s] if e < d).items():
            if 100 * both >= 80 * (len(sets[d]) + len(sets[e]) - both):
                a, b = top(d), top(e)
                root[max(a, b)] = min(a, b)
    return {d: (len(own), top(d)) for d, own in sets.items()}


def without_repeats(texts: dict[int, str | None], size: int = 100) -> dict[int, tuple[int, int, int, str]]:
    """doc_id -> (n_bytes, n_removed, n_spans, kept_sha256)."""
    seen, out = set(), {}
    for d in sorted(texts):
        data = (texts[d] or "").encode()
        drop = np.zeros(len(data) + 1, bool)
        for i in range(len(data) - size + 1):
            part = hash(data[i:i + size])
            if part in seen:
                drop[i:i + size] = True
            seen.add(part)
        kept = np.frombuffer(data, np.uint8)[~drop[:-1]].tobytes()
        spans = int((np.diff(np.r_[False, drop].astype(int)) == 1).sum())
        out[d] = (len(data), int(drop.sum()), spans, hashlib.sha256(kept).hexdigest())
    return out
