"""Removal of benchmark passages from training documents.

The test items' words form a generalised suffix automaton, which recognises
every run of words that stands in some item. Document words stream through it;
after each word it knows the longest run ending there that an item has too.
Runs of `window` words or more are benchmark text, and so is a whole item that
is shorter. Stretches that cannot hold such a run are found beforehand by array
operations and passed over.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shoplens.llm.columns import with_any_columns
from shoplens.llm.storage import ship_package
from shoplens.llm.words import ALPHANUMERIC, Words, blocks, find_words, sequence_hashes
from shoplens.llm.workers import returns_memory

# The automaton is built on the driver and sent to every task; a longer benchmark has to be split.
MAX_BENCHMARK_BYTES = 200_000_000


class ItemAutomaton:
    """Suffix automaton of several word sequences, with the items that each window of words belongs to."""

    def __init__(self, items: list[tuple[str, list[int]]], window: int):
        self.window = window
        self._next: list[dict[int, int]] = [{}]
        self._link, self._length = [-1], [0]
        self._windows: dict[int, set[str]] = {}
        self._whole: dict[int, list[tuple[int, str]]] = {}
        for _, words in items:
            state = 0
            for word in words:
                state = self._extend(state, word)
        self.seed = min([window, 4, *(len(words) for _, words in items if words)])
        seeds = [sequence_hashes(np.array(words, np.uint64), self.seed) for _, words in items]
        self.seeds = np.unique(np.concatenate([*seeds, np.zeros(0, np.uint64)]))
        for item, words in items:
            for _, state, length in self._lengths(words):
                if length >= window:
                    self._windows.setdefault(self._suffix(state, window), set()).add(item)
            if 0 < len(words) < window:
                self._whole.setdefault(self._suffix(state, len(words)), []).append((len(words), item))

    def _new(self, length: int, following: dict[int, int], link: int) -> int:
        self._next.append(following)
        self._length.append(length)
        self._link.append(link)
        return len(self._length) - 1

    def _split(self, state: int, word: int) -> int:
        """The target of a transition, divided first where it also stands for longer runs."""
        target = self._next[state][word]
        if self._length[target] == self._length[state] + 1:
            return target
        copy = self._new(self._length[state] + 1, dict(self._next[target]), self._link[target])
        self._link[target] = copy
        while state >= 0 and self._next[state].get(word) == target:
            self._next[state][word] = copy
            state = self._link[state]
        return copy

    def _extend(self, last: int, word: int) -> int:
        if word in self._next[last]:
            return self._split(last, word)
        new = self._new(self._length[last] + 1, {}, 0)
        state = last
        while state >= 0 and word not in self._next[state]:
            self._next[state][word] = new
            state = self._link[state]
        if state >= 0:
            self._link[new] = self._split(state, word)
        return new

    def _suffix(self, state: int, length: int) -> int:
        """The state of the last `length` words of a run that ends in `state`."""
        while self._length[self._link[state]] >= length:
            state = self._link[state]
        return state

    def _lengths(self, words: list[int]) -> Iterator[tuple[int, int, int]]:
        """For each word its place, the automaton's state and the length of the longest run that ends there."""
        state = length = 0
        for i, word in enumerate(words):
            while state and word not in self._next[state]:
                state = self._link[state]
                length = self._length[state]
            if word in self._next[state]:
                state, length = self._next[state][word], length + 1
            yield i, state, length

    def matches(self, words: list[int]) -> Iterator[tuple[int, int, set[str]]]:
        """Benchmark runs as (first word, word after the last, items)."""
        for i, state, length in self._lengths(words):
            if length >= self.window:
                yield i + 1 - self.window, i + 1, self._windows[self._suffix(state, self.window)]
            while self._whole and state > 0:
                for size, item in self._whole.get(state, ()):
                    if size <= length:
                        yield i + 1 - size, i + 1, {item}
                state = self._link[state]


def build_automaton(benchmark: DataFrame, window: int = 10) -> ItemAutomaton:
    """The automaton of a table of `item_id` and `text`. Items without words or with a NULL id are left out."""
    rows = benchmark.select(benchmark["item_id"].cast("string").alias("item_id"), "text").dropna().distinct()
    size = rows.selectExpr("coalesce(sum(octet_length(text)), 0) AS n").first()["n"]
    if size > MAX_BENCHMARK_BYTES:
        raise ValueError(f"the benchmark has {size} bytes of text, more than {MAX_BENCHMARK_BYTES}; pass it in parts")
    table = rows.toArrow().combine_chunks()
    ids, items = table["item_id"].to_pylist(), []
    if ids:
        for block in blocks(table["text"].chunk(0)):
            words = find_words(block, ALPHANUMERIC)
            items += [(ids[block.first + i], words.hashes[a:b].tolist())
                      for i, (a, b) in enumerate(zip(words.rows, words.rows[1:]))]
    return ItemAutomaton(items, window)


def _stretches(words: Words, automaton: ItemAutomaton) -> Iterator[tuple[int, int, int]]:
    """Runs of words made of item seeds only, as (row, first word, word after the last), in order."""
    hashes = sequence_hashes(words.hashes, automaton.seed)
    if not len(hashes) or not len(automaton.seeds):
        return
    found = np.searchsorted(automaton.seeds, hashes)
    found[found == len(automaton.seeds)] = 0
    at = np.flatnonzero(automaton.seeds[found] == hashes)
    row = np.searchsorted(words.rows, at, "right") - 1
    inside = at + automaton.seed <= words.rows[row + 1]
    at, row = at[inside], row[inside]
    cut = np.flatnonzero((np.diff(at) != 1) | (np.diff(row) != 0)) + 1
    for a, b in zip([0, *cut.tolist()], [*cut.tolist(), len(at)]):
        if b > a:
            yield int(row[a]), int(at[a]), int(at[b - 1]) + automaton.seed


_ADDED = {"n_words": "bigint", "n_hit": "bigint", "item_ids": "array<string>", "clean_text": "string"}


def decontaminate(docs: DataFrame, benchmark: DataFrame, window: int = 10, max_share: float = 0.5) -> DataFrame:
    """Find and remove benchmark text in the column `text` of every document.

    Adds n_words, n_hit (words inside benchmark runs), item_ids (strings, of the
    items found) and clean_text: the text without those runs, or NULL where more
    than `max_share` of the words were hit. Rows and their other columns stay as
    they are. NULL texts have no words and stay NULL; an empty benchmark hits
    nothing. Existing columns with the added names are replaced.
    """
    ship_package(docs.sparkSession)
    automaton = build_automaton(benchmark, window)
    return with_any_columns(docs.drop(*_ADDED), ["text"], lambda own: _decontaminate(own, automaton, max_share))


def _decontaminate(docs: DataFrame, automaton: ItemAutomaton, max_share: float) -> DataFrame:
    place = docs.columns.index("text")

    @returns_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(place)
            n_words, n_hit = np.zeros(len(texts), np.int64), np.zeros(len(texts), np.int64)
            items: list[list[str]] = [[] for _ in range(len(texts))]
            clean: dict[int, str | None] = {}
            for block in blocks(texts):
                words = find_words(block, ALPHANUMERIC)
                n_words[block.first:block.first + len(words.rows) - 1] = np.diff(words.rows)
                hit = np.zeros(len(words.hashes), bool)
                found: dict[int, set[str]] = {}
                for row, a, b in _stretches(words, automaton):
                    for i, j, of in automaton.matches(words.hashes[a:b].tolist()):
                        hit[a + i:a + j] = True
                        found.setdefault(row, set()).update(of)
                for row, of in found.items():
                    a, b = words.rows[row], words.rows[row + 1]
                    n_hit[block.first + row] = hit[a:b].sum()
                    items[block.first + row] = sorted(of)
                    keep = np.ones(len(block.data), bool)
                    edges = np.flatnonzero(np.diff(np.r_[False, hit[a:b], False])) + a
                    for i, j in zip(edges[::2], edges[1::2]):
                        keep[words.starts[i]:words.ends[j - 1]] = False
                    own = slice(block.offsets[row], block.offsets[row + 1])
                    clean[block.first + row] = (
                        None if hit[a:b].mean() > max_share else block.data[own][keep[own]].tobytes().decode())
            cleaned = texts
            if clean:
                cleaned = pa.array([clean.get(i, t) for i, t in enumerate(texts.to_pylist())], texts.type)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(n_words), pa.array(n_hit), pa.array(items, pa.list_(pa.string())), cleaned],
                [*batch.schema.names, *_ADDED])

    schema = ", ".join(f"`{c}` {kind}" for c, kind in [*docs.dtypes, *_ADDED.items()])
    return docs.mapInArrow(run, schema)
