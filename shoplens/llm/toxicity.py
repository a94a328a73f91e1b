"""Toxicity of whole texts, from the insults in them, however they are spelt.

Words are compared by a subsequence string kernel: two words are alike when they
share sequences of four letters in the same order, and sequences with other
letters in between count less the more there are. An insult with a letter
inserted or a new ending thus stays close to the plain one. Characters that are
no letters don't count, and letters set apart by spaces are read as one word.

A support vector machine learns on labelled texts which words are insults. Its
kernel is reduced to a few hundred landmark words (Nyström's method). As both the
kernel and the machine are linear in the letter sequences, all landmarks fold
into one weight for each sequence: scoring costs the same for any number of them.
A text's score follows from its worst word and from how much more it holds.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.storage import ship_package, written
from shoplens.llm.words import Block, blocks

SEQUENCE = 4  # letters compared at a time
REACH = 6  # letters that a sequence may extend over, those left out included
DECAY = 0.5  # weight of a sequence for each letter left out
WINDOW = 24  # longer words are read in overlapping windows of this many letters

_OFFSETS = [(0, *middle, last) for last in range(SEQUENCE - 1, REACH) for middle in combinations(range(1, last), SEQUENCE - 2)]
_b = np.arange(256)
_low = _b | 32
# a-z in either case count from 1; letters beyond ASCII by their last bytes, of which capitals differ in one bit; all else is 0.
_LETTERS = np.where((_low >= 97) & (_low <= 122) & (_b < 128), _low - 96, np.where((_b >= 128) & (_b < 192), 27 + (_b & 31) % 5, 0))
_SPACE = (_b == 32) | ((_b >= 9) & (_b <= 13))
# Length in the kernel's space of a word of 0 to WINDOW letters, with a mark at each end.
_NORMS = np.sqrt([max(1e-9, sum(DECAY ** (2 * (o[-1] + 1 - SEQUENCE)) * max(0, n + 2 - o[-1]) for o in _OFFSETS))
                  for n in range(WINDOW + 1)])


class Model(NamedTuple):
    """A weight for each letter sequence, the offset of a word's margin, and how a text's measures make its score."""

    weights: np.ndarray
    offset: float
    score: list[float]


class Strings(NamedTuple):
    """The words of a block: their letters with a 0 at each end, whose letters these are, and where words stand."""

    letters: np.ndarray
    owner: np.ndarray
    lengths: np.ndarray
    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def read_strings(block: Block) -> Strings:
    """The block's words as letters alone; single letters that follow one another make one word."""
    letters = _LETTERS[block.data]
    edge = _SPACE[block.data]
    edge[block.offsets[:-1][np.diff(block.offsets) > 0]] = True
    at = np.flatnonzero(letters)
    word = np.cumsum(edge)[at]
    first = np.flatnonzero(np.diff(word, prepend=-1))
    rows = np.searchsorted(block.offsets, at[first], "right") - 1
    single = np.diff(first, append=len(at)) == 1
    joined = np.concatenate([[False], single[1:] & single[:-1] & (rows[1:] == rows[:-1])])[:len(first)]
    first, rows = first[~joined], rows[~joined]
    lengths = np.diff(first, append=len(at))
    # Windows overlap by half, so that whatever they cut stands whole in the next one.
    windows = np.maximum(1, -(-lengths // (WINDOW // 2)) - 1)
    place = np.arange(int(windows.sum())) - np.repeat(np.cumsum(windows) - windows, windows)
    first, rows = np.repeat(first, windows) + place * (WINDOW // 2), np.repeat(rows, windows)
    lengths = np.minimum(np.repeat(lengths, windows) - place * (WINDOW // 2), WINDOW)
    owner = np.repeat(np.arange(len(first)), lengths + 2)
    inner = np.arange(len(owner)) - np.repeat(np.cumsum(lengths + 2) - lengths - 2, lengths + 2)
    source = np.minimum(np.maximum(np.repeat(first, lengths + 2) + inner - 1, 0), max(len(at) - 1, 0))
    spelt = np.where((inner > 0) & (inner <= np.repeat(lengths, lengths + 2)), letters[at][source], 0) if len(at) else inner
    return Strings(spelt.astype(np.int32), owner, lengths, rows, at[first], at[first + lengths - 1] + 1)


def _sequences(strings: Strings) -> Iterator[tuple[float, np.ndarray, np.ndarray]]:
    """For each way to leave letters out: its weight, where such sequences begin, and their codes below 2**20."""
    n = len(strings.letters)
    for offsets in _OFFSETS:
        last = offsets[-1]
        if n > last:
            begin = np.flatnonzero(strings.owner[:n - last] == strings.owner[last:])
            code = np.zeros(len(begin), np.int32)
            for offset in offsets:
                code = code << 5 | strings.letters[begin + offset]
            yield DECAY ** (last + 1 - SEQUENCE), begin, code


def margins(strings: Strings, weights: np.ndarray) -> np.ndarray:
    """How far each word lies on the side of insults, but for the model's offset."""
    total = np.zeros(len(strings.letters) + 1)
    for weight, begin, code in _sequences(strings):
        total[begin] += weight * weights[code]
    first = np.cumsum(strings.lengths + 2) - strings.lengths - 2
    return np.add.reduceat(total, first) / _NORMS[strings.lengths] if len(first) else np.zeros(0)


def _vectors(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every word's place in the kernel's space, as (word, sequence, value), by word."""
    data = np.frombuffer(" ".join(words).encode(), np.uint8)
    strings = read_strings(Block(0, data, np.array([0, len(data)])))
    parts = [(strings.owner[begin], code, np.full(len(begin), weight)) for weight, begin, code in _sequences(strings)]
    word, code, value = (np.concatenate(x) for x in zip(*parts))
    order = np.argsort(word, kind="stable")
    return word[order], code[order], value[order] / _NORMS[strings.lengths[word[order]]]


def kernel(words: list[str], landmarks: list[str]) -> np.ndarray:
    """The kernel of each word with each landmark; both need 2 to WINDOW letters."""
    mark, code, value = _vectors(landmarks)
    held, at = np.unique(code, return_inverse=True)
    table = np.zeros((len(held), len(landmarks)), np.float32)
    np.add.at(table, (at, mark), value)
    out = np.zeros((len(words), len(landmarks)), np.float32)
    for k in range(0, len(words), 500):
        word, code, value = _vectors(words[k:k + 500])
        at = np.minimum(np.searchsorted(held, code), len(held) - 1)
        shared = held[at] == code
        word, at, value = word[shared], at[shared], value[shared].astype(np.float32)
        if len(word):
            first = np.flatnonzero(np.diff(word, prepend=-1))
            out[k + word[first]] = np.add.reduceat(table[at] * value[:, None], first)
    return out


def _svm(rows: np.ndarray, sides: np.ndarray, costs: np.ndarray, ridge: float = 0.01) -> np.ndarray:
    """Weights of a linear support vector machine with squared hinge loss, the last one for a constant, by Newton's method."""
    rows = np.hstack([rows, np.ones((len(rows), 1), rows.dtype)])
    found, penalty = np.zeros(rows.shape[1]), np.diag([ridge] * (rows.shape[1] - 1) + [1e-6])
    for _ in range(30):
        inside = sides * (rows @ found) < 1
        live = rows[inside]
        weighted = (live * costs[inside, None]).T
        better = np.linalg.solve(weighted @ live + penalty, weighted @ sides[inside])
        if np.abs(better - found).max() < 1e-4:
            break
        found = better
    return found


def _fit_words(insults: list[str], clean: list[str], hard: list[str], landmarks: int) -> tuple[np.ndarray, float]:
    """A weight for each letter sequence and an offset that tell insults from other words."""
    marks = insults[:landmarks // 2]
    marks = marks + clean[::-1][:landmarks - len(marks)]
    size, axes = np.linalg.eigh(kernel(marks, marks).astype(float))
    strong = size > 1e-6 * size.max()
    project = axes[:, strong] / np.sqrt(size[strong])
    rows = kernel(insults + clean + hard, marks) @ project.astype(np.float32)
    others = len(clean) + len(hard)
    sides = np.repeat([1.0, -1.0], [len(insults), others])
    # Insults together weigh a third as much as all other words, and words mistaken for insults three times their number.
    costs = np.repeat([0.3 * others / len(insults), 1.0, 3.0], [len(insults), len(clean), len(hard)]).astype(np.float32)
    found = _svm(rows, sides, costs)
    mark, code, value = _vectors(marks)
    weights = np.zeros(1 << 5 * SEQUENCE, np.float32)
    np.add.at(weights, code, value * (project @ found[:-1])[mark])
    return weights, float(found[-1])


def _measured(docs: DataFrame, weights: np.ndarray, offset: float) -> DataFrame:
    """For every text its worst word, that word's margin (-1 at least), the sum of margins above 0, and the number of words."""
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(weights)
    names = ["doc_id", "word", "worst", "excess", "words"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(1)):
                strings = read_strings(block)
                n = len(block.offsets) - 1
                margin = np.maximum(margins(strings, shared.value) + offset, -1)
                counts = np.bincount(strings.rows, minlength=n)
                order = np.lexsort((-np.arange(len(margin)), margin, strings.rows))
                top = order[np.cumsum(counts)[counts > 0] - 1]
                worst, word = np.full(n, -1.0), np.full(n, None)
                worst[counts > 0] = margin[top]
                word[counts > 0] = [block.data[a:b].tobytes().decode(errors="replace")
                                    for a, b in zip(strings.starts[top], strings.ends[top])]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(block.first, n), pa.array(word, pa.string()), pa.array(worst),
                     pa.array(np.bincount(strings.rows, np.maximum(margin, 0), n).astype(float)), pa.array(counts)], names)

    kind = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, word string, worst double, excess double, words bigint")


def _fit_score(measures: np.ndarray, toxic: np.ndarray) -> list[float]:
    """Weights of a logistic regression of the labels on a text's measures, the last one for a constant."""
    rows = np.column_stack([measures, np.ones(len(measures))])
    found = np.zeros(rows.shape[1])
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(rows @ found, -30, 30)))
        curve = (rows * (chance * (1 - chance))[:, None]).T @ rows + 0.01 * np.eye(len(found))
        step = np.linalg.solve(curve, rows.T @ (chance - toxic) + 0.01 * found)
        found -= step
        if np.abs(step).max() < 1e-6:
            break
    return found.tolist()


def labelled_texts(docs: DataFrame, labels: DataFrame, most: int = 20_000) -> DataFrame:
    """The texts of about `most` labelled documents at most (a hash of doc_id picks them), as (text, toxic).

    Takes `doc_id` and `text`, and `doc_id` and `toxic` (1 or 0; rows with NULL don't count).
    """
    known = labels.filter("toxic IS NOT NULL AND doc_id IS NOT NULL").select("doc_id", "toxic")
    part = int(min(1.0, most / max(known.count(), 1)) * (1 << 32))
    picked = known.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 32)) < part)
    # About `most` rows of two numbers: small by construction.
    return docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("text", "toxic")


def train(texts: DataFrame, landmarks: int = 600, clean_words: int = 16_000, insults: int = 2_000) -> Model:
    """Learn from `text` and `toxic` (1 or 0), a bounded table such as `labelled_texts` gives.

    A word counts as an insult at first if toxic texts hold it far more often than chance allows. Words of clean
    texts that the first machine takes for insults are held against it in the second. Without insults to
    learn from, every text gets the share of toxic labels as its score.
    """
    texts = written(texts.select("text", F.col("toxic").cast("int").alias("toxic")), "labelled")
    n, toxic = texts.selectExpr("count(*)", "coalesce(sum(toxic), 0)").first()
    share = toxic / n if n else 0.0
    words = F.explode(F.array_distinct(F.split(F.regexp_replace(F.lower("text"), r"[^\p{L}\x20\x09-\x0D]", ""), r"[\x20\x09-\x0D]+")))
    counts = texts.select("toxic", words.alias("word")).filter(f"length(word) > 1 AND octet_length(word) <= {WINDOW}")
    counts = written(counts.groupBy("word").agg(F.sum("toxic").alias("bad"), F.count("*").alias("n")), "labelled-words")
    spread = max(share * (1 - share), 1e-9) ** 0.5
    counts = counts.withColumn("excess", (F.col("bad") - share * F.col("n")) / (F.sqrt("n") * spread))
    is_insult = "bad >= 3 AND excess > 5"
    bad = [r.word for r in counts.filter(is_insult).orderBy(F.desc("excess"), "word").limit(insults).collect()]
    rest = counts.filter(f"NOT ({is_insult}) AND bad < n")
    clean = [r.word for r in rest.orderBy(F.desc("n"), "word").limit(clean_words // 2).collect()]
    clean = list(dict.fromkeys(clean + [r.word for r in rest.orderBy(F.xxhash64("word")).limit(clean_words // 2).collect()]))
    if not bad or not clean:
        odds = min(max(share, 1e-6), 1 - 1e-6)
        return Model(np.zeros(1 << 5 * SEQUENCE, np.float32), -1.0, [0.0, 0.0, 0.0, float(np.log(odds / (1 - odds)))])

    # Insults with a letter put in or a new ending are insults too, though labelled texts may hold none.
    bad += [f"{w[:k]}{letters}{w[k:]}" for w in bad if len(w) < WINDOW // 2
            for k, letters in ((len(w) // 2, "x"), (len(w) // 3, "e"), (len(w), "isch"))]

    labelled = texts.select(F.col("toxic").alias("doc_id"), "text")
    weights, offset = _fit_words(bad, clean, [], landmarks)
    mistaken = _measured(labelled, weights, offset).filter("doc_id = 0 AND worst > -0.5").select(
        F.regexp_replace(F.lower("word"), r"[^\p{L}]", "").alias("word"))
    mistaken = mistaken.filter(f"length(word) > 1 AND octet_length(word) <= {WINDOW}").distinct().orderBy("word")
    known = {*bad, *clean}
    weights, offset = _fit_words(bad, clean, [r.word for r in mistaken.collect() if r.word not in known], landmarks)
    rows = _measured(labelled, weights, offset).selectExpr("doc_id", "worst", "ln(1 + excess)", "ln(1 + words)").collect()
    table = np.array(sorted(rows), float)
    return Model(weights, offset, _fit_score(table[:, 1:], table[:, 0]))


def score_texts(docs: DataFrame, model: Model) -> DataFrame:
    """Every text's toxicity from 0 to 1 and its worst word, as (doc_id, score, word).

    Takes `doc_id` and `text`; further columns are left out. A NULL or empty text, or one without letters, has no
    worst word and scores like a text without insults. Repeated doc_ids are texts of their own.
    """
    measures = _measured(docs, model.weights, model.offset)
    worst, excess, words, constant = model.score
    logit = worst * F.col("worst") + excess * F.log1p("excess") + words * F.log1p("words") + constant
    return measures.select("doc_id", (1 / (1 + F.exp(-logit))).alias("score"), "word")
