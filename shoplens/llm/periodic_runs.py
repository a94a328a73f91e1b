"""Runs in which a few words repeat over and over, found and cut down to one round.

A run is a stretch of words in which every word equals the one a period before
it, at least three periods long. Each of its words thus occurs three times or
more in it. Words that occur less often in a text can't be part of one and
split the text; in the shorter segments more words are rare, which splits these
again, until nothing changes. Ordinary prose falls apart entirely.

What is left is scanned for lags. A window of words longer than a run's period
comes back first after exactly that period, so a run shows as a stretch of
windows with one common lag. Windows double in length from scan to scan, each
for the periods up to its own length. No comparison of all lags is needed.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.storage import ship_package
from shoplens.llm.words import Block, blocks, find_words

ROUNDS = 3  # a run holds its period at least this often
_b = np.arange(256)
# Words between white space with their case kept: 0 for a separator, else the byte plus 1.
WRITTEN_WORDS = np.where((_b == 32) | ((_b >= 9) & (_b <= 13)), 0, _b + 1).astype(np.uint16)


class Runs(NamedTuple):
    """First words, lengths and periods of runs, in no particular order."""

    starts: np.ndarray
    lengths: np.ndarray
    periods: np.ndarray


def _numbered(keys: np.ndarray) -> np.ndarray:
    """A number from 0 for each key, equal for equal keys."""
    return np.unique(keys, return_inverse=True)[1]


def frequent_segments(words: np.ndarray, texts: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of the words that rare words don't separate from `least` - 1 others, and their segments' numbers.

    `words` and `texts` give the number of the word at each place, and of its text; texts follow one another.
    """
    places, segments = np.arange(len(words)), texts
    while len(places):
        pairs = _numbered(segments * (len(words) + 1) + words[places])
        stay = np.bincount(pairs)[pairs] >= ROUNDS
        left, segments = places[stay], segments[stay]
        cut = np.concatenate([[True], (np.diff(left) > 1) | (np.diff(segments) != 0)])[:len(left)]
        segments = np.cumsum(cut) - 1
        long = np.bincount(segments)[segments] >= least if len(left) else np.zeros(0, bool)
        left, segments = left[long], segments[long]
        if len(left) == len(places):
            break
        places = left
    return places, segments


def find_runs(words: np.ndarray, texts: np.ndarray, least: int) -> Runs:
    """All runs of at least `least` words and three periods, each as long as it can be, with its smallest period."""
    words = _numbered(words)
    places, segments = frequent_segments(words, texts, least)
    found = [np.zeros((3, 0), np.int64)]
    rank, window = words[places], 1
    # Where each place's segment ends, counted among the places left.
    ends = np.searchsorted(segments, segments, "right")
    while len(places) and ROUNDS * window <= int(np.bincount(segments).max()):
        # From windows of `window` words to those twice as long, which find the periods from `window` up to below 2 * window.
        whole = np.flatnonzero(np.arange(len(places)) + 2 * window <= ends)
        doubled = _numbered(rank[whole] * (len(words) + 1) + rank[whole + window])
        order = np.lexsort((whole, doubled, segments[whole]))
        at, same = whole[order], doubled[order]
        again = (same[1:] == same[:-1]) & (segments[at[1:]] == segments[at[:-1]])
        lag = np.zeros(len(places), np.int64)
        lag[at[:-1][again]] = (at[1:] - at[:-1])[again]
        lag[(lag < window) | (lag >= 2 * window)] = 0
        # A segment's last place has no lag, so no stretch reaches over its end.
        edge = np.flatnonzero(np.diff(lag, prepend=0, append=0))
        first, last = edge[:-1], edge[1:]
        period = lag[first]
        length = last - first - 1 + 2 * window + period
        is_run = (period > 0) & (length >= np.maximum(least, ROUNDS * period))
        found.append(np.stack([places[first[is_run]], length[is_run], period[is_run]]))
        rank = np.zeros(len(places), np.int64)
        rank[whole] = doubled + 1
        window *= 2
    return Runs(*np.concatenate(found, axis=1))


def _kept_text(block: Block, starts: np.ndarray, ends: np.ndarray, rows: np.ndarray) -> pa.Array:
    """For each row the words from rows[i] to rows[i + 1], joined by single spaces."""
    lengths = ends - starts + 1
    after = np.cumsum(lengths)
    source = np.arange(int(after[-1]) if len(after) else 0) + np.repeat(starts - (after - lengths), lengths)
    text = block.data[np.minimum(source, len(block.data) - 1)]
    text[after - 1] = 32
    edges = np.concatenate([[0], after])[rows]
    # The space after a row's last word goes.
    text = np.delete(text, edges[1:][np.diff(rows) > 0] - 1)
    edges = edges - np.concatenate([[0], np.cumsum(np.diff(rows) > 0)])
    return pa.Array.from_buffers(pa.large_string(), len(rows) - 1, [None, pa.py_buffer(edges), pa.py_buffer(text)]).cast(pa.string())


def collapse_runs(docs: DataFrame, least: int = 24) -> DataFrame:
    """Every document's runs, and its text with each run cut down to its first period.

    Takes `doc_id` and `text` of any number of documents (others columns are left out) and adds

    - `n_words`: words between white space; case counts
    - `runs`: array of (start, length, period), counted in words from 0, by start, then period; a run has at
      least `least` words and three periods and can't be extended. Runs may overlap or lie within others
    - `collapsed_text`: the words that no run holds after its first period, joined by single spaces

    A NULL or blank text has no words, no runs and an empty collapsed text. Repeated doc_ids are documents of
    their own; an empty table gives no rows.
    """
    ship_package(docs.sparkSession)
    kind = dict(docs.dtypes)["doc_id"]
    runs_type = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
    names = ["doc_id", "n_words", "runs", "collapsed_text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(1)):
                found = find_words(block, WRITTEN_WORDS)
                rows = found.rows
                n = len(rows) - 1
                texts = np.repeat(np.arange(n), np.diff(rows))
                runs = find_runs(found.hashes, texts, least)
                order = np.lexsort((runs.periods, runs.starts))
                starts, lengths, periods = (x[order] for x in runs)
                change = np.zeros(len(texts) + 1, np.int64)
                np.add.at(change, starts + periods, 1)
                np.add.at(change, starts + lengths, -1)
                kept = np.flatnonzero(np.cumsum(change[:-1]) == 0)
                owner = texts[starts]
                counts = np.searchsorted(owner, np.arange(n + 1))
                structs = pa.StructArray.from_arrays(
                    [pa.array(starts - rows[owner]), pa.array(lengths), pa.array(periods)], fields=list(runs_type.value_type))
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(block.first, n), pa.array(np.diff(rows)),
                    pa.ListArray.from_arrays(pa.array(counts.astype(np.int32)), structs),
                    _kept_text(block, found.starts[kept], found.ends[kept], np.searchsorted(kept, rows))], names)

    schema = (f"doc_id {kind}, n_words bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, "
              "collapsed_text string")
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def run_report(docs: DataFrame) -> DataFrame:
    """For every document its number of runs, the run with the most periods, and digests of all runs and the collapsed text.

    Of runs with equally many periods the one that starts first counts, then the one with the shorter period.
    """
    def earlier(a: Column, b: Column) -> Column:
        more = b["length"] * a["period"] - a["length"] * b["period"]
        return F.when(more != 0, F.sign(more)).otherwise(
            F.sign(F.when(a["start"] != b["start"], a["start"] - b["start"]).otherwise(a["period"] - b["period"]))).cast("int")

    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    found = collapse_runs(docs).withColumn("most", F.get(F.array_sort("runs", earlier), F.lit(0)))
    return found.select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), "most.start", "most.length", "most.period",
        F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed_text", 256).alias("collapsed_sha256"))
