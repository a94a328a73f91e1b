"""Packing of tokenized documents into as few training sequences of fixed length as possible.

Texts become token ids ending in a separator. Only documents longer than a
sequence are cut. Pieces are dealt evenly into groups of bounded size; each
group is packed on its own, first by best fit, then by a local search over all
sequences left underfull: moving a piece, or exchanging one or two pieces for
one, whenever that raises the sum of squared fills, until sequences run empty.
The search ends early only where the pieces' sizes prove that no fewer will do.
Only piece lengths travel to the packing, not ids.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from heapq import heappop, heappush
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.storage import ship_package
from shoplens.llm.tokens import encoder, read_tokenizer
from shoplens.llm.workers import returns_memory

# Pieces packed together. Larger groups waste less: about half a sequence for each group.
GROUP_PIECES = 50_000


def best_fit(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Bins of item numbers: items from longest to shortest, each into the fullest bin that has room."""
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set while a bin has room r
    bins: list[list[int]] = []
    for item in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[item])
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            at = by_room[room].pop()
            if not by_room[room]:
                rooms &= ~(1 << room)
            bins[at].append(item)
        else:
            room, at = capacity, len(bins)
            bins.append([item])
        by_room[room - size].append(at)
        rooms |= 1 << (room - size)
    return bins


def fewest_bins(size: np.ndarray, capacity: int) -> int:
    """A number of bins that no packing can go below.

    Items over half the capacity need a bin each. Of the smaller ones, those
    from some size on only fit into bins of items that leave at least that room.
    """
    numbers = np.bincount(size, minlength=capacity + 1)
    count, total = np.cumsum(numbers), np.cumsum(numbers * np.arange(capacity + 1))
    half = capacity // 2
    least = np.arange(1, half + 1)
    beside = count[capacity - least] - count[half]
    room = beside * capacity - (total[capacity - least] - total[half])
    over = total[half] - total[least - 1] - room
    return int(count[-1] - count[half] + max(0, (-(-over // capacity)).max(initial=0)))


class SwapSearch:
    """Local search over the bins that are not full.

    A step moves an item into a bin that is at least as full, or exchanges one
    for one, two for one or one for two, so that the fuller bin gains. That
    raises the sum of squared fills, so the search ends. Bins are found by the
    sizes of the items and of the pairs of items that they hold, the emptiest first.
    """

    def __init__(self, bins: list[list[int]], size: np.ndarray, capacity: int):
        self.bins, self.size, self.capacity = bins, size.tolist(), capacity
        self.fills = [sum(self.size[i] for i in b) for b in bins]
        self.left = len(bins)
        self._changes = [0] * len(bins)
        # By number of items (1 or 2) and their size: heaps of (fill, bin, state of the bin), and the sizes as bits.
        self._holders: dict[int, dict[int, list[tuple[int, int, int]]]] = {1: {}, 2: {}}
        self._sizes = {1: 0, 2: 0}
        for at in range(len(bins)):
            self._enter(at)

    def _parts(self, at: int) -> dict[int, dict[int, tuple[int, ...]]]:
        """One item for each size in a bin, and two for each sum of two sizes."""
        alike: dict[int, list[int]] = {}
        for i in self.bins[at]:
            alike.setdefault(self.size[i], []).append(i)
        some = [i for items in alike.values() for i in items[:2]]
        return {1: {size: (items[0],) for size, items in alike.items()},
                2: {self.size[i] + self.size[j]: (i, j) for i, j in combinations(some, 2)}}

    def _enter(self, at: int) -> None:
        """Make a bin known by what it holds now; full and empty bins take no part."""
        self._changes[at] += 1
        if 0 < self.fills[at] < self.capacity:
            for many, parts in self._parts(at).items():
                for size in parts:
                    heappush(self._holders[many].setdefault(size, []), (self.fills[at], at, self._changes[at]))
                    self._sizes[many] |= 1 << size

    def _emptiest(self, many: int, size: int, but: int) -> int | None:
        """The emptiest bin, other than `but`, with one or two items of this size in all."""
        heap, own, found = self._holders[many][size], None, None
        while heap and found is None:
            if heap[0][2] != self._changes[heap[0][1]]:
                heappop(heap)
            elif heap[0][1] == but:
                own = heappop(heap)
            else:
                found = heap[0][1]
        if own:
            heappush(heap, own)
        if not heap:
            self._sizes[many] ^= 1 << size
        return found

    def _step(self, to: int) -> bool:
        """Take the step that fills bin `to` most; returns whether there is one."""
        room, gain, chosen = self.capacity - self.fills[to], 0, None
        own = self._parts(to)
        for given, back in [(0, ()), *own[1].items(), *own[2].items()]:
            for many in (1, 2) if len(back) == 1 else (1,):
                sizes = self._sizes[many] & ((2 << (given + room)) - 1)
                while (size := sizes.bit_length() - 1) > given + gain:
                    source = self._emptiest(many, size, to)
                    if source is not None and self.fills[source] <= self.fills[to]:
                        gain, chosen = size - given, (source, many, size, back)
                        break
                    sizes ^= 1 << size
            if gain == room:
                break
        if not chosen:
            return False
        source, many, size, back = chosen
        taken = self._parts(source)[many][size]
        self.bins[to] = [i for i in self.bins[to] if i not in back] + list(taken)
        self.bins[source] = [i for i in self.bins[source] if i not in taken] + list(back)
        self.fills[to] += gain
        self.fills[source] -= gain
        self.left -= not self.fills[source]
        self._enter(to)
        self._enter(source)
        return True

    def run(self, enough: int) -> list[list[int]]:
        """The bins once no step is left, or no more than `enough` of them."""
        moved = True
        while moved and self.left > enough:
            moved = False
            for at in sorted(range(len(self.bins)), key=lambda i: -self.fills[i]):
                while 0 < self.fills[at] < self.capacity and self.left > enough and self._step(at):
                    moved = True
        return [b for b in self.bins if b]


def fill_bins(size: np.ndarray, capacity: int) -> list[list[int]]:
    """Bins of item numbers: by best fit, then searched for steps that empty bins while fewer could do."""
    bins, enough = best_fit(size, capacity), fewest_bins(size, capacity)
    return SwapSearch(bins, size, capacity).run(enough) if len(bins) > enough else bins


def pack(pieces: pd.DataFrame, capacity: int) -> pd.DataFrame:
    """Give each piece of one group a sequence and an offset there; sequences are gapless from offset 0."""
    size = pieces["length"].to_numpy()
    bins = fill_bins(size, capacity)
    order = np.concatenate([np.array(b) for b in bins])
    counts = np.array([len(b) for b in bins])
    ends = np.cumsum(size[order])
    begins = ends - size[order]
    first = np.repeat(begins[np.cumsum(counts) - counts], counts)
    out = pieces.iloc[order].copy()
    out["sequence_id"] = (out.pop("group").to_numpy().astype(np.int64) << 32) + np.repeat(np.arange(len(bins)), counts)
    out["offset"] = begins - first
    return out


def token_pieces(definition: str, separator: int, capacity: int, groups: int, id_type: pa.DataType):
    """A function over Arrow batches of (doc_id, text) that yields the documents' pieces."""
    schema = pa.schema([("doc_id", id_type), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
                        ("ids_crc32", pa.int64()), ("group", pa.int32())])

    @returns_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(definition).encode
        turn = TaskContext.get().partitionId()
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                rows: list[tuple[int, int, int, int, int]] = []
                for i, ids in enumerate(encode([t or "" for t in part.column(1).to_pylist()])):
                    ids = np.append(ids, np.uint32(separator))
                    cuts = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)]
                    rows += [(i, k, a, b - a, zlib.crc32(ids[a:b])) for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
                table = np.array(rows, np.int64)
                deal = (turn + np.arange(len(rows))) % groups
                turn += len(rows)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(table[:, 0])), pa.array(table[:, 1].astype(np.int32)),
                     pa.array(table[:, 2]), pa.array(table[:, 3]), pa.array(table[:, 4]),
                     pa.array(deal.astype(np.int32))], schema=schema)

    return run


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = 2048, separator: int = 0) -> DataFrame:
    """Token pieces of all documents with their place in training sequences of `capacity` tokens.

    Takes `doc_id` and `text` (other columns are ignored) and returns, for each
    piece: doc_id, piece, start (its place in the document's ids), length,
    ids_crc32, sequence_id and offset. A NULL or empty text is the separator
    alone. Rows are packed one by one, so NULL and repeated doc_ids are kept
    apart by their rows. An empty table gives an empty result.
    """
    ship_package(docs.sparkSession)
    # A token stands for a byte at least, so a text has no more pieces than this.
    most = docs.agg(F.sum(1 + F.floor(F.coalesce(F.octet_length("text"), F.lit(0)) / capacity))).first()[0] or 0
    groups = -(-most // GROUP_PIECES) or 1
    kind = dict(docs.dtypes)["doc_id"]
    arrow = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}[kind]
    cut = token_pieces(read_tokenizer(tokenizer_file), separator, capacity, groups, arrow)
    columns = f"doc_id {kind}, piece int, start bigint, length bigint, ids_crc32 bigint"
    pieces = docs.select("doc_id", "text").mapInArrow(cut, f"{columns}, group int")
    return pieces.groupBy("group").applyInPandas(
        lambda group: pack(group, capacity), f"{columns}, sequence_id bigint, offset bigint")
