"""Vectors compressed to short codes by product quantisation.

Components become integers. Vectors are cut into equal parts, and each part is
stored as the number of the nearest entry in its position's codebook. All
arithmetic is on integers, so results don't depend on how rows are partitioned.

The nearest entry is found by equal-average search. Two parts of d components
are at least (difference of their sums)**2 / d apart, squared. A codebook sorted
by sums is therefore searched outward from a part's own sum, until this bound
exceeds the best distance found.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.storage import ship_package, written

# Larger components (in the vector's own unit) could overflow the sums of squares.
COMPONENT_LIMIT = 32_768


class CompressedVectors(NamedTuple):
    """`codes` holds vec_id, label, code (one byte for each part) and error; `codebooks` is (part, entry, position)."""

    codes: DataFrame
    codebooks: np.ndarray


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row of `parts` the nearest row of `entries` (of equally near ones the first) and the squared distance."""
    order = np.argsort(entries.sum(axis=1), kind="stable")
    sums, size = entries.sum(axis=1)[order], entries.shape[1]
    # Beyond both ends stands a sum that no search reaches.
    far = np.int64(1 << 40)
    fence = np.concatenate([[-far], sums, [far]])
    index = np.full(len(parts), len(entries))
    best = np.full(len(parts), (1 << 62) // size)
    rows, own = np.arange(len(parts)), parts.sum(axis=1)
    above = np.searchsorted(sums, own) + 1
    below = above - 1
    while len(rows):
        up, down = fence[above] - own, own - fence[below]
        gap, rising = np.minimum(up, down), up <= down
        near = (gap < far >> 1) & (gap * gap <= size * best[rows])
        rows, own, above, below, rising = rows[near], own[near], above[near], below[near], rising[near]
        entry = order[np.where(rising, above, below) - 1]
        distance = np.square(parts[rows] - entries[entry]).sum(axis=1)
        better = (distance < best[rows]) | ((distance == best[rows]) & (entry < index[rows]))
        best[rows[better]], index[rows[better]] = distance[better], entry[better]
        above, below = above + rising, below - ~rising
    return index, best


def _matrix(column: pa.ListArray, size: int) -> np.ndarray:
    return column.flatten().to_numpy().astype(np.int64).reshape(-1, size)


def _totals(vectors: DataFrame, codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many parts are nearest to each entry, and the sums of their components."""
    n_parts, n_entries, size = codebooks.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((n_parts, size + 1, n_entries), np.int64)
        for batch in batches:
            rows = _matrix(batch.column(0), n_parts * size)
            for p in range(n_parts):
                part = rows[:, p * size:(p + 1) * size]
                index, _ = nearest_entries(part, codebooks[p])
                sums[p, size] += np.bincount(index, minlength=n_entries)
                for i in range(size):
                    # A batch's sums stay far below 2**53, where doubles are exact.
                    sums[p, i] += np.bincount(index, part[:, i], n_entries).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(sums.size)), pa.array(sums.ravel())], ["place", "total"])

    partial = vectors.select("_vector").mapInArrow(run, "place bigint, total bigint")
    totals = np.zeros((n_parts, size + 1, n_entries), np.int64)
    for row in partial.groupBy("place").agg(F.sum("total").alias("total")).collect():
        totals.flat[row.place] = row.total
    return totals[:, size], totals[:, :size].transpose(0, 2, 1)


def _encoded(vectors: DataFrame, codebooks: np.ndarray) -> DataFrame:
    n_parts, _, size = codebooks.shape
    rest = [c for c in vectors.columns if c != "_vector"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _matrix(batch.column(len(rest)), n_parts * size)
            found = [nearest_entries(rows[:, p * size:(p + 1) * size], codebooks[p]) for p in range(n_parts)]
            codes = np.stack([index for index, _ in found], axis=1).astype(np.uint8)
            ends = np.arange(len(rows) + 1, dtype=np.int32) * n_parts
            code = pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(ends), pa.py_buffer(codes.tobytes())])
            error = pa.array(sum(distance for _, distance in found))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], code, error], [*rest, "code", "error"])

    schema = ", ".join(f"{c} {kind}" for c, kind in vectors.select(*rest).dtypes)
    return vectors.select(*rest, "_vector").mapInArrow(run, f"{schema}, code binary, error bigint")


def compress_vectors(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6, scale: int = 4096) -> CompressedVectors:
    """Learn a codebook for each part position from all vectors, and encode every vector with them.

    Takes `vec_id`, `embedding` and `label`; further columns are left out. A component x counts
    as floor(scale * x). Codebooks start as the vectors with the smallest vec_ids and take `rounds`
    rounds of assigning all parts and moving each entry to the floored mean of its parts.

    Left out are vectors that are NULL or empty or hold a NULL, NaN or infinite component. Those with another
    length than the first, or a component of COMPONENT_LIMIT or more in size, stay with a NULL code and
    don't shape the codebooks. Repeated vec_ids are vectors of their own; fewer vectors than `entries` give as
    many entries. An empty table gives no codes and empty codebooks.
    """
    if not 1 <= entries <= 256:
        raise ValueError("a code holds one byte for each part: 1 to 256 entries")
    ship_package(vectors.sparkSession)
    vector = F.col("embedding").cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    small = F.forall(vector, lambda x: F.abs(x) < COMPONENT_LIMIT)
    whole = F.transform(vector, lambda x: F.floor(x * scale).cast("int"))
    rows = written(vectors.filter(finite & (F.size(vector) > 0)).select(
        "vec_id", "label", F.when(small, whole).alias("_vector")), "vectors")

    first = rows.filter("_vector IS NOT NULL").orderBy("vec_id", "_vector").limit(1).collect()
    if not first:
        return CompressedVectors(rows.selectExpr("vec_id", "label", "CAST(NULL AS binary) AS code", "CAST(NULL AS bigint) AS error"),
                                 np.zeros((parts, 0, 0), np.int64))
    length = len(first[0]._vector)
    if length % parts:
        raise ValueError(f"vectors of {length} components can't be cut into {parts} equal parts")
    fits = F.col("_vector").isNotNull() & (F.size("_vector") == length)
    used = rows.filter(fits)
    start = [r._vector for r in used.orderBy("vec_id", "_vector").limit(entries).collect()]
    codebooks = np.array(start, np.int64).reshape(len(start), parts, length // parts).transpose(1, 0, 2)
    for _ in range(rounds):
        counts, sums = _totals(used, codebooks)
        codebooks = np.where(counts[..., None] > 0, sums // np.maximum(counts, 1)[..., None], codebooks)
    others = rows.filter(~F.coalesce(fits, F.lit(False))).selectExpr(
        "vec_id", "label", "CAST(NULL AS binary) AS code", "CAST(NULL AS bigint) AS error")
    return CompressedVectors(_encoded(used, codebooks).union(others), codebooks)
