"""Vector codes compared with a plain search of all entries."""

from __future__ import annotations

import math

import numpy as np

from shoplens.llm.vector_codes import compress_vectors, nearest_entries


def plain_codes(vectors: dict[int, list[float]], parts: int, entries: int, rounds: int):
    """vec_id -> (code, error), and the codebooks, with every distance computed."""
    ids = sorted(vectors)
    rows = np.array([[math.floor(4096 * x) for x in vectors[i]] for i in ids]).reshape(len(ids), parts, -1)
    books = rows[:entries].transpose(1, 0, 2).copy()
    for step in range(rounds + 1):
        far = ((rows[:, :, None] - books[None]) ** 2).sum(3)
        near = far.argmin(2)
        if step < rounds:
            for p in range(parts):
                for e in set(near[:, p].tolist()):
                    some = rows[near[:, p] == e, p]
                    books[p, e] = some.sum(0) // len(some)
    return {i: (bytes(near[k].tolist()), int(far[k].min(1).sum())) for k, i in enumerate(ids)}, books


def test_nearest_entry_of_ties_is_the_first():
    rng = np.random.default_rng(1)
    for _ in range(200):
        entries, rows = rng.integers(-3, 4, (rng.integers(1, 12), 3)), rng.integers(-4, 5, (50, 3))
        far = ((rows[:, None] - entries) ** 2).sum(2)
        index, distance = nearest_entries(rows, entries)
        assert (index == far.argmin(1)).all() and (distance == far.min(1)).all()


def test_codes_equal_a_full_search(spark):
    """Made-up vectors with repeated, unusable, odd-length and very large ones among them."""
    rng = np.random.default_rng(2)
    good = {i: rng.normal(size=12).astype(np.float32).astype(float).tolist() for i in range(5, 300)}
    good |= {i: good[9] for i in range(300, 340)}
    odd = {0: None, 1: [1.0, None] * 6, 2: [float("nan")] * 12, 3: [float("inf")] * 12, 4: []}
    strange = {400: [1.0] * 4, 401: [1e20] * 12}
    table = spark.createDataFrame([(i, v, i % 3 or None, "c") for i, v in (good | odd | strange).items()],
                                  "vec_id long, embedding array<double>, label int, code string").repartition(5)
    found = compress_vectors(table, parts=4, entries=10, rounds=3)
    want, books = plain_codes(good, 4, 10, 3)
    assert (found.codebooks == books).all()
    got = {r.vec_id: (r.code and bytes(r.code), r.error) for r in found.codes.collect()}
    assert got == want | {400: (None, None), 401: (None, None)}


def test_few_and_no_vectors(spark):
    table = spark.createDataFrame([(1, [0.5, 1.0], 1), (1, [0.5, 2.0], None)], "vec_id long, embedding array<float>, label int")
    found = compress_vectors(table, parts=2)
    assert sorted((bytes(r.code), r.error) for r in found.codes.collect()) == [(b"\x00\x00", 0), (b"\x00\x01", 0)]
    none = compress_vectors(table.limit(0), parts=2)
    assert none.codes.count() == 0 and none.codebooks.size == 0
