"""Uniform shuffle of a table into shards of exactly equal sizes.

How many rows each source partition sends to each shard is drawn first, as a
matrix with the distribution that a uniform shuffle has (multivariate
hypergeometric). Rows are then permuted inside their partition, cut into
pieces of the drawn sizes, exchanged, and permuted again inside their shard.
The matrix is all that the driver sees.
"""

from __future__ import annotations

import json

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.columns import with_any_columns
from shoplens.llm.storage import written

# Source partitions are folded into this many lanes at most, which bounds the matrix.
LANES = 4096
# Shards longer than this are permuted in slices, so that no task orders more rows.
SLICE_ROWS = 1_000_000


def hypergeometric(rng: np.random.Generator, good: int, bad: int, draws: int) -> int:
    """How many of `draws` rows taken without replacement come from the `good` ones, at any size.

    Every row is taken with probability draws / rows, independently. What is
    then missing is drawn from the rows left, and what is too much is drawn
    back from those taken; either is about the square root of the former draw.
    """
    taken, sign = 0, 1
    while draws > 0:
        share = draws / (good + bad)
        some, others = int(rng.binomial(good, share)), int(rng.binomial(bad, share))
        taken += sign * some
        if some + others <= draws:
            good, bad, draws = good - some, bad - others, draws - some - others
        else:
            good, bad, draws, sign = some, others, some + others - draws, -sign
    return taken


def communication_matrix(lane_rows: dict[int, int], shards: int, seed: int) -> dict[int, list[int]]:
    """Rows that each lane sends to each shard; shard totals differ by one at most."""
    rng = np.random.default_rng(seed)
    total = sum(lane_rows.values())
    free = [total // shards + (s < total % shards) for s in range(shards)]
    matrix = {}
    for lane in sorted(lane_rows):
        left, later, row = lane_rows[lane], sum(free), []
        for s in range(shards):
            later -= free[s]
            row.append(hypergeometric(rng, free[s], later, left))
            left -= row[s]
        free = [f - r for f, r in zip(free, row)]
        matrix[lane] = row
    return matrix


def shuffle_into_shards(df: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Add `shard` (0 to shards - 1) and `slot` (the row's place in its shard, gapless from 0) to every row.

    Every row is placed on its own, whatever it holds: NULLs, equal rows and
    repeated keys need no care. Shard sizes differ by one at most; an empty
    table gives an empty result. The rows are written once to shared storage,
    which fixes their partitions and their order. Existing columns called
    `shard` or `slot` are replaced.
    """
    return with_any_columns(df.drop("shard", "slot"), [], lambda own: _dealt(own, shards, seed))


def _dealt(df: DataFrame, shards: int, seed: int) -> DataFrame:
    spark = df.sparkSession
    rows = written(df.withColumn("_row", F.monotonically_increasing_id()), "shards")
    rows = rows.withColumn("_lane", F.pmod(F.shiftright("_row", 33), F.lit(LANES)).cast("int"))
    sizes = {r["_lane"]: r["count"] for r in rows.groupBy("_lane").count().collect()}
    matrix = communication_matrix(sizes, shards, seed)
    cuts = json.dumps([{"_lane": lane, "_ends": np.cumsum(row).tolist()} for lane, row in matrix.items()])
    lanes = spark.range(1).select(F.inline(F.from_json(F.lit(cuts), "array<struct<_lane:int,_ends:array<bigint>>>")))
    permuted = Window.partitionBy("_lane").orderBy(F.xxhash64(F.lit(seed), "_row"), "_row")
    # One row of `shards` numbers for each lane: LANES rows at most.
    dealt = rows.withColumn("_place", F.row_number().over(permuted)).join(F.broadcast(lanes), "_lane")
    dealt = dealt.withColumn("shard", F.size(F.filter("_ends", lambda end: end < F.col("_place"))))
    slices = max(1, -(-sum(sizes.values()) // (shards * SLICE_ROWS)))
    dealt = dealt.withColumn("_slice", F.pmod(F.xxhash64(F.lit(seed + 1), "_row"), F.lit(slices)))
    before = Window.partitionBy("shard").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = dealt.groupBy("shard", "_slice").count()
    offsets = offsets.select("shard", "_slice", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    again = Window.partitionBy("shard", "_slice").orderBy(F.xxhash64(F.lit(seed + 2), "_row"), "_row")
    placed = dealt.withColumn("_in_slice", F.row_number().over(again) - 1).join(offsets, ["shard", "_slice"])
    placed = placed.withColumn("slot", F.col("_before") + F.col("_in_slice"))
    return placed.select(*[c for c in rows.columns if c not in ("_row", "_lane")], "shard", "slot")
