"""Exact global ranks, exact percentiles and equal-width histograms without a single-task window.

An unpartitioned window (row_number over an ORDER BY with no PARTITION BY)
sends every row to one task. Instead, the ordering key is cut into buckets at
fixed boundaries taken from a small sorted sample (at most a few thousand
keys reach the driver). Each row's bucket is a pure function of its key, found
by a binary search over the boundaries, so recomputing a lost partition gives
the same answer. Rows are numbered inside their (group, bucket) by a window,
and a tiny table of running bucket counts, broadcast, turns that number into
the exact rank. The ordering key must be total (end it with a unique id) for
ranks to be repeatable; a key value shared by a third of the rows is still
split across buckets by the id. Percentiles first count equal values, so a
frequent value is one row there. Every input size takes the same path.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SAMPLES_PER_BUCKET = 20


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint `df` into the shared checkpoint folder, cutting its lineage; unchanged when none is set.

    Used where one input feeds several jobs (a count, a sample, the final
    plan), so that its lineage runs once. The checkpoint is a reliable one,
    written where every executor can read it, so a lost executor costs nothing.
    """
    if df.sparkSession.sparkContext.getCheckpointDir():
        return df.checkpoint(eager=True)
    return df


def _bucket_expr(key: Column, bounds: list[Column]) -> Column:
    """Number of boundaries at or below `key` (0..len(bounds)), by binary search."""
    def search(lo: int, hi: int) -> Column:
        if lo == hi:
            return F.lit(lo)
        mid = (lo + hi + 1) // 2
        return F.when(key >= bounds[mid - 1], search(mid, hi)).otherwise(search(lo, mid - 1))

    return search(0, len(bounds))


def key_buckets(df: DataFrame, orderings: Sequence[Sequence[Column | str]], buckets: int | None = None,
                seed: int = 17) -> list[Column]:
    """One bucket expression per ordering, from boundaries of one bounded sample of `df`.

    Runs two small jobs whatever the number of orderings: a count, and a sample
    of about SAMPLES_PER_BUCKET rows per bucket collected to the driver. An
    input with fewer rows than buckets is sampled whole and gets fewer buckets.
    """
    key_sets = [[_c(c) for c in keys] for keys in orderings]
    nb = buckets or _partitions(df)
    named = df.select(*[k.alias(f"_k{j}_{i}") for j, keys in enumerate(key_sets) for i, k in enumerate(keys)])
    types = {f.name: f.dataType for f in named.schema.fields}
    fraction = min(1.0, nb * SAMPLES_PER_BUCKET / max(df.count(), 1))
    sample = [r.asDict() for r in named.sample(fraction=fraction, seed=seed).collect()]
    out = []
    for j, keys in enumerate(key_sets):
        cols = [f"_k{j}_{i}" for i in range(len(keys))]
        rows = sorted({tuple(r[c] for c in cols) for r in sample}, key=lambda t: tuple((v is not None, v) for v in t))
        cuts = dict.fromkeys(rows[(i * len(rows)) // nb] for i in range(1, nb)) if rows else {}
        bounds = [F.struct(*[F.lit(v).cast(types[c]).alias(f"_k{i}") for i, (v, c) in enumerate(zip(cut, cols))])
                  for cut in cuts]
        key = F.struct(*[k.alias(f"_k{i}") for i, k in enumerate(keys)])
        out.append(_bucket_expr(key, bounds))
    return out


def _add_offsets(rows: DataFrame, by: Sequence[str], size: Column, counted: DataFrame | None = None) -> DataFrame:
    """Add `_off`, the summed size of the group's earlier buckets (`_bk`), and `_n`, that of the whole group.

    Sizes come from `counted`, a table with the same groups and buckets that is cheaper to read, if there is one.
    """
    keys = [*by, "_bk"]
    own = Window.partitionBy(*by)
    before = own.orderBy("_bk").rowsBetween(Window.unboundedPreceding, -1)
    sizes = (rows if counted is None else counted).groupBy(*keys).agg(size.alias("_size"))
    offsets = sizes.select(*[F.col(c).alias(f"_of_{c}") for c in keys],
                           F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_off"),
                           F.sum("_size").over(own).alias("_n"))
    # One row per (group, bucket) present: at most groups x buckets. A NULL group is a group too.
    match = [F.col(c).eqNullSafe(F.col(f"_of_{c}")) for c in keys]
    return rows.join(F.broadcast(offsets), match).drop(*[f"_of_{c}" for c in keys])


def _rank_in_buckets(df: DataFrame, keys: list[Column], bucket: Column, by: Sequence[str], rank_col: str,
                     stored: DataFrame) -> DataFrame:
    """Rank the rows of `df`; the buckets are counted in `stored`, the same rows without the ranks added so far."""
    within = Window.partitionBy(*by, "_bk").orderBy(*keys)
    placed = _add_offsets(df.withColumn("_bk", bucket), by, F.count(F.lit(1)), stored.withColumn("_bk", bucket))
    ranked = placed.withColumn(rank_col, (F.col("_off") + F.row_number().over(within)).cast("bigint"))
    return ranked.drop("_bk", "_off", "_n")


def global_ranks(df: DataFrame, orderings: dict[str, Sequence[Column | str]], by: Sequence[str] = (),
                 partitions: int | None = None) -> DataFrame:
    """Add one rank column per ordering (name -> ascending, non-NULL key expressions), within `by` groups.

    Each rank equals row_number() over (partition by `by` order by the keys).
    All orderings share one count and one sample.
    """
    key_lists = {name: [_c(c) for c in keys] for name, keys in orderings.items()}
    out = df = materialize(df)
    for (name, keys), bucket in zip(key_lists.items(), key_buckets(df, list(key_lists.values()), partitions)):
        out = _rank_in_buckets(out, keys, bucket, by, name, df)
    return out


def global_rank(df: DataFrame, order_by: Sequence[Column | str], by: Sequence[str] = (),
                rank_col: str = "rank", partitions: int | None = None) -> DataFrame:
    """Add the 1-based position of each row in `order_by` order (within each `by` group).

    Equivalent to row_number() over (partition by `by` order by `order_by`).
    `order_by` holds ascending, non-NULL key expressions (negate a number to
    sort it descending).
    """
    return global_ranks(df, {rank_col: order_by}, by, partitions)


def attach_globals(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Add the columns of a one-row DataFrame to every row, as scalar subqueries.

    Each value is computed once and inlined into the plan, so no join is needed.
    """
    return df.select("*", *[one_row.select(c).scalar().alias(c) for c in one_row.columns])


def _lerp(lo: Column, hi: Column, t: Column) -> Column:
    """Linear interpolation in the form used by NumPy, exact at both ends."""
    return F.when(t < 0.5, lo + (hi - lo) * t).otherwise(hi - (hi - lo) * (F.lit(1.0) - t))


def exact_percentiles(df: DataFrame, value: str, probs: Sequence[float], by: Sequence[str] = (),
                      names: Sequence[str] | None = None) -> DataFrame:
    """Percentiles of `value` by linear interpolation between order statistics.

    Position p*(n-1) (from 0) of the sorted non-NULL values, per `by` group.
    One row per group with one double column per probability.

    Equal values are counted first, map-side, so a value that many rows share
    is one row from there on. Running counts then give each distinct value the
    range of positions that it fills.
    """
    names = list(names or [f"p{int(round(p * 100))}" for p in probs])
    values = df.select(*by, F.col(value).cast("double").alias("_v")).filter(F.col("_v").isNotNull())
    counts = materialize(values.groupBy(*by, "_v").agg(F.count(F.lit(1)).alias("_c")))
    bucketed = counts.withColumn("_bk", key_buckets(counts, [["_v"]])[0])
    upto = Window.partitionBy(*by, "_bk").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    placed = _add_offsets(bucketed, by, F.sum("_c")).withColumn("_last", F.col("_off") + F.sum("_c").over(upto))

    def value_at(position: Column) -> Column:
        return F.max(F.when((F.col("_last") - F.col("_c") < position) & (position <= F.col("_last")), F.col("_v")))

    aggs = []
    for i, p in enumerate(probs):
        h = F.lit(float(p)) * (F.col("_n") - 1)
        aggs += [value_at(F.floor(h) + 1).alias(f"_lo{i}"), value_at(F.ceil(h) + 1).alias(f"_hi{i}"),
                 F.max(h - F.floor(h)).alias(f"_t{i}")]
    return placed.groupBy(*by).agg(*aggs).select(
        *by, *[_lerp(F.col(f"_lo{i}"), F.col(f"_hi{i}"), F.col(f"_t{i}")).alias(name) for i, name in enumerate(names)])


def equal_width_histogram(df: DataFrame, value: str, bins: int, by: Sequence[str] = ()) -> DataFrame:
    """Equal-width bin counts between the minimum and maximum of `value`, per `by` group.

    Bin i (1..bins) covers [lower, upper); the last bin also holds the maximum.
    Empty bins are listed with n 0. A group whose minimum equals its maximum has
    one bin holding every value. NULL values are left out.
    """
    vals = df.select(*by, F.col(value).cast("double").alias("_v")).filter(F.col("_v").isNotNull())
    bounds = vals.groupBy(*by).agg(F.min("_v").alias("_lo"), F.max("_v").alias("_hi"))
    bounds = bounds.withColumn("_bins", F.when(F.col("_hi") > F.col("_lo"), F.lit(bins)).otherwise(F.lit(1)))
    width = (F.col("_hi") - F.col("_lo")) / F.col("_bins")

    def edge(i: Column) -> Column:
        return F.col("_lo") + (i - 1) * width

    # Bounds hold one row per group; broadcast them to the values.
    tagged = vals.join(F.broadcast(bounds), list(by)) if by else attach_globals(vals, bounds)
    raw = F.when(F.col("_hi") > F.col("_lo"), F.floor((F.col("_v") - F.col("_lo")) / width) + 1).otherwise(1)
    guess = F.least(F.greatest(raw, F.lit(1)), F.col("_bins")).cast("int")
    tagged = tagged.withColumn("_b", guess)
    # Move a value whose float division landed one bin off back to the bin whose edges hold it.
    tagged = tagged.withColumn(
        "_b",
        F.when((F.col("_b") > 1) & (F.col("_v") < edge(F.col("_b"))), F.col("_b") - 1)
        .when((F.col("_b") < F.col("_bins")) & (F.col("_v") >= edge(F.col("_b") + 1)), F.col("_b") + 1)
        .otherwise(F.col("_b")),
    )
    counts = tagged.groupBy(*by, "_b").agg(F.count(F.lit(1)).alias("n"))
    grid = bounds.select(*by, "_lo", "_hi", "_bins", F.explode(F.sequence(F.lit(1), F.col("_bins"))).alias("_b"))
    out = grid.join(counts, [*by, "_b"], "left")
    return out.select(
        *by,
        F.col("_b").cast("int").alias("bin"),
        edge(F.col("_b")).alias("lower"),
        F.when(F.col("_b") == F.col("_bins"), F.col("_hi")).otherwise(edge(F.col("_b") + 1)).alias("upper"),
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
    )


def equal_width_histogram_sql(values_sql: str, bins: int) -> str:
    """DuckDB form of equal_width_histogram over a query with one column x, used to test the jobs.

    Each value is matched to the bin whose edges hold it by a range join, which
    is the definition itself rather than a division.
    """
    return f"""
WITH v AS (SELECT CAST(x AS DOUBLE) AS x FROM ({values_sql}) WHERE x IS NOT NULL),
b AS (SELECT MIN(x) AS lo, MAX(x) AS hi, CASE WHEN MAX(x) > MIN(x) THEN {bins} ELSE 1 END AS nb
      FROM v HAVING COUNT(*) > 0),
k AS (SELECT r.i, b.nb, b.lo + (r.i - 1) * ((b.hi - b.lo) / b.nb) AS lower,
             CASE WHEN r.i = b.nb THEN b.hi ELSE b.lo + r.i * ((b.hi - b.lo) / b.nb) END AS upper
      FROM b, range(1, {bins} + 1) r(i) WHERE r.i <= b.nb)
SELECT CAST(k.i AS INTEGER) AS bin, k.lower, k.upper, COUNT(v.x) AS n
FROM k LEFT JOIN v ON v.x >= k.lower AND (v.x < k.upper OR (k.i = k.nb AND v.x <= k.upper))
GROUP BY k.i, k.lower, k.upper
"""
