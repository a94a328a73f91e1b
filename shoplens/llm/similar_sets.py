"""Near-duplicate documents: an exact Jaccard join of word-shingle sets, by a method for each size of set.

Documents with the same set are one node from the start. Small sets list their
subsets of just the size that a link needs in common, so two of them link
exactly where a subset is equal. Large sets go through inverted lists: sets
that link must share several of the shingles that come first in a common order
(rare ones first), so only those are listed, and a set that meets others in too
few lists is left out. How many they need follows from the sizes of the sets in
the lists: the closer, the more, so variants of one text that each differ too
much never come to be compared. Where the cheaper method changes is computed
from the sizes found.

Lists of similar documents can be long. They are not paired off: every set is
compared with a few members of its lists, links merge groups, and lists are
gone through again, with other members chosen, for what is in different groups
still. The last time compares all such pairs, so no link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.components import connected_components
from shoplens.llm.storage import ship_package, written
from shoplens.llm.words import SPACED, blocks, find_words, mix, sequence_hashes, small_batches
from shoplens.llm.workers import returns_memory

WORDS = 5
# Shingles whose frequency is known when lists are made, the most frequent of all documents. More only saves time.
FREQUENT = 100_000
# Times that every set is compared with some chosen members of its lists, and how many.
ROUNDS = 1
CHOSEN = 8
# No set larger than this is worth its number of subsets.
LARGEST_LIGHT = 14


def common_needed(n: int, m: int) -> int:
    """The smallest intersection of sets of n and m shingles with a Jaccard similarity of at least 0.8."""
    return -(-4 * (n + m) // 9)


def _may_link(n: Column, m: Column) -> Column:
    return F.least(n, m) * 5 >= F.greatest(n, m) * 4


def _partners(n: int, most: int) -> range:
    """Sizes up to `most` of sets that can link with one of n shingles."""
    return range(-(-4 * n // 5), min(5 * n // 4, most) + 1)


def subset_keys(n: int, most: int) -> int:
    """How many subsets a set of n shingles lists when sets of up to `most` shingles do so."""
    return sum(comb(n, common_needed(n, m)) for m in _partners(n, most))


def light_boundary(sizes: dict[int, int]) -> int:
    """The largest set size handled by subsets, the one with the lowest cost in rows.

    `sizes` counts sets by size. A set in inverted lists costs its listed
    shingles and, for being compared, all its shingles once.
    """
    def cost(most: int) -> int:
        return sum(count * (subset_keys(n, most) if n <= most else n // 5 + 2 + n) for n, count in sizes.items())

    return min(range(LARGEST_LIGHT + 1), key=cost)


def shingle_sets(texts: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """Row number and sorted distinct shingle hashes of every text; fewer than five words make one shingle."""
    for block in blocks(texts):
        words = find_words(block, SPACED)
        hashes = sequence_hashes(words.hashes, WORDS)
        for i, (a, b) in enumerate(zip(words.rows.tolist(), words.rows[1:].tolist())):
            own = hashes[a:b - WORDS + 1] if b - a >= WORDS else sequence_hashes(words.hashes[a:b], b - a) if b > a else hashes[:0]
            own = np.sort(own)
            yield block.first + i, own[np.r_[True, own[1:] != own[:-1]]] if len(own) else own


def _node(own: np.ndarray) -> int:
    """One number for a whole set, as a signed 64-bit integer."""
    return int(mix(np.array([own.sum(dtype=np.uint64) + np.uint64(len(own))]))[0].astype(np.int64))


@returns_memory
def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each document (its set size and node), and rows for shingles found often."""
    for batch in small_batches(batches):
        rows, distinct = [], {}
        for _, own in shingle_sets(batch.column(1)):
            node = _node(own) if len(own) else None
            rows.append((len(own), node))
            distinct.setdefault(node, own)
        shingles, times = np.unique(np.concatenate([*distinct.values(), np.zeros(0, np.uint64)]), return_counts=True)
        often = times >= max(3, len(distinct) // 1000)
        n = int(often.sum())
        yield pa.RecordBatch.from_arrays([
            pa.concat_arrays([batch.column(0), pa.nulls(n, batch.column(0).type)]),
            pa.array([r[0] for r in rows] + [None] * n, pa.int64()), pa.array([r[1] for r in rows] + [None] * n, pa.int64()),
            pa.concat_arrays([pa.nulls(len(rows), pa.int64()), pa.array(shingles[often].view(np.int64))]),
            pa.concat_arrays([pa.nulls(len(rows), pa.int64()), pa.array(times[often].astype(np.int64))])],
            ["doc_id", "n_shingles", "node", "shingle", "times"])


def _listed(n: int) -> int:
    """How many shingles a set of n lists: the most that it can lack of one that it links to, and some more."""
    return n // 5 + 1 + n // 20


def _lists(light: int, frequent: np.ndarray, ranks: np.ndarray):
    """A function that lists the shingles (and small sets' subsets) of each distinct set of a task."""
    def listed(own: np.ndarray) -> np.ndarray:
        at = np.searchsorted(frequent, own)
        at[at == len(frequent)] = 0
        rank = np.where(frequent[at] == own, ranks[at], 0) if len(frequent) else np.zeros(len(own), np.int64)
        return own[np.argsort(rank, kind="stable")[:_listed(len(own))]]

    @returns_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in small_batches(batches):
            keys, nodes, sizes, smaller = [], [], [], []
            for _, own in shingle_sets(batch.column(0)):
                n = len(own)
                if not n or (node := _node(own)) in seen:
                    continue
                seen.add(node)
                if n <= light:
                    for m in _partners(n, light):
                        low, high = min(n, m), max(n, m)
                        some = np.array(list(combinations(own.tolist(), common_needed(n, m))), np.uint64)
                        key = mix(mix(some).sum(axis=1, dtype=np.uint64) + np.uint64(low * 64 + high))
                        keys.append(key)
                        smaller.append(np.full(len(key), low, np.int32))
                        nodes.append(node)
                        sizes.append(n)
                if 5 * n // 4 > light:
                    keys.append(listed(own))
                    smaller.append(np.zeros(len(keys[-1]), np.int32))
                    nodes.append(node)
                    sizes.append(n)
            if keys:
                each = [len(k) for k in keys]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(keys).view(np.int64)), pa.array(np.repeat(np.array(nodes, np.int64), each)),
                     pa.array(np.repeat(np.array(sizes, np.int32), each)), pa.array(np.concatenate(smaller))],
                    ["key", "node", "n", "low"])

    return run


@returns_memory
def _pack_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The node and the whole set of each text, as bytes."""
    for batch in small_batches(batches):
        rows = [(_node(own), own.tobytes()) for _, own in shingle_sets(batch.column(0)) if len(own)]
        yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int64()),
                                          pa.array([r[1] for r in rows], pa.binary())], ["node", "shingles"])


@returns_memory
def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Those pairs (a, b) whose sets are similar enough."""
    for batch in batches:
        keep = []
        for x, y in zip(batch.column(2), batch.column(3)):
            x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
            both = len(x) + len(y) - len(np.union1d(x, y))
            keep.append(100 * both >= 80 * (len(x) + len(y) - both))
        yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))


def _lists_needed(n: Column, m: Column) -> Column:
    """Lists that linked sets of n and m shingles share at least.

    They have 4 (n + m) / 9 shingles in common, of which the larger set, of N,
    leaves at most 3 (N + 1) / 4 unlisted. It falls as n and m move apart.
    """
    return F.greatest(F.lit(1), F.floor((16 * (n + m) - 27 * F.greatest(n, m) + 8) / 36))


def _meeting(lists: DataFrame) -> DataFrame:
    """Rows of lists that hold different groups, of sets that have as many such lists as a link needs.

    Adds `need`, the fewest lists that a link of the set needs, and `alone`, how
    many of its listed shingles no other group has.
    """
    own, of_set, n = Window.partitionBy("key"), Window.partitionBy("node"), F.col("n")
    met = lists.withColumns({"_a": F.min("group").over(own), "_b": F.max("group").over(own),
                             "_low": F.min("n").over(own), "_high": F.max("n").over(own)}).filter("_a <> _b")
    # The sizes of partners that this list can have are between these two.
    low, high = F.greatest("_low", F.ceil(4 * n / 5)), F.least("_high", F.floor(5 * n / 4))
    met = met.withColumn("_need", F.least(_lists_needed(n, low), _lists_needed(n, high)))
    # A partner that needs t lists is in t lists, none of which asks for more than t.
    met = met.withColumn("_lists", F.count("*").over(of_set.orderBy("_need")))
    met = met.withColumns({"_most": F.max(F.when(F.col("_lists") >= F.col("_need"), F.col("_need"))).over(of_set),
                           "need": F.min("_need").over(of_set),
                           "alone": F.floor(n / 5) + F.floor(n / 20) + 1 - F.count("*").over(of_set)})
    return met.filter("_need <= _most").select("key", "node", "n", "group", "need", "alone")


def _with_groups(lists: DataFrame, components: DataFrame) -> DataFrame:
    """Set `group` to the component of each node by the links known so far."""
    return lists.select("key", "node", "n").join(components, "node", "left").select(
        "key", "node", "n", F.coalesce("component", "node").alias("group"))


def _chosen_pairs(lists: DataFrame, turn: int) -> DataFrame:
    """Pairs (a, b) of each set with CHOSEN others of other groups, at most, taken from its lists.

    Half of them are those with the fewest shingles of their own, to which the
    variants of a text are closest; hashes choose the others.
    """
    own = Window.partitionBy("key")
    hashes = [F.struct((F.col("alone") if i % 2 else F.lit(0)).alias("alone"),
                       F.xxhash64("node", F.lit(turn * CHOSEN + i)).alias("by"), "node", "n", "group") for i in range(CHOSEN)]
    met = lists.withColumns({f"_{i}": F.min(h).over(own) for i, h in enumerate(hashes)})
    least = [F.min(F.when((F.col(f"_{i}.group") != F.col("group")) & _may_link(F.col("n"), F.col(f"_{i}.n")), F.col(f"_{i}")))
             for i in range(CHOSEN)]
    chosen = met.groupBy("node").agg(*[x.alias(f"_{i}") for i, x in enumerate(least)])
    pairs = chosen.select("node", F.explode(F.array_distinct(F.array(*[f"_{i}.node" for i in range(CHOSEN)]))).alias("other"))
    return pairs.filter("other IS NOT NULL").select(
        F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b")).distinct()


def _all_pairs(lists: DataFrame) -> DataFrame:
    """All pairs (a, b) of sets in different groups that can share as many lists as a link needs.

    Such sets also meet in one of the lists that are left when each set gives up
    its longest ones, all but one of the number needed. In the shortest list that
    they share, all the others needed are still to come for both. Pairs are made only there
    or where that could be the case, so sets that meet by a common phrase alone make none.
    """
    sized = lists.withColumn("_size", F.count("*").over(Window.partitionBy("key")))
    longest = Window.partitionBy("node").orderBy(F.desc("_size"), "key")
    short = sized.withColumn("_rank", F.row_number().over(longest)).filter("_rank >= need").select("key", "node", "n", "group", "_rank")
    other = short.select("key", F.col("node").alias("b"), F.col("n").alias("_n"), F.col("group").alias("_g"), F.col("_rank").alias("_r"))
    # A list's rank is the number of the set's lists from it on, in the order that all sets share.
    to_come = F.least(short["_rank"], other["_r"]) >= _lists_needed(short["n"], other["_n"])
    pairs = short.join(other, (short["key"] == other["key"]) & (short["node"] < other["b"]) & (short["group"] != other["_g"])
                       & _may_link(short["n"], other["_n"]) & to_come)
    return pairs.select(F.col("node").alias("a"), "b").distinct()


def _enough_shared(pairs: DataFrame, lists: DataFrame) -> DataFrame:
    """Those pairs that share as many lists as a link needs."""
    keys = lists.groupBy("node").agg(F.collect_list("key").alias("keys"), F.first("n").alias("n"))
    for end in ("a", "b"):
        pairs = pairs.join(keys.select(F.col("node").alias(end), F.col("keys").alias(f"_{end}"), F.col("n").alias(f"_n{end}")), end)
    return pairs.filter(F.size(F.array_intersect("_a", "_b")) >= _lists_needed(F.col("_na"), F.col("_nb"))).select("a", "b")


def _compare(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The similar ones of distinct pairs (a, b)."""
    for end in ("a", "b"):
        pairs = pairs.join(sets.select(F.col("node").alias(end), F.col("shingles").alias(f"_{end}")), end)
    return pairs.select("a", "b", "_a", "_b").mapInArrow(_verify, "a bigint, b bigint")


def similar_groups(docs: DataFrame) -> DataFrame:
    """Group documents whose sets of 5-word shingles have a Jaccard similarity of at least 0.8, directly or by others.

    Takes doc_id and text (A-Z is lower-cased; other columns are ignored) and
    returns a row for each row: doc_id, n_shingles (size of its set) and
    component_id (smallest doc_id of its group). NULL and wordless texts have no
    shingles and form groups of their own. Rows with equal texts are always one
    group, whatever their doc_id; NULL doc_ids are passed over for component_id.
    """
    ship_package(docs.sparkSession)
    docs = docs.select("doc_id", "text")
    kind = dict(docs.dtypes)["doc_id"]
    found = written(docs.mapInArrow(
        _describe, f"doc_id {kind}, n_shingles bigint, node bigint, shingle bigint, times bigint"), "shingle-sets")
    described = found.filter("n_shingles IS NOT NULL").select("doc_id", "n_shingles", "node")
    # At most FREQUENT pairs of numbers reach the driver.
    often = found.filter("shingle IS NOT NULL").groupBy("shingle").agg(F.sum("times").alias("times"))
    often = often.orderBy(F.desc("times"), "shingle").limit(FREQUENT).toArrow()
    frequent, ranks = often["shingle"].to_numpy().view(np.uint64), often["times"].to_numpy()
    order = np.argsort(frequent)
    sizes = described.filter(F.col("n_shingles").between(1, 2 * LARGEST_LIGHT)).groupBy("n_shingles").count().collect()
    light = light_boundary({r[0]: r[1] for r in sizes})

    made = docs.select("text").mapInArrow(
        _lists(light, frequent[order], ranks[order]), "key bigint, node bigint, n int, low int")
    same_key = Window.partitionBy("key", "low")
    shared = made.withColumns({"_a": F.min("node").over(same_key), "_b": F.max("node").over(same_key)}).filter("_a <> _b")
    lists = written(shared.drop("_a", "_b").dropDuplicates(["key", "low", "node"]), "lists")

    # Sets with an equal subset link with each one of the smaller size there.
    subsets = lists.filter("low > 0")
    centre = F.min(F.when(F.col("n") == F.col("low"), F.col("node"))).over(same_key)
    links = written(subsets.select(F.col("node").alias("a"), centre.alias("b")).filter("a <> b").distinct(), "links")

    lists = written(_meeting(_meeting(lists.filter("low = 0").withColumn("group", F.col("node")))), "lists")
    wanted = described.join(lists.select("node").distinct(), "node", "left_semi")
    wanted = wanted.groupBy("node").agg(F.min("doc_id").alias("doc_id")).select("doc_id")
    sets = docs.join(wanted, "doc_id", "left_semi").select("text").mapInArrow(_pack_sets, "node bigint, shingles binary")
    sets = written(sets.dropDuplicates(["node"]), "sets")

    components = None
    for turn in range(ROUNDS + 1):
        if lists.isEmpty():
            break
        pairs = _chosen_pairs(lists, turn) if turn < ROUNDS else _all_pairs(lists)
        links = written(links.union(_compare(_enough_shared(pairs, lists), sets)), "links")
        components = connected_components(links)
        if turn < ROUNDS:
            lists = written(_meeting(_with_groups(lists, components)), "lists")

    if components is None:
        components = connected_components(links)
    named = described.filter("node IS NOT NULL").groupBy("node").agg(F.min("doc_id").alias("_least"))
    groups = named.join(components, "node", "left").withColumn("group", F.coalesce("component", "node"))
    least = groups.groupBy("group").agg(F.min("_least").alias("component_id"))
    groups = groups.join(least, "group").select("node", "component_id")
    return described.join(groups, "node", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
