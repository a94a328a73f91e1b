"""Products bought together or one after the other, in sets and sequences of any length.

Both searches run on Spark's own miners, which deal the products over the
cluster and grow patterns only from those that are frequent already.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth, PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.operators.ranking import attach_globals, materialize

MIN_BUNDLE_ORDERS = 3
MIN_SHARE_PERCENT = 1
# Baskets that one task searches for sets: what it holds of them doesn't grow with their number.
BASKETS_IN_TASK = 100_000
# Longer than any customer's number of orders: lengths are limited by frequency alone.
NO_LIMIT = 2**31 - 1


def _support(least: int, total: int) -> float:
    """The share that stands for `least` of `total`, half a unit below it so that rounding can't miss it."""
    return max(least - 0.5, 0.0) / max(total, 1)


def product_bundles(lines: DataFrame, min_orders: int = MIN_BUNDLE_ORDERS, min_size: int = 3) -> DataFrame:
    """Sets of `min_size` or more products that at least `min_orders` orders contain, with support and lift.

    An order's products are those of its lines with a positive quantity. A set is
    left out if one more product is in all of its orders: then the larger set says it all.
    """
    bought = lines.filter("quantity > 0 AND product_id IS NOT NULL").groupBy("order_id").agg(F.collect_set("product_id").alias("items"))
    baskets = materialize(bought)
    total = baskets.agg(F.count(F.lit(1)).alias("_total"))
    buyers = baskets.select(F.explode("items").alias("_product")).groupBy("_product").agg(F.count(F.lit(1)).alias("_orders"))
    # Smaller baskets hold no set of that size.
    large = baskets.filter(F.size("items") >= min_size)
    n = large.count()
    parts = max(lines.sparkSession.sparkContext.defaultParallelism, -(-n // BASKETS_IN_TASK))
    search = FPGrowth(itemsCol="items", minSupport=_support(min_orders, n), numPartitions=parts)
    found = search.fit(large.repartition(parts)).freqItemsets
    sets = materialize(found.filter(F.size("items") >= min_size).select(F.array_sort("items").alias("products"), F.col("freq").alias("orders")))

    # Every set without one of its products: if that has the same orders, it is contained in the larger one.
    smaller = sets.select(F.explode(F.transform("products", lambda p: F.array_remove("products", p))).alias("products"), "orders").distinct()
    closed = sets.join(smaller, ["products", "orders"], "left_anti")
    shares = closed.select("products", "orders", F.explode("products").alias("_product")).join(buyers, "_product")
    shares = attach_globals(shares, total)
    return shares.groupBy("products", "orders").agg(
        (F.col("orders") / F.max("_total")).alias("support"),
        (F.col("orders") / F.max("_total") / F.product(F.col("_orders") / F.col("_total"))).alias("lift"))


def purchase_sequences(purchases: DataFrame, min_percent: int = MIN_SHARE_PERCENT) -> DataFrame:
    """Sequences of two or more products that at least `min_percent` percent of the buyers followed.

    A customer follows a sequence by buying its products in that order, each later
    than the one before; other purchases may lie between. Confidence is the share of those who
    followed the sequence without its last product.
    """
    steps = purchases.filter(F.col("customer_id").isNotNull()).groupBy("customer_id", "order_date").agg(
        F.collect_set("product_id").alias("_items"))
    paths = materialize(steps.groupBy("customer_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("order_date", "_items"))), lambda s: s["_items"]).alias("sequence")))
    n = paths.count()
    found = PrefixSpan(minSupport=_support(-(-n * min_percent // 100), n), maxPatternLength=NO_LIMIT).findFrequentSequentialPatterns(paths)
    # Products bought at the same time don't follow one another.
    single = materialize(found.filter(F.forall("sequence", lambda s: F.size(s) == 1)).select(
        F.flatten("sequence").alias("products"), F.col("freq").alias("customers")))
    before = single.select(F.col("products").alias("_before"), F.col("customers").alias("_earlier"))
    longer = single.filter(F.size("products") > 1).withColumn("_before", F.slice("products", 1, F.size("products") - 1))
    return longer.join(before, "_before").select(
        "products", "customers", (F.col("customers") / F.lit(n)).alias("share"), (F.col("customers") / F.col("_earlier")).alias("confidence"))
