"""Market baskets: product pairs bought together, association rules and category affinity.

Baskets are distinct (order, item) pairs, so repeated lines never add. Pairs
come from an equi self-join on the order with the residual condition a < b;
the pair counts are a plain count per pair after that, aggregated map-side.
The work is quadratic in the size of one basket, which is inherent to listing
pairs; adaptive execution splits a skewed order's join partition across tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.numbers import ratio_round
from shoplens.operators.ranking import attach_globals, materialize
from shoplens.operators.revenue import completed_orders

MIN_PAIR_ORDERS = 3
TOP_PAIRS = 25


def product_baskets(lines: DataFrame) -> DataFrame:
    """Distinct (order_id, item) over lines with positive quantity, any order status."""
    return lines.filter(F.col("quantity") > 0).select("order_id", F.col("product_id").alias("item")).distinct()


def category_baskets(lines: DataFrame, products: DataFrame, orders: DataFrame,
                     status: str | None = "completed") -> DataFrame:
    """Distinct (order_id, category) over positive lines of orders with the given status (None: any)."""
    heads = completed_orders(orders, status).select("order_id")
    cats = products.select("product_id", "category")
    return (
        lines.filter(F.col("quantity") > 0)
        .select("order_id", "product_id")
        .join(cats, "product_id")
        .join(heads, "order_id")
        .select("order_id", F.col("category").alias("item"))
        .distinct()
    )


def pair_counts(baskets: DataFrame) -> DataFrame:
    """Orders holding both items, for every pair item_a < item_b seen together."""
    a = baskets.select("order_id", F.col("item").alias("item_a"))
    b = baskets.select("order_id", F.col("item").alias("item_b"))
    return (
        a.join(b, "order_id")
        .filter(F.col("item_a") < F.col("item_b"))
        .groupBy("item_a", "item_b")
        .agg(F.count(F.lit(1)).alias("pair_orders"))
    )


def pair_rules(baskets: DataFrame, min_orders: int = 1, support_places: int = 5, lift_places: int = 4,
               confidence_places: int | None = 5) -> DataFrame:
    """Pair counts with item counts, the basket total, support, confidence and lift.

    Ratios are rounded half away from zero from the exact fractions. The
    baskets feed four plans (both pair sides, item counts, the total), so they
    are checkpointed once rather than rebuilt for each.
    """
    baskets = materialize(baskets)
    pairs = pair_counts(baskets).filter(F.col("pair_orders") >= min_orders)
    item_orders = baskets.groupBy("item").agg(F.count(F.lit(1)).alias("n"))
    total = baskets.agg(F.count_distinct("order_id").alias("total_orders"))
    out = (
        pairs.join(item_orders.select(F.col("item").alias("item_a"), F.col("n").alias("orders_a")), "item_a")
        .join(item_orders.select(F.col("item").alias("item_b"), F.col("n").alias("orders_b")), "item_b")
    )
    out = attach_globals(out, total)

    def product(a: str, b: str, kind: str) -> Column:
        """Counts multiplied in a type that billions of orders do not overflow."""
        return F.col(a).cast(kind) * F.col(b).cast(kind)

    cols = [
        "item_a", "item_b", "pair_orders", "orders_a", "orders_b", "total_orders",
        ratio_round("pair_orders", "total_orders", support_places, "up").alias("support"),
    ]
    if confidence_places is not None:
        cols.append(ratio_round("pair_orders", "orders_a", confidence_places, "up").alias("confidence_a_to_b"))
    cols += [
        ratio_round(product("pair_orders", "total_orders", "decimal(19,0)"), product("orders_a", "orders_b", "decimal(19,0)"),
                    lift_places, "up").alias("lift"),
        (product("pair_orders", "total_orders", "double") / product("orders_a", "orders_b", "double")).alias("_lift_exact"),
    ]
    return out.select(*cols)


def basket_pair_counts(lines: DataFrame) -> DataFrame:
    return pair_counts(product_baskets(lines)).select(
        F.col("item_a").alias("product_a"), F.col("item_b").alias("product_b"), "pair_orders")


def basket_rules(lines: DataFrame, min_orders: int = MIN_PAIR_ORDERS) -> DataFrame:
    """Support, confidence and lift of product pairs in at least min_orders baskets (keeps the exact lift)."""
    rules = pair_rules(product_baskets(lines), min_orders)
    return rules.withColumnsRenamed({"item_a": "product_a", "item_b": "product_b"})


BASKET_RULE_COLUMNS = ("product_a", "product_b", "pair_orders", "orders_a", "orders_b", "total_orders",
                       "support", "confidence_a_to_b", "lift")


def top_pairs(rules: DataFrame, products: DataFrame, n: int = TOP_PAIRS) -> DataFrame:
    """The n rules with the highest exact lift (ties by product ids), labelled with both products.

    Rank is the position in the cut; a pair with an unknown product drops out after it.
    """
    cut = rules.orderBy(F.col("_lift_exact").desc(), "product_a", "product_b").limit(n)
    # The window numbers only the n rows of the cut.
    order = Window.orderBy(F.col("_lift_exact").desc(), "product_a", "product_b")
    ranked = cut.withColumn("rank", F.row_number().over(order).cast("int"))
    pa = products.select(F.col("product_id").alias("product_a"), F.col("name").alias("name_a"),
                         F.col("category").alias("category_a"))
    pb = products.select(F.col("product_id").alias("product_b"), F.col("name").alias("name_b"),
                         F.col("category").alias("category_b"))
    # The broadcast side is the n rows of the cut, whatever the size of the product table.
    labelled = pa.join(F.broadcast(ranked), "product_a")
    return pb.join(F.broadcast(labelled), "product_b").select(
        "rank", "product_a", "name_a", "category_a", "product_b", "name_b", "category_b",
        "pair_orders", "support", "confidence_a_to_b", "lift",
    )


def category_affinity(lines: DataFrame, products: DataFrame, orders: DataFrame,
                      status: str | None = "completed") -> DataFrame:
    """Pairs of categories sharing an order: pair orders, basket total, support and lift (4 places)."""
    rules = pair_rules(category_baskets(lines, products, orders, status), 1, support_places=4, lift_places=4,
                       confidence_places=None)
    return rules.select(
        F.col("item_a").alias("cat_a"), F.col("item_b").alias("cat_b"), "pair_orders", "total_orders",
        "support", "lift",
    )


# DuckDB forms over the stored tables, used to test the jobs.
_BASKETS = "SELECT DISTINCT order_id, product_id FROM order_lines WHERE quantity > 0"

BASKET_PAIR_COUNTS_SQL = f"""
WITH b AS ({_BASKETS})
SELECT x.product_id AS product_a, y.product_id AS product_b, COUNT(*) AS pair_orders
FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id
GROUP BY 1, 2
"""

BASKET_RULES_SQL = f"""
WITH b AS ({_BASKETS}),
p AS (SELECT x.product_id AS a, y.product_id AS c, COUNT(*) AS n FROM b x JOIN b y
      ON x.order_id = y.order_id AND x.product_id < y.product_id GROUP BY 1, 2),
i AS (SELECT product_id, COUNT(*) AS n FROM b GROUP BY 1),
t AS (SELECT COUNT(DISTINCT order_id) AS n FROM b)
SELECT p.a AS product_a, p.c AS product_b, p.n AS pair_orders, ia.n AS orders_a, ib.n AS orders_b,
       t.n AS total_orders,
       CAST(((2 * p.n::HUGEINT * 100000 + t.n) // (2 * t.n)) AS DOUBLE) / 100000 AS support,
       CAST(((2 * p.n::HUGEINT * 100000 + ia.n) // (2 * ia.n)) AS DOUBLE) / 100000 AS confidence_a_to_b,
       CAST(((2 * p.n::HUGEINT * t.n * 10000 + ia.n * ib.n) // (2 * ia.n::HUGEINT * ib.n)) AS DOUBLE) / 10000
         AS lift
FROM p JOIN i ia ON ia.product_id = p.a JOIN i ib ON ib.product_id = p.c, t
WHERE p.n >= 3
"""

CATEGORY_AFFINITY_SQL = """
WITH b AS (
  SELECT DISTINCT l.order_id, pr.category AS cat
  FROM order_lines l JOIN shop_products pr ON l.product_id = pr.product_id
  JOIN shop_orders o ON o.order_id = l.order_id
  WHERE l.quantity > 0 AND o.status = 'completed'
),
p AS (SELECT x.cat AS a, y.cat AS c, COUNT(*) AS n FROM b x JOIN b y
      ON x.order_id = y.order_id AND x.cat < y.cat GROUP BY 1, 2),
i AS (SELECT cat, COUNT(*) AS n FROM b GROUP BY 1),
t AS (SELECT COUNT(DISTINCT order_id) AS n FROM b)
SELECT p.a AS cat_a, p.c AS cat_b, p.n AS pair_orders, t.n AS total_orders,
       CAST(((2 * p.n::HUGEINT * 10000 + t.n) // (2 * t.n)) AS DOUBLE) / 10000 AS support,
       CAST(((2 * p.n::HUGEINT * t.n * 10000 + ia.n * ib.n) // (2 * ia.n::HUGEINT * ib.n)) AS DOUBLE) / 10000
         AS lift
FROM p JOIN i ia ON ia.cat = p.a JOIN i ib ON ib.cat = p.c, t
"""

# The cut orders by the exact lift pair_orders * total_orders / (orders_a * orders_b), not the rounded one.
TOP_BASKET_PAIRS_SQL = f"""
WITH r AS (SELECT *, pair_orders::DOUBLE * total_orders / (orders_a * orders_b) AS exact_lift
           FROM ({BASKET_RULES_SQL})),
c AS (SELECT * FROM (SELECT *, ROW_NUMBER() OVER (ORDER BY exact_lift DESC, product_a, product_b) AS rank FROM r)
      WHERE rank <= {TOP_PAIRS})
SELECT CAST(c.rank AS INTEGER) AS rank, c.product_a, pa.name AS name_a, pa.category AS category_a,
       c.product_b, pb.name AS name_b, pb.category AS category_b, c.pair_orders, c.support,
       c.confidence_a_to_b, c.lift
FROM c JOIN shop_products pa ON pa.product_id = c.product_a JOIN shop_products pb ON pb.product_id = c.product_b
"""
