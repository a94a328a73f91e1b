"""Daily sales from orders and order lines that keep arriving in separate loads.

A line may come long before or after its order, so nothing can be dropped as
late. Both streams are brought to one layout and summed by order. The kept state
is one short row per order, whatever its number of lines. Each batch yields the
orders that it changed with their sums so far. These rows are stored, and only
the days that they fall on are summed anew.

Every batch writes to folders that carry its number. A batch repeated after a
stop therefore replaces what it had written, and no load is lost or doubled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators.revenue import completed_orders, line_value
from shoplens.sources.tables import SCHEMAS

_MONEY = "decimal(38,4)"
ORDER_SUMS = f"order_id bigint, day date, sales {_MONEY}, returns {_MONEY}, lines bigint"
DAY_SUMS = f"day date, orders bigint, sales {_MONEY}, returns {_MONEY}"


def order_sums(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Per order: its day (NULL unless completed and known), exact sales and returns, and its number of lines."""
    value = line_value()
    placed = completed_orders(orders).select("order_id", F.to_date("order_date").alias("day"))
    bought = lines.select(
        "order_id", F.when(F.col("quantity") > 0, value).alias("sales"), F.when(F.col("quantity") < 0, value).alias("returns"),
        F.lit(1).alias("lines"))
    return placed.unionByName(bought, allowMissingColumns=True).groupBy("order_id").agg(
        F.max("day").alias("day"), F.sum("sales").cast(_MONEY).alias("sales"), F.sum("returns").cast(_MONEY).alias("returns"),
        F.count("lines").alias("lines"))


def _store_batch(changed: DataFrame, batch: int, folder: str) -> None:
    """Store a batch's changed orders, then the new totals of their days."""
    spark = changed.sparkSession
    own = f"{folder}/orders/batch={batch}"
    # Sorted by day, so that later batches read only the parts with their own days.
    changed.filter("day IS NOT NULL AND lines > 0").sortWithinPartitions("day").write.mode("overwrite").parquet(own)
    days = spark.read.schema(ORDER_SUMS).parquet(own).select("day").distinct()
    so_far = spark.read.schema(f"{ORDER_SUMS}, batch bigint").parquet(f"{folder}/orders").filter(F.col("batch") <= batch)
    latest = so_far.join(days, "day", "left_semi").groupBy("day", "order_id").agg(
        F.max_by("sales", "batch").alias("sales"), F.max_by("returns", "batch").alias("returns"))
    latest.groupBy("day").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("sales").cast(_MONEY).alias("sales"), F.sum("returns").cast(_MONEY).alias("returns"),
    ).write.mode("overwrite").parquet(f"{folder}/days/batch={batch}")


def update_daily_sales(spark: SparkSession, orders_path: str, lines_path: str, folder: str,
                       files_per_batch: int | None = None) -> DataFrame:
    """Take in all loads that came since the last call with the same `folder`; return the totals of all days.

    The paths name folders to which Parquet files of orders and order lines are
    added, or single files. Lines of completed orders count, copies included. One row
    per day with such a line: distinct orders, sales, returns (negative) and their sum.
    NULL values are skipped, but their lines still count for `orders`.
    """
    def loads(name: str, path: str) -> DataFrame:
        reader = spark.readStream.schema(SCHEMAS[name])
        # Streams read a plain path as a folder; as a pattern it may also name a single file.
        pattern = f"{path.rstrip('/')[:-1]}[{path.rstrip('/')[-1]}]"
        return (reader.option("maxFilesPerTrigger", files_per_batch) if files_per_batch else reader).parquet(pattern)

    sums = order_sums(loads("shop_orders", orders_path), loads("order_lines", lines_path))
    stream = sums.writeStream.outputMode("update").option("checkpointLocation", f"{folder}/checkpoint").trigger(availableNow=True)
    stream.foreachBatch(lambda changed, batch: _store_batch(changed, batch, folder)).start().awaitTermination()
    return daily_sales(spark, folder)


def daily_sales(spark: SparkSession, folder: str) -> DataFrame:
    """The totals stored so far, one row per day."""
    days = spark.read.schema(f"{DAY_SUMS}, batch bigint").parquet(f"{folder}/days")
    latest = days.groupBy("day").agg(F.max_by(F.struct("orders", "sales", "returns"), "batch").alias("_t"))
    sales, returns = (F.coalesce(F.col(f"_t.{c}"), F.lit(0)) for c in ("sales", "returns"))
    return latest.select("day", "_t.orders", sales.cast("double").alias("sales"), returns.cast("double").alias("returns"),
                         (sales + returns).cast("double").alias("net_revenue"))


# DuckDB form over the stored tables, used to test the job.
DAILY_SALES_SQL = """
SELECT CAST(o.order_date AS DATE) AS day, COUNT(DISTINCT o.order_id) AS orders,
       CAST(COALESCE(SUM(l.quantity * l.unit_price * (1 - l.discount)) FILTER (l.quantity > 0), 0) AS DOUBLE) AS sales,
       CAST(COALESCE(SUM(l.quantity * l.unit_price * (1 - l.discount)) FILTER (l.quantity < 0), 0) AS DOUBLE) AS returns,
       CAST(COALESCE(SUM(l.quantity * l.unit_price * (1 - l.discount)), 0) AS DOUBLE) AS net_revenue
FROM order_lines l JOIN shop_orders o ON o.order_id = l.order_id
WHERE o.status = 'completed' GROUP BY 1
"""
