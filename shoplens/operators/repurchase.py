"""Which customers buy again within 90 days.

Customers are put into cells by how often they order and how long they have
been away. The chance in a cell is the share of its customers who bought within
90 days after earlier dates, so a forecast as of a date uses nothing later.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.operators.ranking import attach_globals, materialize

HORIZON_DAYS = 90
# Earlier periods of 90 days from which chances are learned.
PERIODS_LEARNED = 4
# A cell's own share weighs as much as the overall one at this number of customers.
PRIOR_CUSTOMERS = 10


def purchase_states(totals: DataFrame, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Every buyer's cell as of the latest order date and as of 1 to 5 periods before it, and whether they then bought.

    `totals` has one row per order (customer_id, order_date). `periods_back` 0 is
    the latest date, for which `bought` is not known yet and false.
    """
    dated = attach_globals(totals.select("customer_id", "order_date"), totals.agg(F.max("order_date").alias("latest")))
    states = []
    for back in range(PERIODS_LEARNED + 2):
        as_of = F.col("latest") - F.expr(f"INTERVAL {back * horizon} DAYS")
        until = F.col("latest") - F.expr(f"INTERVAL {(back - 1) * horizon} DAYS")
        before = F.when(F.col("order_date") <= as_of, F.timestamp_diff("HOUR", F.col("order_date"), as_of) / 24)
        later = (F.col("order_date") > as_of) & (F.col("order_date") <= until)
        states.append(F.struct(F.lit(back).alias("periods_back"), F.count(before).alias("orders"), F.max(before).alias("known"),
                               F.min(before).alias("away"), F.coalesce(F.max(later), F.lit(False)).alias("bought")))
    rows = dated.groupBy("customer_id").agg(F.array(*states).alias("_s")).select("customer_id", F.explode("_s").alias("_s"))
    # Orders in a period, on a scale of three steps to each doubling; new customers count as known for a period longer.
    pace = F.floor(3 * F.log2(horizon * F.col("orders") / (F.col("known") + horizon)))
    return rows.select("customer_id", "_s.*").filter("orders > 0").select(
        "customer_id", "periods_back", "bought", pace.alias("pace"), F.floor(F.log2(1 + F.col("away") / 30)).alias("absence"))


def repurchase_chances(states: DataFrame, periods_back: int) -> DataFrame:
    """The chance of each customer to buy in the period after the given one, learned from the periods before.

    Without earlier periods the chance is one half.
    """
    earlier = states.filter(F.col("periods_back").between(periods_back + 1, periods_back + PERIODS_LEARNED))
    bought = F.col("bought").cast("int")
    usual = earlier.agg(F.avg(bought).alias("_usual"))
    cells = earlier.groupBy("pace", "absence").agg(F.count(F.lit(1)).alias("_n"), F.sum(bought).alias("_bought"))
    asked = states.filter(F.col("periods_back") == periods_back).join(cells, ["pace", "absence"], "left")
    n, hits = F.coalesce("_n", F.lit(0)), F.coalesce("_bought", F.lit(0))
    chance = (hits + PRIOR_CUSTOMERS * F.col("_usual")) / (n + PRIOR_CUSTOMERS)
    return attach_globals(asked, usual).select("customer_id", F.coalesce(chance, F.lit(0.5)).alias("probability"), "bought")


def forecast_and_test(totals: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Chances for the period to come, and those that were due one period ago beside what customers did since."""
    states = materialize(purchase_states(totals))
    return repurchase_chances(states, 0).drop("bought"), repurchase_chances(states, 1)


def forecast_error(tested: DataFrame) -> DataFrame:
    """The mean squared error of tested chances beside that of giving every customer the share that bought."""
    bought = F.col("bought").cast("double")
    return tested.agg(F.count(F.lit(1)).alias("customers"), F.avg(bought).alias("share_bought"),
                      F.avg(F.pow(F.col("probability") - bought, F.lit(2))).alias("error"),
                      (F.avg(bought) * (1 - F.avg(bought))).alias("error_of_share"))
