"""Orders priced far above what their customer usually pays."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.times import floor_micros
from orderlens.schemas import SALES_TOTAL

#: Span of record time whose orders one task puts in order, per customer.
SPAN_MICROS = 60_000_000


def unusual_spend_alerts(placed: DataFrame, factor: float | str = 10, min_orders: int = 5, span: int = SPAN_MICROS) -> DataFrame:
    """Orders that cost at least ``factor`` times the average of their customer's earlier ones.

    ``placed`` has one row per order (``bursts.first_deliveries``) and is read
    twice. Earlier orders are those with a smaller record time; there must be
    ``min_orders`` of them, with an average above 0. Orders are summed per
    ``span``, and only those of the same span are compared one by one, so that
    no task holds the whole history of one customer.
    """
    ratio = Fraction(str(factor))
    whole = lambda n: F.lit(str(n)).cast(f"decimal({len(str(n))},0)")
    orders = placed.withColumn("span", floor_micros(F.col("at"), span))
    sums = lambda window, n, paid, found_n, found_paid: (
        F.coalesce(n.over(window), F.lit(0)).alias(found_n),
        F.coalesce(paid.over(window), F.lit(0)).cast(SALES_TOTAL).alias(found_paid),
    )
    earlier_spans = Window.partitionBy("customer_id").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    spans = orders.groupBy("customer_id", "span").agg(F.count(F.lit(1)).alias("n"), F.sum("price").cast(SALES_TOTAL).alias("paid"))
    spans = spans.select("customer_id", "span", *sums(earlier_spans, F.sum("n"), F.sum("paid"), "span_n", "span_paid"))
    earlier = Window.partitionBy("customer_id", "span").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    within = orders.select("*", *sums(earlier, F.count(F.lit(1)), F.sum("price"), "at_n", "at_paid"))
    # There can be as many spans as orders, too many to broadcast.
    history = within.join(spans.hint("merge"), ["customer_id", "span"]).withColumns({
        "earlier_orders": F.col("span_n") + F.col("at_n"),
        "paid": (F.col("span_paid") + F.col("at_paid")).cast(SALES_TOTAL),
    })
    # ``price >= factor * paid / earlier_orders`` without a division.
    reached = F.try_multiply(F.col("price"), (F.col("earlier_orders") * ratio.denominator).cast("decimal(13,0)"))
    stands_out = reached >= F.try_multiply(F.col("paid"), whole(ratio.numerator))
    return history.where((F.col("earlier_orders") >= min_orders) & (F.col("paid") > 0) & stands_out).select(
        "partition",
        "offset",
        F.timestamp_micros("at").alias("record_ts"),
        "order_id",
        "customer_id",
        "price",
        "earlier_orders",
        (F.col("paid").cast("double") / F.col("earlier_orders")).alias("usual_price"),
    )


# Equivalent DuckDB statement over a table ``orders`` of valid orders, for the default parameters.
UNUSUAL_SPEND_ALERTS_SQL = """
WITH placed AS (
  SELECT * FROM orders
  QUALIFY row_number() OVER (PARTITION BY customer_id, order_id ORDER BY record_ts, "partition", "offset") = 1),
history AS (
  SELECT *, count(*) OVER earlier AS earlier_orders, sum(price) OVER earlier AS paid
  FROM placed
  WINDOW earlier AS (PARTITION BY customer_id ORDER BY epoch_us(record_ts) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT "partition", "offset", record_ts, order_id, customer_id, price, earlier_orders,
  CAST(paid AS DOUBLE) / earlier_orders AS usual_price
FROM history WHERE earlier_orders >= 5 AND paid > 0 AND price * earlier_orders >= 10 * paid
"""
