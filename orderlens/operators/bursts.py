"""Bursts: many orders of one customer within a short time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.times import floor_micros
from orderlens.schemas import SALES_TOTAL


def first_deliveries(orders: DataFrame) -> DataFrame:
    """One row per customer and order id: the earliest delivery, as ``at`` (epoch microseconds), position and price."""
    first = F.min(F.struct(F.unix_micros("record_ts").alias("at"), "partition", "offset", "price")).alias("first")
    return orders.groupBy("customer_id", "order_id").agg(first).select("customer_id", "order_id", "first.*")


def repeat_payment_alerts(orders: DataFrame, gap_seconds: float = 10, min_orders: int = 3) -> DataFrame:
    """Bursts of at least ``min_orders`` orders, each at most ``gap_seconds`` after the one before.

    Deliveries of one order id by one customer are one order, at its earliest
    record time. Orders in the same time cell of one gap's width always belong
    together, so they are summed per cell first: a customer with a large share
    of all orders takes as many rows as there are cells, not orders.
    """
    gap = round(gap_seconds * 1_000_000)
    cells = first_deliveries(orders).groupBy("customer_id", floor_micros(F.col("at"), max(gap, 1)).alias("cell")).agg(
        F.min("at").alias("start"),
        F.max("at").alias("end"),
        F.count(F.lit(1)).alias("orders"),
        F.sum("price").cast(SALES_TOTAL).alias("price"),
    )
    by_time = Window.partitionBy("customer_id").orderBy("cell")
    apart = F.coalesce(F.col("start") - F.lag("end").over(by_time) > gap, F.lit(True))
    numbered = cells.withColumn("apart", apart.cast("int")).withColumn("burst", F.sum("apart").over(by_time))
    bursts = numbered.groupBy("customer_id", "burst").agg(
        F.timestamp_micros(F.min("start")).alias("burst_start"),
        F.timestamp_micros(F.max("end")).alias("burst_end"),
        F.sum("orders").alias("order_count"),
        F.sum("price").cast(SALES_TOTAL).alias("total_price"),
    )
    return bursts.filter(F.col("order_count") >= min_orders).drop("burst")
