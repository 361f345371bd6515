"""Per-order rules: the high-value feed, fraud candidates and alerts.

All comparisons are exact decimal arithmetic on the order's price and
quantity; negative values are compared as they are. These operators are
stateless, so they work unchanged on batch tables and streams, and late
records are never dropped by them.
"""

from __future__ import annotations

from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.times import floor_instant, now_wall_time
from orderlens.schemas import (
    ALERT_COLUMNS,
    FRAUD_CRITICAL_PRICE,
    FRAUD_HIGH_PRICE,
    FRAUD_QUANTITY,
    FRAUD_TOTAL,
    HIGH_VALUE_PRICE,
    NOTIFICATION_CHANNEL,
    REASON_QUANTITY,
    REASON_SINGLE,
    REASON_TOTAL,
    SALES_TOTAL,
    WINDOW_1H,
)
from orderlens.sources.json_orders import JSON_ORDERS_SQL


class FraudLimits(NamedTuple):
    """Price and total that an order must reach, and quantity that it must exceed, to be suspicious."""

    high_price: str = FRAUD_HIGH_PRICE
    critical_price: str = FRAUD_CRITICAL_PRICE
    quantity: int = FRAUD_QUANTITY
    total: str = FRAUD_TOTAL

    def times(self, factor: str) -> FraudLimits:
        """All limits multiplied by ``factor``; the quantity is rounded down."""
        scaled = [str(Decimal(x) * Decimal(factor)) for x in (self.high_price, self.critical_price, self.total)]
        return FraudLimits(scaled[0], scaled[1], int(self.quantity * Decimal(factor)), scaled[2])


LIVE_LIMITS = FraudLimits()


def _dec(text: str) -> Column:
    return F.lit(text).cast("decimal(24,6)")


def is_high_value(price: Column) -> Column:
    """Price of 1000 or more; quantity plays no part."""
    return price >= _dec(HIGH_VALUE_PRICE)


def order_total(price: Column, quantity: Column) -> Column:
    """Exact price times quantity."""
    return price * quantity.cast("decimal(10,0)")


def is_fraud_candidate(price: Column, quantity: Column, limits: FraudLimits = LIVE_LIMITS) -> Column:
    return (
        (price >= _dec(limits.high_price))
        | (quantity > F.lit(limits.quantity))
        | (order_total(price, quantity) >= _dec(limits.total))
    )


def alert_reason(price: Column, quantity: Column) -> Column:
    """Reason of the first matching rule (price, then quantity, then total)."""
    return (
        F.when(price >= _dec(FRAUD_HIGH_PRICE), F.lit(REASON_SINGLE))
        .when(quantity > F.lit(FRAUD_QUANTITY), F.lit(REASON_QUANTITY))
        .when(order_total(price, quantity) >= _dec(FRAUD_TOTAL), F.lit(REASON_TOTAL))
    )


def alert_severity(price: Column, quantity: Column, limits: FraudLimits = LIVE_LIMITS) -> Column:
    return (
        F.when(price >= _dec(limits.critical_price), F.lit("CRITICAL"))
        .when(price >= _dec(limits.high_price), F.lit("HIGH"))
        .when(quantity > F.lit(limits.quantity), F.lit("MEDIUM"))
        .when(order_total(price, quantity) >= _dec(limits.total), F.lit("LOW"))
    )


def high_value_orders(orders: DataFrame) -> DataFrame:
    """Orders priced at 1000 or more, all columns unchanged."""
    return orders.filter(is_high_value(F.col("price")))


def fraud_candidates(orders: DataFrame) -> DataFrame:
    """Orders that trip any fraud rule: high price, high quantity or high total."""
    return orders.filter(is_fraud_candidate(F.col("price"), F.col("quantity")))


def fraud_alerts(orders: DataFrame, now=None) -> DataFrame:
    """One alert per fraud candidate, first matching rule wins, stamped ``now``."""
    price, quantity = F.col("price"), F.col("quantity")
    return fraud_candidates(orders).select(
        "partition",
        "offset",
        "key",
        "order_id",
        "customer_id",
        alert_reason(price, quantity).alias("reason"),
        alert_severity(price, quantity).alias("severity"),
        now_wall_time(now).alias("alert_ts"),
    ).select(ALERT_COLUMNS)


def high_value_notifications(orders: DataFrame) -> DataFrame:
    """Outbox rows for orders that warrant a text message (the high-value test)."""
    return high_value_orders(orders).select(
        "partition",
        "offset",
        "order_id",
        "customer_id",
        "price",
        F.lit(NOTIFICATION_CHANNEL).alias("channel"),
    )


def fraud_alert_summary(orders: DataFrame) -> DataFrame:
    """Alerts and their order value per hour of record time and severity.

    The alert is computed next to its order, so no join is needed; partial
    aggregation keeps the shuffle to one row per (task, hour, severity).
    """
    price, quantity = F.col("price"), F.col("quantity")
    return (
        fraud_candidates(orders)
        .select(
            floor_instant(F.col("record_ts"), WINDOW_1H).alias("hour"),
            alert_severity(price, quantity).alias("severity"),
            price,
        )
        .groupBy("hour", "severity")
        .agg(F.count(F.lit(1)).alias("alerts"), F.sum("price").cast(SALES_TOTAL).alias("total_price"))
    )


# Equivalent DuckDB statements over a view ``order_log`` (see JSON_ORDERS_SQL).
HIGH_VALUE_NOTIFICATIONS_SQL = f"""
WITH orders AS ({JSON_ORDERS_SQL})
SELECT "partition", "offset", order_id, customer_id, price, 'SMS' AS channel
FROM orders WHERE price >= 1000
"""

FRAUD_ALERT_SUMMARY_SQL = f"""
WITH orders AS ({JSON_ORDERS_SQL}),
alerts AS (
  SELECT to_timestamp((epoch_us(record_ts) // 3600000000) * 3600) AS hour, price,
    CASE WHEN price >= 10000 THEN 'CRITICAL' WHEN price >= 5000 THEN 'HIGH'
         WHEN quantity > 100 THEN 'MEDIUM' ELSE 'LOW' END AS severity
  FROM orders
  WHERE price >= 5000 OR quantity > 100 OR price * quantity >= 10000
)
SELECT hour, severity, count(*) AS alerts, CAST(sum(price) AS DECIMAL(34,6)) AS total_price
FROM alerts GROUP BY hour, severity
"""
