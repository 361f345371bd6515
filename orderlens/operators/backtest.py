"""Past orders under other fraud limits: what a rule change would add or lose."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.operators.rules import LIVE_LIMITS, FraudLimits, alert_severity, is_fraud_candidate
from orderlens.schemas import SALES_TOTAL

LIVE = "live"
SEVERITIES = ["LOW", "MEDIUM", "HIGH", "CRITICAL"]
RULE_SETS = {LIVE: LIVE_LIMITS, "strict": LIVE_LIMITS.times("0.5"), "loose": LIVE_LIMITS.times("2")}


def fraud_rule_backtest(orders: DataFrame, rule_sets: dict[str, FraudLimits] | None = None) -> DataFrame:
    """Alerts, their customers and order value per rule set and severity, next to those of the live limits.

    ``added`` counts alerts on orders without a live alert, ``lost`` the orders
    with a live alert of that severity for which the rule set gives none. The
    live limits are those of the set named ``live``, or else the ones in force.
    Every severity has a row. Orders are summed per customer first, so one
    customer with many alerts doesn't fill a task.
    """
    rule_sets = RULE_SETS if rule_sets is None else rule_sets
    price, quantity = F.col("price"), F.col("quantity")
    severity = lambda limits: F.when(is_fraud_candidate(price, quantity, limits), alert_severity(price, quantity, limits))
    judged = orders.select("customer_id", "price", severity(rule_sets.get(LIVE, LIVE_LIMITS)).alias("live"), F.array(
        *[F.struct(F.lit(name).alias("rule_set"), severity(limits).alias("found")) for name, limits in rule_sets.items()]
    ).alias("sets"))
    found, live = F.col("found"), F.col("live")
    alerts = judged.select("customer_id", "price", "live", F.inline("sets")).withColumn("severity", F.coalesce(found, live))
    per_customer = alerts.where("severity is not null").groupBy("rule_set", "severity", "customer_id").agg(
        F.count(found).alias("alerts"),
        F.sum(F.when(found.isNotNull(), price)).cast(SALES_TOTAL).alias("price"),
        F.count(F.when(live.isNull(), 1)).alias("added"),
        F.count(F.when(found.isNull(), 1)).alias("lost"),
    )
    every = orders.sparkSession.createDataFrame(
        [(name, s, None, 0, None, 0, 0) for name in rule_sets for s in SEVERITIES],
        "rule_set string, severity string, customer_id string, alerts long, price decimal(34,6), added long, lost long",
    )
    return per_customer.unionByName(every).groupBy("rule_set", "severity").agg(
        F.sum("alerts").alias("alerts"),
        F.count(F.when(F.col("alerts") > 0, 1)).alias("customers"),
        F.coalesce(F.sum("price"), F.lit(0)).cast(SALES_TOTAL).alias("total_price"),
        F.sum("added").alias("added"),
        F.sum("lost").alias("lost"),
    )


# Equivalent DuckDB statement over a table ``orders`` of valid orders, for the default rule sets.
FRAUD_RULE_BACKTEST_SQL = """
WITH sets(rule_set, high, critical, many, total) AS (
  VALUES ('live', 5000, 10000, 100, 10000), ('strict', 2500, 5000, 50, 5000), ('loose', 10000, 20000, 200, 20000)),
judged AS (
  SELECT rule_set, customer_id, price,
    CASE WHEN price >= critical THEN 'CRITICAL' WHEN price >= high THEN 'HIGH'
         WHEN quantity > many THEN 'MEDIUM' WHEN price * quantity >= total THEN 'LOW' END AS found,
    CASE WHEN price >= 10000 THEN 'CRITICAL' WHEN price >= 5000 THEN 'HIGH'
         WHEN quantity > 100 THEN 'MEDIUM' WHEN price * quantity >= 10000 THEN 'LOW' END AS live
  FROM orders, sets)
SELECT rule_set, severity,
  count(*) FILTER (found = severity) AS alerts,
  count(DISTINCT customer_id) FILTER (found = severity) AS customers,
  CAST(coalesce(sum(price) FILTER (found = severity), 0) AS DECIMAL(34,6)) AS total_price,
  count(*) FILTER (found = severity AND live IS NULL) AS added,
  count(*) FILTER (live = severity AND found IS NULL) AS lost
FROM judged, (VALUES ('LOW'), ('MEDIUM'), ('HIGH'), ('CRITICAL')) AS s(severity)
GROUP BY rule_set, severity
"""
