"""Fraud limits replayed, unusual spending, fulfilment times and orders taken from the database."""

import datetime as dt
import json
import math
import os
import random
import statistics
from collections import defaultdict
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import functions as F

from orderlens.operators import backtest, fulfilment, spending
from orderlens.operators.rules import FraudLimits
from orderlens.plans import batch
from orderlens.schemas import LOG_SCHEMA

UTC = dt.timezone.utc


def _sql_rows(orders, statement):
    """Rows of a DuckDB statement over decoded orders."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    connection.register("orders", orders.toArrow())
    return connection.execute(statement).fetchall()


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_backtest_and_spending_match_sql(spark, data_root, folder):
    data = os.path.join(data_root, folder)
    orders = batch.json_order_decode(spark, data).select(
        "partition", "offset", "record_ts", "order_id", "customer_id", "quantity", "price"
    )
    found = batch.fraud_rule_backtest(spark, data).collect()
    assert len(found) == 12 and sorted(map(tuple, found)) == sorted(_sql_rows(orders, backtest.FRAUD_RULE_BACKTEST_SQL))
    assert all(r["added"] == r["lost"] == 0 for r in found if r["rule_set"] == "live")
    position = lambda r: (r[0], r[1], r[3], r[4], r[5], r[6], round(r[7], 6))
    alerts = sorted(map(position, batch.unusual_spend_alerts(spark, data).collect()))
    assert alerts == sorted(map(position, _sql_rows(orders, spending.UNUSUAL_SPEND_ALERTS_SQL)))


def test_lost_and_added_alerts(spark):
    """Orders made up for the test: the candidate set gives up quantity alerts and lowers the price limit."""
    rows = [("a", Decimal(3000), 1), ("a", Decimal(3000), 1), ("b", Decimal(1), 101), ("c", Decimal(6000), 1)]
    orders = spark.createDataFrame(rows, "customer_id string, price decimal(24,6), quantity int")
    sets = {"new": FraudLimits("3000", "9000", 1000, "99999")}
    found = {r["severity"]: tuple(r)[2:] for r in backtest.fraud_rule_backtest(orders, sets).collect()}
    assert found == {
        "LOW": (0, 0, 0, 0, 0), "MEDIUM": (0, 0, 0, 0, 1), "HIGH": (3, 2, 12000, 2, 0), "CRITICAL": (0, 0, 0, 0, 0),
    }


def test_spending_across_spans_and_fractions(spark):
    """Orders made up for the test, compared with the plain rule for several spans and factors."""
    rng = random.Random(4)
    rows = [(c, f"{c}{i}", rng.randrange(40), 0, i, Decimal(rng.choice([-5, 1, 2, 3, 30]))) for c in "ab" for i in range(80)]
    placed = spark.createDataFrame(rows, "customer_id string, order_id string, at long, partition int, offset long, price decimal(24,6)")
    for span, factor, least in ((1, 2.5, 3), (7, 10, 5), (1000, "1.1", 1)):
        expected = set()
        for customer, order, at, _, _, price in rows:
            earlier = [r[5] for r in rows if r[0] == customer and r[2] < at]
            if len(earlier) >= least and sum(earlier) > 0 and price * len(earlier) >= Decimal(str(factor)) * sum(earlier):
                expected.add((order, len(earlier)))
        found = spending.unusual_spend_alerts(placed, factor, least, span).collect()
        assert {(r["order_id"], r["earlier_orders"]) for r in found} == expected and expected


def test_spending_history_is_not_broadcast(spark, data_root, capsys):
    alerts = batch.unusual_spend_alerts(spark, os.path.join(data_root, "sf0.01"))
    assert alerts.collect()
    alerts.explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def _stays(rows):
    """The plain rule over ``(id, lsn, op, status, millis)``."""
    out = defaultdict(list)
    by_id = defaultdict(list)
    for r in sorted(rows):
        by_id[r[0]].append(r)
    for changes in by_id.values():
        start = None
        for r in [*changes, None]:
            if start and (r is None or r[2] == "d" or r[3] != start[3]):
                outcome = "open" if r is None else "deleted" if r[2] == "d" else "moved"
                out[start[3], outcome, r[3] if outcome == "moved" else None].append(r and (r[4] - start[4]) / 1000)
                start = None
            if r and r[2] != "d" and start is None:
                start = r
    return out


def test_stays_match_the_plain_rule(spark):
    rng = random.Random(5)
    rows = [
        (i, lsn, rng.choice("uuuud"), rng.choice(["A", "B", None]), rng.randrange(10**6))
        for i in range(12) for lsn in rng.sample(range(300), 30 if i else 200)
    ]
    rows = [(i, lsn, op, None if op == "d" else status, at) for i, lsn, op, status, at in rows]
    changes = spark.createDataFrame(rows, "id long, lsn long, op string, status string, at long").withColumn("changed_at", F.timestamp_millis("at"))
    expected = {}
    for group, seconds in _stays(rows).items():
        closed = sorted(s for s in seconds if s is not None)
        numbers = (statistics.median(closed), closed[math.ceil(0.95 * len(closed)) - 1]) if closed else (None, None)
        expected[group] = (len(seconds), *numbers)
    for block, cell in ((1 << 20, 60_000), (9, 700)):
        found = fulfilment.fulfilment_times(fulfilment.status_stays(changes, block), cell).collect()
        rounded = lambda numbers: [n and round(n, 6) for n in numbers]
        assert {tuple(r)[:3]: rounded(r[3:]) for r in found} == {group: rounded(n) for group, n in expected.items()}


def test_fulfilment_over_the_change_feed(spark, data_root):
    data = os.path.join(data_root, "odd")
    found = batch.order_fulfilment_times(spark, data).collect()
    current = batch.order_row_history(spark, data).filter("valid_to is null").count()
    assert sum(r["stays"] for r in found if r["outcome"] == "open") == current > 0


def test_database_orders_are_published_once(spark, scratch):
    """Change events made up for the test."""
    row = {"customer_id": "c", "quantity": 2, "price": "1.50", "status": None, "created_at": 1_700_000_000_999_999}
    event = lambda op, lsn, **image: json.dumps(
        {"op": op, "source": {"lsn": lsn, "ts_ms": 5_999}, "before" if op == "d" else "after": image}
    ).encode()
    values = [
        event("r", 5, id=1, **row), event("c", 1, id=1, **(row | {"quantity": 9})), event("u", 6, id=1, **(row | {"price": "7"})),
        event("d", 7, id=1), event("c", 2, id=2, **(row | {"price": None})), event("u", 3, id=3, **row),
        event("c", 4, id=4, **(row | {"created_at": None, "status": "SHIPPED"})), b"{broken", None,
    ]
    at = dt.datetime(2025, 3, 3, tzinfo=UTC)
    feed = spark.createDataFrame([(None, v, "t", 0, i, at, []) for i, v in enumerate(values)], LOG_SCHEMA)
    feed.unionByName(feed).write.parquet(os.path.join(scratch, "change_feed.parquet"))
    run = os.path.join(scratch, "run")
    expected = [
        ("1", "c", 2, Decimal("1.5"), "ORDER_CREATED", "PENDING", dt.datetime(2023, 11, 14, 22, 13, 20)),
        ("4", "c", 2, Decimal("1.5"), "ORDER_CREATED", "SHIPPED", dt.datetime(1970, 1, 1, 0, 0, 5)),
    ]
    for _ in range(2):
        assert sorted(map(tuple, batch.table_orders_publish(spark, scratch, run).collect())) == expected
    os.rename(os.path.join(run, "order_log"), os.path.join(run, "order_log.parquet"))
    back = batch.json_order_decode(spark, run).select("order_id", "customer_id", "quantity", "price", "event_type", "status", "order_ts")
    assert sorted(map(tuple, back.collect())) == expected
    incomplete = spark.read.parquet(os.path.join(run, "incomplete")).collect()
    assert [(r["id"], r["reject_reason"]) for r in incomplete] == [(2, "missing price")]
    assert [r["offset"] for r in spark.read.parquet(os.path.join(run, "quarantine")).collect()] == [7]
