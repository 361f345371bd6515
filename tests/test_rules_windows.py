import datetime as dt
import os
from decimal import Decimal

from pyspark.sql import functions as F
from pyspark.sql import types as T

import brute
from orderlens.operators import reports, rules, windows
from orderlens.sources import json_orders, logs

UTC = dt.timezone.utc

ORDER_SCHEMA = T.StructType(
    [
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("key", T.StringType()),
        T.StructField("record_ts", T.TimestampType()),
        T.StructField("order_id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("price", T.DecimalType(24, 6)),
        T.StructField("event_type", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("order_ts", T.TimestampNTZType()),
    ]
)


def _orders(spark, rows):
    full = []
    for i, r in enumerate(rows):
        key, customer, quantity, price, ts = r
        full.append(
            (0, i, key, ts, f"o{i}", customer, quantity, Decimal(price), "ORDER_CREATED", "PENDING", dt.datetime(2025, 1, 1))
        )
    return spark.createDataFrame(full, ORDER_SCHEMA)


def test_rule_boundaries(spark):
    # (quantity, price, high value, reason, severity)
    table = [
        (1, "999.99", False, None, None),
        (1, "999.995", False, None, None),
        (1, "1000.00", True, None, None),
        (1, "4999.99", True, None, None),
        (1, "5000.00", True, "High single order value", "HIGH"),
        (1, "9999.99", True, "High single order value", "HIGH"),
        (1, "10000.00", True, "High single order value", "CRITICAL"),
        (100, "99.99", False, None, None),
        (100, "100.00", False, "High total order value", "LOW"),
        (100, "4999.99", True, "High total order value", "LOW"),
        (101, "0.01", False, "High quantity order", "MEDIUM"),
        (101, "4999.99", True, "High quantity order", "MEDIUM"),
        (101, "5000.00", True, "High single order value", "HIGH"),
        (0, "5000.00", True, "High single order value", "HIGH"),
        (-2, "-5000.00", False, "High total order value", "LOW"),
    ]
    ts = dt.datetime(2024, 1, 1, tzinfo=UTC)
    orders = _orders(spark, [("k", "c", q, p, ts) for q, p, *_ in table])
    high = {r["offset"] for r in rules.high_value_orders(orders).collect()}
    alerts = {r["offset"]: r for r in rules.fraud_alerts(orders, now="2025-01-01T00:00:00").collect()}
    outbox = {r["offset"]: r for r in rules.high_value_notifications(orders).collect()}
    for i, (_, _, is_high, reason, severity) in enumerate(table):
        assert (i in high) == is_high, table[i]
        assert (i in outbox) == is_high
        if reason is None:
            assert i not in alerts, table[i]
        else:
            assert (alerts[i]["reason"], alerts[i]["severity"]) == (reason, severity), table[i]
            assert alerts[i]["alert_ts"] == dt.datetime(2025, 1, 1)
    assert all(r["channel"] == "SMS" for r in outbox.values())


def _t(h, m, s, ms=0):
    return dt.datetime(2024, 1, 1, h, m, s, ms * 1000, tzinfo=UTC)


def test_tumbling_windows(spark):
    orders = _orders(
        spark,
        [
            ("order1", "customer1", 2, "100", _t(9, 0, 0)),
            ("order2", "customer2", 3, "200", _t(9, 0, 10)),
            ("order3", "customer1", 4, "150", _t(9, 59, 59, 999)),
            ("order1", "customer1", 2, "100", _t(9, 0, 9, 999)),
            (None, "customer1", 1, "50", _t(10, 0, 0)),
        ],
    )
    counts = {(r["key"], r["window_start"].astimezone(UTC)): r["order_count"] for r in windows.order_counts(orders).collect()}
    assert counts == {("order1", _t(9, 0, 0)): 2, ("order2", _t(9, 0, 10)): 1, ("order3", _t(9, 59, 50)): 1}
    sales = {
        (r["customer_id"], r["window_start"].astimezone(UTC)): (r["total_sales"], r["order_count"])
        for r in windows.customer_sales(orders).collect()
    }
    assert sales == {
        ("customer1", _t(9, 0, 0)): (Decimal("350"), 3),
        ("customer2", _t(9, 0, 0)): (Decimal("200"), 1),
        ("customer1", _t(10, 0, 0)): (Decimal("50"), 1),
    }


def test_period_comparison_fixture(spark):
    times = [_t(8, 49, 59, 999), _t(8, 50, 0), _t(8, 54, 59, 999), _t(8, 55, 0), _t(8, 55, 9, 999), _t(8, 59, 59), _t(9, 0, 0)]
    orders = _orders(spark, [(f"k{i}", "c", 1, "1", t) for i, t in enumerate(times)])
    cases = [
        (_t(9, 0, 0), 4, 4, 0, 0.0, False),
        (_t(9, 0, 0, 1), 2, 3, -1, -33.33333333333333, False),
        (_t(8, 49, 59, 999), 1, 0, 1, 100.0, True),
        (_t(9, 5, 1), 0, 2, -2, -100.0, False),
        (_t(10, 0, 0), 0, 0, 0, 0.0, False),
    ]
    calls = spark.createDataFrame(
        [(i, "orders", c[0]) for i, c in enumerate(cases)], "call_id long, source string, called_at timestamp"
    )
    report = {r["call_id"]: r for r in reports.order_count_report(calls, reports.bucket_counts(orders, F.lit("orders"))).collect()}
    for i, (as_of, cur, prev, change, pct, up) in enumerate(cases):
        row = reports.order_count_comparison(orders, as_of).collect()[0]
        for r in (row, report[i]):
            assert (r["current_order_count"], r["previous_order_count"], r["change_count"]) == (cur, prev, change)
            assert abs(r["change_percentage"] - pct) < 1e-9 and r["is_increasing"] == up
            assert r["current_window_end"].astimezone(UTC) == as_of
            assert r["previous_window_start"].astimezone(UTC) == as_of - dt.timedelta(seconds=600)


def test_report_matches_brute_force_on_whole_log(spark, data_root):
    log = logs.read_log(spark, os.path.join(data_root, "sf0.01", "order_log.parquet"))
    orders = json_orders.json_orders(log)
    keyed_us = [brute.micros(r["record_ts"]) for r in orders.filter(F.col("key").isNotNull()).select("record_ts").collect()]
    calls = spark.read.parquet(os.path.join(data_root, "sf0.01", "stats_calls.parquet")).filter(F.col("source") == "orders")
    counts = reports.bucket_counts(orders, F.lit("orders"))
    got = {r["call_id"]: r for r in reports.order_count_report(calls, counts).collect()}
    # extra anchors on exact 10-second boundaries and with microseconds
    for r in calls.select("call_id", F.unix_micros("called_at").alias("us")).collect():
        cur, prev = brute.comparison(keyed_us, r["us"])
        assert (got[r["call_id"]]["current_order_count"], got[r["call_id"]]["previous_order_count"]) == (cur, prev)
    for anchor in ["2025-03-04T12:00:00", "2025-03-04T12:00:00.000999", "2025-03-05T18:31:07.250"]:
        row = reports.order_count_comparison(orders, anchor).collect()[0]
        cur, prev = brute.comparison(keyed_us, brute.micros(dt.datetime.fromisoformat(anchor)))
        assert (row["current_order_count"], row["previous_order_count"]) == (cur, prev)


def test_late_policy_matches_brute_force(spark, data_root):
    log = logs.read_log(spark, os.path.join(data_root, "odd", "order_log.parquet"))
    orders = json_orders.json_orders(log)
    rows = orders.select("partition", "offset", "key", "record_ts").collect()
    expected = brute.late_flags([r.asDict() for r in rows])
    # small blocks force the two-pass path across many blocks
    for block in (windows.REPLAY_BLOCK_OFFSETS, 64):
        got = {(r["partition"], r["offset"]): (r["late_10s"], r["late_1h"]) for r in windows.late_record_policy(orders, block).collect()}
        assert got == expected
    assert any(v[1] for v in expected.values())


def test_replays_never_exceed_full_counts(spark, data_root):
    log = logs.read_log(spark, os.path.join(data_root, "odd", "order_log.parquet"))
    orders = json_orders.json_orders(log)
    full = {(r["key"], r["window_start"]): r["order_count"] for r in windows.order_counts(orders).collect()}
    replay = {(r["key"], r["window_start"]): r["order_count"] for r in windows.order_counts_replay(orders).collect()}
    assert replay and all(full[k] >= v for k, v in replay.items())
    keyed = orders.filter(F.col("key").isNotNull()).count()
    assert sum(full.values()) == keyed


def test_late_fixture_batch_replay(spark):
    day1 = dt.datetime(2024, 1, 1, tzinfo=UTC)
    seq = [
        day1 + dt.timedelta(seconds=5),
        day1 + dt.timedelta(hours=23, minutes=59, seconds=59, milliseconds=999),
        day1 + dt.timedelta(hours=23, minutes=59, seconds=59),
        day1 + dt.timedelta(seconds=1),
        day1 + dt.timedelta(days=1),
        day1 + dt.timedelta(seconds=2),
        day1 + dt.timedelta(seconds=3),
        day1 + dt.timedelta(seconds=4),
        day1 + dt.timedelta(seconds=10),
    ]
    orders = _orders(spark, [(f"k{i}", "c", 1, "1", t) for i, t in enumerate(seq)])
    flags = {r["offset"]: r["late_10s"] for r in windows.late_record_policy(orders).collect()}
    assert [flags[i] for i in range(len(seq))] == [False, False, False, False, False, True, True, True, False]
