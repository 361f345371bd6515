"""Queries against their equivalent DuckDB statements over the same tables."""

import datetime as dt
import os
from decimal import Decimal

import duckdb
import pytest

from orderlens.operators import reports, rules, windows
from orderlens.plans import batch
from orderlens.sources import avro_orders, logs

CASES = {
    "change_feed_scan": (batch.change_feed_scan, logs.CHANGE_FEED_SCAN_SQL),
    "avro_schema_resolve": (batch.avro_schema_resolve, avro_orders.LATEST_SCHEMAS_SQL),
    "high_value_notifications": (batch.high_value_notifications, rules.HIGH_VALUE_NOTIFICATIONS_SQL),
    "fraud_alert_summary": (batch.fraud_alert_summary, rules.FRAUD_ALERT_SUMMARY_SQL),
    "order_count_10s": (batch.order_count_10s, windows.ORDER_COUNT_10S_SQL),
    "customer_sales_1h": (batch.customer_sales_1h, windows.CUSTOMER_SALES_1H_SQL),
    "late_record_policy": (batch.late_record_policy, windows.LATE_RECORD_POLICY_SQL),
    "order_count_10s_replay": (batch.order_count_10s_replay, windows.ORDER_COUNT_10S_REPLAY_SQL),
    "customer_sales_1h_replay": (batch.customer_sales_1h_replay, windows.CUSTOMER_SALES_1H_REPLAY_SQL),
    "late_drop_summary": (batch.late_drop_summary, windows.LATE_DROP_SUMMARY_SQL),
    "redelivered_orders": (batch.redelivered_orders, windows.REDELIVERED_ORDERS_SQL),
    "window_range_scan": (batch.window_range_scan, reports.WINDOW_RANGE_SCAN_SQL),
    "period_order_count": (batch.period_order_count, reports.PERIOD_ORDER_COUNT_SQL),
    "order_count_comparison": (batch.order_count_comparison, reports.ORDER_COUNT_COMPARISON_SQL),
    "customer_sales_range_report": (batch.customer_sales_range_report, reports.CUSTOMER_SALES_RANGE_REPORT_SQL),
}

TABLES = ["order_log", "avro_order_log", "change_feed", "schema_registry", "stats_calls", "order_requests"]


def _norm(value):
    if isinstance(value, dt.datetime):
        return round(value.timestamp() * 1_000_000)
    if isinstance(value, Decimal):
        return value.normalize()
    if isinstance(value, float):
        return round(value, 9)
    return value


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_duckdb_statement(spark, data_root, folder, name):
    path = os.path.join(data_root, folder)
    job, sql = CASES[name]
    df = job(spark, path)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{os.path.join(path, table + '.parquet')}')")
    expected = con.execute(sql).fetchall()
    got = [tuple(r) for r in df.collect()]
    assert len(got) == len(expected)
    assert _rows(got) == _rows(expected)
