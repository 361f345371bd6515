"""The order service, run to the end in steps and as long-running queries."""

import datetime as dt
import os
import time

import pytest
from pyspark.sql import functions as F

from orderlens.operators import intake, reports, rules, windows
from orderlens.plans import tables
from orderlens.schemas import ORDER_REQUEST_SCHEMA
from orderlens.sources import json_orders
from orderlens.streaming.feeds import Pace
from orderlens.streaming.service import start_order_service

START = dt.datetime(2025, 3, 3, 10, tzinfo=dt.timezone.utc)
# Requests made up for the test: price and quantity of each, the last ones refused.
BODIES = [("10", 1), ("1000", 1), ("5000", 2), ("10000.5", 1), ("1", 101), ("999.99", 11), ("abc", 1), (None, 1)]


def _requests(spark, first, route):
    rows = [(first + i, route, f"c{i % 3}", quantity, price, START) for i, (price, quantity) in enumerate(BODIES)]
    return spark.createDataFrame(rows, ORDER_REQUEST_SCHEMA)


def _expected(requests):
    """Outcome per request from the batch rules."""
    orders = intake.create_orders(requests)
    price, quantity = F.col("price"), F.col("quantity")
    alerted = orders.filter(rules.is_fraud_candidate(price, quantity)).select(
        "request_id", rules.alert_reason(price, quantity).alias("reason"), rules.alert_severity(price, quantity).alias("severity")
    )
    alerts = {r["request_id"]: (r["reason"], r["severity"]) for r in alerted.collect()}
    # Ids are random: collect what doesn't depend on them.
    accepted = {r["request_id"]: r["price"] >= 1000 for r in orders.select("request_id", "price").collect()}
    entities = {r["request_id"] for r in intake.create_order_entities(requests).collect()}
    out = {}
    for r in requests.collect():
        i = r["request_id"]
        out[i] = (r["route"], i in accepted or i in entities, accepted.get(i, False), *alerts.get(i, (None, None)))
    return out


def _outcomes(service):
    rows = service.outcomes().collect()
    ids = [r["order_id"] for r in rows if r["accepted"]]
    assert len(rows) == len({r["request_id"] for r in rows}) and len(ids) == len(set(ids)) and None not in ids
    return {r["request_id"]: (r["route"], r["accepted"], r["high_value"], r["reason"], r["severity"]) for r in rows}, set(ids)


@pytest.mark.parametrize("storage", ["parquet", "json"])
def test_service_in_steps(spark, data_root, scratch, storage):
    registry = tables.schema_registry(spark, os.path.join(data_root, "odd"))
    folder, run = os.path.join(scratch, "requests"), os.path.join(scratch, "run")
    earlier = set()
    for step, routes in enumerate((["json"], ["avro", "json"])):
        for k, route in enumerate(routes):
            _requests(spark, 100 * step + 20 * k, route).write.mode("append").parquet(folder)
        service = start_order_service(spark, folder, registry, run, storage=storage)
        outcomes, ids = _outcomes(service)
        assert outcomes == _expected(spark.read.parquet(folder))
        assert earlier <= ids
        earlier = ids
    orders = json_orders.json_orders(service.log("orders"))
    accepted = [v for v in outcomes.values() if v[1]]
    assert orders.count() == sum(v[0] == "json" for v in accepted) == service.counts("orders").agg(F.sum("order_count")).collect()[0][0]
    assert service.counts("orders-avro").agg(F.sum("order_count")).collect()[0][0] == sum(v[0] == "avro" for v in accepted)
    assert sorted(service.sales("orders").collect()) == sorted(windows.customer_sales(orders).select(service.sales("orders").columns).collect())
    compared = service.order_count_comparison("orders", dt.datetime.now(dt.timezone.utc)).collect()[0]
    assert compared["current_order_count"] + compared["previous_order_count"] >= orders.count()


def test_service_keeps_running_until_stopped(spark, data_root, scratch):
    registry = tables.schema_registry(spark, os.path.join(data_root, "odd"))
    folder, run = os.path.join(scratch, "requests"), os.path.join(scratch, "run")
    _requests(spark, 0, "json").write.parquet(folder)
    pace = Pace({"processingTime": "1 second"}, files=1)
    for step in (1, 2):
        service = start_order_service(spark, folder, registry, run, pace)
        _requests(spark, 100 * step, "json").write.mode("append").parquet(folder)
        wanted = 6 * (step + 1)
        deadline = time.monotonic() + 150
        try:
            while time.monotonic() < deadline and service.log("fraud-alerts").count() < 4 * (step + 1):
                assert all(q.isActive for q in service.queries)
                time.sleep(2)
        finally:
            service.stop()
    service = start_order_service(spark, folder, registry, run)
    assert _outcomes(service)[0] == _expected(spark.read.parquet(folder))
    assert service.counts("orders").agg(F.sum("order_count")).collect()[0][0] == wanted


def test_report_reads_only_the_hours_that_calls_ask_for(spark, monkeypatch):
    monkeypatch.setattr(reports, "_MOST_RANGES", 3)
    calls = [("orders", START + dt.timedelta(hours=h, minutes=5)) for h in (0, 5, 100, 103, 500)] + [("other", START + dt.timedelta(hours=300))]
    frame = spark.createDataFrame(calls, "source string, called_at timestamp")
    hours = spark.range(-50, 600).select("id", F.timestamp_seconds(F.lit(int(START.timestamp())) + F.col("id") * 3600).alias("at"))
    kept = {r["id"] for r in hours.filter(reports.asked_times(frame, "orders", F.col("at"))).collect()}
    assert {-1, 0, 4, 5, 99, 100, 103, 500} <= kept
    assert not kept & {-10, 50, 300, 550} and len(kept) < 30
    assert hours.filter(reports.asked_times(frame, "none", F.col("at"))).count() == 0
