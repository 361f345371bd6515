import datetime as dt
import os
import re
from decimal import Decimal

from pyspark.sql import functions as F

import brute
from orderlens.operators import intake
from orderlens.plans import batch
from orderlens.schemas import LOG_SCHEMA
from orderlens.sources import json_orders, logs, sinks, typed_json

UTC = dt.timezone.utc
NUMBER = re.compile(r"^-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$")


def _expected_request(r):
    """Plain-Python intake rules: (kind, value) or None when rejected."""
    route, cust, qty, price = r["route"], r["customer_id"], r["quantity"], r["price"]
    try:
        if route == "json":
            if cust is None or qty is None or price is None or not NUMBER.match(price):
                return None
            return ("order", brute.exact(Decimal(price), 6, 18))
        if route == "avro":
            price = "99.99" if price is None else price
            if not NUMBER.match(price):
                return None
            return ("entity", brute.exact(Decimal(price), 2, 8))
    except brute.Reject:
        return None
    return None


def test_intake_matches_plain_rules(spark, data_root):
    requests = spark.read.parquet(os.path.join(data_root, "odd", "order_requests.parquet"))
    orders = {r["request_id"]: r for r in intake.create_orders(requests).collect()}
    entities = {r["request_id"]: r for r in intake.create_order_entities(requests).collect()}
    rejects = {r["request_id"] for r in intake.order_request_rejects(requests).collect()}
    for r in requests.collect():
        exp = _expected_request(r)
        rid = r["request_id"]
        if exp is None:
            assert rid in rejects and rid not in orders and rid not in entities, r
        elif exp[0] == "order":
            o = orders[rid]
            assert o["price"] == exp[1] and o["customer_id"] == r["customer_id"] and o["quantity"] == r["quantity"]
            assert (o["event_type"], o["status"]) == ("ORDER_CREATED", "PENDING")
            assert o["order_ts"] == r["received_at"].astimezone(UTC).replace(tzinfo=None, microsecond=0)
        else:
            e = entities[rid]
            assert e["price"] == exp[1] and e["version"] == 1 and e["status"] == "PENDING"
            assert e["customer_id"] == (r["customer_id"] if r["customer_id"] is not None else "CUST-123")
            assert e["quantity"] == (r["quantity"] if r["quantity"] is not None else 5)
            assert e["created_at"] == e["updated_at"]
    ids = [o["order_id"] for o in orders.values()] + [e["order_id"] for e in entities.values()]
    assert len(ids) == len(set(ids))


def test_json_publish_round_trip(spark, data_root, scratch):
    folder = os.path.join(data_root, "odd")
    now = dt.datetime(2025, 3, 7)
    orders = batch.json_order_decode(spark, folder, now=now)
    records = batch.json_order_records(orders)
    log_dir = os.path.join(scratch, "log")
    sinks.append_to_log(records, log_dir, "orders", headers=sinks.headers_column(F.col("type_id")))
    sinks.append_to_log(records, log_dir, "orders", headers=sinks.headers_column(F.col("type_id")))
    written = logs.read_log(spark, log_dir)
    # offsets are consecutive per partition across both appends
    for r in written.groupBy("partition").agg(F.min("offset").alias("lo"), F.max("offset").alias("hi"), F.count("*").alias("n")).collect():
        assert r["lo"] == 0 and r["hi"] == r["n"] - 1
    assert written.count() == 2 * orders.count()
    back = json_orders.json_orders(written, now=now)
    cols = ["order_id", "customer_id", "quantity", "price", "event_type", "status", "order_ts"]
    expected = orders.select(cols).withColumn("order_ts", F.date_trunc("second", "order_ts"))
    assert back.select(cols).exceptAll(expected.unionByName(expected)).count() == 0
    assert expected.unionByName(expected).exceptAll(back.select(cols)).count() == 0


def test_typed_json_decode(spark):
    # Records made up for the test, including an unknown type and a broken body.
    rows = [
        ("com.x.OrderEvent", '{"orderId":"o","customerId":"c","quantity":1,"price":2.5}'),
        ("com.x.CreateOrderRequest", '{"customerId":"c","quantity":3,"price":"7"}'),
        ("com.x.FraudAlert", '{"orderId":"o","customerId":"c","reason":"r","severity":"HIGH","timestamp":"2025-01-01T00:00:00"}'),
        ("com.x.FraudAlert", '{"orderId":"o","customerId":"c","reason":"r","severity":"SEVERE","timestamp":"2025-01-01T00:00:00"}'),
        ("com.x.RefundEvent", '{"orderId":"o"}'),
        (None, '{"orderId":"o","customerId":"c","quantity":1,"price":2.5}'),
        ("com.x.OrderEvent", "{broken"),
    ]
    log = spark.createDataFrame(
        [
            (b"k", v.encode(), "mixed", 0, i, dt.datetime(2025, 1, 1, tzinfo=UTC),
             [("__TypeId__", t.encode())] if t else [])
            for i, (t, v) in enumerate(rows)
        ],
        LOG_SCHEMA,
    )
    got = {r["offset"]: r for r in typed_json.typed_json_decode(log, now="2025-02-01T00:00:00").collect()}
    assert sorted(got) == [0, 1, 2]
    assert got[0]["type_name"] == "OrderEvent" and got[0]["status"] == "PENDING"
    assert got[0]["event_ts"] == dt.datetime(2025, 2, 1)
    assert got[1]["order_id"] is None and got[1]["price"] == Decimal("7") and got[1]["event_ts"] is None
    assert got[2]["severity"] == "HIGH" and got[2]["quantity"] is None
    assert got[2]["event_ts"] == dt.datetime(2025, 1, 1)


def test_entity_prices_never_round(spark):
    # Requests made up for the test: prices on both sides of the two-decimal, ten-digit limit.
    prices = ["0.00", "1.27", "99.99", "99.990", "1000.00", "99999999.99", "99.999", "100000000.00", "1e2", " 1.00", "1,00"]
    requests = spark.createDataFrame(
        [(i, "avro", "c", 1, p, dt.datetime(2025, 1, 1, tzinfo=UTC)) for i, p in enumerate(prices)],
        "request_id long, route string, customer_id string, quantity int, price string, received_at timestamp",
    )
    got = {r["request_id"]: r["price"] for r in intake.create_order_entities(requests).collect()}
    rejected = {r["request_id"] for r in intake.order_request_rejects(requests).collect()}
    expected = {0: "0.00", 1: "1.27", 2: "99.99", 3: "99.99", 4: "1000.00", 5: "99999999.99", 8: "100.00"}
    assert {k: str(v) for k, v in got.items()} == expected
    assert rejected == {6, 7, 9, 10}


def test_append_continues_a_log_written_elsewhere(spark, data_root, scratch):
    log_dir = os.path.join(scratch, "log")
    source = logs.read_log(spark, os.path.join(data_root, "sf0.001", "order_log.parquet"))
    source.write.parquet(log_dir)
    ends = {r["partition"]: r["m"] for r in source.groupBy("partition").agg(F.max("offset").alias("m")).collect()}
    records = spark.createDataFrame([(f"k{i}", f"v{i}") for i in range(40)], "key string, value string")
    sinks.append_to_log(records, log_dir, "orders")
    sinks.append_to_log(records, log_dir, "orders")
    appended = logs.read_log(spark, log_dir).filter(F.col("value").cast("string").startswith("v"))
    assert appended.count() == 80
    for r in appended.groupBy("partition").agg(F.min("offset").alias("lo"), F.max("offset").alias("hi"), F.count("*").alias("n")).collect():
        assert r["lo"] == ends.get(r["partition"], -1) + 1 and r["hi"] - r["lo"] + 1 == r["n"]
