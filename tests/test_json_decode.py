import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

import brute
from orderlens.schemas import LOG_SCHEMA
from orderlens.sources import json_orders, logs, typed_json

NOW = dt.datetime(2025, 3, 7, 12, 0, 0)
BASE = '{"orderId":"o1","customerId":"c1","quantity":1,"price":10}'


def _log(spark, values, keys=None):
    rows = []
    for i, v in enumerate(values):
        raw = v.encode("utf-8") if isinstance(v, str) else v
        key = (keys[i] if keys else "k%d" % i)
        rows.append(
            (key.encode() if key is not None else None, raw, "orders", 0, i, dt.datetime(2025, 3, 3, 0, 0, i), [])
        )
    return spark.createDataFrame(rows, LOG_SCHEMA)


def _decode(spark, values):
    df = json_orders.classify_json_orders(_log(spark, values), now=NOW)
    return {r["offset"]: r for r in df.collect()}


def test_documented_cases(spark):
    # Payloads made up for the test, several deliberately malformed.
    cases = [
        (BASE, True),
        ('{"orderId":"o1","customerId":"c1","quantity":1,"price":10,"extra":{"a":[1,2]}}', True),
        ('{"orderId":"o1","customerId":"c1","quantity":1,"price":"12.5"}', True),
        ('{"orderId":"o1","customerId":"c1","quantity":1,"price":999.995}', True),
        ('{"orderId":"o1","customerId":"c1","quantity":1,"price":1E+3}', True),
        ('{"orderId":"o1","customerId":"c1","quantity":1,"price":10.1000000000}', True),
        ('{"orderId":"o1","customerId":"c1","quantity":1,"price":999.9999995}', False),
        ('{"orderId":"o1","customerId":"c1","quantity":1,"price":" 12.5"}', False),
        ('{"orderId":"o1","customerId":"c1","quantity":1,"price":"abc"}', False),
        ('{"orderId":"o1","customerId":"c1","quantity":1}', False),
        ('{"orderId":"o1","customerId":"c1","quantity":null,"price":10}', False),
        ('{"orderId":"o1","customerId":"c1","quantity":1,"price":10,"status":null}', False),
        ('{"orderId":"o1","customerId":"c1","quantity":"3","price":10}', False),
        ('{"orderId":"o1","customerId":"c1","quantity":1.7,"price":10}', False),
        ('{"orderId":"o1","customerId":"c1","quantity":2147483648,"price":10}', False),
        ('{"orderId":1,"customerId":"c1","quantity":1,"price":10}', False),
        ('{"orderId":"o1","customerId":"c1","quantity":1,"price":10,"timestamp":"2024-01-01 00:00:01"}', False),
        ('{"orderId":"o1","customerId":"c1","quantity":1,"price":10,"timestamp":"2024-02-30T00:00:01"}', False),
        ('{"orderId":"o1","customerId":"c1","quantity":1,"price":10,"eventType":5}', False),
        ('{"orderId":"o1","customerId":"c1","quantity":1,"price":10} trailing', False),
        ('{"orderId":"o1","customerId":"c1","quantity":1,"price":10} {"a":1}', False),
        ('{"orderId":"o1","customerId":"c1","quantity":1,"price":10}, {"a":1}', False),
        ('  {"orderId":"o1","customerId":"c1","quantity":1,"price":10}\n', True),
        ("{bad", False),
        ("null", False),
        ("[]", False),
        ("", False),
        (None, False),
        (b'{"orderId":"\xff","customerId":"c1","quantity":1,"price":10}', False),
    ]
    out = _decode(spark, [c for c, _ in cases])
    for i, (value, ok) in enumerate(cases):
        row = out[i]
        assert (row["reject_reason"] is None) == ok, (value, row["reject_reason"])
        if not ok:
            assert row["reject_reason"]


def test_defaults_and_exact_values(spark):
    out = _decode(
        spark,
        [
            BASE,
            '{"orderId":"o2","customerId":" Cust ","quantity":-4,"price":"999.995",'
            '"eventType":"order_created","status":"pending ","timestamp":"2025-03-03T09:00:07"}',
        ],
    )
    a, b = out[0], out[1]
    assert (a["event_type"], a["status"], a["order_ts"]) == ("ORDER_CREATED", "PENDING", NOW)
    assert a["price"] == Decimal("10.000000")
    assert b["customer_id"] == " Cust " and b["status"] == "pending " and b["event_type"] == "order_created"
    assert b["price"] == Decimal("999.995000") and b["quantity"] == -4
    assert b["order_ts"] == dt.datetime(2025, 3, 3, 9, 0, 7)


def test_valid_and_rejected_partition_positions(spark):
    values = [BASE, "{bad", BASE, None]
    log = _log(spark, values)
    copies = log.unionByName(log.filter(F.col("offset") < 2))  # offsets 0 and 1 land twice
    valid = json_orders.json_orders(copies, now=NOW).collect()
    rejected = json_orders.json_order_rejects(copies, now=NOW).collect()
    assert sorted(r["offset"] for r in valid) == [0, 2]
    assert sorted(r["offset"] for r in rejected) == [1, 3]
    assert all(r["reject_reason"] for r in rejected)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_matches_plain_python_decoder(spark, data_root, folder):
    path = os.path.join(data_root, folder, "order_log.parquet")
    log = logs.read_log(spark, path)
    got_valid = {
        (r["partition"], r["offset"]): r for r in json_orders.json_orders(log, now=NOW).collect()
    }
    got_rejected = {(r["partition"], r["offset"]) for r in json_orders.json_order_rejects(log, now=NOW).collect()}

    expected_valid, expected_rejected = {}, set()
    for r in log.dropDuplicates(["topic", "partition", "offset"]).collect():
        pos = (r["partition"], r["offset"])
        try:
            expected_valid[pos] = brute.decode_order(r["value"], NOW)
        except brute.Reject:
            expected_rejected.add(pos)

    assert got_rejected == expected_rejected
    assert set(got_valid) == set(expected_valid)
    for pos, exp in expected_valid.items():
        row = got_valid[pos]
        for name, value in exp.items():
            assert row[name] == value, (pos, name, row[name], value)


def test_text_behind_the_object_and_inexact_numbers_are_rejected(spark):
    """Made-up payloads with text that a lenient parser overlooks."""
    from pyspark.sql import functions as F

    from orderlens.functions.numbers import NUMBER_TEXT, exact_decimal
    from orderlens.schemas import LOG_SCHEMA

    order = '{"orderId":"o","customerId":"c","quantity":1,"price":%s}'
    payloads = [order % "1.5", order % "1.5" + "] x", order % "1.5" + ",1", order % "1.5" + " {}", order % '"1.5\\n"', order % '"1e-2147483648"']
    rows = [(None, p.encode(), "orders", 0, i, None, []) for i, p in enumerate(payloads)]
    log = spark.createDataFrame(rows, LOG_SCHEMA).withColumn("timestamp", F.timestamp_seconds(F.lit(0)))
    assert [r["offset"] for r in json_orders.json_orders(log).collect()] == [0]
    texts = spark.createDataFrame([("1e-2147483648",), ("1\n",), ("2e1",)], "t string")
    found = texts.select(F.col("t").rlike(NUMBER_TEXT), exact_decimal(F.col("t"), 10, 2)).collect()
    assert [r[0] for r in found] == [True, False, True] and found[0][1] is None and found[2][1] == 20


def test_numbers_keep_their_digits(spark):
    """Prices in exponent form or with many digits, beside fields made up to mislead a text search."""
    before = r'"orderId":"o1","note":"\"price\":5e0 \\","customerId":"c1","nested":{"price":7e0,"list":[-1.5e-3,true]},"quantity":1,'
    cases = {
        "1.23456789012345678e17": Decimal("123456789012345678"),
        "1234567890123456.1234567e0": None,
        "1234567890123456.123456e0": Decimal("1234567890123456.123456"),
        "-1.5E+2": Decimal(-150),
        "1e-6": Decimal("0.000001"),
        "1e-7": None,
        "0.1000000000000000000000000000000000000001": None,
        "0.1000000000000000000000000000000000000000": Decimal("0.1"),
        "999999999999999999999999999999999999999999": None,
    }
    payloads = ["{" + before + f'"price" : {number} ,"extra":"{"x" * 9000}"' + "}" for number in cases]
    rows = _decode(spark, payloads)
    assert [rows[i]["price"] if rows[i]["reject_reason"] is None else None for i in range(len(cases))] == list(cases.values())
    log = _log(spark, payloads).withColumn(
        "headers", F.array(F.struct(F.lit("__TypeId__").alias("key"), F.lit("OrderEvent").cast("binary").alias("value")))
    )
    typed = {r["offset"]: r["price"] for r in typed_json.typed_json_decode(log, NOW).collect()}
    assert typed == {i: price for i, price in enumerate(cases.values()) if price is not None}


def test_long_payloads_with_many_strings(spark):
    """A made-up payload with very many short strings and escapes before the price."""
    many = ",".join(f'"f{i}":"\\n{i}"' for i in range(20_000))
    payload = "{" + many + r',"t":"' + r"\"" * 50_000 + '","orderId":"o","customerId":"c","quantity":1,"price":1.1e1}'
    assert _decode(spark, [payload])[0]["price"] == Decimal(11)
