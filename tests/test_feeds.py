"""Change feed, archive, bursts, conversion to Avro and publishing across reruns."""

import datetime as dt
import json
import os
from decimal import Decimal

from pyspark.sql import functions as F

from orderlens.operators.bursts import repeat_payment_alerts
from orderlens.plans import batch, streams, tables
from orderlens.schemas import LOG_SCHEMA
from orderlens.sources import archive, avro_orders, change_events, logs

UTC = dt.timezone.utc


def _log(spark, values):
    at = dt.datetime(2025, 3, 3, tzinfo=UTC)
    return spark.createDataFrame([(None, v, "t", 0, i, at, []) for i, v in enumerate(values)], LOG_SCHEMA)


def _change(op, lsn, at_ms, image, **other):
    side = "before" if op == "d" else "after"
    return json.dumps({"op": op, "source": {"lsn": lsn, "ts_ms": at_ms}, side: image, **other}).encode()


def test_changes_by_lsn_and_quarantine(spark):
    # Change events made up for the test, out of order and partly broken.
    row = {"id": 1, "customer_id": "c", "quantity": 2, "price": "1.50", "status": "PENDING", "created_at": 1, "updated_at": 5}
    values = [
        _change("u", 30, 3000, {**row, "status": "SHIPPED"}),
        _change("c", 10, 1000, row),
        None,
        _change("c", 11, 1100, {**row, "id": 2}),
        _change("d", 40, 4000, {"id": 2}),
        _change("u", 12, 1200, {**row, "id": 2, "price": None}),
        _change("c", 50, 1000, {**row, "price": 1.5}),
        _change("c", 51, 1000, {**row, "quantity": "2"}),
        _change("x", 52, 1000, row),
        _change("c", "53", 1000, row),
        _change("c", 54, 10**18, row),
        _change("c", 55, 1000, None),
        _change("c", 56, 1000, {**row, "price": "1.2345678"}),
        b"{broken",
        _change("c", 10, 1000, row),
    ]
    changes = change_events.classify_changes(_log(spark, values))
    rejected = {r["offset"] for r in changes.filter("reject_reason is not null").collect()}
    assert rejected == set(range(6, 14))
    good = changes.filter("reject_reason is null")
    now = change_events.current_rows(good).collect()
    assert [(r["id"], r["lsn"], r["status"], r["price"]) for r in now] == [(1, 30, "SHIPPED", Decimal("1.5"))]
    history = {(r["id"], r["lsn"]): r for r in change_events.row_history(good).collect()}
    assert sorted(history) == [(1, 10), (1, 30), (2, 11), (2, 12)]
    second = lambda n: dt.datetime(1970, 1, 1, 0, 0, n)
    naive = lambda t: t and t.astimezone(UTC).replace(tzinfo=None)
    assert naive(history[1, 10]["valid_to"]) == second(3) and history[1, 30]["valid_to"] is None
    assert naive(history[2, 12]["valid_to"]) == second(4) and history[2, 12]["price"] is None


def test_history_does_not_depend_on_blocks(spark, data_root):
    changes = change_events.classify_changes(tables.change_feed(spark, os.path.join(data_root, "odd"))).filter("reject_reason is null")
    whole = sorted(change_events.row_history(changes).collect(), key=str)
    assert whole == sorted(change_events.row_history(changes, block=7).collect(), key=str) and whole


def test_few_changes_rewrite_few_buckets(spark, scratch):
    """Change feed made up for the test: 400 rows, then a change, a delete and a late change of the deleted row."""
    row = {"customer_id": "c", "quantity": 1, "price": "1", "status": "PENDING", "created_at": 1, "updated_at": 1}
    feed, run = os.path.join(scratch, "change_feed.parquet"), os.path.join(scratch, "run")
    _log(spark, [_change("c", i, i, {**row, "id": i}) for i in range(400)]).coalesce(1).write.parquet(feed)
    assert streams.order_table_sync(spark, scratch, run).count() == 400
    later = [_change("u", 900, 1, {**row, "id": 3, "status": "SHIPPED"}), _change("d", 902, 1, {"id": 5}), _change("u", 901, 1, {**row, "id": 5})]
    _log(spark, later).withColumn("offset", F.col("offset") + 1000).coalesce(1).write.mode("append").parquet(feed)
    table = streams.order_table_sync(spark, scratch, run)
    assert table.count() == 399 and [r["status"] for r in table.filter("id = 3").collect()] == ["SHIPPED"]
    written = lambda n: [d for d in os.listdir(os.path.join(run, "orders", f"upto={n}")) if d.startswith("part=")]
    assert len(written(0)) > 100 and len(written(1)) == 2


def test_order_table_equals_history_and_survives_a_rerun(spark, data_root, scratch):
    folder = os.path.join(data_root, "odd")
    table = streams.order_table_sync(spark, folder, scratch)
    rows = sorted(table.collect())
    assert rows == sorted(streams.order_table_sync(spark, folder, scratch).collect())
    latest = batch.order_row_history(spark, folder).filter("valid_to is null").drop("valid_from", "valid_to")
    assert rows == sorted(latest.collect()) and rows


def test_archive_is_the_same_in_every_format(spark, data_root, scratch):
    folder = os.path.join(data_root, "odd")
    expected = tables.order_log(spark, folder).distinct()
    for storage in ("parquet", "orc", "json"):
        path = os.path.join(scratch, storage)
        for _ in range(2):
            back = batch.log_archive(spark, folder, path, storage)
        orders = back.filter("log = 'order_log'").select(LOG_SCHEMA.names)
        assert orders.count() == expected.count() and orders.exceptAll(expected).count() == 0


def _bursts(rows, gap, least):
    """Plain-Python rule over ``(customer, order, seconds, price)``."""
    first = {}
    for customer, order, at, price in rows:
        first[customer, order] = min(first.get((customer, order), (at, price)), (at, price))
    out = []
    for customer in {c for c, _ in first}:
        times = sorted(v for (c, _), v in first.items() if c == customer)
        run = [times[0]]
        for item in [*times[1:], (float("inf"), 0)]:
            if item[0] - run[-1][0] > gap:
                if len(run) >= least:
                    out.append((customer, run[0][0], run[-1][0], len(run), sum(p for _, p in run)))
                run = []
            run.append(item)
    return sorted(out)


def test_bursts_match_the_plain_rule(spark):
    rows = [("a", f"o{i}", (i * i * 7) % 400, i) for i in range(90)] + [("b", f"o{i}", i * 10, 1) for i in range(5)]
    rows += [("b", "o1", 900, 1), ("A", "x", 0, 1), ("c", "x", 0, 1), ("c", "y", 10, 1), ("c", "z", 21, 1)]
    orders = spark.createDataFrame(rows, "customer_id string, order_id string, s long, price long").select(
        "customer_id", "order_id", F.timestamp_seconds("s").alias("record_ts"), F.col("price").cast("decimal(24,6)").alias("price"),
        F.lit(0).alias("partition"), F.monotonically_increasing_id().alias("offset"),
    )
    for gap, least in ((10, 3), (3, 2), (0, 2)):
        got = repeat_payment_alerts(orders, gap, least).select(
            "customer_id", F.unix_seconds("burst_start"), F.unix_seconds("burst_end"), "order_count", F.col("total_price").cast("long")
        )
        assert sorted(map(tuple, got.collect())) == _bursts(rows, gap, least)


def test_order_log_moves_to_avro_once(spark, data_root, scratch):
    folder = os.path.join(data_root, "odd")
    first = batch.order_log_to_avro(spark, folder, scratch).collect()
    assert sorted(first) == sorted(batch.order_log_to_avro(spark, folder, scratch).collect())
    log = logs.read_log(spark, os.path.join(scratch, "avro_order_log"))
    rejected = spark.read.parquet(os.path.join(scratch, "rejected"))
    assert log.count() == len(first) > 0
    assert len(first) + rejected.count() == batch.json_order_decode(spark, folder).count()
    back = avro_orders.avro_entities(log, tables.schema_registry(spark, folder))
    orders = batch.json_order_decode(spark, folder)
    assert back.count() == len(first)
    columns = ["order_id", "customer_id", "quantity", F.col("price").cast("decimal(24,6)"), "status"]
    assert back.select(columns).exceptAll(orders.select(columns)).count() == 0


def test_feeds_are_published_once(spark, data_root, scratch):
    folder = os.path.join(data_root, "odd")
    for _ in range(2):
        feeds = streams.stream_feed_publish(spark, folder, scratch).collect()
    positions = [(r["topic"], r["source_partition"], r["source_offset"]) for r in feeds]
    expected = [("high-value-orders", r["partition"], r["offset"]) for r in batch.high_value_orders(spark, folder).collect()]
    expected += [("fraud-alerts", r["partition"], r["offset"]) for r in batch.fraud_candidates(spark, folder).collect()]
    assert sorted(positions) == sorted(expected)


def test_intake_into_the_same_folder_adds_nothing(spark, data_root, scratch):
    folder = os.path.join(data_root, "odd")
    for job, log in ((batch.json_order_intake, "order_log"), (batch.avro_order_intake, "avro_order_log")):
        run = os.path.join(scratch, log)
        first = sorted(job(spark, folder, run).collect(), key=str)
        assert sorted(job(spark, folder, run).collect(), key=str) == first
        keys = logs.log_scan(logs.read_log(spark, os.path.join(run, log))).select("key")
        assert sorted(r["key"] for r in keys.collect()) == sorted(r["order_id"] for r in first)
