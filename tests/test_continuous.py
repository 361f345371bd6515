"""Streams in many small batches, stopped and repeated at awkward moments."""

import datetime as dt
import glob
import json
import os

import pytest
from pyspark.sql import functions as F

from orderlens.operators import windows
from orderlens.schemas import LOG_SCHEMA
from orderlens.sources import json_orders, logs, sinks as log_sinks
from orderlens.streaming import jobs, publish, sinks
from orderlens.streaming.feeds import Pace

START = dt.datetime(2025, 3, 3, 10, tzinfo=dt.timezone.utc)


def _record(partition, offset, key, minutes, price=1):
    body = {"orderId": f"o{partition}-{offset}", "customerId": key, "quantity": 1, "price": price}
    at = START + dt.timedelta(minutes=minutes)
    return (key.encode(), json.dumps(body).encode(), "orders", partition, offset, at, [])


def _write_files(spark, folder, files):
    """A log made up for the test, one file per list of records, in order of arrival."""
    for i, records in enumerate(files):
        spark.createDataFrame(records, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(folder)
        for path in set(glob.glob(os.path.join(folder, "part-*"))) - set(glob.glob(os.path.join(folder, "part-seen*"))):
            seen = os.path.join(folder, f"part-seen-{i:02d}.parquet")
            os.rename(path, seen)
            os.utime(seen, (1_700_000_000 + i, 1_700_000_000 + i))


@pytest.fixture()
def ten_files(spark, scratch):
    folder = os.path.join(scratch, "log")
    files = [[_record(p, 5 * i + k, f"c{k % 3}", 200 * i + k, 900 * k) for p in (0, 1) for k in range(5)] for i in range(10)]
    files[6].append(_record(0, 2, "c2", 2, 1800))  # landed before, in the first file
    files[8].append(_record(1, 900, "c1", 5))  # a day late
    _write_files(spark, folder, files)
    return folder


def _counts(rows):
    return {(r["key"], r["window_start"]): r["order_count"] for r in rows.collect()}


def _sales(rows):
    return {(r["customer_id"], r["window_start"]): (r["total_sales"], r["order_count"]) for r in rows.collect()}


def _forget_last_batch(checkpoint):
    """Leave a checkpoint as if its stream had stopped after writing the last batch, before noting its end."""
    noted = [int(n) for n in os.listdir(os.path.join(checkpoint, "commits")) if n.isdigit()]
    for name in (f"{max(noted)}", f".{max(noted)}.crc"):
        os.remove(os.path.join(checkpoint, "commits", name))
    return max(noted)


def test_ten_files_in_ten_batches_with_replays(spark, scratch, ten_files, monkeypatch):
    monkeypatch.setattr(sinks, "MERGE_EVERY", 4)
    run, pace = os.path.join(scratch, "run"), Pace(files=1)
    orders = json_orders.json_orders(logs.read_log(spark, ten_files))
    counts, sales = _counts(windows.order_counts_replay(orders)), _sales(windows.customer_sales_replay(orders))
    assert sum(counts.values()) == orders.count() - 1

    def run_all():
        queries, outs = jobs.json_topology(spark, ten_files, run, pace)
        jobs.await_all(queries)
        assert _counts(jobs.read_counts(spark, outs["counts_10s"])) == counts
        assert _sales(jobs.read_sales(spark, outs["sales_1h"])) == sales
        assert spark.read.parquet(outs["orders"]).count() == orders.count()
        assert spark.read.parquet(outs["high_value"]).count() == orders.filter("price >= 1000").count()
        return outs

    outs = run_all()
    assert len(glob.glob(os.path.join(outs["orders"], "_commits", "*.json"))) == 10
    # The landing writes its last batch again while its outputs have long read it.
    assert _forget_last_batch(os.path.join(run, "_checkpoints", "ingest")) == 9
    run_all()
    # An output stopped between its table and its checkpoint.
    for name in ("counts_10s", "sales_1h", "high_value"):
        _forget_last_batch(os.path.join(run, "_checkpoints", name))
    run_all()


def test_an_unfinished_landing_batch_is_replaced_before_anyone_reads_it(spark, scratch, ten_files):
    run, pace = os.path.join(scratch, "run"), Pace()
    ingest, orders_dir, quarantine_dir = jobs.ingest_json(spark, ten_files, run, pace)
    ingest.awaitTermination()
    # As if the landing had stopped after writing its files: they are there, but not committed.
    for folder in (orders_dir, quarantine_dir):
        for name in os.listdir(os.path.join(folder, "_commits")):
            os.remove(os.path.join(folder, "_commits", name))
    _forget_last_batch(os.path.join(run, "_checkpoints", "ingest"))
    table, checkpoint = os.path.join(run, "counts"), os.path.join(run, "_checkpoints", "counts")
    follow = lambda: jobs.start_counts(jobs.landed_order_stream(spark, orders_dir), table, checkpoint).awaitTermination()
    follow()
    assert not os.path.exists(table)
    jobs.ingest_json(spark, ten_files, run, pace)[0].awaitTermination()
    follow()
    orders = json_orders.json_orders(logs.read_log(spark, ten_files))
    assert _counts(jobs.read_counts(spark, table)) == _counts(windows.order_counts_replay(orders))


def test_live_windows_are_kept_for_a_day_of_stream_time(spark, scratch):
    """Partition 1 is a day behind partition 0."""
    rows = [(0, 1, "a", 0), (0, 2, "a", 1439), (1, 1, "b", -1400), (1, 2, "b", 29), (1, 3, "b", -1411)]
    orders = spark.createDataFrame(rows, "partition int, offset long, key string, minute long").select(
        "partition", "offset", "key", F.col("key").alias("customer_id"), F.lit(1).cast("decimal(24,6)").alias("price"),
        F.timestamp_seconds(F.lit(int(START.timestamp())) + F.col("minute") * 60).alias("record_ts"),
    )
    orders.write.parquet(os.path.join(scratch, "landed"))
    stream = lambda: spark.readStream.schema(orders.schema).parquet(os.path.join(scratch, "landed"))
    live = {}
    for name, begin, kind in (("counts", jobs.start_counts, jobs.COUNTS), ("sales", jobs.start_sales, jobs.SALES)):
        table = os.path.join(scratch, name)
        begin(stream(), table, os.path.join(scratch, "_" + name)).awaitTermination()
        starts = F.round((F.unix_seconds("window_start") - int(START.timestamp())) / 60)
        live[name] = sorted(r[0] for r in sinks.read_live_windows(spark, table, kind).select(starts).collect())
    # Stream time is minute 29. The day before it begins at -1411, so an hour from -1440 is over, one from -1380 isn't.
    assert live["counts"] == [-1400, 0, 29, 1439]
    assert live["sales"] == [0, 0, 1380]


@pytest.mark.parametrize("storage", ["parquet", "json", "orc"])
def test_logs_in_any_format(spark, scratch, ten_files, storage):
    copy = os.path.join(scratch, storage)
    log = logs.read_log(spark, ten_files).withColumn("timestamp", F.col("timestamp") + F.expr("interval 123456 microseconds"))
    log.write.format(storage).options(**logs.storage_options(None)).save(copy)
    assert logs.read_log(spark, copy, storage).exceptAll(log).count() == 0
    run = os.path.join(scratch, "run")
    ingest, orders_dir, _ = jobs.ingest_json(spark, copy, run, storage=storage)
    ingest.awaitTermination()
    topics = ["high-value-orders", "fraud-alerts"]
    feeds = {t: os.path.join(run, t) for t in topics}
    checkpoint = os.path.join(run, "_checkpoints", "feeds")
    for _ in range(2):
        landed = jobs.landed_order_stream(spark, orders_dir)
        publish.start_order_feeds(landed, feeds, checkpoint, storage=storage).awaitTermination()
        high = logs.read_log(spark, feeds[topics[0]], storage)
        assert high.count() == json_orders.json_orders(log).filter("price >= 1000").count() > 0
        _forget_last_batch(checkpoint)
    ends = lambda: {r["partition"]: r["n"] for r in logs.read_log(spark, feeds[topics[0]], storage).groupBy("partition").agg(F.max("offset").alias("n")).collect()}
    before = ends()
    records = spark.createDataFrame([("k", "v")], "key string, value string")
    log_sinks.append_to_log(records, feeds[topics[0]], topics[0], storage=storage)
    assert sum(ends().values()) - sum(before.values()) == 1 or len(ends()) == len(before) + 1
