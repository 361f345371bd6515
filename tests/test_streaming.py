import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from orderlens.operators import rules, windows
from orderlens.plans import streams
from orderlens.schemas import LOG_SCHEMA, ORDER_EVENT_COLUMNS
from orderlens.sources import json_orders, logs
from orderlens.streaming import jobs, sinks


def _split_log(spark, source, folder, parts):
    """Write a log as ``parts`` files, each a consecutive offset slice of every partition."""
    log = logs.read_log(spark, source)
    rank = F.percent_rank().over(Window.partitionBy("partition").orderBy("offset"))
    ordered = log.withColumn("_part", F.least(F.floor(rank * parts), F.lit(parts - 1)).cast("int"))
    chunks = []
    for i in range(parts):
        path = os.path.join(folder, f"chunk_{i}")
        ordered.filter(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(path)
        chunks.append(path)
    return chunks


def _stage(spark, chunks, live_dir, upto):
    """Make the first ``upto`` chunks visible in the stream's input folder."""
    for i in range(upto):
        target = os.path.join(live_dir, f"part_{i}.parquet")
        if not os.path.exists(target):
            src = [f for f in os.listdir(chunks[i]) if f.endswith(".parquet")][0]
            os.link(os.path.join(chunks[i], src), target)


def test_ingest_and_counts_across_restarts(spark, data_root, scratch):
    source = os.path.join(data_root, "odd", "order_log.parquet")
    chunks = _split_log(spark, source, os.path.join(scratch, "chunks"), 4)
    live = os.path.join(scratch, "live")
    os.makedirs(live)
    run = os.path.join(scratch, "run")
    counts_run = os.path.join(scratch, "counts")
    for upto in (1, 2, 2, 4):
        _stage(spark, chunks, live, upto)
        q, orders_dir, quarantine_dir = jobs.ingest_json(spark, live, run, now="2025-03-07T00:00:00")
        q.awaitTermination()
        table = os.path.join(counts_run, "table")
        landed = jobs.landed_order_stream(spark, orders_dir)
        jobs.start_counts(landed, table, os.path.join(counts_run, "_checkpoint")).awaitTermination()

    log = logs.read_log(spark, source)
    expected = json_orders.json_orders(log, now="2025-03-07T00:00:00")
    landed = sinks.read_table(spark, orders_dir, ORDER_EVENT_COLUMNS)
    assert landed.count() == expected.count()
    assert landed.exceptAll(expected).count() == 0
    quarantined = spark.read.parquet(quarantine_dir)
    positions = log.select("partition", "offset").distinct().count()
    assert landed.count() + quarantined.count() == positions

    got = {(r["key"], r["window_start"]): r["order_count"] for r in jobs.read_counts(spark, table).collect()}
    replay = {(r["key"], r["window_start"]): r["order_count"] for r in windows.order_counts_replay(expected).collect()}
    assert got == replay


def test_stateless_streams_equal_batch(spark, data_root):
    folder = os.path.join(data_root, "odd")
    now = "2025-03-07T00:00:00"
    orders = json_orders.json_orders(logs.read_log(spark, os.path.join(folder, "order_log.parquet")), now)
    hv = streams.stream_high_value_orders(spark, folder, now=now)
    assert hv.count() == rules.high_value_orders(orders).count()
    assert hv.exceptAll(rules.high_value_orders(orders)).count() == 0
    outbox = streams.stream_high_value_notifications(spark, folder)
    assert outbox.exceptAll(rules.high_value_notifications(orders)).count() == 0
    alerts = streams.stream_fraud_alerts(spark, folder).drop("alert_ts")
    batch_alerts = rules.fraud_alerts(orders).drop("alert_ts")
    assert alerts.count() == batch_alerts.count() and alerts.exceptAll(batch_alerts).count() == 0


def test_log_schema_is_fixed(spark, data_root):
    df = logs.read_log(spark, os.path.join(data_root, "odd", "order_log.parquet"))
    assert df.schema == LOG_SCHEMA


def _windows(spark, rows):
    """Counts made up for the test: key, start in hours since the epoch, count."""
    frame = spark.createDataFrame(rows, "key string, hour long, order_count long")
    start = F.timestamp_seconds(F.col("hour") * 3600)
    return frame.select("key", start.alias("window_start"), (start + F.expr("interval 10 seconds")).alias("window_end"), "order_count")


def test_merged_days_then_new_batches(spark, scratch):
    table = os.path.join(scratch, "windows")
    read = lambda: {
        (r["key"], r["hour"]): r["order_count"]
        for r in jobs.read_counts(spark, table).withColumn("hour", F.unix_seconds("window_start") / 3600).collect()
    }
    sinks.write_once(_windows(spark, [("a", 0, 1), ("b", 30, 2)]), 0, table)
    sinks.write_once(_windows(spark, [("a", 0, 3)]), 1, table)
    assert sinks.merge_windows(spark, table, jobs.COUNTS) == 1
    assert read() == {("a", 0): 4, ("b", 30): 2}
    sinks.write_once(_windows(spark, [("b", 30, 5), ("c", 31, 1)]), 2, table)
    sinks.write_once(_windows(spark, [("b", 30, 100)]), 2, table)
    expected = {("a", 0): 4, ("b", 30): 7, ("c", 31): 1}
    assert read() == expected
    assert sinks.merge_windows(spark, table, jobs.COUNTS) == sinks.merge_windows(spark, table, jobs.COUNTS) == 2
    assert read() == expected
    # Merged batches are no longer opened: a damaged one does no harm, nor does the old version of a day.
    for folder in ("batch_id=0", "batch_id=2", "_merged/upto=1/day=1"):
        for name in os.listdir(os.path.join(table, folder)):
            if name.endswith(".parquet"):
                open(os.path.join(table, folder, name), "wb").close()
    assert read() == expected


def test_a_partition_that_runs_ahead_does_not_make_others_late(spark, scratch):
    """Orders of partition 1 are two days older than those of partition 0, over two batches."""
    orders = lambda rows: spark.createDataFrame(rows, "partition int, offset long, key string, record_ts string").withColumn(
        "record_ts", F.col("record_ts").cast("timestamp")
    )
    landed, run = os.path.join(scratch, "landed"), os.path.join(scratch, "counts")
    first = orders([(0, 1, "a", "2025-03-05 10:00:00"), (1, 1, "b", "2025-03-03 10:00:00")])
    later = orders([(1, 2, "b", "2025-03-03 10:00:01"), (0, 2, "a", "2025-03-03 10:00:00"), (1, 3, "b", "2025-03-03 11:00:00")])
    for batch in (first, later):
        batch.write.mode("append").parquet(landed)
        stream = spark.readStream.schema(batch.schema).parquet(landed)
        jobs.start_counts(stream, os.path.join(run, "table"), os.path.join(run, "_checkpoint")).awaitTermination()
    got = sorted((r["key"], r["order_count"]) for r in jobs.read_counts(spark, os.path.join(run, "table")).collect())
    assert got == [("a", 1), ("b", 1), ("b", 2)]


def test_avro_ingest_across_restarts(spark, data_root, scratch):
    from orderlens.plans import tables
    from orderlens.schemas import ENTITY_COLUMNS
    from orderlens.sources import avro_orders

    folder = os.path.join(data_root, "odd")
    source = os.path.join(folder, "avro_order_log.parquet")
    registry = tables.schema_registry(spark, folder)
    chunks = _split_log(spark, source, os.path.join(scratch, "chunks"), 3)
    live = os.path.join(scratch, "live")
    os.makedirs(live)
    run = os.path.join(scratch, "run")
    for upto in (1, 3, 3):
        _stage(spark, chunks, live, upto)
        q, entities_dir, quarantine_dir = jobs.ingest_avro(spark, live, registry, run)
        q.awaitTermination()
    log = logs.read_log(spark, source)
    expected = avro_orders.avro_entities(log, registry)
    landed = sinks.read_table(spark, entities_dir, ENTITY_COLUMNS)
    assert landed.count() == expected.count() and landed.exceptAll(expected).count() == 0
    positions = log.select("partition", "offset").distinct().count()
    assert landed.count() + spark.read.parquet(quarantine_dir).count() == positions


def test_landed_fan_out_across_runs(spark, data_root, scratch):
    source = os.path.join(data_root, "odd", "order_log.parquet")
    chunks = _split_log(spark, source, os.path.join(scratch, "chunks"), 2)
    live = os.path.join(scratch, "live")
    os.makedirs(live)
    run = os.path.join(scratch, "run")
    now = "2025-03-07T00:00:00"
    for upto in (1, 2):
        _stage(spark, chunks, live, upto)
        queries, outs = jobs.json_topology(spark, live, run, now=now)
        jobs.await_all(queries)
    orders = json_orders.json_orders(logs.read_log(spark, source), now)
    high = sinks.read_table(spark, outs["high_value"], ORDER_EVENT_COLUMNS)
    assert high.count() == rules.high_value_orders(orders).count()
    assert high.exceptAll(rules.high_value_orders(orders)).count() == 0
    outbox = spark.read.parquet(outs["outbox"]).drop("batch_id")
    assert outbox.count() == rules.high_value_notifications(orders).count()
    counts = {(r["key"], r["window_start"]): r["order_count"] for r in jobs.read_counts(spark, outs["counts_10s"]).collect()}
    replay = {(r["key"], r["window_start"]): r["order_count"] for r in windows.order_counts_replay(orders).collect()}
    assert counts == replay
    sales = {tuple(r) for r in jobs.read_sales(spark, outs["sales_1h"]).select("customer_id", "window_start", "total_sales").collect()}
    expected = windows.customer_sales_replay(orders).select("customer_id", "window_start", "total_sales")
    assert sales == {tuple(r) for r in expected.collect()}
