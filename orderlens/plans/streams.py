"""Streaming jobs over a folder of input tables.

Each function starts its streaming queries, waits for them, writes under a
fresh run folder in ``spark.checkpoint.dir`` unless a ``run_dir`` is given, and
returns the resulting table. Passing the same ``run_dir`` again resumes from the
checkpoints: records already consumed are neither lost nor counted twice.
``pace`` bounds what each batch reads; the queries stop at the end of the log.
For queries that keep running see ``streaming.jobs`` and ``streaming.service``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators import rules
from orderlens.plans import batch as batch_jobs
from orderlens.plans import tables
from orderlens.schemas import ALERT_COLUMNS, ENTITY_COLUMNS, FRAUD_ALERT_TOPIC, HIGH_VALUE_TOPIC, ORDER_EVENT_COLUMNS
from orderlens.sources import avro_orders, change_events, sinks as table_sinks
from orderlens.sources.logs import header_value, log_scan, read_log, read_log_stream
from orderlens.streaming import jobs, publish, service, sinks
from orderlens.streaming.feeds import Feed, Pace

#: Parts of the orders table that a batch of changes can rewrite alone.
ORDER_BUCKETS = 256
_OUTBOX_COLUMNS = ["partition", "offset", "order_id", "customer_id", "price", "channel"]
_V1_COLUMNS = ["partition", "offset", "order_id", "customer_id", "quantity", "price", "order_ts", "status", "version"]


def _run_dir(spark: SparkSession, job: str, run_dir: str | None) -> str:
    return run_dir or table_sinks.run_folder(spark, job)


def _order_log(data_dir: str) -> str:
    return tables.table_path(data_dir, "order_log")


def _avro_log(data_dir: str) -> str:
    return tables.table_path(data_dir, "avro_order_log")


def _landed_orders(spark: SparkSession, data_dir: str, run: str, pace: Pace, now=None) -> Feed:
    """Land what is new in the order log, then follow the landed table."""
    q, orders_dir, _ = jobs.ingest_json(spark, _order_log(data_dir), run, pace, now)
    q.awaitTermination()
    return jobs.landed_order_stream(spark, orders_dir, pace)


def _rule_job(spark: SparkSession, data_dir: str, run: str, pace: Pace, now, rule, columns: list[str]) -> DataFrame:
    table = os.path.join(run, "table")
    orders = _landed_orders(spark, data_dir, run, pace, now)
    jobs.start_copy(orders.map(rule), table, os.path.join(run, "_checkpoint"), pace).awaitTermination()
    return sinks.read_table(spark, table, columns)


def stream_high_value_orders(
    spark: SparkSession, data_dir: str, run_dir: str | None = None, now=None, pace: Pace = Pace()
) -> DataFrame:
    """Continuously append high-value orders to the high-value table, each once."""
    run = _run_dir(spark, "stream_high_value", run_dir)
    return _rule_job(spark, data_dir, run, pace, now, lambda o: rules.high_value_orders(o).drop("topic"), ORDER_EVENT_COLUMNS)


def stream_fraud_alerts(spark: SparkSession, data_dir: str, run_dir: str | None = None, now=None, pace: Pace = Pace()) -> DataFrame:
    """Continuously classify fraud candidates into alerts stamped with batch time."""
    run = _run_dir(spark, "stream_fraud_alerts", run_dir)
    return _rule_job(spark, data_dir, run, pace, now, lambda o: rules.fraud_alerts(o, now), ALERT_COLUMNS)


def stream_high_value_notifications(
    spark: SparkSession, data_dir: str, run_dir: str | None = None, now=None, pace: Pace = Pace()
) -> DataFrame:
    """Continuously append high-value orders to the notification outbox."""
    run = _run_dir(spark, "stream_outbox", run_dir)
    return _rule_job(spark, data_dir, run, pace, now, rules.high_value_notifications, _OUTBOX_COLUMNS)


def stream_feed_publish(
    spark: SparkSession, data_dir: str, run_dir: str | None = None, now=None, pace: Pace = Pace(), storage: str = "parquet"
) -> DataFrame:
    """Publish high-value orders and fraud alerts to their own logs as keyed JSON, each once across restarts.

    ``storage`` is the format of the two logs.
    """
    run = _run_dir(spark, "stream_feeds", run_dir)
    logs = {HIGH_VALUE_TOPIC: os.path.join(run, "high_value_log"), FRAUD_ALERT_TOPIC: os.path.join(run, "fraud_alert_log")}
    orders = _landed_orders(spark, data_dir, run, pace, now)
    publish.start_order_feeds(orders, logs, os.path.join(run, "_checkpoint"), pace, now, storage).awaitTermination()
    high_value, alerts = (log_scan(read_log(spark, path, storage)) for path in logs.values())
    source = F.split(header_value(F.col("headers"), table_sinks.SOURCE_HEADER), ":")
    return high_value.unionByName(alerts).select(
        "topic",
        source[0].cast("int").alias("source_partition"),
        source[1].cast("bigint").alias("source_offset"),
        "key",
        F.col("value").cast("string").alias("value"),
    )


def order_table_sync(spark: SparkSession, data_dir: str, run_dir: str | None = None, pace: Pace = Pace()) -> DataFrame:
    """Keep a copy of the shop's orders table current from its change feed, deletes included.

    The table lies in buckets of ids, and a batch rewrites only those that it
    touches. A deleted row leaves its last change there, so that late changes
    never undo newer ones. Unreadable events go to ``quarantine``.
    """
    run = _run_dir(spark, "order_table", run_dir)
    table, quarantine_dir = os.path.join(run, "orders"), os.path.join(run, "quarantine")
    bucket = F.pmod(F.xxhash64("id"), F.lit(ORDER_BUCKETS)).cast("int")

    def write(batch: DataFrame, batch_id: int) -> None:
        events = change_events.classify_changes(batch).persist()
        newest = change_events.newest_changes(events.filter(F.col("reject_reason").isNull()))
        combine = lambda changes: change_events.newest_changes(changes).repartition(bucket)
        sinks.merge_parts(newest, batch_id, table, bucket, combine)
        bad = events.filter(F.col("reject_reason").isNotNull()).select("partition", "offset", "record_ts", "value", "reject_reason")
        sinks.append_once(bad, batch_id, quarantine_dir)
        events.unpersist()

    raw = read_log_stream(spark, tables.table_path(data_dir, "change_feed"), pace.limits())
    jobs.start(raw, os.path.join(run, "_checkpoint"), write, pace).awaitTermination()
    changes = sinks.read_parts(spark, table)
    if changes is None:
        changes = change_events.classify_changes(tables.change_feed(spark, data_dir).limit(0))
    return change_events.live_rows(changes)


def _landed_entities(spark: SparkSession, data_dir: str, run: str, pace: Pace) -> Feed:
    q, entities_dir, _ = jobs.ingest_avro(spark, _avro_log(data_dir), tables.schema_registry(spark, data_dir), run, pace)
    q.awaitTermination()
    return jobs.landed_entity_stream(spark, entities_dir, pace)


def stream_entity_view_v1(spark: SparkSession, data_dir: str, run_dir: str | None = None, pace: Pace = Pace()) -> DataFrame:
    """Continuously decode the Avro log into the V1 view; bad records are quarantined."""
    run = _run_dir(spark, "stream_view_v1", run_dir)
    view = _landed_entities(spark, data_dir, run, pace).map(avro_orders.entity_view_v1)
    jobs.start_copy(view, os.path.join(run, "view"), os.path.join(run, "_checkpoint"), pace).awaitTermination()
    return sinks.read_table(spark, os.path.join(run, "view"), _V1_COLUMNS)


def _counts_job(spark: SparkSession, run: str, orders: Feed, pace: Pace) -> DataFrame:
    table = os.path.join(run, "counts_10s")
    jobs.start_counts(orders, table, os.path.join(run, "_checkpoints", "counts_10s"), pace).awaitTermination()
    return jobs.read_counts(spark, table)


def _sales_job(spark: SparkSession, run: str, orders: Feed, pace: Pace) -> DataFrame:
    table = os.path.join(run, "sales_1h")
    jobs.start_sales(orders, table, os.path.join(run, "_checkpoints", "sales_1h"), pace).awaitTermination()
    return jobs.read_sales(spark, table)


def stream_order_count_10s(spark: SparkSession, data_dir: str, run_dir: str | None = None, pace: Pace = Pace()) -> DataFrame:
    """10-second counts per record key, kept current as records arrive."""
    run = _run_dir(spark, "stream_counts_10s", run_dir)
    return _counts_job(spark, run, _landed_orders(spark, data_dir, run, pace), pace)


def stream_customer_sales_1h(spark: SparkSession, data_dir: str, run_dir: str | None = None, pace: Pace = Pace()) -> DataFrame:
    """Hourly sales per customer, kept current as records arrive."""
    run = _run_dir(spark, "stream_sales_1h", run_dir)
    return _sales_job(spark, run, _landed_orders(spark, data_dir, run, pace), pace)


def stream_avro_order_count_10s(spark: SparkSession, data_dir: str, run_dir: str | None = None, pace: Pace = Pace()) -> DataFrame:
    """10-second Avro-path counts per order id, kept current as records arrive."""
    run = _run_dir(spark, "stream_avro_counts_10s", run_dir)
    return _counts_job(spark, run, _landed_entities(spark, data_dir, run, pace).map(avro_orders.avro_path_orders), pace)


def stream_avro_customer_sales_1h(spark: SparkSession, data_dir: str, run_dir: str | None = None, pace: Pace = Pace()) -> DataFrame:
    """Hourly Avro-path sales per customer, kept current as records arrive."""
    run = _run_dir(spark, "stream_avro_sales_1h", run_dir)
    return _sales_job(spark, run, _landed_entities(spark, data_dir, run, pace).map(avro_orders.avro_path_orders), pace)


def stream_resume(
    spark: SparkSession, data_dir: str, run_dir: str | None = None, runs: int = 2, pace: Pace = Pace()
) -> DataFrame:
    """Refresh the 10-second window table in successive runs from one checkpoint.

    Each run consumes what has arrived since the last committed batch; the
    table after the last run is returned.
    """
    run = _run_dir(spark, "stream_resume", run_dir)
    for _ in range(max(1, runs)):
        result = stream_order_count_10s(spark, data_dir, run, pace)
    return result


def json_order_ingest(spark: SparkSession, data_dir: str, run_dir: str | None = None, now=None, pace: Pace = Pace()) -> DataFrame:
    """Land the order log as a validated order table plus a quarantine; returns the order table."""
    run = _run_dir(spark, "json_ingest", run_dir)
    q, orders_dir, _ = jobs.ingest_json(spark, _order_log(data_dir), run, pace, now)
    q.awaitTermination()
    return sinks.read_table(spark, orders_dir, ORDER_EVENT_COLUMNS)


def avro_order_ingest(spark: SparkSession, data_dir: str, run_dir: str | None = None, pace: Pace = Pace()) -> DataFrame:
    """Land the Avro log as typed entities plus a quarantine; returns the entity table."""
    run = _run_dir(spark, "avro_ingest", run_dir)
    registry = tables.schema_registry(spark, data_dir)
    q, entities_dir, _ = jobs.ingest_avro(spark, _avro_log(data_dir), registry, run, pace)
    q.awaitTermination()
    return sinks.read_table(spark, entities_dir, ENTITY_COLUMNS)


_WINDOW_TABLES = {"counts_10s": jobs.COUNTS, "sales_1h": jobs.SALES}


def _summary(spark: SparkSession, outputs: dict[str, str]) -> DataFrame:
    """Rows per output table."""
    parts = []
    for name, path in outputs.items():
        kind = _WINDOW_TABLES.get(name)
        rows = sinks.read_windows(spark, path, kind) if kind else spark.read.parquet(path)
        parts.append(rows.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("output"), "rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def stream_fan_out(spark: SparkSession, data_dir: str, run_dir: str | None = None, pace: Pace = Pace()) -> DataFrame:
    """Run the whole JSON topology (landing, then five outputs); rows per output table."""
    run = _run_dir(spark, "stream_fan_out", run_dir)
    queries, outs = jobs.json_topology(spark, _order_log(data_dir), run, pace)
    jobs.await_all(queries)
    return _summary(spark, outs)


def avro_stream_topology(spark: SparkSession, data_dir: str, run_dir: str | None = None, pace: Pace = Pace()) -> DataFrame:
    """Run the whole Avro topology: decode, re-key, convert, count, sum, V1 view."""
    run = _run_dir(spark, "avro_topology", run_dir)
    registry = tables.schema_registry(spark, data_dir)
    queries, outs = jobs.avro_topology(spark, _avro_log(data_dir), registry, run, pace)
    jobs.await_all(queries)
    return _summary(spark, outs)


def live_window_table(
    spark: SparkSession, data_dir: str, run_dir: str | None = None, name: str = "counts_10s", pace: Pace = Pace()
) -> DataFrame:
    """Serve the current windows of a named live table of the JSON topology.

    The order log is landed and the named table brought up to date first. Windows
    are served while they are within a day of stream time.
    """
    run = _run_dir(spark, "live_tables", run_dir)
    orders = _landed_orders(spark, data_dir, run, pace)
    (_sales_job if name == "sales_1h" else _counts_job)(spark, run, orders, pace)
    return sinks.read_live_windows(spark, os.path.join(run, name), _WINDOW_TABLES[name])


def order_service(
    spark: SparkSession, data_dir: str, run_dir: str | None = None, pace: Pace = Pace(), storage: str = "parquet"
) -> DataFrame:
    """Run the whole order service over all requests: what became of each one, its alert and its high-value mark."""
    run = _run_dir(spark, "order_service", run_dir)
    requests, registry = tables.table_path(data_dir, "order_requests"), tables.schema_registry(spark, data_dir)
    return service.start_order_service(spark, requests, registry, run, pace, storage).outcomes()
