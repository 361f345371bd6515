"""Streaming jobs: the JSON and Avro order topologies as restartable queries.

A log is landed once, as a table of valid orders and a quarantine. Every output
is a query of its own that follows the commit list of the landed table (see
``sources.commits``), so that each can stop and resume alone, and a landing
batch that is written again after a failure changes none of them.

Every micro-batch of a windowed output applies the late-record rule from the
stream time that each log partition had reached, drops its late records, and
writes what the others add to their windows. No state is kept between batches
but one stream time per log partition, and a partition that runs ahead never
makes the records of another one late.

Each job takes a ``Pace``: how often it starts a batch and how much it reads.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderlens.operators import rules, windows
from orderlens.schemas import ENTITY_COLUMNS, LANDED_ENTITY_SCHEMA, LANDED_ORDER_SCHEMA, ORDER_EVENT_COLUMNS, SALES_TOTAL
from orderlens.sources import avro_orders, json_orders
from orderlens.sources.logs import read_log_stream
from orderlens.streaming import sinks
from orderlens.streaming.feeds import Feed, Pace, follow

COUNTS = sinks.Windows(["key", "window_start", "window_end"], {"order_count": "bigint"}, "time_10s")
SALES = sinks.Windows(["customer_id", "window_start", "window_end"], {"total_sales": SALES_TOTAL, "order_count": "bigint"}, "time_1h")
_REJECTED = ["partition", "offset", "key", "record_ts", "value", "reject_reason"]


# Running queries ----------------------------------------------------------------


def start(
    source: Feed | DataFrame, checkpoint: str, write: Callable[[DataFrame, int], None], pace: Pace = Pace()
) -> StreamingQuery:
    """Pass the rows of every micro-batch of ``source`` and the batch's number to ``write``."""
    feed = source if isinstance(source, Feed) else Feed(source, lambda batch: batch)
    writer = feed.stream.writeStream.foreachBatch(lambda batch, batch_id: write(feed.rows(batch), batch_id))
    return writer.option("checkpointLocation", checkpoint).trigger(**(pace.trigger or {"availableNow": True})).start()


def _start_windows(orders, table_dir: str, checkpoint: str, pace: Pace, late: str, aggregate, kind: sinks.Windows) -> StreamingQuery:
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if not sinks.is_written(spark, table_dir, batch_id):
            before = sinks.stream_times(spark, table_dir, batch_id)
            flagged = windows.with_late_flags(batch, started=sinks.times_frame(spark, before))
            kept = aggregate(flagged.filter(F.col(late) == F.lit(False)))
            sinks.write_once(kept, batch_id, table_dir, times=sinks.times_after(batch, before))
        if (batch_id + 1) % sinks.MERGE_EVERY == 0:
            sinks.merge_windows(spark, table_dir, kind)

    return start(orders, checkpoint, write, pace)


def start_counts(orders: Feed | DataFrame, table_dir: str, checkpoint: str, pace: Pace = Pace()) -> StreamingQuery:
    """Keep 10-second counts per record key current from landed orders."""
    return _start_windows(orders, table_dir, checkpoint, pace, "late_10s", windows.order_counts, COUNTS)


def start_sales(orders: Feed | DataFrame, table_dir: str, checkpoint: str, pace: Pace = Pace()) -> StreamingQuery:
    """Keep hourly sales per customer current from landed orders."""
    return _start_windows(orders, table_dir, checkpoint, pace, "late_1h", windows.customer_sales, SALES)


def start_copy(rows: Feed, table_dir: str, checkpoint: str, pace: Pace = Pace()) -> StreamingQuery:
    """Write what each batch of a landed table gives to a table of its own."""
    return start(rows, checkpoint, lambda batch, batch_id: sinks.write_once(batch, batch_id, table_dir), pace)


def await_all(queries: list[StreamingQuery]) -> None:
    for q in queries:
        q.awaitTermination()


def read_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    return sinks.read_windows(spark, table_dir, COUNTS)


def read_sales(spark: SparkSession, table_dir: str) -> DataFrame:
    return sinks.read_windows(spark, table_dir, SALES)


# Landing --------------------------------------------------------------------------


def _start_landing(raw: Feed | DataFrame, run_dir: str, pace: Pace, classify, table: str, columns: list[str]):
    good_dir, bad_dir = os.path.join(run_dir, table), os.path.join(run_dir, "quarantine")
    valid = F.col("reject_reason").isNull()

    def write(batch: DataFrame, batch_id: int) -> None:
        sinks.split_once(classify(batch), batch_id, {good_dir: (valid, columns), bad_dir: (~valid, _REJECTED)})

    return start(raw, os.path.join(run_dir, "_checkpoints", "ingest"), write, pace), good_dir, bad_dir


def ingest_json(spark: SparkSession, log: str | Feed, run_dir: str, pace: Pace = Pace(), now=None, storage: str = "parquet"):
    """Land the order log: valid orders to ``orders``, rejects to ``quarantine``.

    Every position lands in exactly one of the tables, once, across restarts.
    ``log`` is a log's path, or a feed of its records. Returns the query and the two folders.
    """
    raw = log if isinstance(log, Feed) else read_log_stream(spark, log, pace.limits(), storage)
    return _start_landing(raw, run_dir, pace, lambda b: json_orders.classify_json_orders(b, now), "orders", ORDER_EVENT_COLUMNS)


def ingest_avro(spark: SparkSession, log: str | Feed, registry: DataFrame, run_dir: str, pace: Pace = Pace(), storage: str = "parquet"):
    """Land the Avro log: entities to ``entities``, rejects to ``quarantine``; see ``ingest_json``."""
    raw = log if isinstance(log, Feed) else read_log_stream(spark, log, pace.limits(), storage)
    return _start_landing(raw, run_dir, pace, lambda b: avro_orders.classify_avro_orders(b, registry), "entities", ENTITY_COLUMNS)


def landed_order_stream(spark: SparkSession, orders_dir: str, pace: Pace = Pace()) -> Feed:
    """Orders as they land in an order table written by ``ingest_json``, each once."""
    landed = follow(spark, orders_dir, LANDED_ORDER_SCHEMA, pace)
    return landed.map(lambda rows: rows.drop("batch_id").withColumn("topic", F.lit("orders")))


def landed_entity_stream(spark: SparkSession, entities_dir: str, pace: Pace = Pace()) -> Feed:
    """Entities as they land in a table written by ``ingest_avro``, each once."""
    return follow(spark, entities_dir, LANDED_ENTITY_SCHEMA, pace).map(lambda rows: rows.drop("batch_id"))


# Whole topologies ---------------------------------------------------------------


def json_topology(
    spark: SparkSession, log: str | Feed, run_dir: str, pace: Pace = Pace(), now=None, storage: str = "parquet"
) -> tuple[list[StreamingQuery], dict[str, str]]:
    """Land the order log once, then run the five outputs from the landed orders.

    With a pace that stops at the end of the log the landing finishes before the
    outputs start; otherwise all run together, and the outputs pick up each
    landed batch. Returns the started queries and the folder of each table.
    """
    ingest, orders_dir, quarantine_dir = ingest_json(spark, log, run_dir, pace, now, storage)
    if pace.stops:
        ingest.awaitTermination()
    orders = landed_order_stream(spark, orders_dir, pace)
    outs = {name: os.path.join(run_dir, name) for name in ["high_value", "alerts", "outbox", "counts_10s", "sales_1h"]}
    cks = {name: os.path.join(run_dir, "_checkpoints", name) for name in outs}
    high_value = orders.map(lambda o: rules.high_value_orders(o).drop("topic"))
    alerts = orders.map(lambda o: rules.fraud_alerts(o, now))
    queries = [
        ingest,
        start_copy(high_value, outs["high_value"], cks["high_value"], pace),
        start_copy(alerts, outs["alerts"], cks["alerts"], pace),
        start_copy(orders.map(rules.high_value_notifications), outs["outbox"], cks["outbox"], pace),
        start_counts(orders, outs["counts_10s"], cks["counts_10s"], pace),
        start_sales(orders, outs["sales_1h"], cks["sales_1h"], pace),
    ]
    outs["orders"], outs["quarantine"] = orders_dir, quarantine_dir
    return queries, outs


def avro_topology(
    spark: SparkSession, log: str | Feed, registry: DataFrame, run_dir: str, pace: Pace = Pace(), storage: str = "parquet"
) -> tuple[list[StreamingQuery], dict[str, str]]:
    """Land the Avro log once, then run counts, sales and the V1 view from the landed entities.

    The landing decodes each record by its writer schema; the outputs re-key
    by order id and convert to order events without decoding again.
    """
    ingest, entities_dir, quarantine_dir = ingest_avro(spark, log, registry, run_dir, pace, storage)
    if pace.stops:
        ingest.awaitTermination()
    entities = landed_entity_stream(spark, entities_dir, pace)
    events = entities.map(lambda e: avro_orders.avro_path_orders(e).withColumn("topic", F.lit("orders-avro")))
    outs = {name: os.path.join(run_dir, name) for name in ["counts_10s", "sales_1h", "view_v1"]}
    cks = {name: os.path.join(run_dir, "_checkpoints", name) for name in outs}
    queries = [
        ingest,
        start_counts(events, outs["counts_10s"], cks["counts_10s"], pace),
        start_sales(events, outs["sales_1h"], cks["sales_1h"], pace),
        start_copy(entities.map(avro_orders.entity_view_v1), outs["view_v1"], cks["view_v1"], pace),
    ]
    outs["entities"], outs["quarantine"] = entities_dir, quarantine_dir
    return queries, outs
