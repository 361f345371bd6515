"""Batch jobs over a folder of input tables, one function per report or feed.

Every function takes the Spark session and the folder holding the tables
(``order_log.parquet``, ``avro_order_log.parquet``, ...) and returns a
DataFrame; nothing is collected except small scalars (a default anchor time,
the writer schema). Jobs that must persist their output (outboxes,
quarantines, created orders, published log records) write under
``spark.checkpoint.dir`` and return the written table.

Point-in-time reports default their anchor to the newest record time of the
log they read, i.e. "as of the end of the log".
"""

from __future__ import annotations

import datetime as _dt
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.times import epoch_micros, floor_instant, instant_of_wall_time, truncate_millis, utc_wall_time, wire_time_text
from orderlens.operators import backtest, bursts, fulfilment, intake, reports, rules, spending, windows
from orderlens.plans import tables
from orderlens.schemas import (
    AVRO_ORDER_TOPIC,
    AVRO_PRICE,
    DEFAULT_EVENT_TYPE,
    DEFAULT_STATUS,
    ENTITY_COLUMNS,
    ENTITY_VERSION,
    FRAUD_ALERT_TOPIC,
    HIGH_VALUE_TOPIC,
    ORDER_EVENT_TYPE_ID,
    ORDER_STATUSES,
    ORDER_SUBJECT,
    ORDER_TOPIC,
    REPORT_PERIOD_SECONDS,
    WINDOW_1H,
    WINDOW_10S,
)
from orderlens.sources import archive, avro_orders, change_events, json_orders, logs, sinks, typed_json

_DAY_MICROS = 24 * 3600 * 1_000_000


def source_position() -> Column:
    """Position of the record that a published record was made from, as text."""
    return F.concat_ws(":", "source_partition", "source_offset")


def _fixed_now(now):
    """Pin the processing clock once per job so every output of it agrees."""
    if now is not None:
        return now
    return _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)


# Logs and decoding ---------------------------------------------------------


def log_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order log as string-keyed records, one per position."""
    return logs.log_scan(tables.order_log(spark, data_dir))


def change_feed_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The change topic from its earliest offset, key and value as raw text."""
    return logs.change_feed_scan(tables.change_feed(spark, data_dir))


def json_order_decode(spark: SparkSession, data_dir: str, now=None) -> DataFrame:
    """Typed, validated orders of the JSON order log."""
    return json_orders.json_orders(tables.order_log(spark, data_dir), now)


def _orders(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Valid JSON orders with only the columns a job reads (plus their position)."""
    return json_orders.json_orders(tables.order_log(spark, data_dir), columns=list(columns))


def bad_record_skip(spark: SparkSession, data_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Order-log records that do not decode, written to a quarantine table."""
    rejects = json_orders.json_order_rejects(tables.order_log(spark, data_dir))
    target = quarantine_dir or os.path.join(sinks.run_folder(spark, "order_quarantine"), "quarantine")
    return sinks.write_table(rejects, target)


def typed_json_decode(spark: SparkSession, data_dir: str, now=None) -> DataFrame:
    """The mixed-type JSON log decoded by each record's type header."""
    return typed_json.typed_json_decode(tables.typed_log(spark, data_dir), now)


def avro_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded Avro order entities, one per log position."""
    return avro_orders.avro_entities(tables.avro_order_log(spark, data_dir), tables.schema_registry(spark, data_dir))


def avro_order_decode(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Decoded Avro order entities; undecodable records go to a quarantine table.

    One decoding pass writes both tables: the positions are written once,
    partitioned by whether they decoded (``decoded=true`` holds the entities,
    ``decoded=false`` the quarantine with its reasons).
    """
    classified = avro_orders.classify_avro_orders(
        tables.avro_order_log(spark, data_dir), tables.schema_registry(spark, data_dir)
    )
    target = out_dir or os.path.join(sinks.run_folder(spark, "avro_decode"), "positions")
    positions = classified.select(
        "topic", *ENTITY_COLUMNS, "value", "reject_reason"
    ).distinct()
    positions.withColumn("decoded", F.col("reject_reason").isNull()).write.partitionBy("decoded").parquet(target)
    return spark.read.parquet(target).filter(F.col("decoded").cast("string") == "true").select(ENTITY_COLUMNS)


def avro_bad_record_skip(spark: SparkSession, data_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Avro-log records that do not decode, with a reason, written to a quarantine table."""
    classified = avro_orders.classify_avro_orders(
        tables.avro_order_log(spark, data_dir), tables.schema_registry(spark, data_dir)
    )
    target = quarantine_dir or os.path.join(sinks.run_folder(spark, "avro_quarantine"), "quarantine")
    return sinks.write_table(avro_orders.rejected_entities(classified), target)


def avro_schema_resolve(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest registered schema per subject."""
    return avro_orders.latest_schemas(tables.schema_registry(spark, data_dir))


def entity_to_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Avro entities as order events: created time as UTC wall time, default event type."""
    return avro_orders.entity_to_event(avro_entities(spark, data_dir))


def entity_view_v1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Avro entities in the V1 listener view, with version, partition and offset."""
    return avro_orders.entity_view_v1(avro_entities(spark, data_dir))


def rekey_by_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Avro entities keyed by their order id; the original record key is kept."""
    return avro_orders.rekey_by_order(avro_entities(spark, data_dir))


def avro_path_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Avro-path orders: decoded, re-keyed by order id, converted to events."""
    return avro_orders.avro_path_orders(avro_entities(spark, data_dir))


def schema_version_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Framed Avro records per writer schema id, how many decode, and whether the id is registered."""
    return avro_orders.schema_version_mix(
        tables.avro_order_log(spark, data_dir), tables.schema_registry(spark, data_dir)
    )


def decode_quality_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded and rejected records per log and hour of record time."""
    json_rows = json_orders.classify_json_orders(tables.order_log(spark, data_dir), keep_value=False)
    avro_rows = avro_orders.classify_avro_orders(
        tables.avro_order_log(spark, data_dir), tables.schema_registry(spark, data_dir)
    )

    def positions(df: DataFrame) -> DataFrame:
        return df.select(
            "topic", "partition", "offset", "record_ts", F.col("reject_reason").isNull().alias("ok")
        ).distinct()

    both = positions(json_rows).unionByName(positions(avro_rows))
    return (
        both.groupBy("topic", floor_instant(F.col("record_ts"), WINDOW_1H).alias("hour"))
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count(F.when(F.col("ok"), True)).alias("valid"),
            F.count(F.when(~F.col("ok"), True)).alias("rejected"),
        )
    )


def order_row_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every past version of each row of the orders table, with the time span in which it held."""
    changes = change_events.classify_changes(tables.change_feed(spark, data_dir))
    return change_events.row_history(changes.filter(F.col("reject_reason").isNull()))


def order_fulfilment_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long orders stay in each status and where they go next."""
    changes = change_events.classify_changes(tables.change_feed(spark, data_dir)).filter(F.col("reject_reason").isNull())
    return fulfilment.fulfilment_times(fulfilment.status_stays(change_events.row_changes(changes)))


def log_archive(
    spark: SparkSession, data_dir: str, archive_dir: str | None = None, storage: str = "parquet", options: dict[str, str] | None = None
) -> DataFrame:
    """All four logs archived in the chosen storage format, read back unchanged."""
    landed = {
        "order_log": tables.order_log(spark, data_dir),
        "avro_order_log": tables.avro_order_log(spark, data_dir),
        "typed_log": tables.typed_log(spark, data_dir),
        "change_feed": tables.change_feed(spark, data_dir),
    }
    target = archive_dir or os.path.join(sinks.run_folder(spark, "log_archive"), "archive")
    archive.archive_logs(landed, target, storage, options)
    return archive.read_archive(spark, target, storage, options)


# Rules ----------------------------------------------------------------------


def high_value_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders priced at 1000 or more (exact decimals); quantity plays no part."""
    return rules.high_value_orders(json_order_decode(spark, data_dir))


def fraud_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders tripping a fraud rule: price of 5000 or more, quantity over 100, or total of 10000 or more."""
    return rules.fraud_candidates(json_order_decode(spark, data_dir))


def fraud_alerts(spark: SparkSession, data_dir: str, now=None) -> DataFrame:
    """One alert per fraud candidate with its reason and severity, stamped with the processing time."""
    return rules.fraud_alerts(json_order_decode(spark, data_dir), now)


def high_value_notifications(spark: SparkSession, data_dir: str, outbox_dir: str | None = None) -> DataFrame:
    """Text-message outbox rows for high-value orders, appended to the outbox table."""
    rows = rules.high_value_notifications(_orders(spark, data_dir, "order_id", "customer_id", "price"))
    target = outbox_dir or os.path.join(sinks.run_folder(spark, "notification_outbox"), "outbox")
    if sinks.holds_files(spark, target):
        rows = rows.join(spark.read.parquet(target).select("partition", "offset"), ["partition", "offset"], "left_anti")
    rows.write.mode("append").parquet(target)
    return spark.read.parquet(target)


def fraud_alert_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts and their total order value per hour of record time and severity."""
    return rules.fraud_alert_summary(_orders(spark, data_dir, "record_ts", "price", "quantity"))


def repeat_payment_alerts(spark: SparkSession, data_dir: str, gap_seconds: float = 10, min_orders: int = 3) -> DataFrame:
    """Customers who place many orders within a short time."""
    orders = _orders(spark, data_dir, "order_id", "customer_id", "record_ts", "price")
    return bursts.repeat_payment_alerts(orders, gap_seconds, min_orders)


def unusual_spend_alerts(spark: SparkSession, data_dir: str, factor: float | str = 10, min_orders: int = 5) -> DataFrame:
    """Orders priced far above what their customer usually pays."""
    placed = bursts.first_deliveries(_orders(spark, data_dir, "order_id", "customer_id", "record_ts", "price"))
    return spending.unusual_spend_alerts(sinks.materialize(placed), factor, min_orders)


def fraud_rule_backtest(spark: SparkSession, data_dir: str, rule_sets: dict[str, rules.FraudLimits] | None = None) -> DataFrame:
    """Alerts that all past orders would give under other fraud limits, next to those of the live ones."""
    return backtest.fraud_rule_backtest(_orders(spark, data_dir, "customer_id", "price", "quantity"), rule_sets)


def avro_high_value_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The high-value test applied to Avro-path orders."""
    return rules.high_value_orders(avro_path_orders(spark, data_dir))


def avro_fraud_alerts(spark: SparkSession, data_dir: str, now=None) -> DataFrame:
    """The fraud rules and severities applied to Avro-path orders."""
    return rules.fraud_alerts(avro_path_orders(spark, data_dir), now)


# Publishing -------------------------------------------------------------------


def order_json_value(orders: DataFrame):
    """JSON text of an order with the seven wire fields (fractions of seconds dropped)."""
    return F.to_json(
        F.struct(
            F.col("order_id").alias("orderId"),
            F.col("customer_id").alias("customerId"),
            F.col("quantity").alias("quantity"),
            F.col("price").alias("price"),
            F.col("event_type").alias("eventType"),
            F.col("status").alias("status"),
            wire_time_text(F.col("order_ts")).alias("timestamp"),
        )
    )


def json_order_records(orders: DataFrame) -> DataFrame:
    """Order-log records keyed by order id with a type header value."""
    return orders.select(
        F.col("partition").alias("source_partition"),
        F.col("offset").alias("source_offset"),
        F.col("order_id").alias("key"),
        order_json_value(orders).alias("value"),
        F.lit(ORDER_EVENT_TYPE_ID).alias("type_id"),
    )


def json_order_publish(spark: SparkSession, data_dir: str, log_dir: str | None = None) -> DataFrame:
    """Valid orders encoded as JSON log records, appended to an order log table."""
    records = json_order_records(json_order_decode(spark, data_dir))
    run = sinks.run_folder(spark, "order_log_out")
    records = sinks.write_table(records, os.path.join(run, "records"))
    sinks.append_to_log(records, log_dir or os.path.join(run, "log"), ORDER_TOPIC, headers=sinks.headers_column(F.col("type_id")))
    return records


def high_value_records(orders: DataFrame) -> DataFrame:
    """High-value orders as JSON records under their original key, without headers."""
    return rules.high_value_orders(orders).select(
        F.col("partition").alias("source_partition"),
        F.col("offset").alias("source_offset"),
        "key",
        order_json_value(orders).alias("value"),
    )


def high_value_publish(spark: SparkSession, data_dir: str, log_dir: str | None = None) -> DataFrame:
    """High-value orders written to their own log, input key unchanged, no headers."""
    records = high_value_records(json_order_decode(spark, data_dir))
    run = sinks.run_folder(spark, "high_value_log")
    records = sinks.write_table(records, os.path.join(run, "records"))
    sinks.append_to_log(records, log_dir or os.path.join(run, "log"), HIGH_VALUE_TOPIC)
    return records


def fraud_alert_records(alerts: DataFrame) -> DataFrame:
    """Fraud alerts as JSON records under the order's record key."""
    value = F.to_json(
        F.struct(
            F.col("order_id").alias("orderId"),
            F.col("customer_id").alias("customerId"),
            F.col("reason").alias("reason"),
            F.col("severity").alias("severity"),
            wire_time_text(F.col("alert_ts")).alias("timestamp"),
        )
    )
    return alerts.select(
        F.col("partition").alias("source_partition"),
        F.col("offset").alias("source_offset"),
        "key",
        value.alias("value"),
    )


def fraud_alert_publish(spark: SparkSession, data_dir: str, log_dir: str | None = None, now=None) -> DataFrame:
    """Fraud alerts as JSON under the order's record key, appended to the alert log."""
    records = fraud_alert_records(fraud_alerts(spark, data_dir, _fixed_now(now)))
    run = sinks.run_folder(spark, "fraud_alert_log")
    records = sinks.write_table(records, os.path.join(run, "records"))
    sinks.append_to_log(records, log_dir or os.path.join(run, "log"), FRAUD_ALERT_TOPIC)
    return records


def avro_order_publish(spark: SparkSession, data_dir: str, log_dir: str | None = None) -> DataFrame:
    """Decoded entities re-encoded with the subject's latest schema, appended to an Avro log."""
    registry = tables.schema_registry(spark, data_dir)
    records = avro_orders.avro_order_publish(avro_entities(spark, data_dir), registry, ORDER_SUBJECT)
    run = sinks.run_folder(spark, "avro_log_out")
    records = sinks.write_table(records, os.path.join(run, "records"))
    sinks.append_to_log(records, log_dir or os.path.join(run, "log"), AVRO_ORDER_TOPIC)
    return records


def order_log_to_avro(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Orders of the JSON log as framed Avro records, appended once to an Avro log; misfits go to ``rejected``.

    An order without a payload time takes its record time. Prices are never rounded.
    """
    run = run_dir or sinks.run_folder(spark, "order_log_to_avro")
    orders = json_orders.json_orders(tables.order_log(spark, data_dir), now=utc_wall_time(F.col("record_ts")))
    price = F.col("price").try_cast(AVRO_PRICE)
    created = truncate_millis(instant_of_wall_time(F.col("order_ts")))
    reason = (
        F.when(~F.col("status").isin(ORDER_STATUSES), F.lit("unknown status"))
        .when(price.isNull() | (price != F.col("price")), F.lit("price not exact at two decimals within ten digits"))
        .when(created.isNull(), F.lit("order time out of range"))
    )
    orders = sinks.write_table(orders.withColumn("reject_reason", reason), os.path.join(run, "orders"))
    sinks.write_table(orders.filter(F.col("reject_reason").isNotNull()), os.path.join(run, "rejected"))
    entities = orders.filter(F.col("reject_reason").isNull()).select(
        "partition", "offset", "order_id", "customer_id", "quantity", price.alias("price"), "status",
        created.alias("created_at"), created.alias("updated_at"), F.lit(ENTITY_VERSION).cast("bigint").alias("version"),
    )
    records = avro_orders.avro_order_publish(entities, tables.schema_registry(spark, data_dir), ORDER_SUBJECT)
    records = sinks.write_table(records, os.path.join(run, "records"))
    sinks.append_new_to_log(records, os.path.join(run, "avro_order_log"), AVRO_ORDER_TOPIC, source_position())
    return records


def table_orders_publish(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Orders created in the shop's database, each appended once to an order log as JSON.

    Unreadable change events go to ``quarantine``, creations without customer, quantity or price to ``incomplete``.
    """
    run = run_dir or sinks.run_folder(spark, "table_orders")
    changes = sinks.write_table(change_events.classify_changes(tables.change_feed(spark, data_dir)), os.path.join(run, "changes"))
    bad = changes.filter(F.col("reject_reason").isNotNull())
    sinks.write_table(bad.select("partition", "offset", "record_ts", "value", "reject_reason").distinct(), os.path.join(run, "quarantine"))
    created = change_events.created_rows(changes.filter(F.col("reject_reason").isNull()))
    missing = F.coalesce(*[F.when(F.col(c).isNull(), F.lit(f"missing {c}")) for c in ("customer_id", "quantity", "price")])
    created = created.withColumn("reject_reason", missing)
    sinks.write_table(created.filter(F.col("reject_reason").isNotNull()), os.path.join(run, "incomplete"))
    orders = created.filter(F.col("reject_reason").isNull()).select(
        F.col("id").cast("string").alias("order_id"),
        "customer_id",
        "quantity",
        "price",
        F.lit(DEFAULT_EVENT_TYPE).alias("event_type"),
        F.coalesce("status", F.lit(DEFAULT_STATUS)).alias("status"),
        utc_wall_time(floor_instant(F.coalesce("created_at", "changed_at"), 1_000_000)).alias("order_ts"),
    )
    orders = sinks.write_table(orders, os.path.join(run, "orders"))
    records = orders.select("order_id", F.col("order_id").alias("key"), order_json_value(orders).alias("value"))
    type_header = sinks.headers_column(F.lit(ORDER_EVENT_TYPE_ID))
    sinks.append_new_to_log(records, os.path.join(run, "order_log"), ORDER_TOPIC, F.col("order_id"), type_header)
    return orders


# Windows ----------------------------------------------------------------------


def order_count_10s(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders per record key per 10-second window (null keys left out, nothing dropped as late)."""
    return windows.order_counts(_orders(spark, data_dir, "key", "record_ts"))


def customer_sales_1h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of price and order count per customer per hour (nothing dropped as late)."""
    return windows.customer_sales(_orders(spark, data_dir, "customer_id", "record_ts", "price"))


def _avro_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return avro_orders.avro_order_facts(tables.avro_order_log(spark, data_dir), tables.schema_registry(spark, data_dir))


def avro_order_count_10s(spark: SparkSession, data_dir: str) -> DataFrame:
    """Avro-path orders per order id per 10-second window."""
    return windows.order_counts(_avro_facts(spark, data_dir))


def avro_customer_sales_1h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Avro-path sales and order counts per customer per hour."""
    return windows.customer_sales(_avro_facts(spark, data_dir))


def combined_customer_sales_1h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly sales per customer over JSON and Avro orders together."""
    cols = ["partition", "offset", "customer_id", "record_ts", "price"]
    both = _orders(spark, data_dir, *cols).unionByName(_avro_facts(spark, data_dir).select(cols))
    return windows.customer_sales(both)


def late_record_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late flags per order; the decoded orders are checkpointed once for both passes."""
    return windows.late_record_policy(_orders(spark, data_dir, "key", "record_ts"), materialize=True)


def order_count_10s_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """10-second counts as a live store would hold them, late records dropped."""
    return windows.order_counts_replay(_orders(spark, data_dir, "key", "record_ts"), materialize=True)


def customer_sales_1h_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly sales as a live store would hold them, late records dropped."""
    orders = _orders(spark, data_dir, "key", "customer_id", "record_ts", "price")
    return windows.customer_sales_replay(orders, materialize=True)


def late_drop_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and late orders per log partition, for the counts and for the sales."""
    return windows.late_drop_summary(late_record_policy(spark, data_dir))


def redelivered_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order ids delivered at two or more log positions, with first and last record time."""
    return windows.redelivered_orders(_orders(spark, data_dir, "order_id", "record_ts"))


# Reports ----------------------------------------------------------------------


def _default_range(spark: SparkSession, data_dir: str, start, end, span_micros: int):
    if end is None:
        end = tables.latest_record_time(tables.order_log(spark, data_dir)) or 0
    if start is None:
        start = epoch_micros(end) - span_micros
    return start, end


def _between(log: DataFrame, start_us: int, stop_us: int) -> DataFrame:
    """Log records with a record time in ``[start, stop)``; the filter reaches the Parquet scan."""
    time = F.col("timestamp")
    return log.filter((time >= F.timestamp_micros(F.lit(start_us))) & (time < F.timestamp_micros(F.lit(stop_us))))


def _range_counts(spark: SparkSession, data_dir: str, start, end) -> DataFrame:
    """10-second counts of the windows that start in ``[start, end]``."""
    log = _between(tables.order_log(spark, data_dir), epoch_micros(start), epoch_micros(end) + WINDOW_10S)
    return windows.order_counts(json_orders.json_orders(log, columns=["key", "record_ts"]))


def window_range_scan(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """10-second count windows starting in ``[start, end]`` (default: the last five minutes)."""
    start, end = _default_range(spark, data_dir, start, end, REPORT_PERIOD_SECONDS * 1_000_000)
    return reports.window_range_scan(_range_counts(spark, data_dir, start, end), start, end)


def period_order_count(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Total 10-second order count over the windows starting in a range (default: the last five minutes)."""
    start, end = _default_range(spark, data_dir, start, end, REPORT_PERIOD_SECONDS * 1_000_000)
    return reports.period_order_count(_range_counts(spark, data_dir, start, end), start, end)


def order_count_comparison(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Last five minutes against the five before, at ``as_of`` (default: end of the log)."""
    log = tables.order_log(spark, data_dir)
    if as_of is None:
        as_of = tables.latest_record_time(log) or 0
    return reports.order_count_comparison(json_orders.json_orders(log, columns=["key", "record_ts"]), as_of)


def avro_order_count_comparison(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """The five-minute comparison over Avro-path orders (default anchor: end of the Avro log)."""
    log = tables.avro_order_log(spark, data_dir)
    if as_of is None:
        as_of = tables.latest_record_time(log) or 0
    at = epoch_micros(as_of)
    recent = _between(log, at - 2 * REPORT_PERIOD_SECONDS * 1_000_000 - WINDOW_10S, at + 1)
    orders = avro_orders.avro_order_facts(recent, tables.schema_registry(spark, data_dir))
    return reports.order_count_comparison(orders, as_of)


def order_count_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The period comparison for every logged report call, per the log it names.

    Of each log only the times that its calls ask for are read.
    """
    calls = tables.stats_calls(spark, data_dir)
    log = tables.order_log(spark, data_dir).filter(reports.asked_times(calls, ORDER_TOPIC, F.col("timestamp")))
    avro_log = tables.avro_order_log(spark, data_dir).filter(reports.asked_times(calls, AVRO_ORDER_TOPIC, F.col("timestamp")))
    json_counts = reports.bucket_counts(json_orders.json_orders(log, columns=["key", "record_ts"]), F.lit(ORDER_TOPIC))
    avro_orders_read = avro_orders.avro_order_facts(avro_log, tables.schema_registry(spark, data_dir))
    avro_counts = reports.bucket_counts(avro_orders_read, F.lit(AVRO_ORDER_TOPIC))
    return reports.order_count_report(calls, json_counts.unionByName(avro_counts))


def customer_sales_range_report(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Sales per customer over the hourly windows starting in ``[start, end]`` (default: the last day)."""
    start, end = _default_range(spark, data_dir, start, end, _DAY_MICROS)
    return reports.customer_sales_range_report(_orders(spark, data_dir, "customer_id", "record_ts", "price"), start, end)


# Intake -------------------------------------------------------------------------


def create_orders(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Order events created from ``json``-route requests, persisted before use."""
    created = intake.create_orders(tables.order_requests(spark, data_dir))
    target = out_dir or os.path.join(sinks.run_folder(spark, "created_orders"), "orders")
    return sinks.write_table(created, target)


def create_order_entities(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Order entities created from ``avro``-route requests; rejects go to their own table."""
    requests = tables.order_requests(spark, data_dir)
    run = out_dir or sinks.run_folder(spark, "created_entities")
    sinks.write_table(
        intake.order_request_rejects(requests).filter(F.col("route") == intake.AVRO_ROUTE),
        os.path.join(run, "rejected"),
    )
    return sinks.write_table(intake.create_order_entities(requests), os.path.join(run, "entities"))


def order_request_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order requests that produce no order or entity, with the rule they fail."""
    return intake.order_request_rejects(tables.order_requests(spark, data_dir))


def _create_once(create, requests: DataFrame, path: str) -> DataFrame:
    """All that was created from ``requests``, now or by earlier runs into ``path``."""
    if sinks.holds_files(requests.sparkSession, path):
        earlier = requests.sparkSession.read.parquet(path).select("request_id")
        requests = requests.join(earlier, "request_id", "left_anti")
    return sinks.write_table(create(requests), path, mode="append")


def created_order_records(created: DataFrame) -> DataFrame:
    """Created orders as JSON records of the order log."""
    return created.select("request_id", F.col("order_id").alias("key"), order_json_value(created).alias("value"))


def created_entity_records(created: DataFrame, registry: DataFrame) -> DataFrame:
    """Created entities as Avro records, framed with the latest schema."""
    value = avro_orders.entity_record_value(*avro_orders.writer_schema(registry, ORDER_SUBJECT))
    return created.select("request_id", F.col("order_id").alias("key"), value.alias("value"))


def json_order_intake(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Create orders, persist them, then publish each once as JSON to the order log."""
    requests = tables.order_requests(spark, data_dir)
    run = run_dir or sinks.run_folder(spark, "json_intake")
    sinks.write_table(
        intake.order_request_rejects(requests).filter(F.col("route") == intake.JSON_ROUTE),
        os.path.join(run, "rejected"),
    )
    created = _create_once(intake.create_orders, requests, os.path.join(run, "orders"))
    records = created_order_records(created)
    type_header = sinks.headers_column(F.lit(ORDER_EVENT_TYPE_ID))
    request = F.col("request_id").cast("string")
    sinks.append_new_to_log(records, os.path.join(run, "order_log"), ORDER_TOPIC, request, type_header)
    return created


def avro_order_intake(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Create entities, persist them, then publish each framed with the latest schema."""
    requests = tables.order_requests(spark, data_dir)
    registry = tables.schema_registry(spark, data_dir)
    run = run_dir or sinks.run_folder(spark, "avro_intake")
    sinks.write_table(
        intake.order_request_rejects(requests).filter(F.col("route") == intake.AVRO_ROUTE),
        os.path.join(run, "rejected"),
    )
    created = _create_once(intake.create_order_entities, requests, os.path.join(run, "entities"))
    records = created_entity_records(created, registry)
    request = F.col("request_id").cast("string")
    sinks.append_new_to_log(records, os.path.join(run, "avro_order_log"), AVRO_ORDER_TOPIC, request)
    return created

