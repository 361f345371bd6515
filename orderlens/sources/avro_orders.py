"""The framed Avro order log: schema lookup, decoding, conversion and writing.

A record value is byte ``0x00``, a 4-byte big-endian schema id, then an Avro
binary body written with that schema. Frames are checked in SQL; bodies are
decoded by each record's writer schema in ``mapInArrow`` (see
``avro_codec``); encoding is pure SQL (see ``functions.avro_binary``).
Records that fail any check go to the quarantine with a reason.
"""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions import avro_binary
from orderlens.functions.times import utc_wall_time
from orderlens.schemas import (
    AVRO_PRICE,
    DEFAULT_EVENT_TYPE,
    ENTITY_COLUMNS,
    JSON_PRICE,
    ORDER_EVENT_COLUMNS,
    ORDER_STATUSES,
    ORDER_SUBJECT,
)
from orderlens.sources import avro_codec

# The codec travels with the task closure, so executors need not install this package.
cloudpickle.register_pickle_by_value(avro_codec)

# Writer schema used when the registry holds no version of the order subject:
# the order entity record, fields in wire order.
BUNDLED_ORDER_SCHEMA = (
    '{"type": "record", "name": "OrderEntity", "fields": ['
    '{"name": "orderId", "type": "string"}, '
    '{"name": "customerId", "type": "string"}, '
    '{"name": "quantity", "type": "int"}, '
    '{"name": "price", "type": {"type": "bytes", "logicalType": "decimal", "precision": 10, "scale": 2}}, '
    '{"name": "status", "type": {"type": "enum", "name": "OrderStatus", '
    '"symbols": ["PENDING", "CONFIRMED", "SHIPPED", "DELIVERED", "CANCELLED"]}}, '
    '{"name": "createdAt", "type": {"type": "long", "logicalType": "timestamp-millis"}}, '
    '{"name": "updatedAt", "type": {"type": "long", "logicalType": "timestamp-millis"}}, '
    '{"name": "version", "type": "long"}]}'
)

# A subject's versions are collected to build the decoder when there are at
# most this many; beyond it each record carries its schema text via a join.
MAX_COLLECTED_SCHEMAS = 10_000


def latest_schemas(registry: DataFrame) -> DataFrame:
    """One row per subject: the highest registered version, unchanged."""
    latest = registry.groupBy("subject").agg(
        F.max_by(F.struct("version", "schema_id", "schema_json"), F.col("version")).alias("r")
    )
    return latest.select("subject", "r.version", "r.schema_id", "r.schema_json")


def writer_schema(registry: DataFrame, subject: str = ORDER_SUBJECT) -> tuple[int | None, str]:
    """``(schema_id, schema_json)`` of the subject's latest version, else the bundled schema.

    One row is brought to the driver: the writer expression is built from it.
    """
    rows = latest_schemas(registry.filter(F.col("subject") == subject)).limit(1).collect()
    if not rows:
        return None, BUNDLED_ORDER_SCHEMA
    return int(rows[0]["schema_id"]), rows[0]["schema_json"]


def _subject_schemas(registry: DataFrame, subject: str) -> dict[int, str] | None:
    rows = (
        registry.filter(F.col("subject") == subject)
        .select("schema_id", "schema_json")
        .limit(MAX_COLLECTED_SCHEMAS + 1)
        .collect()
    )
    if len(rows) > MAX_COLLECTED_SCHEMAS:
        return None
    return {int(r["schema_id"]): r["schema_json"] for r in rows}


def frame_schema_id(value: Column) -> Column:
    """Schema id of a framed value (bytes 2-5, big-endian, signed)."""
    unsigned = F.conv(F.hex(F.substring(value, 2, 4)), 16, 10).cast("bigint")
    return (unsigned - F.when(unsigned >= F.lit(2**31), F.lit(2**32)).otherwise(F.lit(0))).cast("int")


def has_frame(value: Column) -> Column:
    """At least 5 bytes and a zero first byte."""
    return (F.octet_length(value) >= 5) & (F.substring(value, 1, 1) == F.unhex(F.lit("00")))


def frame_reason(value: Column) -> Column:
    return (
        F.when(value.isNull(), F.lit("tombstone"))
        .when(F.octet_length(value) == 0, F.lit("empty value"))
        .when(F.substring(value, 1, 1) != F.unhex(F.lit("00")), F.lit("first byte is not 0"))
        .when(F.octet_length(value) < 5, F.lit("frame shorter than 5 bytes"))
    )


_DECODED_DDL = (
    "topic string, partition int, offset bigint, key string, _ts_us bigint, value binary, "
    "schema_id int, _frame_error string, order_id string, customer_id string, quantity int, "
    "price_unscaled bigint, status string, created_ms bigint, updated_ms bigint, version bigint, "
    "decode_error string"
)


def classify_avro_orders(log: DataFrame, registry: DataFrame, subject: str = ORDER_SUBJECT) -> DataFrame:
    """Every Avro log row with its decoded entity fields and a ``reject_reason``.

    Only ids registered under ``subject`` decode; the rest are rejected as
    unknown. Fields are taken by name from each record's writer schema. No
    deduplication here; ``value`` is kept for rejected rows only.
    """
    schemas = _subject_schemas(registry, subject)
    value = F.col("value")
    sid = F.when(has_frame(value), frame_schema_id(value))
    base = log.select(
        "topic",
        "partition",
        "offset",
        F.col("key").cast("string").alias("key"),
        F.unix_micros("timestamp").alias("_ts_us"),
        "value",
        sid.alias("schema_id"),
        frame_reason(value).alias("_frame_error"),
    )
    if schemas is not None:
        known = F.col("schema_id").isin(list(schemas)) if schemas else F.lit(False)
        staged = base.select("*", F.when(known & F.col("_frame_error").isNull(), F.substr("value", F.lit(6))).alias("body"))
        staged = staged.withColumn(
            "_frame_error",
            F.coalesce(F.col("_frame_error"), F.when(~known, F.lit("unknown schema id"))),
        )
        statuses = list(ORDER_STATUSES)

        def decode(batches):
            return avro_codec.decode_entities(batches, schemas, statuses)

    else:
        subject_rows = registry.filter(F.col("subject") == subject).select("schema_id", "schema_json")
        staged = base.join(subject_rows, "schema_id", "left")
        staged = staged.select(
            *base.columns,
            F.when(F.col("schema_json").isNotNull() & F.col("_frame_error").isNull(), F.substr("value", F.lit(6))).alias("body"),
            "schema_json",
        ).withColumn(
            "_frame_error",
            F.coalesce(F.col("_frame_error"), F.when(F.col("schema_json").isNull(), F.lit("unknown schema id"))),
        )
        statuses = list(ORDER_STATUSES)

        def decode(batches):
            return avro_codec.decode_entities(batches, {}, statuses)

    decoded = staged.mapInArrow(decode, _DECODED_DDL)
    reason = F.coalesce(F.col("_frame_error"), F.col("decode_error"))
    return decoded.select(
        "topic",
        "partition",
        "offset",
        "key",
        F.timestamp_micros("_ts_us").alias("record_ts"),
        F.when(reason.isNotNull(), F.col("value")).alias("value"),
        "schema_id",
        "order_id",
        "customer_id",
        "quantity",
        (F.col("price_unscaled").cast("decimal(20,0)") / F.lit(100)).cast(AVRO_PRICE).alias("price"),
        "status",
        F.timestamp_millis("created_ms").alias("created_at"),
        F.timestamp_millis("updated_ms").alias("updated_at"),
        "version",
        reason.alias("reject_reason"),
    )


def valid_entities(classified: DataFrame, keep_topic: bool = False, columns: list[str] | None = None) -> DataFrame:
    """Decoded entities, one per log position (copies share every column).

    ``columns`` narrows the result (position columns are always kept), so the
    deduplicating shuffle carries only what a job reads.
    """
    wanted = [c for c in ENTITY_COLUMNS if columns is None or c in columns or c in ("partition", "offset")]
    cols = (["topic"] if keep_topic else []) + wanted
    return (
        classified.filter(F.col("reject_reason").isNull())
        .select(["topic"] + wanted)
        .distinct()
        .select(cols)
    )


def rejected_entities(classified: DataFrame) -> DataFrame:
    return (
        classified.filter(F.col("reject_reason").isNotNull())
        .select("topic", "partition", "offset", "key", "record_ts", "schema_id", "value", "reject_reason")
        .distinct()
        .drop("topic")
    )


def avro_entities(log: DataFrame, registry: DataFrame, columns: list[str] | None = None) -> DataFrame:
    return valid_entities(classify_avro_orders(log, registry), columns=columns)


def avro_order_facts(log: DataFrame, registry: DataFrame) -> DataFrame:
    """The Avro-path order columns windows and reports read, keyed by order id.

    Equal to the matching columns of ``avro_path_orders`` but deduplicated on
    only these columns.
    """
    entities = avro_entities(log, registry, columns=["order_id", "customer_id", "record_ts", "price"])
    return entities.select(
        "partition",
        "offset",
        F.col("order_id").alias("key"),
        "record_ts",
        "customer_id",
        F.col("price").cast(JSON_PRICE).alias("price"),
    )


def entity_to_event(entities: DataFrame) -> DataFrame:
    """Entities as order events: created time as UTC wall time, default event type."""
    return entities.select(
        "partition",
        "offset",
        "key",
        "record_ts",
        "order_id",
        "customer_id",
        "quantity",
        F.col("price").cast(JSON_PRICE).alias("price"),
        F.lit(DEFAULT_EVENT_TYPE).alias("event_type"),
        "status",
        utc_wall_time(F.col("created_at")).alias("order_ts"),
    ).select(ORDER_EVENT_COLUMNS)


def entity_view_v1(entities: DataFrame) -> DataFrame:
    """The V1 listener's view: version kept, update time dropped."""
    return entities.select(
        "partition",
        "offset",
        "order_id",
        "customer_id",
        "quantity",
        "price",
        utc_wall_time(F.col("created_at")).alias("order_ts"),
        "status",
        "version",
    )


def rekey_by_order(entities: DataFrame) -> DataFrame:
    """Replace the record key by the payload order id; the old key is kept."""
    return entities.select(
        *[F.col("order_id").alias("key") if c == "key" else F.col(c) for c in ENTITY_COLUMNS],
        F.col("key").alias("original_key"),
    )


def avro_path_orders(entities: DataFrame) -> DataFrame:
    """Avro entities re-keyed by order id and converted to order events."""
    return entity_to_event(rekey_by_order(entities))


def entity_record_value(schema_id: int | None, schema_json: str) -> Column:
    """Framed Avro value of an entity row, encoded in the JVM with the given schema."""
    body = avro_binary.encode_record(
        schema_json,
        {
            "orderId": F.col("order_id"),
            "customerId": F.col("customer_id"),
            "quantity": F.col("quantity"),
            "price": F.col("price").cast(AVRO_PRICE),
            "status": F.col("status"),
            "createdAt": F.col("created_at"),
            "updatedAt": F.col("updated_at"),
            "version": F.col("version"),
        },
    )
    return avro_binary.frame(schema_id, body) if schema_id is not None else body


def avro_order_publish(entities: DataFrame, registry: DataFrame, subject: str = ORDER_SUBJECT) -> DataFrame:
    """Records ready to append to the Avro log, written with the latest schema."""
    schema_id, schema_json = writer_schema(registry, subject)
    value = entity_record_value(schema_id, schema_json)
    return entities.select(
        F.col("partition").alias("source_partition"),
        F.col("offset").alias("source_offset"),
        F.col("order_id").alias("key"),
        value.alias("value"),
    )


def schema_version_mix(log: DataFrame, registry: DataFrame, subject: str = ORDER_SUBJECT) -> DataFrame:
    """Framed records per writer schema id, how many decode, and whether the id is registered."""
    classified = classify_avro_orders(log, registry, subject)
    per_position = (
        classified.filter(F.col("schema_id").isNotNull())
        .select("topic", "partition", "offset", "schema_id", F.col("reject_reason").isNull().alias("ok"))
        .distinct()
    )
    counts = per_position.groupBy("schema_id").agg(
        F.count(F.lit(1)).alias("records"), F.count(F.when(F.col("ok"), True)).alias("decoded")
    )
    registered = registry.filter(F.col("subject") == subject).select("schema_id").distinct().withColumn("registered", F.lit(True))
    return counts.join(registered, "schema_id", "left").select(
        "schema_id", "records", "decoded", F.coalesce(F.col("registered"), F.lit(False)).alias("registered")
    )



# Equivalent DuckDB statement over a view ``schema_registry``: latest version per subject.
LATEST_SCHEMAS_SQL = """
SELECT subject, max(version) AS version, arg_max(schema_id, version) AS schema_id,
       arg_max(schema_json, version) AS schema_json
FROM schema_registry
GROUP BY subject
"""
