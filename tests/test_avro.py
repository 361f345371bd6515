import datetime as dt
import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from orderlens.functions import avro_binary
from orderlens.schemas import LOG_SCHEMA
from orderlens.sources import avro_codec, avro_orders

UTC = dt.timezone.utc

SCHEMA_V1 = avro_orders.BUNDLED_ORDER_SCHEMA
_V1 = json.loads(SCHEMA_V1)
# Version 2: fields reordered and a nullable field added.
SCHEMA_V2 = json.dumps(
    {
        "type": "record",
        "name": "OrderEntity",
        "fields": [_V1["fields"][i] for i in (0, 1, 4, 3, 2, 5, 6, 7)]
        + [{"name": "salesChannel", "type": ["null", "string"], "default": None}],
    }
)
OTHER = json.dumps({"type": "record", "name": "Payment", "fields": [{"name": "paymentId", "type": "string"}]})

GOLDEN_1 = "04 6f 31 10 43 55 53 54 2d 31 32 33 0a 04 27 0f 00 80 d0 8f a5 98 63 80 d0 8f a5 98 63 02"
GOLDEN_2 = "04 6f 32 02 63 ca 01 04 ff 7f 08 80 d0 8f a5 98 63 d0 df 8f a5 98 63 04"


def _registry(spark):
    return spark.createDataFrame(
        [(1, "orders-avro-value", 1, SCHEMA_V1), (2, "orders-avro-value", 2, SCHEMA_V2), (3, "payments-avro-value", 1, OTHER)],
        "schema_id int, subject string, version int, schema_json string",
    )


def _entities(spark):
    t0 = dt.datetime(2024, 1, 1, tzinfo=UTC)
    return spark.createDataFrame(
        [
            ("o1", "CUST-123", 5, Decimal("99.99"), "PENDING", t0, t0, 1),
            ("o2", "c", 101, Decimal("-1.29"), "CANCELLED", t0, t0 + dt.timedelta(seconds=1), 2),
        ],
        "order_id string, customer_id string, quantity int, price decimal(10,2), status string, "
        "created_at timestamp, updated_at timestamp, version bigint",
    )


def test_golden_record_bodies(spark):
    bodies = _entities(spark).select(avro_orders.entity_record_value(None, SCHEMA_V1).alias("v")).collect()
    assert [bytes(r["v"]).hex(" ") for r in bodies] == [GOLDEN_1, GOLDEN_2]
    framed = _entities(spark).select(avro_orders.entity_record_value(1, SCHEMA_V1).alias("v")).first()["v"]
    assert bytes(framed)[:5] == bytes([0, 0, 0, 0, 1])


@pytest.mark.parametrize(
    "price,hexbytes",
    [("0.00", "00"), ("1.27", "7f"), ("1.28", "0080"), ("-0.01", "ff"), ("-1.28", "80"), ("99.99", "270f"),
     ("99.990", "270f"), ("1000.00", "0186a0"), ("99999999.99", "02540be3ff")],
)
def test_price_bytes(spark, price, hexbytes):
    df = spark.createDataFrame([(Decimal(price),)], "p decimal(10,2)")
    unscaled = (F.col("p") * F.lit(100)).cast("bigint")
    got = df.select(avro_binary.twos_complement(unscaled).alias("b")).first()["b"]
    assert bytes(got).hex() == hexbytes


def _log(spark, values):
    rows = [(b"k%d" % i, v, "orders-avro", 0, i, dt.datetime(2025, 3, 3, tzinfo=UTC), []) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, LOG_SCHEMA)


def test_decode_by_writer_schema_and_rejects(spark):
    registry = _registry(spark)
    ents = _entities(spark)
    v1 = [bytes(r["v"]) for r in ents.select(avro_orders.entity_record_value(1, SCHEMA_V1).alias("v")).collect()]
    v2 = [bytes(r["v"]) for r in ents.select(avro_orders.entity_record_value(2, SCHEMA_V2).alias("v")).collect()]
    golden = bytes.fromhex(GOLDEN_1.replace(" ", ""))
    bad_enum = bytearray(bytes([0, 0, 0, 0, 1]) + golden)
    bad_enum[5 + 16] = 0x0A  # status index 5: not a state
    # Framed values made up for the test; all but the first two deliberately corrupted.
    values = [
        v1[0],
        v2[1],
        bytes([1]) + v1[0][1:],  # wrong magic byte
        v1[0][:-3],  # truncated body
        bytes([0, 0, 0, 0, 9]) + golden,  # unknown schema id
        bytes([0, 0, 0, 0, 3]) + golden,  # id of another subject
        bytes(bad_enum),
        v1[0] + b"\x00",  # trailing byte
        b"",
        None,
        bytes([0, 0, 0]),
    ]
    classified = {r["offset"]: r for r in avro_orders.classify_avro_orders(_log(spark, values), registry).collect()}
    assert classified[0]["reject_reason"] is None and classified[1]["reject_reason"] is None
    assert classified[0]["order_id"] == "o1" and classified[0]["price"] == Decimal("99.99")
    assert classified[1]["status"] == "CANCELLED" and classified[1]["price"] == Decimal("-1.29")
    assert classified[1]["schema_id"] == 2 and classified[1]["version"] == 2
    assert classified[1]["updated_at"].astimezone(UTC) == dt.datetime(2024, 1, 1, 0, 0, 1, tzinfo=UTC)
    for i in range(2, len(values)):
        assert classified[i]["reject_reason"], (i, classified[i])
    mix = {r["schema_id"]: r for r in avro_orders.schema_version_mix(_log(spark, values), registry).collect()}
    assert mix[1]["records"] == 4 and mix[1]["decoded"] == 1 and mix[1]["registered"]
    assert mix[9]["decoded"] == 0 and not mix[9]["registered"]
    assert not mix[3]["registered"]


def test_codec_price_limits():
    schema = avro_codec.parse_schema(SCHEMA_V1)
    body = bytes.fromhex(GOLDEN_1.replace(" ", ""))
    rec = avro_codec.read_record(body, schema)
    assert avro_codec.entity_from_record(rec, ["PENDING"])[3] == 9999
    rec["price"] = ("decimal", 10**10, 2)
    with pytest.raises(avro_codec.AvroError):
        avro_codec.entity_from_record(rec, ["PENDING"])


def test_latest_schema_and_round_trip(spark):
    registry = _registry(spark)
    latest = {r["subject"]: r for r in avro_orders.latest_schemas(registry).collect()}
    assert latest["orders-avro-value"]["schema_id"] == 2 and latest["payments-avro-value"]["version"] == 1
    ents = _entities(spark).select(
        F.lit(0).alias("partition"), F.monotonically_increasing_id().alias("offset"), F.lit("k").alias("key"),
        F.current_timestamp().alias("record_ts"), F.lit(1).alias("schema_id"), "*",
    )
    published = avro_orders.avro_order_publish(ents, registry)
    assert {bytes(r["value"])[:5] for r in published.collect()} == {bytes([0, 0, 0, 0, 2])}
    relog = published.select(
        F.col("key").cast("binary").alias("key"), "value", F.lit("orders-avro").alias("topic"),
        F.col("source_partition").alias("partition"), F.col("source_offset").alias("offset"),
        F.current_timestamp().alias("timestamp"), F.array().cast(LOG_SCHEMA["headers"].dataType).alias("headers"),
    )
    back = avro_orders.avro_entities(relog, registry)
    cols = ["order_id", "customer_id", "quantity", "price", "status", "created_at", "updated_at", "version"]
    assert sorted(tuple(r) for r in back.select(cols).collect()) == sorted(tuple(r) for r in ents.select(cols).collect())


def test_json_and_avro_paths_agree(spark):
    ents = _entities(spark).select(
        F.lit(0).alias("partition"), F.lit(7).cast("bigint").alias("offset"), F.lit(None).cast("string").alias("key"),
        F.current_timestamp().alias("record_ts"), F.lit(1).alias("schema_id"), "*",
    )
    events = avro_orders.avro_path_orders(ents).collect()
    assert all(e["key"] == e["order_id"] for e in events)
    assert {e["event_type"] for e in events} == {"ORDER_CREATED"}
    assert events[0]["order_ts"] == dt.datetime(2024, 1, 1)


def test_narrow_facts_equal_full_path(spark, data_root):
    import os

    from orderlens.plans import tables

    folder = os.path.join(data_root, "odd")
    log, registry = tables.avro_order_log(spark, folder), tables.schema_registry(spark, folder)
    cols = ["partition", "offset", "key", "record_ts", "customer_id", "price"]
    full = avro_orders.avro_path_orders(avro_orders.avro_entities(log, registry)).select(cols)
    narrow = avro_orders.avro_order_facts(log, registry).select(cols)
    assert full.count() == narrow.count() and full.exceptAll(narrow).count() == 0


def test_frames_without_a_body_are_rejected(spark):
    # A batch in which every record is a bare frame, made up for the test.
    classified = avro_orders.classify_avro_orders(_log(spark, [bytes([0, 0, 0, 0, 1])] * 3), _registry(spark)).collect()
    assert [r["reject_reason"] for r in classified] == ["truncated body"] * 3
