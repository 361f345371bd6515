"""Property checks of exact decimal parsing and of the Avro writer against the reader."""

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import brute
from orderlens.functions.numbers import exact_decimal
from orderlens.schemas import ORDER_STATUSES
from orderlens.sources import avro_codec, avro_orders

UTC = dt.timezone.utc

number_text = st.one_of(
    st.from_regex(r"-?[0-9]{1,22}(\.[0-9]{1,12})?", fullmatch=True),
    st.from_regex(r"-?[0-9]{1,3}(\.[0-9]{1,9})?[eE][+-]?[0-9]{1,2}", fullmatch=True),
)


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(number_text, min_size=150, max_size=150))
def test_exact_decimal_matches_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r["d"] for r in df.select(exact_decimal(F.col("t"), 24, 6).alias("d")).collect()]
    for text, value in zip(texts, got):
        try:
            expected = brute.exact(Decimal(text), 6, 18)
        except brute.Reject:
            expected = None
        assert value == expected, text


entity = st.tuples(
    st.text(min_size=0, max_size=12),
    st.text(min_size=0, max_size=12),
    st.integers(min_value=-(2**31), max_value=2**31 - 1),
    st.integers(min_value=-(10**10) + 1, max_value=10**10 - 1),
    st.sampled_from(["PENDING", "CONFIRMED", "SHIPPED", "DELIVERED", "CANCELLED"]),
    st.integers(min_value=-62_135_596_800_000, max_value=253_402_300_799_999),
    st.integers(min_value=0, max_value=4_102_444_800_000),
    st.integers(min_value=-(2**63), max_value=2**63 - 1),
)


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(entity, min_size=100, max_size=100))
def test_avro_writer_and_reader_agree(spark, rows):
    data = [
        (o, c, q, Decimal(p).scaleb(-2), s,
         dt.datetime(1970, 1, 1, tzinfo=UTC) + dt.timedelta(milliseconds=ca),
         dt.datetime(1970, 1, 1, tzinfo=UTC) + dt.timedelta(milliseconds=ua), v)
        for o, c, q, p, s, ca, ua, v in rows
    ]
    df = spark.createDataFrame(
        data,
        "order_id string, customer_id string, quantity int, price decimal(10,2), status string, "
        "created_at timestamp, updated_at timestamp, version bigint",
    )
    schema_text = avro_orders.BUNDLED_ORDER_SCHEMA
    bodies = [bytes(r["v"]) for r in df.select(avro_orders.entity_record_value(None, schema_text).alias("v")).collect()]
    schema = avro_codec.parse_schema(schema_text)
    for (o, c, q, p, s, ca, ua, v), body in zip(rows, bodies):
        decoded = avro_codec.entity_from_record(avro_codec.read_record(body, schema), ORDER_STATUSES)
        assert decoded == (o, c, q, p, s, ca, ua, v, None)



def _field_value():
    return st.one_of(
        st.none(),
        st.booleans(),
        st.integers(min_value=-(2**40), max_value=2**40),
        st.integers(min_value=-(2**70), max_value=2**70),
        st.from_regex(r"-?[0-9]{1,20}(\.[0-9]{1,10})?", fullmatch=True).map(Decimal),
        st.text(max_size=8),
        st.from_regex(r"-?[0-9]{1,6}(\.[0-9]{1,8})?", fullmatch=True),
        st.from_regex(r"20[0-9]{2}-[01][0-9]-[0-3][0-9][T ][0-2][0-9]:[0-5][0-9]:[0-6][0-9]", fullmatch=True),
        st.lists(st.integers(), max_size=2),
        st.dictionaries(st.text(max_size=3), st.integers(), max_size=2),
    )


def _render(value) -> str:
    import json

    if isinstance(value, Decimal):
        return str(value)
    if isinstance(value, (list, dict)):
        return json.dumps(value)
    return json.dumps(value, ensure_ascii=bool(hash(str(value)) % 2))


order_object = st.dictionaries(
    st.sampled_from(["orderId", "customerId", "quantity", "price", "eventType", "status", "timestamp", "note"]),
    _field_value(),
    max_size=8,
)


@settings(max_examples=3, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(order_object, min_size=60, max_size=60))
def test_json_decoder_matches_python(spark, objects):
    import datetime as _dt

    from orderlens.schemas import LOG_SCHEMA
    from orderlens.sources import json_orders

    # Payloads made up for the test: random field types, nulls and absences.
    texts = ["{" + ",".join(f'"{k}":{_render(v)}' for k, v in o.items()) + "}" for o in objects]
    now = _dt.datetime(2025, 3, 7)
    rows = [(b"k", t.encode(), "orders", 0, i, _dt.datetime(2025, 1, 1, tzinfo=UTC), []) for i, t in enumerate(texts)]
    got = {r["offset"]: r for r in json_orders.classify_json_orders(spark.createDataFrame(rows, LOG_SCHEMA), now).collect()}
    for i, text in enumerate(texts):
        try:
            expected = brute.decode_order(text.encode(), now)
        except brute.Reject:
            expected = None
        row = got[i]
        assert (row["reject_reason"] is None) == (expected is not None), (text, row["reject_reason"])
        if expected is not None:
            for name, value in expected.items():
                assert row[name] == value, (text, name, row[name], value)


_BASE_US = 1_741_000_000_000_000  # an instant in March 2025, in epoch microseconds

offsets_us = st.one_of(
    st.integers(min_value=0, max_value=1_800_000_000),
    st.integers(min_value=0, max_value=180).map(lambda k: k * 10_000_000),
    st.integers(min_value=0, max_value=1_800_000).map(lambda k: k * 1_000),
)


@settings(max_examples=3, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(offsets_us, min_size=80, max_size=80), st.lists(offsets_us, min_size=12, max_size=12))
def test_report_matches_rule(spark, order_offsets, anchor_offsets):
    from pyspark.sql import functions as F

    from orderlens.operators import reports

    times = [_BASE_US + o for o in order_offsets]
    orders = spark.createDataFrame(
        [(f"k{i}" if i % 7 else None, t) for i, t in enumerate(times)], "key string, us long"
    ).select("key", F.timestamp_micros("us").alias("record_ts"))
    keyed = [t for i, t in enumerate(times) if i % 7]
    anchors = [_BASE_US + o for o in anchor_offsets]
    calls = spark.createDataFrame([(i, "orders", a) for i, a in enumerate(anchors)], "call_id long, source string, us long")
    calls = calls.select("call_id", "source", F.timestamp_micros("us").alias("called_at"))
    got = {r["call_id"]: r for r in reports.order_count_report(calls, reports.bucket_counts(orders, F.lit("orders"))).collect()}
    for i, a in enumerate(anchors):
        expected = brute.comparison(keyed, a)
        assert (got[i]["current_order_count"], got[i]["previous_order_count"]) == expected, (a, expected)
    one = reports.order_count_comparison(orders, anchors[0]).collect()[0]
    assert (one["current_order_count"], one["previous_order_count"]) == brute.comparison(keyed, anchors[0])
