"""Results do not depend on the session time zone."""

import os

from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.plans import batch

NOW = "2025-03-07T01:02:03"


def _normalised(df):
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.TimestampType):
            cols.append(F.unix_micros(f.name).alias(f.name))
        elif isinstance(f.dataType, T.TimestampNTZType):
            cols.append(F.col(f.name).cast("string").alias(f.name))
        else:
            cols.append(F.col(f.name))
    return sorted(map(tuple, df.select(cols).collect()), key=repr)


def test_same_results_in_any_session_zone(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    jobs = {
        "counts": lambda: batch.order_count_10s(spark, folder),
        "summary": lambda: batch.fraud_alert_summary(spark, folder),
        "report": lambda: batch.order_count_report(spark, folder),
        "events": lambda: batch.entity_to_event(spark, folder),
        "quality": lambda: batch.decode_quality_hourly(spark, folder),
        "published": lambda: batch.json_order_records(batch.json_order_decode(spark, folder, now=NOW)),
    }
    original = spark.conf.get("spark.sql.session.timeZone")
    results = {}
    try:
        for zone in ["UTC", "America/Los_Angeles", "Asia/Kolkata"]:
            spark.conf.set("spark.sql.session.timeZone", zone)
            results[zone] = {name: _normalised(make()) for name, make in jobs.items()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", original)
    assert results["UTC"] == results["America/Los_Angeles"] == results["Asia/Kolkata"]
