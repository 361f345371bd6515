"""Loading the input tables of a data folder.

Every job takes the folder that holds the tables and reads what it needs by
name, always with a fixed schema (never inferred).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.schemas import ORDER_REQUEST_SCHEMA, SCHEMA_REGISTRY_SCHEMA, STATS_CALL_SCHEMA
from orderlens.sources.logs import read_log


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def order_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_log(spark, table_path(data_dir, "order_log"))


def avro_order_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_log(spark, table_path(data_dir, "avro_order_log"))


def typed_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_log(spark, table_path(data_dir, "typed_log"))


def change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_log(spark, table_path(data_dir, "change_feed"))


def schema_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(SCHEMA_REGISTRY_SCHEMA).parquet(table_path(data_dir, "schema_registry"))


def order_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(ORDER_REQUEST_SCHEMA).parquet(table_path(data_dir, "order_requests"))


def stats_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(STATS_CALL_SCHEMA).parquet(table_path(data_dir, "stats_calls"))


def latest_record_time(log: DataFrame) -> int | None:
    """Epoch microseconds of the newest record time of a log, or None when empty.

    The default anchor of point-in-time reports; a single scalar comes back
    to the driver: the maximum of one column, the
    only one that is read.
    """
    row = log.agg(F.unix_micros(F.max("timestamp")).alias("t")).collect()[0]
    return row["t"]
