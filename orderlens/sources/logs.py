"""Log tables: records in the broker's shape, read as batches or streams.

A log table holds one row per delivered record. The same position
``(topic, partition, offset)`` can land more than once as an exact copy;
every job counts a position once. A redelivery at another offset is a
separate record.

Logs are read and written in any storage format of Spark that holds nested
binary values. An appended log has one folder ``append=<n>`` per append.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.schemas import LOG_SCHEMA


def storage_options(options: dict[str, str] | None) -> dict[str, str]:
    """Reader and writer options of a log: text formats keep record times to the microsecond."""
    return {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", **(options or {})}


def read_log(spark: SparkSession, path: str | list[str], storage: str = "parquet", options: dict[str, str] | None = None) -> DataFrame:
    """Read a log table, or some of its folders, with its fixed record schema (never inferred)."""
    reader = spark.read.format(storage).options(**storage_options(options)).option("recursiveFileLookup", "true")
    return reader.schema(LOG_SCHEMA).load(path)


def read_log_stream(
    spark: SparkSession,
    path: str,
    limits: dict[str, str] | None = None,
    storage: str = "parquet",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Read a log table as a stream of new files, from the earliest file on.

    A path naming a single file is read through its folder with a file-name
    filter, since file streams watch folders. ``limits`` are options of the file
    stream that bound what one micro-batch reads, such as ``maxFilesPerTrigger``.
    """
    return file_stream(spark, path, LOG_SCHEMA, {**storage_options(options), **(limits or {})}, storage)


def file_stream(
    spark: SparkSession, path: str, schema: T.StructType, options: dict[str, str], storage: str = "parquet"
) -> DataFrame:
    """A stream of the files of a folder, or of one single file."""
    reader = spark.readStream.format(storage).schema(schema).options(**options)
    if _is_file(spark, path):
        folder, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).load(folder)
    return reader.option("recursiveFileLookup", "true").load(path)


def _is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` names a single file, on any Hadoop filesystem."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def distinct_positions(df: DataFrame) -> DataFrame:
    """One row per log position; repeated landings are exact copies."""
    return df.distinct()


def log_scan(log: DataFrame) -> DataFrame:
    """String-keyed records with partition, offset and record time, unparsed."""
    return distinct_positions(log).select(
        "topic",
        "partition",
        "offset",
        F.col("key").cast("string").alias("key"),
        "value",
        F.col("timestamp").alias("record_ts"),
        "headers",
    )


def change_feed_scan(log: DataFrame) -> DataFrame:
    """Raw change events as text, from the earliest offset, tombstones kept."""
    return distinct_positions(log).select(
        "partition",
        "offset",
        F.col("timestamp").alias("record_ts"),
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
    )


def header_value(headers: Column, name: str) -> Column:
    """Text of the first header called ``name``, or null."""
    return F.try_element_at(F.filter(headers, lambda h: h["key"] == F.lit(name)), F.lit(1))["value"].cast("string")


# Equivalent DuckDB statement over a view ``change_feed``: positions once, text as sent.
CHANGE_FEED_SCAN_SQL = """
SELECT DISTINCT "partition", "offset", "timestamp" AS record_ts, try(decode(key)) AS key, try(decode(value)) AS value
FROM change_feed
"""
