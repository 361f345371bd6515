"""An archive of log tables in any storage format that Spark can write.

Records are kept as landed. Record times are stored as epoch microseconds, as
text formats would cut them to milliseconds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.schemas import LOG_SCHEMA, POSITION
from orderlens.sources.sinks import holds_files

_STORED = (
    "topic string, partition int, offset bigint, key binary, value binary, timestamp_us bigint, "
    "headers array<struct<key:string,value:binary>>, log string"
)
ARCHIVE_COLUMNS = ["log", *POSITION, "key", "value", "timestamp", "headers"]


def read_archive(spark: SparkSession, path: str, storage: str = "parquet", options: dict[str, str] | None = None) -> DataFrame:
    """All archived records with the name of their log, with the fixed record schema."""
    stored = spark.read.format(storage).options(**(options or {})).schema(_STORED).load(path)
    return stored.withColumn("timestamp", F.timestamp_micros("timestamp_us")).select(ARCHIVE_COLUMNS)


def archive_logs(
    logs: dict[str, DataFrame], path: str, storage: str = "parquet", options: dict[str, str] | None = None
) -> None:
    """Add the records of each named log that the archive does not hold yet, one per log position."""
    for name, log in logs.items():
        spark = log.sparkSession
        records = log.select(LOG_SCHEMA.names).distinct()
        if holds_files(spark, path):
            known = read_archive(spark, path, storage, options).filter(F.col("log") == name).select(POSITION)
            records = records.join(known, POSITION, "left_anti")
        stored = records.withColumn("timestamp_us", F.unix_micros("timestamp")).drop("timestamp").withColumn("log", F.lit(name))
        stored.write.format(storage).options(**(options or {})).partitionBy("log").mode("append").save(path)
