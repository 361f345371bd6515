"""What streams read, how much at a time and how often."""

from __future__ import annotations

import json
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from orderlens.schemas import LOG_SCHEMA
from orderlens.sources.commits import commits_folder
from orderlens.sources.logs import read_log
from orderlens.sources.sinks import ensure_folder


class Pace(NamedTuple):
    """When a stream starts a batch, and how much one batch may read.

    ``trigger`` holds arguments of Spark's ``trigger``, such as
    ``{"processingTime": "10 seconds"}`` for a stream that runs until it is
    stopped; without it a stream stops at the end of its input. A batch takes up
    to ``files`` new files, or about ``size`` bytes of them if that is set.
    """

    trigger: dict | None = None
    files: int = 1000
    size: int | None = None

    @property
    def stops(self) -> bool:
        return self.trigger is None

    def limits(self) -> dict[str, str]:
        """Options of a file stream."""
        return {"maxBytesPerTrigger": str(self.size)} if self.size else {"maxFilesPerTrigger": str(self.files)}


class Feed(NamedTuple):
    """A stream, and how to get the rows that one of its batches stands for."""

    stream: DataFrame
    rows: Callable[[DataFrame], DataFrame]

    def map(self, change: Callable[[DataFrame], DataFrame]) -> Feed:
        return Feed(self.stream, lambda batch: change(self.rows(batch)))


def _follow(spark: SparkSession, table_dir: str, read: Callable[[SparkSession, list[int]], DataFrame], pace: Pace) -> Feed:
    folder = commits_folder(table_dir)
    ensure_folder(spark, folder)
    stream = spark.readStream.option("maxFilesPerTrigger", str(pace.files)).text(folder)
    return Feed(stream, lambda batch: read(batch.sparkSession, [json.loads(r["value"])["part"] for r in batch.collect()]))


def follow(spark: SparkSession, table_dir: str, schema: T.StructType, pace: Pace) -> Feed:
    """The committed batches of a table that ``streaming.sinks`` writes, each once and in order.

    The stream reads the commit list. A batch written twice before its commit
    is one line of it. ``pace.files`` counts table batches.
    """

    def read(spark: SparkSession, parts: list[int]) -> DataFrame:
        folders = [f"{table_dir}/batch_id={n}" for n in parts]
        return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)

    return _follow(spark, table_dir, read, pace)


def follow_log(spark: SparkSession, log_dir: str, pace: Pace, storage: str = "parquet") -> Feed:
    """The appends to a log that ``append_to_log`` writes, each once and in order; the log may still be empty."""

    def read(spark: SparkSession, parts: list[int]) -> DataFrame:
        folders = [f"{log_dir}/append={n}" for n in parts]
        return read_log(spark, folders, storage) if folders else spark.createDataFrame([], LOG_SCHEMA)

    return _follow(spark, log_dir, read, pace)
