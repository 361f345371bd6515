"""Writers: log tables, outbox and quarantine tables, and working folders.

Log tables are Parquet folders in the broker's record shape. An append picks
each record's partition from its key and numbers offsets consecutively per
partition after the current end of the log, without funnelling a partition
through one task: every input task numbers its own rows, and a small table of
per-task counts turns those into global offsets.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.schemas import LOG_SCHEMA
from orderlens.sources import commits
from orderlens.sources.logs import header_value, read_log, storage_options

#: Header that names what a published record was made from.
SOURCE_HEADER = "source"
_TASK_BITS = 33  # monotonically_increasing_id keeps the task index above bit 33


def work_root(spark: SparkSession) -> str:
    """Shared folder for persisted intermediate tables: ``spark.checkpoint.dir``.

    A session that runs on this machine alone gets a new temporary folder when it has none.
    """
    sc = spark.sparkContext
    if sc.master.split("[")[0] == "local" and not (spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for job outputs and checkpoints")
    return root


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage with a reliable checkpoint in the shared checkpoint folder.

    Used where a plan would otherwise compute an expensive input twice.
    """
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(work_root(df.sparkSession))
    return df.checkpoint(eager=True)


def ensure_folder(spark: SparkSession, path: str) -> None:
    """Create a folder (on any Hadoop filesystem) if it does not exist yet."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(hadoop_path)


def holds_files(spark: SparkSession, path: str) -> bool:
    """Whether a table folder exists and holds any data file or partition folder; storage errors are raised."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hadoop_path):
        return False
    return any(not f.getPath().getName().startswith(("_", ".")) for f in fs.listStatus(hadoop_path))


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared work root."""
    root = work_root(spark)
    if root.startswith("file:"):
        root = root[len("file:") :]
    return os.path.join(root, "orderlens", job, uuid.uuid4().hex)


def headers_column(type_id: Column | None) -> Column:
    empty = F.array().cast(LOG_SCHEMA["headers"].dataType)
    if type_id is None:
        return empty
    return F.array(F.struct(F.lit("__TypeId__").alias("key"), F.encode(type_id, "UTF-8").alias("value")))


def _log_end(
    spark: SparkSession, log_dir: str, newest: dict | None, storage: str, options: dict[str, str] | None
) -> dict[str, int]:
    """Next offset per partition: from the last append, or from the records of a log that was written elsewhere."""
    if newest is not None:
        return newest["ends"]
    if not holds_files(spark, log_dir):
        return {}
    ends = read_log(spark, log_dir, storage, options).groupBy("partition").agg((F.max("offset") + 1).alias("next"))
    return {str(r["partition"]): r["next"] for r in ends.collect()}


def append_to_log(
    records: DataFrame,
    log_dir: str,
    topic: str,
    partitions: int = 6,
    key: str = "key",
    value: str = "value",
    headers: Column | None = None,
    batch: tuple[str, int] | None = None,
    storage: str = "parquet",
    options: dict[str, str] | None = None,
) -> None:
    """Append ``records`` (text key, binary or text value) to a log table.

    The partition is a hash of the key (records without a key spread by
    position); offsets continue each partition's numbering. The record time
    is the append time. Records and their numbering are written to working
    tables first, so that a lost executor cannot change them halfway.

    ``batch`` names a stream and the number of its batch. The log's commit list
    says how far each stream has come, so a batch is appended once without
    reading what the log holds. One job at a time may append to a log.
    """
    spark = records.sparkSession
    newest = commits.newest(spark, log_dir)
    done = newest["done"] if newest else {}
    if batch is not None and batch[1] <= done.get(batch[0], -1):
        return
    run = run_folder(spark, "log_append")
    k = F.col(key)
    spread = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(partitions))
    rows = records.select(
        k.cast("binary").alias("key"),
        F.col(value).cast("binary").alias("value"),
        (headers if headers is not None else headers_column(None)).alias("headers"),
        F.when(k.isNull(), spread).otherwise(F.pmod(F.xxhash64(k), F.lit(partitions))).cast("int").alias("partition"),
        F.monotonically_increasing_id().alias("_mid"),
    ).withColumn("_task", F.shiftright(F.col("_mid"), _TASK_BITS))
    rows = write_table(rows, os.path.join(run, "rows"))
    per_task = rows.groupBy("partition", "_task").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("partition").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    ends = _log_end(spark, log_dir, newest, storage, options)
    next_offsets = spark.createDataFrame([(int(p), n) for p, n in ends.items()], "partition int, _next long")
    starts = per_task.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).join(next_offsets, "partition", "left")
    first = F.coalesce("_next", F.lit(0)) + F.col("_before")
    starts = write_table(starts.select("partition", "_task", "_n", first.alias("_first")), os.path.join(run, "starts"))
    within = Window.partitionBy("partition", "_task").orderBy("_mid")
    numbered = rows.withColumn("_rank", F.row_number().over(within) - 1).join(starts, ["partition", "_task"])
    appended = numbered.select(
        "key",
        "value",
        F.lit(topic).alias("topic"),
        "partition",
        (F.col("_first") + F.col("_rank")).cast("bigint").alias("offset"),
        F.current_timestamp().alias("timestamp"),
        "headers",
    )
    number = newest["part"] + 1 if newest else 0
    writer = appended.write.format(storage).options(**storage_options(options)).mode("overwrite")
    writer.save(f"{log_dir.rstrip('/')}/append={number}")
    reached = starts.groupBy("partition").agg(F.max(F.col("_first") + F.col("_n")).cast("bigint").alias("next")).collect()
    ends = ends | {str(r["partition"]): r["next"] for r in reached}
    commits.commit(spark, log_dir, number, ends=ends, done=done | ({batch[0]: batch[1]} if batch else {}))


def append_new_to_log(records: DataFrame, log_dir: str, topic: str, source: Column, headers: Column | None = None) -> None:
    """Append the records whose ``source`` no record of the log came from yet.

    ``source`` is text that names what a record was made from. It is kept as a
    header, so that the log itself tells a rerun what it already holds.
    """
    spark = records.sparkSession
    new = records.withColumn("_source", source)
    if holds_files(spark, log_dir):
        held = read_log(spark, log_dir).select(header_value(F.col("headers"), SOURCE_HEADER).alias("_source"))
        new = new.join(held, "_source", "left_anti")
    mark = F.array(F.struct(F.lit(SOURCE_HEADER).alias("key"), F.encode("_source", "UTF-8").alias("value")))
    append_to_log(new, log_dir, topic, headers=mark if headers is None else F.concat(headers, mark))


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> DataFrame:
    """Write ``df`` as Parquet and return the written table, which cuts lineage."""
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)
