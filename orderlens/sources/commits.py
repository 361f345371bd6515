"""Commit lists: small files that name the complete parts of a growing table.

A table that grows part by part keeps one file per finished part in its
``_commits`` folder, which data readers skip. A part is written first and
committed last. A job that runs again finds the commit and leaves the part
alone, and a stream that follows the list takes every part once, whatever was
lost or written twice before the commit. What the next part must know of the
earlier ones stands in the commit, so that nobody reads the table for it.
"""

from __future__ import annotations

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession


def commits_folder(table_dir: str) -> str:
    return table_dir.rstrip("/") + "/_commits"


def _on_store(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """A Hadoop path and its file system."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path, hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _file(table_dir: str, part: int) -> str:
    return f"{commits_folder(table_dir)}/{part:012d}.json"


def commit(spark: SparkSession, table_dir: str, part: int, **facts: Any) -> None:
    """Declare a part complete, with facts about the table up to it. The file appears at once or not at all."""
    final, store = _on_store(spark, _file(table_dir, part))
    draft, _ = _on_store(spark, f"{commits_folder(table_dir)}/.{part}-{uuid.uuid4().hex}")
    out = store.create(draft)
    out.write(bytearray(json.dumps({"part": part, **facts}).encode()))
    out.close()
    if not store.rename(draft, final) and not store.exists(final):
        raise OSError(f"could not commit part {part} of {table_dir}")


def committed(spark: SparkSession, table_dir: str, part: int) -> dict[str, Any] | None:
    """The facts of a complete part, or None."""
    path, store = _on_store(spark, _file(table_dir, part))
    if part < 0 or not store.exists(path):
        return None
    source = store.open(path)
    try:
        return json.loads(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(source, "UTF-8"))
    finally:
        source.close()


def newest(spark: SparkSession, table_dir: str) -> dict[str, Any] | None:
    """The facts of the last complete part. Only file names are listed."""
    path, store = _on_store(spark, commits_folder(table_dir))
    names = [f.getPath().getName() for f in store.listStatus(path)] if store.exists(path) else []
    parts = [int(n.split(".")[0]) for n in names if n.endswith(".json") and not n.startswith(".")]
    return committed(spark, table_dir, max(parts)) if parts else None
