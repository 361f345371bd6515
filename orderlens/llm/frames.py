"""Small helpers that the corpus operators share."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.sources.sinks import run_folder, write_table


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One input table of a data folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def save(df: DataFrame, step: str) -> DataFrame:
    """Write ``df`` to a new folder in the shared checkpoint folder and read it back.

    Cuts lineage with files that outlive any executor, and gives the planner
    the true size of the result.
    """
    return write_table(df, run_folder(df.sparkSession, step))


def fresh_name(df: DataFrame, base: str) -> str:
    """A column name that ``df`` does not have yet (names compare without case)."""
    taken = {c.lower() for c in df.columns}
    name = base
    while name.lower() in taken:
        name = f"_{name}"
    return name


def row_key() -> Column:
    """A hash of id and text: tells rows apart that repeat an id with another text."""
    return F.xxhash64(F.col("doc_id"), F.col("text"))


def hash_sample(rows: DataFrame, size: int) -> DataFrame:
    """The rows of up to ``size`` ids, chosen by a hash of ``doc_id``. Only ids are sorted, not whole rows."""
    ids = rows.select("doc_id").where("doc_id is not null").orderBy(F.xxhash64("doc_id"), "doc_id").limit(size)
    return rows.join(save(ids, "sample_ids"), "doc_id", "left_semi")


def held_out(id_column: str, parts: int, part: int) -> Column:
    """True for the rows whose id falls in the part that no model may learn from."""
    return F.pmod(F.crc32(F.col(id_column).cast("string").cast("binary")), F.lit(parts)) == part


def sorted_groups(batches: Iterable[pa.RecordBatch], keys: int) -> Iterator[list[np.ndarray]]:
    """Groups of a stream of record batches whose integer columns are sorted by the first ``keys`` columns.

    Yields the columns of one group at a time as numpy arrays, joining groups
    that continue over a batch border.
    """
    rest: list[np.ndarray] | None = None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
        if rest is not None:
            columns = [np.concatenate(pair) for pair in zip(rest, columns, strict=True)]
        changed = np.zeros(len(columns[0]) - 1, dtype=bool)
        for key in columns[:keys]:
            changed |= key[1:] != key[:-1]
        starts = np.concatenate([[0], np.flatnonzero(changed) + 1])
        for start, end in zip(starts[:-1].tolist(), starts[1:].tolist(), strict=True):
            yield [c[start:end] for c in columns]
        rest = [c[starts[-1] :] for c in columns]
    if rest is not None:
        yield rest
