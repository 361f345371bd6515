"""Clean a document corpus for training: from raw documents to a mixed, shuffled training set.

``run(spark, data_dir)`` reads ``documents``, ``labels`` and ``benchmark`` from a data
folder and passes the documents through ``STAGES``. Each stage's result is
written under ``spark.checkpoint.dir``, so a lost executor costs at most one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.llm import decontamination, line_dedup, mixing, quality, simhash
from orderlens.llm.frames import load, save


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents of poor quality."""
    return quality.keep_good(docs, quality.fit_quality(docs, load(spark, data_dir, "labels")))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out lines that many documents repeat; ``n_chars`` follows the text."""
    return line_dedup.clean_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return simhash.drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that hold test items."""
    return decontamination.drop_leaks(docs, load(spark, data_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat documents so that all sources have the same share, in random order."""
    return mixing.mix_sources(docs)


STAGES = [
    ("quality", keep_good),
    ("repeated lines", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training set made from all documents of ``data_dir``."""
    docs = load(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = save(stage(spark, docs, data_dir), name.replace(" ", "_"))
    return docs
