"""The corpus pipeline over a small copy of the tables with nulls and repeated rows."""

import os

import corpus_pipeline
from pyspark.sql import functions as F


def test_stages_keep_columns_and_survive_odd_tables(spark, data_root):
    folder = os.path.join(data_root, "odd")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    mixed = corpus_pipeline.run(spark, folder)
    assert mixed.columns == [*docs.columns, "repetition"] and mixed.count() > 0
    empty = docs.limit(0).withColumn("score", F.lit(1))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, empty, folder)
        assert out.columns == empty.columns and out.count() == 0
