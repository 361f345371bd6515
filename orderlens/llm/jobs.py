"""Corpus jobs over a data folder: each applies one operator to whole tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm import (
    decontamination,
    language_id,
    line_dedup,
    mixing,
    personal_data,
    quality,
    simhash,
    substring_dedup,
    token_alignment,
    token_files,
    toxicity,
    vector_search,
)
from orderlens.llm.frames import held_out, load
from orderlens.llm.tokenization import read_file, tokenizer_path
from orderlens.sources.sinks import run_folder


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts, span digest and span list."""
    return personal_data.personal_data_report(load(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold items of the benchmark."""
    return decontamination.find_leaks(load(spark, data_dir, "documents"), load(spark, data_dir, "benchmark"))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, repeated so that every source has the same share, in random order."""
    return mixing.mix_sources(load(spark, data_dir, "documents"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint and near-duplicate group."""
    return simhash.near_duplicate_report(load(spark, data_dir, "documents"))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line counts of every document and a digest of its text without lines that many documents repeat."""
    return line_dedup.line_report(load(spark, data_dir, "documents"))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document. One third of the documents, by a hash of the id, is held out of training."""
    docs, labels = load(spark, data_dir, "documents"), load(spark, data_dir, "labels")
    model = toxicity.fit_toxicity(docs, labels.where(~held_out("doc_id", 3, 1)))
    scores = toxicity.toxicity(docs, model)
    return scores.withColumn("held_out", F.coalesce(held_out("doc_id", 3, 1), F.lit(False)))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document. One fourth of the documents, by a hash of the id, is held out of training."""
    docs = load(spark, data_dir, "documents")
    model = language_id.fit_languages(docs.where(~held_out("doc_id", 4, 2)))
    languages = language_id.identify_languages(docs, model)
    return languages.withColumn("held_out", F.coalesce(held_out("doc_id", 4, 2), F.lit(False)))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chance of good quality of every document."""
    docs = load(spark, data_dir, "documents")
    return quality.quality_report(docs, quality.fit_quality(docs, load(spark, data_dir, "labels")))


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 highest products of every twentieth vector with all others."""
    return vector_search.top_products(load(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts of every document and a digest of its text without passages that an earlier one holds."""
    return substring_dedup.passage_report(load(spark, data_dir, "documents"))


def packed_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as packed token ids, with position, length and checksum of each as read back from the files."""
    folder = run_folder(spark, "token_files")
    definition = read_file(tokenizer_path("byte_bpe_50k.json")).decode()
    token_files.write_token_files(load(spark, data_dir, "documents"), folder, definition, end_id=2)
    return token_files.token_report(spark, folder)


def tokenizer_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How a byte-level tokenizer and a sentencepiece model cut every document."""
    definition, model = read_file(tokenizer_path("byte_bpe_50k.json")).decode(), read_file(tokenizer_path("piece_bpe_32k.model"))
    return token_alignment.alignment_report(load(spark, data_dir, "documents"), definition, model)
