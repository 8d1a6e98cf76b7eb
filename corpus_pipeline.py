"""Turns a raw collection of documents into tokenised, clean training data.

Each stage takes the documents that the one before it kept. Its result is written as Parquet and read
again, so a lost executor never costs more than the stage that is running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinestat.llm import bpe, decontamination, near_duplicates, quality_model, quality_rules
from cinestat.session import new_output_dir
from cinestat.sources import read_table


def apply_quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that satisfy the current policy of quality rules."""
    return quality_rules.keep_good_documents(docs)


def apply_quality_model(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality model finds good; it learns from the labelled ones of the whole collection."""
    trees = quality_model.train_quality_model(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
    return quality_model.keep_quality_documents(docs, trees)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each class of near duplicates."""
    return near_duplicates.keep_one_of_each_class(docs)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark passage."""
    return decontamination.drop_leaking_documents(docs, read_table(spark, data_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document, with digests of the ids and of the text they decode to."""
    # Executors still hold memory of the stages before, so this one takes less.
    return bpe.encode_documents(docs, bpe.default_tokenizer_file(), remembered_words=150_000, batch_bytes=1 << 20)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("quality_model", apply_quality_model),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("tokenize", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = new_output_dir(spark, name)
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
