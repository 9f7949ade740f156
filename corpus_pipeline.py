"""Prepare a document corpus for training: clean, deduplicate, decontaminate, tokenize.

Every stage takes the documents that the stage before it kept.  Stages are written out as
Parquet in between, so a lost executor costs no earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coinmill.llm import (
    decontamination,
    quality_rules,
    secret_scan,
    sentencepiece_codec,
    simhash,
)
from coinmill.llm.batches import read
from coinmill.operators.components import Scratch


def drop_poor_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the fixed limits and the cutoffs learned from ``labels``."""
    return quality_rules.without_poor(docs, read(spark, sf_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose fingerprints are linked at two bits or fewer."""
    return simhash.one_of_each(docs, shingle_words=3, radius=2)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in which no item of ``benchmark`` occurs."""
    return decontamination.without_contaminated(docs, read(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with credentials replaced by a mark."""
    return secret_scan.redact_secrets(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document and a digest of the text decoded from them."""
    return sentencepiece_codec.tokenized(docs, sentencepiece_codec.read_model())


STAGES = [
    ("quality rules", drop_poor_documents),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("secrets", redact_secrets),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    scratch = Scratch(spark, "corpus")
    docs = read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = scratch.save(stage(spark, docs, sf_dir))
        scratch.drop(keep=1)
    return docs
