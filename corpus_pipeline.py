"""A training corpus from raw documents, stage by stage.

Each stage reads what the one before has written.  All but the last return the
columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from probeflow.llm.decontamination import find_benchmark_passages
from probeflow.llm.mixing import mixed_documents
from probeflow.llm.pseudonyms import pseudonym_key, pseudonymise, with_length
from probeflow.llm.quality import learn_quality, with_score, with_statistics
from probeflow.llm.simhash import without_near_duplicates
from probeflow.llm.text import accepted, saved
from probeflow.sources import table_path


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that the quality model accepts."""
    model, _ = learn_quality(docs, spark.read.parquet(table_path(sf_dir, "labels")))
    return accepted(docs, "text", lambda texts: with_score(with_statistics(texts), model), "score >= 0.5")


def first_of_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return without_near_duplicates(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold passages of the benchmark."""
    items = spark.read.parquet(table_path(sf_dir, "benchmark"))
    return accepted(docs, "text", lambda texts: find_benchmark_passages(texts, items), "n_hit = 0")


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal values by pseudonyms."""
    return with_length(pseudonymise(docs, pseudonym_key(spark))).select(docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each source's share, a row for each time a document is used."""
    return mixed_documents(docs)


STAGES = [
    ("quality classifier", good_quality),
    ("near duplicates", first_of_copies),
    ("benchmark decontamination", without_benchmarks),
    ("personal data", without_personal_data),
    ("source mix", mixed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The mixed training corpus of ``documents``."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for _, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, sf_dir), "corpus")
    return STAGES[-1][1](spark, docs, sf_dir)
