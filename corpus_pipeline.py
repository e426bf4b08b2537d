"""Prepares a training corpus from raw documents in five stages.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame, which is
written before the next stage reads it. All but the last return the columns of
``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from condmon.llm import exact_dedup, grading, mixing, ngram_join, pieces
from condmon.llm.queries import documents, ratings
from condmon.llm.stored import stored


def select_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents that most likely have the best grade."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    model = grading.learn_grades(docs, ratings(labels))
    return grading.add_grades(docs, model).where("selected").select(*docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group linked by common word shingles."""
    return ngram_join.one_of_each_group(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat documents of small sources a little; the largest source is taken once."""
    return mixing.mixed_documents(docs, power=0.9)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add the piece ids of each text."""
    return pieces.encode_documents(docs)


STAGES = [
    ("quality", select_quality),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("mixing", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``<data_dir>/documents.parquet``."""
    docs = documents(spark, data_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
