"""The operators of this package applied to the tables of a data folder.

Each function takes ``(spark, data_dir)`` and reads ``<data_dir>/<table>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from condmon.llm import (
    attention_lm,
    exact_dedup,
    grading,
    language_id,
    line_rules,
    mixing,
    ngram_join,
    pieces,
    token_store,
)
from condmon.llm.stored import stored
from condmon.workspace import new_work_dir


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, which of its exact copies stays, and a digest of its text."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    digest = F.sha2(F.coalesce(F.col("text"), F.lit("")).cast("binary"), 256)
    found = exact_dedup.find_copies(docs.withColumn("text_sha256", digest))
    return found.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix with source weights 1, 2, 3 takes of every document."""
    return mixing.mix(documents(spark, data_dir)).drop("copies")


def linked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents linked by five-word shingles with a similarity of 0.8."""
    return ngram_join.link_documents(documents(spark, data_dir))


def cleaned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures of every document, and whether its lines leave enough text."""
    found = line_rules.clean_documents(documents(spark, data_dir).select("doc_id", "text"))
    return found.select("doc_id", "cleaned.*").drop("text")


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the tokens of all documents and read every document's back."""
    path = new_work_dir(spark, "tokens")
    token_store.write_tokens(documents(spark, data_dir), path)
    return token_store.read_documents(spark, path)


def piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode all documents into pieces and back; digests of the ids and texts."""
    encoded = pieces.encode_documents(documents(spark, data_dir).select("doc_id", "text"))
    return encoded.select("doc_id", pieces.digests(F.col("token_ids")).alias("d")).select("doc_id", "d.*")


def ratings(labels: DataFrame) -> DataFrame:
    """Grades from the two labels of a document: 0 toxic, 1 poor, 2 good."""
    return labels.select("doc_id", ((1 - F.col("toxic")) * (1 + F.col("quality"))).alias("grade"))


def document_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected quality grade of every document, and whether it is selected."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    model = grading.learn_grades(docs, ratings(spark.read.parquet(f"{data_dir}/labels.parquet")))
    return grading.add_grades(docs, model).drop("text")


def held_out(parts: int) -> Column:
    """Whether a document is kept out of learning: one of ``parts`` by its id."""
    return F.crc32(F.col("doc_id").cast("string")) % parts == 2


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter is held out of learning."""
    docs = documents(spark, data_dir)
    model = language_id.learn_languages(docs.where(~held_out(4)))
    found = language_id.identify(docs.select("doc_id", "text"), model).drop("text")
    return found.select("doc_id", held_out(4).alias("held_out"), "lang_pred", "score", "ambiguous")


def document_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of every document by a self-attention model and by word
    counts; a seventh of the documents is held out of learning."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    encoded = stored(attention_lm.add_ids(docs).withColumn("held_out", held_out(7)), "subwords")
    model = attention_lm.learn(encoded.where("NOT held_out"))
    scored = encoded.select("doc_id", "held_out", attention_lm.score(F.col("ids"), model).alias("score"))
    counted = scored.join(attention_lm.unigram_scores(docs, held_out(7)), "doc_id")
    return counted.select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
