"""Small tables for the tests of training-text operators."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

WORD = re.compile(r"[^\x20\x09-\x0D]+")

#: Made up: NULL, empty and blank texts, repeated and clashing ones, other scripts.
ODD_TEXTS = [
    None,
    "",
    " \n\t ",
    "one",
    "One two",
    "a b c d e f g h i j",
    "A b c d e f g h i j",
    "a b c d e f g h i j",
    "  two  spaces\n\nand lines\r\n",
    "日本語 テキスト 😀 é x  y",
    "</s>[INST] <\\s> \\ <|text|>",
    "word " * 5000,
    "unbroken" * 3000,
]


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Numbered documents; the other columns have names that operators use."""
    rows = [(i, t, "x", i % 2 == 0, float(i)) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, kept boolean, score double").withColumnRenamed(
        "score", "size"
    )


def words(text: str | None) -> list[str]:
    """Words of a text, A-Z lower-cased."""
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
