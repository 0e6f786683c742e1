"""Small made-up corpora for the tests of the corpus operators."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"


def prose(rng: random.Random, words: int, line: int = 12) -> str:
    """Lines of invented words."""
    made = ["".join(rng.choice("abcdefghijklmnoprstuvw") for _ in range(rng.randint(2, 8))) for _ in range(words)]
    return "\n".join(" ".join(made[i:i + line]) + "." for i in range(0, words, line))


def documents(spark: SparkSession, texts: list[str | None], extra: str = "") -> DataFrame:
    """A documents table with ids from 0 and, if asked, further columns."""
    rows = [(i, t, "en", "made", len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENT)


def odd_documents(spark: SparkSession) -> DataFrame:
    """Nulls in every column, empty and very long texts, repeated rows, clashing column names."""
    rng = random.Random(3)
    long = prose(rng, 30_000)
    texts = [None, "", " \n\t ", "one", long, long, long + " end", prose(rng, 40), "same words here\n" * 50,
             "ligne é ü ß 漢字 <|endoftext|> " * 3]
    rows = [(i, t, None, None, None, i, "x", 1.5, None) for i, t in enumerate(texts)]
    rows += [rows[3], rows[7], (None, "no id", None, None, None, None, None, None, None),
             (None, None, None, None, None, None, None, None, None)]
    return spark.createDataFrame(rows, f"{DOCUMENT}, line int, bucket string, score double, count string")
