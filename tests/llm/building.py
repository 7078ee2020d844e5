"""Builders for small synthetic test tables."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

DOCUMENT_SCHEMA = "doc_id long, text string"


def table(
    spark: SparkSession, rows: list[tuple], schema: str, partitions: int = 3
) -> DataFrame:
    return spark.createDataFrame(
        spark.sparkContext.parallelize(rows, partitions), schema
    )


def words(
    rng: random.Random, num_words: int, alphabet: str = "abcdefghijklmnoé"
) -> list[str]:
    return [
        "".join(rng.choices(alphabet, k=rng.randint(2, 9))) for _ in range(num_words)
    ]


def generate_text(
    rng: random.Random, num_words: int, alphabet: str = "abcdefghijklmnoé"
) -> str:
    return " ".join(words(rng, num_words, alphabet))


def sort_rows(rows) -> list[tuple]:
    return sorted((tuple(row) for row in rows), key=repr)
