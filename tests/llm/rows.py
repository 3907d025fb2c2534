"""Small document tables for the tests; all texts are made up here."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

# Extra columns carry names that operators use themselves.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, key string, row int, kept boolean, item long, fingerprint string"
NAMES = [x.split()[0] for x in SCHEMA.split(", ")]


def frame(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Rows of ``(doc_id, text)`` or ``(doc_id, text, lang, source)``."""
    full = [(*r, *((None, "a.example") if len(r) == 2 else ()), 7, "k", None, True, 3, "f") for r in rows]
    return spark.createDataFrame(full, SCHEMA).repartition(3)


def words(seed: int, n: int) -> str:
    """Prose of ``n`` words that hardly repeats."""
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("abcdefghijklmnoprstuvwz", k=pick.randint(2, 9))) for _ in range(n))


def odd_rows() -> list[tuple]:
    """Nulls, empty and blank texts, ties, repeated rows, a very long text and unusual characters."""
    passage = words(1, 60)
    return [
        (1, None), (2, ""), (3, " \t\n"), (4, passage), (5, passage + " "), (6, passage.replace(" ", "\n")),
        (7, words(7, 20) + passage + words(8, 30)), (8, "é" * 300), (9, "né  a  b   c\n \n  d"), (10, "x"),
        (11, "ab" * 400), (12, words(12, 20_000)), (13, "a\0b <|endoftext|> it's Don'T 12.5 ..."), (14, passage),
        (14, passage), (None, words(15, 40)), (None, passage), (-3, "x"), (16, "😀" * 80 + passage),
    ]
