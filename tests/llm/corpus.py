"""Made-up documents for the corpus tests."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

#: Columns whose names the operators use themselves; they must not get in the way.
EXTRA = "runs string, a int, b int, value int, component int, doc string, ids string, part int, digest int, m int"
SCHEMA = f"doc_id bigint, text string, lang string, source string, n_chars bigint, {EXTRA}"


def sentence(seed: int, words: int = 60, letters: str = "abcdefghilmnoprstu") -> str:
    """Invented words, the same for the same seed."""
    made = random.Random(seed)
    return " ".join("".join(made.choice(letters) for _ in range(made.randint(2, 9))) for _ in range(words))


def frame(spark: SparkSession, texts: dict[int | None, str | None] | list[tuple[int | None, str | None]]) -> DataFrame:
    rows = list(texts.items()) if isinstance(texts, dict) else texts
    extra = (None,) * len(EXTRA.split(","))
    return spark.createDataFrame([(i, t, "en", "web", len(t or ""), *extra) for i, t in rows], SCHEMA)


def odd_texts() -> list[tuple[int | None, str | None]]:
    """NULL, empty, blank, very short, very long and repeated texts, a NULL id and a repeated row."""
    return [
        (1, None), (2, ""), (3, " \n\t \n"), (4, "one"), (5, "one"), (6, "é　日本語 \U0001f600 <|endoftext|> it's"),
        (7, "x" * 30_000), (8, sentence(8, 6_000)), (9, sentence(8, 6_000)), (None, sentence(8, 30)), (10, sentence(10)),
        (10, sentence(10)), (11, "same line here\n" * 40), (12, "\x00\x0b \\ </turn> ###"),
    ]
