"""Helpers for building small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from aisleflow.session import create_small_dataframe

SYLLABLES = {
    "en": "th ing er wh ou nd ly ea".split(),
    "de": "sch ung ei keit tz ü ber pf".split(),
    "fr": "eau é oi que ç ment è ier".split(),
}


def table(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    return create_small_dataframe(spark, rows, StructType.fromDDL(schema))


def make_text_df(
    spark: SparkSession, texts: Sequence[str | None], id_column: str = "doc_id"
) -> DataFrame:
    return table(spark, f"{id_column} long, text string", enumerate(texts))


def generate_prose(seed: int, num_words: int, language: str = "en") -> str:
    rng = random.Random(seed)
    syllables = SYLLABLES[language]
    word_syllables = [
        rng.choices(syllables, k=rng.randint(1, 4)) for _ in range(num_words)
    ]
    return " ".join(map("".join, word_syllables))


def generate_low_quality_text(seed: int, num_words: int) -> str:
    words = generate_prose(seed, num_words).split()
    variants = [
        [f"{word.upper()}!!" for word in words],
        [f"{word}###" for word in words],
        [words[0]] * num_words,
    ]
    return " ".join(variants[seed % len(variants)])


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}"
    return " ".join(words)


def collect_sorted_by_id(df: DataFrame, *columns: str) -> list:
    """Collect values in ``doc_id`` order, as scalars for one column or tuples for several."""
    rows = sorted(df.select("doc_id", *columns).collect(), key=lambda row: row[0])
    return [row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows]


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
