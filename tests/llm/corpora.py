"""Small test corpora. All texts in this module are synthetic."""

from __future__ import annotations

import os
import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from growthlens.llm.queries import read_table

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "a",
    "word ",
    "  two  spaces   three \n\n line\tbreaks \r\n",
    "It's 12345 o'clock; they'll say 'no' !!! ",
    "<s> special </s> strings <|endoftext|> inside<|startoftext|> <unk>",
    "no\u00a0 break\u2003 \u2003 spaces\u3000 \u0085 and\u2581 \u2581marks\u2581",
    "e\u0301 \u0301 İstanbul ΟΔΟΣ ΟΔΟΣ. straße 東京 の 空 🙂 🙂🙂 \x00 \x1c \x7f",
]


def random_text(rng: random.Random, n_words: int, alphabet: str = "abcdefghé") -> str:
    """Generate `n_words` space-separated random words from `alphabet`."""
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(n_words)
    )


def documents(spark: SparkSession, rows) -> DataFrame:
    """Create a DataFrame of `(doc_id, text)` rows with at most three partitions."""
    return spark.createDataFrame(list(rows), "doc_id long, text string").coalesce(3)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with an operator's internal columns."""
    return df.withColumns({name: lit("mine") for name in names})


def sample_table(spark: SparkSession, name: str, size: str = "sf0.001") -> DataFrame:
    """Read a sample table at the scale factor given by `size`."""
    return read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], size), name)
