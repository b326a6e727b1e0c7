"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wearline.sources.folders import create_small_table

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"

# Names that collide with the operators' intermediate columns.
CONFLICTING_COLUMNS = """size rate seed copies count row row_key Group_Key bits root digest file matches words target hash
    kept""".split()

_FUNCTION_WORDS = "the of and to a in is that it for".split()
_SYLLABLES = "ba ko mi ter lun sa vel dor pi nu rast em".split()


def split_words(text: str | None) -> list[str]:
    """Lowercase ASCII letters only, then split on ASCII whitespace."""
    return re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )


def generate_text(seed: int, num_words: int) -> str:
    """Generate sentences that mix random pseudo-words with English function words."""
    rng, words = random.Random(seed), []
    for i in range(num_words):
        pseudo_word = "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 3)))
        word = rng.choice(_FUNCTION_WORDS) if rng.random() < 0.35 else pseudo_word
        words.append(
            (word.capitalize() if i % 11 == 0 else word) + "." * (i % 11 == 10)
        )
    return " ".join(words)


def table(
    spark: SparkSession, rows: Sequence[tuple], schema: str = DOCUMENT_SCHEMA
) -> DataFrame:
    """Create a DataFrame from tuples, filling omitted trailing fields with null."""
    column_names = [field.split()[0] for field in schema.split(", ")]
    return create_small_table(
        spark, [dict(zip(column_names, row)) for row in rows], schema
    ).repartition(2)


def numbered(spark: SparkSession, texts: Sequence[str | None]) -> DataFrame:
    return table(spark, list(enumerate(texts)))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})


def collect_sorted_rows(df: DataFrame, *columns: str | Column) -> list[tuple]:
    return sorted(map(tuple, df.select(*columns or df.columns).collect()), key=repr)


def sort_rows(rows) -> list[tuple]:
    """Sort expected rows in the same order as `collect_sorted_rows`."""
    return sorted(rows, key=repr)
