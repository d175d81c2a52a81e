"""Helpers for building small in-memory test corpora."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tapewise.llm.documents import DOCUMENTS_SCHEMA
from tapewise.llm.language_references import PROSE_REFERENCES
from tests.tables import create_df

# Synthetic texts covering whitespace, Unicode and length edge cases.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\v\f\r ",
    "one",
    "One  two",
    "  leading and trailing  ",
    "it's they'll I'M 'quoted' 1,234.50",
    "a\n\n b \n c\r\nd  e\u0085f  g　 h\x1c i᠎ j k",
    "Café CAFÉ café Straße İstanbul",
    "你好，世界 \U0001f600\U0001f469‍\U0001f4bb नमस्ते ٣٤",
    "nul\x00byte � \U0010ffff",
    "x<|endoftext|>y  <|endoftext|> <|endoftext| \n <b>",
    "a" * 30_001,
    " ".join(f"w{number % 9973}" for number in range(70_000)),
]


def words(text: str | None) -> list[str]:
    return re.findall("[^\x20\x09-\x0d]+", text or "")


def generate_prose(seed: int, n_words: int, lang: str = "en") -> str:
    """Generate sentences that mix the language's common words with random pseudo-words."""
    rng = random.Random(seed)
    word_freqs = next(
        reference.word_shares
        for reference in PROSE_REFERENCES
        if reference.lang == lang
    )
    sampled = rng.choices(
        [*word_freqs, None],
        [*word_freqs.values(), 1 - sum(word_freqs.values())],
        k=n_words,
    )
    sampled = [
        word or "".join(rng.choices("etaoinshrdlu", k=rng.randint(3, 9)))
        for word in sampled
    ]
    return " ".join(
        " ".join(sampled[i : i + 9]).capitalize() + "." for i in range(0, n_words, 9)
    )


def create_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from (id, text, language, source) tuples."""
    return create_df(
        spark, DOCUMENTS_SCHEMA, [(*row, row[1] and len(row[1]) or 0) for row in rows]
    )


def documents(
    spark: SparkSession, texts: Iterable[str | None], lang: str | None = "en"
) -> DataFrame:
    """Create a documents DataFrame from ``texts``, with sequential ids starting at 0."""
    return create_documents_df(
        spark, [(doc_id, text, lang, "web") for doc_id, text in enumerate(texts)]
    )


def with_conflicting_columns(docs: DataFrame, *names: str) -> DataFrame:
    """Add columns that may collide with an operator's internal columns, plus one whose name needs quoting."""
    return docs.select(
        "*", *(lit("clash").alias(name) for name in (*names, "odd.name"))
    )
