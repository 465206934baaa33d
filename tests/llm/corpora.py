"""Small synthetic corpora for testing the text operators."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_df

DOC_SCHEMA = "doc_id bigint, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "It's  Ünï code, ΣΊΣΥΦΟΣ's 日本語 🚚🚚  \n\n  é\x00nd\x1c. ",
    "x" * 3000,
    "<|endoftext|> 1234567 'll 'S ?!",
]
# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "row",
    "key",
    "own",
    "n_words",
    "n_tokens",
    "ids",
    "toxicity",
    "digest",
    "a.b",
)


def random_text(
    rng: random.Random, n_words: int, vocab_size: int = 400, stem: str = "w"
) -> str:
    """Generate a text of ``n_words`` independently sampled words."""
    return " ".join(f"{stem}{rng.randrange(vocab_size)}" for _ in range(n_words))


def replace_random_words(rng: random.Random, text: str, n_edits: int) -> str:
    """Return ``text`` with up to ``n_edits`` randomly chosen words replaced by new ones."""
    words = text.split(" ")
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def lowered(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def create_docs_df(spark: SparkSession, rows, schema: str = DOC_SCHEMA) -> DataFrame:
    """Create a three-partition DataFrame with extra columns whose names conflict with those the operators use."""
    conflicting_columns = {name: lit("theirs") for name in CONFLICTING_COLUMN_NAMES}
    return (
        create_df(spark, rows, schema).repartition(3).withColumns(conflicting_columns)
    )
