"""Pipeline that filters raw documents and tokenizes them for training.

Each stage reads the full output of the previous stage and writes its result as Parquet to the shared
checkpoint directory. ``sf_dir`` contains the ``documents``, ``labels`` and ``benchmark`` tables.

Filter stages return rows unchanged, including any extra columns. Null texts and texts with no words are
dropped at the quality stage, and duplicate rows at the near-duplicate stage. Texts are scored and encoded
without truncation. A toxicity or similarity score equal to its threshold counts as toxic or as a duplicate,
while a perplexity equal to its limit is kept. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, format_string, struct

from routegraph.functions.scalars import require
from routegraph.llm.bpe import encode_and_decode
from routegraph.llm.decontamination import drop_contaminated
from routegraph.llm.jaccard import drop_near_duplicates
from routegraph.llm.quality import drop_low_quality
from routegraph.llm.queries import (
    is_held_out,
    load_multilingual_vocabulary,
    load_trusted_ids,
)
from routegraph.llm.tasks import text_or_empty
from routegraph.llm.toxicity import drop_toxic, train_toxicity
from routegraph.plans.scratch import discard, spill
from routegraph.queries.tables import table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic. One fifth of the labels is held out to evaluate the classifier."""
    train_labels = table(spark, sf_dir, "labels").filter(~is_held_out(5))
    return drop_toxic(docs, train_toxicity(docs, train_labels))


def remove_junk(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose perplexity is far higher than that of trusted documents in the same language."""
    return drop_low_quality(docs, load_trusted_ids(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from a benchmark item."""
    return drop_contaminated(docs, table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with packed ``ids`` and ``n_tokens``, failing the job if the ids do not round-trip.

    Existing ``ids`` and ``n_tokens`` columns are overwritten; all others pass through. A null text has no tokens.
    """
    passthrough = struct("*").dropFields("text", "ids", "n_tokens")
    decoded = encode_and_decode(
        docs.select("text", passthrough.alias("row")), load_multilingual_vocabulary()
    )
    is_lossless = col("decoded_bytes") == text_or_empty().cast("binary")
    validated = decoded.filter(
        require(is_lossless, format_string("Document %s does not decode", "row.doc_id"))
    )
    return validated.select("row.*", "ids", "n_tokens")


PIPELINE_STAGES = [
    ("toxicity", remove_toxic),
    ("quality", remove_junk),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply ``PIPELINE_STAGES`` in order to the ``documents`` table."""
    docs = source = table(spark, sf_dir, "documents")
    for _, stage in PIPELINE_STAGES:
        previous = docs
        docs = spill(stage(spark, docs, sf_dir))
        if previous is not source:
            discard(previous)
    return docs
