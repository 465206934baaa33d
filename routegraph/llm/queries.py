"""Queries that apply the corpus operators to a directory of Parquet tables: documents, labels and benchmark."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
)

from routegraph.llm.bpe import SHORT_ID_TYPE, ByteBpe, encode_and_decode, encode_texts
from routegraph.llm.decontamination import mark_contamination
from routegraph.llm.jaccard import find_near_duplicate_components
from routegraph.llm.language_model import score_documents, train_language_model
from routegraph.llm.quality import assess_quality
from routegraph.llm.retrieval import rank_documents
from routegraph.llm.simhash import add_simhash, find_fingerprint_components
from routegraph.llm.token_files import read_token_files, write_token_files
from routegraph.llm.toxicity import THRESHOLD, score_toxicity, train_toxicity
from routegraph.plans.scratch import new_output_path
from routegraph.queries.tables import table

END_TOKEN_ID = 0


def get_tokenizer_path(name: str, directory: str | None = None) -> Path:
    """Return the path of ``name`` in ``directory``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"Set TOKENIZER_DIR to the folder that holds {name}")
    return Path(directory, name)


def load_multilingual_vocabulary(directory: str | None = None) -> ByteBpe:
    """Load the multilingual byte-level BPE vocabulary."""
    return ByteBpe.from_ranks(
        get_tokenizer_path("byte_bpe_multi_50k.tiktoken", directory)
    )


def is_held_out(n_folds: int) -> Column:
    """Return whether a row is in the fold excluded from training. Rows with a null id are always held out."""
    return coalesce(crc32(col("doc_id").cast("string")) % n_folds == 0, lit(True))


def load_trusted_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the ids of documents labelled as high quality."""
    return table(spark, sf_dir, "labels").filter(col("quality") == 1).select("doc_id")


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and summarise the matching items."""
    marked = mark_contamination(
        table(spark, sf_dir, "documents"), table(spark, sf_dir, "benchmark")
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return marked.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate component (Jaccard similarity >= 0.75 on five-word shingles)."""
    return find_near_duplicate_components(table(spark, sf_dir, "documents"))


def document_likelihoods(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each document's log10 probability under recurrent and unigram models trained on a 90% split."""
    docs = table(spark, sf_dir, "documents")
    model = train_language_model(docs.filter(~is_held_out(10)))
    return score_documents(docs, model).select(
        "doc_id",
        is_held_out(10).alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def token_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return SHA-256 digests of each document's multilingual token ids and of their decoded bytes."""
    decoded = encode_and_decode(
        table(spark, sf_dir, "documents"), load_multilingual_vocabulary()
    )
    digests = sha2("ids", 256).alias("ids_sha256"), sha2("decoded_bytes", 256).alias(
        "decoded_sha256"
    )
    return decoded.select("doc_id", "n_tokens", *digests)


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's toxicity probability with a model trained on 80% of the labels."""
    docs = table(spark, sf_dir, "documents")
    model = train_toxicity(docs, table(spark, sf_dir, "labels").filter(~is_held_out(5)))
    return score_toxicity(docs, model).select(
        "doc_id",
        is_held_out(5).alias("held_out"),
        col("toxicity").alias("score"),
        (col("toxicity") >= THRESHOLD).cast("int").alias("predicted"),
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's perplexity under a model of the trusted documents, and whether to keep it."""
    return assess_quality(
        table(spark, sf_dir, "documents"), load_trusted_ids(spark, sf_dir)
    )


def stored_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write Huffman-coded token ids, then read them back and return each document's offset and checksum."""
    vocabulary = ByteBpe.from_json(get_tokenizer_path("byte_bpe_50k.json"))
    path = new_output_path(spark, "tokens")
    encoded = encode_texts(
        table(spark, sf_dir, "documents").select("doc_id", "text"),
        vocabulary,
        SHORT_ID_TYPE,
    )
    write_token_files(encoded, path, END_TOKEN_ID, SHORT_ID_TYPE)
    stored = read_token_files(spark, path)
    return stored.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def simhash_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash of four-word shingles and its connected component (Hamming distance <= 4)."""
    components = find_fingerprint_components(
        add_simhash(table(spark, sf_dir, "documents"))
    )
    return components.withColumn(
        "fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0")
    )


def best_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top ten documents by BM25 score for each benchmark item."""
    return rank_documents(
        table(spark, sf_dir, "documents"), table(spark, sf_dir, "benchmark")
    )
