"""Tests for the corpus queries and pipeline on the test tables, edge cases and empty tables."""

import random
from concurrent.futures import ThreadPoolExecutor
from hashlib import sha256
from zlib import crc32

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit, when
from tokenizers import Tokenizer

import corpus_pipeline
from routegraph.llm import queries, queries_sql
from routegraph.plans.scratch import spill
from routegraph.queries.tables import table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    CONFLICTING_COLUMN_NAMES,
    create_docs_df,
    replace_random_words,
    random_text,
)
from tests.llm.test_simhash import reference_components, plain_simhash
from tests.sql_comparison import assert_same_as_sql
from tests.support import create_df, to_sorted_tuples, rows_by_key

QUERIES = (
    queries.near_duplicates,
    queries.quality_verdicts,
    queries.document_likelihoods,
    queries.toxicity_scores,
    queries.benchmark_overlap,
    queries.token_round_trip,
    queries.stored_tokens,
    queries.simhash_duplicates,
    queries.best_matches,
)


def _run_concurrently(spark, data_dir, query_fns):
    with ThreadPoolExecutor(max_workers=4) as pool:
        return dict(
            zip(
                query_fns,
                pool.map(lambda query: query(spark, data_dir).toArrow(), query_fns),
            )
        )


@pytest.fixture(scope="module")
def results(spark, medium_tables):
    return _run_concurrently(spark, medium_tables, QUERIES)


@pytest.fixture(scope="module")
def labelled(results, medium_tables):
    """Return a function that joins a query's result to the documents and labels, ordered by ``doc_id``."""
    docs, labels = (
        pd.read_parquet(f"{medium_tables}/{name}.parquet")
        for name in ("documents", "labels")
    )
    labelled_docs = docs[["doc_id", "text"]].merge(labels, "left").sort_values("doc_id")
    assert all(
        results[query].num_rows == len(docs)
        for query in QUERIES
        if query is not queries.best_matches
    )
    return lambda query: labelled_docs.merge(results[query].to_pandas(), validate="1:1")


@pytest.mark.parametrize(
    "query", [queries.benchmark_overlap, queries.near_duplicates, queries.best_matches]
)
def test_exact_queries_match_sql(results, medium_tables, query):
    assert_same_as_sql(
        results[query], getattr(queries_sql, query.__name__.upper()), medium_tables
    )


def test_simhash_components_match_brute_force(labelled):
    result_df = labelled(queries.simhash_duplicates)
    fingerprints = list(map(plain_simhash, result_df.text))
    assert list(result_df.fingerprint) == [
        f"{fingerprint % 2**64:016x}" for fingerprint in fingerprints
    ]
    assert list(result_df.component_id) == [
        row[2]
        for row in reference_components(list(zip(result_df.doc_id, fingerprints)))
    ]


def test_recurrent_model_outperforms_unigram_on_held_out_documents(labelled):
    scored_df = labelled(queries.document_likelihoods)
    assert list(scored_df.held_out) == [
        crc32(str(doc_id).encode()) % 10 == 0 for doc_id in scored_df.doc_id
    ]
    assert set(scored_df.train_tokens) == {
        scored_df[~scored_df.held_out].n_tokens.sum()
    }
    assert (scored_df.score > scored_df.base_score)[scored_df.held_out].mean() > 0.9


def test_toxic_held_out_documents_score_above_clean_ones(labelled):
    held_out_df = labelled(queries.toxicity_scores).query("held_out")
    toxic_df = held_out_df.query("toxic == 1")
    clean_df = held_out_df.query("toxic == 0")
    assert (
        np.greater.outer(toxic_df.score.to_numpy(), clean_df.score.to_numpy()).mean()
        > 0.85
    )
    assert clean_df.predicted.mean() < 0.05


def test_held_out_toxicity_recall_is_at_least_90_percent(spark, large_tables):
    scored_df = queries.toxicity_scores(spark, large_tables).join(
        table(spark, large_tables, "labels"), "doc_id"
    )
    positive_rates = rows_by_key(
        scored_df.where("held_out").groupBy("toxic").avg("predicted")
    )
    assert positive_rates[1] >= 0.9 and positive_rates[0] < 0.01


def test_held_out_labels_do_not_affect_toxicity_scores(
    spark, results, medium_tables, tmp_path
):
    flipped_label = when(queries.is_held_out(5), 1 - col("toxic")).otherwise(
        col("toxic")
    )
    table(spark, medium_tables, "labels").withColumn(
        "toxic", flipped_label
    ).write.parquet(f"{tmp_path}/labels.parquet")
    table(spark, medium_tables, "documents").select("doc_id", "text").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    scores = queries.toxicity_scores(spark, str(tmp_path)).toArrow()
    assert scores.sort_by("doc_id").equals(
        results[queries.toxicity_scores].sort_by("doc_id")
    )


def test_keeps_high_quality_and_drops_most_low_quality_documents(labelled):
    # All high-quality documents are used for training, but each is scored without its own counts (leave-one-out).
    keep_rates = (
        labelled(queries.quality_verdicts)
        .query("quality == 1 or not trained_on")
        .groupby("quality")
        .keep.mean()
    )
    assert keep_rates[1] > 0.98 and keep_rates[0] < 0.25


def test_tokenization_round_trips_all_documents(labelled):
    result_df = labelled(queries.token_round_trip)
    assert list(result_df.decoded_sha256) == [
        sha256(text.encode()).hexdigest() for text in result_df.text
    ]


def test_stored_tokens_match_tokenizers_library(labelled):
    stored_df = labelled(queries.stored_tokens)
    tokenizer = Tokenizer.from_file(
        str(queries.get_tokenizer_path("byte_bpe_50k.json"))
    )
    ids = [
        np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4")
        for text in stored_df.text
    ]
    assert list(stored_df.ids_crc32) == list(map(crc32, ids))
    assert list(stored_df.start + stored_df.n_tokens) == list(
        np.cumsum(list(map(len, ids)))
    )


def test_each_pipeline_stage_drops_expected_rows(spark, tmp_path):
    rng = random.Random(0)
    clean = [(i, random_text(rng, 120, 150), "en") for i in range(300)]
    # The insult is a made-up placeholder.
    toxic = [
        (i, f"{random_text(rng, 120, 150)} blockhead", "en") for i in range(300, 360)
    ]
    low_quality = [(400 + i, text, None) for i, text in enumerate(EDGE_CASE_TEXTS)]
    duplicates = [
        clean[0],
        (500, clean[1][1], "en"),
        (None, replace_random_words(rng, clean[2][1], 1), "en"),
    ]
    item_text = random_text(rng, 30, 150)
    contaminated = [(600, f"{random_text(rng, 100, 150)} {item_text}", "en")]
    clean += [
        (None, random_text(rng, 120, 150), None),
        (7, random_text(rng, 50_000, 150), "en"),
    ]

    labels = [(doc_id, 1, 0) for doc_id, _, _ in clean] + [
        (doc_id, None, 1) for doc_id, _, _ in toxic
    ]
    create_df(spark, labels, "doc_id bigint, quality int, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    create_df(
        spark, [(1, item_text), (2, None)], "item_id bigint, text string"
    ).write.parquet(f"{tmp_path}/benchmark.parquet")
    dropped_by_stage = [toxic, low_quality, duplicates, contaminated]
    docs = source_df = create_docs_df(
        spark, sum(dropped_by_stage, clean), "doc_id bigint, text string, lang string"
    )
    for i, (name, stage) in enumerate(corpus_pipeline.PIPELINE_STAGES[:-1], 1):
        docs = spill(stage(spark, docs, str(tmp_path)))
        assert docs.columns == source_df.columns
        assert to_sorted_tuples(
            docs.drop(*CONFLICTING_COLUMN_NAMES)
        ) == to_sorted_tuples(sum(dropped_by_stage[i:], clean)), name
    docs = docs.withColumns(
        dict.fromkeys(["decoded_bytes", "decoded_text"], lit("theirs"))
    )
    tokens_df = corpus_pipeline.tokenize(spark, docs, str(tmp_path))
    assert sorted([*tokens_df.columns, "text"]) == sorted(docs.columns)
    assert tokens_df.where(
        "n_tokens >= 120 and decoded_bytes = 'theirs'"
    ).count() == len(clean)


def test_empty_tables_give_empty_results(spark, medium_tables, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        table(spark, medium_tables, name).limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    results = _run_concurrently(spark, str(tmp_path), (corpus_pipeline.run, *QUERIES))
    assert [result.num_rows for result in results.values()] == [0] * len(results)
