"""Quality classifier that rejects documents with high perplexity under a model of trusted text.

The model fits some languages better than others, so each language's threshold is based on a quantile
of the perplexities of its trusted documents. All trusted documents are used for both training and
threshold calibration: training texts are scored leave-one-out, with their own counts excluded, so
their scores are comparable to those of unseen texts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    lit,
    log10,
    percentile,
    struct,
    xxhash64,
)

from routegraph.llm.kneser_ney import ORDER, compute_perplexities, train_ngram_model
from routegraph.llm.tasks import text_or_empty
from routegraph.plans.joins import skew_join
from routegraph.plans.scratch import checkpoint, checkpoint_with_count, discard, spill

# Quantiles are exact to this many decimals of log10(perplexity), which bounds the aggregation state.
_DECIMALS = 3


@dataclass(frozen=True)
class QualityConfig:
    """Settings for the quality classifier.

    Attributes:
        order: the maximum n-gram length of the model.
        quantile: the perplexity quantile of a language's held-out trusted documents that sets its threshold.
        tolerance: the factor by which a perplexity may exceed that quantile.
        min_language_documents: languages with fewer trusted documents, and null languages, fall back to
            the quantile over all languages.
    """

    order: int = ORDER
    quantile: float = 0.99
    tolerance: float = 1.5
    min_language_documents: int = 10


def _with_thresholds(
    scored: DataFrame, calibration: DataFrame, config: QualityConfig
) -> DataFrame:
    log_perplexity = ceil(log10("perplexity"), _DECIMALS).cast("double")
    histogram = checkpoint(
        calibration.groupBy("lang", log_perplexity.alias("level")).count()
    )
    threshold = config.tolerance * F.pow(
        10.0, percentile("level", config.quantile, col("count"))
    )
    global_threshold = histogram.agg(threshold).first()[0]
    lang_thresholds = histogram.groupBy("lang").agg(
        threshold.alias("threshold"), F.sum("count").alias("n")
    )
    lang_thresholds, n_languages = checkpoint_with_count(
        lang_thresholds.filter(col("n") >= config.min_language_documents)
    )
    discard(histogram)
    joined = skew_join(scored, lang_thresholds.drop("n"), "lang", "left", n_languages)
    return joined.withColumn("threshold", coalesce("threshold", lit(global_threshold)))


def _row_key() -> Column:
    """Hash every column that affects classification into a join key, since ids may be null or duplicated."""
    return xxhash64("doc_id", "lang", text_or_empty()).alias("row_key")


def _classify_documents(
    docs: DataFrame, trusted: DataFrame, config: QualityConfig
) -> DataFrame:
    docs = docs.select("doc_id", "lang", text_or_empty(), _row_key())
    trusted, n_trusted = checkpoint_with_count(
        trusted.select("doc_id").dropna().distinct()
    )
    # Deduplicate texts: a duplicate would leak into leave-one-out scores and make the thresholds too strict.
    training = (
        skew_join(docs, trusted, "doc_id", "left_semi", n_trusted)
        .select("text")
        .distinct()
    )
    training = spill(training, free_shuffles=True)
    model = train_ngram_model(training, config.order)
    discard(training)
    scored = checkpoint(
        compute_perplexities(docs, model, held_out=True).drop("log_probability")
    )
    model.discard()

    has_words = col("n_tokens") > 1
    calibration = skew_join(
        scored.filter(has_words), trusted, "doc_id", "left_semi", n_trusted
    )
    keep = has_words & coalesce(col("perplexity") <= col("threshold"), lit(True))
    with_thresholds = _with_thresholds(scored, calibration, config)
    discard(trusted)
    return with_thresholds.withColumn("keep", keep)


def assess_quality(
    docs: DataFrame, trusted: DataFrame, config: QualityConfig = QualityConfig()
) -> DataFrame:
    """Classify ``docs (doc_id, text, lang)``, using those listed in ``trusted (doc_id)`` as high-quality examples.

    Returns ``(doc_id, lang, n_tokens, perplexity, threshold, trained_on, keep)`` for every row,
    including duplicates; other columns are ignored. A perplexity equal to the threshold is kept. Null,
    empty and whitespace-only texts are always rejected. Rows with null ids are classified but never
    trusted. If there are no trusted documents, the threshold is null and all non-blank texts are kept.
    """
    columns = (
        "doc_id",
        "lang",
        "n_tokens",
        "perplexity",
        "threshold",
        "trained_on",
        "keep",
    )
    return _classify_documents(docs, trusted, config).select(*columns)


def drop_low_quality(
    docs: DataFrame, trusted: DataFrame, config: QualityConfig = QualityConfig()
) -> DataFrame:
    """Filter ``docs`` to the rows that ``assess_quality`` keeps, leaving them unchanged."""
    rejected = (
        _classify_documents(docs, trusted, config)
        .filter(~col("keep"))
        .select("row_key")
    )
    rejected, n_rejected = checkpoint_with_count(rejected.distinct())
    keyed_docs = docs.select(_row_key(), struct("*").alias("row"))
    return skew_join(keyed_docs, rejected, "row_key", "left_anti", n_rejected).select(
        "row.*"
    )
