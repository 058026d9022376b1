"""Score document quality by combining a text classifier with a hierarchical site-level prior.

The text classifier gives each document a likelihood ratio. The probability that a document is good varies by host
around a global mean, and by path around the host mean, with a beta distribution at each level. The variances are
estimated from the corpus by the method of moments (empirical Bayes), so a site with few documents is shrunk
toward its parent level, and the site has no effect when quality does not vary between sites.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    exp,
    greatest,
    lit,
    log,
    lower,
    regexp_extract,
    struct,
    try_parse_url,
    when,
    xxhash64,
)

from cartpath.llm.batches import slice_batches, sanitize_text
from cartpath.llm.fitting import TextClassifier, fit_classifier, sample_labelled_docs
from cartpath.llm.lines import compute_line_stats, shape_features
from cartpath.operators.joins import materialize_lookup, salted_join
from cartpath.sources.scratch import materialize, materialize_with_totals

MAX_TRAINING_DOCUMENTS = 5_000

# Bounds on prior strength, as a pseudo-count of documents. The maximum exceeds any real group size and is used when
# there is no between-group variance.
_MIN_STRENGTH, _MAX_STRENGTH = 1.0, 1e12


def url_site(url_col: str = "url") -> dict[str, Column]:
    """Build the `host` and `path` arguments for crawled documents from the URL's host and top-level directory."""
    top_level_dir = regexp_extract(try_parse_url(url_col, lit("PATH")), "^/([^/]*)/", 1)
    return {"host": lower(try_parse_url(url_col, lit("HOST"))), "path": top_level_dir}


def fit_quality_classifier(
    docs: DataFrame, labels: DataFrame, max_documents: int = MAX_TRAINING_DOCUMENTS
) -> TextClassifier:
    """Train a style-based classifier on up to `max_documents` rows of `labels` (`doc_id`, `quality` 0 or 1)."""
    binary_labels = labels.select(
        "doc_id", (col("quality").cast("int") > 0).alias("is_good")
    )
    return fit_classifier(
        sample_labelled_docs(docs, binary_labels, "is_good", max_documents),
        _style_features,
        penalty=0.03,
    )


def score_quality(
    docs: DataFrame,
    classifier: TextClassifier,
    *,
    host: Column,
    path: Column,
    min_quality: float = 0.5,
) -> DataFrame:
    """Compute the posterior probability that each row of `docs` (`doc_id`, `text`) is good.

      text_quality   the probability based on the text alone
      host_quality   the posterior mean for the host
      path_quality   the posterior mean of the other documents on the same path, used as the prior
      quality, kept  the probability combining text and prior, and whether it is at least `min_quality`

    Every input row is counted and produces one output row, including duplicates and null ids. Other columns are
    ignored. A null host or path forms its own group. Null text is treated as empty, and text without words has
    quality 0. If the classifier was not trained on both classes, all other texts score 0.5 and are kept by default.
    """
    return _compute_quality_scores(docs, classifier, host, path, min_quality).drop(
        "fingerprint"
    )


def filter_by_quality(
    docs: DataFrame,
    classifier: TextClassifier,
    *,
    host: Column,
    path: Column,
    min_quality: float = 0.5,
) -> DataFrame:
    """Return the rows of `docs` that `score_quality` marks as `kept`, preserving all columns."""
    scored = _compute_quality_scores(docs, classifier, host, path, min_quality)
    rejected = materialize_lookup(
        scored.filter(~col("kept")).select("doc_id", "fingerprint").distinct()
    )
    rows = docs.select(struct("*").alias("row"), "doc_id", _fingerprint(host, path))
    join_condition = rows["doc_id"].eqNullSafe(rejected["doc_id"]) & (
        rows["fingerprint"] == rejected["fingerprint"]
    )
    return rows.join(rejected, join_condition, "left_anti").select("row.*")


def _style_features(texts: pa.Array) -> np.ndarray:
    return shape_features(compute_line_stats(texts).totals())


def _fingerprint(host: Column, path: Column) -> Column:
    """Hash the scoring inputs to distinguish rows that share a `doc_id` but may score differently."""
    return xxhash64("text", host, host.isNull(), path).alias("fingerprint")


def _compute_quality_scores(
    docs: DataFrame,
    classifier: TextClassifier,
    host: Column,
    path: Column,
    min_quality: float,
) -> DataFrame:
    text_quality = col("text_quality")
    scored, totals = materialize_with_totals(
        _score_text_quality(docs, classifier, host, path),
        n=count("*"),
        good=F.sum(text_quality),
    )
    global_quality = ((totals["good"] or 0) + 1) / (totals["n"] + 2)
    path_stats = materialize(
        scored.groupBy("host", "path").agg(
            count("*").alias("n"), F.sum(text_quality).alias("good")
        )
    )
    host_stats, host_strength, path_strength = _fit_host_priors(path_stats)

    host_quality = (col("good") + host_strength * global_quality) / (
        col("n") + host_strength
    )
    path_stats = salted_join(
        path_stats,
        host_stats.select("host", host_quality.alias("host_quality")),
        ["host"],
        "path",
    )
    scored = salted_join(
        scored, path_stats, ["host", "path"], struct("doc_id", "fingerprint")
    )

    # Leave-one-out: exclude the document from its path's totals to avoid double-counting its evidence.
    others_good = greatest(col("good") - text_quality, lit(0.0))
    others_bad = greatest(col("n") - 1 - others_good, lit(0.0))
    alpha = others_good + path_strength * col("host_quality")
    beta = others_bad + path_strength * (1 - col("host_quality"))
    quality = (
        _sigmoid(col("evidence") + log(alpha / beta))
        if len(classifier.classes) == 2
        else text_quality
    )
    return scored.select(
        "doc_id",
        "host",
        "path",
        "text_quality",
        "host_quality",
        (alpha / (alpha + beta)).alias("path_quality"),
        quality.alias("quality"),
        (quality >= min_quality).alias("kept"),
        "fingerprint",
    )


def _score_text_quality(
    docs: DataFrame, classifier: TextClassifier, host: Column, path: Column
) -> DataFrame:
    """Compute each row's text-only probability and log-likelihood ratio (log odds minus training set log odds)."""
    has_both_classes = len(classifier.classes) == 2

    def predict_log_odds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            log_odds = (
                np.diff(classifier.log_posteriors(batch["text"]))[:, 0]
                if has_both_classes
                else np.zeros(len(batch))
            )
            yield batch.drop_columns("text").append_column(
                "log_odds", pa.array(log_odds)
            )

    rows = docs.select(
        "doc_id",
        host.cast("string").alias("host"),
        path.cast("string").alias("path"),
        _fingerprint(host, path),
        col("text").rlike(r"\S").alias("has_words"),
        sanitize_text(),
    )
    rows = rows.mapInArrow(
        predict_log_odds, rows.drop("text").withColumn("log_odds", lit(0.0)).schema
    )
    log_odds = when(col("has_words"), col("log_odds")).otherwise(-math.inf)
    n_bad, n_good = classifier.class_sizes if has_both_classes else (1, 1)
    log_likelihood_ratio = log_odds - math.log(n_good / n_bad)
    return rows.withColumns(
        {"text_quality": _sigmoid(log_odds), "evidence": log_likelihood_ratio}
    ).drop("has_words", "log_odds")


def _fit_host_priors(path_stats: DataFrame) -> tuple[DataFrame, float, float]:
    """Return per-host totals and the estimated host-level and path-level prior strengths."""
    n = col("n").cast("double")
    n_good = col("good")
    host_stats = path_stats.groupBy("host").agg(
        F.sum(n).alias("n"),
        F.sum(n_good).alias("good"),
        *_dispersion_aggregates(n, n_good),
    )
    host_stats = materialize(host_stats)
    host_aggs = _dispersion_aggregates(col("n"), n_good)
    host_excess, host_max_excess, path_excess, path_max_excess = host_stats.agg(
        *host_aggs, F.sum("excess"), F.sum("reach")
    ).first()
    return (
        host_stats,
        _estimate_prior_strength(host_excess, host_max_excess),
        _estimate_prior_strength(path_excess, path_max_excess),
    )


def _dispersion_aggregates(n: Column, n_good: Column) -> tuple[Column, Column]:
    """Build aggregates over sibling groups whose ratio estimates the intraclass correlation (Kleinman, JASA 1973).

    `excess` is the between-group sum of squares beyond that expected from sampling noise. `reach` is its maximum,
    attained when every group is all good or all bad.
    """
    total = F.sum(n)
    degrees_of_freedom = count("*") - 1
    mean = F.sum(n_good) / total
    variance = mean * (1 - mean)
    sum_of_squares = F.sum(n_good * n_good / n) - total * mean * mean
    max_excess = variance * (total - F.sum(n * n) / total - degrees_of_freedom)
    return (sum_of_squares - variance * degrees_of_freedom).alias(
        "excess"
    ), max_excess.alias("reach")


def _estimate_prior_strength(excess: float | None, max_excess: float | None) -> float:
    if not max_excess or min(excess, max_excess) <= 1e-9:
        return _MAX_STRENGTH
    return min(max(max_excess / excess - 1, _MIN_STRENGTH), _MAX_STRENGTH)


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))
