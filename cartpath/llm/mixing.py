"""Resample a corpus to target domain weights when domain membership is probabilistic.

A classifier gives document i a posterior p[i, d] for each domain d. At sampling rate r[i], its n[i] tokens add
r[i] * n[i] * p[i, d] to the expected token count of d. The rates minimise

    sum over d of (expected[d] - target[d])^2 / available[d]    subject to 0 <= r[i] <= max_rate

by accelerated projected gradient descent (Beck and Teboulle, 2009), with distances between rates weighted by
token count. Under this weighting a step size of 1 is always stable. The rates stay in a DataFrame: each pass
updates all of them and collects only one sum per domain to the driver.
"""

import logging
import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    map_from_arrays,
    pmod,
    struct,
    when,
    xxhash64,
)

from cartpath.llm.batches import (
    to_byte_buffer,
    list_array,
    slice_batches,
    sanitize_text,
    split_words,
)
from cartpath.llm.fitting import TextClassifier, fit_classifier, sample_labelled_docs
from cartpath.operators.joins import materialize_lookup
from cartpath.sources.scratch import Workspace, materialize

log = logging.getLogger(__name__)

MAX_TRAINING_DOCUMENTS = 2_000

# Number of hash buckets for byte bigram counts. A prime gives the most even distribution.
_N_HASH_BUCKETS = 509


@dataclass(frozen=True)
class Mixture:
    """Fitted sampling `rates`, one row per document, with the target and expected token counts per domain."""

    rates: DataFrame
    target_tokens: dict[str, float]
    expected_tokens: dict[str, float]
    n_passes: int
    meets_targets: bool


def fit_domain_classifier(
    docs: DataFrame, domains: DataFrame, max_documents: int = MAX_TRAINING_DOCUMENTS
) -> TextClassifier:
    """Train a text classifier on up to `max_documents` labelled rows of `domains` (`doc_id`, `domain`)."""
    labels = domains.select("doc_id", col("domain").cast("string"))
    return fit_classifier(
        sample_labelled_docs(docs, labels, "domain", max_documents),
        _byte_bigram_features,
        penalty=0.01,
    )


def fit_mixture(
    docs: DataFrame,
    classifier: TextClassifier,
    weights: Mapping[str, float],
    *,
    volume: float = 1.0,
    max_rate: float = 4.0,
    tolerance: float = 1e-3,
    seed: int = 0,
) -> Mixture:
    """Fit a sampling rate for each row of `docs` (`doc_id`, `text`), targeting `volume` times the corpus token count.

    `rates` has `doc_id`, `n_tokens` (word count), `posteriors` by domain, `rate`, and `n_copies`, which is the rate
    stochastically rounded using a hash of the row and `seed`. Domains without a weight have a target of 0. Weights of
    domains unknown to the classifier are redistributed among the rest; if none remain, every rate is `volume`.
    Fitting stops once the total absolute error is within `tolerance`, as a fraction of all target tokens. If the
    targets are infeasible, logs a warning and returns the closest mixture with `meets_targets` set to False.

    Every input row is counted and produces one output row, including duplicates and null ids. Identical rows get the
    same `n_copies`. Other columns are ignored. Null or empty text has no tokens, so its rate stays at `volume`.
    """
    if any(weight < 0 for weight in weights.values()) or not 0 <= volume <= max_rate:
        raise ValueError(
            "weights must not be negative, and volume must lie between 0 and max_rate"
        )
    domains = classifier.classes
    if unknown_domains := sorted(weights.keys() - set(domains)):
        log.warning("no labelled document belongs to %s", unknown_domains)
    domain_weights = np.array([weights.get(domain, 0) for domain in domains], float)

    with Workspace() as workspace:
        initial_rate = lit(float(volume))
        state_df = _predict_domain_posteriors(docs, classifier).withColumns(
            {"rate": initial_rate, "last_rate": initial_rate}
        )
        state_df, totals = workspace.write_with_totals(
            state_df, **_domain_sums(col("n_tokens"), len(domains))
        )
        available = _domain_totals(totals)
        target = volume * (
            domain_weights / domain_weights.sum() * available.sum()
            if domain_weights.any()
            else available
        )
        state_df, expected, n_passes = _optimize_rates(
            workspace, state_df, available, target, volume, max_rate, tolerance
        )

        rounding_offset = (
            pmod(xxhash64("doc_id", "fingerprint", lit(seed)), lit(2**32)) / 2**32
        )
        domain_names = array(*map(lit, domains)).cast("array<string>")
        rates = state_df.select(
            "doc_id",
            "n_tokens",
            map_from_arrays(domain_names, "posteriors").alias("posteriors"),
            "rate",
            floor(col("rate") + rounding_offset).alias("n_copies"),
            "fingerprint",
        )
        rates = materialize(rates)
    meets_targets = bool(np.abs(expected - target).sum() <= tolerance * target.sum())
    mixture = Mixture(
        rates,
        *(dict(zip(domains, x.tolist())) for x in (target, expected)),
        n_passes,
        meets_targets,
    )
    if not meets_targets:
        log.warning(
            "the closest mixture to %s is %s",
            mixture.target_tokens,
            mixture.expected_tokens,
        )
    return mixture


def resample(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Repeat each row of `docs` `n_copies` times, preserving all columns. `mixture` must have been fitted on `docs`."""
    copy_counts = mixture.rates.filter(col("n_copies") != 1).groupBy(
        "doc_id", "fingerprint"
    )
    copy_counts = materialize_lookup(
        copy_counts.agg(F.max("n_copies").cast("int").alias("n_copies"))
    )
    rows = docs.select(struct("*").alias("row"), "doc_id", _fingerprint())
    join_condition = rows["doc_id"].eqNullSafe(copy_counts["doc_id"]) & (
        rows["fingerprint"] == copy_counts["fingerprint"]
    )
    copies = array_repeat(lit(True), coalesce("n_copies", lit(1)))
    return (
        rows.join(copy_counts, join_condition, "left")
        .select("row", explode(copies))
        .select("row.*")
    )


def _fingerprint() -> Column:
    """Hash the text to distinguish rows with the same `doc_id`."""
    return xxhash64("text").alias("fingerprint")


def _byte_bigram_features(texts: pa.Array) -> np.ndarray:
    """Return square-rooted hashed byte bigram frequencies per text: a unit vector, or zeros if it has no bigrams."""
    data, offsets = to_byte_buffer(texts)
    buckets = (data[:-1].astype(np.uint16) << 8 | data[1:]) % np.uint16(_N_HASH_BUCKETS)
    counts = np.zeros((len(texts), _N_HASH_BUCKETS))
    for row in np.flatnonzero(np.diff(offsets) > 1):
        counts[row] = np.bincount(
            buckets[offsets[row] : offsets[row + 1] - 1], minlength=_N_HASH_BUCKETS
        )
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))


def _predict_domain_posteriors(
    docs: DataFrame, classifier: TextClassifier
) -> DataFrame:
    def predict_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            posteriors = np.exp(classifier.log_posteriors(batch["text"]))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "fingerprint": batch["fingerprint"],
                    "n_tokens": np.diff(split_words(batch["text"])[1]),
                    "posteriors": list_array(
                        posteriors.ravel(),
                        np.arange(len(batch) + 1) * posteriors.shape[1],
                    ),
                }
            )

    rows = docs.select(col("doc_id").cast("bigint"), _fingerprint(), sanitize_text())
    return rows.mapInArrow(
        predict_batches,
        "doc_id bigint, fingerprint bigint, n_tokens bigint, posteriors array<double>",
    )


def _domain_sums(token_count: Column, n_domains: int) -> dict[str, Column]:
    sums = {
        f"domain_{domain}": F.sum(token_count * col("posteriors")[domain])
        for domain in range(n_domains)
    }
    return {
        **sums,
        "moved": F.sum(col("n_tokens") * F.abs(col("rate") - col("last_rate"))),
    }


def _domain_totals(totals: dict) -> np.ndarray:
    return np.array(
        [totals[f"domain_{domain}"] or 0.0 for domain in range(len(totals) - 1)]
    )


def _optimize_rates(
    workspace: Workspace,
    state_df: DataFrame,
    available: np.ndarray,
    target: np.ndarray,
    volume: float,
    max_rate: float,
    tolerance: float,
) -> tuple[DataFrame, np.ndarray, int]:
    """Update the sampling rates until the targets are met or the rates converge."""
    scale = 1 / np.maximum(available, 1e-12)
    expected = last_expected = volume * available
    rate = col("rate")
    max_error = tolerance * target.sum()
    n_passes = 0
    momentum_steps = 0
    rate_change = math.inf
    while np.abs(expected - target).sum() > max_error and rate_change > max_error / 10:
        momentum = max(momentum_steps - 1, 0) / (momentum_steps + 2)
        scaled_residuals = (
            target - expected - momentum * (expected - last_expected)
        ) * scale
        descent = sum(
            col("posteriors")[domain] * residual
            for domain, residual in enumerate(scaled_residuals.tolist())
        )
        unclipped_rate = (
            rate
            + momentum * (rate - col("last_rate"))
            + when(col("n_tokens") > 0, descent).otherwise(0)
        )
        clipped_rate = least(greatest(unclipped_rate, lit(0.0)), lit(float(max_rate)))
        updated_df, totals = workspace.write_with_totals(
            state_df.withColumns({"rate": clipped_rate, "last_rate": rate}),
            **_domain_sums(rate * col("n_tokens"), len(target)),
        )
        workspace.release(state_df)
        state_df = updated_df
        last_expected = expected
        expected = _domain_totals(totals)
        rate_change = totals["moved"]
        # Adaptive restart: reset the momentum whenever the objective increases.
        improved = (expected - target) ** 2 @ scale <= (
            last_expected - target
        ) ** 2 @ scale
        n_passes = n_passes + 1
        momentum_steps = momentum_steps + 1 if improved else 0
    return state_df, expected, n_passes
