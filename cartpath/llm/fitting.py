"""Small models fitted on a bounded sample of labelled rows."""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, xxhash64

from cartpath.llm.batches import list_array, slice_batches, sanitize_text

# L-BFGS history size: the number of previous steps `minimize` uses to compute the next one.
_MEMORY = 20


def sample_labelled_docs(
    docs: DataFrame, labels_df: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Return the `text` and `label` of up to `max_rows` labelled documents, sampled by a hash of their id.

    `labels_df` must contain `doc_id` and the column named by `label_col`. Rows with a null in either are ignored.
    If an id has multiple labels or texts, the minimum of each is used.
    """
    valid_labels_df = labels_df.select("doc_id", col(label_col).alias("label")).dropna()
    matched_labels_df = valid_labels_df.join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    matched_labels_df = matched_labels_df.groupBy("doc_id").agg(
        F.min("label").alias("label")
    )
    sampled_labels_df = matched_labels_df.orderBy(xxhash64("doc_id"), "doc_id").limit(
        max_rows
    )
    sample_df = docs.select("doc_id", sanitize_text()).join(
        broadcast(sampled_labels_df), "doc_id"
    )
    return sample_df.groupBy("doc_id", "label").agg(F.min("text").alias("text"))


def minimize(
    loss_fn: Callable[[np.ndarray], tuple[float, np.ndarray]],
    n_params: int,
    tolerance: float = 1e-7,
) -> np.ndarray:
    """Minimise a strictly convex function with L-BFGS from the origin. `loss_fn` returns the loss and gradient.

    There is no iteration limit: the search stops only when a step's relative improvement is within `tolerance`.
    """
    params = np.zeros(n_params)
    loss, gradient = loss_fn(params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_MEMORY)
    while True:
        step = -_apply_inverse_hessian(gradient, history)
        while (trial := loss_fn(params + step))[0] > loss + 1e-4 * (gradient @ step):
            step /= 2
        if not loss - trial[0] > tolerance * max(abs(loss), 1):
            return params + step
        history.append((step, trial[1] - gradient))
        params, (loss, gradient) = params + step, trial


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    direction, alphas = gradient.copy(), []
    for step, gradient_delta in reversed(history):
        alphas.append((step @ direction) / (step @ gradient_delta))
        direction -= alphas[-1] * gradient_delta
    step, gradient_delta = history[-1]
    direction *= (step @ gradient_delta) / (gradient_delta @ gradient_delta)
    for step, gradient_delta in history:
        direction += (
            alphas.pop() - (gradient_delta @ direction) / (step @ gradient_delta)
        ) * step
    return direction


@dataclass(frozen=True)
class TextClassifier:
    """Multinomial logistic regression on a matrix of `features` with one row per text."""

    features: Callable[[pa.Array], np.ndarray]
    classes: tuple
    class_sizes: tuple[int, ...]
    weights: np.ndarray
    intercepts: np.ndarray

    def log_posteriors(self, texts: pa.Array) -> np.ndarray:
        return _log_softmax(self.features(texts) @ self.weights + self.intercepts)


def fit_classifier(
    sample_df: DataFrame,
    feature_fn: Callable[[pa.Array], np.ndarray],
    penalty: float = 0.1,
) -> TextClassifier:
    """Fit on the output of `sample_labelled_docs`. Executors extract the features, so no text is collected."""
    n_features = feature_fn(pa.array([""])).shape[1]

    def extract_features(batches):
        for batch in slice_batches(batches):
            feature_matrix = feature_fn(batch["text"]).astype(np.float32)
            vectors = list_array(
                feature_matrix.ravel(), np.arange(len(batch) + 1) * n_features
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "label": batch["label"],
                    "features": vectors,
                }
            )

    schema = sample_df.select(
        "doc_id", "label", lit(None).cast("array<float>").alias("features")
    ).schema
    training_table = (
        sample_df.mapInArrow(extract_features, schema).toArrow().sort_by("doc_id")
    )
    feature_matrix = (
        training_table["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, n_features)
        .astype(np.float64)
    )
    classes, label_indices, class_sizes = np.unique(
        training_table["label"].to_numpy(), return_inverse=True, return_counts=True
    )
    feature_matrix = np.column_stack([feature_matrix, np.ones(len(feature_matrix))])
    one_hot_labels = np.eye(len(classes))[label_indices]

    def compute_loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        log_probs = _log_softmax(
            feature_matrix @ params.reshape(n_features + 1, len(classes))
        )
        gradient = (feature_matrix.T @ (np.exp(log_probs) - one_hot_labels)).ravel()
        return (
            penalty / 2 * (params @ params) - (log_probs * one_hot_labels).sum(),
            gradient + penalty * params,
        )

    coefficients = minimize(
        compute_loss_and_gradient, (n_features + 1) * len(classes)
    ).reshape(n_features + 1, len(classes))
    return TextClassifier(
        feature_fn,
        tuple(classes.tolist()),
        tuple(class_sizes.tolist()),
        coefficients[:-1],
        coefficients[-1],
    )


def _log_softmax(logits: np.ndarray) -> np.ndarray:
    return logits - np.logaddexp.reduce(logits, axis=1, keepdims=True)
