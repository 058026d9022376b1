"""Predict cart abandonment at add-to-cart time.

The model is a logistic regression on the attributes of the first cart event (product, category, brand, price) and
the time from first view to first cart. IDs are feature-hashed into a fixed-size vector, so there is no
vocabulary to build or join, and a product unseen in training falls back on its category and price.
"""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    greatest,
    least,
    lit,
    log1p,
    struct,
    when,
)

from cartpath.functions.calendar import day_of, seconds_between
from cartpath.functions.labels import price_band, taxonomy_levels
from cartpath.functions.steps import CART, is_abandoned, is_step
from cartpath.operators.sessions import pair_time_aggregates, with_pair_flags
from cartpath.plans.tables import Tables
from cartpath.schema import PAIR_KEY
from cartpath.sources.scratch import materialize_with_totals, create_scratch_folder

log = logging.getLogger(__name__)

CATEGORICAL_FEATURES = (
    "product_id",
    "category_id",
    "category_code",
    "category_l1",
    "brand",
    "price_band",
    "was_viewed",
)
NUMERIC_FEATURES = ("log_price", "log_deliberation")
N_WEIGHTS = 2**16

# Training stops when the relative improvement falls below this tolerance. Hitting the iteration limit logs a warning.
TOLERANCE = 1e-6
MAX_ITERATIONS = 1000

# Precision of the Gaussian prior on each weight (L2): an ID needs about 4 times this many carts for 50% shrinkage.
PRIOR_PRECISION = 5.0

# Predicted probabilities are clipped to [epsilon, 1 - epsilon].
PROBABILITY_EPSILON = 1e-4


@dataclass(frozen=True)
class ScoredCarts:
    """Scored carts from after the training period, with evaluation metrics (None if there are no such carts).

    `baseline_log_loss` is the log loss of always predicting the training abandonment rate.
    `converged` is false if training hit the iteration limit.
    """

    carts: DataFrame
    area_under_roc: float | None
    log_loss: float | None
    baseline_log_loss: float | None
    converged: bool


def cart_abandonment_model(
    tables: Tables, *, train_before: date = date(2019, 11, 1)
) -> DataFrame:
    """Return the carts scored by `score_carts`. Evaluation metrics are logged."""
    return score_carts(tables, train_before).carts


def score_carts(
    tables: Tables, train_before: date, max_iterations: int = MAX_ITERATIONS
) -> ScoredCarts:
    """Train on events before `train_before` and score each session-product pair first carted on or after that date."""
    is_training = day_of("first_cart_time") < train_before
    # Ignore purchases after the training period to avoid label leakage.
    abandoned_at_cutoff = is_abandoned() | (
        day_of("first_purchase_time") >= train_before
    )
    carts, counts = materialize_with_totals(
        cart_features(tables.events).withColumn(
            "label", abandoned_at_cutoff.cast("double")
        ),
        n_carts=count_if(is_training),
        n_abandoned=count_if(is_training & abandoned_at_cutoff),
    )
    base_rate = _clip_probability(
        lit(counts["n_abandoned"] / counts["n_carts"] if counts["n_carts"] else 0.5)
    )
    train_df = carts.filter(is_training)
    test_df = carts.filter(~is_training)
    if 0 < counts["n_abandoned"] < counts["n_carts"]:
        scored, converged = _fit_and_predict(
            train_df, test_df, counts["n_carts"], max_iterations
        )
    else:
        scored = test_df.withColumn("abandon_probability", base_rate)
        converged = True
    if not converged:
        log.warning("the fit had not converged after %d iterations", max_iterations)

    scored, losses = materialize_with_totals(
        scored.select(
            *PAIR_KEY,
            "first_cart_time",
            is_abandoned().alias("abandoned"),
            "abandon_probability",
        ),
        model=_log_loss(col("abandon_probability")),
        baseline=_log_loss(base_rate),
    )
    auc = None if losses["model"] is None else _area_under_roc(scored)
    log.info(
        "area under ROC %s; log loss %s, against a baseline of %s",
        auc,
        losses["model"],
        losses["baseline"],
    )
    return ScoredCarts(scored, auc, losses["model"], losses["baseline"], converged)


def cart_features(events: DataFrame) -> DataFrame:
    """Return one row per carted session-product pair, with its outcome and its features as of the first cart event."""
    cart = when(
        is_step(CART),
        struct("event_time", "price", "category_id", "category_code", "brand"),
    )
    pairs = (
        events.groupBy(*PAIR_KEY)
        .agg(*pair_time_aggregates(), F.min(cart).alias("cart"))
        .transform(with_pair_flags)
    )
    seconds_to_cart = when(
        col("view_to_cart"), seconds_between("first_view_time", "first_cart_time")
    ).otherwise(0)
    features = {
        "price_band": price_band(),
        "category_l1": taxonomy_levels()["category_l1"],
        "was_viewed": col("view_to_cart"),
        "log_price": log1p(F.abs("price")),
        "log_deliberation": log1p(seconds_to_cart),
    }
    carts = pairs.filter("carted").select("*", "cart.*").withColumns(features)
    outcome_columns = (
        "first_cart_time",
        "first_purchase_time",
        "carted",
        "cart_to_purchase",
    )
    return carts.select(
        "user_session", *CATEGORICAL_FEATURES, *NUMERIC_FEATURES, *outcome_columns
    )


def _fit_and_predict(
    train_df: DataFrame, test_df: DataFrame, n_train: int, max_iterations: int
) -> tuple[DataFrame, bool]:
    """Fit on `train_df`, and return the predictions for `test_df` and whether the fit converged."""
    hasher = FeatureHasher(
        inputCols=[*CATEGORICAL_FEATURES, *NUMERIC_FEATURES],
        categoricalCols=list(CATEGORICAL_FEATURES),
        outputCol="features",
        numFeatures=N_WEIGHTS,
    )
    estimator = LogisticRegression(
        regParam=PRIOR_PRECISION / n_train,
        standardization=False,
        maxIter=max_iterations,
        tol=TOLERANCE,
    )
    model = estimator.fit(hasher.transform(train_df))
    # Save and reload to drop the training summary, which references the SparkSession and cannot be sent to executors.
    model_path = f"{create_scratch_folder(train_df.sparkSession, 'model')}/abandonment"
    model.save(model_path)
    predictions = LogisticRegressionModel.load(model_path).transform(
        hasher.transform(test_df)
    )
    probability = _clip_probability(vector_to_array(col("probability"))[1])
    return (
        predictions.withColumn("abandon_probability", probability),
        model.summary.totalIterations < max_iterations,
    )


def _clip_probability(probability: Column) -> Column:
    return least(
        greatest(probability, lit(PROBABILITY_EPSILON)), lit(1 - PROBABILITY_EPSILON)
    )


def _log_loss(probability: Column) -> Column:
    return avg(-F.log(when(col("abandoned"), probability).otherwise(1 - probability)))


def _area_under_roc(scored: DataFrame) -> float:
    labelled = scored.withColumn("label", col("abandoned").cast("double"))
    return BinaryClassificationEvaluator(
        rawPredictionCol="abandon_probability"
    ).evaluate(labelled)
