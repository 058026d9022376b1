"""Model conversion odds as a function of price, with one logistic regression per category.

All categories are fitted at once by Newton's method. Each iteration is one distributed aggregation of the counts
per category and price, so no category has to fit in a single task.

During fitting, the log-odds are `level + slope * (ln(price) - centre)`; centring decorrelates the two coefficients.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr

from cartpath.functions.labels import category_label
from cartpath.operators.joins import SkewAwareLookup
from cartpath.operators.measures import aggregate_funnel
from cartpath.plans.tables import Tables
from cartpath.sources.scratch import Workspace, materialize

MAX_ITERATIONS = 100

# Newton's method converges quadratically: after a step this small, the error is about its square.
STEP_TOLERANCE = 1e-5

_FIXED_COLUMNS = ("category_code", "n_pairs", "n_converted", "centre")


def price_conversion_model(tables: Tables, *, min_pairs: int = 200) -> DataFrame:
    """Fit `conversion log-odds = intercept + slope * ln(price)` per category by maximum likelihood.

    If price separates converted from unconverted pairs, no finite estimate exists and both coefficients are null.
    """
    counts = aggregate_funnel(
        tables.funnel.filter("viewed and price > 0"), category_label(), "price"
    ).selectExpr(
        "category_code",
        "ln(price) as log_price",
        "viewing_sessions as trials",
        "view_to_purchase_sessions as successes",
    )
    with Workspace() as workspace:
        counts = workspace.write(counts)
        fits, previous_fits = (
            _fit_intercept_only(counts).filter(col("n_pairs") >= min_pairs),
            (),
        )
        for _ in range(MAX_ITERATIONS):
            lookup = SkewAwareLookup(
                fits, ["category_code"], workspace, n_open=count_if("is_open")
            )
            fits, n_unconverged = lookup.rows, lookup.totals["n_open"]
            workspace.release(*previous_fits)
            if not n_unconverged:
                intercept = "level - slope * centre as intercept"
                return materialize(
                    fits.selectExpr(
                        "category_code", "n_pairs", "n_converted", intercept, "slope"
                    )
                )
            previous_fits = (fits,)
            unconverged = lookup.joined_to(counts, spread="log_price").filter("is_open")
            fits = _step_or_backtrack(
                _compute_newton_steps(unconverged, fits.columns)
            ).unionByName(fits.filter("not is_open"))
    raise ArithmeticError(
        f"{n_unconverged} categories have not converged after {MAX_ITERATIONS} passes"
    )


def _fit_intercept_only(counts: DataFrame) -> DataFrame:
    """Initialize each category with an intercept-only model, setting `is_open` if a finite estimate exists."""
    converted = expr("if(successes > 0, log_price, null)")
    unconverted = expr("if(successes < trials, log_price, null)")
    has_overlap = (F.min(converted) < F.max(unconverted)) & (
        F.max(converted) > F.min(unconverted)
    )
    categories = counts.groupBy("category_code").agg(
        expr("sum(trials) as n_pairs"),
        expr("sum(successes) as n_converted"),
        expr("sum(trials * log_price) / sum(trials) as centre"),
        has_overlap.eqNullSafe(True).alias("is_open"),
    )
    return categories.selectExpr(
        "*",
        "if(is_open, ln(n_converted) - ln(n_pairs - n_converted), null) as level",
        "if(is_open, double(0), null) as slope",
        "double(0) as level_step",
        "double(0) as slope_step",
        "double('infinity') as best_loss",
    )


def _compute_newton_steps(counts: DataFrame, fit_columns: list[str]) -> DataFrame:
    """Compute each category's loss and Newton step. The step is null if the Hessian is singular."""
    terms = counts.selectExpr(
        "*",
        "log_price - centre as x",
        "level + slope * x as log_odds",
        "exp(-abs(log_odds)) as tail",
        "successes - trials * if(log_odds > 0, 1, tail) / (1 + tail) as residual",
        "trials * tail / pow(1 + tail, 2) as weight",
    )
    sums = terms.groupBy(*fit_columns).agg(
        expr(
            "sum(trials * (greatest(log_odds, 0) + log1p(tail)) - successes * log_odds) as loss"
        ),
        expr("sum(residual) as r"),
        expr("sum(residual * x) as rx"),
        expr("sum(weight) as w"),
        expr("sum(weight * x) as wx"),
        expr("sum(weight * x * x) as wxx"),
    )
    return sums.selectExpr(
        "*",
        "if(w * wxx > wx * wx, w * wxx - wx * wx, null) as determinant",
        "(wxx * r - wx * rx) / determinant as level_proposal",
        "(w * rx - wx * r) / determinant as slope_proposal",
    )


def _step_or_backtrack(fits: DataFrame) -> DataFrame:
    """Apply the proposed Newton step, or backtrack by halving the previous step if it overshot."""
    accept_step = expr("loss <= best_loss * (1 + 1e-12) and determinant is not null")
    return fits.withColumn("on_course", accept_step).selectExpr(
        *_FIXED_COLUMNS,
        f"not on_course or greatest(abs(level_proposal), abs(slope_proposal)) > {STEP_TOLERANCE} as is_open",
        "level + if(on_course, level_proposal, -level_step / 2) as level",
        "slope + if(on_course, slope_proposal, -slope_step / 2) as slope",
        "if(on_course, level_proposal, level_step / 2) as level_step",
        "if(on_course, slope_proposal, slope_step / 2) as slope_step",
        "if(on_course, loss, best_loss) as best_loss",
    )
