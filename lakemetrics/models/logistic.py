"""Logistic regression for a small number of features, fitted with Newton's method.

With few features, a single aggregation computes the gradient and the full Hessian. The fit
converges to full precision in a few passes over the data.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_PASSES = 100
# Newton's method converges quadratically, so only rounding error remains after a step this small.
STEP_TOLERANCE = 1e-6


@dataclass(frozen=True)
class LogisticModel:
    """A logistic regression model with an intercept and one coefficient per feature column."""

    intercept: float
    coefficients: dict[str, float]

    def log_odds(self) -> Column:
        """Return the linear predictor for each row."""
        terms = (F.col(name) * value for name, value in self.coefficients.items())
        return sum(terms, F.lit(self.intercept))

    def probability(self) -> Column:
        """Return the predicted probability of success for each row."""
        return 1 / (1 + F.exp(-self.log_odds()))


def outcome_counts(examples: DataFrame) -> tuple[int, int]:
    """Return the total ``successes`` and ``trials`` across all examples."""
    successes, trials = examples.agg(F.sum("successes"), F.sum("trials")).first()
    return successes or 0, trials or 0


def fit_logistic(
    examples: DataFrame, features: Sequence[str], penalty: float
) -> LogisticModel:
    """Minimise mean log loss plus ``penalty`` times the sum of the squared feature coefficients.

    Each row represents ``trials`` examples with the same features, of which ``successes`` are
    positive. Both classes must be present. Each iteration scans the input, so materialize it first.
    """
    terms = ["1", *features]
    upper_idx = np.triu_indices(len(terms))
    sum_exprs = [
        "sum(trials * (greatest(z, 0) + log1p(exp(-abs(z)))) - successes * z)",
        *(f"sum((trials * p - successes) * {term})" for term in terms),
        *(
            f"sum(trials * p * (1 - p) * {terms[i]} * {terms[j]})"
            for i, j in zip(*upper_idx)
        ),
    ]
    mean_exprs = [F.expr(f"{sum_expr} / sum(trials)") for sum_expr in sum_exprs]
    ridge = np.diag([0.0] + [2 * penalty] * len(features))

    def build_model(weights: np.ndarray) -> LogisticModel:
        intercept, *coefficients = weights.tolist()
        return LogisticModel(intercept, dict(zip(features, coefficients)))

    weights = step = np.zeros(len(terms))
    best_loss = np.inf
    for _ in range(MAX_PASSES):
        model = build_model(weights)
        scored = examples.withColumns({"z": model.log_odds(), "p": model.probability()})
        loss, *derivatives = scored.agg(*mean_exprs).first()
        loss += weights @ ridge @ weights / 2
        if loss > best_loss + 1e-12:
            # The loss increased, so backtrack by half a step.
            step = step / 2
            weights = weights + step
            continue
        hessian = np.zeros_like(ridge)
        hessian[upper_idx] = hessian.T[upper_idx] = derivatives[len(terms) :]
        step = np.linalg.solve(
            hessian + ridge, derivatives[: len(terms)] + ridge @ weights
        )
        weights, best_loss = weights - step, loss
        if np.abs(step).max() < STEP_TOLERANCE:
            return build_model(weights)
    raise ArithmeticError(
        f"logistic regression did not converge in {MAX_PASSES} passes"
    )
