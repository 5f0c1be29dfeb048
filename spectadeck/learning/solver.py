"""Minimize a smooth, strictly convex function with one parameter per card using L-BFGS.

Spark aggregates the gradient over the data on each iteration. Only the parameters are held on the
driver, so driver memory scales with the card catalogue rather than the event log.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Maps (`card_id`, `value`) rows to (`card_id`, `slope`) rows that sum to the gradient per card.
GradientTerms = Callable[[DataFrame], DataFrame]

# The solver has converged when a step would change no parameter by more than this.
TOLERANCE = 1e-9

_HISTORY_SIZE = 50
_MAX_ITERATIONS = 10_000


def minimize(cards: DataFrame, gradient_terms: GradientTerms) -> DataFrame:
    """Return the `value` for each `card_id` that minimizes the objective.

    The `curvature` column of `cards` estimates the Hessian diagonal. An accurate estimate speeds
    up convergence.
    """
    card_table = cards.select("card_id", "curvature").toArrow().sort_by("card_id")
    card_ids = card_table["card_id"].to_numpy()

    def to_dataframe(params: np.ndarray) -> DataFrame:
        return cards.sparkSession.createDataFrame(
            pa.table({"card_id": card_ids, "value": params})
        )

    def compute_gradient(params: np.ndarray) -> np.ndarray:
        grad = (
            gradient_terms(to_dataframe(params))
            .groupBy("card_id")
            .agg(F.sum("slope").alias("slope"))
        )
        return grad.toArrow().sort_by("card_id")["slope"].to_numpy()

    return to_dataframe(_lbfgs(compute_gradient, card_table["curvature"].to_numpy()))


def _lbfgs(
    grad_fn: Callable[[np.ndarray], np.ndarray], hessian_diag: np.ndarray
) -> np.ndarray:
    """Run L-BFGS from the origin, with about one call to `grad_fn` per iteration."""
    params = np.zeros_like(hessian_diag, dtype=float)
    grad = grad_fn(params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_HISTORY_SIZE)
    for _ in range(_MAX_ITERATIONS):
        step = -_apply_inverse_hessian(grad, history, hessian_diag)
        if np.abs(step).max(initial=0) <= TOLERANCE:
            return params + step
        new_grad = grad_fn(params + step)
        while new_grad @ step > -0.5 * (grad @ step):
            # The step overshot the minimum along this direction; backtrack by secant interpolation.
            step = step * (grad @ step) / ((grad - new_grad) @ step)
            new_grad = grad_fn(params + step)
        if (new_grad - grad) @ step > 0:
            history.append((step, new_grad - grad))
        params, grad = params + step, new_grad
    raise RuntimeError(f"The fit did not converge in {_MAX_ITERATIONS} steps")


def _apply_inverse_hessian(
    vector: np.ndarray,
    history: deque[tuple[np.ndarray, np.ndarray]],
    hessian_diag: np.ndarray,
) -> np.ndarray:
    """Apply the L-BFGS two-loop recursion to `vector`, using past steps and gradient changes."""
    alphas = []
    for step, grad_delta in reversed(history):
        alphas.append((step @ vector) / (step @ grad_delta))
        vector = vector - alphas[-1] * grad_delta
    vector = vector / hessian_diag
    for (step, grad_delta), alpha in zip(history, reversed(alphas)):
        vector = vector + step * (alpha - (grad_delta @ vector) / (step @ grad_delta))
    return vector
