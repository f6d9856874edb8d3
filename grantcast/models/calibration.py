"""Calibrate margins to probabilities with Platt scaling (Platt 1999).

With P granted and N denied rows, the targets are ``(P + 1) / (P + 2)`` and ``1 / (N + 2)`` instead
of 1 and 0, which keeps the slope finite even when the margins perfectly separate the classes.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from grantcast.models.log_loss import log_loss_sums, minimise_log_loss
from grantcast.operators.iteration import TASK_ROWS, Solver, solve_per_group


def fit_sigmoids(
    margins_df: DataFrame, group_cols: Sequence[str], task_rows: int = TASK_ROWS
) -> DataFrame:
    """Fit a sigmoid to each group of labelled rows with a finite ``margin``.

    Returns ``n``, ``intercept`` and ``slope`` per group. The slope is 0 if a group has only one
    class or a constant margin.
    """
    values_df = margins_df.selectExpr(
        *group_cols, "array(double(outcome), margin) AS values"
    )
    return solve_per_group(
        values_df, group_cols, _sigmoid_sums, _fit_sigmoid, task_rows
    ).selectExpr(
        *group_cols,
        "bigint(solution[0]) AS n",
        "solution[1] AS intercept",
        "solution[2] AS slope",
    )


def _sigmoid_sums(block: np.ndarray, query: tuple | None) -> np.ndarray:
    outcome, margin = block.T
    if query is None:
        return np.array([len(block), outcome.sum(), margin.sum()])
    (neg_target, pos_target), mean_margin, coefficients = query
    columns = [
        neg_target + outcome * (pos_target - neg_target),
        np.ones(len(block)),
        margin - mean_margin,
    ]
    return log_loss_sums(np.array(columns).T, coefficients)


def _fit_sigmoid() -> Solver:
    num_rows, num_granted, margin_sum = yield None
    neg_target = 1 / (num_rows - num_granted + 2)
    pos_target = (num_granted + 1) / (num_granted + 2)
    mean_margin = margin_sum / num_rows
    mean_target = neg_target + num_granted / num_rows * (pos_target - neg_target)
    newton_solver = minimise_log_loss(
        np.array([np.log(mean_target / (1 - mean_target)), 0.0])
    )
    try:
        coefficients = next(newton_solver)
        while True:
            coefficients = newton_solver.send(
                (yield (neg_target, pos_target), mean_margin, coefficients)
            )
    except StopIteration as stop:
        (centred_intercept, slope), _ = stop.value
    return np.array([num_rows, centred_intercept - slope * mean_margin, slope])
