"""Logistic regression model of click-through rate.

Spark aggregates views and clicks for each of the 256 flag combinations. These totals are sufficient statistics
for the likelihood, so the optimiser never rescans the rows.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from copydesk.engagement.linear import INTERCEPT
from copydesk.functions.criteria import CRITERIA
from copydesk.session import create_small_dataframe

_MAX_ITERATIONS = 500
_TOLERANCE = 1e-10


def fit_logistic_regression(
    flags: np.ndarray, trials: np.ndarray, successes: np.ndarray, penalty: float = 1.0
) -> np.ndarray:
    """Fit a binomial regression by Newton's method and return the intercept and L2-penalised coefficients."""
    # Centre the flags so a near-constant flag is not collinear with the intercept.
    flag_means = np.average(flags, axis=0, weights=trials)
    design = np.column_stack([np.ones(len(flags)), flags - flag_means])
    ridge = np.diag([0.0] + [penalty] * len(flag_means))
    params = np.zeros(design.shape[1])
    params[0] = np.log(successes.sum() / (trials - successes).sum())
    for _ in range(_MAX_ITERATIONS):
        log_odds = design @ params
        p_success = np.exp(-np.logaddexp(0, -log_odds))
        p_failure = np.exp(-np.logaddexp(0, log_odds))
        gradient = (
            design.T @ (successes * p_failure - (trials - successes) * p_success)
            - ridge @ params
        )
        step = np.linalg.solve(
            design.T * (trials * p_success * p_failure) @ design + ridge, gradient
        )
        # Damp the step to prevent overshooting: no group's log-odds may change by more than 1 per iteration.
        max_change = np.abs(design @ step).max()
        params += step / max(1.0, max_change)
        if max_change < _TOLERANCE:
            return np.array([params[0] - flag_means @ params[1:], *params[1:]])
    raise ArithmeticError(
        f"The click model did not converge in {_MAX_ITERATIONS} steps"
    )


def fit_click_rate_model(features: DataFrame) -> DataFrame:
    """Return the odds ratio for each criterion, or null if no views or all views were clicked.

    Rows with no views or with more clicks than views are excluded.
    """
    groups = sorted(
        features.where((F.col("n_views") > 0) & (F.col("n_clicks") <= F.col("n_views")))
        .groupBy(*CRITERIA)
        .agg(F.sum("n_views").alias("trials"), F.sum("n_clicks").alias("successes"))
        .collect()
    )
    n_trials = sum(group.trials for group in groups)
    n_successes = sum(group.successes for group in groups)
    terms = [INTERCEPT, *CRITERIA]
    odds_ratios = [None] * len(terms)
    if 0 < n_successes < n_trials:
        data = np.array(groups, dtype=float)
        odds_ratios = np.exp(
            fit_logistic_regression(data[:, :-2], data[:, -2], data[:, -1])
        ).tolist()
    rows = [
        (term, odds_ratio, n_trials, n_successes)
        for term, odds_ratio in zip(terms, odds_ratios)
    ]
    schema = "term STRING, odds_ratio DOUBLE, n_trials BIGINT, n_successes BIGINT"
    return create_small_dataframe(features.sparkSession, rows, schema)
