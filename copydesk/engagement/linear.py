"""Least-squares regression on binary features.

Eight flags have only 256 combinations. Spark computes the row count, mean and variance of each combination in a
single pass, and these sufficient statistics give an exact fit for any model on the flags. Fitting never iterates
over the rows, and all targets, feature subsets and folds reuse the same aggregation.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from copydesk.session import create_small_dataframe
from copydesk.sources.store import Table

INTERCEPT = "intercept"
MODEL_SCHEMA = "target STRING, term STRING, coefficient DOUBLE"

# A residual sum of squares up to this fraction of the total is treated as floating-point error in a perfect fit.
_EPSILON = 1e-20


@dataclass(frozen=True)
class LinearModel:
    """A linear model with an intercept and one coefficient per feature column."""

    intercept: float
    coefficients: Mapping[str, float]

    @property
    def terms(self) -> dict[str, float]:
        return {INTERCEPT: self.intercept, **self.coefficients}

    def prediction(self) -> Column:
        return sum(
            (F.col(name) * coef for name, coef in sorted(self.coefficients.items())),
            F.lit(self.intercept),
        )


def save_models(table: Table, models: Mapping[str, LinearModel]) -> None:
    """Overwrite the table with the intercept and coefficients of each target's model."""
    rows = [
        (target, *term)
        for target, model in models.items()
        for term in model.terms.items()
    ]
    table.replace(create_small_dataframe(table.spark, rows, MODEL_SCHEMA).coalesce(1))


def load_model(table: Table, target: str) -> LinearModel:
    """Load the model that `save_models` stored for a target."""
    terms = {
        row.term: row.coefficient
        for row in table.read().where(F.col("target") == target).collect()
    }
    return LinearModel(terms.pop(INTERCEPT), terms)


def summarize(
    features: DataFrame, group_cols: Sequence[str], targets: Sequence[str]
) -> list[Row]:
    """Collect the row count and each target's mean and variance, grouped by `group_cols`."""

    def compute_moments(target: str) -> Column:
        # Averaging identical values can introduce floating-point error, which would hide a constant target.
        mean = F.when(F.min(target) == F.max(target), F.min(target)).otherwise(
            F.avg(target)
        )
        return F.struct(mean.alias("mean"), F.var_pop(target).alias("variance")).alias(
            target
        )

    return sorted(
        features.groupBy(*group_cols)
        .agg(F.count("*").alias("n_rows"), *map(compute_moments, targets))
        .collect()
    )


class GroupedStats:
    """Per-group statistics from `summarize` for a single target."""

    def __init__(self, groups: Sequence[Row], target: str) -> None:
        self.target = target
        self._columns = dict(zip(groups[0].asDict(), zip(*groups))) if groups else {}
        self.sizes = self.values("n_rows")
        self.n_rows = sum(group.n_rows for group in groups)
        self.means = np.array([group[target].mean for group in groups])
        self.mean = self._average(self.means)
        self._scatter_within = float(
            self.sizes @ [group[target].variance for group in groups]
        )
        self.total_squares = self._squares_around(self.mean)

    def values(self, name: str) -> np.ndarray:
        """Return a column's value for each group."""
        return np.array(self._columns.get(name, ()), dtype=float)

    def share(self, name: str) -> float:
        """Return the fraction of rows where the flag is 1."""
        return self._average(self.values(name))

    def fit(self, names: Sequence[str]) -> LinearModel:
        """Fit a least-squares model with an intercept.

        A flag that is collinear with the intercept and alphabetically earlier flags gets a coefficient of 0.
        """
        design = np.ones((len(self.sizes), 1))
        selected = []
        for name in sorted(names):
            candidate_design = np.column_stack([design, self.values(name)])
            if (
                self.n_rows
                and np.linalg.matrix_rank(candidate_design) == candidate_design.shape[1]
            ):
                design = candidate_design
                selected = [*selected, name]
        weights = np.sqrt(self.sizes)
        offset, *slopes = np.linalg.lstsq(
            design * weights[:, None], (self.means - self.mean) * weights
        )[0].tolist()
        return LinearModel(
            self.mean + offset, dict.fromkeys(names, 0.0) | dict(zip(selected, slopes))
        )

    def residual_squares(self, model: LinearModel) -> float:
        """Return the model's residual sum of squares over all rows."""
        predictions = model.intercept + sum(
            self.values(name) * coef for name, coef in model.coefficients.items()
        )
        rss = self._squares_around(predictions)
        return rss if rss > _EPSILON * self.total_squares else 0.0

    def r2(self, model: LinearModel) -> tuple[float | None, float | None]:
        """Return R-squared and adjusted R-squared; each is None if undefined."""
        if self.total_squares == 0:
            return None, None
        unexplained = self.residual_squares(model) / self.total_squares
        residual_dof = self.n_rows - len(model.coefficients) - 1
        adjusted_r2 = (
            1 - unexplained * (self.n_rows - 1) / residual_dof
            if residual_dof > 0
            else None
        )
        return 1 - unexplained, adjusted_r2

    def correlation(self, x_col: str, y_col: str) -> float | None:
        """Return the Pearson correlation of two flags, or of a flag and the target; None if either is constant."""
        (dev_x, ss_x), (dev_y, ss_y) = self._deviations(x_col), self._deviations(y_col)
        return (
            float(self.sizes @ (dev_x * dev_y) / np.sqrt(ss_x * ss_y))
            if ss_x and ss_y
            else None
        )

    def _deviations(self, name: str) -> tuple[np.ndarray, float]:
        if name == self.target:
            return self.means - self.mean, self.total_squares
        deviations = self.values(name) - self.share(name)
        return deviations, float(self.sizes @ deviations**2)

    def _average(self, values: np.ndarray) -> float:
        """Return the mean weighted by group size: exact if all values are equal, and 0 if there are no rows."""
        return (
            float(values[0] + np.average(values - values[0], weights=self.sizes))
            if self.n_rows
            else 0.0
        )

    def _squares_around(self, predictions: np.ndarray | float) -> float:
        return self._scatter_within + float(
            self.sizes @ (self.means - predictions) ** 2
        )
