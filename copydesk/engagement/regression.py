"""Regression of engagement on the criteria: explained variance, feature importance and model validation."""

import math
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from copydesk.engagement.features import TARGETS
from copydesk.engagement.linear import (
    MODEL_SCHEMA,
    GroupedStats,
    load_model,
    save_models,
    summarize,
)
from copydesk.functions.criteria import CRITERIA, unpivot_criteria
from copydesk.session import create_small_dataframe
from copydesk.sources.store import Store

VIEWS = "log_views"
FORECAST_FEATURES = (*CRITERIA, "is_paid")


def _view_stats(features: DataFrame) -> GroupedStats:
    return GroupedStats(summarize(features, CRITERIA, [VIEWS]), VIEWS)


def _stats_per_target(features: DataFrame) -> list[GroupedStats]:
    summary = summarize(features, CRITERIA, TARGETS)
    return [GroupedStats(summary, target) for target in TARGETS]


def criteria_correlations(features: DataFrame) -> DataFrame:
    """Compute pairwise correlations among the flags and log views. Correlated flags share their estimated effect."""
    stats = _view_stats(features)
    rows = [
        (a, b, stats.n_rows, stats.correlation(a, b))
        for a, b in combinations(sorted([*CRITERIA, VIEWS]), 2)
    ]
    schema = "variable_a STRING, variable_b STRING, n_rows BIGINT, correlation DOUBLE"
    return create_small_dataframe(features.sparkSession, rows, schema).withColumn(
        "correlation", F.round("correlation", 6)
    )


def engagement_regression(features: DataFrame, store: Store) -> DataFrame:
    """Regress each target on the flags, save the models, and return their terms and R-squared values."""
    models, rows = {}, []
    for stats in _stats_per_target(features):
        model = models[stats.target] = stats.fit(CRITERIA)
        rows += [
            (stats.target, *term, stats.n_rows, *stats.r2(model))
            for term in model.terms.items()
        ]
    save_models(store.table("engagement_models", MODEL_SCHEMA), models)
    return create_small_dataframe(
        features.sparkSession,
        rows,
        f"{MODEL_SCHEMA}, n_rows BIGINT, r2 DOUBLE, adjusted_r2 DOUBLE",
    )


def permutation_importance(features: DataFrame) -> DataFrame:
    """Compute each flag's permutation importance in the views model, averaged over all possible permutations.

    Permuting a flag with mean p changes 2p(1 - p) of the rows, shifting their predictions by the coefficient.
    Least-squares residuals are uncorrelated with the flags, so this adds to the MSE with no cross term.
    """
    stats = _view_stats(features)
    model = stats.fit(CRITERIA)
    baseline_mse = (
        stats.residual_squares(model) / stats.n_rows if stats.n_rows else None
    )
    rows = [
        (
            name,
            baseline_mse,
            2 * stats.share(name) * (1 - stats.share(name)) * coefficient**2,
        )
        for name, coefficient in model.coefficients.items()
    ]
    return (
        create_small_dataframe(
            features.sparkSession,
            rows,
            "criterion STRING, baseline_mse DOUBLE, added DOUBLE",
        )
        .select(
            "criterion",
            "baseline_mse",
            (F.col("baseline_mse") + F.col("added")).alias("permuted_mse"),
        )
        .withColumn("importance", F.try_divide("permuted_mse", "baseline_mse"))
    )


def partial_dependence(features: DataFrame) -> DataFrame:
    """Compute each model's mean prediction with one flag fixed at 0 or 1 and the other flags unchanged."""
    rows = []
    for stats in _stats_per_target(features):
        for name, coefficient in stats.fit(CRITERIA).coefficients.items():
            for value in (0, 1):
                # With an intercept, the mean prediction equals the mean of the target.
                prediction = (
                    stats.mean + coefficient * (value - stats.share(name))
                    if stats.n_rows
                    else None
                )
                rows.append(
                    (
                        stats.target,
                        name,
                        value,
                        prediction,
                        int(stats.sizes @ (stats.values(name) == value)),
                    )
                )
    schema = "target STRING, criterion STRING, flag_value INT, mean_prediction DOUBLE, n_observed BIGINT"
    return create_small_dataframe(features.sparkSession, rows, schema)


def criteria_subset_fit(features: DataFrame) -> DataFrame:
    """Compute the R-squared of the views model for every non-empty subset of the criteria."""
    stats = _view_stats(features)
    subsets = [
        names
        for size in range(len(CRITERIA))
        for names in combinations(sorted(CRITERIA), size + 1)
    ]
    rows = [
        (",".join(names), len(names), *stats.r2(stats.fit(names))) for names in subsets
    ]
    return create_small_dataframe(
        features.sparkSession,
        rows,
        "criteria STRING, n_criteria INT, r2 DOUBLE, adjusted_r2 DOUBLE",
    )


def cross_validate(features: DataFrame) -> DataFrame:
    """Run leave-one-month-out cross-validation of the views model against a training-mean baseline."""
    summary = summarize(features, ["period_id", *CRITERIA], [VIEWS])
    folds = []
    for period_id in {group.period_id for group in summary}:
        train_stats = GroupedStats(
            [group for group in summary if group.period_id != period_id], VIEWS
        )
        if train_stats.n_rows:
            model = train_stats.fit(CRITERIA)
            slopes = [model.coefficients[name] for name in CRITERIA]
            folds.append(
                (
                    period_id,
                    train_stats.n_rows,
                    train_stats.mean,
                    model.intercept,
                    slopes,
                )
            )
    schema = "period_id BIGINT, n_train BIGINT, mean DOUBLE, intercept DOUBLE, slopes ARRAY<DOUBLE>"
    model_per_period = create_small_dataframe(features.sparkSession, folds, schema)

    effects = [
        F.col(name) * F.col("slopes")[index] for index, name in enumerate(CRITERIA)
    ]
    error = F.col(VIEWS) - sum(effects, F.col("intercept"))
    return (
        features.join(F.broadcast(model_per_period), "period_id")
        .groupBy("period_id", "n_train")
        .agg(
            F.count("*").alias("n_test"),
            F.sqrt(F.avg(error**2)).alias("rmse"),
            F.avg(F.abs(error)).alias("mae"),
            F.sqrt(F.avg((F.col(VIEWS) - F.col("mean")) ** 2)).alias("baseline_rmse"),
        )
    )


def forecast_views(features: DataFrame, store: Store, period_id: int) -> DataFrame:
    """Train on the months before `period_id`, save the model, and store the saved model's predictions for that month."""
    train_summary = summarize(
        features.where(F.col("period_id") < period_id), FORECAST_FEATURES, [VIEWS]
    )
    model_table = store.table("forecast_model", MODEL_SCHEMA)
    save_models(
        model_table, {VIEWS: GroupedStats(train_summary, VIEWS).fit(FORECAST_FEATURES)}
    )
    # Round for reproducibility: floating-point sums vary with the order in which tasks aggregate rows.
    prediction = F.round(load_model(model_table, VIEWS).prediction(), 9).alias(
        "predicted_log_views"
    )
    period_features = features.where(F.col("period_id") == period_id)
    return store.table("forecast_predictions").replace(
        period_features.select("article_id", "period_id", VIEWS, prediction)
    )


def fix_value_ranking(features: DataFrame) -> DataFrame:
    """Rank each month's criteria by the expected extra views from fixing all articles that fail them."""
    coefficients = _view_stats(features).fit(CRITERIA).coefficients
    # The model predicts log(1 + views per day), so a fix multiplies (views + days) by exp(coefficient).
    fails = F.col("fails")
    exposure = F.col("n_views") + F.col("n_days")
    unpivoted = unpivot_criteria(
        lambda name: {
            "fails": 1 - F.col(name),
            "lift": F.lit(math.expm1(coefficients[name])),
        }
    )
    extra_views = F.when(
        F.sum(fails) > 0, F.sum(fails * exposure) * F.first("lift")
    ).otherwise(0.0)
    rank_window = Window.partitionBy("period_id").orderBy(
        F.desc("expected_extra_views"), "criterion"
    )
    return (
        features.select("period_id", "n_views", "n_days", unpivoted)
        .groupBy("period_id", "criterion")
        .agg(F.sum(fails).alias("n_failing"), extra_views.alias("expected_extra_views"))
        .withColumn("value_rank", F.row_number().over(rank_window))
    )
