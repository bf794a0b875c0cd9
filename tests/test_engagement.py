"""Compare the engagement models, which are fitted on aggregates, with reference fits on row-level data."""

from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from copydesk import Store
from copydesk.engagement import regression
from copydesk.engagement.clicks import fit_click_rate_model, fit_logistic_regression
from copydesk.engagement.features import TARGETS
from copydesk.engagement.linear import load_model
from copydesk.functions.criteria import CRITERIA
from copydesk.queries import engagement as queries
from tests.compare import assert_rows, collect_sorted_rows

FLAGS = list(CRITERIA)


@pytest.fixture(scope="module")
def features(spark, medium_portal):
    return queries.engagement_features(spark, medium_portal)


@pytest.fixture(scope="module")
def table(features):
    return features.toArrow().to_pandas()


def build_design_matrix(pdf, names=FLAGS):
    return np.column_stack([np.ones(len(pdf)), pdf[names]])


def fit(pdf, target="log_views", names=FLAGS):
    return np.linalg.lstsq(build_design_matrix(pdf, names), pdf[target])[0]


def compute_r_squared(pdf, target, names):
    r2 = 1 - np.var(
        pdf[target] - build_design_matrix(pdf, names) @ fit(pdf, target, names)
    ) / np.var(pdf[target])
    return r2, 1 - (1 - r2) * (len(pdf) - 1) / (len(pdf) - len(names) - 1)


def rmse(errors):
    return np.sqrt(np.mean(errors**2))


def test_regression_matches_row_level_ols_and_saves_model(
    spark, medium_portal, store, table
):
    expected = [
        (
            target,
            term,
            coefficient,
            len(table),
            *compute_r_squared(table, target, FLAGS),
        )
        for target in TARGETS
        for term, coefficient in zip(["intercept", *FLAGS], fit(table, target))
    ]
    assert_rows(
        queries.engagement_regression(spark, medium_portal, store_dir=store.root),
        expected,
    )
    saved_coefficients = load_model(
        store.table("engagement_models"), "log_clicks"
    ).terms
    assert [
        saved_coefficients[term] for term in ["intercept", *FLAGS]
    ] == pytest.approx(fit(table, "log_clicks"))


def test_constant_and_collinear_flags_have_zero_coefficients(features, table, store):
    collinear_df = features.withColumns(
        {"is_mobile_friendly": F.lit(1), "no_duplicates": 1 - F.col("is_featured")}
    )
    model_df = regression.engagement_regression(collinear_df, store).where(
        "target = 'log_views'"
    )
    independent_flags = [
        name for name in FLAGS if name not in ("is_mobile_friendly", "no_duplicates")
    ]
    expected = [
        *zip(["intercept", *independent_flags], fit(table, names=independent_flags)),
        ("is_mobile_friendly", 0.0),
        ("no_duplicates", 0.0),
    ]
    assert_rows(model_df.select("term", "coefficient"), expected)


def test_r2_and_correlations_are_null_for_constant_target(features):
    constant_target_df = features.withColumn("log_views", F.lit(0.1))
    assert set(
        collect_sorted_rows(
            regression.criteria_subset_fit(constant_target_df), "r2", "adjusted_r2"
        )
    ) == {(None, None)}
    correlations_df = regression.criteria_correlations(constant_target_df).where(
        "'log_views' IN (variable_a, variable_b)"
    )
    assert collect_sorted_rows(correlations_df, "correlation") == [(None,)] * 8


def test_permutation_importance_is_null_for_perfect_fit(features):
    perfect_fit_df = features.withColumn("log_views", F.col("is_featured") * 0.3 + 0.1)
    assert set(
        collect_sorted_rows(
            regression.permutation_importance(perfect_fit_df),
            "baseline_mse",
            "importance",
        )
    ) == {(0.0, None)}


def test_adjusted_r2_is_null_with_too_few_rows(features, store):
    assert set(
        collect_sorted_rows(
            regression.engagement_regression(features.limit(9), store), "adjusted_r2"
        )
    ) == {(None,)}


def test_permutation_importance_averages_over_all_permutations(
    spark, medium_portal, table
):
    coefficients = fit(table)

    def mse(pdf):
        return np.mean((pdf.log_views - build_design_matrix(pdf) @ coefficients) ** 2)

    def permuted_mse(name):
        pass_rate = table[name].mean()
        return pass_rate * mse(table.assign(**{name: 1})) + (1 - pass_rate) * mse(
            table.assign(**{name: 0})
        )

    expected = [
        (name, mse(table), permuted_mse(name), permuted_mse(name) / mse(table))
        for name in FLAGS
    ]
    assert_rows(queries.permutation_importance(spark, medium_portal), expected)


def test_partial_dependence_equals_mean_prediction_with_flag_fixed(
    spark, medium_portal, table
):
    def build_expected_row(target, name, value):
        predictions = build_design_matrix(table.assign(**{name: value})) @ fit(
            table, target
        )
        return (
            target,
            name,
            value,
            predictions.mean(),
            int((table[name] == value).sum()),
        )

    expected = [build_expected_row(*case) for case in product(TARGETS, FLAGS, (0, 1))]
    assert_rows(queries.partial_dependence(spark, medium_portal), expected)


def test_each_feature_subset_is_fitted_independently(spark, medium_portal, table):
    fits = collect_sorted_rows(queries.criteria_subset_fit(spark, medium_portal))
    assert len({names for names, *_ in fits}) == 255
    for names, size, *r2_scores in fits:
        assert size == len(names.split(","))
        assert r2_scores == pytest.approx(
            compute_r_squared(table, "log_views", names.split(","))
        )


def test_cross_validation_leaves_one_month_out(spark, medium_portal, features, table):
    def evaluate_fold(period_id, test):
        train = table[table.period_id != period_id]
        errors = test.log_views - build_design_matrix(test) @ fit(train)
        baseline_errors = test.log_views - train.log_views.mean()
        return (
            int(period_id),
            len(train),
            len(test),
            rmse(errors),
            errors.abs().mean(),
            rmse(baseline_errors),
        )

    expected = [evaluate_fold(*fold) for fold in table.groupby("period_id")]
    assert_rows(queries.engagement_cross_validation(spark, medium_portal), expected)
    assert_rows(regression.cross_validate(features.where("period_id = 202501")), [])


def test_fix_value_ranking_sums_gains_over_failing_rows(spark, medium_portal, table):
    lifts = dict(zip(FLAGS, np.expm1(fit(table)[1:])))
    expected = []
    for period_id, month_pdf in table.groupby("period_id"):
        failing_rows = {name: month_pdf[month_pdf[name] == 0] for name in FLAGS}
        gains = {
            name: ((pdf.n_views + pdf.n_days) * lifts[name]).sum()
            for name, pdf in failing_rows.items()
        }
        for rank, name in enumerate(sorted(gains, key=gains.get, reverse=True), 1):
            expected.append(
                (int(period_id), name, len(failing_rows[name]), gains[name], rank)
            )
    assert_rows(queries.fix_value_ranking(spark, medium_portal), expected)


def test_forecast_generalizes_to_holdout_month_without_leakage(
    spark, medium_portal, features, table
):
    forecast_df = queries.engagement_forecast(spark, medium_portal)
    forecast_pdf = forecast_df.toArrow().to_pandas()
    train = table[table.period_id < 202502]
    test = table[table.period_id == 202502]
    assert sorted(forecast_pdf.article_id) == sorted(test.article_id)
    forecast_rmse = rmse(forecast_pdf.log_views - forecast_pdf.predicted_log_views)
    assert forecast_rmse <= 1.05 * rmse(
        test.log_views - build_design_matrix(test) @ fit(train)
    )

    masked_df = features.withColumn(
        "log_views",
        F.when(F.col("period_id") < 202502, F.col("log_views")).otherwise(0.0),
    )
    masked_forecast_df = regression.forecast_views(masked_df, Store(spark), 202502)
    assert_rows(
        masked_forecast_df.drop("log_views"),
        collect_sorted_rows(forecast_df.drop("log_views")),
    )


def compute_gradient(flags, trials, successes, coefficients):
    design_matrix = np.column_stack([np.ones(len(flags)), flags])
    return design_matrix.T @ (
        successes - trials / (1 + np.exp(-design_matrix @ coefficients))
    ) - [0, *coefficients[1:]]


def test_click_model_has_zero_gradient_on_row_level_data(spark, medium_portal, table):
    model = (
        queries.click_rate_model(spark, medium_portal)
        .toArrow()
        .to_pandas()
        .set_index("term")
    )
    valid_pdf = table[(table.n_views > 0) & (table.n_clicks <= table.n_views)]
    coefficients = np.log(model.odds_ratio[["intercept", *FLAGS]].to_numpy())
    assert compute_gradient(
        valid_pdf[FLAGS], valid_pdf.n_views, valid_pdf.n_clicks, coefficients
    ) == pytest.approx(0, abs=1e-6)
    assert set(zip(model.n_trials, model.n_successes)) == {
        (valid_pdf.n_views.sum(), valid_pdf.n_clicks.sum())
    }


@pytest.mark.parametrize("n_trials", [3, 1e6, 1e13])
@pytest.mark.parametrize("rates", [(0, 1), (0, 1 / 3), (1 / 3, 2 / 3)])
def test_click_model_converges_under_separation_and_collinearity(n_trials, rates):
    flags = pd.DataFrame(
        {"flag": [0, 1], "twin": [0, 1], "opposite": [1, 0], "constant": [1, 1]}
    ).to_numpy()
    trials = np.full(2, n_trials, dtype=float)
    coefficients = fit_logistic_regression(flags, trials, trials * rates)
    assert compute_gradient(
        flags, trials, trials * rates, coefficients
    ) == pytest.approx(0, abs=1e-8 + 1e-12 * n_trials)
    assert coefficients[2:] == pytest.approx(
        [coefficients[1], -coefficients[1], 0], abs=1e-6
    )


@pytest.mark.parametrize("clicks", ["0", "n_views"])
def test_odds_ratios_are_null_when_click_rate_is_zero_or_one(features, clicks):
    assert (
        collect_sorted_rows(
            fit_click_rate_model(features.withColumn("n_clicks", F.expr(clicks))),
            "odds_ratio",
        )
        == [(None,)] * 9
    )
