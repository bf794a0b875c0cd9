"""Verify that each estimate is within its stated error bound of the exact result."""

from collections import Counter, defaultdict
from math import sqrt

import numpy as np
import pytest
from pyspark.sql import functions as F

from copydesk import Sources
from copydesk.analysis import estimates
from copydesk.functions.criteria import CRITERIA
from copydesk.queries import estimates as queries
from copydesk.queries.defaults import DAILY_SPAN, MONTHLY_SPAN
from copydesk.queries.scoring_sql import VERSION_FACTS_CTE, VISIBLE_DAYS_CTE, steps
from tests.compare import assert_rows, collect_sorted_rows, run_sql


@pytest.fixture(params=["medium_portal", "messy_portal"])
def portal(request):
    return request.getfixturevalue(request.param)


def compute_exact_rates(portal):
    rates = run_sql(
        portal, f"{steps()} FROM rates WHERE inv_category = 'ALL INVENTORY'"
    ).to_pylist()
    return {
        (row["period_id"], name): (row["nr_articles_total"], row[f"perc_{name}"])
        for row in rates
        for name in CRITERIA
    }


def test_distinct_articles(spark, portal):
    sql = f"""WITH {VISIBLE_DAYS_CTE}
        SELECT grain, date_trunc(grain, day_date)::DATE AS start, count(DISTINCT article_id) AS n
        FROM shown, unnest(['day', 'week', 'month']) grains(grain) GROUP BY ALL
        UNION ALL SELECT 'all', DATE '2024-11-01', count(DISTINCT article_id) FROM shown"""
    exact = {
        (grain, start): n
        for grain, start, n in collect_sorted_rows(run_sql(portal, sql))
    }
    estimated = {
        (grain, start): n
        for grain, start, n in collect_sorted_rows(
            queries.approx_visible_articles(spark, portal)
        )
    }
    assert estimated == pytest.approx(exact, rel=0.05, abs=2)


def test_sketch_size_and_error_are_bounded_at_high_cardinality(spark):
    visibility_df = spark.range(3_000_000).selectExpr(
        "id % 1000000 AS article_id", "DATE '2025-01-01' + int(id % 7) AS day_date"
    )
    sketches_df = estimates.daily_sketches(visibility_df, DAILY_SPAN)
    assert sketches_df.agg(F.max(F.length("sketch"))).first()[0] < 17_000
    overall = (
        estimates.estimate_distinct_articles(sketches_df, DAILY_SPAN)
        .where("grain = 'all'")
        .first()
    )
    assert overall.approx_articles == pytest.approx(1_000_000, rel=0.05)


def test_length_quantiles(spark, portal):
    sql = f"""WITH {VERSION_FACTS_CTE}
        SELECT coalesce(article_source, 'other') AS route, measure, list(length) AS lengths
        FROM measured UNPIVOT (length FOR measure IN (text_length AS content, title_length AS title)) GROUP BY ALL"""
    lengths = {
        (source, measure): np.array(values)
        for source, measure, values in collect_sorted_rows(run_sql(portal, sql))
    }
    quantiles = collect_sorted_rows(queries.approx_length_quantiles(spark, portal))
    assert len(quantiles) == len(lengths) * len(estimates.PERCENTILES)
    for source, measure, percentile, n_values, length in quantiles:
        values = lengths[source, measure]
        assert n_values == len(values)
        assert length in values
        assert (
            np.mean(values < length) - 0.005
            <= percentile / 100
            <= np.mean(values <= length) + 0.005
        )


def test_frequent_keys_are_exact_within_sketch_capacity(spark, portal):
    sql = """
        SELECT concat(author_name, title) AS dup_check, count(*) AS n, (sum(n) OVER ())::BIGINT AS total
        FROM article_visibility JOIN articles ON id = article_id WHERE dup_check <> ''
        GROUP BY dup_check QUALIFY 2000 * n >= 3 * total"""
    assert_rows(
        queries.approx_frequent_duplicate_keys(spark, portal),
        collect_sorted_rows(run_sql(portal, sql)),
    )


def test_frequent_key_error_is_bounded_beyond_sketch_capacity(spark):
    title_expr = "CASE WHEN id % 250 = 1 THEN 'at the limit' WHEN id % 600 = 2 THEN 'too rare' ELSE string(id) END AS title"
    articles_df = spark.range(300_000).selectExpr("id", "'' AS author_name", title_expr)
    visibility_df = spark.range(600_000).selectExpr(
        "if(id < 300000, id, 0) AS article_id"
    )
    frequent_keys = collect_sorted_rows(
        estimates.frequent_duplicate_keys(articles_df, visibility_df)
    )
    assert {total for _, _, total in frequent_keys} == {600_000}
    assert {key: n_rows for key, n_rows, _ in frequent_keys} == pytest.approx(
        {"0": 300_001, "at the limit": 1200}, abs=600
    )


def test_sampled_rates(spark, medium_portal):
    exact = compute_exact_rates(medium_portal)
    sampled = collect_sorted_rows(queries.sampled_criteria_rates(spark, medium_portal))
    assert {row[:2] for row in sampled} == exact.keys()
    for period_id, name, n_sampled, estimate in sampled:
        n_rows, rate = exact[period_id, name]
        assert abs(n_sampled - n_rows / 10) <= 2 * sqrt(n_rows)
        assert abs(estimate - rate) <= 2.5 / sqrt(n_sampled)


@pytest.mark.parametrize("fraction", [0.0, 1.0])
def test_sampled_rates_at_boundary_fractions(spark, messy_portal, fraction):
    expected = [
        (*key, *(metrics if fraction else (0, None)))
        for key, metrics in compute_exact_rates(messy_portal).items()
    ]
    assert_rows(
        estimates.sampled_criteria_rates(
            Sources.from_folder(spark, messy_portal), MONTHLY_SPAN, fraction
        ),
        expected,
    )


def test_review_sample_draws_expected_count_per_stratum(spark, portal):
    sql = f"{steps()} SELECT period_id, max(article_completeness_score) AS score, article_id FROM scores GROUP BY ALL"
    strata = defaultdict(set)
    samples = defaultdict(dict)
    for period_id, score, article_id in collect_sorted_rows(run_sql(portal, sql)):
        strata[period_id, score].add(article_id)
    for period_id, score, sample_rank, article_id, n_in_stratum in collect_sorted_rows(
        queries.review_sample(spark, portal)
    ):
        assert n_in_stratum == len(strata[period_id, score])
        samples[period_id, score][article_id] = sample_rank
    for stratum, article_ids in strata.items():
        assert samples[stratum].keys() <= article_ids
        assert sorted(samples[stratum].values()) == list(
            range(1, min(20, len(article_ids)) + 1)
        )


def test_review_sample_is_deterministic_per_seed_and_uniform_over_ids(spark):
    flag_exprs = [f"1 AS {name}" for name in CRITERIA]
    criteria_df = spark.range(20_000).selectExpr(
        "id % 100 AS period_id", "id DIV 100 AS article_id", *flag_exprs
    )
    sample = collect_sorted_rows(estimates.sample_for_review(criteria_df, seed=7))
    assert (
        collect_sorted_rows(
            estimates.sample_for_review(criteria_df.repartition(5), seed=7)
        )
        == sample
    )
    assert (
        collect_sorted_rows(estimates.sample_for_review(criteria_df, seed=8)) != sample
    )
    quartile_counts = Counter(article_id // 50 for _, _, _, article_id, _ in sample)
    assert quartile_counts == pytest.approx(dict.fromkeys(range(4), 500), abs=80)
