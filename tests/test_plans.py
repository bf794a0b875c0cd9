"""Test the physical plan properties that determine whether the jobs scale."""

import re

import pytest

from copydesk import Sources
from copydesk.analysis.edits import compact_versions
from copydesk.operators import scoring
from copydesk.operators.scoring import article_criteria, evaluate_articles
from copydesk.queries.defaults import MONTHLY_SPAN
from copydesk.queries.index import discover_queries
from copydesk.session import materialize

QUERIES_READING_BODIES = [
    "article_snapshot",
    "daily_completeness",
    "threshold_sensitivity",
    "source_key_audit",
    "version_column_profile",
    "approx_length_quantiles",
    "sampled_criteria_rates",
    "paid_fix_list",
]
QUERIES_NOT_READING_BODIES = [
    "last_status_asof",
    "duplicate_source_pairs",
    "historical_duplicate_groups",
    "scoring_funnel",
    "shown_while_hidden",
    "orphan_audit",
    "current_state_mismatches",
    "late_arrival_profile",
]


@pytest.fixture
def steps_of(capsys, settings):
    """Return a function listing each plan node's text, bottom-up. Disable auto-broadcast to simulate large tables."""
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})

    def explain(df):
        df.explain("formatted")
        return re.split(r"\n\(\d+\) ", capsys.readouterr().out)[1:]

    return explain


def filter_steps_by_prefix(steps, *prefixes):
    return [step for step in steps if step.startswith(prefixes)]


def carries_bodies(step):
    return re.search(r"^(Input|Output) .*\bcontent#", step, re.MULTILINE)


@pytest.mark.parametrize("name", QUERIES_READING_BODIES + QUERIES_NOT_READING_BODIES)
def test_bodies_are_scanned_at_most_once_and_never_shuffled_broadcast_or_sorted(
    spark, small_portal, steps_of, name
):
    steps = steps_of(discover_queries()[name](spark, small_portal))
    assert len(list(filter(carries_bodies, filter_steps_by_prefix(steps, "Scan")))) == (
        name in QUERIES_READING_BODIES
    )
    assert not any(
        map(
            carries_bodies,
            filter_steps_by_prefix(steps, "Exchange", "BroadcastExchange", "Sort"),
        )
    )
    assert not filter_steps_by_prefix(
        steps,
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "BatchEvalPython",
        "ArrowEvalPython",
    )


@pytest.fixture
def stored_plans(monkeypatch):
    """Capture the intermediate DataFrames materialized during scoring so their plans can be inspected."""
    captured_dfs = []
    monkeypatch.setattr(
        scoring,
        "materialize",
        lambda df: captured_dfs.append(df) or materialize(df.select("*")),
    )
    return captured_dfs


@pytest.fixture
def all_steps_of(spark, small_portal, steps_of, stored_plans):
    def explain(query_name):
        result_df = discover_queries()[query_name](spark, small_portal)
        return [step for df in [*stored_plans, result_df] for step in steps_of(df)]

    return explain


def test_date_filter_is_pushed_down_to_visibility_scans(all_steps_of):
    visibility_scans = [
        scan
        for scan in filter_steps_by_prefix(all_steps_of("article_scores"), "Scan")
        if "article_visibility" in scan
    ]
    assert len(visibility_scans) == 2
    assert all(
        "GreaterThanOrEqual(day_date,2024-11-01)" in scan for scan in visibility_scans
    )


def test_scoring_broadcasts_only_calendar_and_bloom_filter(all_steps_of):
    broadcasts = filter_steps_by_prefix(
        all_steps_of("article_scores"), "BroadcastExchange"
    )
    columns = {name for step in broadcasts for name in re.findall(r"(\w+)#", step)}
    assert columns == {"day_date", "period_id", "month_id", "bloom_word", "bloom_bits"}


@pytest.mark.parametrize(
    ("name", "max_shuffles"), [("article_scores", 23), ("daily_completeness", 24)]
)
def test_as_of_join_runs_once(all_steps_of, name, max_shuffles):
    steps = all_steps_of(name)
    assert len(filter_steps_by_prefix(steps, "Window")) == 1
    assert len(filter_steps_by_prefix(steps, "Exchange")) <= max_shuffles


def test_compaction_shuffles_and_sorts_bodies_at_most_once(
    spark, small_portal, steps_of
):
    steps = steps_of(
        compact_versions(Sources.from_folder(spark, small_portal).article_versions)
    )
    assert (
        len(list(filter(carries_bodies, filter_steps_by_prefix(steps, "Exchange"))))
        == 1
    )
    assert len(list(filter(carries_bodies, filter_steps_by_prefix(steps, "Sort")))) <= 1


def test_bodies_are_cleaned_once_after_bloom_filter(spark, small_portal, steps_of):
    plan = "\n".join(
        steps_of(
            evaluate_articles(Sources.from_folder(spark, small_portal), MONTHLY_SPAN)
        )
    )
    assert plan.count("split(") == 1
    assert plan.rindex("bloom_bits") < plan.index("split(")


def test_skew_join_applies_to_article_author_and_duplicate_keys(
    spark, settings, capsys
):
    settings(
        {
            "spark.sql.shuffle.partitions": 32,
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    skewed_key_expr = "if(id % 2 = 0, 0, id)"
    date_literal = "DATE '2025-01-31'"
    snapshot_df = spark.range(60_000, numPartitions=8).selectExpr(
        "sha2(string(id), 256) AS filler",
        f"{skewed_key_expr} AS article_id",
        f"{skewed_key_expr} AS author_id",
        f"string({skewed_key_expr}) AS dup_check",
        f"{date_literal} AS last_visible_day_in_period",
    )
    keys_df = spark.range(100)
    criteria_df = article_criteria(
        snapshot_df,
        authors=keys_df.selectExpr("id AS author_id", "1 AS author_bio_flag"),
        categories=keys_df.selectExpr("id", "1 AS article_category_detected"),
        duplicates=keys_df.selectExpr(
            f"{date_literal} AS day_date", "string(id) AS dup_check"
        ).distinct(),
    )
    assert len(criteria_df.collect()) == 60_000
    criteria_df.explain()
    assert capsys.readouterr().out.count("SortMergeJoin(skew=true)") == 3


def test_fix_list_applies_partial_limit_before_shuffle(spark, small_portal, steps_of):
    limits = filter_steps_by_prefix(
        steps_of(discover_queries()["paid_fix_list"](spark, small_portal)),
        "WindowGroupLimit",
    )
    assert any("Partial" in step for step in limits)
