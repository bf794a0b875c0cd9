"""Completeness breakdowns by ingestion route, score, author and combination of failed criteria."""

from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from copydesk.functions.criteria import (
    CRITERIA,
    MAX_SCORE,
    completeness_score,
    failed_criteria,
    route,
    in_range,
)
from copydesk.functions.text import text_length
from copydesk.operators.joins import join_hot_keys
from copydesk.operators.ordering import group_sum, scan_in_order, exclusive_prefix_sum
from copydesk.operators.reports import rate_aggregates, with_segments
from copydesk.operators.scoring import SCORE, get_scoring_statuses
from copydesk.operators.versions import VERSION_KEY, join_versions_at_status
from copydesk.periods import Span
from copydesk.session import materialize
from copydesk.sources.tables import Sources

# Length thresholds to evaluate, as (measure, min, max): the current limits, nearby values and looser alternatives.
LENGTH_RULES = (
    *product(["title"], [1], [80, 100, 119, 120, 140]),
    *product(["content"], [1_000, 2_000, 3_000, 3_001], [14_999, 15_000, 20_000]),
)

_SEGMENT_KEYS = ("period_id", "inv_category")


def rates_by_source(criteria: DataFrame) -> DataFrame:
    """Compute each ingestion route's pass rates and share of articles per period and segment."""
    rates = (
        with_segments(criteria)
        .groupBy(*_SEGMENT_KEYS, route("article_source").alias("source_label"))
        .agg(*rate_aggregates(F.count("*")))
    )
    segment_total = F.sum("nr_articles_total").over(Window.partitionBy(*_SEGMENT_KEYS))
    return rates.withColumn("source_share", F.col("nr_articles_total") / segment_total)


def score_distribution(scores: DataFrame) -> DataFrame:
    """Compute a score histogram per period and segment, with the share of articles at or above each score."""
    counts = F.array(
        *[F.count_if(F.col(SCORE) == score) for score in range(MAX_SCORE + 1)]
    )
    segment_window = Window.partitionBy(*_SEGMENT_KEYS)
    segment_total = F.sum("n_rows").over(segment_window)
    return (
        with_segments(scores)
        .groupBy(*_SEGMENT_KEYS)
        .agg(counts.alias("counts"))
        .select(*_SEGMENT_KEYS, F.posexplode("counts").alias("score", "n_rows"))
        .withColumn("share", F.col("n_rows") / segment_total)
        .withColumn(
            "share_at_least",
            F.sum("n_rows").over(segment_window.orderBy(F.desc("score")))
            / segment_total,
        )
    )


def _failure_counts(criteria: DataFrame) -> DataFrame:
    """Count rows by period and combination of failed criteria (at most 256 combinations per period)."""
    counts = criteria.groupBy("period_id", *CRITERIA).agg(F.count("*").alias("n_rows"))
    return counts.select("period_id", failed_criteria().alias("failed"), "n_rows")


def failure_patterns(criteria: DataFrame) -> DataFrame:
    """Rank each period's combinations of failed criteria by row count."""
    period_window = Window.partitionBy("period_id")
    return _failure_counts(criteria).select(
        "period_id",
        F.array_join("failed", ",").alias("failed_criteria"),
        F.size("failed").alias("n_failed"),
        "n_rows",
        (F.col("n_rows") / F.sum("n_rows").over(period_window)).alias("share"),
        F.rank().over(period_window.orderBy(F.desc("n_rows"))).alias("pattern_rank"),
    )


def plan_fix_order(criteria: DataFrame) -> DataFrame:
    """Build a greedy fix order per period: each step picks the criterion whose fix makes the most rows complete."""
    names = F.lit(sorted(CRITERIA))

    def count_complete(fixed: Column) -> Column:
        complete = F.filter(
            "patterns",
            lambda pattern: F.size(F.array_except(pattern.failed, fixed)) == 0,
        )
        return F.aggregate(
            complete,
            F.lit(0).cast("long"),
            lambda total, pattern: total + pattern.n_rows,
        )

    def append_best_fix(fixed: Column, _: Column) -> Column:
        def score_candidate(name: Column) -> Column:
            return F.struct(
                (-count_complete(F.array_append(fixed, name))).alias("cost"),
                name.alias("criterion"),
            )

        return F.array_append(
            fixed,
            F.array_min(
                F.transform(F.array_except(names, fixed), score_candidate)
            ).criterion,
        )

    steps_done = F.col("steps_done")
    step_no = F.col("steps_done") + 1
    n_before = count_complete(F.slice("plan", 1, steps_done))
    n_after = count_complete(F.slice("plan", 1, step_no))
    return (
        _failure_counts(criteria)
        .groupBy("period_id")
        .agg(F.collect_list(F.struct("failed", "n_rows")).alias("patterns"))
        .withColumn(
            "plan", F.aggregate(names, F.array().cast("array<string>"), append_best_fix)
        )
        .select("*", F.posexplode("plan").alias("steps_done", "criterion"))
        .withColumns(
            {"step_no": step_no, "n_gained": n_after - n_before, "n_complete": n_after}
        )
        .select("period_id", "step_no", "criterion", "n_gained", "n_complete")
    )


def author_scorecard(criteria: DataFrame) -> DataFrame:
    """Compute each author's mean score, most frequently failed criterion and rank per period."""
    flag_sums = [F.sum(name).alias(name) for name in CRITERIA]
    weakest = F.least(
        *[
            F.struct(F.col(name).alias("n_met"), F.lit(name).alias("criterion"))
            for name in CRITERIA
        ]
    )
    # Pre-aggregate by article to avoid skew from authors with many articles.
    scorecards = materialize(
        criteria.where(F.col("author_id").isNotNull())
        .groupBy("period_id", "author_id", "article_id")
        .agg(F.count("*").alias("n_rows"), *flag_sums)
        .groupBy("period_id", "author_id")
        .agg(
            F.count("*").alias("n_articles"),
            F.sum("n_rows").alias("n_rows"),
            *flag_sums,
        )
        .withColumn("mean_score", completeness_score() / (F.col("n_rows") * MAX_SCORE))
        .withColumn(
            "weakest_criterion",
            F.when(weakest.n_met < F.col("n_rows"), weakest.criterion),
        )
        .drop(*CRITERIA)
    )

    # Derive ranks from author counts per distinct score to avoid sorting a period's authors in a single task.
    rank_keys = ["period_id", "mean_score"]
    n_tied = F.col("n_tied")
    score_counts = scorecards.groupBy(*rank_keys).agg(F.count("*").alias("n_tied"))
    cumulative = scan_in_order(
        score_counts,
        *rank_keys,
        n_worse=exclusive_prefix_sum(n_tied),
        n_all=group_sum(n_tied),
    )
    ranks = cumulative.select(
        *rank_keys,
        (F.col("n_all") - F.col("n_worse") - n_tied + 1).alias("author_rank"),
    )
    return join_hot_keys(scorecards, ranks, rank_keys).select(
        *scorecards.columns, "author_rank"
    )


def threshold_sensitivity(
    sources: Sources, span: Span, rules: tuple[tuple[str, int, int], ...] = LENGTH_RULES
) -> DataFrame:
    """Compute each length rule's pass rate per period. An article passes if any of its tied versions does."""
    lengths = F.length("title").alias("title_length"), text_length("content").alias(
        "content_length"
    )
    status = materialize(get_scoring_statuses(sources, span))
    rules_by_name = {f"rule_{index}": rule for index, rule in enumerate(rules)}
    pass_flags = [
        F.max(in_range(F.col(f"{measure}_length"), (min_length, max_length))).alias(
            name
        )
        for name, (measure, min_length, max_length) in rules_by_name.items()
    ]
    totals = (
        join_versions_at_status(
            sources.article_versions,
            status,
            span,
            lambda df: df.select(*VERSION_KEY, *lengths),
        )
        .groupBy("period_id", "article_id")
        .agg(*pass_flags)
        .groupBy("period_id")
        .agg(
            F.count("*").alias("n_articles"),
            *[F.sum(name).alias(name) for name in rules_by_name],
        )
    )
    rule_structs = [
        F.struct(
            F.lit(measure).alias("measure"),
            F.lit(min_length).alias("min_length"),
            F.lit(max_length).alias("max_length"),
            "n_articles",
            F.col(name).alias("n_passing"),
        )
        for name, (measure, min_length, max_length) in rules_by_name.items()
    ]
    unpivoted = totals.select("period_id", F.inline(F.array(*rule_structs)))
    return unpivoted.withColumn("pass_rate", F.col("n_passing") / F.col("n_articles"))
