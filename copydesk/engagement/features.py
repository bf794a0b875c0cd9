"""Each article's monthly criteria beside the response of its readers, and what can be read off without a model."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from copydesk.functions.criteria import (
    CRITERIA,
    MAX_SCORE,
    completeness_score,
    failed_criteria,
    unpivot_criteria,
)
from copydesk.operators.calendar import calendar_days
from copydesk.operators.ordering import values_at_ranks
from copydesk.operators.scoring import compute_max_flags, evaluate_articles
from copydesk.periods import Grain, Span
from copydesk.sources.tables import Sources

# Each measured count, and the name of its logarithm per day, which the models predict.
TARGET_BY_COUNT = {
    "n_views": "log_views",
    "n_clicks": "log_clicks",
    "n_shares": "log_shares",
}
COUNTS = tuple(TARGET_BY_COUNT)
TARGETS = tuple(TARGET_BY_COUNT.values())


def monthly_engagement(
    engagement: DataFrame, dim_day: DataFrame, span: Span
) -> DataFrame:
    """Each article's measured days and counts in the months that the span touches.

    Rows with a missing or negative count are unusable, and identical rows count once.
    """
    months = span.whole_periods()
    days = calendar_days(dim_day, months).select(
        "day_date", F.col("month_id").alias("period_id")
    )
    return (
        engagement.dropna()
        .where(months.holds() & (F.least(*COUNTS) >= 0))
        .join(F.broadcast(days), "day_date")
        .distinct()
        .groupBy("article_id", "period_id")
        .agg(
            F.count_distinct("day_date").alias("n_days"),
            *[F.sum(count).alias(count) for count in COUNTS]
        )
    )


def engagement_features(sources: Sources, span: Span) -> DataFrame:
    """One row per article and month that was both judged and measured."""
    if span.grain is not Grain.MONTH:
        raise ValueError("Engagement is modelled by month")
    judged = compute_max_flags(evaluate_articles(sources, span))
    measured = monthly_engagement(sources.article_engagement, sources.dim_day, span)
    logarithms = {
        target: F.log1p(F.col(count) / F.col("n_days"))
        for count, target in TARGET_BY_COUNT.items()
    }
    return judged.join(measured, ["article_id", "period_id"]).withColumns(logarithms)


def engagement_by_score(features: DataFrame) -> DataFrame:
    """Views, clicks and shares at each score, for paid and other articles. The median resists robot spikes."""
    level = F.struct("is_paid", completeness_score().alias("score"))
    rows = features.withColumns(
        {"level": level, "daily_views": F.col("n_views") / F.col("n_days")}
    )
    totals = rows.groupBy("level").agg(
        F.count("*").alias("n_rows"), *[F.sum(n).alias(n) for n in ("n_days", *COUNTS)]
    )
    # Eighteen rows at most.
    middles = values_at_ranks(
        rows,
        "level",
        "daily_views",
        low=lambda n: F.ceil(n / 2),
        high=lambda n: F.floor(n / 2) + 1,
    )
    return totals.join(F.broadcast(middles), "level").select(
        "level.*",
        "n_rows",
        (F.col("n_views") / F.col("n_days")).alias("views_per_day"),
        ((F.col("low") + F.col("high")) / 2).alias("median_views_per_day"),
        F.try_divide("n_clicks", "n_views").alias("click_rate"),
        F.try_divide("n_shares", "n_views").alias("share_rate"),
    )


def view_weighted_rates(features: DataFrame) -> DataFrame:
    """Each pass rate by articles and by views, which is how readers experience it."""
    return (
        features.select(
            "period_id",
            "n_views",
            unpivot_criteria(lambda name: {"is_met": F.col(name)}),
        )
        .groupBy("period_id", "criterion")
        .agg(
            F.count("*").alias("n_articles"),
            F.avg("is_met").alias("article_rate"),
            F.try_divide(
                F.sum(F.col("is_met") * F.col("n_views")), F.sum("n_views")
            ).alias("view_weighted_rate"),
        )
    )


def paid_fix_list(features: DataFrame, length: int = 100) -> DataFrame:
    """Each month's most viewed paid articles that fail a criterion. A task passes on only its own top `length`."""
    by_views = Window.partitionBy("period_id").orderBy(F.desc("n_views"), "article_id")
    return (
        features.withColumn("score", completeness_score())
        .where((F.col("is_paid") == 1) & (F.col("score") < MAX_SCORE))
        .withColumn("list_position", F.row_number().over(by_views))
        .where(F.col("list_position") <= length)
        .withColumn("failed_criteria", F.array_join(failed_criteria(), ","))
        .select(
            "period_id",
            "list_position",
            "article_id",
            "n_views",
            "score",
            "failed_criteria",
        )
    )


def repair_effects(features: DataFrame) -> DataFrame:
    """How the views of articles moved when they came to meet a criterion, against those that went on failing it.

    Each article is compared with itself a month earlier, so its subject and author drop out. That makes this a
    check on the regression, which compares different articles and may credit a criterion for their appeal.
    """
    month = F.make_date(
        F.floor(F.col("period_id") / 100), F.col("period_id") % 100, F.lit(1)
    )
    before = F.col("before")
    in_time = Window.partitionBy("article_id").orderBy("period_id")
    is_met = F.col("is_met") == 1
    change = F.col("change")
    return (
        features.withColumn(
            "before",
            F.lag(F.struct(month.alias("month"), "log_views", *CRITERIA)).over(in_time),
        )
        .where(F.add_months(before.month, 1) == month)
        .select(
            (F.col("log_views") - before.log_views).alias("change"),
            unpivot_criteria(
                lambda name: {"was_met": before[name], "is_met": F.col(name)}
            ),
        )
        .where(F.col("was_met") == 0)
        .groupBy("criterion")
        .agg(
            F.count_if(is_met).alias("n_repaired"),
            F.count_if(~is_met).alias("n_unrepaired"),
            F.avg(F.when(is_met, change)).alias("change_if_repaired"),
            F.avg(F.when(~is_met, change)).alias("change_otherwise"),
        )
        .withColumn(
            "effect_on_log_views",
            F.col("change_if_repaired") - F.col("change_otherwise"),
        )
    )
