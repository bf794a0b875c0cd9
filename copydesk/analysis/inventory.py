"""Visible inventory streaks, churn and rolling counts. Window partitions have at most one row per day of the span."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from copydesk.functions.criteria import flag
from copydesk.operators.calendar import generate_date_range
from copydesk.operators.visibility import get_visibility_events, visible_days
from copydesk.periods import Span


def visibility_streaks(visibility: DataFrame, span: Span) -> DataFrame:
    """Return each article's streaks of consecutive visible days, with the gap in days before each streak."""
    article_window = Window.partitionBy("article_id").orderBy("day_date")
    return (
        visible_days(visibility, span)
        .withColumn(
            "gap_days",
            F.datediff("day_date", F.lag("day_date").over(article_window)) - 1,
        )
        .withColumn(
            "spell_no",
            (F.sum(flag(F.col("gap_days") > 0)).over(article_window) + 1).cast("int"),
        )
        .groupBy("article_id", "spell_no")
        .agg(
            F.min("day_date").alias("first_day"),
            F.max("day_date").alias("last_day"),
            F.count("*").cast("int").alias("n_days"),
            F.nullifzero(F.max("gap_days")).alias("gap_days"),
        )
    )


def weekly_inventory_churn(visibility: DataFrame, span: Span) -> DataFrame:
    """Count each week's visible articles as new, retained or returned, along with the number that churned."""
    week = F.trunc("day_date", "week").alias("week_start_day")
    article_window = Window.partitionBy("article_id").orderBy("week_start_day")
    days_since_seen = F.col("days_since_seen")
    counts = (
        get_visibility_events(visibility, span)
        .select("article_id", week)
        .distinct()
        .withColumn(
            "days_since_seen",
            F.datediff("week_start_day", F.lag("week_start_day").over(article_window)),
        )
        .groupBy("week_start_day")
        .agg(
            F.count("*").alias("n_visible"),
            F.count_if(days_since_seen.isNull()).alias("n_new"),
            F.count_if(days_since_seen == 7).alias("n_retained"),
            F.count_if(days_since_seen > 7).alias("n_returned"),
        )
    )
    weeks = generate_date_range(visibility.sparkSession, span).select(week).distinct()
    previous_week_count = F.lag("n_visible", default=0).over(
        Window.orderBy("week_start_day")
    )
    return (
        weeks.join(F.broadcast(counts), "week_start_day", "left")
        .fillna(0)
        .withColumn("n_dropped", previous_week_count - F.col("n_retained"))
    )


def rolling_inventory(
    visibility: DataFrame, span: Span, window_sizes: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Compute exact distinct article counts over each day's trailing windows, with one column per window size.

    A visibility record is valid until the article's next visible day, so each article counts once on any day.
    Records are aggregated by day and validity duration before being exploded into the days they cover, which
    keeps the number of shuffled rows independent of the window size.
    """
    next_day = F.lead("day_date").over(
        Window.partitionBy("article_id").orderBy("day_date")
    )
    column_names = {size: f"articles_{size}d" for size in window_sizes}
    counts = (
        visible_days(visibility, span)
        .withColumn(
            "days_standing",
            F.least(F.datediff(next_day, "day_date"), F.lit(max(window_sizes))),
        )
        .groupBy("day_date", "days_standing")
        .count()
        .withColumn("age", F.explode(F.sequence(F.lit(0), F.col("days_standing") - 1)))
        .groupBy(F.date_add("day_date", F.col("age")).alias("day_date"))
        .agg(
            *[
                F.sum(F.when(F.col("age") < size, F.col("count"))).alias(name)
                for size, name in column_names.items()
            ]
        )
    )
    return (
        generate_date_range(visibility.sparkSession, span)
        .join(F.broadcast(counts), "day_date", "left")
        .fillna(0)
    )
