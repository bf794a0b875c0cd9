"""Coverage checks for articles that the report silently excludes, double-counts or scores on unreliable data."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from copydesk.functions.criteria import completeness_score
from copydesk.functions.dates import day_literal
from copydesk.functions.text import ascii_upper
from copydesk.operators.categories import CATEGORY_TYPE, union_detections
from copydesk.operators.joins import union_all
from copydesk.operators.scoring import get_scoring_days
from copydesk.operators.versions import is_visible
from copydesk.operators.visibility import LAST_VISIBLE_DAY_COLUMN, get_visibility_events
from copydesk.periods import ONE_DAY, Span
from copydesk.sources.tables import Sources


def scoring_funnel(sources: Sources, span: Span) -> DataFrame:
    """Count each period's visible articles by outcome: scored, or the first applicable exclusion reason."""
    histories = sources.article_versions.groupBy(F.col("id").alias("article_id")).agg(
        F.lit(True).alias("has_history"),
        F.min(F.when(is_visible(), F.to_date("updated_at"))).alias("first_live_day"),
    )
    articles_with_type = sources.article_types.select(
        "article_id", F.lit(True).alias("has_type")
    ).distinct()
    outcome = (
        F.when(F.col("has_history").isNull(), "no_history")
        .when(F.col("first_live_day").isNull(), "no_visible_version")
        .when(
            F.col("first_live_day") > F.col(LAST_VISIBLE_DAY_COLUMN), "version_too_late"
        )
        .when(F.col("has_type").isNull(), "no_type")
        .otherwise("scored")
    )
    return (
        get_scoring_days(sources, span)
        .where(F.col("article_id").isNotNull())
        .join(histories, "article_id", "left")
        .join(articles_with_type, "article_id", "left")
        .groupBy("period_id", outcome.alias("outcome"))
        .agg(F.count("*").alias("n_articles"))
        .withColumn(
            "share",
            F.col("n_articles")
            / F.sum("n_articles").over(Window.partitionBy("period_id")),
        )
    )


def multi_counted_articles(criteria: DataFrame) -> DataFrame:
    """Find articles counted multiple times in a period, once per combination of premium label and tied version."""
    score = completeness_score()
    return (
        criteria.groupBy("period_id", "article_id", "is_premium")
        .agg(
            F.count("*").alias("n_variants"),
            F.min(score).alias("min_score"),
            F.max(score).alias("max_score"),
        )
        .groupBy("period_id", "article_id")
        .agg(
            F.sum("n_variants").alias("n_rows"),
            F.count("*").alias("n_labels"),
            F.max("n_variants").alias("n_variants"),
            F.min("min_score").alias("min_score"),
            F.max("max_score").alias("max_score"),
        )
        .where(F.col("n_rows") > 1)
    )


def shown_while_hidden(
    versions: DataFrame, visibility: DataFrame, span: Span
) -> DataFrame:
    """Find articles logged as visible on days when they started out hidden and no edit made them visible."""
    # Clamp earlier edits to the day before the span, limiting each article's timeline to the span plus one day.
    edits = versions.where(span.reaches()).select(
        F.col("id").alias("article_id"),
        F.greatest(F.to_date("updated_at"), day_literal(span.start - ONE_DAY)).alias(
            "day_date"
        ),
        F.col("updated_at").alias("edited_at"),
        F.when(is_visible(), F.col("updated_at")).alias("opened_at"),
    )
    timeline = (
        union_all(
            [
                edits,
                get_visibility_events(visibility, span).withColumn(
                    "is_shown", F.lit(True)
                ),
            ]
        )
        .groupBy("article_id", "day_date")
        .agg(
            *[
                F.max(name).alias(name)
                for name in ("edited_at", "opened_at", "is_shown")
            ]
        )
    )
    prior_window = (
        Window.partitionBy("article_id")
        .orderBy("day_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    began_hidden = (
        ~F.max("edited_at")
        .over(prior_window)
        .eqNullSafe(F.max("opened_at").over(prior_window))
    )
    return (
        timeline.withColumn("began_hidden", began_hidden)
        .where(F.col("is_shown") & F.col("began_hidden") & F.col("opened_at").isNull())
        .groupBy("article_id")
        .agg(
            F.count("*").alias("n_days"),
            F.min("day_date").alias("first_day"),
            F.max("day_date").alias("last_day"),
        )
    )


def category_detection_paths(sources: Sources, span: Span) -> DataFrame:
    """Count articles by first visible week and by which detectors assigned a category, including near misses."""
    detections = (
        union_detections(sources.title_entities, sources.tag_entities)
        .where(ascii_upper(F.trim("entity_type")) == CATEGORY_TYPE)
        .groupBy("article_id")
        .agg(
            F.max("in_title").alias("in_title"),
            F.max("in_tags").alias("in_tags"),
            F.lit(True).alias("is_close"),
        )
    )
    in_title = F.col("in_title").eqNullSafe(1)
    in_tags = F.col("in_tags").eqNullSafe(1)
    conditions = {
        "n_title_only": in_title & ~in_tags,
        "n_tags_only": ~in_title & in_tags,
        "n_both": in_title & in_tags,
        "n_neither": ~in_title & ~in_tags,
        "n_near_miss": ~in_title & ~in_tags & F.col("is_close"),
    }
    return (
        get_visibility_events(sources.article_visibility, span)
        .groupBy("article_id")
        .agg(F.min("day_date").alias("first_day"))
        .join(sources.articles, F.col("article_id") == F.col("id"))
        .join(detections, "article_id", "left")
        .groupBy(F.trunc("first_day", "week").alias("week_start_day"))
        .agg(
            F.count("*").alias("n_articles"),
            *[F.count_if(cond).alias(name) for name, cond in conditions.items()]
        )
    )
