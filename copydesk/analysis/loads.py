"""Upstream load monitoring: late-arriving rows and daily volume anomalies."""

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from copydesk.functions.dates import previous_period, report_time
from copydesk.operators.calendar import generate_date_range
from copydesk.operators.joins import union_all
from copydesk.periods import Grain, Span

BASELINE_DAYS = 7
LOW_VOLUME_RATIO = 0.5
HIGH_VOLUME_RATIO = 1.5


def _get_load_times(versions: DataFrame, visibility: DataFrame) -> DataFrame:
    """Union both tables as `table_name`, `day_date` (event date) and `loaded_at`, dropping rows with nulls."""
    source_tables = {
        "article_versions": (versions, "updated_at"),
        "article_visibility": (visibility, "day_date"),
    }
    return union_all(
        df.select(
            F.lit(name).alias("table_name"),
            F.to_date(date_col).alias("day_date"),
            "loaded_at",
        ).dropna()
        for name, (df, date_col) in source_tables.items()
    )


def late_arrival_profile(versions: DataFrame, visibility: DataFrame) -> DataFrame:
    """Return each table's row count and cumulative share of rows by load delay in days."""
    delay = F.datediff(F.to_date("loaded_at"), "day_date").alias("delay_days")
    counts = (
        _get_load_times(versions, visibility)
        .groupBy("table_name", delay)
        .agg(F.count("*").alias("n_rows"))
    )
    table_window = Window.partitionBy("table_name")
    cumulative_share = F.sum("n_rows").over(table_window.orderBy("delay_days")) / F.sum(
        "n_rows"
    ).over(table_window)
    return counts.withColumn("share_arrived", cumulative_share)


def scheduled_run_coverage(
    versions: DataFrame, visibility: DataFrame, span: Span
) -> DataFrame:
    """Compute the share of rows loaded by the start of each weekly and monthly run that covers the span.

    A run starts at noon on the day after its period ends. Rows loaded later mean the period needs a rerun.
    The span only selects the runs; counts always cover each run's full period.
    """
    run_day_by_grain = F.create_map(
        F.lit(Grain.WEEK.value),
        F.next_day("day_date", "Monday"),
        F.lit(Grain.MONTH.value),
        F.date_add(F.last_day("day_date"), 1),
    )
    in_weeks, in_months = (
        replace(span, grain=grain).whole_periods().holds()
        for grain in (Grain.WEEK, Grain.MONTH)
    )
    first_day, last_day = previous_period("run_day", F.col("grain"))
    return (
        _get_load_times(versions, visibility)
        .where(in_weeks | in_months)
        .select("*", F.explode(run_day_by_grain).alias("grain", "run_day"))
        .where(
            F.when(F.col("grain") == Grain.WEEK.value, in_weeks).otherwise(in_months)
        )
        .groupBy("grain", "run_day", "table_name")
        .agg(
            first_day.alias("period_start_day"),
            last_day.alias("period_end_day"),
            F.count("*").alias("n_rows"),
            F.count_if(F.col("loaded_at") > report_time(F.col("run_day"))).alias(
                "n_missed"
            ),
            F.max("loaded_at").alias("complete_at"),
        )
        .withColumn("share_seen", 1 - F.col("n_missed") / F.col("n_rows"))
    )


def daily_volume_anomalies(visibility: DataFrame, span: Span) -> DataFrame:
    """Classify each day's visibility log row count against the median of the previous seven days."""
    volumes = (
        visibility.where(span.holds())
        .groupBy("day_date")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("article_id").alias("n_articles"),
        )
    )
    # Only one row per day remains, so the broadcast and unpartitioned window are safe.
    days = (
        generate_date_range(visibility.sparkSession, span)
        .join(F.broadcast(volumes), "day_date", "left")
        .fillna(0)
    )
    window = Window.orderBy("day_date").rowsBetween(-BASELINE_DAYS, -1)
    median = F.when(
        F.count("*").over(window) == BASELINE_DAYS,
        F.percentile("row_count", 0.5).over(window),
    )
    row_count = F.col("row_count")
    baseline = F.col("baseline_rows")
    status = (
        F.when(row_count == 0, "missing")
        .when(baseline.isNull(), "unrated")
        .when(row_count < baseline * LOW_VOLUME_RATIO, "low")
        .when(row_count > baseline * HIGH_VOLUME_RATIO, "high")
        .otherwise("normal")
    )
    return days.withColumn("baseline_rows", median.cast("long")).withColumn(
        "status", status
    )
