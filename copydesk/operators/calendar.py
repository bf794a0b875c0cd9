"""Calendar dimensions and date-to-period mappings.

Calendar tables have one row per day, week or month regardless of article volume, so they and the DataFrames
derived from them here are safe to broadcast.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from copydesk.functions.dates import day_id, day_literal, month_id, week_id
from copydesk.periods import Grain, Span
from copydesk.sources.tables import Sources

# About ten years of whole weeks.
DAY_CYCLE = 7 * 512


def generate_date_range(spark: SparkSession, span: Span) -> DataFrame:
    """Generate one `day_date` row per date in the span, without reading a calendar table."""
    offsets = spark.range(len(span.days()), numPartitions=1)
    return offsets.select(
        F.date_add(day_literal(span.start), F.col("id").cast("int")).alias("day_date")
    )


def calendar_days(dim_day: DataFrame, span: Span | None = None) -> DataFrame:
    """Return the day dimension with its date column renamed to `day_date`, optionally filtered to `span`."""
    days = dim_day.withColumnRenamed("day_desc", "day_date")
    return days.where(span.holds()) if span else days


def filter_to_calendar_days(
    df: DataFrame, dim_day: DataFrame, span: Span | None = None
) -> DataFrame:
    """Keep rows whose `day_date` exists in the day dimension and falls within `span`, if given."""
    days = calendar_days(dim_day, span).select("day_date")
    return (df.where(span.holds()) if span else df).join(
        F.broadcast(days), "day_date", "left_semi"
    )


def day_pruning_predicate(df: DataFrame) -> Column:
    """Build a predicate that matches `day_date` against the dates in `df`, modulo `DAY_CYCLE`.

    The days are inlined as literals to enable partition pruning. The modulo caps the number of literals,
    no matter how many invalid dates the input contains.
    """
    cycle_day_expr = f"pmod(unix_date(day_date), {DAY_CYCLE})"
    days = ", ".join(
        str(day)
        for (day,) in df.selectExpr(cycle_day_expr).dropna().distinct().collect()
    )
    return F.expr(f"{cycle_day_expr} IN ({days})") if days else F.lit(False)


def week_in_cycle(day: Column | str) -> Column:
    """Return the week index within `DAY_CYCLE`, a time-based partition key with bounded cardinality."""
    return F.floor(F.pmod(F.unix_date(day), F.lit(DAY_CYCLE)) / 7)


def period_bounds(sources: Sources, grain: Grain) -> DataFrame:
    """Return `period_id`, `period_start_day` and `period_end_day` for each period."""
    if grain is Grain.DAY:
        bounds = sources.dim_day.select(day_id("day_desc"), "day_desc", "day_desc")
    else:
        bounds = sources[f"dim_{grain}"].select(
            f"{grain}_id", f"{grain}_start_day", f"{grain}_end_day"
        )
    return bounds.toDF("period_id", "period_start_day", "period_end_day")


def period_days(sources: Sources, grain: Grain) -> DataFrame:
    """Map each `day_date` to its `period_id`, dropping days whose period is missing from the period dimension."""
    days = calendar_days(sources.dim_day)
    if grain is Grain.DAY:
        return days.select("day_date", day_id("day_date").alias("period_id"))
    matched_days = days.join(
        F.broadcast(sources[f"dim_{grain}"]), f"{grain}_id", "left_semi"
    )
    return matched_days.select("day_date", F.col(f"{grain}_id").alias("period_id"))


def generate_calendar(df: DataFrame, date_col: str) -> dict[str, DataFrame]:
    """Generate day, week and month dimensions from the min to the max of `date_col`, keyed by table name."""
    days = df.agg(
        F.explode(F.sequence(F.min(date_col), F.max(date_col))).alias("day_desc")
    )
    week = week_id("day_desc").alias("week_id")
    month = month_id("day_desc").alias("month_id")
    monday = F.trunc("day_desc", "week")
    weeks = days.select(
        week,
        monday.alias("week_start_day"),
        F.date_add(monday, 6).alias("week_end_day"),
    )
    months = days.select(
        month,
        F.trunc("day_desc", "month").alias("month_start_day"),
        F.last_day("day_desc").alias("month_end_day"),
    )
    return {
        "dim_day": days.select("day_desc", week, month),
        "dim_week": weeks.distinct(),
        "dim_month": months.distinct(),
    }
