"""Pass rates and score summaries per period, for paid, unpaid and all inventory."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from copydesk.functions.criteria import CRITERIA, MAX_SCORE, completeness_score
from copydesk.operators.scoring import SCORE

# Inventory segments: two based on the paid label, and one covering all rows.
SEGMENT_BY_LABEL = {1: "PAID", 0: "NOT PAID"}
ALL_INVENTORY = "ALL INVENTORY"

REPORT_KEY = ("inv_category", "period_id")
REPORT_HEADER_COLUMNS = (*REPORT_KEY, "period_start_day", "period_end_day")
RATE_COLUMNS = ("nr_articles_total", *[f"perc_{name}" for name in CRITERIA])
SCORE_COLUMNS = ("mean_score", "median_score")


def with_segments(df: DataFrame) -> DataFrame:
    """Explode each row into its segments (`inv_category`), so all three can be aggregated in one pass."""
    segment = F.coalesce(
        *[
            F.when(F.col("is_premium") == label, name)
            for label, name in SEGMENT_BY_LABEL.items()
        ]
    )
    exploded = df.withColumn(
        "inv_category", F.explode(F.array(F.lit(ALL_INVENTORY), segment))
    )
    return exploded.where(F.col("inv_category").isNotNull())


def rate_aggregates(n_rows: Column) -> list[Column]:
    """Build the `RATE_COLUMNS` aggregates: the row count and the unrounded pass rate of each criterion."""
    return [
        n_rows.alias("nr_articles_total"),
        *[(F.sum(name) / n_rows).alias(f"perc_{name}") for name in CRITERIA],
    ]


def build_score_aggregates() -> list[Column]:
    """Build `SCORE_COLUMNS`: the mean and exact median as fractions of `MAX_SCORE`, rounded half up to 3 decimals."""
    n_rows = F.count("*")
    # Use integer arithmetic, because a mean ending in exactly half a thousandth has no exact binary representation.
    thousandths = F.call_function(
        "div", F.sum(SCORE) * 2000 + n_rows * MAX_SCORE, n_rows * MAX_SCORE * 2
    )
    # Each score level adds 1 to the median if more than half of the rows exceed it, and 0.5 if exactly half do.
    # This needs only eight counters per group, whereas `F.median` would sort the rows.
    median = sum(
        (F.signum(2 * F.count_if(F.col(SCORE) > level) - n_rows) + 1) / 2
        for level in range(MAX_SCORE)
    )
    return [
        (thousandths / 1000).alias("mean_score"),
        F.round(median / MAX_SCORE, 3).alias("median_score"),
    ]


def _aggregate_report(
    df: DataFrame, aggregates: list[Column], period_bounds: DataFrame
) -> DataFrame:
    metrics = with_segments(df).groupBy(*REPORT_KEY).agg(*aggregates)
    return metrics.join(F.broadcast(period_bounds), "period_id").select(
        *REPORT_HEADER_COLUMNS, *metrics.columns[len(REPORT_KEY) :]
    )


def compute_criteria_rates(criteria: DataFrame, period_bounds: DataFrame) -> DataFrame:
    """Compute pass rates per period and non-empty segment. An article with multiple rows is counted once per row."""
    return _aggregate_report(criteria, rate_aggregates(F.count("*")), period_bounds)


def compute_score_summary(scores: DataFrame, period_bounds: DataFrame) -> DataFrame:
    """Compute the mean and median score per period and non-empty segment."""
    return _aggregate_report(scores, build_score_aggregates(), period_bounds)


def compute_rates_and_scores(
    criteria: DataFrame, period_bounds: DataFrame
) -> DataFrame:
    """Compute the metrics of `compute_criteria_rates` and `compute_score_summary` in one pass over the criteria."""
    scores = criteria.groupBy(
        "period_id", "article_id", "is_premium", completeness_score().alias(SCORE)
    ).agg(F.count("*").alias("n_rows"), *[F.sum(name).alias(name) for name in CRITERIA])
    return _aggregate_report(
        scores,
        rate_aggregates(F.sum("n_rows")) + build_score_aggregates(),
        period_bounds,
    )
