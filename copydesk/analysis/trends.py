"""Period-over-period trends in pass rates and scores."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from copydesk.functions.criteria import CRITERIA, unpivot_criteria
from copydesk.operators.scoring import compute_max_scores
from copydesk.session import materialize

ALERT_THRESHOLD = 0.1
BASELINE_PERIODS = 3


def rate_trend(rates: DataFrame, threshold: float = ALERT_THRESHOLD) -> DataFrame:
    """Return each pass rate with its previous value and baseline, flagging baseline deviations above `threshold`.

    The baseline is the median of the previous three periods, so recovering from a single anomalous period does not
    trigger a second alert. `baseline_period_id` identifies the period with the median rate.
    """
    series = rates.select(
        "inv_category",
        "period_id",
        "period_start_day",
        unpivot_criteria(lambda name: {"rate": F.col(f"perc_{name}")}),
    )
    window = Window.partitionBy("inv_category", "criterion").orderBy("period_start_day")
    lagged_rates = [
        F.lag(F.struct("rate", "period_id"), i + 1).over(window)
        for i in range(BASELINE_PERIODS)
    ]
    baseline = F.when(
        F.element_at("earlier", -1).isNotNull(),
        F.sort_array("earlier")[BASELINE_PERIODS // 2],
    )
    # Round so floating-point error cannot trigger an alert when the difference equals the threshold.
    exceeds_threshold = F.round(F.abs(F.col("rate") - baseline.rate), 9) > threshold
    return series.withColumn("earlier", F.array(*lagged_rates)).select(
        "inv_category",
        "period_id",
        "criterion",
        "rate",
        F.col("earlier")[0].rate.alias("previous_rate"),
        baseline.rate.alias("baseline_rate"),
        exceeds_threshold.eqNullSafe(True).alias("is_alert"),
        baseline.period_id.alias("baseline_period_id"),
    )


def _count_transitions(df: DataFrame, value_col: str) -> DataFrame:
    """Count articles by previous (`before`) and current (`now`) value for each period in `df` except the first.

    `df` must have one row per article and period. A value is null if the article is absent from that period.
    """
    df = materialize(df)
    # One row per period, so the unpartitioned window is safe.
    periods = df.select("period_id").distinct()
    window = Window.orderBy("period_id")
    periods = periods.withColumns(
        {
            "next_id": F.lead("period_id").over(window),
            "is_first": F.row_number().over(window) == 1,
        }
    )

    def build_transition(period: Column, previous: Column, current: Column) -> Column:
        return F.struct(
            period.alias("period_id"), previous.alias("before"), current.alias("now")
        )

    null_value = F.lit(None).cast(df.schema[value_col].dataType)
    as_current = build_transition(
        F.when(~F.col("is_first"), F.col("period_id")), null_value, F.col(value_col)
    )
    as_previous = build_transition(F.col("next_id"), F.col(value_col), null_value)
    return (
        df.join(F.broadcast(periods), "period_id")
        .select("article_id", F.inline(F.array(as_current, as_previous)))
        .where(F.col("period_id").isNotNull())
        .groupBy("period_id", "article_id")
        .agg(F.max("before").alias("before"), F.max("now").alias("now"))
        .groupBy("period_id", "before", "now")
        .agg(F.count("*").alias("n_articles"))
    )


def score_transitions(criteria: DataFrame) -> DataFrame:
    """Count articles by score transition between consecutive periods; null means not scored."""
    return _count_transitions(compute_max_scores(criteria), "score").withColumnsRenamed(
        {"before": "from_score", "now": "to_score"}
    )


def rate_change_breakdown(criteria: DataFrame) -> DataFrame:
    """Break down each change in the pass count into articles that entered, left, were fixed or regressed."""
    bits = {name: 1 << position for position, name in enumerate(CRITERIA)}
    bitmask_df = criteria.groupBy("period_id", "article_id").agg(
        F.bit_or(sum(F.col(name) * bit for name, bit in bits.items())).alias("met")
    )
    transitions = _count_transitions(bitmask_df, "met").select(
        "period_id",
        "n_articles",
        unpivot_criteria(
            lambda name: {
                col: F.col(col).bitwiseAND(bits[name]) != 0 for col in ("before", "now")
            }
        ),
    )
    passed_before = F.col("before")
    passed_now = F.col("now")
    conditions = {
        "passed_before": passed_before,
        "n_entered": passed_before.isNull() & passed_now,
        "n_left": passed_before & passed_now.isNull(),
        "n_fixed": ~passed_before & passed_now,
        "n_broken": passed_before & ~passed_now,
        "passed_now": passed_now,
    }
    return transitions.groupBy("period_id", "criterion").agg(
        *[
            F.sum(F.when(cond, F.col("n_articles")).otherwise(0)).alias(metric)
            for metric, cond in conditions.items()
        ]
    )
