"""Root cause analysis: attribute a dashboard anomaly to a slice of articles or an upstream load.

Every evaluated row belongs to one slice per dimension: collection route, author, day, load and so on.
A slice's contribution to an alert is its size-weighted deviation from the baseline rate in the alert period, minus
the same deviation in the baseline period. Contributions within a dimension sum to the total change, and a slice
with a consistently low pass rate contributes nothing. Slices are ranked by how much their share of the change
exceeds their share of the rows.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from copydesk.analysis.loads import daily_volume_anomalies
from copydesk.analysis.trends import ALERT_THRESHOLD, rate_trend
from copydesk.functions.criteria import CRITERIA, VERSION_CRITERIA, route
from copydesk.operators.calendar import period_bounds, period_days
from copydesk.operators.joins import join_hot_keys
from copydesk.operators.reports import REPORT_KEY, compute_criteria_rates, with_segments
from copydesk.operators.scoring import evaluate_articles
from copydesk.operators.visibility import LAST_VISIBLE_DAY_COLUMN
from copydesk.periods import Span
from copydesk.session import materialize
from copydesk.sources.tables import Sources

SUSPECTS_PER_ALERT = 3

# Upstream tables to investigate: by dimension if the slice maps directly to a table, otherwise by criterion.
TABLE_BY_DIMENSION = {
    "visible_day": "article_visibility",
    "visibility_load": "article_visibility",
    "version_load": "article_versions",
}
TABLE_BY_CRITERION = {
    **dict.fromkeys(VERSION_CRITERIA, "article_versions"),
    "author_bio_shown": "authors",
    "no_duplicates": "articles",
    "article_category_detected": "title_entities,tag_entities",
}

_ALERT_COLUMNS = (
    "inv_category",
    "alert_period_id",
    "criterion",
    "rate",
    "baseline_rate",
)


def _lookup(mapping: dict[str, Column | str], key_col: str) -> Column:
    return F.coalesce(
        *[F.when(F.col(key_col) == name, value) for name, value in mapping.items()]
    )


def _rows_with_slices(sources: Sources, span: Span) -> DataFrame:
    """Return evaluated rows with their criteria flags and a `slices` map of dimension name to value."""
    version_loads = (
        sources.article_versions.where(span.reaches())
        .groupBy(
            F.col("id").alias("article_id"),
            F.col("updated_at").alias("date_last_status"),
        )
        .agg(F.min("loaded_at").alias("version_load"))
    )
    visibility_loads = (
        sources.article_visibility.where(span.holds())
        .groupBy("article_id", F.col("day_date").alias(LAST_VISIBLE_DAY_COLUMN))
        .agg(F.max("loaded_at").alias("visibility_load"))
        .withColumn(
            "first_day",
            F.min(LAST_VISIBLE_DAY_COLUMN).over(Window.partitionBy("article_id")),
        )
    )
    dimensions = {
        "source": route("article_source"),
        "author": F.col("author_id"),
        "first_shown_week": F.trunc("first_day", "week"),
        "visible_day": F.col(LAST_VISIBLE_DAY_COLUMN),
        "visibility_load": F.col("visibility_load"),
        "version_load": F.col("version_load"),
    }
    slices = F.map_from_arrays(
        F.lit(list(dimensions)),
        F.array(*[col.cast("string") for col in dimensions.values()]),
    )
    df = join_hot_keys(
        evaluate_articles(sources, span),
        version_loads,
        ["article_id", "date_last_status"],
    )
    df = join_hot_keys(df, visibility_loads, ["article_id", LAST_VISIBLE_DAY_COLUMN])
    return df.select("period_id", "is_premium", *CRITERIA, slices.alias("slices"))


def _alert_and_baseline_periods(rates: DataFrame, threshold: float) -> DataFrame:
    """Return two rows per alert, with article counts: the alert period (`sign` 1) and its baseline (`sign` -1)."""
    alerts = (
        rate_trend(rates, threshold)
        .where("is_alert")
        .withColumnRenamed("period_id", "alert_period_id")
    )
    periods = F.explode(
        F.create_map(
            F.lit(1), F.col("alert_period_id"), F.lit(-1), F.col("baseline_period_id")
        )
    )
    totals = rates.select(*REPORT_KEY, "nr_articles_total")
    return alerts.select(*_ALERT_COLUMNS, periods.alias("sign", "period_id")).join(
        F.broadcast(totals), list(REPORT_KEY)
    )


def _anomalous_load_days(sources: Sources, span: Span) -> DataFrame:
    """Return each period's days with missing, low or high load volume as a comma-separated string."""
    anomalies = daily_volume_anomalies(sources.article_visibility, span).where(
        ~F.col("status").isin("normal", "unrated")
    )
    day_statuses = F.sort_array(F.collect_list(F.concat_ws(" ", "day_date", "status")))
    with_periods = anomalies.join(
        F.broadcast(period_days(sources, span.grain)), "day_date"
    )
    return with_periods.groupBy("period_id").agg(
        F.array_join(day_statuses, ", ").alias("odd_load_days")
    )


def anomaly_root_cause(
    sources: Sources,
    span: Span,
    threshold: float = ALERT_THRESHOLD,
    n_suspects: int = SUSPECTS_PER_ALERT,
) -> DataFrame:
    """Return the slices most likely to have caused each `rate_trend` alert, ranked by `suspect_rank`.

    `dimension` and `suspect` identify the slice. Each row includes its pass rate, `share_of_rows`,
    `share_of_change` and the `upstream_table` to investigate. `odd_load_days` lists the period's load anomalies.
    """
    evaluated_df = materialize(_rows_with_slices(sources, span))
    rates = materialize(
        compute_criteria_rates(evaluated_df, period_bounds(sources, span.grain))
    )

    slice_counts = (
        with_segments(evaluated_df)
        .select(
            *REPORT_KEY, *CRITERIA, F.explode("slices").alias("dimension", "suspect")
        )
        .groupBy(*REPORT_KEY, "dimension", "suspect")
        .agg(
            F.count("*").alias("n_rows"),
            *[F.sum(name).alias(name) for name in CRITERIA]
        )
    )
    n_passing = _lookup({name: F.col(name) for name in CRITERIA}, "criterion")
    deviation = (n_passing - F.col("n_rows") * F.col("baseline_rate")) / F.col(
        "nr_articles_total"
    )
    # Safe to broadcast: at most 24 alerts per period (3 segments x 8 criteria).
    contributions = (
        slice_counts.join(
            F.broadcast(_alert_and_baseline_periods(rates, threshold)), list(REPORT_KEY)
        )
        .groupBy(*_ALERT_COLUMNS, "dimension", "suspect")
        .agg(
            F.max(F.when(F.col("sign") == 1, n_passing / F.col("n_rows"))).alias(
                "suspect_rate"
            ),
            F.max(F.col("n_rows") / F.col("nr_articles_total")).alias("share_of_rows"),
            (
                F.sum(F.col("sign") * deviation)
                / (F.col("rate") - F.col("baseline_rate"))
            ).alias("share_of_change"),
        )
    )
    excess_share = F.round(F.col("share_of_change") - F.col("share_of_rows"), 9)
    rank_window = Window.partitionBy(*_ALERT_COLUMNS).orderBy(
        excess_share.desc(), "dimension", "suspect"
    )
    table = F.coalesce(
        _lookup(TABLE_BY_DIMENSION, "dimension"),
        _lookup(TABLE_BY_CRITERION, "criterion"),
    )
    suspects = (
        contributions.withColumn("suspect_rank", F.row_number().over(rank_window))
        .where(F.col("suspect_rank") <= n_suspects)
        .select(
            *_ALERT_COLUMNS,
            "suspect_rank",
            table.alias("upstream_table"),
            *contributions.columns[len(_ALERT_COLUMNS) :]
        )
        .withColumnRenamed("alert_period_id", "period_id")
    )
    with_loads = suspects.join(
        F.broadcast(_anomalous_load_days(sources, span)), "period_id", "left"
    )
    return with_loads.select(*suspects.columns, "odd_load_days")
