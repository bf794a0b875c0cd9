"""Low-cost approximate metrics from sketches and samples, each with a known error."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from copydesk.functions.criteria import (
    CRITERIA,
    article_source,
    unpivot_criteria,
    route,
)
from copydesk.functions.dates import day_literal
from copydesk.functions.text import duplicate_key, text_length
from copydesk.operators.calendar import period_days
from copydesk.operators.duplicates import duplicate_groups, prefilter_by_duplicate_keys
from copydesk.operators.scoring import (
    compute_max_scores,
    get_scoring_days,
    evaluate_scoring_days,
)
from copydesk.operators.versions import extract_version_facts
from copydesk.operators.visibility import get_visibility_events
from copydesk.periods import Span
from copydesk.session import materialize
from copydesk.sources.tables import Sources

# 2^14 registers give a sketch of at most 16 KiB, with a standard error of 0.8%.
SKETCH_BITS = 14
# The relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
PERCENTILES = (5, 25, 50, 75, 95, 99)


def daily_sketches(visibility: DataFrame, span: Span) -> DataFrame:
    """Build a HyperLogLog sketch of each day's visible articles. Sketches can be merged across any set of days."""
    sketch = F.hll_sketch_agg("article_id", SKETCH_BITS)
    return (
        get_visibility_events(visibility, span)
        .groupBy("day_date")
        .agg(sketch.alias("sketch"))
    )


def estimate_distinct_articles(sketches: DataFrame, span: Span) -> DataFrame:
    """Estimate distinct article counts per day, week and month and for the whole span by merging daily sketches."""
    period_starts = {
        "day": F.col("day_date"),
        "week": F.trunc("day_date", "week"),
        "month": F.trunc("day_date", "month"),
        "all": day_literal(span.start),
    }
    periods = F.explode(
        F.map_from_arrays(F.lit(list(period_starts)), F.array(*period_starts.values()))
    )
    return (
        sketches.where(span.holds())
        .select(periods.alias("grain", "period_start_day"), "sketch")
        .groupBy("grain", "period_start_day")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_articles"))
    )


def estimate_length_quantiles(
    versions: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate percentiles of title length and cleaned body length for each ingestion route."""
    lengths = versions.select(
        route(article_source(F.col("source"))).alias("source_label"),
        text_length("content").alias("content"),
        F.length("title").alias("title"),
    )
    estimates = F.percentile_approx(
        "length", [percentile / 100 for percentile in percentiles], QUANTILE_ACCURACY
    )
    percentile_map = F.map_from_arrays(F.lit(list(percentiles)), estimates)
    return (
        lengths.unpivot("source_label", ["content", "title"], "measure", "length")
        .groupBy("source_label", "measure")
        .agg(F.count("length").alias("n_values"), percentile_map.alias("lengths"))
        .select("*", F.explode("lengths").alias("percentile", "approx_length"))
        .select("source_label", "measure", "percentile", "n_values", "approx_length")
    )


def frequent_duplicate_keys(
    articles: DataFrame, visibility: DataFrame, inverse_support: int = 500
) -> DataFrame:
    """Find all keys with at least 1 / `inverse_support` of the visibility rows, and none with under half that share.

    After one join, each task aggregates its keys into heavy-hitter sketches, which avoids a shuffle by key. The
    sketches do not support weights, so an article is added to one sketch per set bit of its row count. The combined
    error is less than a quarter of the support threshold.
    """
    row_counts = visibility.groupBy(F.col("article_id").alias("id")).agg(
        F.count("*").alias("n_rows")
    )
    article_keys = articles.select("id", duplicate_key().alias("dup_check")).dropna()
    top_keys = F.call_function(
        "approx_top_k",
        "dup_check",
        F.lit(8 * inverse_support),
        F.lit(24 * inverse_support),
    )
    bit_weight = F.expr("shiftleft(1L, digit)")
    # One row per bit position.
    sketches = (
        article_keys.join(row_counts, "id")
        .withColumn(
            "digit",
            F.explode(F.sequence(F.lit(0), F.ceil(F.log2("n_rows")).cast("int"))),
        )
        .where(F.bit_get("n_rows", "digit") == 1)
        .groupBy("digit")
        .agg(top_keys.alias("heaviest"), (F.count("*") * bit_weight).alias("n_rows"))
    )
    return (
        sketches.withColumn("total_rows", F.sum("n_rows").over(Window.partitionBy()))
        .select(
            "digit", "total_rows", F.inline("heaviest").alias("dup_check", "n_articles")
        )
        .groupBy("dup_check")
        .agg(
            F.sum(F.col("n_articles") * bit_weight).alias("approx_rows"),
            F.max("total_rows").alias("total_rows"),
        )
        .where(4 * inverse_support * F.col("approx_rows") >= 3 * F.col("total_rows"))
    )


def _uniform_hash(seed: int, *columns: str) -> Column:
    """Hash the seed and columns to a uniform value in [0, 1) that is deterministic across task retries."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) / float(2**53)


def sampled_criteria_rates(
    sources: Sources, span: Span, fraction: float = 0.1, seed: int = 0
) -> DataFrame:
    """Estimate each period's pass rates from a random sample of articles.

    Tables are filtered to the sample on read. Only the duplicate check also uses other articles with matching keys.
    """
    sample = sources.of_articles(
        lambda df, column: df.where(_uniform_hash(seed, column) < fraction)
    )
    dup_candidates = prefilter_by_duplicate_keys(
        sources, extract_version_facts(sample.article_versions)
    )
    scored = evaluate_scoring_days(
        sample,
        span,
        get_scoring_days(sample, span),
        duplicate_groups(dup_candidates, span),
    )
    rates = scored.groupBy("period_id").agg(
        F.count("*").alias("n"), *[F.avg(name).alias(name) for name in CRITERIA]
    )
    visibility = sources.article_visibility.where(span.holds())
    periods = (
        visibility.join(F.broadcast(period_days(sources, span.grain)), "day_date")
        .select("period_id")
        .distinct()
    )
    return periods.join(F.broadcast(rates), "period_id", "left").select(
        "period_id",
        unpivot_criteria(
            lambda name: {"n_sampled": F.zeroifnull("n"), "estimated_rate": F.col(name)}
        ),
    )


def sample_for_review(criteria: DataFrame, size: int = 20, seed: int = 0) -> DataFrame:
    """Take a stratified sample of up to `size` articles per period and score, uniformly within each stratum.

    Each task keeps only its `size` lowest hash values per stratum before the shuffle.
    """
    strata_keys = ["period_id", "score"]
    scores = materialize(compute_max_scores(criteria))
    window = Window.partitionBy(*strata_keys).orderBy(
        _uniform_hash(seed, "period_id", "article_id"), "article_id"
    )
    sample = scores.withColumn("sample_no", F.row_number().over(window)).where(
        F.col("sample_no") <= size
    )
    # Small enough to broadcast: at most nine rows per period.
    strata = scores.groupBy(*strata_keys).agg(F.count("*").alias("n_in_stratum"))
    return sample.join(F.broadcast(strata), strata_keys).select(
        *strata_keys, "sample_no", "article_id", "n_in_stratum"
    )
