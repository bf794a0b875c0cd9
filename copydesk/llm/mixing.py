"""Curriculum-based data mixing, using only built-in Spark functions.

Each source has a piecewise-linear schedule: its weights at evenly spaced positions in the training run, from 0 to 1.
The total area under the schedule determines the source's target word count, and the cumulative area determines how
many of those words are due by a given position. The source's documents are shuffled per epoch with a fixed seed, and
each is assigned the position at which its middle word is due. Sorting by that position reproduces the schedules.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from copydesk.llm.corpus import (
    WORD_PATTERN,
    document_key,
    deduplicate_by_key,
    null_to_empty,
)
from copydesk.operators.joins import join_hot_keys
from copydesk.operators.ordering import (
    with_row_number,
    scan_in_order,
    exclusive_prefix_sum,
)
from copydesk.sources.scratch import stored


@dataclass(frozen=True)
class MixPlan:
    """A data mixing plan. `origin` wraps the source in a struct to make it a null-safe join key."""

    documents: DataFrame
    sizes: DataFrame
    """`key`, `origin` and `size` of each document."""
    targets: DataFrame
    """`origin`, `source_size`, `weights` and `target` of each source."""
    draws: DataFrame
    """`key`, `epoch` and `position`, with one row for each time a document is sampled."""

    def in_training_order(self) -> DataFrame:
        """Return the sampled documents with all their columns, one row per sample, range-sorted by position."""
        sampled = deduplicate_by_key(self.documents, document_key("source")).join(
            self.draws, "key"
        )
        return sampled.orderBy("position", "key").select("row.*")

    def report(self) -> DataFrame:
        """Return each document's sampled word count (`taken`) and 1-based indices in the training order (`steps`)."""
        numbered = with_row_number(
            self.draws, [F.col("position"), F.col("key")], "step"
        )
        steps_by_key = numbered.groupBy("key").agg(
            F.sort_array(F.collect_list("step")).alias("steps")
        )
        steps = F.coalesce("steps", F.array().cast("array<long>"))
        return join_hot_keys(
            self.sizes.join(steps_by_key, "key", "left"), self.targets, ["origin"]
        ).select(
            "key.doc_id",
            "size",
            "source_size",
            "target",
            (F.size(steps) * F.col("size")).alias("taken"),
            "origin.source",
            steps.alias("steps"),
        )


def plan_mix(
    documents: DataFrame,
    schedules: DataFrame,
    budget_share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> MixPlan:
    """Plan a training run with a budget of `budget_share` times the corpus word count.

    `documents` has `doc_id`, `text` and `source`; `schedules` has `source` and `weights`, one or more non-negative
    numbers. Each source is capped at `max_epochs` times its word count. A capped source's schedule is scaled down, and
    the shortfall is redistributed by weight among the others, up to their own caps. Documents are never split, so a
    source can miss its target by up to half a document. Large sources are distributed across many tasks.

    Null is a valid source. A source without a schedule is not sampled; if it has several, the maximum is used. Null
    and empty texts have size 0 and are never sampled, and long texts are not truncated. Rows are deduplicated on
    `doc_id`, `text` and `source`, and null is a valid id. Ties in position are broken by id. Other columns are passed
    through. Empty input produces an empty mix.
    """
    if budget_share < 0 or max_epochs < 1:
        raise ValueError(
            "The budget cannot be negative, and a mix needs at least one epoch"
        )
    word_count = F.regexp_count(null_to_empty("text"), F.lit(WORD_PATTERN)).cast("long")
    word_counts = documents.select(
        document_key("source").alias("key"), _source_key(), word_count.alias("size")
    )
    sizes = stored(word_counts.distinct())
    targets = _compute_targets(sizes, schedules, budget_share, max_epochs)
    return MixPlan(documents, sizes, targets, _sample_documents(sizes, targets, seed))


def ramp_schedules(
    documents: DataFrame, mean_weights: tuple[float, ...] = (5, 2, 1)
) -> DataFrame:
    """Build linear schedules that start all sources at the same weight and increasingly favour some of them.

    Sources are sorted by code point, nulls last, and assigned a mean weight from `mean_weights` in round-robin order.
    """
    sources = with_row_number(
        documents.select("source").distinct(),
        [F.col("source").asc_nulls_last()],
        "number",
    )
    weight_index = ((F.col("number") - 1) % len(mean_weights)).cast("int")
    mean_weight = F.get(F.lit([float(weight) for weight in mean_weights]), weight_index)
    start_weight = F.lit(float(min(mean_weights)))
    return sources.select(
        "source", F.array(start_weight, 2 * mean_weight - start_weight).alias("weights")
    )


def _source_key() -> Column:
    return F.struct(F.col("source").cast("string").alias("source")).alias("origin")


def _compute_targets(
    sizes: DataFrame, schedules: DataFrame, budget_share: float, max_epochs: int
) -> DataFrame:
    raw = F.max(F.col("weights").cast("array<double>"))
    is_valid = (F.size(raw) > 0) & F.forall(
        raw, lambda weight: (weight >= 0) & (weight < float("inf"))
    )
    error = F.raise_error(
        "A schedule needs one or more finite weights that are not negative"
    )
    weights = F.when(
        is_valid, F.when(F.size(raw) == 1, F.concat(raw, raw)).otherwise(raw)
    ).otherwise(error)
    sources = stored(
        sizes.groupBy("origin")
        .agg(F.sum("size").alias("source_size"))
        .join(
            schedules.groupBy(_source_key()).agg(weights.alias("weights")),
            "origin",
            "left",
        )
        .withColumn("weights", F.coalesce("weights", F.lit([0.0, 0.0])))
        .withColumn("areas", _cumulative_areas(F.col("weights")))
    )

    # Each iteration redistributes the shortfall from capped sources, until no additional source reaches its cap.
    weight = F.element_at("areas", -1)
    cap = max_epochs * F.col("source_size")
    words_per_weight = 0.0
    while True:
        is_capped = weight * words_per_weight >= cap
        remaining_budget = budget_share * F.sum("source_size") - F.sum(
            F.when(is_capped, cap).otherwise(0)
        )
        (new_words_per_weight,) = sources.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, weight)))
        ).first()
        if new_words_per_weight is None or new_words_per_weight <= words_per_weight:
            return sources.withColumn(
                "target", F.least(weight * words_per_weight, cap.cast("double"))
            )
        words_per_weight = new_words_per_weight


def _cumulative_areas(weights: Column) -> Column:
    """Return the cumulative area under a schedule at each breakpoint, using the trapezoidal rule."""
    n_segments = F.size(weights) - 1

    def add_segment(areas: Column, end: Column) -> Column:
        return F.array_append(
            areas, areas[end - 1] + (weights[end - 1] + weights[end]) / 2 / n_segments
        )

    return F.aggregate(F.sequence(F.lit(1), n_segments), F.lit([0.0]), add_segment)


def _inverse_cdf(fraction: Column, weights: Column, areas: Column) -> Column:
    """Return the position where a schedule's cumulative area reaches `fraction` (must be positive) of the total."""
    n_segments = F.size(weights) - 1
    target_area = fraction * areas[n_segments]
    segment = F.size(F.filter(areas, lambda area: area < target_area)) - 1
    remainder = (target_area - areas[segment]) * n_segments
    start = weights[segment]
    slope = weights[segment + 1] - weights[segment]
    # Solve start * x + slope * x^2 / 2 = remainder, using the form that is also valid when the slope is zero.
    offset = (
        2
        * remainder
        / (
            start
            + F.sqrt(F.greatest(start * start + 2 * slope * remainder, F.lit(0.0)))
        )
    )
    return (segment + offset) / n_segments


def _sample_documents(sizes: DataFrame, targets: DataFrame, seed: int) -> DataFrame:
    n_epochs = F.ceil(F.col("target") / F.col("source_size")).cast("int")
    source_epochs = targets.where("target > 0").select(
        "origin", n_epochs.alias("n_epochs")
    )
    candidates = (
        join_hot_keys(sizes.where("size > 0"), source_epochs, ["origin"])
        .withColumn("epoch", F.explode(F.sequence(F.lit(1), "n_epochs")))
        .select(
            "origin",
            "size",
            F.struct("epoch", F.xxhash64(F.lit(seed), "epoch", "key"), "key").alias(
                "turn"
            ),
        )
    )
    with_offsets = scan_in_order(
        candidates, "origin", "turn", words_before=exclusive_prefix_sum(F.col("size"))
    )
    midpoint = F.col("words_before") + F.col("size") / 2
    position = _inverse_cdf(
        midpoint / F.col("target"), F.col("weights"), F.col("areas")
    )
    return (
        join_hot_keys(with_offsets, targets, ["origin"])
        .where(midpoint <= F.col("target"))
        .select("turn.key", "turn.epoch", position.alias("position"))
    )
