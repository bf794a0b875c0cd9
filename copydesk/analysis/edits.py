"""Version history analysis: validity intervals, the effect of edits on criteria, and compaction of no-op edits."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from copydesk.functions.criteria import VERSION_CRITERIA, unpivot_criteria
from copydesk.functions.dates import hours_between
from copydesk.functions.text import fingerprint
from copydesk.operators.joins import definite_non_matches, likely_matches, union_all
from copydesk.operators.ordering import (
    lead_scan,
    previous,
    scan_in_order,
    exclusive_prefix_sum,
    values_at_ranks,
)
from copydesk.operators.versions import (
    VERSION_KEY,
    filter_dated_versions,
    is_visible,
    get_state_changes,
    extract_version_facts,
    get_visible_states,
    filter_visible_versions,
)
from copydesk.session import materialize, create_small_dataframe
from copydesk.sources.scratch import stored


def version_intervals(versions: DataFrame) -> DataFrame:
    """Build a half-open validity interval per article and edit timestamp. The latest has a null `valid_to`."""
    edit_times = (
        filter_dated_versions(versions)
        .groupBy("id", F.col("updated_at").alias("valid_from"))
        .agg(F.count("*").alias("n_rows"), F.bool_or(is_visible()).alias("is_visible"))
    )
    scans = {
        "valid_to": lead_scan(F.col("valid_from")),
        "n_before": exclusive_prefix_sum(F.lit(1)),
    }
    return scan_in_order(edit_times, "id", "valid_from", **scans).select(
        "id",
        "valid_from",
        "valid_to",
        (F.col("n_before") + 1).alias("version_no"),
        "n_rows",
        "is_visible",
    )


def edit_effects(versions: DataFrame) -> DataFrame:
    """Count the visible edits that fixed or broke each version criterion, by month."""
    deltas = get_state_changes(get_visible_states(versions)).select(
        F.trunc(F.to_date("updated_at"), "month").alias("edit_month"),
        unpivot_criteria(
            lambda name: {"step": F.col(name) - F.col("before")[name]}, VERSION_CRITERIA
        ),
    )
    return deltas.groupBy("edit_month", "criterion").agg(
        F.count("*").alias("n_edits"),
        F.count_if(F.col("step") > 0).alias("n_fixed"),
        F.count_if(F.col("step") < 0).alias("n_broken"),
    )


def criteria_regressions(states: DataFrame) -> DataFrame:
    """Return a row for each version criterion that a state fails and its previous state passed."""
    transitions = get_state_changes(states).select(
        "id",
        "updated_at",
        unpivot_criteria(
            lambda name: {"is_broken": F.col(name) < F.col("before")[name]},
            VERSION_CRITERIA,
        ),
        F.col("before.updated_at").alias("previous_updated_at"),
    )
    return transitions.where("is_broken").drop("is_broken")


def time_to_fix(versions: DataFrame) -> DataFrame:
    """Count articles published failing each version criterion and those later fixed, with median and p90 fix times."""
    first_times = (
        extract_version_facts(filter_visible_versions(versions))
        .groupBy("id")
        .agg(
            F.min("updated_at").alias("live_at"),
            *[
                F.min(F.when(F.col(name) == 1, F.col("updated_at"))).alias(name)
                for name in VERSION_CRITERIA
            ],
        )
    )
    failures = materialize(
        first_times.select(
            "live_at",
            unpivot_criteria(lambda name: {"met_at": F.col(name)}, VERSION_CRITERIA),
        )
        .where(~F.col("met_at").eqNullSafe(F.col("live_at")))
        .select(
            "criterion", hours_between(F.col("live_at"), F.col("met_at")).alias("hours")
        )
    )
    # The DataFrames below have at most one row per criterion.
    counts = failures.groupBy("criterion").agg(
        F.count("*").alias("n_failing"), F.count("hours").alias("n_fixed")
    )
    percentiles = values_at_ranks(
        failures,
        "criterion",
        "hours",
        median_hours=lambda n: F.ceil(n / 2),
        p90_hours=lambda n: F.ceil(n * 9 / 10),
    )
    return (
        create_small_dataframe(
            versions.sparkSession,
            [[name] for name in VERSION_CRITERIA],
            "criterion STRING",
        )
        .join(F.broadcast(counts), "criterion", "left")
        .fillna(0)
        .join(F.broadcast(percentiles), "criterion", "left")
    )


def _payload_hash(versions: DataFrame) -> Column:
    """Hash all version columns, including the article id, except `updated_at` and `loaded_at`."""
    return fingerprint(
        [
            field
            for field in versions.schema
            if field.name not in ("updated_at", "loaded_at")
        ]
    )


def _compaction_candidates(versions: DataFrame) -> DataFrame:
    """Return the (`id`, `updated_at`) keys, including nulls, that have multiple rows or are no-op edits (`is_idle`).

    An edit is a no-op if its payload matches the previous edit's and neither timestamp has conflicting payloads.
    """
    has_multiple = (F.count("*") > 1).alias("has_several")
    edits = (
        filter_dated_versions(versions)
        .select("id", "updated_at", _payload_hash(versions).alias("payload"))
        .groupBy("id", "updated_at")
        .agg(
            F.min("payload").alias("payload"),
            (F.min("payload") != F.max("payload")).alias("is_tied"),
            has_multiple,
        )
    )
    state = F.struct("payload", "is_tied")
    edits_with_previous = scan_in_order(
        edits, "id", "updated_at", before=previous(state)
    )
    dated = edits_with_previous.withColumn(
        "is_idle", ~F.col("is_tied") & (state == F.col("before"))
    )
    undated = (
        versions.where(F.col("updated_at").isNull())
        .groupBy(*VERSION_KEY)
        .agg(has_multiple)
    )
    return (
        union_all([dated, undated])
        .where("has_several OR is_idle")
        .select(*VERSION_KEY, "is_idle")
    )


def compact_versions(versions: DataFrame) -> DataFrame:
    """Remove duplicate rows and no-op edits from the version history without changing scores.

    Candidate keys are found on a narrow projection of payload hashes, so article bodies are hashed once. Only rows
    that pass a Bloom filter on those keys are shuffled. That single shuffle drops no-op edits and deduplicates
    redelivered rows, keeping the earliest `loaded_at`. All other rows keep their input partition and order.
    """
    candidate_keys = stored(_compaction_candidates(versions))
    candidates = likely_matches(versions, candidate_keys, VERSION_KEY)
    without_noops = candidates.join(
        candidate_keys.where("is_idle"), list(VERSION_KEY), "left_anti"
    )
    deduplicated = without_noops.groupBy(*versions.drop("loaded_at").columns).agg(
        F.min("loaded_at").alias("loaded_at")
    )
    return definite_non_matches(versions, candidate_keys, VERSION_KEY).unionByName(
        deduplicated
    )


def compaction_summary(versions: DataFrame, compacted: DataFrame) -> DataFrame:
    """Return each article's row counts before and after compaction, and its retained content length in code points."""
    before = versions.select("id", F.lit(1).alias("rows_before"))
    after = compacted.select(
        "id",
        F.lit(1).alias("rows_kept"),
        F.length("content").alias("content_chars_kept"),
    )
    combined = union_all([before, after])
    return combined.groupBy("id").agg(
        *[F.zeroifnull(F.sum(name)).alias(name) for name in combined.columns[1:]]
    )
