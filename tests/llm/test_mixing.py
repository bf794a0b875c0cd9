import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.errors import PySparkException

from copydesk.llm.corpus import WORD_PATTERN
from copydesk.llm.mixing import plan_mix, ramp_schedules
from copydesk.llm.queries import curriculum_mix
from copydesk.session import create_small_dataframe
from tests.compare import (
    assert_rows,
    assert_results_equal,
    collect_sorted_rows,
    run_sql,
)
from tests.llm.corpora import get_query_plan, with_clashing_columns

SOURCED_DOCUMENT_SCHEMA = "doc_id long, text string, source string"
SCHEDULE_SCHEMA = "source string, weights array<double>"


def create_corpus(spark, docs_per_source, n_words=10):
    sources = [
        source for source, count in docs_per_source.items() for _ in range(count)
    ]
    return create_small_dataframe(
        spark,
        [(doc_id, "word\t" * n_words, source) for doc_id, source in enumerate(sources)],
        SOURCED_DOCUMENT_SCHEMA,
    )


def test_excess_is_redistributed_until_no_target_exceeds_its_cap(spark):
    # Weights follow code point order: Z 5, a 2, é 1, null 5. Z is capped immediately, `a` only after redistribution.
    documents = create_corpus(spark, {"a": 7, None: 40, "Z": 1, "é": 52})
    report = plan_mix(documents, ramp_schedules(documents)).report().collect()
    targets = {"Z": 30, "a": 210, "é": 760 / 6, None: 5 * 760 / 6}
    assert {row.source: row.target for row in report} == pytest.approx(targets)
    for source, target in targets.items():
        sampled_sizes = [row.taken for row in report if row.source == source]
        assert abs(sum(sampled_sizes) - target) <= 5
        assert max(sampled_sizes) <= min(min(sampled_sizes) + 10, 30)
    steps = sorted(step for row in report for step in row.steps)
    assert steps == list(range(1, len(steps) + 1))


def test_training_order_follows_cumulative_schedule_weights(spark):
    weights = {"rising": [0.0, 2.0], "level": [1.0], "paused": [2.0, 0.0, 0.0, 4.0]}
    documents = create_corpus(spark, dict.fromkeys([*weights, "unscheduled"], 300))
    mix = plan_mix(
        documents, create_small_dataframe(spark, weights.items(), SCHEDULE_SCHEMA)
    )
    positions = defaultdict(list)
    for source, position in mix.draws.select("key.source", "position").collect():
        positions[source].append(position)
    assert positions.keys() == weights.keys()

    time_grid = (np.arange(10_000) + 0.5) / 10_000
    for source, knots in weights.items():
        expected_counts = (
            400
            * np.cumsum(np.interp(time_grid, np.linspace(0, 1, len(knots)), knots))
            / len(time_grid)
        )
        assert (
            np.abs(
                np.searchsorted(sorted(positions[source]), time_grid) - expected_counts
            ).max()
            < 0.7
        )
    source_order = [row.source for row in mix.in_training_order().collect()]
    assert source_order == [
        source
        for _, source in sorted(
            (p, source) for source in weights for p in positions[source]
        )
    ]


def test_mix_is_independent_of_partitioning_and_uses_no_python_udfs(
    spark, settings, capsys
):
    documents = create_corpus(spark, {"hot": 400, "b": 30, "c": 30})
    baseline = plan_mix(documents, ramp_schedules(documents))
    settings(
        {
            "spark.sql.shuffle.partitions": 9,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )
    assert collect_sorted_rows(
        plan_mix(documents.repartition(5), ramp_schedules(documents)).report()
    ) == collect_sorted_rows(baseline.report())
    plan = get_query_plan(baseline.in_training_order(), capsys)
    assert "rangepartitioning" in plan and not any(
        name in plan for name in ("Python", "Arrow", "Pandas")
    )


def test_texts_are_shuffled_once_for_join_and_once_for_sort(spark, settings, capsys):
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    documents = create_corpus(spark, {"a": 5})
    plan_mix(documents, ramp_schedules(documents)).in_training_order().explain(
        "formatted"
    )
    assert len(re.findall(r"\) Exchange\nInput .*\brow#", capsys.readouterr().out)) == 2


def test_handles_edge_case_rows(spark):
    rows = [
        (None, "a b", None),
        (1, None, None),
        (1, " \n", None),
        (2, "w " * 100_000, None),
        (3, "", "empty"),
    ]
    documents = with_clashing_columns(
        create_small_dataframe(spark, rows * 2, SOURCED_DOCUMENT_SCHEMA)
    )
    mix = plan_mix(documents, ramp_schedules(documents), budget_share=9)
    assert_rows(
        mix.report().select("doc_id", "size", "target", "taken"),
        [
            (None, 2, 300_006.0, 6),
            *[(1, 0, 300_006.0, 0)] * 2,
            (2, 100_000, 300_006.0, 300_000),
            (3, 0, 0.0, 0),
        ],
    )
    mixed = mix.in_training_order()
    assert mixed.columns == documents.columns
    assert Counter(collect_sorted_rows(mixed, "doc_id", "position")) == {
        (None, "position"): 3,
        (2, "position"): 3,
    }


@pytest.mark.parametrize("weights", [[], [1.0, -1.0], [None], None, [float("nan")]])
def test_rejects_invalid_schedule(spark, weights):
    with pytest.raises(PySparkException, match="A schedule needs"):
        plan_mix(
            create_corpus(spark, {"a": 1}),
            create_small_dataframe(spark, [("a", weights)], SCHEDULE_SCHEMA),
        )


def test_curriculum_mix_samples_each_source_within_half_a_document_of_target(
    spark, medium_portal
):
    mix = curriculum_mix(spark, medium_portal).toArrow()
    sizes_sql = f"SELECT doc_id, len(regexp_extract_all(text, '{WORD_PATTERN}')) AS size FROM documents"
    assert_results_equal(
        mix.select(["doc_id", "size"]), run_sql(medium_portal, sizes_sql)
    )
    source_stats = (
        mix.group_by(["source", "target"])
        .aggregate([("taken", "sum"), ("size", "max")])
        .to_pylist()
    )
    assert sum(stats["target"] for stats in source_stats) == pytest.approx(
        sum(mix["size"].to_pylist())
    )
    assert all(
        abs(stats["taken_sum"] - stats["target"]) <= stats["size_max"] / 2
        for stats in source_stats
    )
