import pytest

from copydesk.cli import main
from copydesk.plans.delivery import VisibleDaysTable, visibility_log
from copydesk.sources.schemas import SCHEMAS
from copydesk.sources.tables import register_sources
from tests.compare import collect_sorted_rows


@pytest.fixture
def run(spark, example_portal, messy_portal, store):
    def run_command(command):
        return main(
            command.format(
                example=example_portal, messy=messy_portal, store=store.root
            ).split(),
            spark,
        )

    return run_command


def test_report_from_catalog_tables_then_copy_history_and_rebuild_dashboards(
    spark, run, example_portal, capsys
):
    table_names = register_sources(spark, example_portal, "portal", SCHEMAS)
    table_options = " ".join(
        f"--table {name}={qualified_name}"
        for name, qualified_name in table_names.items()
    )
    threshold_options = "--min-categories 1 --min-criteria 1"
    assert (
        run(
            f"report {table_options} --store {{store}} --database desk --as-of 2024-02-20 {threshold_options}"
        )
        == 0
    )
    assert ("PAID", 0.563) in collect_sorted_rows(
        spark.table("desk.score_dashboard_monthly"), "inv_category", "mean_score"
    )

    assert [
        run("copy-history scores before_repair --store {store}") for _ in range(2)
    ] == [0, 1]
    assert run("dashboards --store {store} --database desk") == 0
    capsys.readouterr()
    assert run("superseded --store {store}") == 0
    assert [line.split("/")[-2] for line in capsys.readouterr().out.split()] == [
        "rate_dashboard_monthly",
        "score_dashboard_monthly",
    ]


def test_report_fails_below_default_row_count_thresholds(run, caplog):
    assert run("report --sources {example} --store {store} --as-of 2024-02-01") == 1
    assert (
        "category_detected_monthly has 8 rows, but needs at least 100000" in caplog.text
    )


def test_log_append_and_compaction_are_idempotent(run, store):
    append_template = (
        "append-log {} {{example}}/article_visibility.parquet --store {{store}}"
    )
    for command in (
        append_template.format("monday"),
        append_template.format("tuesday"),
        "compact-log --store {store}",
    ) * 2:
        assert run(command) == 0
    assert visibility_log(store).read().count() == 24
    assert {len(folders) for folders in visibility_log(store).folders().values()} == {1}


def test_intake_reports_sources_by_day(run, capsys):
    assert run("intake --sources {example}") == 0
    assert "2023-11-30|loaded" in capsys.readouterr().out


def test_backfill_and_rollback(run, store):
    options = "--grain week --days 2024-01-01 2024-01-14 --stamp 2024-02-01T12:00 --min-categories 0 --min-criteria 0"
    assert run("backfill --sources {example} --store {store} " + options) == 0
    assert set(
        collect_sorted_rows(store.table("rate_dashboard_weekly").read(), "period_id")
    ) == {(202401,), (202402,)}
    assert run("withdraw --store {store} --grain week --stamp 2024-02-01T12:00") == 0
    assert store.table("rate_dashboard_weekly").read().isEmpty()


def test_ready_fails_until_every_day_is_loaded(run):
    assert run("ready --sources {example} --days 2024-01-31 2024-02-01") == 0
    assert run("ready --sources {example} --days 2024-01-31 2024-02-02") == 1


def test_ready_fails_beyond_calendar_range(run):
    assert run("ready --sources {example} --as-of 2031-01-01") == 1


def test_build_overwrites_single_intermediate_table(run, store):
    assert (
        run(
            "build duplicates --sources {example} --store {store} --grain week --as-of 2024-01-15"
        )
        == 0
    )
    assert collect_sorted_rows(
        store.table("duplicate_groups_weekly").read(), "dup_check"
    ) == [("BobBeta",)]


def test_generated_calendar_can_override_source_calendar(run, store):
    assert run("query build_calendar --sources {messy} --store {store}") == 0
    command = "build duplicates --sources {messy} --store {store} --days 2024-12-31 2024-12-31"
    assert run(command) == 0
    assert store.table("duplicate_groups_monthly").read().isEmpty()
    assert run(f"{command} --from-store dim_day") == 0
    assert not store.table("duplicate_groups_monthly").read().isEmpty()


def test_gate_command_enforces_min_row_count(spark, run):
    spark.range(5).createOrReplaceTempView("five_rows")
    assert [run("gate five_rows --min-rows 5"), run("gate five_rows")] == [0, 1]


def test_load_delivery(run, store):
    assert run("load-delivery --sources {messy} --store {store} --strict") == 1
    assert VisibleDaysTable(store).read().isEmpty()
    assert run("load-delivery --sources {messy} --store {store}") == 0
    assert not VisibleDaysTable(store).read().isEmpty()


def test_query_accepts_custom_date_range_and_writes_output(spark, run, store):
    assert (
        run(
            "query visible_articles --sources {example} --days 2024-02-01 2024-02-29 --output {store}/out"
        )
        == 0
    )
    assert collect_sorted_rows(spark.read.parquet(store.path("out"))) == [(4,), (8,)]
    assert (
        run("query version_flags --sources {example} --days 2024-02-01 2024-02-29") == 1
    )
