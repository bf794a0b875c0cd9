"""Command-line interface for running jobs from a scheduler. Failed jobs exit with status 1."""

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields, replace
from datetime import date, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from copydesk.analysis.intake import summarize_source_intake
from copydesk.periods import Grain, Span
from copydesk.plans.backfill import Backfill
from copydesk.plans.delivery import (
    MalformedDayError,
    VisibleDaysTable,
    validate_delivery,
    visibility_log,
)
from copydesk.plans.export import export_dashboards
from copydesk.plans.gates import (
    DEFAULT_MIN_ROWS,
    GateError,
    GateMinimums,
    require_rows,
    require_warehouse_rows,
)
from copydesk.plans.publishing import (
    RATES,
    SCORES,
    Publication,
    TableExistsError,
    refresh_dashboards,
    withdraw_run,
)
from copydesk.plans.report_run import report_unloaded_days, run_report
from copydesk.plans.working_tables import WorkingTables, preview
from copydesk.queries.index import discover_queries
from copydesk.session import build_session
from copydesk.sources.conforming import SourceError, read_source
from copydesk.sources.schemas import SCHEMAS
from copydesk.sources.store import Store
from copydesk.sources.tables import Sources
from copydesk.sources.warehouse import IncompleteImportError, Warehouse, import_table

log = logging.getLogger(__name__)

WORKING_TABLES = {
    "categories": WorkingTables.replace_categories,
    "duplicates": WorkingTables.replace_duplicates,
    "criteria": WorkingTables.replace_criteria,
}
RUN_OPTIONS = ("sources", "store", "grain", "dates", "gates")
REPORTS = {"rates": RATES, "scores": SCORES}


class CommandError(Exception):
    """Raised when a command cannot proceed."""


HANDLED_ERRORS = (
    CommandError,
    GateError,
    IncompleteImportError,
    MalformedDayError,
    SourceError,
    TableExistsError,
)


def _parse_key_value(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key.strip(), value.strip()


def _load_sources(spark: SparkSession, args: Namespace) -> Sources:
    sources = (
        Sources.from_folder(spark, args.sources)
        if args.sources
        else Sources.from_catalog(spark, dict(args.table))
    )
    overrides = {
        name: _get_store(spark, args).table(name).read()
        for name in getattr(args, "from_store", [])
    }
    return sources.with_tables(**overrides)


def _get_store(spark: SparkSession, args: Namespace) -> Store:
    return Store(spark, args.store, args.database)


def _get_warehouse(args: Namespace) -> Warehouse:
    if not args.url:
        raise CommandError("The warehouse's JDBC address must be given with --url")
    lines = args.properties.read_text().splitlines() if args.properties else []
    return Warehouse(
        args.url, dict(_parse_key_value(line) for line in lines if line.strip())
    )


def _get_span(args: Namespace) -> Span:
    return (
        Span(args.grain, *args.days)
        if args.days
        else Span.previous(args.grain, args.as_of)
    )


def _get_gate_minimums(args: Namespace) -> GateMinimums:
    return GateMinimums(args.min_categories, args.min_duplicates, args.min_criteria)


def _check_ready(spark: SparkSession, args: Namespace) -> None:
    """Fail unless the visibility log has rows for every day; a scheduler can poll this before a report."""
    if report_unloaded_days(_load_sources(spark, args), _get_span(args)):
        raise CommandError("The upstream load is not complete")


def _run_report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Evaluate articles for the previous period or a given date range, and publish their rates and scores."""
    return run_report(
        _load_sources(spark, args),
        _get_store(spark, args),
        _get_span(args),
        _get_gate_minimums(args),
    ).dashboards


def _backfill(spark: SparkSession, args: Namespace) -> DataFrame:
    """Backfill reports one period at a time. Rerunning with the same audit timestamp skips completed work."""
    return Backfill(
        _load_sources(spark, args),
        _get_store(spark, args),
        _get_span(args),
        args.stamp,
        _get_gate_minimums(args),
    ).run()


def _build_working_table(spark: SparkSession, args: Namespace) -> DataFrame:
    """Rebuild a working table and its dependencies without publishing."""
    return WORKING_TABLES[args.which](
        WorkingTables(
            _load_sources(spark, args), _get_store(spark, args), _get_span(args)
        )
    )


def _rebuild_dashboards(spark: SparkSession, args: Namespace) -> DataFrame:
    """Rebuild both dashboard tables from the history tables."""
    return refresh_dashboards(_get_store(spark, args), args.grain)


def _backup_history(spark: SparkSession, args: Namespace) -> None:
    """Back up a history table under a new name."""
    Publication(_get_store(spark, args), REPORTS[args.which], args.grain).copy_history(
        args.name
    )


def _rollback_run(spark: SparkSession, args: Namespace) -> None:
    """Roll back a run: back up both history tables, remove the run's rows and rebuild the dashboards."""
    withdraw_run(_get_store(spark, args), args.grain, args.stamp)


def _export(spark: SparkSession, args: Namespace) -> None:
    """Overwrite both dashboard tables in an SQL warehouse, and fail if any rows are missing."""
    warehouse = _get_warehouse(args)
    tables = {RATES: args.rates_table, SCORES: args.scores_table}
    for table, n_exported in export_dashboards(
        _get_store(spark, args), args.grain, warehouse, tables
    ).items():
        require_warehouse_rows(spark, warehouse, table, n_exported)


def _check_row_count(spark: SparkSession, args: Namespace) -> None:
    """Fail if a catalog table (or an SQL warehouse table, with --url) is below the minimum row count."""
    if args.url:
        require_warehouse_rows(spark, _get_warehouse(args), args.name, args.min_rows)
    else:
        require_rows(spark.table(args.name), args.name, args.min_rows)


def _summarize_intake(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load and cast the sources as a report would, and show each one's daily row counts or missing column."""
    return summarize_source_intake(_load_sources(spark, args))


def _append_log(spark: SparkSession, args: Namespace) -> None:
    """Append Parquet files to the stored visibility log as a named increment, skipping names already applied."""
    visibility_log(_get_store(spark, args)).append(
        read_source(spark, "article_visibility", args.path), args.name
    )


def _compact_log(spark: SparkSession, args: Namespace) -> None:
    """Compact the stored visibility log's files for each day that spans multiple increments."""
    log.info(
        "Compacted %d days", len(visibility_log(_get_store(spark, args)).compact())
    )


def _load_delivery(spark: SparkSession, args: Namespace) -> DataFrame:
    """Validate the raw visibility delivery, merge the valid rows and show the quarantined rows."""
    sources = _load_sources(spark, args)
    store = _get_store(spark, args)
    valid_df, quarantined_df = validate_delivery(
        sources.visibility_delivery, sources.dim_day, store, args.strict
    )
    VisibleDaysTable(store).insert_absent(valid_df)
    return quarantined_df


def _import_table(spark: SparkSession, args: Namespace) -> DataFrame:
    """Import a source table from an SQL warehouse, and check its row count."""
    store = _get_store(spark, args)
    return import_table(
        _get_warehouse(args),
        args.warehouse_table,
        store,
        args.name,
        args.slice_by,
        args.slices,
    )


def _list_superseded(spark: SparkSession, args: Namespace) -> None:
    """List store folders that are no longer referenced by any table. Nothing is deleted."""
    for folder in _get_store(spark, args).superseded_folders():
        print(folder)


def _run_query(spark: SparkSession, args: Namespace) -> DataFrame | None:
    """Run a predefined query, and show or save its result."""
    query = discover_queries()[args.name]
    parameters = inspect.signature(query).parameters
    kwargs = {
        name: value
        for name, value in {"span": args.days, "store_dir": args.store}.items()
        if value
    }
    if not kwargs.keys() <= parameters.keys():
        raise CommandError(
            f"{args.name} takes no {' and no '.join(sorted(kwargs.keys() - parameters.keys()))}"
        )
    if args.days:
        kwargs["span"] = replace(
            parameters["span"].default, start=args.days[0], end=args.days[1]
        )
    result = query(spark, args.sources, **kwargs)
    if args.output:
        result.write.parquet(args.output)
        return None
    return result


def _shared_options() -> dict[str, ArgumentParser]:
    options = {
        name: ArgumentParser(add_help=False) for name in (*RUN_OPTIONS, "warehouse")
    }

    source_group = options["sources"].add_mutually_exclusive_group()
    source_group.add_argument(
        "--sources",
        metavar="FOLDER",
        help="folder of Parquet tables (default: the catalog)",
    )
    source_group.add_argument(
        "--table",
        type=_parse_key_value,
        action="append",
        default=[],
        metavar="NAME=DB.TABLE",
        help="catalog name of a source",
    )
    options["store"].add_argument(
        "--store",
        required=True,
        metavar="FOLDER",
        help="where the job's tables are kept",
    )
    options["store"].add_argument(
        "--database", help="catalog database for the tables that others read"
    )
    options["store"].add_argument(
        "--from-store",
        nargs="+",
        default=[],
        metavar="NAME",
        help="sources imported into, or generated in, the store",
    )
    options["grain"].add_argument(
        "--grain", type=Grain, choices=list(Grain), default=Grain.MONTH
    )

    date_group = options["dates"].add_mutually_exclusive_group()
    date_group.add_argument(
        "--as-of",
        type=date.fromisoformat,
        help="cover the period before this day (default: today)",
    )
    date_group.add_argument(
        "--days",
        type=date.fromisoformat,
        nargs=2,
        metavar=("START", "END"),
        help="both included",
    )
    for gate in fields(GateMinimums):
        options["gates"].add_argument(
            f"--min-{gate.name}",
            type=int,
            default=gate.default,
            help="default: %(default)s",
        )

    options["warehouse"].add_argument("--url", help="JDBC address")
    options["warehouse"].add_argument(
        "--properties",
        type=Path,
        metavar="FILE",
        help="lines of NAME=VALUE, such as user and password",
    )
    return options


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="copydesk", description="Measure and publish how complete articles are."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    shared_options = _shared_options()

    def add_command(name: str, handler: Callable, *options: str) -> ArgumentParser:
        parents = [shared_options[option] for option in options]
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, parents=parents
        )
        subparser.set_defaults(run=handler)
        return subparser

    add_command("ready", _check_ready, "sources", "grain", "dates")
    add_command("intake", _summarize_intake, "sources")
    add_command("report", _run_report, *RUN_OPTIONS)
    backfill_parser = add_command("backfill", _backfill, *RUN_OPTIONS)
    backfill_parser.add_argument(
        "--stamp",
        type=datetime.fromisoformat,
        required=True,
        help="audit stamp, in UTC",
    )
    add_command(
        "build", _build_working_table, "sources", "store", "grain", "dates"
    ).add_argument("which", choices=WORKING_TABLES)
    add_command("dashboards", _rebuild_dashboards, "store", "grain")

    copy_parser = add_command("copy-history", _backup_history, "store", "grain")
    copy_parser.add_argument("which", choices=REPORTS)
    copy_parser.add_argument("name")

    withdraw_parser = add_command("withdraw", _rollback_run, "store", "grain")
    withdraw_parser.add_argument(
        "--stamp",
        type=datetime.fromisoformat,
        required=True,
        help="audit stamp of the run",
    )

    export_parser = add_command("export", _export, "store", "grain", "warehouse")
    export_parser.add_argument("--rates-table", required=True)
    export_parser.add_argument("--scores-table", required=True)

    append_parser = add_command("append-log", _append_log, "store")
    append_parser.add_argument("name")
    append_parser.add_argument("path", metavar="FOLDER")
    add_command("compact-log", _compact_log, "store")

    gate_parser = add_command("gate", _check_row_count, "warehouse")
    gate_parser.add_argument("name")
    gate_parser.add_argument("--min-rows", type=int, default=DEFAULT_MIN_ROWS)

    delivery_parser = add_command("load-delivery", _load_delivery, "sources", "store")
    delivery_parser.add_argument(
        "--strict",
        action="store_true",
        help="fail on a malformed day, and write nothing",
    )

    import_parser = add_command("import-table", _import_table, "store", "warehouse")
    import_parser.add_argument(
        "name", choices=SCHEMAS, metavar="NAME", help="the source table that it is"
    )
    import_parser.add_argument("--warehouse-table", required=True)
    import_parser.add_argument(
        "--slice-by",
        required=True,
        metavar="COLUMN",
        help="whole-number column to read in ranges",
    )
    import_parser.add_argument("--slices", type=int, default=8)

    add_command("superseded", _list_superseded, "store")

    query_parser = add_command("query", _run_query)
    query_parser.add_argument(
        "name",
        choices=sorted(discover_queries()),
        metavar="NAME",
        help="one of: %(choices)s",
    )
    query_parser.add_argument("--sources", required=True, metavar="FOLDER")
    query_parser.add_argument(
        "--days", type=date.fromisoformat, nargs=2, metavar=("START", "END")
    )
    query_parser.add_argument(
        "--store", metavar="FOLDER", help="where a query that keeps tables keeps them"
    )
    query_parser.add_argument(
        "--output",
        metavar="FOLDER",
        help="new folder to which the result is written as Parquet",
    )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command, preview its result if it has one, and return the exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        result = args.run(spark or build_session(), args)
    except HANDLED_ERRORS as error:
        log.error("%s", error)
        return 1
    if result is not None:
        preview(result)
    return 0
