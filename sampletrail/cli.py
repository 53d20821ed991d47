"""Load, build, test and query the sample attribution warehouse."""

from __future__ import annotations

import inspect
import json
import logging
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path
from typing import Any, get_type_hints

from pyspark.sql import DataFrame, SparkSession

from sampletrail.audits import (
    attribution,
    constraints,
    deliveries,
    identities,
    lookups,
    marts,
)
from sampletrail.learning import (
    creator_segments,
    product_tagger,
    sample_uplift,
    shipment_yield,
    view_forecast,
)
from sampletrail.learning.splits import TimeSplit
from sampletrail.models.options import Options
from sampletrail.plans import catalog, loads, migrations, repairs, runs, views
from sampletrail.plans.builds import Scope
from sampletrail.plans.graph import open_models
from sampletrail.plans.warehouse import PUBLISHED_TABLES, Layout, Warehouse
from sampletrail.reports import estimates, performance, samples
from sampletrail.schemas import LOOKUP_COLUMNS, SOURCE_COLUMNS
from sampletrail.session import build_session
from sampletrail.sources.sheets import read_csv
from sampletrail.sources.systems import ExportFolder, Source, databases
from sampletrail.streaming import jobs
from sampletrail.streaming.feeds import Feed

log = logging.getLogger(__name__)

_QUERY_MODULES = (
    views,
    *(attribution, constraints, deliveries, identities, lookups, marts),
    *(estimates, performance, samples),
    *(creator_segments, product_tagger, sample_uplift, shipment_yield, view_forecast),
)

# A query is any public function in these modules that takes a SparkSession and a data directory.
QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in _QUERY_MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__
    and not name.startswith("_")
    and "spark" in inspect.signature(function).parameters
}

# Parsers for query option values, keyed by the parameter's type annotation.
_OPTION_PARSERS: dict[Any, Callable[[str], Any]] = {
    str | None: str,
    int: int,
    bool: lambda text: bool(("false", "true").index(text.lower())),
    date: date.fromisoformat,
    date | None: date.fromisoformat,
    Sequence[int]: lambda text: [int(number) for number in text.split(",")],
    TimeSplit: lambda text: TimeSplit(
        *(date.fromisoformat(day) for day in text.split(",", 1))
    ),
}

_STANDALONE_STREAMS = {
    "snapshots": jobs.ingest_snapshots,
    "name-map": jobs.keep_name_map,
    "weekly-totals": jobs.keep_weekly_totals,
}
_STREAMS_WITH_LOOKUPS = {
    "intervals": jobs.keep_intervals,
    "attributed-totals": jobs.keep_attributed_totals,
    "video-mart": jobs.keep_video_mart,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 1 if the job or a data test failed, 2 for invalid arguments."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("sampletrail").setLevel(logging.INFO)
    try:
        return args.command(build_session("sampletrail"), args) or 0
    except ValueError as error:
        log.error("%s", error)
        return 2
    except (runs.StepFailed, loads.RowCountMismatch, FileNotFoundError):
        log.exception("the command failed")
        return 1


def _load(spark: SparkSession, args: Namespace) -> None:
    """Load source tables into the raw layer."""
    window = loads.resolve_snapshot_window(
        args.date_from, args.date_to, args.days, args.as_of
    )
    loads.load_raw(
        _get_warehouse(spark, args),
        _get_source(spark, args),
        args.tables,
        window,
        args.chunk_days,
    )


def _counts(spark: SparkSession, args: Namespace) -> int:
    """Compare row counts between the sources and the raw layer; a mismatch fails the command."""
    window = loads.resolve_snapshot_window(
        args.date_from, args.date_to, args.days, args.as_of
    )
    counts = loads.compare_row_counts(
        _get_warehouse(spark, args), _get_source(spark, args), window
    ).collect()
    for table, source_rows, landed_rows in counts:
        print(f"{table}: {source_rows} at the source, {landed_rows} landed")
    return int(any(row.source_rows != row.landed_rows for row in counts))


def _load_sheet(spark: SparkSession, args: Namespace) -> None:
    """Load a manually maintained lookup table from CSV."""
    loads.load_lookup_csv(_get_warehouse(spark, args), args.table, args.path)


def _build(spark: SparkSession, args: Namespace) -> None:
    """Build published tables from the current raw layer without reloading it."""
    scope = Scope(args.as_of, args.days, args.months, args.full_refresh)
    runs.run_build(
        _get_warehouse(spark, args),
        scope,
        args.tables,
        _get_model_options(args),
        args.stop_on_test_error,
    )


def _rebuild(spark: SparkSession, args: Namespace) -> None:
    """Run the weekly full refresh: reload all sources and rebuild every table."""
    warehouse = _get_warehouse(spark, args)
    source = _get_source(spark, args)
    runs.run_full_rebuild(
        warehouse,
        source,
        args.chunk_days,
        _get_model_options(args),
        args.stop_on_test_error,
    )


def _daily(spark: SparkSession, args: Namespace) -> None:
    """Run the daily incremental job: reload the most recent days and update every table."""
    warehouse = _get_warehouse(spark, args)
    source = _get_source(spark, args)
    settings = {
        "tables": args.tables,
        "extra_columns": _get_extra_columns(args),
        "options": _get_model_options(args),
    }
    runs.run_daily(
        warehouse,
        source,
        args.as_of,
        args.days,
        args.months,
        **settings,
        stop_on_test_error=args.stop_on_test_error,
    )


def _publish(spark: SparkSession, args: Namespace) -> None:
    """Register the published tables under stable names in the SQL catalog; later runs keep them up to date."""
    catalog.publish(_get_warehouse(spark, args), args.schema)


def _repair(spark: SparkSession, args: Namespace) -> None:
    """Backfill shipment log changes across the full history of the marts, rewriting only the affected data."""
    changes_df = repairs.repair_attribution(
        _get_warehouse(spark, args), _get_source(spark, args)
    )
    for row in (
        changes_df.filter("rows_removed + rows_added > 0")
        .orderBy("table_name", "thang")
        .collect()
    ):
        print(
            f"{row.table_name} {row.thang}: {row.rows_removed} rows removed, {row.rows_added} added"
        )


def _migrate(spark: SparkSession, args: Namespace) -> None:
    """Change column types or drop columns in stored marts, preserving their rows."""
    migrations.migrate_columns(
        _get_warehouse(spark, args), args.tables, dict(args.retype), args.drop
    )


def _test(spark: SparkSession, args: Namespace) -> int:
    """Run the data tests; errors fail the command and warnings do not."""
    results = constraints.model_tests(spark, args.data_dir).collect()
    for test in results:
        print(
            f"{test.status:5} {test.test_name} {test.model}.{test.column_name}: {test.failures}"
        )
    return int(any(test.status == "error" for test in results))


def _query(spark: SparkSession, args: Namespace) -> None:
    """Preview or save the output of a view, audit, report or ML model."""
    query = QUERIES[args.name]
    option_parsers = _get_query_option_parsers(QUERIES[args.name])
    if unknown_options := [
        name for name, _ in args.option if name not in option_parsers
    ]:
        raise ValueError(
            f"{args.name} has no options {unknown_options}; it has {list(option_parsers)}"
        )
    options = {name: option_parsers[name](text) for name, text in args.option}
    if args.exports or args.databases:
        if "source" not in inspect.signature(query).parameters:
            raise ValueError(f"{args.name} reads no source")
        options["source"] = _get_source(spark, args)
    result_df = query(spark, args.data_dir, **options)
    if args.out:
        result_df.write.parquet(args.out)
    else:
        result_df.show(truncate=40)


def _compare_export(spark: SparkSession, args: Namespace) -> None:
    """Compare the wide mart with a CSV export from the reporting tool."""
    export_df = read_csv(spark, args.path, args.columns)
    diff_df = marts.compare_with_export(
        open_models(spark, args.data_dir).wide_mart, export_df
    )
    diff_df.show(len(args.columns), truncate=False)


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update a table from new files in an input directory."""
    feed = Feed(args.feed, args.files_per_batch)
    layout = _get_layout(args)
    if args.job in _STANDALONE_STREAMS:
        _STANDALONE_STREAMS[args.job](spark, feed, args.table, layout)
    elif args.lookups:
        _STREAMS_WITH_LOOKUPS[args.job](
            open_models(spark, args.lookups), feed, args.table, layout
        )
    else:
        raise ValueError(f"the job {args.job} needs --lookups")


def _unused(spark: SparkSession, args: Namespace) -> None:
    """List the directories that are no longer referenced by any table."""
    for folder in _get_warehouse(spark, args).unused_folders():
        print(folder)


def _get_layout(args: Namespace) -> Layout:
    return (
        Layout()
        if args.history_gib is None
        else Layout.for_size(args.history_gib * 1024**3)
    )


def _get_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    return Warehouse(spark, args.warehouse, _get_layout(args))


def _get_source(spark: SparkSession, args: Namespace) -> Source:
    if args.exports:
        source = ExportFolder(spark, args.exports)
    else:
        source = databases(
            spark, json.loads(Path(args.databases).read_text(encoding="utf-8"))
        )
    return source.with_columns(_get_extra_columns(args))


def _get_extra_columns(args: Namespace) -> dict[str, list[str]]:
    return {
        table: [
            column
            for column_table, column in args.extra_column
            if column_table == table
        ]
        for table, _ in args.extra_column
    }


def _get_query_option_parsers(query: Callable) -> dict[str, Callable[[str], Any]]:
    return {
        name: _OPTION_PARSERS[hint]
        for name, hint in get_type_hints(query).items()
        if hint in _OPTION_PARSERS
    }


def _get_model_options(args: Namespace) -> Options:
    return Options(args.strict, dict(args.handle_fix), args.product_level_sheet)


def _build_parser() -> ArgumentParser:
    (
        layout_args,
        source_args,
        optional_source_args,
        date_args,
        model_args,
        data_dir_args,
    ) = (ArgumentParser(add_help=False) for _ in range(6))
    layout_args.add_argument(
        "--history-gib",
        type=int,
        help="size of all snapshots; less gives fewer folders",
    )
    warehouse_args = ArgumentParser(add_help=False, parents=[layout_args])
    warehouse_args.add_argument(
        "--warehouse", required=True, help="the warehouse's folder"
    )
    for parent in (source_args, optional_source_args):
        source_group = parent.add_mutually_exclusive_group(
            required=parent is source_args
        )
        source_group.add_argument(
            "--exports", help="a folder with one Parquet export per table"
        )
        source_group.add_argument(
            "--databases", help="a JSON file that describes JDBC sources"
        )
        parent.add_argument(
            "--extra-column",
            nargs=2,
            action="append",
            default=[],
            metavar=("TABLE", "COLUMN"),
        )
    date_args.add_argument(
        "--as-of", type=date.fromisoformat, default=date.today(), help="default: today"
    )
    model_args.add_argument(
        "--strict", action="store_true", help="fail on unreadable dates and numbers"
    )
    model_args.add_argument(
        "--stop-on-test-error",
        action="store_true",
        help="build nothing after a failed data test",
    )
    model_args.add_argument(
        "--handle-fix", nargs=2, action="append", default=[], metavar=("WRONG", "RIGHT")
    )
    model_args.add_argument(
        "--product-level-sheet", default=Options().product_level_sheet, metavar="WORD"
    )
    data_dir_args.add_argument(
        "data_dir", help="a built warehouse or a folder of exports"
    )

    parser = ArgumentParser(prog="sampletrail", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable, *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        return subparser

    load_parser = add_command("load", _load, warehouse_args, source_args, date_args)
    load_parser.add_argument(
        "--tables", nargs="+", choices=SOURCE_COLUMNS, default=list(SOURCE_COLUMNS)
    )
    load_parser.add_argument(
        "--chunk-days", type=int, help="commit the snapshots this many days at a time"
    )
    for range_parser in (
        load_parser,
        add_command("counts", _counts, warehouse_args, source_args, date_args),
    ):
        range_parser.add_argument(
            "--from",
            dest="date_from",
            type=date.fromisoformat,
            help="first snapshot day",
        )
        range_parser.add_argument(
            "--to", dest="date_to", type=date.fromisoformat, help="last snapshot day"
        )
        range_parser.add_argument(
            "--days",
            type=int,
            help="the as-of day and this many snapshot days before it",
        )

    sheet_parser = add_command("load-sheet", _load_sheet, warehouse_args)
    sheet_parser.add_argument("table", choices=LOOKUP_COLUMNS)
    sheet_parser.add_argument("path")

    build_parser = add_command("build", _build, warehouse_args, date_args, model_args)
    build_parser.add_argument(
        "--tables", nargs="+", choices=PUBLISHED_TABLES, default=PUBLISHED_TABLES
    )
    build_parser.add_argument(
        "--full-refresh", action="store_true", help="rebuild the marts from all history"
    )
    daily_parser = add_command(
        "daily", _daily, warehouse_args, source_args, date_args, model_args
    )
    daily_parser.add_argument(
        "--tables",
        nargs="+",
        choices=SOURCE_COLUMNS,
        default=runs.DAILY_TABLES,
        help="to reload",
    )
    for run_parser, default_days in ((build_parser, Scope().days), (daily_parser, 7)):
        run_parser.add_argument(
            "--days",
            type=int,
            default=default_days,
            help="length of the window; default: %(default)s",
        )
        run_parser.add_argument(
            "--months",
            nargs="+",
            default=(),
            metavar="YYYY-MM",
            help="months to aggregate",
        )

    add_command(
        "rebuild", _rebuild, warehouse_args, source_args, model_args
    ).add_argument("--chunk-days", type=int, default=30)
    add_command("test", _test, data_dir_args)
    add_command("unused", _unused, warehouse_args)
    add_command("publish", _publish, warehouse_args).add_argument(
        "--schema", default=catalog.DEFAULT_SCHEMA
    )
    add_command("repair", _repair, warehouse_args, source_args)

    migrate_parser = add_command("migrate", _migrate, warehouse_args)
    migrate_parser.add_argument(
        "--tables", nargs="+", choices=PUBLISHED_TABLES, required=True
    )
    migrate_parser.add_argument(
        "--retype", nargs=2, action="append", default=[], metavar=("COLUMN", "TYPE")
    )
    migrate_parser.add_argument("--drop", nargs="+", default=(), metavar="COLUMN")

    query_parser = add_command("query", _query, data_dir_args, optional_source_args)
    query_parser.add_argument(
        "name", choices=QUERIES, metavar="name", help="one of the queries below"
    )
    query_parser.add_argument("--out", help="a new folder for the result as Parquet")
    query_parser.add_argument(
        "--option",
        nargs=2,
        action="append",
        default=[],
        metavar=("NAME", "VALUE"),
        help="as below",
    )
    query_parser.formatter_class = RawDescriptionHelpFormatter
    query_parser.epilog = "\n".join(
        " ".join(
            [name, *(f"[{option}]" for option in _get_query_option_parsers(query))]
        )
        + f"\n    {query.__doc__.splitlines()[0]}"
        for name, query in QUERIES.items()
    )

    compare_parser = add_command("compare-export", _compare_export, data_dir_args)
    compare_parser.add_argument("path", help="the CSV export")
    compare_parser.add_argument(
        "--columns", nargs="+", required=True, help="its header, in order"
    )

    stream_parser = add_command("stream", _stream, layout_args)
    stream_parser.add_argument(
        "job", choices=_STANDALONE_STREAMS | _STREAMS_WITH_LOOKUPS
    )
    stream_parser.add_argument(
        "--feed", required=True, help="the folder in which Parquet files arrive"
    )
    stream_parser.add_argument(
        "--table", required=True, help="the folder of the table to keep"
    )
    stream_parser.add_argument(
        "--lookups", help="a built warehouse or a folder of exports"
    )
    stream_parser.add_argument("--files-per-batch", type=int, default=1000)
    return parser
