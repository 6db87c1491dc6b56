"""Sales, commission and renewal reports for an insurance distributor."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence
from dataclasses import replace
from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession

from coverledger import catalog, schemas
from coverledger.config import DEFAULTS, Settings
from coverledger.operators.summaries import cast_decimals_to_double
from coverledger.plans.intake.inventory import run_inventory_check
from coverledger.plans.publishing import changes, daily_run, editions, views
from coverledger.plans.publishing.bundle import WRITERS
from coverledger.plans.publishing.queries import workbook_report_run
from coverledger.plans.publishing.reports import Reports
from coverledger.plans.publishing.snapshots import get_inputs_as_of
from coverledger.session import build_session
from coverledger.sources.folders import BOOK_GROUPING_PATTERNS, read_manifest
from coverledger.sources.tables import Inputs, MissingInputError, Tables
from coverledger.streaming import refresh, renewals, sales
from coverledger.streaming.arrivals import read_parquet_stream

# Maps each input to its CLI flag and help text description.
INPUT_SOURCES = {
    "sales": ("books", "sales books"),
    "roster": ("staff", "staff lists"),
    "rates": ("rates", "rate cards"),
}
LEDGER_STREAMS = {
    "daily-sales": sales.update_daily_sales,
    "renewal-status": renewals.update_renewal_statuses,
}
PRICED_STREAMS = {
    "seller-totals": sales.update_seller_totals,
    "sales-detail": sales.append_sales_detail,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 2 if an input is missing or fails schema validation."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        print(
            "\n".join(
                f"{name:26}{catalog.get_query_description(query)}"
                for name, query in catalog.discover_queries().items()
            )
        )
        return 0
    logging.basicConfig(format="%(levelname)s %(message)s")
    try:
        result_df = args.job(build_session(), args, _resolve_settings(args))
    except (MissingInputError, schemas.SchemaError) as error:
        print(f"error: {error}", file=sys.stderr)
        return 2
    if args.save:
        result_df = WRITERS[args.format](result_df, args.save)
    result_df.show(args.show, truncate=False)
    return 0


def _cmd_run(
    spark: SparkSession, args: argparse.Namespace, settings: Settings
) -> DataFrame:
    tables = Tables(spark, args.data, check=True)
    return daily_run.run_reports(
        tables.sheet_rows, tables.staff, tables.rates, args.out, settings, args.format
    )


def _cmd_run_ledger(
    spark: SparkSession, args: argparse.Namespace, settings: Settings
) -> DataFrame:
    inputs = Tables(spark, args.data, check=True).inputs
    run_at = args.at and datetime.combine(settings.run_date, args.at)
    reports = Reports(
        get_inputs_as_of(inputs, run_at) if run_at else inputs,
        settings,
        share_work=True,
    )
    with editions.new_edition(spark, args.out, settings, run_at) as edition:
        return daily_run.write_edition_reports(
            spark, reports, edition, settings, args.format
        )


def _cmd_run_workbooks(
    spark: SparkSession, args: argparse.Namespace, settings: Settings
) -> DataFrame:
    grouping_rules = {
        name: getattr(args, f"{flag}_by") for name, (flag, _) in INPUT_SOURCES.items()
    }
    return workbook_report_run(
        spark,
        "",
        settings=settings,
        output_dir=args.out,
        file_format=args.format,
        books=args.books,
        staff=args.staff,
        rates=args.rates,
        manifest=read_manifest(spark, args.manifest) if args.manifest else None,
        identities={name: rule for name, rule in grouping_rules.items() if rule},
    )


def _cmd_inventory(
    spark: SparkSession, args: argparse.Namespace, settings: Settings
) -> DataFrame:
    locations = {
        name: getattr(args, flag)
        for name, (flag, _) in INPUT_SOURCES.items()
        if getattr(args, flag)
    }
    if not locations:
        raise MissingInputError("name the locations of at least one input")
    return run_inventory_check(
        locations, read_manifest(spark, args.manifest), args.out, settings
    )


def _cmd_published(
    spark: SparkSession, args: argparse.Namespace, settings: Settings
) -> DataFrame:
    published_df = editions.read_published(spark, args.out, args.dataset)
    return (
        published_df.filter(published_df.run_date == args.run_date)
        if args.run_date
        else published_df
    )


def _cmd_runs(
    spark: SparkSession, args: argparse.Namespace, settings: Settings
) -> DataFrame:
    runs_df = editions.read_runs(spark, args.out)
    return (
        runs_df.filter(runs_df.run_date == args.run_date) if args.run_date else runs_df
    )


def _cmd_withdraw(
    spark: SparkSession, args: argparse.Namespace, settings: Settings
) -> DataFrame:
    editions.withdraw_edition(spark, args.out, settings, args.edition, args.reason)
    runs_df = editions.read_runs(spark, args.out)
    return runs_df.filter(runs_df.run_date == settings.run_date)


def _cmd_changes(
    spark: SparkSession, args: argparse.Namespace, settings: Settings
) -> DataFrame:
    current = editions.find_current_edition(spark, args.out, settings)
    return changes.get_changes_since(
        spark,
        args.out,
        settings,
        current and editions.find_previous_edition(spark, current),
    )


def _cmd_stream(
    spark: SparkSession, args: argparse.Namespace, settings: Settings
) -> DataFrame:
    tables = Tables(spark, args.data, check=True)
    if args.name == "reports":
        sheet_stream = read_parquet_stream(
            spark, args.arrivals, schemas.SHEET_ROWS, args.files_per_batch
        )
        return refresh.refresh_reports(
            sheet_stream, tables.staff, tables.rates, args.out, settings, args.format
        )
    ledger_stream = read_parquet_stream(
        spark, args.arrivals, schemas.LEDGER, args.files_per_batch
    )
    if args.name in LEDGER_STREAMS:
        return LEDGER_STREAMS[args.name](ledger_stream, args.out, settings)
    return PRICED_STREAMS[args.name](
        Inputs(ledger_stream, tables.roster, tables.rates), args.out, settings
    )


def _cmd_query(
    spark: SparkSession, args: argparse.Namespace, settings: Settings
) -> DataFrame:
    Tables(spark, args.data, check=True).read_all()
    query = catalog.discover_queries()[args.name]
    options = {"settings": settings, "output_dir": args.out, "file_format": args.format}
    query_params = inspect.signature(query).parameters
    return query(
        spark,
        args.data,
        **{name: value for name, value in options.items() if name in query_params},
    )


def _cmd_sql(
    spark: SparkSession, args: argparse.Namespace, settings: Settings
) -> DataFrame:
    parameters = dict(pair.split("=", 1) for pair in args.param)
    return cast_decimals_to_double(
        views.run_sql(
            Tables(spark, args.data, check=True).inputs, settings, args.text, parameters
        )
    )


def _resolve_settings(args: argparse.Namespace) -> Settings:
    """Build the run settings from today's defaults, overridden by the settings file and then by CLI flags."""
    settings = DEFAULTS.on_day(date.today())
    if args.settings:
        settings = settings.with_file(args.settings)
    if args.run_date:
        settings = settings.on_day(args.run_date)
    overrides = {
        name: getattr(args, name, None)
        for name in ("year", "month", "channel", "staff_tab", "rates_tab")
    }
    return replace(
        settings,
        **{name: value for name, value in overrides.items() if value is not None},
    )


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument("--run-date", type=date.fromisoformat, help="default: today")
    common.add_argument(
        "--year", type=int, help="report year; default: that of the run date"
    )
    common.add_argument(
        "--month",
        type=int,
        choices=range(1, 13),
        metavar="MONTH",
        help="report month, likewise",
    )
    common.add_argument("--channel", help="the sales channel to report on")
    common.add_argument("--settings", help="TOML file with business rules")
    common.add_argument(
        "--format",
        choices=WRITERS,
        default="parquet",
        help="of the reports and of --save",
    )
    common.add_argument("--save", help="new folder to write the whole result to")
    common.add_argument(
        "--show", type=int, default=60, help="number of result rows to print"
    )
    tables = argparse.ArgumentParser(add_help=False, parents=[common])
    tables.add_argument(
        "--data",
        action="append",
        required=True,
        help="folder of tables; repeat for fallbacks",
    )

    parser = argparse.ArgumentParser(prog="coverledger", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the queries")

    run = subparsers.add_parser(
        "run", parents=[tables], help="publish the day's reports from fetched sheets"
    )
    run.add_argument("--out", required=True, help="root of the published reports")
    run.set_defaults(job=_cmd_run)

    ledger = subparsers.add_parser(
        "run-ledger",
        parents=[tables],
        help="publish them from the typed ledger and roster",
    )
    ledger.add_argument(
        "--at",
        type=time.fromisoformat,
        help="time of the run day; later entries are left out",
    )
    ledger.add_argument("--out", required=True, help="root of the published reports")
    ledger.set_defaults(job=_cmd_run_ledger)

    workbooks = subparsers.add_parser(
        "run-workbooks", parents=[common], help="publish them from xlsx files"
    )
    workbooks.add_argument("--out", required=True, help="root of the published reports")
    workbooks.set_defaults(job=_cmd_run_workbooks)
    inventory = subparsers.add_parser(
        "inventory", parents=[common], help="check delivered files against a manifest"
    )
    inventory.add_argument(
        "--out", required=True, help="new folder for the inventory and the findings"
    )
    inventory.set_defaults(job=_cmd_inventory)
    for subparser in (workbooks, inventory):
        for flag, description in INPUT_SOURCES.values():
            help_text = f"folder or file with the {description}; repeat for fallbacks"
            subparser.add_argument(
                f"--{flag}",
                action="append",
                required=subparser is workbooks,
                help=help_text,
            )
        subparser.add_argument(
            "--manifest",
            required=subparser is inventory,
            help="CSV or Parquet of the expected files",
        )
        subparser.add_argument(
            "--staff-tab", help="name of the tab with the staff list"
        )
        subparser.add_argument("--rates-tab", help="name of the tab with the rates")
    for flag, description in INPUT_SOURCES.values():
        help_text = f"what tells the {description} apart: {', '.join(BOOK_GROUPING_PATTERNS)}, or the first group of a pattern"
        workbooks.add_argument(f"--{flag}-by", metavar="RULE", help=help_text)

    published = subparsers.add_parser(
        "published",
        parents=[common],
        help="read a published dataset, of one or all days",
    )
    published.add_argument(
        "dataset", help="a report's name, changes/<report>, totals or run_counts"
    )
    published.add_argument("--out", required=True, help="root of the published reports")
    published.set_defaults(job=_cmd_published)

    for name, job, help_text in (
        ("runs", _cmd_runs, "list the runs, and which of them were published"),
        (
            "changes",
            _cmd_changes,
            "count the rows that the day's last edition added and removed",
        ),
    ):
        subparser = subparsers.add_parser(name, parents=[common], help=help_text)
        subparser.add_argument(
            "--out", required=True, help="root of the published reports"
        )
        subparser.set_defaults(job=job)

    withdraw = subparsers.add_parser(
        "withdraw", parents=[common], help="take back a wrong edition of the run day"
    )
    withdraw.add_argument("edition", type=int, help="its number, as listed by runs")
    withdraw.add_argument("--reason", required=True, help="kept with the run")
    withdraw.add_argument("--out", required=True, help="root of the published reports")
    withdraw.set_defaults(job=_cmd_withdraw)

    stream = subparsers.add_parser(
        "stream", parents=[common], help="work off newly arrived files, then stop"
    )
    stream.add_argument("name", choices=["reports", *LEDGER_STREAMS, *PRICED_STREAMS])
    stream.add_argument(
        "--arrivals", required=True, help="folder in which Parquet files arrive"
    )
    stream.add_argument(
        "--data",
        action="append",
        default=[],
        help="folder of the tables that stand still",
    )
    stream.add_argument("--files-per-batch", type=int, default=1000)
    stream.add_argument(
        "--out", required=True, help="root of the job's progress and results"
    )
    stream.set_defaults(job=_cmd_stream)

    query = subparsers.add_parser("query", parents=[tables], help="run one query")
    query.add_argument("name", choices=catalog.discover_queries(), metavar="NAME")
    query.add_argument(
        "--out", help="root for what the query itself writes; default: a scratch folder"
    )
    query.set_defaults(job=_cmd_query)

    sql = subparsers.add_parser(
        "sql", parents=[tables], help="answer SQL over the inputs and reports"
    )
    sql.add_argument("text")
    sql.add_argument("--param", action="append", default=[], metavar="NAME=VALUE")
    sql.set_defaults(job=_cmd_sql)
    return parser
