"""The command line: one subcommand per scheduled job, and `run` for any report."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from fibregrade.jobs import ledgers, load, pings
from fibregrade.jobs.audiences import publish_audiences
from fibregrade.jobs.backfill import backfill
from fibregrade.jobs.export import export_reports
from fibregrade.jobs.refresh import refresh
from fibregrade.jobs.serve import serve
from fibregrade.jobs.settle import settle_cycles
from fibregrade.operators.records import sort_by_provider
from fibregrade.plans.catalog import discover_plans
from fibregrade.plans.views import event_names
from fibregrade.rules import DEFAULT_RULES, Cycle, Rules
from fibregrade.session import create_session
from fibregrade.sources.feeds import BATCH_BYTES, read_feed
from fibregrade.sources.outputs import OutputFolder
from fibregrade.sources.reports import run_report
from fibregrade.sources.schemas import METRIC_SOURCES, REFRESH_SOURCES
from fibregrade.sources.scratch import materialize
from fibregrade.sources.snapshots import META
from fibregrade.sources.warehouse import Warehouse, check_schema, scan_table
from fibregrade.streaming import (
    alerts,
    breaches,
    evidence,
    intake,
    liveness,
    ping_windows,
    snapshot,
    views,
    visits,
)

Arguments = argparse.Namespace

DELIVERED_FEEDS = ("device_pings", "complaints", "telemetry")

# Each streaming job with the feeds that it reads.
STREAMS = {
    "snapshot": (snapshot.start, "telemetry", "device_pings"),
    "events": (views.start, "page_opens"),
    "visits": (visits.start, "page_opens"),
    "windows": (ping_windows.start, "device_pings"),
    "quarantine": (intake.start_quarantine, "device_pings"),
    "liveness": (liveness.start, "device_pings"),
    "alerts": (alerts.start, "device_pings"),
    "breaches": (breaches.start, "complaints"),
    "evidence": (evidence.start, "complaints", "device_pings"),
}


def _now() -> datetime:
    return datetime.now(timezone.utc)


def _cycle(text: str) -> Cycle:
    try:
        return Cycle(date.fromisoformat(text))
    except ValueError as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _setting(text: str) -> tuple[str, object]:
    """`name=value`, where the value is read as an integer, date or time if it looks like one."""
    name, equals, value = text.partition("=")
    if not equals:
        raise argparse.ArgumentTypeError(f"expected name=value, not {text!r}")
    for convert in (int, date.fromisoformat, datetime.fromisoformat):
        try:
            return name, convert(value)
        except ValueError:
            continue
    return name, value


def _rule(text: str) -> tuple[str, object]:
    name, value = _setting(text)
    if not isinstance(asdict(DEFAULT_RULES).get(name), type(value)):
        raise argparse.ArgumentTypeError(
            f"{text!r} does not fit any of {DEFAULT_RULES}"
        )
    return name, value


def _build_rules(args: Arguments) -> Rules:
    return Rules(**dict(args.rule))


def _open_validated_warehouse(
    spark: SparkSession, folder: str, tables: Sequence[str]
) -> Warehouse:
    warehouse = Warehouse(spark, folder)
    for table in tables:
        warehouse.check(table)
    return warehouse


def _save_or_show(rows: DataFrame, args: Arguments) -> None:
    if args.save:
        rows.write.save(args.save, format=args.format, header=True)
    else:
        rows.show(args.rows, truncate=False)


def _refresh(spark: SparkSession, args: Arguments) -> None:
    """Publish the snapshot of a business date, with the documents that the pages load."""
    tables = _open_validated_warehouse(spark, args.sources, REFRESH_SOURCES)
    output = OutputFolder(spark, args.output)
    refresh(
        tables, output, args.business_date, _now(), _build_rules(args), documents=True
    )
    output.read(META).show(vertical=True, truncate=False)


def _serve(spark: SparkSession, args: Arguments) -> None:
    """Answer every scorecard open from the first snapshot that loads, or from a live reply."""
    feeds = ("page_opens", "live_replies")
    tables = _open_validated_warehouse(spark, args.sources, feeds).read(*feeds)
    _save_or_show(serve(args.snapshots, *tables, _build_rules(args)), args)


def _export(spark: SparkSession, args: Arguments) -> None:
    """Save the three reports of a business date in provider order."""
    tables = _open_validated_warehouse(spark, args.sources, REFRESH_SOURCES)
    export_reports(
        tables, OutputFolder(spark, args.output), args.business_date, _build_rules(args)
    )


def _audiences(spark: SparkSession, args: Arguments) -> None:
    """Publish the campaigns' recipients in the month of a business date, and what has changed."""
    tables = _open_validated_warehouse(
        spark, args.sources, ("snapshots", "enrollments")
    )
    publish_audiences(
        tables, OutputFolder(spark, args.output), args.business_date, _build_rules(args)
    )


def _settle(spark: SparkSession, args: Arguments) -> None:
    """Publish a cycle's grades and payouts."""
    tables = _open_validated_warehouse(
        spark, args.sources, (*METRIC_SOURCES, "enrollments")
    )
    settle_cycles(
        tables, OutputFolder(spark, args.output), [args.cycle_end], _build_rules(args)
    )


def _backfill(spark: SparkSession, args: Arguments) -> None:
    """Publish the provider inputs of past dates as they were known then."""
    tables = _open_validated_warehouse(spark, args.sources, METRIC_SOURCES)
    backfill(
        tables,
        OutputFolder(spark, args.output),
        args.first,
        args.last,
        _build_rules(args),
    )


def _load(spark: SparkSession, args: Arguments) -> None:
    """Validate the sources and land their current, complete rows."""
    warehouse = Warehouse(spark, args.sources)
    output = OutputFolder(spark, args.output)
    load.load_sources(warehouse, output)
    load.load_report(warehouse, output.current()).show(truncate=False)


def _deliver(spark: SparkSession, args: Arguments) -> None:
    """Apply one delivery of a feed to the tables kept from it. Its path is its identity."""
    check_schema(spark, args.delivery, args.feed)
    rows = scan_table(spark, args.delivery, args.feed)
    output = OutputFolder(spark, args.output)
    if args.feed == "device_pings":
        delivery_id = args.delivery.rstrip("/")
        pings.ingest_delivery(output, delivery_id, rows)
        pings.upsert_device_days(output, delivery_id, rows)
    else:
        merge = (
            ledgers.merge_complaints
            if args.feed == "complaints"
            else ledgers.merge_telemetry
        )
        merge(
            output,
            rows,
            ledgers.Layout(args.ids_per_block) if args.ids_per_block else None,
        )


def _stream_inputs(job: str, tables: Warehouse) -> dict[str, object]:
    """What a streaming job needs besides its feeds."""
    if job == "snapshot":
        return {"tables": tables, "clock": _now}
    if job == "events":
        today = DEFAULT_RULES.business_date(_now())
        return {"names": materialize(event_names(tables.spark, tables.folder, today))}
    if job == "evidence":
        return {"connections": tables["connections"]}
    return {}


def _stream(spark: SparkSession, args: Arguments) -> None:
    """Run a streaming job on the files that arrive in <inbox>/<feed>."""
    start, *feeds = STREAMS[args.job]
    streams = [
        read_feed(spark, f"{args.inbox}/{feed}", feed, args.batch_bytes)
        for feed in feeds
    ]
    inputs = _stream_inputs(args.job, Warehouse(spark, args.sources))
    output = OutputFolder(spark, args.output)
    start(*streams, output=output, every=args.every, **inputs).awaitTermination()
    if args.job == "breaches" and breaches.WATCHED in output.current():
        breaches.advance_clock(output, DEFAULT_RULES.business_time(_now()))


def _sql(spark: SparkSession, args: Arguments) -> None:
    """Run the SQL report in a file over the sources."""
    _save_or_show(
        run_report(Warehouse(spark, args.sources), args.file, dict(args.set)), args
    )


def _run(spark: SparkSession, args: Arguments) -> None:
    """Run a plan by name. Its dates must be set, and a result by provider comes in id order."""
    plan = discover_plans()[args.plan]
    settings = dict(args.set)
    for name, parameter in inspect.signature(plan).parameters.items():
        if isinstance(parameter.default, date) and name not in settings:
            example = parameter.default.isoformat()
            raise SystemExit(
                f"{args.plan} needs --set {name}=..., written like {example}"
            )
    rows = plan(spark, args.sources, **settings)
    _save_or_show(sort_by_provider(rows) if "csp_id" in rows.columns else rows, args)


def _parser() -> argparse.ArgumentParser:
    sources = argparse.ArgumentParser(add_help=False)
    sources.add_argument("--sources", required=True, help="folder of the source tables")
    output = argparse.ArgumentParser(add_help=False)
    output.add_argument(
        "--output", required=True, help="folder that the job publishes to"
    )
    rules = argparse.ArgumentParser(add_help=False)
    rules.add_argument(
        "--rule", type=_rule, action="append", default=[], metavar="NAME=VALUE"
    )
    values = argparse.ArgumentParser(add_help=False)
    values.add_argument(
        "--set", type=_setting, action="append", default=[], metavar="NAME=VALUE"
    )
    result = argparse.ArgumentParser(add_help=False)
    result.add_argument(
        "--save", help="new folder to write the result to, instead of showing it"
    )
    result.add_argument(
        "--format", choices=("parquet", "json", "csv"), default="parquet"
    )
    result.add_argument("--rows", type=int, default=20, help="how many rows to show")

    parser = argparse.ArgumentParser(prog="fibregrade", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="List the plans.")

    def command(
        action: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = action.__name__.lstrip("_")
        purpose = action.__doc__
        added = commands.add_parser(
            name, parents=parents, help=purpose, description=purpose
        )
        added.set_defaults(action=action)
        return added

    a_date = {"type": date.fromisoformat, "required": True, "metavar": "YYYY-MM-DD"}
    for daily in (_refresh, _export, _audiences):
        command(daily, sources, output, rules).add_argument("--business-date", **a_date)
    serving = command(_serve, sources, rules, result)
    serving.add_argument(
        "snapshots", nargs="+", help="outputs of a refresh, in fallback order"
    )
    settle = command(_settle, sources, output, rules)
    settle.add_argument("--cycle-end", **{**a_date, "type": _cycle})
    past = command(_backfill, sources, output, rules)
    past.add_argument("--first", **a_date)
    past.add_argument("--last", **a_date)
    command(_load, sources, output)
    deliver = command(_deliver, output)
    deliver.add_argument("feed", choices=DELIVERED_FEEDS)
    deliver.add_argument("delivery", help="Parquet file or folder")
    deliver.add_argument(
        "--ids-per-block", type=int, help="for a new ledger: new ids per delivery"
    )
    stream = command(_stream, sources, output)
    stream.add_argument("job", choices=STREAMS)
    stream.add_argument(
        "--inbox", required=True, help="folder with one subfolder per feed"
    )
    stream.add_argument(
        "--every", help="such as '1 hour'; without it, stop when caught up"
    )
    stream.add_argument(
        "--batch-bytes", type=int, default=BATCH_BYTES, help="most input per batch"
    )
    command(_sql, sources, values, result).add_argument(
        "file", help="UTF-8 file of one statement"
    )
    run = command(_run, sources, values, result)
    run.add_argument("plan", choices=discover_plans(), metavar="PLAN")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command in `argv`, or else the one that this process was started with."""
    args = _parser().parse_args(argv)
    if args.command == "list":
        for name, plan in sorted(discover_plans().items()):
            print(f"{name:30} {inspect.getdoc(plan)}")
    else:
        args.action(create_session(), args)
