"""Command-line interface with one subcommand per job, for manual or scheduled runs."""

import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import date
from decimal import Decimal, InvalidOperation

from pyspark.sql import DataFrame, SparkSession

from deskwatch.jobs import load
from deskwatch.jobs.archive import Archive, archive_history
from deskwatch.jobs.close import close_corrections, close_days
from deskwatch.jobs.corrections import merge_corrections
from deskwatch.jobs.database import (
    load_database_batches,
    load_database_trades,
    run_database_report,
    run_database_risk,
)
from deskwatch.jobs.extracts import write_blotter
from deskwatch.jobs.report import append_reports, backfill_reports, run_report
from deskwatch.jobs.risk import RiskSummary, backfill_risk, log_by_hand, run_risk
from deskwatch.jobs.runs import DAYS_PER_STEP
from deskwatch.jobs.takeover import import_tables, import_totals
from deskwatch.limits import DEFAULT_LIMITS, RULES, Limits
from deskwatch.operators.calendar import filter_by_date_range, collect_distinct_dates
from deskwatch.operators.pnl import format_leaderboard
from deskwatch.plans.catalog import discover_queries
from deskwatch.schemas import INPUT_SCHEMAS
from deskwatch.session import build_session
from deskwatch.sources.constraints import ConstraintViolation
from deskwatch.sources.database import URL_SETTING, Database
from deskwatch.sources.exports import read_export
from deskwatch.sources.files import Location
from deskwatch.sources.inputs import read_parquet, read_table, read_trades
from deskwatch.sources.warehouse import Warehouse
from deskwatch.streaming.bars import SymbolBars
from deskwatch.streaming.enrichment import BreachEnrichment
from deskwatch.streaming.gate import PreTradeDecisions
from deskwatch.streaming.ingest import TradeIngest
from deskwatch.streaming.job import StreamJob
from deskwatch.streaming.pnl import CorrectedPnl, LivePnl
from deskwatch.streaming.replay import BYTES_PER_BATCH, read_inbox_stream
from deskwatch.streaming.risk import ExposureAlerts, LiveBreachLog

# Maps each streaming job to the input tables it reads.
_STREAMS = {
    "ingest": ["trade_messages"],
    "breaches": ["trades"],
    "exposure": ["trades"],
    "decisions": ["trades"],
    "pnl": ["trades"],
    "corrected-pnl": ["trade_corrections"],
    "bars": ["trades"],
    "enrichment": ["breach_log", "trades"],
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. Return 1 on a constraint violation, otherwise 0."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("deskwatch").setLevel(logging.INFO)
    spark = build_session(f"deskwatch {options.command}", dict(options.conf))
    try:
        options.run(spark, options)
    except ConstraintViolation as error:
        print(f"refused: {error}", file=sys.stderr)
        return 1
    return 0


def _run_init(spark: SparkSession, options: Namespace) -> None:
    """Create the warehouse tables and import any given Parquet or CSV exports."""
    warehouse = _open_warehouse(spark, options)
    paths = {
        "trades": options.trades,
        "breach_log": options.breach_log,
        "stored_reports": options.reports,
    }
    exports = {table: Location(spark, path) for table, path in paths.items() if path}
    if exports:
        import_tables(
            warehouse,
            **{table: read_export(exports[table], table) for table in exports},
        )
        totals = (
            import_totals(warehouse).groupBy("table_name", "outcome").sum("row_count")
        )
        for table, outcome, count in sorted(totals.collect()):
            print(f"{table}: {count:,} {outcome}")
    if options.register_as:
        warehouse.register(options.register_as)


def _run_load_batches(spark: SparkSession, options: Namespace) -> None:
    """Load a text feed, rejecting any batch with an invalid row or an existing trade id."""
    feed = read_parquet(spark, options.path, "trade_feed")
    batch_results = load.load_batches(
        _open_warehouse(spark, options), feed, options.path
    )
    print(
        f"{batch_results.filter('loaded').count():,} of {batch_results.count():,} batches loaded"
    )


def _run_load_rows(spark: SparkSession, options: Namespace) -> None:
    """Load the valid rows of a text feed and quarantine the rest."""
    feed = read_parquet(spark, options.path, "trade_feed")
    load.load_with_quarantine(_open_warehouse(spark, options), feed, options.path)


def _run_load_files(spark: SparkSession, options: Namespace) -> None:
    """Load new CSV files from a drop folder."""
    file_names = load.load_files(
        _open_warehouse(spark, options), Location(spark, options.path)
    )
    print(f"{len(file_names):,} files loaded")


def _run_load_stream(spark: SparkSession, options: Namespace) -> None:
    """Load one day's trades from the ingest stream, skipping those already stored."""
    folder = Location(spark, options.folder)
    if not folder.exists():
        sys.exit(f"{options.folder} does not exist")
    trades = TradeIngest(folder).trades_on(options.date)
    loaded, skipped = load.load_new_trades(
        _open_warehouse(spark, options), trades, folder.address
    )
    print(f"{loaded:,} trades loaded, {skipped:,} with known ids passed over")


def _run_corrections(spark: SparkSession, options: Namespace) -> None:
    """Merge amendments and cancellations into the stored trades, and list the changed days."""
    corrections = read_parquet(spark, options.path, "trade_corrections")
    for day in merge_corrections(_open_warehouse(spark, options), corrections):
        print(day)


def _run_risk(spark: SparkSession, options: Namespace) -> None:
    """Check one day's trades against the limits, log the breaches and print the counts."""
    warehouse = _open_warehouse(spark, options)
    trades = warehouse.trades.read([options.date])
    _print_summary(
        run_risk(
            warehouse, trades, options.date, _build_limits(options), options.append
        )
    )


def _run_log_entries(spark: SparkSession, options: Namespace) -> None:
    """Append manual entries to the breach log, unless any is invalid or has an unknown trade id."""
    entries = read_parquet(spark, options.path, "breach_log")
    log_by_hand(_open_warehouse(spark, options), entries, options.path)


def _run_report(spark: SparkSession, options: Namespace) -> None:
    """Store and export one day's PnL report, and print its leaderboard."""
    warehouse = _open_warehouse(spark, options)
    trades = warehouse.trades.read([options.date])
    breach_log = warehouse.breach_log.read([options.date])
    print(format_leaderboard(run_report(warehouse, trades, breach_log, options.date)))


def _run_close(spark: SparkSession, options: Namespace) -> None:
    """Load typed trades, then run the risk and report jobs for their trade dates."""
    warehouse = _open_warehouse(spark, options)
    trades = read_export(Location(spark, options.path), "trades")
    close_days(
        warehouse, trades, options.path, _build_limits(options), options.days_per_step
    )


def _run_reclose(spark: SparkSession, options: Namespace) -> None:
    """Merge amendments and cancellations, then rerun risk and reports for the changed days."""
    warehouse = _open_warehouse(spark, options)
    corrections = read_parquet(spark, options.path, "trade_corrections")
    close_corrections(
        warehouse, corrections, _build_limits(options), options.days_per_step
    )


def _run_archive(spark: SparkSession, options: Namespace) -> None:
    """Move old trades, log entries and reports to an archive, and carry their balances forward."""
    archive = Archive(Location(spark, options.folder))
    archive_history(_open_warehouse(spark, options), archive, options.before)


def _run_backfill_risk(spark: SparkSession, options: Namespace) -> None:
    """Backfill the breach log for a date range, replacing previously logged breaches."""
    warehouse = _open_warehouse(spark, options)
    limit_overrides = (
        read_parquet(spark, options.own_limits, "risk_limits")
        if options.own_limits
        else None
    )
    trades = warehouse.trades.read()
    date_range = (options.first, options.last)
    backfill_risk(
        warehouse,
        trades,
        *date_range,
        _build_limits(options),
        limit_overrides,
        options.days_per_step,
    )


def _run_backfill_reports(spark: SparkSession, options: Namespace) -> None:
    """Store and export the reports for a date range."""
    warehouse = _open_warehouse(spark, options)
    trades = warehouse.trades.read()
    breach_log = warehouse.breach_log.read()
    backfill_reports(
        warehouse,
        trades,
        breach_log,
        options.first,
        options.last,
        options.days_per_step,
    )


def _run_append_reports(spark: SparkSession, options: Namespace) -> None:
    """Store and export each daily report that has no key conflicts, and list the appended days."""
    warehouse = _open_warehouse(spark, options)
    append_results = append_reports(
        warehouse, warehouse.trades.read(), warehouse.breach_log.read()
    )
    for day in collect_distinct_dates(append_results.filter("appended"), "report_date"):
        print(day)


def _run_blotter(spark: SparkSession, options: Namespace) -> None:
    """Export each day's trades in time order with consecutive line numbers."""
    trades = filter_by_date_range(
        _open_warehouse(spark, options).trades.read(), options.first, options.last
    )
    write_blotter(trades, Location(spark, options.folder))


def _run_database_load(spark: SparkSession, options: Namespace) -> None:
    """Create the configured database's tables, and load typed trades or a text feed into them."""
    database = _get_database(spark)
    database.create_tables()
    if options.trades:
        load_database_trades(
            database, read_export(Location(spark, options.trades), "trades")
        )
    if options.feed:
        feed = read_parquet(spark, options.feed, "trade_feed")
        rejected_batches = load_database_batches(database, feed).orderBy("batch_id")
        for batch_id, row_count, reason in rejected_batches.toLocalIterator():
            print(f"batch {batch_id} of {row_count:,} rows refused: {reason}")


def _run_database_risk(spark: SparkSession, options: Namespace) -> None:
    """Run one day's risk job on the configured relational database."""
    database = _get_database(spark)
    _print_summary(
        run_database_risk(
            database, options.date, _build_limits(options), options.append
        )
    )


def _run_database_report(spark: SparkSession, options: Namespace) -> None:
    """Run one day's report job on the configured relational database."""
    export_folder = Location(spark, options.exports) if options.exports else None
    print(
        format_leaderboard(
            run_database_report(_get_database(spark), options.date, export_folder)
        )
    )


def _run_stream(spark: SparkSession, options: Namespace) -> None:
    """Run a streaming job that updates its tables as files are added to the input tables."""
    job = _build_stream_job(spark, options)
    data_dir = Location(spark, options.data)
    streams = [
        read_inbox_stream(
            data_dir / f"{table}.parquet", INPUT_SCHEMAS[table], options.batch_bytes
        )
        for table in _STREAMS[options.job]
    ]
    if options.every:
        job.start(*streams, processingTime=options.every).awaitTermination()
    else:
        job.catch_up(*streams)
        _output_result(job.result(), options)


def _run_query(spark: SparkSession, options: Namespace) -> None:
    """Run a predefined query over a folder of input tables."""
    _output_result(discover_queries()[options.name](spark, options.data), options)


def _build_stream_job(spark: SparkSession, options: Namespace) -> StreamJob:
    folder = Location(spark, options.folder)
    limits = _build_limits(options)
    data_dir = options.data
    job_factories = {
        "ingest": lambda: TradeIngest(folder),
        "breaches": lambda: LiveBreachLog(folder, limits, options.rules),
        "exposure": lambda: ExposureAlerts(
            folder, read_table(spark, data_dir, "traders"), limits
        ),
        "decisions": lambda: PreTradeDecisions(folder, limits),
        "pnl": lambda: LivePnl(folder),
        "corrected-pnl": lambda: CorrectedPnl(folder, read_trades(spark, data_dir)),
        "bars": lambda: SymbolBars(folder),
        "enrichment": lambda: BreachEnrichment(folder),
    }
    return job_factories[options.job]()


def _open_warehouse(spark: SparkSession, options: Namespace) -> Warehouse:
    warehouse = Warehouse(Location(spark, options.warehouse))
    warehouse.prepare()
    return warehouse


def _get_database(spark: SparkSession) -> Database:
    return Database.configured(spark) or sys.exit(
        f"set {URL_SETTING} to a JDBC address"
    )


def _build_limits(options: Namespace) -> Limits:
    return Limits(options.position_limit, options.exposure_cap, options.frequency_limit)


def _print_summary(summary: RiskSummary) -> None:
    for name, count in asdict(summary).items():
        print(f"{name.replace('_', ' ')}: {count:,}")


def _output_result(result: DataFrame, options: Namespace) -> None:
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=False)


def _parse_amount(text: str) -> Decimal:
    try:
        return Decimal(text)
    except InvalidOperation:
        raise ValueError(text) from None


def _parse_setting(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def _build_parser() -> ArgumentParser:
    (
        spark_args,
        warehouse_args,
        path_args,
        date_args,
        range_args,
        step_args,
        limit_args,
        data_args,
    ) = (ArgumentParser(add_help=False) for _ in range(8))
    spark_args.add_argument(
        "--conf", action="append", default=[], type=_parse_setting, metavar="KEY=VALUE"
    )
    warehouse_args.add_argument(
        "--warehouse", required=True, help="root folder of the stored tables"
    )
    path_args.add_argument("path", help="the input")
    date_args.add_argument(
        "--date", type=date.fromisoformat, default=date.today(), help="default: today"
    )
    range_args.add_argument(
        "--first", type=date.fromisoformat, help="default: the earliest day"
    )
    range_args.add_argument(
        "--last", type=date.fromisoformat, help="default: the latest day"
    )
    step_args.add_argument("--days-per-step", type=int, default=DAYS_PER_STEP)
    limit_args.add_argument(
        "--position-limit", type=int, default=DEFAULT_LIMITS.position
    )
    limit_args.add_argument(
        "--exposure-cap", type=_parse_amount, default=DEFAULT_LIMITS.exposure
    )
    limit_args.add_argument(
        "--frequency-limit", type=int, default=DEFAULT_LIMITS.frequency
    )
    data_args.add_argument(
        "--data", required=True, help="folder of <table>.parquet input tables"
    )
    data_args.add_argument(
        "--output", help="new Parquet folder for the result; default: show some rows"
    )

    parser = ArgumentParser(prog="deskwatch", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *parents: ArgumentParser
    ) -> ArgumentParser:
        help_kwargs = {"help": handler.__doc__, "description": handler.__doc__}
        subparser = subparsers.add_parser(
            name, parents=[*parents, spark_args], **help_kwargs
        )
        subparser.set_defaults(run=handler)
        return subparser

    init = add_command("init", _run_init, warehouse_args)
    for flag in ("--trades", "--breach-log", "--reports"):
        init.add_argument(flag, metavar="PATH")
    init.add_argument(
        "--register-as", metavar="DATABASE", help="name the tables in Spark SQL"
    )
    add_command("load-batches", _run_load_batches, warehouse_args, path_args)
    add_command("load-rows", _run_load_rows, warehouse_args, path_args)
    add_command("load-files", _run_load_files, warehouse_args, path_args)
    load_stream = add_command(
        "load-stream", _run_load_stream, warehouse_args, date_args
    )
    load_stream.add_argument("folder", help="where the ingest stream keeps its tables")
    add_command("correct", _run_corrections, warehouse_args, path_args)
    risk = add_command("risk", _run_risk, warehouse_args, date_args, limit_args)
    risk.add_argument(
        "--append", action="store_true", help="keep the day's earlier entries"
    )
    add_command("log-entries", _run_log_entries, warehouse_args, path_args)
    add_command("report", _run_report, warehouse_args, date_args)
    add_command("close", _run_close, warehouse_args, path_args, step_args, limit_args)
    add_command(
        "reclose", _run_reclose, warehouse_args, path_args, step_args, limit_args
    )
    archive = add_command("archive", _run_archive, warehouse_args)
    archive.add_argument("folder", help="root folder of the archive")
    archive.add_argument(
        "--before", type=date.fromisoformat, required=True, help="first live day"
    )
    backfill = add_command(
        "backfill-risk",
        _run_backfill_risk,
        warehouse_args,
        range_args,
        step_args,
        limit_args,
    )
    backfill.add_argument(
        "--own-limits", metavar="PATH", help="single traders' dated limits"
    )
    add_command(
        "backfill-reports", _run_backfill_reports, warehouse_args, range_args, step_args
    )
    add_command("append-reports", _run_append_reports, warehouse_args)
    add_command("blotter", _run_blotter, warehouse_args, range_args).add_argument(
        "folder", help="where to write it"
    )
    database_load = add_command("database-load", _run_database_load)
    for flag in ("--trades", "--feed"):
        database_load.add_argument(flag, metavar="PATH")
    risk = add_command("database-risk", _run_database_risk, date_args, limit_args)
    risk.add_argument(
        "--append", action="store_true", help="keep the day's earlier entries"
    )
    add_command("database-report", _run_database_report, date_args).add_argument(
        "--exports", metavar="FOLDER"
    )
    stream = add_command("stream", _run_stream, data_args, limit_args)
    stream.add_argument("job", choices=_STREAMS)
    stream.add_argument(
        "--folder", required=True, help="where the job keeps its tables"
    )
    stream.add_argument(
        "--every", metavar="INTERVAL", help="default: catch up, then stop"
    )
    stream.add_argument("--batch-bytes", type=int, default=BYTES_PER_BATCH)
    stream.add_argument(
        "--rules", nargs="+", choices=RULES, default=RULES, help="for 'breaches'"
    )
    query = add_command("query", _run_query, data_args)
    query.add_argument(
        "name", choices=discover_queries(), metavar="NAME", help="%(choices)s"
    )
    return parser
