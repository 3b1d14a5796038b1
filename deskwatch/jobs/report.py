"""The report job: store, export and rank daily PnL with breach counts."""

from collections.abc import Collection, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskwatch.functions.amounts import coalesce_zero
from deskwatch.functions.text import row_id
from deskwatch.jobs.runs import DAYS_PER_STEP, resumable_run
from deskwatch.operators.calendar import (
    filter_by_date_range,
    collect_distinct_dates,
    filter_by_dates,
)
from deskwatch.operators.key_filter import KeyFilter
from deskwatch.operators.pnl import (
    build_leaderboard,
    get_top_pnl_rows,
    compute_daily_pnl,
    build_daily_report,
)
from deskwatch.schemas import HOLDING_KEY, PNL_SCHEMA, REPORT_SCHEMA, REPORT_KEY
from deskwatch.sources.csv_files import export_reports
from deskwatch.sources.day_table import DatePartitionedTable
from deskwatch.sources.files import Location
from deskwatch.sources.fingerprints import (
    EMPTY_FINGERPRINT,
    compute_daily_fingerprints,
    compute_fingerprint,
)
from deskwatch.sources.scratch import materialize
from deskwatch.sources.warehouse import Warehouse

_IDENTIFIER_COLUMNS = ["trade_id", *HOLDING_KEY]


def _build_stored_report(
    trades: DataFrame, log: DataFrame, referenced_trades: DataFrame | None = None
) -> DataFrame:
    """Build the daily report and add the ``report_id`` and ``generated_at`` columns for storage."""
    metadata_columns = {
        "report_id": row_id(*REPORT_KEY),
        "generated_at": F.localtimestamp(),
    }
    return build_daily_report(trades, log, referenced_trades).withColumns(
        metadata_columns
    )


def report_days(
    warehouse: Warehouse,
    trades: DataFrame,
    log: DataFrame,
    days: Sequence[date],
    matched_days: Collection[date] = (),
) -> None:
    """Overwrite the stored reports and exports for ``days``, deleting both for days without trades.

    If the breach log is partitioned by ``trade_date``, only these partitions are read.

    Args:
        matched_days: days on which every entry of a partitioned log is known to reference exactly
            one row of ``trades`` and to be in that trade's partition, so the trade lookup can be
            skipped.
    """
    trades = filter_by_dates(trades, days)
    referenced_trades = None
    if "trade_date" in log.columns:
        log = filter_by_dates(log, days)
        if set(days).issubset(matched_days):
            referenced_trades = log.select("trade_id", "trade_date").dropDuplicates(
                ["trade_id"]
            )
        else:
            referenced_trades = KeyFilter.of(log, ["trade_id"]).candidates(trades)
    warehouse.reports.replace_days(
        _build_stored_report(trades, log, referenced_trades), days
    )
    export_reports(warehouse.reports.read(days), warehouse.exports, days)


def run_report(
    warehouse: Warehouse, trades: DataFrame, log: DataFrame, day: date | None = None
) -> DataFrame:
    """Store and export the report for one day (today by default) and return its leaderboard.

    A rerun overwrites the day's rows and export. Nothing is written for a day without trades.
    """
    days = [day or date.today()]
    if filter_by_dates(trades, days).isEmpty():
        return build_leaderboard(get_top_pnl_rows(warehouse.reports.read([])))
    report_days(warehouse, trades, log, days)
    return build_leaderboard(get_top_pnl_rows(warehouse.reports.read(days)))


def backfill_reports(
    warehouse: Warehouse,
    trades: DataFrame,
    log: DataFrame,
    start_date: date | None = None,
    end_date: date | None = None,
    days_per_step: int = DAYS_PER_STEP,
) -> None:
    """Store and export reports for every day with trades, by default over the full history.

    A restart processes only the days that are incomplete or whose trades or log have changed.
    """
    with resumable_run(warehouse, "report_backfill", start_date, end_date) as run:
        fingerprint_columns = [*_IDENTIFIER_COLUMNS, "trade_type", "trade_value"]
        trade_fingerprints = compute_daily_fingerprints(
            filter_by_date_range(trades, start_date, end_date), fingerprint_columns
        )
        if "trade_date" in log.columns:
            log_fingerprints = compute_daily_fingerprints(
                filter_by_date_range(log, start_date, end_date), log.columns
            )
        else:
            log_fingerprints = dict.fromkeys(
                trade_fingerprints, compute_fingerprint(log.select(_IDENTIFIER_COLUMNS))
            )
        fingerprints = {
            day: f"{trade_fingerprints[day]}-{log_fingerprints.get(day, EMPTY_FINGERPRINT)}"
            for day in trade_fingerprints
        }
        write_reports = partial(report_days, warehouse, trades, log)
        run.step_through("report", fingerprints, write_reports, days_per_step)


def merge_reports(warehouse: Warehouse, trades: DataFrame, log: DataFrame) -> DataFrame:
    """Recompute the reports and overwrite the stored partition of every day with trades.

    Returns the full table with an ``outcome`` column: 'updated', 'inserted' or 'kept'.
    """
    reports = warehouse.reports
    with resumable_run(warehouse, "merge_reports") as run:
        days = collect_distinct_dates(trades)
        previous_keys = run.table(
            "former_keys", lambda: reports.read(days).select(*REPORT_KEY)
        )
        reports.replace_days(_build_stored_report(trades, log), change_id=run.id)
    outcome = (
        F.when(~F.col("report_date").isin(days), "kept")
        .when(F.col("was_stored"), "updated")
        .otherwise("inserted")
    )
    merged = reports.read().join(
        previous_keys.withColumn("was_stored", F.lit(True)), REPORT_KEY, "left"
    )
    return merged.select(*REPORT_SCHEMA.names, outcome.alias("outcome"))


def append_reports(
    warehouse: Warehouse, trades: DataFrame, log: DataFrame
) -> DataFrame:
    """Append and export each day's report, skipping days that conflict with an existing key.

    Existing rows are never modified. Returns the append status of every day with trades.
    """
    reports = warehouse.reports
    with resumable_run(warehouse, "append_reports") as run:
        new_reports = run.table("fresh", lambda: _build_stored_report(trades, log))
        append_status = run.table(
            "verdicts", lambda: _check_key_conflicts(new_reports, reports.read())
        )
        accepted = new_reports.join(
            append_status.filter("appended"), "report_date", "left_semi"
        )
        reports.append(accepted, run.id)
        export_reports(accepted, warehouse.exports)
    row_counts = (
        reports.read().groupBy("report_date").agg(F.count("*").alias("rows_after"))
    )
    return append_status.join(row_counts, "report_date")


def _check_key_conflicts(
    new_reports: DataFrame, stored_reports: DataFrame
) -> DataFrame:
    stored_keys = stored_reports.select(*REPORT_KEY, F.lit(True).alias("is_stored"))
    by_date = new_reports.join(stored_keys, REPORT_KEY, "left").groupBy("report_date")
    return by_date.agg(
        F.count("*").alias("new_rows"),
        F.count("is_stored").alias("conflicting_rows"),
        (F.count("is_stored") == 0).alias("appended"),
    )


def pnl_table(folder: Location) -> DatePartitionedTable:
    """Return a table of daily PnL without breach counts."""
    return DatePartitionedTable(folder, PNL_SCHEMA, "report_date")


def restate_pnl(
    table: DatePartitionedTable, trades: DataFrame, days: Sequence[date]
) -> DataFrame:
    """Recompute ``days`` of a PnL table from all their trades, leaving other partitions unchanged.

    Returns the rows with late-arriving trades, with their net PnL before and after.
    """
    table.prepare()
    previous_metrics = F.struct("net_pnl", "trade_count").alias("before")
    previous_pnl = table.read(days).select(*REPORT_KEY, previous_metrics)
    restated = materialize(
        compute_daily_pnl(filter_by_dates(trades, days)).join(
            previous_pnl, REPORT_KEY, "left"
        )
    )
    table.replace_days(restated, days)
    return restated.select(
        *REPORT_KEY,
        (F.col("trade_count") - coalesce_zero("before.trade_count"))
        .cast("bigint")
        .alias("late_trades"),
        F.col("trade_count").cast("bigint"),
        F.col("before.net_pnl").alias("net_pnl_before"),
        F.col("net_pnl").alias("net_pnl_after"),
    ).filter(F.col("late_trades") > 0)
