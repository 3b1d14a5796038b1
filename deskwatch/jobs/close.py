"""End-of-day close: load or correct trades, then log breaches and generate reports."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskwatch.jobs.corrections import merge_corrections
from deskwatch.jobs.load import load_trades
from deskwatch.jobs.report import report_days
from deskwatch.jobs.risk import log_days
from deskwatch.jobs.runs import DAYS_PER_STEP, Run, resumable_run
from deskwatch.limits import DEFAULT_LIMITS, Limits
from deskwatch.operators.calendar import collect_distinct_dates
from deskwatch.operators.rules import find_breaches
from deskwatch.schemas import TRADE_SCHEMA
from deskwatch.sources.fingerprints import EMPTY_FINGERPRINT, compute_file_fingerprints
from deskwatch.sources.warehouse import IMPORT, Warehouse


def close_days(
    warehouse: Warehouse,
    new_trades: DataFrame,
    source: str,
    limits: Limits = DEFAULT_LIMITS,
    days_per_step: int = DAYS_PER_STEP,
) -> None:
    """Load ``new_trades``, then log breaches and generate reports for their trade dates.

    Each stage reads the previous stage's stored output. A restart with the same ``source`` loads
    any trades added to the input since, and processes the days that are unfinished or have changed.

    Raises:
        ConstraintViolation: if a trade is invalid, or its id is duplicated or already stored. On a
            restart, this includes a previously loaded trade whose values have changed.
    """
    with resumable_run(warehouse, "close", source, limits) as run:
        if run.resumed:
            loaded_trades = warehouse.trades.read(run.days())
            new_trades = new_trades.join(loaded_trades, TRADE_SCHEMA.names, "left_anti")
        load_trades(warehouse, new_trades, source, announce=run.take_on)
        _run_risk_and_reports(warehouse, run, limits, days_per_step)


def close_corrections(
    warehouse: Warehouse,
    corrections: DataFrame,
    limits: Limits = DEFAULT_LIMITS,
    days_per_step: int = DAYS_PER_STEP,
) -> None:
    """Merge corrections, then rerun the close for the corrected trades' old and new trade dates.

    The result matches a fresh close of the corrected trades. No other partition is modified.
    """
    with resumable_run(warehouse, "close_corrections", limits) as run:
        merge_corrections(warehouse, corrections, announce=run.take_on)
        _run_risk_and_reports(warehouse, run, limits, days_per_step)


def _run_risk_and_reports(
    warehouse: Warehouse, run: Run, limits: Limits, days_per_step: int
) -> None:
    trades = warehouse.trades.read(run.days())
    fingerprints = dict.fromkeys(
        run.days(), EMPTY_FINGERPRINT
    ) | compute_file_fingerprints(trades)
    detect_breaches = partial(find_breaches, limits=limits)
    risk_step = partial(log_days, warehouse, trades, find=detect_breaches, run=run)
    run.step_through("risk", fingerprints, risk_step, days_per_step)

    breach_log = warehouse.breach_log.read(run.days())
    log_fingerprints = compute_file_fingerprints(breach_log)
    fingerprints = {
        day: f"{fp}-{log_fingerprints.get(day, EMPTY_FINGERPRINT)}"
        for day, fp in fingerprints.items()
    }
    consistent_days = _find_consistent_days(trades, breach_log, run)
    report_step = partial(
        report_days, warehouse, trades, breach_log, matched_days=consistent_days
    )
    run.step_through("report", fingerprints, report_step, days_per_step)


def _find_consistent_days(
    trades: DataFrame, breach_log: DataFrame, run: Run
) -> set[date]:
    """Return the days whose log entries were all written by ``run``, from trades with unique ids.

    Only imported trades can have duplicate ids. Parquet statistics let both filters skip files
    with no matching rows.
    """
    other_run_dates = breach_log.filter(~F.col("run_id").eqNullSafe(run.id)).select(
        "trade_date"
    )
    imported_dates = trades.filter(F.col("source") == IMPORT).select("trade_date")
    return set(run.days()).difference(
        collect_distinct_dates(other_run_dates.union(imported_dates))
    )
