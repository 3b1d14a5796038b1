"""Merge amendments and cancellations into the stored trades."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskwatch.jobs.runs import Run, resumable_run
from deskwatch.operators.calendar import collect_distinct_dates, filter_by_dates
from deskwatch.operators.corrections import (
    CORRECTION_ORDER_COLUMNS,
    is_newer_than,
    get_latest_corrections,
    correction_order_fields,
    with_correction_applied,
)
from deskwatch.operators.key_filter import KeyFilter
from deskwatch.schemas import TRADE_SCHEMA
from deskwatch.sources.scratch import materialize, scratch_scope
from deskwatch.sources.warehouse import Warehouse

_BOOKED_TRADE_COLUMNS = [*TRADE_SCHEMA.names, "created_at", "source"]


def merge_corrections(
    warehouse: Warehouse,
    corrections: DataFrame,
    announce: Callable[[list[date]], None] | None = None,
) -> list[date]:
    """Rewrite only the corrected trades' old and new date partitions, and return those dates.

    Breach log entries move with their trade and are deleted if it is cancelled. The journal stores
    each corrected trade as originally booked, along with the applied correction. Corrections can
    therefore arrive out of order, across any number of merges, and more than once.

    Args:
        announce: callback invoked with the affected dates before any partition is modified.
    """
    with resumable_run(warehouse, "merge_corrections") as run, scratch_scope():
        latest_corrections = materialize(get_latest_corrections(corrections))
        key_filter = KeyFilter.of(latest_corrections, ["trade_id"])
        # Reuse one scan for candidates to both compute the changes and rewrite their partitions.
        candidates = materialize(key_filter.candidates(warehouse.trades.read()))
        changes = run.table(
            "changes", lambda: _changes(warehouse, latest_corrections, candidates)
        )
        active_trades = with_correction_applied(changes).filter(~F.col("cancelled"))
        old_dates = changes.select(F.col("stored_date").alias("trade_date"))
        days = collect_distinct_dates(
            old_dates.union(active_trades.select("trade_date"))
        )
        if announce:
            announce(days)
        non_candidates = key_filter.others(warehouse.trades.read(days))
        unchanged = filter_by_dates(candidates, days).join(
            changes, "trade_id", "left_anti"
        )
        _apply_changes(
            warehouse,
            changes,
            _build_merged_trades(non_candidates, unchanged, active_trades),
            days,
            run,
        )
    if run.resumed:
        # The resumed merge may not have included all of these corrections, so merge again.
        days += merge_corrections(warehouse, corrections, announce)
    return sorted(set(days))


def _build_merged_trades(
    non_candidates: DataFrame, unchanged: DataFrame, active_trades: DataFrame
) -> DataFrame:
    """Return the trades to write. Nearly all are ``non_candidates``, which are not shuffled."""
    amended = active_trades.withColumn("amended", F.lit(True)).select(unchanged.columns)
    return non_candidates.unionByName(
        unchanged.union(amended).hint("rebalance", "trade_date")
    )


def _apply_changes(
    warehouse: Warehouse,
    changes: DataFrame,
    trades: DataFrame,
    days: list[date],
    run: Run,
) -> None:
    # Skip constraint checks: a correction can neither set a field to null nor change an id.
    warehouse.trades.unchecked().ungathered().replace_days(trades, days, run.id)

    if set(days).intersection(warehouse.breach_log.days()):
        new_date = F.col("trade_date").alias("new_date")
        trade_updates = with_correction_applied(changes).select(
            "trade_id", "cancelled", new_date
        )
        updated_log = (
            warehouse.breach_log.read(days)
            .join(trade_updates, "trade_id", "left")
            .filter(~F.col("cancelled").eqNullSafe(True))
            .withColumn(
                "trade_date",
                F.when(F.isnull("cancelled"), F.col("trade_date")).otherwise(
                    F.col("new_date")
                ),
            )
        )
        warehouse.breach_log.unchecked().replace_days(updated_log, days, run.id)

    applied_date = F.current_date().alias("applied_date")
    journal_entries = changes.select(
        *_BOOKED_TRADE_COLUMNS, *correction_order_fields("correction"), applied_date
    )
    warehouse.correction_journal.append(journal_entries, run.id)


def _changes(
    warehouse: Warehouse, latest_corrections: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Return trades with a new ``correction``, as originally booked, with their ``stored_date``."""
    stored_trades = candidates.join(latest_corrections, "trade_id", "left_semi").select(
        "trade_id",
        F.col("trade_date").alias("stored_date"),
        F.struct(*_BOOKED_TRADE_COLUMNS).alias("stored"),
    )
    last_applied = (
        warehouse.correction_journal.read()
        .join(latest_corrections, "trade_id", "left_semi")
        .groupBy("trade_id")
        .agg(
            F.max(
                F.struct(
                    *CORRECTION_ORDER_COLUMNS,
                    F.struct(*_BOOKED_TRADE_COLUMNS).alias("booked")
                )
            ).alias("applied")
        )
    )
    return (
        stored_trades.join(last_applied, "trade_id", "full")
        .join(latest_corrections, "trade_id")
        .filter(is_newer_than("applied"))
        .withColumn("booked", F.coalesce("applied.booked", "stored"))
        .select("booked.*", "correction", "stored_date")
    )
