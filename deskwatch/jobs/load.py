"""Load trades into the warehouse.

``source`` identifies the input and is stored with each trade. To resume an interrupted load, call
it again; if the input has changed since, it is revalidated against the stored data. Cancelled
trade ids still count as stored, so a redelivery cannot restore a cancelled trade.
"""

import logging
from collections.abc import Callable, Iterable
from datetime import date

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskwatch.functions.clock import day_of
from deskwatch.jobs.runs import resumable_run
from deskwatch.operators.calendar import collect_distinct_dates
from deskwatch.operators.feed import (
    ALREADY_STORED,
    already_stored,
    judge_batches,
    judge_rows,
    typed_trades,
)
from deskwatch.schemas import INPUT_SCHEMAS, TRADE_SCHEMA
from deskwatch.sources.constraints import raise_on_violations
from deskwatch.sources.csv_files import is_csv, read_trade_files
from deskwatch.sources.files import Location
from deskwatch.sources.fingerprints import (
    compute_file_fingerprints,
    compute_fingerprint,
)
from deskwatch.sources.inputs import with_trade_date
from deskwatch.sources.scratch import materialize_and_count, scratch_scope
from deskwatch.sources.warehouse import Warehouse

_logger = logging.getLogger(__name__)


def _add_storage_columns(trades: DataFrame, source: Column) -> DataFrame:
    audit_columns = {
        "created_at": F.localtimestamp(),
        "source": source,
        "amended": F.lit(False),
    }
    return with_trade_date(trades).withColumns(audit_columns)


def _check_trade_ids_unused(warehouse: Warehouse, staged: DataFrame) -> None:
    if warehouse.trades.days() or warehouse.correction_journal.days():
        conflicting_ids = already_stored(staged, warehouse.used_trade_ids()).select(
            "trade_id"
        )
        raise_on_violations(conflicting_ids, "trades are stored already")


def load_trades(
    warehouse: Warehouse,
    trades: DataFrame,
    source: str,
    announce: Callable[[Iterable[date]], None] | None = None,
) -> None:
    """Append typed trades atomically, calling ``announce`` with their dates just before the commit.

    Raises:
        ConstraintViolation: if a trade is invalid, or its id is duplicated or already stored.
    """

    def audit_staged(staged: DataFrame) -> None:
        _check_trade_ids_unused(warehouse, staged)
        if announce:
            announce(compute_file_fingerprints(staged))

    warehouse.trades.append(
        _add_storage_columns(trades, F.lit(source)), audit=audit_staged
    )


def load_new_trades(
    warehouse: Warehouse, trades: DataFrame, source: str
) -> tuple[int, int]:
    """Atomically append the typed trades whose id is unused, leaving stored trades unchanged.

    Returns:
        The number of trades loaded and the number skipped.

    Raises:
        ConstraintViolation: if a new trade is invalid, or its id is duplicated.
    """
    with scratch_scope():
        trades, input_count = materialize_and_count(trades)
        existing = already_stored(trades, warehouse.used_trade_ids())
        new_trades, loaded_count = materialize_and_count(
            trades.join(existing, "trade_id", "left_anti")
        )
        if loaded_count:
            warehouse.trades.append(_add_storage_columns(new_trades, F.lit(source)))
    return loaded_count, input_count - loaded_count


def load_batches(warehouse: Warehouse, feed: DataFrame, source: str) -> DataFrame:
    """Load each batch of a text feed atomically and return the validation result per batch."""
    with resumable_run(
        warehouse, "load_batches", source, compute_fingerprint(feed)
    ) as run:
        batch_results = run.table(
            "verdicts", lambda: judge_batches(feed, warehouse.used_trade_ids())
        )
        accepted = feed.join(batch_results.filter("loaded"), "batch_id", "left_semi")
        warehouse.trades.append(
            _add_storage_columns(typed_trades(accepted), F.lit(source)), run.id
        )
    return batch_results


def load_with_quarantine(warehouse: Warehouse, feed: DataFrame, source: str) -> None:
    """Load the valid rows of a text feed and quarantine the rest.

    Rows already loaded or quarantined by an earlier load of this ``source`` are skipped.
    """
    with resumable_run(
        warehouse, "load_with_quarantine", source, compute_fingerprint(feed)
    ) as run:
        row_results = run.table(
            "judged", lambda: judge_rows(feed, warehouse.used_trade_ids())
        )
        is_valid = F.col("reasons") == ""
        trades = _add_storage_columns(
            typed_trades(row_results.filter(is_valid)), F.lit(source)
        )
        warehouse.trades.append(trades, run.id)
        lineage_columns = {"source": F.lit(source), "run_id": F.lit(run.id)}
        quarantine_rows = _exclude_already_quarantined(
            warehouse, row_results.filter(~is_valid), source
        )
        quarantine_rows = quarantine_rows.withColumn(
            "received_date", day_of("received_at")
        )
        warehouse.quarantine.append(
            quarantine_rows.withColumns(lineage_columns), run.id
        )


def _exclude_already_quarantined(
    warehouse: Warehouse, rejected: DataFrame, source: str
) -> DataFrame:
    is_same_source = F.col("source") == source
    redelivered = typed_trades(
        rejected.filter(F.col("reasons") == ALREADY_STORED), keep=["feed_id"]
    )
    stored_trades = warehouse.trades.read(collect_distinct_dates(redelivered)).filter(
        is_same_source
    )
    already_loaded = (
        redelivered.join(stored_trades, TRADE_SCHEMA.names, "left_semi")
        .groupBy("trade_id")
        .min("feed_id")
    )
    not_loaded = rejected.join(
        already_loaded.drop("trade_id").toDF("feed_id"), "feed_id", "left_anti"
    )
    feed_row = F.struct(*INPUT_SCHEMAS["trade_feed"].names)
    quarantined = (
        warehouse.quarantine.read()
        .filter(is_same_source)
        .select(feed_row.alias("known"))
    )
    return not_loaded.join(quarantined, feed_row == F.col("known"), "left_anti")


def load_files(
    warehouse: Warehouse, folder: Location, max_files: int | None = None
) -> list[str]:
    """Load new CSV files from a drop folder and return their names.

    Each call loads its files atomically; files beyond ``max_files`` are left for the next call.
    A ledger records the full path, size and modification time of every loaded file.

    Raises:
        ConstraintViolation: if a trade is invalid, its id is duplicated or already stored, or a
            file has changed since it was loaded.
    """
    source = F.concat(F.lit(f"{folder.address}/"), "file_name")
    with resumable_run(warehouse, "load_files", folder.address) as run:
        files = run.table(
            "files", lambda: _find_pending_files(warehouse, folder, max_files)
        )
        file_names = sorted(name for (name,) in files.select("file_name").collect())
        if file_names and not run.resumed:
            trades = _add_storage_columns(read_trade_files(folder, file_names), source)
            warehouse.trades.append(
                trades,
                run.id,
                lambda staged: _check_trade_ids_unused(warehouse, staged),
            )
        if file_names:
            warehouse.loaded_files.append(
                files.withColumn("loaded_date", F.current_date()), run.id
            )
    # A resumed run had already committed its trades and only needed to update the ledger.
    return load_files(warehouse, folder, max_files) if run.resumed else file_names


def _find_pending_files(
    warehouse: Warehouse, folder: Location, max_files: int | None
) -> DataFrame:
    versions = folder.versions()
    if non_csv_names := [name for name in versions if not is_csv(name)]:
        _logger.warning(
            "%d entries are no CSV files and stay, such as %s",
            len(non_csv_names),
            non_csv_names[:5],
        )
    csv_names = pa.array(filter(is_csv, versions), "string")
    listing = {
        "file_name": csv_names,
        "version": pa.array(map(versions.get, csv_names.tolist()), "string"),
    }
    files = folder.spark.createDataFrame(pa.table(listing))
    files = files.withColumn("folder", F.lit(folder.address))
    ledger = warehouse.loaded_files.read().filter(F.col("folder") == folder.address)
    pending_files = files.join(ledger, ["file_name", "version"], "left_anti")
    changed_files = pending_files.join(ledger, "file_name", "left_semi").select(
        "file_name"
    )
    raise_on_violations(changed_files, "files have changed since they were loaded")
    return (
        pending_files
        if max_files is None
        else pending_files.orderBy("file_name").limit(max_files)
    )
