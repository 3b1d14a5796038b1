"""Migration of tables from an existing installation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskwatch.functions.clock import day_of
from deskwatch.operators.joins import left_join_on_nullable, with_group_aggregates
from deskwatch.schemas import INPUT_SCHEMAS, REPORT_KEY, SIDES, WIDE_MONEY
from deskwatch.sources.constraints import Constraints
from deskwatch.sources.fingerprints import compute_fingerprint
from deskwatch.sources.inputs import with_trade_date
from deskwatch.sources.scratch import materialize, scratch_scope
from deskwatch.sources.warehouse import (
    BREACH_CONSTRAINTS,
    IMPORT,
    REPORT_CONSTRAINTS,
    TRADE_CONSTRAINTS,
    Warehouse,
)

IMPORTED = "imported"

_CONSTRAINTS = {
    "trades": TRADE_CONSTRAINTS,
    "breach_log": BREACH_CONSTRAINTS,
    "stored_reports": REPORT_CONSTRAINTS,
}
# The amount and timestamp columns used for each table's control totals.
_CONTROL_TOTAL_COLUMNS = {
    "trades": ("trade_value", "trade_ts"),
    "breach_log": ("breach_value", "flagged_at"),
    "stored_reports": ("net_pnl", "generated_at"),
}


def import_tables(warehouse: Warehouse, **exports: DataFrame) -> None:
    """Import any of ``trades``, ``breach_log`` and ``stored_reports``, keeping ids and timestamps.

    Rows with an overlong name, an invalid side, an unknown trade or a duplicate report key are
    written to the import quarantine. Importing the same rows again is a no-op.

    Raises:
        ConstraintViolation: before anything is written, if a required field is null or an id is
            duplicated; during the import, if a table already has one of the keys from another
            source.
    """
    warehouse.prepare()
    for name, df in exports.items():
        Constraints(INPUT_SCHEMAS[name].names[:1], _CONSTRAINTS[name].required).enforce(
            df
        )

    def quarantine_invalid(
        name: str, df: DataFrame, day: Column, reject_reason: Column
    ) -> tuple[DataFrame, str]:
        """Quarantine the invalid rows, and return the valid rows and the import's change id."""
        max_lengths = _CONSTRAINTS[name].max_lengths.items()
        too_long = F.greatest(
            *(F.length(column) > limit for column, limit in max_lengths)
        )
        outcome = F.coalesce(F.when(too_long, "too_long"), reject_reason)
        change_id = f"{IMPORT}-{name}-{compute_fingerprint(exports[name])}"
        columns = INPUT_SCHEMAS[name].names
        fields = {table: F.lit(None) for table in _CONSTRAINTS} | {
            name: F.struct(*columns)
        }
        fields |= {"table_name": F.lit(name), "outcome": outcome, "business_date": day}
        invalid_rows = df.filter(outcome.isNotNull()).withColumns(fields)
        warehouse.import_quarantine.append(invalid_rows, change_id)
        return df.filter(outcome.isNull()).select(columns), change_id

    if "trades" in exports:
        reject_reason = F.when(~F.col("trade_type").isin(*SIDES), "bad_side")
        trades, change_id = quarantine_invalid(
            "trades", exports["trades"], day_of("trade_ts"), reject_reason
        )
        warehouse.import_trades(with_trade_date(trades), change_id)
    if "breach_log" in exports:
        with scratch_scope():
            stored_trades = warehouse.trades.read().select("trade_id", "trade_date")
            dated_log = materialize(
                left_join_on_nullable(exports["breach_log"], stored_trades, "trade_id")
            )
            reject_reason = F.when(
                F.col("trade_id").isNotNull() & F.col("trade_date").isNull(), "orphan"
            )
            log, change_id = quarantine_invalid(
                "breach_log", dated_log, F.col("trade_date"), reject_reason
            )
            referenced_trades = dated_log.select(stored_trades.columns).distinct()
            warehouse.import_breach_log(log, materialize(referenced_trades), change_id)
    if "stored_reports" in exports:
        first_id = F.min("report_id").alias("first_id")
        reports = with_group_aggregates(exports["stored_reports"], REPORT_KEY, first_id)
        reject_reason = F.when(F.col("report_id") > F.col("first_id"), "repeated_key")
        warehouse.import_reports(
            *quarantine_invalid(
                "stored_reports", reports, F.col("report_date"), reject_reason
            )
        )


def import_totals(warehouse: Warehouse) -> DataFrame:
    """Compute control totals per table, date and outcome over the stored and quarantined rows."""
    tables = warehouse.trades, warehouse.breach_log, warehouse.reports
    group_keys = ["table_name", "business_date", "outcome"]
    amount_columns, ts_columns = zip(
        *(
            (f"{name}.{a}", f"{name}.{t}")
            for name, (a, t) in _CONTROL_TOTAL_COLUMNS.items()
        )
    )
    all_rows = warehouse.import_quarantine.read().select(
        *group_keys,
        F.coalesce(*amount_columns).alias("amount"),
        F.coalesce(*ts_columns).alias("time"),
    )
    for table, (name, control_columns) in zip(tables, _CONTROL_TOTAL_COLUMNS.items()):
        stored_rows = table.read().select(
            F.lit(name), table.day_column, F.lit(IMPORTED), *control_columns
        )
        all_rows = all_rows.union(stored_rows)
    return all_rows.groupBy(*group_keys).agg(
        F.count("*").alias("row_count"),
        F.sum("amount").cast(WIDE_MONEY).alias("control_total"),
        F.max("time").alias("last_ts"),
    )
