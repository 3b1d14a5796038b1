"""Archive historical partitions of the live tables."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskwatch.functions.amounts import net_cash_flow, coalesce_zero, signed_quantity
from deskwatch.schemas import (
    DATE,
    HOLDING_KEY,
    LONG,
    POSITION_KEY,
    TEXT,
    WIDE_MONEY,
    build_schema,
)
from deskwatch.sources.day_table import DatePartitionedTable
from deskwatch.sources.files import Location
from deskwatch.sources.warehouse import Warehouse

_BALANCE_FIELDS = {"opening_position": LONG, "opening_pnl": WIDE_MONEY}
_BALANCE_SCHEMA = build_schema(trader_id=TEXT, symbol=TEXT, **_BALANCE_FIELDS)
_MOVEMENT_SCHEMA = build_schema(_BALANCE_SCHEMA, trade_date=DATE)


class Archive(Warehouse):
    """A warehouse for archived rows. ``movements`` holds the daily balance changes."""

    def __init__(self, root: Location):
        super().__init__(root, strict=False)
        self.movements = DatePartitionedTable(
            root / "movements", _MOVEMENT_SCHEMA, "trade_date"
        )
        self._balances = root / "opening_balances"

    def opening_balances(self) -> DataFrame:
        """Return the position and PnL per trader and symbol over all archived trades."""
        return self.spark.read.schema(_BALANCE_SCHEMA).parquet(self._balances.pattern)

    def update_balances(self, days: list[date]) -> None:
        """Update the balances incrementally, reading only the archived trades for ``days``."""
        movements = (
            self.trades.read(days)
            .groupBy(*POSITION_KEY)
            .agg(
                F.sum(signed_quantity()).alias("opening_position"),
                net_cash_flow().alias("opening_pnl"),
            )
        )
        self.movements.replace_days(movements, days)
        totals = [
            F.sum(name).cast(data_type).alias(name)
            for name, data_type in _BALANCE_FIELDS.items()
        ]
        balances = self.movements.read().groupBy(*HOLDING_KEY).agg(*totals)
        self._balances.publish(balances.write.parquet)


def archive_history(warehouse: Warehouse, archive: Archive, cutoff: date) -> None:
    """Archive the trades and reports dated before ``cutoff``, and those trades' breach log entries.

    Rows are upserted into the archive by key before they are deleted from the live tables. The job
    is therefore safe to rerun from any point, even if trades were loaded since it was interrupted.
    """
    warehouse.prepare()
    archive.prepare()
    table_specs = [
        (warehouse.breach_log, archive.breach_log, ["breach_id"]),
        (warehouse.reports, archive.reports, ["report_id", "generated_at"]),
        (warehouse.trades, archive.trades, ["trade_id"]),
    ]

    def get_days_to_archive(table: DatePartitionedTable) -> list[date]:
        return [day for day in table.days() if day < cutoff]

    for live_table, archive_table, key_columns in table_specs:
        if days := get_days_to_archive(live_table):
            incoming = live_table.read(days)
            key = F.struct(*key_columns)
            incoming_keys = incoming.select(key.alias("moving"))
            retained = archive_table.read(days).join(
                incoming_keys, key == F.col("moving"), "left_anti"
            )
            archive_table.unchecked().replace_days(retained.union(incoming), days)
    archive.update_balances(get_days_to_archive(warehouse.trades))
    for live_table, _, _ in table_specs:
        if days := get_days_to_archive(live_table):
            live_table.unchecked().replace_days(live_table.read([]), days)


def archive_totals(warehouse: Warehouse, archive: Archive) -> DataFrame:
    """Return archived and live row counts and opening balances per trader and symbol."""
    tables = {
        "archived_trades": archive.trades,
        "live_trades": warehouse.trades,
        "archived_entries": archive.breach_log,
        "live_entries": warehouse.breach_log,
        "archived_reports": archive.reports,
        "live_reports": warehouse.reports,
    }
    combined = archive.opening_balances()
    for name, table in tables.items():
        tagged = table.read().select(*HOLDING_KEY, F.lit(True).alias(name))
        combined = combined.unionByName(tagged, allowMissingColumns=True)
    return combined.groupBy(*HOLDING_KEY).agg(
        *(F.count(name).alias(name) for name in tables),
        *(coalesce_zero(F.sum(name)).alias(name) for name in _BALANCE_FIELDS),
    )
