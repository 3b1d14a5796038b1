"""Join the breach log stream to the trade stream."""

from datetime import date

from pyspark.sql import DataFrame

from deskwatch.functions.clock import DAY, day_of, micros_between
from deskwatch.operators.calendar import collect_distinct_dates
from deskwatch.schemas import DATE, LONG, MONEY, TEXT, TIMESTAMP, build_schema
from deskwatch.sources.files import Location
from deskwatch.sources.inputs import with_trade_date
from deskwatch.streaming.job import StreamJob
from deskwatch.streaming.tables import AppendTable

_ALERT_SCHEMA = build_schema(breach_id=LONG, breach_type=TEXT, flagged_at=TIMESTAMP)
_TRADE_DETAIL_SCHEMA = build_schema(
    trade_id=TEXT, trader_id=TEXT, symbol=TEXT, trade_value=MONEY, trade_ts=TIMESTAMP
)
_MATCH_SCHEMA = build_schema(_ALERT_SCHEMA, _TRADE_DETAIL_SCHEMA)


class BreachEnrichment(StreamJob):
    """Enriches each breach with its trade, if it was flagged within ``max_days`` after the trade.

    Either side can arrive arbitrarily late, so neither can be evicted. A stream-stream join would
    keep every trade in executor state indefinitely. Instead, both sides are persisted to tables,
    and each batch reads only the date partitions that can contain a match.
    """

    def __init__(self, folder: Location, max_days: int = 7):
        super().__init__(folder)
        self.max_days = max_days
        entry_schema = build_schema(_ALERT_SCHEMA, trade_id=TEXT, flag_date=DATE)
        self.entries = AppendTable(folder / "entries", entry_schema, "flag_date")
        self.trades = AppendTable(
            folder / "trades",
            build_schema(_TRADE_DETAIL_SCHEMA, trade_date=DATE),
            "trade_date",
        )
        self.matches = AppendTable(
            folder / "matches", build_schema(_MATCH_SCHEMA, flag_date=DATE), "flag_date"
        )

    def transform(self, breach_log: DataFrame, trades: DataFrame) -> DataFrame:
        entries = breach_log.dropna(subset=["trade_id", "flagged_at"])
        entries = entries.withColumn("flag_date", day_of("flagged_at")).select(
            self.entries.columns
        )
        trades = with_trade_date(trades).select(self.trades.columns)
        return entries.unionByName(trades, allowMissingColumns=True)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        new_entries = batch_df.dropna(subset="flag_date").select(self.entries.columns)
        new_trades = batch_df.dropna(subset="trade_date").select(self.trades.columns)
        self.entries.append(new_entries, batch_id)
        self.trades.append(new_trades, batch_id)

        new_flag_dates = collect_distinct_dates(new_entries, "flag_date")
        new_trade_dates = collect_distinct_dates(new_trades)
        trade_dates = [
            day
            for day in self.trades.stored.days()
            if self._in_reach([day], new_flag_dates)
        ]
        flag_dates = [
            day
            for day in self.entries.stored.days()
            if self._in_reach(new_trade_dates, [day])
        ]

        # Each match is emitted exactly once, by the batch in which its second row arrives.
        new_entry_matches = new_entries.join(
            self.trades.before(batch_id + 1, trade_dates), "trade_id"
        )
        late_trade_matches = self.entries.before(batch_id, flag_dates).join(
            new_trades, "trade_id"
        )
        within_window = micros_between("trade_ts", "flagged_at").between(
            0, self.max_days * DAY
        )
        self.matches.append(
            new_entry_matches.unionByName(late_trade_matches).filter(within_window),
            batch_id,
        )

    def _in_reach(self, trade_dates: list[date], flag_dates: list[date]) -> bool:
        """Return whether any flag date is 0 to ``max_days`` days after any trade date."""
        delays = (
            (flag_date - trade_date).days
            for trade_date in trade_dates
            for flag_date in flag_dates
        )
        return any(0 <= delay <= self.max_days for delay in delays)

    def result(self) -> DataFrame:
        return self.matches.rows().select(_MATCH_SCHEMA.names)
