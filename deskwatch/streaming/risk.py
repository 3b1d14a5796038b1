"""Apply the risk rules to a stream of trades. Late trades are never dropped."""

from collections.abc import Sequence
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskwatch.functions.clock import add_micros, epoch_micros
from deskwatch.limits import (
    DEFAULT_LIMITS,
    EXPOSURE_CAP,
    POSITION_LIMIT,
    RULES,
    TRADE_FREQUENCY,
    Limits,
)
from deskwatch.operators import rules
from deskwatch.operators.calendar import collect_distinct_dates
from deskwatch.operators.joins import repartition_for_skew_join
from deskwatch.operators.salting import salted_join
from deskwatch.operators.trailing import CLOCK_COLUMN
from deskwatch.schemas import (
    DATE,
    DATED_BREACH_SCHEMA,
    LONG,
    POSITION_KEY,
    TEXT,
    TIMESTAMP,
    TRADER_DAY_KEY,
    build_schema,
)
from deskwatch.sources.files import Location
from deskwatch.sources.inputs import with_trade_date
from deskwatch.sources.scratch import cached, materialize
from deskwatch.streaming.job import StreamJob
from deskwatch.streaming.tables import AppendTable, UpsertTable

_POSITION_KEY_SCHEMA = build_schema(trade_date=DATE, trader_id=TEXT, symbol=TEXT)
_TRADE_REF_SCHEMA = build_schema(trade_ts=TIMESTAMP, trade_id=TEXT)
_POSITION_SCHEMA = build_schema(
    _POSITION_KEY_SCHEMA,
    net_position=LONG,
    former_position=LONG,
    last_trade=_TRADE_REF_SCHEMA,
)
_LOG_KEY = [*TRADER_DAY_KEY, "breach_type", "subject"]


class ExposureAlerts(StreamJob):
    """Emits an alert, enriched with the trader's desk, for each trade above the exposure cap."""

    def __init__(
        self, folder: Location, traders: DataFrame, limits: Limits = DEFAULT_LIMITS
    ):
        super().__init__(folder)
        self.desks = traders.select("trader_id", "desk")
        self.limits = limits
        self.alerts = AppendTable(
            folder / "alerts",
            build_schema(DATED_BREACH_SCHEMA, desk=TEXT),
            "trade_date",
        )

    def transform(self, trades: DataFrame) -> DataFrame:
        return rules.find_breaches(with_trade_date(trades), self.limits, [EXPOSURE_CAP])

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            enriched = salted_join(
                batch_df, self.desks, ["trader_id"], "trade_id", "left"
            )
            self.alerts.append(enriched, batch_id)

    def result(self) -> DataFrame:
        return self.alerts.rows()


class LiveBreachLog(StreamJob):
    """Maintains a log that, after every batch, holds exactly the breaches of the trades so far.

    A position breach is retracted when the position is unwound, and a frequency breach is updated
    when its peak changes. Each batch re-evaluates only what its trades can affect.

    Args:
        watched: the rules to apply.
    """

    def __init__(
        self,
        folder: Location,
        limits: Limits = DEFAULT_LIMITS,
        watched: Sequence[str] = RULES,
    ):
        super().__init__(folder)
        self.limits = limits
        self.watched = watched
        self.positions = UpsertTable(
            folder / "positions", _POSITION_SCHEMA, "trade_date", POSITION_KEY
        )
        self.times = AppendTable(
            folder / "times",
            build_schema(_POSITION_KEY_SCHEMA, _TRADE_REF_SCHEMA),
            "trade_date",
        )
        log_schema = build_schema(DATED_BREACH_SCHEMA, trade_ts=TIMESTAMP, subject=TEXT)
        self.log = UpsertTable(
            folder / "breach_log", log_schema, "trade_date", _LOG_KEY
        )

    def transform(self, trades: DataFrame) -> DataFrame:
        return with_trade_date(trades.drop("price", "created_at"))

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        # Derive dates, keys and time ranges from the aggregated totals to avoid extra batch scans.
        first_ts = F.min("trade_ts").alias("first_ts")
        totals = materialize(
            rules.aggregate_positions(rules.to_position_deltas(batch_df), first_ts)
        )
        dates = collect_distinct_dates(totals)
        update_positions = partial(self._positions, totals, batch_id, dates)
        compute_peaks = partial(self._peaks, batch_df, totals, batch_id, dates)
        measure_fns = {
            POSITION_LIMIT: lambda: rules.position_measures(update_positions()),
            EXPOSURE_CAP: lambda: rules.exposure_measures(batch_df),
            TRADE_FREQUENCY: lambda: rules.frequency_measures(compute_peaks()),
        }
        measures = reduce(
            DataFrame.unionByName, (measure_fns[rule]() for rule in self.watched)
        )
        measures = measures.withColumns(
            {
                "threshold": rules.threshold_for_rule(self.limits),
                "subject": rules.breach_subject(),
            }
        )
        # Only positions can drop back within their limit, so only their breaches are retracted.
        changes = measures.filter(rules.is_breach() | rules.is_rule(POSITION_LIMIT))
        self.log.upsert(changes, batch_id, remove_if=~rules.is_breach())

    def _positions(
        self, totals: DataFrame, batch_id: int, dates: list[date]
    ) -> DataFrame:
        """Upsert the batch's positions; return those over the limit before or after the update."""
        prior_positions = self.positions.lookup(
            self.positions.on_stored_days(totals, dates), batch_id, dates
        )
        prior_positions = prior_positions.withColumn(
            "former_position", F.col("net_position")
        )
        combined = totals.unionByName(prior_positions, allowMissingColumns=True)
        former_position = F.sum("former_position").alias("former_position")
        self.positions.upsert(
            rules.aggregate_positions(combined, former_position), batch_id
        )
        max_abs_position = F.greatest(F.abs("net_position"), F.abs("former_position"))
        return self.positions.written_by(batch_id, dates).filter(
            max_abs_position > self.limits.position
        )

    def _peaks(
        self, batch_df: DataFrame, totals: DataFrame, batch_id: int, dates: list[date]
    ) -> DataFrame:
        """Return the peak rolling counts above the limit, recounting only around the new trades.

        Counts are recomputed within an hour of the new trades, and the logged peak covers the
        rest. Windows at the start of that range are undercounted. This is safe because their true
        counts are unchanged and were already compared with the logged peak.
        """
        prior_trades = self.times.before(batch_id, dates)
        totals_on_stored_dates = self.times.on_stored_days(totals, dates)
        self.times.append(batch_df, batch_id)
        new_trades = self.times.written_by(batch_id, dates).select(self.times.columns)
        time_ranges = totals_on_stored_dates.groupBy(*TRADER_DAY_KEY).agg(
            add_micros(F.min("first_ts"), -rules.FREQUENCY_WINDOW).alias("span_start"),
            add_micros(F.max("last_trade.trade_ts"), rules.FREQUENCY_WINDOW).alias(
                "span_end"
            ),
        )
        # The rolling count scans its input more than once; materialize to avoid repeating the join.
        prior_in_range = materialize(
            prior_trades.join(repartition_for_skew_join(time_ranges), TRADER_DAY_KEY)
            .filter(F.col("trade_ts").between(F.col("span_start"), F.col("span_end")))
            .select(new_trades.columns)
        )
        counts = rules.with_rolling_counts(new_trades.unionByName(prior_in_range))

        keys = self.log.on_stored_days(totals, dates).select(
            *POSITION_KEY, "last_trade.trade_id"
        )
        keys = keys.withColumn("breach_type", F.lit(TRADE_FREQUENCY))
        logged_peaks = self.log.lookup(
            keys.withColumn("subject", rules.breach_subject()), batch_id, dates
        )
        logged_counts = logged_peaks.withColumns(
            {
                "rolling_count": F.col("breach_value").cast("bigint"),
                CLOCK_COLUMN: epoch_micros("trade_ts"),
            }
        )
        candidates = counts.unionByName(logged_counts.select(counts.columns))
        return rules.select_peak_counts(candidates, above=self.limits.frequency)

    def result(self) -> DataFrame:
        return self.log.rows().select(DATED_BREACH_SCHEMA.names)
