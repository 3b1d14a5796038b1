"""Streaming pre-trade checks that accept or reject incoming trades."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from deskwatch.functions.clock import arrival_time
from deskwatch.limits import DEFAULT_LIMITS, Limits
from deskwatch.operators.calendar import collect_distinct_dates
from deskwatch.operators.gate import (
    DECISION_SCHEMA,
    GATE_RECORD_SCHEMA,
    run_pre_trade_checks,
)
from deskwatch.operators.joins import semi_join_on_keys
from deskwatch.schemas import TRADER_DAY_KEY
from deskwatch.sources.files import Location
from deskwatch.sources.inputs import with_trade_date
from deskwatch.sources.scratch import materialize
from deskwatch.streaming.job import StreamJob
from deskwatch.streaming.tables import AppendTable


class PreTradeDecisions(StreamJob):
    """Checks each trade once, in arrival order, against the previously accepted trades.

    The decisions table also serves as the job's state: each batch starts from the accepted trades
    of the trader-days it contains. The stream must deliver trades in arrival order.
    """

    def __init__(self, folder: Location, limits: Limits = DEFAULT_LIMITS):
        super().__init__(folder)
        self.limits = limits
        self.decisions = AppendTable(
            folder / "decisions", GATE_RECORD_SCHEMA, "trade_date"
        )

    def transform(self, trades: DataFrame) -> DataFrame:
        return with_trade_date(trades)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        trader_days, size_stats = _summarize_trader_days(batch_df)
        dates = collect_distinct_dates(trader_days)
        lookup_keys = self.decisions.on_stored_days(trader_days, dates)
        prior_decisions = semi_join_on_keys(
            self.decisions.before(batch_id, dates), lookup_keys, TRADER_DAY_KEY
        )
        self.decisions.append(
            run_pre_trade_checks(
                batch_df, self.limits, arrival_time(), prior_decisions, size_stats
            ),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.decisions.rows().select(DECISION_SCHEMA.names)


def _summarize_trader_days(batch_df: DataFrame) -> tuple[DataFrame, tuple[int, int]]:
    """Compute a batch's trader-days and their total and maximum trade counts in a single pass."""
    observation = Observation()
    metrics = [F.sum("count").alias("total"), F.max("count").alias("largest")]
    trader_days = materialize(
        batch_df.groupBy(*TRADER_DAY_KEY).count().observe(observation, *metrics)
    )
    return trader_days, (observation.get["total"] or 0, observation.get["largest"] or 0)
