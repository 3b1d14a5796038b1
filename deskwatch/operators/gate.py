"""Pre-trade checks that enforce the three limits before each trade instead of at end of day.

A rejected trade affects neither positions nor counts, so every decision depends on earlier ones in
the same trader-day. Window functions cannot express this. Instead, an ordered fold reduces each
trader-day to its few accepted trades, and every decision is then derived from those.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskwatch.functions.amounts import signed_quantity
from deskwatch.functions.clock import epoch_micros
from deskwatch.limits import (
    DEFAULT_LIMITS,
    EXPOSURE_CAP,
    POSITION_LIMIT,
    TRADE_FREQUENCY,
    Limits,
)
from deskwatch.operators.hot_groups import SLICE_COLUMN, HotGroups
from deskwatch.operators.rules import FREQUENCY_WINDOW
from deskwatch.schemas import (
    DATE,
    LONG,
    POSITION_KEY,
    TEXT,
    TRADER_DAY_KEY,
    build_schema,
)
from deskwatch.sources.scratch import LoopState, materialize

ACCEPTED = "accepted"

DECISION_SCHEMA = build_schema(
    trade_id=TEXT, trader_id=TEXT, symbol=TEXT, decision=TEXT, position_after=LONG
)
# A decision plus the trade fields needed to evaluate later trades.
GATE_RECORD_SCHEMA = build_schema(
    DECISION_SCHEMA, trade_date=DATE, clock=LONG, change=LONG
)

_QUEUE_ORDER = ["turn", "trade_id"]
# A high-volume trader has trades accepted about once an hour, roughly this fraction of a session.
_LOOKAHEAD_FRACTION = 1 / 6


def run_pre_trade_checks(
    trades: DataFrame,
    limits: Limits = DEFAULT_LIMITS,
    order_col: Column | str = "trade_ts",
    prior_decisions: DataFrame | None = None,
    sizes: tuple[int, int] | None = None,
) -> DataFrame:
    """Accept each trade or report the first limit it would breach, as ``GATE_RECORD_SCHEMA`` rows.

    Args:
        order_col: the timestamp that determines evaluation order; ties are broken by trade id.
        prior_decisions: the output of this function for previously evaluated trades.
        sizes: the row counts of ``trades`` and of its largest trader-day, if known.
    """
    pending_df = trades.select(
        "trade_id",
        *POSITION_KEY,
        epoch_micros("trade_ts").alias("clock"),
        signed_quantity().alias("change"),
        (F.col("trade_value") > limits.exposure).alias("over_cap"),
        epoch_micros(order_col).alias("turn"),
    )
    accepted_df = (
        pending_df.filter(F.lit(False))
        if prior_decisions is None
        else _filter_accepted(prior_decisions)
    )
    hot_groups = HotGroups.find(pending_df, TRADER_DAY_KEY, _QUEUE_ORDER, sizes)
    if hot_groups is None:
        return _evaluate_groups(pending_df, accepted_df, TRADER_DAY_KEY, limits).select(
            GATE_RECORD_SCHEMA.names
        )
    regular_df = _evaluate_groups(
        hot_groups.others(pending_df),
        hot_groups.others(accepted_df),
        TRADER_DAY_KEY,
        limits,
    )
    hot_df = _evaluate_hot_groups(
        hot_groups.sliced(pending_df),
        hot_groups.members(accepted_df),
        hot_groups,
        limits,
    )
    return regular_df.unionByName(hot_df.drop(SLICE_COLUMN)).select(
        GATE_RECORD_SCHEMA.names
    )


def _filter_accepted(decisions: DataFrame) -> DataFrame:
    return decisions.filter(F.col("decision") == ACCEPTED)


def _evaluate_hot_groups(
    pending_df: DataFrame, accepted_df: DataFrame, hot_groups: HotGroups, limits: Limits
) -> DataFrame:
    """Evaluate skewed trader-days that are too large for one task.

    The frequency limit keeps the number of accepted trades small, and given those, slices are
    independent. Each iteration speculatively evaluates every group's next unresolved slices in
    parallel against the confirmed accepted trades. The first slice to accept a trade is correct
    because no earlier slice accepted any, which resolves it and all slices before it. Once every
    accepted trade is known, all slices are evaluated in a single pass.
    """

    def evaluate_slices(df: DataFrame, confirmed_df: DataFrame) -> DataFrame:
        history_df = hot_groups.copied_to_slices(confirmed_df).filter(
            F.col("passed_in") < F.col(SLICE_COLUMN)
        )
        return _evaluate_groups(df, history_df, [*TRADER_DAY_KEY, SLICE_COLUMN], limits)

    # Sort by slice so that each iteration can use Parquet statistics to skip the other slices.
    pending_df = materialize(pending_df.sortWithinPartitions(SLICE_COLUMN))
    sentinel_slice = F.lit(-1).cast("bigint").alias("passed_in")
    confirmed_df = materialize(
        accepted_df.select(*POSITION_KEY, "clock", "change", sentinel_slice)
    )
    lookahead = 1 + int(hot_groups.most_slices * _LOOKAHEAD_FRACTION)
    loop, unresolved_slices = LoopState(), hot_groups.slices
    while any(unresolved_slices):
        batch_slices = [
            slice_id for group in unresolved_slices for slice_id in group[:lookahead]
        ]
        candidates_df = pending_df.filter(
            F.col(SLICE_COLUMN).isin(batch_slices) & ~F.col("over_cap")
        )
        tentative_df = _filter_accepted(
            evaluate_slices(candidates_df, confirmed_df)
        ).withColumnRenamed(SLICE_COLUMN, "passed_in")
        tentative_df, _ = loop.advance(
            confirmed_df.unionByName(tentative_df.select(confirmed_df.columns))
        )
        accepting_slices = {
            slice_id
            for (slice_id,) in tentative_df.select("passed_in").distinct().collect()
        }
        unresolved_slices = [
            _remaining_slices(group, lookahead, accepting_slices)
            for group in unresolved_slices
        ]
        retry_slices = [
            slice_id
            for group in unresolved_slices
            for slice_id in group
            if slice_id in accepting_slices
        ]
        confirmed_df = tentative_df.filter(~F.col("passed_in").isin(retry_slices))
    return evaluate_slices(pending_df, confirmed_df)


def _remaining_slices(
    slices: range, num_evaluated: int, accepting_slices: set[int]
) -> range:
    """Return the slices of a group still unresolved after evaluating the first ``num_evaluated``."""
    for num_resolved, slice_id in enumerate(slices[:num_evaluated], start=1):
        if slice_id in accepting_slices:
            return slices[num_resolved:]
    return slices[num_evaluated:]


def _evaluate_groups(
    pending_df: DataFrame, accepted_df: DataFrame, keys: list[str], limits: Limits
) -> DataFrame:
    """Evaluate each group's pending trades. Already accepted trades have a null ``turn`` and sort first."""
    history_df = accepted_df.select(*keys, "symbol", "clock", "change")
    combined_df = pending_df.unionByName(history_df, allowMissingColumns=True)
    trade_struct = F.struct(*_QUEUE_ORDER, "symbol", "clock", "change", "over_cap")
    sorted_trades = F.sort_array(F.collect_list(trade_struct)).alias("queue")
    grouped_df = combined_df.repartition(*keys).groupBy(*keys).agg(sorted_trades)
    empty_array = F.slice("queue", 1, 0)
    accepted_trades = F.aggregate(
        "queue",
        empty_array,
        lambda acc, trade: _append_if_within_limits(acc, trade, limits),
    )
    # Wrap the fold in a generator (explode) so it runs once per group rather than once per trade.
    folded_df = grouped_df.withColumn(
        "accepted", F.explode(F.array(accepted_trades["trade_id"]))
    )
    is_accepted = F.col("turn").isNull() | F.array_contains(
        "accepted", F.col("trade_id")
    )
    flagged_df = folded_df.select(*keys, "accepted", F.inline("queue")).withColumn(
        "passes", is_accepted
    )

    running_window = Window.partitionBy(*keys, "symbol").orderBy(*_QUEUE_ORDER)
    position = F.sum(F.when(F.col("passes"), F.col("change")).otherwise(0)).over(
        running_window
    )
    decision = (
        F.when(F.col("passes"), ACCEPTED)
        .when(
            F.abs(F.col("position_after") + F.col("change")) > limits.position,
            POSITION_LIMIT,
        )
        .when(F.col("over_cap"), EXPOSURE_CAP)
        .otherwise(TRADE_FREQUENCY)
    )
    decisions_df = flagged_df.withColumn("position_after", position).withColumn(
        "decision", decision
    )
    return decisions_df.drop("accepted", "passes").dropna(subset="turn")


def _append_if_within_limits(accepted: Column, trade: Column, limits: Limits) -> Column:
    """Append ``trade`` to the ``accepted`` array unless it breaches a limit."""

    def is_in_window(other: Column) -> Column:
        return other["clock"].between(
            trade["clock"] - FREQUENCY_WINDOW + 1, trade["clock"]
        )

    def reaches_frequency_limit(trades: Column) -> Column:
        return F.size(F.filter(trades, is_in_window)) >= limits.frequency

    def add_to_position(position: Column, other: Column) -> Column:
        return position + F.when(
            other["symbol"] == trade["symbol"], other["change"]
        ).otherwise(0)

    # Check the latest accepted trades first: this short-circuits most of a busy trader's rejections.
    latest_trades = F.slice(accepted, -max(limits.frequency, 1), limits.frequency)
    position = F.aggregate(accepted, trade["change"], add_to_position)
    is_rate_limited = reaches_frequency_limit(latest_trades) | reaches_frequency_limit(
        accepted
    )
    breaches_limit = (
        trade["over_cap"] | is_rate_limited | (F.abs(position) > limits.position)
    )
    is_accepted = trade["turn"].isNull() | ~breaches_limit
    return F.when(is_accepted, F.concat(accepted, F.array(trade))).otherwise(accepted)
