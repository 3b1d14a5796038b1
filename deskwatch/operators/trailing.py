"""Rolling sums over a trailing time window that ends at each trade."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from deskwatch.functions.amounts import coalesce_zero
from deskwatch.functions.clock import DAY, epoch_micros
from deskwatch.operators.hot_groups import ON_BOUNDARY_COLUMN, SLICE_COLUMN, HotGroups
from deskwatch.operators.ordered import Amounts

CLOCK_COLUMN = "clock"
MAX_BROADCAST_CELLS = 250_000

_PHASE_COLUMN = "_phase"
_CELL_COLUMN = "_cell"


def with_trailing_sums(
    trades: DataFrame, keys: Sequence[str], width: int, amounts: Amounts
) -> DataFrame:
    """Add to each trade at time t the sum of each amount over its group in (t - width, t].

    ``keys`` must include the trade date. ``width`` and t are in microseconds, and t is added as
    ``CLOCK_COLUMN``. Trades with the same timestamp are included in each other's sums.
    """
    df = trades.withColumn(CLOCK_COLUMN, epoch_micros("trade_ts"))
    with_phase = df.withColumn(_PHASE_COLUMN, F.pmod(CLOCK_COLUMN, F.lit(width)))
    hot_groups = HotGroups.find(with_phase, keys, [_PHASE_COLUMN])
    if hot_groups is None:
        return df.withColumns(
            _trailing_sum_columns(
                amounts, Window.partitionBy(*keys).orderBy(CLOCK_COLUMN), width
            )
        )
    return _with_sliced_trailing_sums(with_phase, hot_groups, width, amounts).select(
        *df.columns, *amounts
    )


def _trailing_sum_columns(
    amounts: Amounts, window: WindowSpec, width: int
) -> dict[str, Column]:
    """Express each trailing sum as the difference of two cumulative sums.

    With a sliding frame, Spark would recompute the whole sum for every row.
    """
    cumulative_frame = window.rangeBetween(Window.unboundedPreceding, 0)
    expired_frame = window.rangeBetween(Window.unboundedPreceding, -width)
    return {
        name: coalesce_zero(F.sum(amount).over(cumulative_frame))
        - coalesce_zero(F.sum(amount).over(expired_frame))
        for name, amount in amounts.items()
    }


def _with_sliced_trailing_sums(
    df: DataFrame, hot_groups: HotGroups, width: int, amounts: Amounts
) -> DataFrame:
    """Compute trailing sums with hot groups split across tasks, still in one shuffle of the rows.

    Hot groups are sliced by *phase* (timestamp modulo ``width``): with a one-hour width, a slice
    may hold minutes 10 to 15 of every hour. Both edges of a trade's window then fall in its own
    slice, where a window function sums them. The interior consists of whole *cells* (one slice in
    one hour), which are added from a table of pre-aggregated cell totals.

    Each slice boundary is a separate cell. Trades on a boundary get their entire sum from that
    table and need not be co-located, so any number of them can share a timestamp without skew.
    """
    is_on_boundary = F.col(ON_BOUNDARY_COLUMN)
    cells_per_period = 2 * hot_groups.most_slices
    period_index = F.call_function(
        "div", F.col(CLOCK_COLUMN) - F.col(_PHASE_COLUMN), F.lit(width)
    )
    cell_index = (
        period_index * cells_per_period
        + 2 * F.col(SLICE_COLUMN)
        - is_on_boundary.cast("int")
    )

    cell_totals = (
        hot_groups.located(hot_groups.members(df))
        .groupBy(
            *hot_groups.keys,
            SLICE_COLUMN,
            ON_BOUNDARY_COLUMN,
            cell_index.alias(_CELL_COLUMN),
        )
        .agg(
            *(
                coalesce_zero(F.sum(amount)).alias(name)
                for name, amount in amounts.items()
            )
        )
    )
    cell_window = Window.partitionBy(*hot_groups.keys).orderBy(_CELL_COLUMN)
    trailing_cell_sums = _trailing_sum_columns(
        {name: F.col(name) for name in amounts}, cell_window, cells_per_period
    )
    interior_columns = [
        F.when(is_on_boundary, total).otherwise(total - F.col(name)).alias(name)
        for name, total in trailing_cell_sums.items()
    ]
    interior_sums = cell_totals.select(
        SLICE_COLUMN, _CELL_COLUMN, F.struct(*interior_columns).alias("_between")
    )

    slice_window = Window.partitionBy(*hot_groups.keys, SLICE_COLUMN, "_alone").orderBy(
        CLOCK_COLUMN
    )
    edge_amounts = {
        name: F.when(~is_on_boundary, amount) for name, amount in amounts.items()
    }
    partial_sums = (
        hot_groups.located(df)
        .withColumns(
            {
                _CELL_COLUMN: cell_index,
                "_alone": F.when(is_on_boundary, F.col("trade_id")),
            }
        )
        .withColumns(_trailing_sum_columns(edge_amounts, slice_window, width))
    )
    # A slice has two cells per window-length period in a day, regardless of its row count.
    if 2 * hot_groups.slices[-1].stop * (DAY // width + 1) <= MAX_BROADCAST_CELLS:
        partial_sums = partial_sums.join(
            F.broadcast(interior_sums), [SLICE_COLUMN, _CELL_COLUMN], "left"
        )
    else:
        # Salt the null join keys of rows outside hot groups with non-matching values to avoid skew.
        salted_slice = F.coalesce(
            SLICE_COLUMN, F.bitwise_not(F.pmod(F.hash("trade_id"), F.lit(2**30)))
        )
        partial_sums = partial_sums.withColumn(SLICE_COLUMN, salted_slice).join(
            interior_sums, [SLICE_COLUMN, _CELL_COLUMN], "left"
        )
    totals = {
        name: F.col(name) + coalesce_zero(F.col("_between")[name]) for name in amounts
    }
    return partial_sums.withColumns(totals)
