"""Skew-tolerant running aggregates over ordered groups of any size.

Normal groups use a plain window, which costs one shuffle. Hot groups are split into slices that are
scanned in parallel, and each slice is then offset by the aggregates of the preceding slices.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from deskwatch.operators.hot_groups import SLICE_COLUMN, HotGroups
from deskwatch.sources.scratch import materialize

Amounts = Mapping[str, Column]
Computation = Callable[[DataFrame, "Scan"], DataFrame]


@dataclass(frozen=True)
class Scan:
    """Running aggregates partitioned by ``keys`` and sorted by ``order``, which must have no ties.

    Attributes:
        sliced: whether the rows belong to hot groups and have a ``SLICE_COLUMN``.
        partitions: if set, the partition count. Slice n goes to partition n instead of being hashed.
    """

    keys: Sequence[str]
    order: Sequence[str]
    sliced: bool = False
    partitions: int | None = None
    descending: bool = False

    def sums(self, df: DataFrame, exprs: Amounts, inclusive: bool = True) -> DataFrame:
        """Add running sums, including the current row if ``inclusive``. Null if there are no values."""
        return self._running(df, exprs, inclusive, F.sum, _add_ignoring_nulls)

    def maxima(
        self, df: DataFrame, exprs: Amounts, inclusive: bool = True
    ) -> DataFrame:
        """Add running maxima, including the current row if ``inclusive``. Null if there are no values."""
        return self._running(df, exprs, inclusive, F.max, F.greatest)

    def backwards(self) -> Self:
        return replace(self, descending=not self.descending)

    def reorder(
        self, df: DataFrame, order_by: Sequence[str], transform: Computation
    ) -> DataFrame:
        """Scan the same groups in a different sort order. Unsliced groups need no second shuffle."""
        if self.sliced:
            return scan_groups(
                materialize(df.drop(SLICE_COLUMN)), self.keys, order_by, transform
            )
        return transform(df, Scan(self.keys, order_by))

    def _frame(
        self, keys: Sequence[str], order_by: Sequence[str], inclusive: bool
    ) -> WindowSpec:
        direction = F.desc if self.descending else F.asc
        window = Window.partitionBy(*keys).orderBy(*map(direction, order_by))
        return window.rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)

    def _running(
        self,
        df: DataFrame,
        exprs: Amounts,
        inclusive: bool,
        agg_func: Callable[[Column | str], Column],
        combine_func: Callable[[Column, Column], Column],
    ) -> DataFrame:
        partition_cols = [*self.keys, SLICE_COLUMN] if self.sliced else self.keys
        running_window = self._frame(partition_cols, self.order, inclusive)
        partitioned_df = (
            df.repartitionById(self.partitions, SLICE_COLUMN) if self.partitions else df
        )
        running_df = partitioned_df.withColumns(
            {name: agg_func(expr).over(running_window) for name, expr in exprs.items()}
        )
        if not self.sliced:
            return running_df

        slice_totals = df.groupBy(*partition_cols).agg(
            *(agg_func(expr).alias(name) for name, expr in exprs.items())
        )
        preceding_window = self._frame(self.keys, [SLICE_COLUMN], inclusive=False)
        offset = F.struct(
            *(agg_func(name).over(preceding_window).alias(name) for name in exprs)
        )
        # Safe to broadcast: one row per slice, so at most twice the maximum number of split points.
        slice_offsets = slice_totals.select(SLICE_COLUMN, offset.alias("_carried"))
        return (
            running_df.join(F.broadcast(slice_offsets), SLICE_COLUMN)
            .withColumns(
                {
                    name: combine_func(F.col(name), F.col("_carried")[name])
                    for name in exprs
                }
            )
            .drop("_carried")
        )


def _add_ignoring_nulls(left: Column, right: Column) -> Column:
    return F.coalesce(left + right, left, right)


def scan_groups(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], transform: Computation
) -> DataFrame:
    """Apply ``transform`` separately to normal and hot groups, then union the results.

    ``transform`` receives complete groups and the matching ``Scan``. Between scans it may add
    columns and filter rows, but it must preserve its input columns.
    """
    hot_groups = HotGroups.find(df, keys, order_by)
    if hot_groups is None:
        return transform(df, Scan(keys, order_by))
    normal_df = transform(hot_groups.others(df), Scan(keys, order_by))
    sliced_df = transform(
        materialize(hot_groups.sliced(df)), Scan(keys, order_by, sliced=True)
    )
    return normal_df.unionByName(sliced_df.drop(SLICE_COLUMN))


def with_running_sums(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], exprs: Amounts
) -> DataFrame:
    """Add the running sum of each expression within its group, including the current row."""
    return scan_groups(
        df, keys, order_by, lambda groups_df, scan: scan.sums(groups_df, exprs)
    )


def with_row_number(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add a consecutive, 1-based row number within each group.

    A normal group ends up in one partition; a hot group spans consecutive partitions in row order.
    """
    increment = {output_col: F.lit(1)}
    hot_groups = HotGroups.find(df, keys, order_by)
    if hot_groups is None:
        return Scan(keys, order_by).sums(df, increment)
    normal_df = Scan(keys, order_by).sums(hot_groups.others(df), increment)
    sliced_scan = Scan(
        keys, order_by, sliced=True, partitions=hot_groups.slices[-1].stop
    )
    return normal_df.unionByName(
        sliced_scan.sums(hot_groups.sliced(df), increment).drop(SLICE_COLUMN)
    )
