"""Detect skewed (hot) groups that are too large for one task and split them into slices.

A window function processes each group in one task, which fails when one trader, symbol or day holds
a large share of the rows. This module samples the data to find such groups and picks boundaries to
range-partition each by its sort order. Sampling affects only the boundaries, never the results.

Groups are split once one exceeds an average shuffle partition, and each slice holds about half a
partition. There are at most ``MAX_SLICE_BOUNDARIES`` boundaries regardless of row count, which
bounds the size of all broadcast data about hot groups.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate, pairwise, starmap
from typing import Self

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deskwatch.schemas import INT, build_schema
from deskwatch.session import shuffle_partitions

SLICE_COLUMN = "_slice"
ON_BOUNDARY_COLUMN = "_on_cut"

MAX_SLICE_BOUNDARIES = 32_000
MIN_SLICE_ROWS_SETTING = "spark.deskwatch.minSliceRows"

_DEFAULT_MIN_SLICE_ROWS = 50_000
_SLICES_PER_PARTITION = 2
_SAMPLES_PER_SLICE = 100
_SEED = 1


def get_min_slice_rows(spark: SparkSession) -> int:
    """Return the row count at or below which a group is never split."""
    return int(spark.conf.get(MIN_SLICE_ROWS_SETTING, str(_DEFAULT_MIN_SLICE_ROWS)))


@dataclass(frozen=True)
class HotGroups:
    """The hot groups of a DataFrame and their slice boundaries.

    Attributes:
        cuts: the slice boundaries, with one row per hot group.
        slices: the range of slice ids for each hot group. Ids are consecutive across groups.
    """

    keys: Sequence[str]
    order: Sequence[str]
    cuts: DataFrame
    slices: Sequence[range]

    @classmethod
    def find(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_cols: Sequence[str],
        sizes: tuple[int, int] | None = None,
    ) -> Self | None:
        """Sample ``df`` to detect hot groups. Return None if there are none.

        Args:
            sizes: the row counts of ``df`` and of its largest group, if known. Avoids a scan.
        """
        spark = df.sparkSession
        target_slices = min(
            _SLICES_PER_PARTITION * shuffle_partitions(spark), MAX_SLICE_BOUNDARIES // 2
        )
        min_rows = get_min_slice_rows(spark)
        fraction = min(1.0, _SAMPLES_PER_SLICE / min_rows)
        total_rows, max_group_rows = sizes or _estimate_sizes(df, keys, fraction)
        if max_group_rows <= max(
            min_rows, _SLICES_PER_PARTITION * total_rows / target_slices
        ):
            return None

        slice_rows = max(min_rows, total_rows / target_slices)
        # Sampling yields about one boundary per slice. Any subset of boundaries gives the same
        # result, so the limit only turns that expected size into a hard upper bound.
        boundaries_df = _sample_slice_boundaries(
            df, keys, order_cols, slice_rows
        ).limit(MAX_SLICE_BOUNDARIES)
        grouped_df = boundaries_df.groupBy(F.struct(*keys).alias("_group")).agg(
            F.sort_array(F.collect_set(F.struct(*order_cols))).alias("_cuts")
        )
        boundary_table = grouped_df.toArrow()
        if not boundary_table.num_rows:
            return None
        offsets = list(
            accumulate(
                (len(boundaries) + 1 for boundaries in boundary_table["_cuts"]),
                initial=0,
            )
        )
        indexed_df = spark.createDataFrame(
            boundary_table.append_column(
                "_first_slice", pa.array(offsets[:-1], pa.int32())
            ),
            build_schema(grouped_df.schema, _first_slice=INT),
        )
        return cls(
            keys, order_cols, indexed_df, list(starmap(range, pairwise(offsets)))
        )

    @property
    def most_slices(self) -> int:
        return max(map(len, self.slices))

    def others(self, df: DataFrame) -> DataFrame:
        """Return the rows that are not in a hot group."""
        return self._join(df, "left_anti")

    def members(self, df: DataFrame) -> DataFrame:
        """Return the rows that are in a hot group."""
        return self._join(df, "left_semi")

    def sliced(self, df: DataFrame) -> DataFrame:
        """Return the rows in hot groups, with their slice id in ``SLICE_COLUMN``."""
        return self._search(df, "inner").drop(ON_BOUNDARY_COLUMN)

    def located(self, df: DataFrame) -> DataFrame:
        """Add ``SLICE_COLUMN`` (null outside hot groups) and the ``ON_BOUNDARY_COLUMN`` flag to all rows.

        A row exactly on a boundary belongs to the slice that starts there.
        """
        return self._search(df, "left")

    def copied_to_slices(self, df: DataFrame) -> DataFrame:
        """Return the rows in hot groups, replicated to every slice of their group."""
        slice_ids = F.sequence("_first_slice", F.col("_first_slice") + F.size("_cuts"))
        return self._join(df, "inner").select(
            *df.columns, F.explode(slice_ids).alias(SLICE_COLUMN)
        )

    def _join(self, df: DataFrame, how: str) -> DataFrame:
        return df.join(
            F.broadcast(self.cuts), F.struct(*self.keys) == F.col("_group"), how
        )

    def _search(self, df: DataFrame, how: str) -> DataFrame:
        """Count the boundaries at or before each row by binary search, using one projection per bit.

        Projections are code-generated together with the join and read the boundaries in place. A
        higher-order function is not, and would copy all boundaries for every row.
        """
        sort_key = F.struct(*self.order)
        num_passed = F.col("_passed")
        search_df = self._join(df, how).withColumn("_passed", F.lit(0))
        for bit in reversed(range((self.most_slices - 1).bit_length())):
            candidate = num_passed + 2**bit
            is_passed = F.get("_cuts", candidate - 1) <= sort_key
            search_df = search_df.withColumn(
                "_passed", F.when(is_passed, candidate).otherwise(num_passed)
            )
        slice_info = F.struct(
            (F.col("_first_slice") + num_passed).alias(SLICE_COLUMN),
            F.get("_cuts", num_passed - 1)
            .eqNullSafe(sort_key)
            .alias(ON_BOUNDARY_COLUMN),
        )
        # The generator blocks predicate pushdown, which would triple a filter's size at each projection.
        return search_df.select(*df.columns, F.inline(F.array(slice_info)))


def _estimate_sizes(
    df: DataFrame, keys: Sequence[str], fraction: float
) -> tuple[float, float]:
    """Estimate the row counts of ``df`` and of its largest group from a sample."""
    sample_df = df.select(*keys).sample(fraction, _SEED)
    top_counts = (
        sample_df.rollup(F.xxhash64(*keys)).count().orderBy(F.desc("count")).take(2)
    )
    total_rows, max_group_rows = [row["count"] for row in top_counts] or (0, 0)
    return total_rows / fraction, max_group_rows / fraction


def _sample_slice_boundaries(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str], slice_rows: float
) -> DataFrame:
    fraction = min(1.0, _SAMPLES_PER_SLICE / slice_rows)
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_cols))
    sample_df = (
        df.select(*keys, *order_cols)
        .sample(fraction, _SEED)
        .withColumn("_place", row_number)
    )
    return sample_df.filter(F.col("_place") % round(fraction * slice_rows) == 0)
