"""Date-partitioned tables written by micro-batches.

Each batch appends only its own rows, as a single commit keyed by batch ID. Writes are idempotent:
when Spark retries a batch after a restart, tables that already have the commit are skipped, so no
rows are lost or duplicated.
"""

from collections.abc import Callable, Iterable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from deskwatch.operators.calendar import collect_distinct_dates
from deskwatch.operators.joins import semi_join_on_keys
from deskwatch.schemas import BOOLEAN, LONG, build_schema
from deskwatch.sources.day_table import DatePartitionedTable
from deskwatch.sources.files import Location


class AppendTable:
    """An append-only table. Each stored row records its batch ID in the ``batch`` column."""

    def __init__(self, folder: Location, schema: StructType, partition_column: str):
        self.columns = schema.names
        self.stored = DatePartitionedTable(
            folder, build_schema(schema, batch=LONG), partition_column
        )

    def append(self, df: DataFrame, batch_id: int) -> None:
        self.stored.append(df.withColumn("batch", F.lit(batch_id)), f"batch_{batch_id}")

    def rows(self) -> DataFrame:
        """Return the current contents of the table."""
        return self._current(self.stored.read()).select(self.columns)

    def before(self, batch_id: int, dates: Iterable[date]) -> DataFrame:
        """Return the stored rows for ``dates`` written by batches before ``batch_id``."""
        return self.stored.read(dates).filter(F.col("batch") < batch_id)

    def written_by(self, batch_id: int, dates: Iterable[date]) -> DataFrame:
        """Return the stored rows for ``dates`` written by batch ``batch_id``."""
        return self.stored.read(dates).filter(F.col("batch") == batch_id)

    def on_stored_days(self, keys: DataFrame, dates: Iterable[date]) -> DataFrame:
        """Filter ``keys`` to the ``dates`` that have a partition, since no others can match."""
        stored_dates = sorted(set(dates).intersection(self.stored.days()))
        return keys.filter(F.col(self.stored.day_column).isin(stored_dates))

    def compact(self, batch_ids: range) -> None:
        """Compact the partitions written by ``batch_ids``, which must be the latest batches."""
        change_id = f"compaction_{batch_ids.stop}"
        if not self.stored.has_change(change_id):
            recent_rows = self.stored.read().filter(F.col("batch") >= batch_ids.start)
            dates = collect_distinct_dates(recent_rows, self.stored.day_column)
            self.stored.replace_days(
                self._current(self.stored.read(dates)), dates, change_id
            )

    def _current(self, stored_rows: DataFrame) -> DataFrame:
        return stored_rows


class UpsertTable(AppendTable):
    """A merge-on-read table in which batches upsert or delete rows by key.

    Args:
        precedence: ordering expression; for each key, the row with the highest value is kept.
    """

    def __init__(
        self,
        folder: Location,
        schema: StructType,
        partition_column: str,
        key: Sequence[str],
        precedence: Column | str = "batch",
    ):
        super().__init__(
            folder, build_schema(schema, removed=BOOLEAN), partition_column
        )
        self.columns = schema.names
        self.key = key
        self.precedence = precedence

    def upsert(
        self, df: DataFrame, batch_id: int, remove_if: Column | bool = False
    ) -> None:
        """Upsert rows by key, writing a tombstone instead where ``remove_if`` is true."""
        self.append(df.withColumn("removed", F.lit(remove_if)), batch_id)

    def lookup(
        self, keys: DataFrame, batch_id: int, dates: Sequence[date] | None = None
    ) -> DataFrame:
        """Return the rows for ``keys`` as they were before batch ``batch_id``.

        Only the partitions for ``dates`` are read, which default to the dates in ``keys``.
        """
        dates = (
            collect_distinct_dates(keys, self.stored.day_column)
            if dates is None
            else dates
        )
        changes = semi_join_on_keys(self.before(batch_id, dates), keys, self.key)
        return self._current(changes).select(self.columns)

    def added_up(
        self,
        deltas: DataFrame,
        batch_id: int,
        aggregate: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Combine a batch's ``deltas`` with the prior rows for their keys using ``aggregate``."""
        return aggregate(
            deltas.unionByName(self.lookup(deltas, batch_id).select(deltas.columns))
        )

    def _current(self, stored_rows: DataFrame) -> DataFrame:
        value_columns = [name for name in stored_rows.columns if name not in self.key]
        winning_row = F.max_by(F.struct(*value_columns), self.precedence).alias("row")
        merged = (
            stored_rows.groupBy(*self.key).agg(winning_row).select(*self.key, "row.*")
        )
        return merged.filter(~F.col("removed"))
