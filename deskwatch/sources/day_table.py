"""A date-partitioned Parquet table updated with the write-audit-publish pattern.

Spark's built-in save modes are not safe enough for a system of record: a partition that receives
no rows keeps its stale data, a crash mid-commit can lose a partition, and an append retried after
a crash duplicates rows. Each change is therefore written to a hidden staging folder, validated,
and only then published. The result is a standard partitioned table that any Parquet reader can use.

A table supports a single writer, and readers should not run while a change is being published.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from datetime import date
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from deskwatch.sources.constraints import Constraints
from deskwatch.sources.files import Location

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class DatePartitionedTable:
    """A table in ``folder``, partitioned by ``day_column``.

    Attributes:
        constraints: enforced on the rows of each change.
        sort_by: columns to sort each file by. If set, the input partitioning is preserved.
        gathers_days: whether to rebalance by date before writing. Ignored if ``sort_by`` is set.
    """

    folder: Location
    schema: StructType
    day_column: str
    constraints: Constraints | None = None
    sort_by: Sequence[str] = ()
    gathers_days: bool = True

    def prepare(self) -> None:
        """Create the table if it is missing, and publish any changes left pending by a crash."""
        self.folder.create()
        for change_id in (self.folder / "_pending").names():
            self._publish(change_id)

    def read(self, days: Iterable[date] | None = None) -> DataFrame:
        """Read the current rows. If ``days`` is given, only those partitions' files are listed."""
        if days is None:
            return self._scan(self.folder)
        partitions = self._folder_names(days).intersection(self.folder.names())
        if not partitions:
            return self.folder.spark.createDataFrame([], self.schema).filter(
                F.lit(False)
            )
        return self._scan(self.folder, sorted(partitions))

    def days(self) -> list[date]:
        """List the partition dates without reading any data."""
        values = (name.partition("=")[2] for name in self.folder.names())
        return [
            date.fromisoformat(value) for value in values if value != _NULL_PARTITION
        ]

    def unchecked(self) -> Self:
        """Return a copy without constraints, for writing rows that are already validated."""
        return replace(self, constraints=None)

    def ungathered(self) -> Self:
        """Return a copy that skips the rebalance, for input already clustered by date."""
        return replace(self, gathers_days=False)

    def has_change(self, change_id: str) -> bool:
        return (self.folder / "_applied" / change_id).exists()

    def append(
        self,
        df: DataFrame,
        change_id: str | None = None,
        audit: Callable[[DataFrame], None] | None = None,
    ) -> None:
        """Append ``df`` atomically.

        Args:
            change_id: idempotency key. If it has already been applied, the append is a no-op.
            audit: called with the staged rows before they are published. Raises to reject them.
        """
        if self._has_had(change_id):
            return
        with self._staged(df) as staging_dir:
            if audit:
                audit(self._scan(staging_dir))
            self._commit(staging_dir, change_id or staging_dir.name)

    def replace_days(
        self, df: DataFrame, days: Iterable[date] = (), change_id: str | None = None
    ) -> None:
        """Overwrite the partitions present in ``df``, and clear any others listed in ``days``.

        Replaced rows are archived under ``_applied`` as an audit trail rather than deleted.
        """
        if self._has_had(change_id):
            return
        with self._staged(df) as staging_dir:
            replaced_partitions = self._folder_names(days).union(staging_dir.names())
            for partition in replaced_partitions.intersection(self.folder.names()):
                (staging_dir / "_to_retire" / partition).create()
            self._commit(staging_dir, change_id or staging_dir.name)

    def _has_had(self, change_id: str | None) -> bool:
        self.prepare()
        return change_id is not None and self.has_change(change_id)

    def _folder_names(self, days: Iterable[date]) -> set[str]:
        return {f"{self.day_column}={day}" for day in days}

    def _scan(self, folder: Location, partitions: Sequence[str] = ()) -> DataFrame:
        paths = [(folder / name).pattern for name in partitions] or [folder.pattern]
        reader = folder.spark.read.schema(self.schema).option("basePath", folder.path)
        return reader.parquet(*paths).select(self.schema.names)

    def _lay_out(self, df: DataFrame) -> DataFrame:
        """Cast to the table schema, then rebalance by date or sort within partitions.

        Rebalancing avoids small files while still spreading a large day across many tasks.
        """
        df = df.select(
            [F.col(field.name).cast(field.dataType) for field in self.schema]
        )
        if self.gathers_days and not self.sort_by:
            return df.hint("rebalance", self.day_column)
        return df.sortWithinPartitions(self.day_column, *self.sort_by)

    @contextmanager
    def _staged(self, df: DataFrame) -> Iterator[Location]:
        with self.folder.staging() as staging_dir:
            self._lay_out(df).write.partitionBy(self.day_column).parquet(
                staging_dir.path
            )
            if self.constraints:
                self.constraints.enforce(self._scan(staging_dir))
            yield staging_dir

    def _commit(self, staging_dir: Location, change_id: str) -> None:
        # This rename is the commit point: after it, a restart finishes publishing the change.
        staging_dir.move_to((self.folder / "_pending").create() / change_id)
        self._publish(change_id)

    def _publish(self, change_id: str) -> None:
        """Move a pending change into the table. Safe to retry after a crash at any point."""
        change_dir = self.folder / "_pending" / change_id
        retire_markers = change_dir / "_to_retire"
        if retire_markers.exists():
            archive_dir = (change_dir / "_superseded").create()
            for partition in set(retire_markers.names()).intersection(
                self.folder.names()
            ):
                (self.folder / partition).move_to(archive_dir / partition)
            retire_markers.move_to(change_dir / "_retired")
        existing_partitions = set(self.folder.names())
        for partition in change_dir.names():
            if partition in existing_partitions:
                for file in (change_dir / partition).names():
                    (change_dir / partition / file).move_to(
                        self.folder / partition / file
                    )
            else:
                (change_dir / partition).move_to(self.folder / partition)
        change_dir.move_to((self.folder / "_applied").create() / change_id)
