"""Base class for streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from deskwatch.sources.files import Location
from deskwatch.sources.scratch import scratch_scope
from deskwatch.streaming.tables import AppendTable


class StreamJob(ABC):
    """A streaming job that keeps its tables and its checkpoint under one folder.

    Attributes:
        compact_every: number of batches between compactions, which merge small files and drop
            superseded rows.
    """

    compact_every = 100

    def __init__(self, folder: Location):
        self.folder = folder

    def transform(self, *streams: DataFrame) -> DataFrame:
        """Apply stateless transformations. By default, return the single input stream unchanged."""
        (stream,) = streams
        return stream

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of the transformed stream. Must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main table."""

    @property
    def tables(self) -> list[AppendTable]:
        return [
            table for table in vars(self).values() if isinstance(table, AppendTable)
        ]

    def start(self, *streams: DataFrame, **trigger: str | bool) -> StreamingQuery:
        """Start or resume the job. ``trigger`` is passed to ``DataStreamWriter.trigger``."""
        for table in self.tables:
            table.stored.prepare()
        writer = (
            self.transform(*streams)
            .writeStream.option("checkpointLocation", (self.folder / "checkpoint").path)
            .foreachBatch(self._process)
        )
        return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, *streams: DataFrame) -> None:
        """Process all available data, then stop."""
        self.start(*streams, availableNow=True).awaitTermination()

    def _process(self, batch_df: DataFrame, batch_id: int) -> None:
        # Earlier batches are already committed and never retried, so they are safe to compact.
        if batch_id and batch_id % self.compact_every == 0:
            for table in self.tables:
                table.compact(range(batch_id - self.compact_every, batch_id))
        with scratch_scope():
            self.store(batch_df, batch_id)
