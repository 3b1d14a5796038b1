"""Replay historical data through a streaming job to backfill its tables or test it."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from deskwatch.functions.clock import epoch_micros
from deskwatch.sources.files import Location
from deskwatch.sources.scratch import create_scratch_folder
from deskwatch.streaming.job import StreamJob

NUM_DELIVERIES = 3
BYTES_PER_BATCH = 8 << 30

_BOUNDARY_QUANTILE_ACCURACY = 100


def read_inbox_stream(
    inbox: Location, schema: StructType, batch_bytes: int | None = BYTES_PER_BATCH
) -> DataFrame:
    """Read the Parquet files under a folder and its subfolders as a stream.

    A backlog is processed in batches of about ``batch_bytes``, oldest files first.
    """
    reader = inbox.spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if batch_bytes:
        reader = reader.option("maxBytesPerTrigger", batch_bytes)
    return reader.parquet(inbox.path)


class ReplaySource:
    """Streams historical rows unchanged, split by arrival time into similarly sized deliveries.

    Files within a delivery are unordered, so with ``in_order`` each delivery is processed as a
    single batch. In that case, increase ``num_deliveries`` to get smaller batches.
    """

    def __init__(
        self,
        df: DataFrame,
        arrival_col: Column | str,
        num_deliveries: int = NUM_DELIVERIES,
        in_order: bool = False,
    ):
        folder = create_scratch_folder(df.sparkSession, "recording")
        self.deliveries = num_deliveries
        self._waiting = folder / "waiting"
        self._inbox = (folder / "inbox").create()

        arrival_micros = epoch_micros(arrival_col)
        quantiles = [i / num_deliveries for i in range(1, num_deliveries + 1)]
        (upper_bounds,) = df.agg(
            F.percentile_approx(arrival_micros, quantiles, _BOUNDARY_QUANTILE_ACCURACY)
        ).first()
        exceeds_bounds = (
            F.when(arrival_micros > bound, 1).otherwise(0)
            for bound in (upper_bounds or [])[:-1]
        )
        bucketed = df.withColumn("delivery", sum(exceeds_bounds, F.lit(0)))
        bucketed.write.partitionBy("delivery").parquet(self._waiting.path)
        self.stream = read_inbox_stream(
            self._inbox, df.schema, None if in_order else BYTES_PER_BATCH
        )

    def deliver(self, index: int) -> None:
        """Move one delivery into the inbox so that ``stream`` picks it up."""
        delivery_dir = self._waiting / f"delivery={index}"
        if delivery_dir.exists():
            delivery_dir.move_to(self._inbox / str(index))


def replay(job: StreamJob, *sources: ReplaySource) -> DataFrame:
    """Replay the sources through ``job`` and return its result.

    The job is stopped after each delivery and resumes from its checkpoint for the next.
    """
    for index in range(max(source.deliveries for source in sources)):
        for source in sources:
            source.deliver(index)
        job.catch_up(*(source.stream for source in sources))
    return job.result()
