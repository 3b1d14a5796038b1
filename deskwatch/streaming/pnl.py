"""Incrementally update daily PnL as trades or their corrections arrive."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from deskwatch.operators.corrections import (
    CORRECTION_ORDER_COLUMNS,
    is_newer_than,
    get_latest_corrections,
    correction_order_fields,
    with_correction_applied,
)
from deskwatch.operators.pnl import add_up_pnl, compute_daily_pnl, to_pnl_deltas
from deskwatch.schemas import (
    DATE,
    BOOLEAN,
    INT,
    LONG,
    PNL_SCHEMA,
    REPORT_KEY,
    TIMESTAMP,
    TRADE_SCHEMA,
    build_schema,
)
from deskwatch.sources.files import Location
from deskwatch.sources.inputs import with_trade_date
from deskwatch.sources.scratch import materialize
from deskwatch.streaming.job import StreamJob
from deskwatch.streaming.tables import UpsertTable

_INITIAL_BATCH_ID = -1
_TRADE_VERSION_SCHEMA = build_schema(TRADE_SCHEMA, trade_date=DATE, cancelled=BOOLEAN)
_VERSION_KEY = ["booked_date", "trade_id"]


class LivePnl(StreamJob):
    """Keeps the daily PnL table up to date. Late trades are never dropped."""

    def __init__(self, folder: Location):
        super().__init__(folder)
        self.pnl = UpsertTable(folder / "pnl", PNL_SCHEMA, "report_date", REPORT_KEY)

    def transform(self, trades: DataFrame) -> DataFrame:
        return to_pnl_deltas(with_trade_date(trades))

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.pnl.upsert(self.pnl.added_up(batch_df, batch_id, add_up_pnl), batch_id)

    def result(self) -> DataFrame:
        return self.pnl.rows()


class CorrectedPnl(StreamJob):
    """Applies a stream of amendments and cancellations to trades and their daily PnL.

    The ``booked`` trades are never modified; the current versions of corrected trades override
    them on read. PnL is adjusted by the delta between a trade's previous and new versions.
    Corrections do not include the booking date, so the job writes a copy of the booked trades,
    hash-partitioned by trade ID into ``num_buckets`` buckets. Each batch reads only the buckets
    for its trade IDs.
    """

    def __init__(self, folder: Location, booked: DataFrame, num_buckets: int = 64):
        super().__init__(folder)
        self.parts = num_buckets
        self._by_id = folder / f"booked_in_{num_buckets}_parts"
        self.booked = booked.select(*TRADE_SCHEMA.names, "trade_date")
        version_schema = build_schema(
            _TRADE_VERSION_SCHEMA,
            booked_date=DATE,
            corrected_at=TIMESTAMP,
            correction_id=LONG,
        )
        self.versions = UpsertTable(
            folder / "versions", version_schema, "booked_date", _VERSION_KEY
        )
        self.pnl = UpsertTable(folder / "pnl", PNL_SCHEMA, "report_date", REPORT_KEY)

    def start(self, *streams: DataFrame, **trigger: str | bool) -> StreamingQuery:
        self.pnl.upsert(compute_daily_pnl(self.booked), _INITIAL_BATCH_ID)
        if not self._by_id.exists():
            bucketed = self.booked.withColumn("part", self._part()).hint(
                "rebalance", "part"
            )
            bucketed = bucketed.sortWithinPartitions("part", "trade_id")
            self._by_id.publish(bucketed.write.partitionBy("part").parquet)
        return super().start(*streams, **trigger)

    def _part(self) -> Column:
        return F.pmod(F.hash("trade_id"), F.lit(self.parts))

    def _booked_near(self, keys: DataFrame) -> DataFrame:
        """Read all booked trades in the buckets that contain the trade IDs in ``keys``."""
        buckets = [
            bucket for (bucket,) in keys.select(self._part()).distinct().collect()
        ]
        reader = self.folder.spark.read.schema(
            build_schema(self.booked.schema, part=INT)
        )
        return (
            reader.parquet(self._by_id.pattern)
            .filter(F.col("part").isin(buckets))
            .drop("part")
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        changes = materialize(self._changes(batch_df, batch_id))
        self.versions.upsert(changes, batch_id)
        is_active = ~F.col("cancelled")
        deltas = to_pnl_deltas(changes.filter(is_active)).unionByName(
            to_pnl_deltas(changes.select("former.*").filter(is_active), sign=-1)
        )
        updated_pnl = self.pnl.added_up(deltas, batch_id, add_up_pnl)
        self.pnl.upsert(updated_pnl, batch_id, remove_if=F.col("trade_count") == 0)

    def _changes(self, corrections: DataFrame, batch_id: int) -> DataFrame:
        """Return the new version of each changed trade, with its previous version in ``former``."""
        # Materialize first so Spark knows this side is small and avoids shuffling booked trades.
        latest = materialize(get_latest_corrections(corrections))
        matched = materialize(self._booked_near(latest).join(latest, "trade_id"))
        matched = matched.withColumn("booked_date", F.col("trade_date"))
        current_versions = self.versions.lookup(matched, batch_id).select(
            "trade_id",
            F.struct(*CORRECTION_ORDER_COLUMNS).alias("applied"),
            F.struct(*_TRADE_VERSION_SCHEMA.names).alias("version"),
        )
        booked_version = F.struct(*self.booked.columns, F.lit(False).alias("cancelled"))
        pending = (
            matched.join(current_versions, "trade_id", "left")
            .filter(is_newer_than("applied"))
            .withColumn("former", F.coalesce("version", booked_version))
        )
        return with_correction_applied(pending).select(
            *_TRADE_VERSION_SCHEMA.names,
            "booked_date",
            *correction_order_fields("correction"),
            "former",
        )

    def trades(self) -> DataFrame:
        """Return all trades with the corrections received so far applied."""
        versions = self.versions.rows()
        amended = versions.filter(~F.col("cancelled")).select(self.booked.columns)
        return self.booked.join(versions, "trade_id", "left_anti").unionByName(amended)

    def result(self) -> DataFrame:
        return self.pnl.rows()
