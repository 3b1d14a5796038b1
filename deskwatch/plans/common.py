"""Shared run date and storage helpers for the built-in queries."""

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager, nullcontext
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from deskwatch.sources.database import Database, embedded_database
from deskwatch.sources.scratch import create_scratch_folder
from deskwatch.sources.warehouse import Warehouse

RUN_DATE = date(2024, 6, 15)


def create_scratch_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty, non-strict warehouse that does not validate names or sides in trades."""
    warehouse = Warehouse(create_scratch_folder(spark, "warehouse"), strict=False)
    warehouse.prepare()
    return warehouse


def open_configured_or_embedded_database(
    spark: SparkSession,
) -> AbstractContextManager[Database]:
    """Open the database in the session config, falling back to a new embedded database."""
    configured = Database.configured(spark)
    return nullcontext(configured) if configured else embedded_database(spark)


@contextmanager
def database_with_trades(trades: DataFrame) -> Iterator[Database]:
    """Yield the configured or embedded database after inserting any missing ``trades``.

    Tables are created in non-strict mode, so names and sides are not validated.
    """
    with open_configured_or_embedded_database(trades.sparkSession) as database:
        database.create_tables(strict=False)
        database.append_trades(
            trades.join(database.read_all_trades(), "trade_id", "left_anti")
        )
        yield database
