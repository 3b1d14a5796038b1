"""The firm's warehouse tables, stored under a single root folder."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from deskwatch.functions.text import row_id
from deskwatch.operators.joins import left_join_on_nullable
from deskwatch.schemas import (
    DATE,
    DATED_BREACH_SCHEMA,
    BOOLEAN,
    INPUT_SCHEMAS,
    LONG,
    MAX_BREACH_TYPE_LENGTH,
    MAX_NAME_LENGTH,
    REPORT_SCHEMA,
    REPORT_KEY,
    SIDES,
    TEXT,
    TIMESTAMP,
    TRADE_SCHEMA,
    build_schema,
)
from deskwatch.sources.constraints import Constraints, raise_on_violations
from deskwatch.sources.day_table import DatePartitionedTable
from deskwatch.sources.files import Location

_MAX_NAME_LENGTHS = dict.fromkeys(["trade_id", "symbol", "trader_id"], MAX_NAME_LENGTH)

TRADE_CONSTRAINTS = Constraints(
    unique=["trade_id"],
    required=TRADE_SCHEMA.names,
    max_lengths=_MAX_NAME_LENGTHS,
    allowed={"trade_type": SIDES},
)
BREACH_CONSTRAINTS = Constraints(
    unique=["breach_id"],
    required=["breach_id", "symbol", "trader_id", "breach_type"],
    max_lengths={**_MAX_NAME_LENGTHS, "breach_type": MAX_BREACH_TYPE_LENGTH},
)
REPORT_CONSTRAINTS = Constraints(
    unique=REPORT_KEY,
    required=["report_id", *REPORT_KEY],
    max_lengths=dict.fromkeys(["symbol", "trader_id"], MAX_NAME_LENGTH),
)

STORED_TRADE_SCHEMA = build_schema(
    TRADE_SCHEMA, created_at=TIMESTAMP, source=TEXT, amended=BOOLEAN, trade_date=DATE
)
LOG_ENTRY_SCHEMA = build_schema(
    DATED_BREACH_SCHEMA,
    breach_id=TEXT,
    flagged_at=TIMESTAMP,
    run_id=TEXT,
    imported_id=LONG,
)
STORED_REPORT_SCHEMA = build_schema(
    REPORT_SCHEMA, report_id=TEXT, generated_at=TIMESTAMP
)
QUARANTINE_SCHEMA = build_schema(
    INPUT_SCHEMAS["trade_feed"],
    reasons=TEXT,
    source=TEXT,
    run_id=TEXT,
    received_date=DATE,
)
JOURNAL_ENTRY_SCHEMA = build_schema(
    TRADE_SCHEMA,
    created_at=TIMESTAMP,
    source=TEXT,
    correction_id=LONG,
    corrected_at=TIMESTAMP,
    applied_date=DATE,
)
LOADED_FILE_SCHEMA = build_schema(
    folder=TEXT, file_name=TEXT, version=TEXT, loaded_date=DATE
)
UNIMPORTED_ROW_SCHEMA = build_schema(
    table_name=TEXT,
    outcome=TEXT,
    **{
        name: INPUT_SCHEMAS[name] for name in ("trades", "breach_log", "stored_reports")
    },
    business_date=DATE,
)

IMPORT = "import"


class Warehouse:
    """The tables maintained by the batch jobs.

    Args:
        strict: whether to also enforce valid sides and maximum name lengths.
            Not-null and unique constraints apply either way, except in non-strict imports.

    Attributes:
        trades: executed trades, each with the ``source`` it was loaded from.
        breach_log: breaches, partitioned by trade date. ``imported_id`` is an imported entry's id
            in the source log.
        reports: daily PnL per trader and symbol, with breach counts.
        quarantine: rejected feed rows, stored unchanged with their rejection reasons.
        correction_journal: applied corrections, each with the trade as originally booked.
        loaded_files: manifest of the drop files that have been loaded.
        import_quarantine: rows rejected on import, each in a struct column named after its table.
        exports: the folder of daily CSV reports.
    """

    def __init__(self, root: Location, strict: bool = True):
        def build_table(
            name: str, schema: StructType, day_column: str, constraints: Constraints
        ) -> DatePartitionedTable:
            if not strict:
                constraints = Constraints(constraints.unique, constraints.required)
            return DatePartitionedTable(root / name, schema, day_column, constraints)

        self.root = root
        self.spark = root.spark
        self.strict = strict
        self.trades = build_table(
            "trades", STORED_TRADE_SCHEMA, "trade_date", TRADE_CONSTRAINTS
        )
        self.breach_log = build_table(
            "breach_log", LOG_ENTRY_SCHEMA, "trade_date", BREACH_CONSTRAINTS
        )
        self.reports = build_table(
            "pnl_report", STORED_REPORT_SCHEMA, "report_date", REPORT_CONSTRAINTS
        )
        self.quarantine = DatePartitionedTable(
            root / "quarantine", QUARANTINE_SCHEMA, "received_date"
        )
        self.correction_journal = DatePartitionedTable(
            root / "corrections", JOURNAL_ENTRY_SCHEMA, "applied_date"
        )
        self.loaded_files = DatePartitionedTable(
            root / "loaded_files", LOADED_FILE_SCHEMA, "loaded_date"
        )
        self.import_quarantine = DatePartitionedTable(
            root / "unimported", UNIMPORTED_ROW_SCHEMA, "business_date"
        )
        self.exports = root / "reports"

    @property
    def tables(self) -> list[DatePartitionedTable]:
        return [
            table
            for table in vars(self).values()
            if isinstance(table, DatePartitionedTable)
        ]

    def prepare(self) -> None:
        """Create any missing tables, and publish any changes left pending by a crash."""
        for table in self.tables:
            table.prepare()

    def register(self, database: str) -> None:
        """Register the tables in the catalog as ``database.<table>`` and sync their partitions."""
        self.prepare()
        self.spark.sql("CREATE DATABASE IF NOT EXISTS IDENTIFIER(?)", [database])
        for table in self.tables:
            name = f"{database}.{table.folder.name}"
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) ({table.schema.toDDL()}) "
                f"USING parquet PARTITIONED BY ({table.day_column}) LOCATION :path",
                {"name": name, "path": table.folder.path},
            )
            self.spark.sql("REPAIR TABLE IDENTIFIER(?) SYNC PARTITIONS", [name])

    def used_trade_ids(self) -> DataFrame:
        """Return the ``trade_id`` of every stored or cancelled trade."""
        journal = self.correction_journal
        corrected_ids = journal.read(journal.days()).select("trade_id")
        return self.trades.read().select("trade_id").union(corrected_ids)

    def import_trades(self, trades: DataFrame, change_id: str = IMPORT) -> None:
        """Idempotently import an existing trades table."""
        df = trades.withColumns({"source": F.lit(IMPORT), "amended": F.lit(False)})
        self._import(self.trades, df, change_id)

    def import_breach_log(
        self, breach_log: DataFrame, trades: DataFrame, change_id: str = IMPORT
    ) -> None:
        """Idempotently import an existing log. Entries with no matching trade get a null date."""
        df = left_join_on_nullable(
            breach_log, trades.select("trade_id", "trade_date"), "trade_id"
        )
        lineage_columns = {"imported_id": F.col("breach_id"), "run_id": F.lit(IMPORT)}
        self._import(self.breach_log, df.withColumns(lineage_columns), change_id)

    def import_reports(self, reports: DataFrame, change_id: str = IMPORT) -> None:
        """Idempotently import an existing report table, generating any missing ``report_id``."""
        report_id = F.coalesce(F.col("report_id").cast("string"), row_id(*REPORT_KEY))
        self._import(
            self.reports, reports.withColumn("report_id", report_id), change_id
        )

    def _import(
        self, table: DatePartitionedTable, df: DataFrame, change_id: str
    ) -> None:
        def check_key_conflicts(staged_df: DataFrame) -> None:
            if table.folder.names():
                key_columns = list(table.constraints.unique)
                conflicts_df = (
                    table.read()
                    .join(staged_df, key_columns, "left_semi")
                    .select(key_columns)
                )
                raise_on_violations(conflicts_df, "rows are stored already")

        (table if self.strict else table.unchecked()).append(
            df, change_id, check_key_conflicts
        )
