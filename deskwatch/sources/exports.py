"""Reader for Parquet or CSV table exports from another installation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskwatch.schemas import INPUT_SCHEMAS, TEXT, build_schema
from deskwatch.sources.constraints import ConstraintViolation
from deskwatch.sources.csv_files import csv_columns, is_csv, read_csv
from deskwatch.sources.files import Location

_COLUMN_RENAMES = {"timestamp": "trade_ts"}
_AUDIT_TIMESTAMP_COLUMNS = {"created_at", "flagged_at", "generated_at"}


def read_export(export: Location, table: str) -> DataFrame:
    """Read the file or folder ``export`` and conform it to the input schema of ``table``.

    Columns may be in any order, and ``timestamp`` is accepted as an alias for ``trade_ts``. Extra
    columns are ignored, and only the audit timestamp columns are optional.

    Raises:
        ConstraintViolation: if a required column is missing.
    """
    target_schema = INPUT_SCHEMAS[table]
    is_csv_export = any(map(is_csv, export.names()))
    source_columns = (
        csv_columns(export)
        if is_csv_export
        else export.spark.read.parquet(export.pattern).columns
    )
    column_mapping = {
        name: _COLUMN_RENAMES.get(name.lower(), name.lower()) for name in source_columns
    }
    missing_columns = set(target_schema.names).difference(column_mapping.values())
    if missing_columns - _AUDIT_TIMESTAMP_COLUMNS:
        raise ConstraintViolation(
            f"{export.path} lacks {sorted(missing_columns - _AUDIT_TIMESTAMP_COLUMNS)}"
        )

    types = {field.name: field.dataType for field in target_schema}
    read_schema = build_schema(
        **{source: types.get(target, TEXT) for source, target in column_mapping.items()}
    )
    read_parquet = export.spark.read.schema(read_schema).parquet
    df = (
        read_csv(export, read_schema) if is_csv_export else read_parquet(export.pattern)
    )
    null_columns = {name: F.lit(None).cast(types[name]) for name in missing_columns}
    return (
        df.withColumnsRenamed(column_mapping)
        .withColumns(null_columns)
        .select(target_schema.names)
    )
