"""Column expressions for row ids and fixed-width text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN = "unknown"


def row_id(*key_columns: str) -> Column:
    """Hash the key columns into a deterministic 128-bit id that is stable across task retries."""
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    hash_inputs = [*key_columns, *(F.col(name).isNull() for name in key_columns)]
    return F.concat(
        *(
            F.lpad(F.hex(F.xxhash64(F.lit(salt), *hash_inputs)), 16, "0")
            for salt in (0, 1)
        )
    )


def align_left(value: Column, width: int) -> Column:
    """Right-pad with spaces to ``width`` code points, without truncating longer text."""
    text = value.cast("string")
    return F.rpad(text, F.greatest(F.length(text), F.lit(width)), " ")


def align_right(value: Column, width: int, fill: str = " ") -> Column:
    """Left-pad with ``fill`` to ``width`` code points, without truncating longer text."""
    text = value.cast("string")
    return F.lpad(text, F.greatest(F.length(text), F.lit(width)), fill)


def coalesce_unknown(label: Column | str) -> Column:
    return F.coalesce(label, F.lit(UNKNOWN))
