"""Data fingerprints that let a restarted job detect whether its input has changed."""

import hashlib
import re
from collections import defaultdict
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EMPTY_FINGERPRINT = "0"

_PARTITION_FILE_PATTERN = re.compile(r"=(\d{4}-\d\d-\d\d)/([^/]+)$")


def compute_fingerprint(df: DataFrame) -> str:
    """Return an order-independent fingerprint of all rows."""
    hash_sum = F.sum(F.xxhash64(*df.columns).cast("decimal(20)"))
    return df.agg(F.concat_ws("-", F.count("*"), hash_sum)).first()[0]


def compute_daily_fingerprints(
    df: DataFrame, columns: Sequence[str]
) -> dict[date, str]:
    """Return a fingerprint per ``trade_date``. Each day's rows must be unique on ``columns``."""
    fingerprint = F.concat_ws("-", F.count("*"), F.hex(F.bit_xor(F.xxhash64(*columns))))
    return dict(df.groupBy("trade_date").agg(fingerprint).collect())


def compute_file_fingerprints(scan_df: DataFrame) -> dict[date, str]:
    """Return a fingerprint per partition in a scan of a ``DatePartitionedTable``.

    The table's files are immutable, so hashing their names is sufficient.
    """
    digests = defaultdict(hashlib.sha256)
    for day, file_name in sorted(
        _PARTITION_FILE_PATTERN.search(path).groups() for path in scan_df.inputFiles()
    ):
        digests[date.fromisoformat(day)].update(file_name.encode())
    return {day: digest.hexdigest()[:16] for day, digest in digests.items()}
