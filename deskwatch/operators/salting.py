"""Salted joins that handle key skew regardless of the session's configuration.

Rows with a hot key are distributed across several salt values, and the matching rows on the other
side are replicated once per salt. The number of keys larger than an average partition is bounded by
the shuffle partition count, so at most that many are collected to the driver. Key counts affect
only partitioning, never the join result.
"""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskwatch.operators.hot_groups import get_min_slice_rows
from deskwatch.session import shuffle_partitions

_SALT_COLUMN = "_salt"


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    salt_by: Column | str,
    how: str = "inner",
    counts: DataFrame | None = None,
) -> DataFrame:
    """Join like ``left.join(right, keys, how)``, spreading hot keys of ``left`` across tasks.

    Args:
        salt_by: a column that distinguishes rows with the same join key. Its hash determines the
            salt, so salting is deterministic across task retries.
        how: ``inner``, ``left``, ``left_semi`` or ``left_anti``.
        counts: precomputed row counts, as the join keys plus a ``count`` column. If omitted,
            ``left`` is scanned an extra time to compute them.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a join of type {how} cannot be salted")
    counts = left.groupBy(*keys).count() if counts is None else counts
    num_salts = _salt_count_per_key(counts, keys)
    if num_salts is None:
        return left.join(right, list(keys), how)
    salted = left.withColumn(_SALT_COLUMN, F.pmod(F.hash(salt_by), num_salts))
    replicated = right.withColumn(
        _SALT_COLUMN, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted.join(replicated, [*keys, _SALT_COLUMN], how).drop(_SALT_COLUMN)


def _salt_count_per_key(counts: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return the salt count (a power of two) for each row's key, or None if no key is hot."""
    spark = counts.sparkSession
    num_partitions = shuffle_partitions(spark)
    slice_rows = get_min_slice_rows(spark)
    key_hash = f"xxhash64({', '.join(f'`{key}`' for key in keys)})"
    hot_keys = counts.filter(F.col("count") > slice_rows).orderBy(F.desc("count"))
    hashes_by_salt_count = defaultdict(list)
    for hash_value, count in hot_keys.selectExpr(key_hash, "count").take(
        num_partitions
    ):
        min_salts = min(count // slice_rows, num_partitions)
        hashes_by_salt_count[1 << min_salts.bit_length()].append(f"{hash_value}L")
    # Spark turns each IN list into a hash set, and unlike a join this preserves size estimates.
    cases = [
        f"WHEN {key_hash} IN ({', '.join(hashes)}) THEN {num_salts}"
        for num_salts, hashes in hashes_by_salt_count.items()
    ]
    return F.expr(f"CASE {' '.join(cases)} ELSE 1 END") if cases else None
