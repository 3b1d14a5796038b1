"""Table constraints. Parquet does not enforce any, so rows are validated before commit."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MAX_ERROR_EXAMPLES = 3


class ConstraintViolation(ValueError):
    """Raised when rows fail validation. None of the rows are written."""


def raise_on_violations(violations_df: DataFrame, message: str) -> None:
    examples = violations_df.take(_MAX_ERROR_EXAMPLES)
    if examples:
        raise ConstraintViolation(
            f"{message}, such as {[row.asDict() for row in examples]}"
        )


@dataclass(frozen=True)
class Constraints:
    unique: Sequence[str]
    required: Sequence[str] = ()
    max_lengths: Mapping[str, int] = field(default_factory=dict)
    allowed: Mapping[str, Sequence[str]] = field(default_factory=dict)

    def _row_checks(self) -> dict[str, Column]:
        checks = {f"{name}:missing": F.col(name).isNull() for name in self.required}
        for name, max_length in self.max_lengths.items():
            checks[f"{name}:too_long"] = F.length(name) > max_length
        for name, allowed_values in self.allowed.items():
            checks[f"{name}:not_allowed"] = ~F.col(name).isin(*allowed_values)
        return checks

    def violations(self, df: DataFrame) -> DataFrame:
        """Return keys that are duplicated or have an invalid row, reporting one violation per key."""
        checks = self._row_checks()
        # Aggregate violations as integer codes, since strings would force a sort-based aggregation.
        violation_codes = [
            F.when(failed, code) for code, failed in enumerate(checks.values())
        ]
        key_stats_df = df.groupBy(*self.unique).agg(
            F.count("*").alias("copies"),
            F.min(F.coalesce(*violation_codes, F.lit(len(checks)))).alias("problem"),
        )
        violation_labels = F.lit([*checks, "key:repeated"])
        violations_df = key_stats_df.filter(
            (F.col("problem") < len(checks)) | (F.col("copies") > 1)
        )
        return violations_df.select(
            *self.unique, F.get(violation_labels, "problem").alias("problem")
        )

    def enforce(self, df: DataFrame) -> None:
        raise_on_violations(self.violations(df), "rows break the table's constraints")
