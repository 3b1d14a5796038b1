"""Effective-dated trader limits, what-if limit scenarios and limit utilisation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deskwatch.limits import (
    DEFAULT_LIMITS,
    EXPOSURE_CAP,
    POSITION_LIMIT,
    RULES,
    TRADE_FREQUENCY,
    Limits,
)
from deskwatch.operators.rules import (
    exposure_measures,
    is_breach,
    is_rule,
    threshold_for_rule,
    compute_measures,
)
from deskwatch.schemas import DATED_BREACH_SCHEMA, MONEY, TRADER_DAY_KEY
from deskwatch.sources.scratch import materialize

WHAT_IF_PERCENTS = (50, 80, 100, 125, 200)
WARNING_PERCENT = 80

_TRADER_RULE_KEY = ["trader_id", "breach_type"]
UTILISATION_COLUMNS = {
    POSITION_LIMIT: "position_use",
    EXPOSURE_CAP: "exposure_use",
    TRADE_FREQUENCY: "frequency_use",
}


def build_limit_periods(
    limit_changes: DataFrame, default_limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Convert limit changes into ``[valid_from, valid_to)`` periods per trader and rule.

    Only the latest change per day is kept, a null threshold resets to the default, and no-op
    changes do not start a new period. Each window partition has at most one row per calendar day.
    """
    date_window = Window.partitionBy(*_TRADER_RULE_KEY).orderBy("valid_from")
    threshold = F.coalesce("threshold", threshold_for_rule(default_limits))
    return (
        limit_changes.filter(F.col("breach_type").isin(*RULES))
        .groupBy(*_TRADER_RULE_KEY, "valid_from")
        .agg(F.max_by(threshold, "limit_id").alias("threshold"))
        .withColumn("former", F.lag("threshold").over(date_window))
        .filter(~F.col("threshold").eqNullSafe(F.col("former")))
        .withColumn("valid_to", F.lead("valid_from").over(date_window))
        .select(*_TRADER_RULE_KEY, "valid_from", "valid_to", "threshold")
    )


def find_trader_limit_breaches(
    trades: DataFrame, limit_changes: DataFrame, default_limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Find breaches of each trader's limit as of the trade date, falling back to the default."""
    column_renames = {"trader_id": "holder", "breach_type": "rule"}
    periods = materialize(
        build_limit_periods(limit_changes, default_limits).withColumnsRenamed(
            column_renames
        )
    )
    is_in_effect = (
        (F.col("trader_id") == F.col("holder"))
        & (F.col("breach_type") == F.col("rule"))
        & (F.col("trade_date") >= F.col("valid_from"))
        & (F.col("valid_to").isNull() | (F.col("trade_date") < F.col("valid_to")))
    )
    # Most trades are below the default cap, so join those only to the few periods with a lower cap.
    has_lower_cap = (F.col("rule") == EXPOSURE_CAP) & (
        F.col("threshold") < default_limits.exposure
    )
    lower_cap_periods = materialize(periods.filter(has_lower_cap))
    exposures = exposure_measures(trades)
    exceeds_default = F.col("breach_value") > default_limits.exposure
    return (
        compute_measures(trades, [POSITION_LIMIT, TRADE_FREQUENCY])
        .union(exposures.filter(exceeds_default))
        .union(
            exposures.filter(~exceeds_default).join(
                lower_cap_periods, is_in_effect & is_breach(), "left_semi"
            )
        )
        .join(periods, is_in_effect, "left")
        .withColumn(
            "threshold", F.coalesce("threshold", threshold_for_rule(default_limits))
        )
        .filter(is_breach())
        .select(DATED_BREACH_SCHEMA.names)
    )


def simulate_limit_scenarios(
    trades: DataFrame,
    percents: Sequence[int] = WHAT_IF_PERCENTS,
    limits: Limits = DEFAULT_LIMITS,
) -> DataFrame:
    """Count breaches and the distinct traders and days involved, scaling each limit by each percent."""
    scenario_key = ["breach_type", "limit_percent", "threshold"]
    base_limit = threshold_for_rule(limits)

    def explode_scenarios(df: DataFrame) -> DataFrame:
        exploded_df = df.withColumn("limit_percent", F.explode(F.lit(list(percents))))
        return exploded_df.withColumn(
            "threshold", base_limit * F.col("limit_percent") / 100
        )

    measures = compute_measures(
        trades, peaks_above=limits.frequency * min(percents) // 100
    )
    candidates = measures.filter(
        F.col("breach_value") * 100 > base_limit * min(percents)
    )
    counts = (
        explode_scenarios(candidates)
        .filter(is_breach())
        .groupBy(*scenario_key)
        .agg(
            F.count("*").alias("breaches"),
            F.count_distinct("trader_id").alias("trader_count"),
            F.count_distinct("trade_date").alias("day_count"),
        )
    )
    rules = trades.sparkSession.tvf.explode(F.lit(list(RULES))).toDF("breach_type")
    all_scenarios = (
        explode_scenarios(rules).join(counts, scenario_key, "left").fillna(0)
    )
    return all_scenarios.withColumn("threshold", F.col("threshold").cast(MONEY))


def compute_limit_utilisation(
    trades: DataFrame, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Compute the peak utilisation of each limit per trader and day, with an overall daily status."""
    daily_peaks = (
        compute_measures(trades)
        .groupBy(*TRADER_DAY_KEY)
        .agg(
            *(
                F.max(F.when(is_rule(rule), F.col("breach_value"))).alias(rule)
                for rule in RULES
            )
        )
    )
    rule_limits = limits.by_rule().items()
    breach_flags = [F.col(rule) > limit for rule, limit in rule_limits]
    warning_flags = [
        F.col(rule) * 100 >= limit * WARNING_PERCENT for rule, limit in rule_limits
    ]
    status = F.when(F.greatest(*breach_flags), "breach").when(
        F.greatest(*warning_flags), "warning"
    )
    utilisation_cols = [
        F.try_divide(F.col(rule).cast("double"), F.lit(float(limit))).alias(
            UTILISATION_COLUMNS[rule]
        )
        for rule, limit in rule_limits
    ]
    return daily_peaks.select(
        *TRADER_DAY_KEY, *utilisation_cols, status.otherwise("ok").alias("status")
    )
