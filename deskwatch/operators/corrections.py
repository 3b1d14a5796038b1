"""Amendments and cancellations of stored trades.

Only a trade's latest correction takes effect, and it always applies to the trade as originally
booked: earlier amendments are ignored, and an amendment after a cancellation reinstates the trade.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskwatch.functions.clock import day_of
from deskwatch.limits import DEFAULT_LIMITS, Limits
from deskwatch.operators.key_filter import KeyFilter
from deskwatch.operators.rules import breach_subject, find_breaches
from deskwatch.schemas import TRADE_SCHEMA, TRADER_DAY_KEY
from deskwatch.sources.inputs import with_trade_date
from deskwatch.sources.scratch import materialize

AMEND = "AMEND"
CANCEL = "CANCEL"
AMENDABLE_COLUMNS = ["quantity", "price", "trade_value", "trade_ts"]
CORRECTION_ORDER_COLUMNS = ["corrected_at", "correction_id"]


def get_latest_corrections(corrections: DataFrame) -> DataFrame:
    """Return the latest valid correction for each ``trade_id`` as a ``correction`` struct."""
    correction_type = F.col("correction_type")
    correction = F.struct(
        *CORRECTION_ORDER_COLUMNS,
        (correction_type == CANCEL).alias("cancels"),
        *AMENDABLE_COLUMNS
    )
    valid_df = corrections.filter(
        correction_type.isin(AMEND, CANCEL) & F.col("trade_id").isNotNull()
    )
    return valid_df.groupBy("trade_id").agg(F.max(correction).alias("correction"))


def correction_order_fields(struct_col: str) -> list[Column]:
    """Extract the fields used to order corrections from a struct column."""
    return [F.col(struct_col)[name].alias(name) for name in CORRECTION_ORDER_COLUMNS]


def is_newer_than(applied_col: str) -> Column:
    """Check whether the ``applied_col`` struct is null or older than the row's ``correction``."""
    is_newer = F.struct(*correction_order_fields("correction")) > F.struct(
        *correction_order_fields(applied_col)
    )
    return F.col(applied_col).isNull() | is_newer


def with_correction_applied(trades: DataFrame) -> DataFrame:
    """Overwrite each trade with the non-null fields of its ``correction`` and flag it if ``cancelled``."""
    amended_cols = {
        name: F.coalesce(F.col("correction")[name], name) for name in AMENDABLE_COLUMNS
    }
    is_cancelled = F.coalesce("correction.cancels", F.lit(False))
    return with_trade_date(
        trades.withColumns({**amended_cols, "cancelled": is_cancelled})
    )


def find_restated_breaches(
    trades: DataFrame, corrections: DataFrame, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Return the breaches that are raised, cleared or changed by the corrections.

    Every rule is scoped to one trader-day, so only the trader-days that a corrected trade moves out
    of or into need re-evaluating. These are selected without shuffling the trades. The filter's few
    false positives are complete trader-days, so they yield the same breaches before and after.
    """
    trades = trades.select(*TRADE_SCHEMA.names, "trade_date")
    latest_df = materialize(get_latest_corrections(corrections))
    corrected_filter = KeyFilter.of(latest_df, ["trade_id"])
    candidates_df = corrected_filter.candidates(
        trades.select("trade_id", *TRADER_DAY_KEY)
    )
    matched_df = materialize(candidates_df.join(latest_df, "trade_id"))
    affected_dates = F.explode(
        F.array("trade_date", day_of("correction.trade_ts"))
    ).alias("trade_date")
    affected_df = KeyFilter.of(
        matched_df.select(affected_dates, "trader_id"), TRADER_DAY_KEY
    ).candidates(trades)
    before_df = corrected_filter.candidates(affected_df).join(
        matched_df.drop(*TRADER_DAY_KEY), "trade_id", "left"
    )
    before_df = materialize(
        before_df.unionByName(
            corrected_filter.others(affected_df), allowMissingColumns=True
        )
    )
    after_df = with_correction_applied(before_df).filter(~F.col("cancelled"))

    def get_breach_values(df: DataFrame, value_col: str) -> DataFrame:
        subject = breach_subject().alias("subject")
        value = F.col("breach_value").alias(value_col)
        return find_breaches(df, limits).select(
            *TRADER_DAY_KEY, "breach_type", subject, value
        )

    outcome = (
        F.when(F.col("value_before").isNull(), "raised")
        .when(F.col("value_after").isNull(), "cleared")
        .otherwise("changed")
    )
    return (
        get_breach_values(before_df, "value_before")
        .join(
            get_breach_values(after_df, "value_after"),
            [*TRADER_DAY_KEY, "breach_type", "subject"],
            "full",
        )
        .filter(~F.col("value_before").eqNullSafe(F.col("value_after")))
        .withColumn("outcome", outcome)
    )
