"""Compliance review verdicts and backlog metrics for logged breaches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskwatch.functions.clock import HOUR, micros_between
from deskwatch.operators.desks import with_desk_or_unknown


def get_latest_verdicts(reviews: DataFrame) -> DataFrame:
    """Return the latest verdict (``upheld``) and first decision time per breach with a closed review."""
    closed_reviews = reviews.dropna(subset="upheld").groupBy("breach_id")
    return closed_reviews.agg(
        F.max_by("upheld", F.struct("reviewed_at", "review_id")).alias("upheld"),
        F.min("reviewed_at").alias("decided_at"),
    )


def summarize_review_backlog(
    breach_log: DataFrame, reviews: DataFrame, traders: DataFrame
) -> DataFrame:
    """Summarize review outcomes, mean time to verdict and open entries per desk and breach type."""
    upheld = F.col("upheld")
    hours_to_verdict = micros_between("flagged_at", "decided_at") / HOUR
    status_conditions = {
        "upheld": upheld,
        "dismissed": ~upheld,
        "open": upheld.isNull(),
    }
    entries = breach_log.join(get_latest_verdicts(reviews), "breach_id", "left")
    trader_stats = entries.groupBy("trader_id", "breach_type").agg(
        *(
            F.count_if(condition).alias(status)
            for status, condition in status_conditions.items()
        ),
        F.min(F.when(upheld.isNull(), F.col("flagged_at"))).alias("open_since"),
        F.sum(hours_to_verdict).alias("hours"),
        F.count(hours_to_verdict).alias("timed"),
    )
    grouped_by_desk = with_desk_or_unknown(trader_stats, traders).groupBy(
        "desk", "breach_type"
    )
    return grouped_by_desk.agg(
        *(F.sum(status).alias(f"{status}_entries") for status in status_conditions),
        F.min("open_since").alias("open_since"),
        F.try_divide(F.sum("hours"), F.sum("timed")).alias("mean_hours_to_verdict"),
    )
