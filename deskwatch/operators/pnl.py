"""Daily profit and loss, measured as net cash flow, and the reports derived from it.

No cost basis is tracked, so an open long position shows as a loss. See ``valuation`` for PnL
based on position valuation or lot matching.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskwatch.functions.amounts import coalesce_zero, cast_to_money, value_on_side
from deskwatch.functions.clock import month_of
from deskwatch.functions.text import align_left, align_right
from deskwatch.operators.calendar import collect_distinct_dates, filter_by_dates
from deskwatch.schemas import BUY, HOLDING_KEY, REPORT_KEY, SELL, WIDE_MONEY

LEADERBOARD_SIZE = 15

# Fixed-width summary line layout: trader and symbol, then net PnL, trades and breaches.
_INDENT = "  "
_NAME_WIDTHS = (10, 12)
_FIGURE_WIDTHS = (15, 8, 10)


def to_pnl_deltas(trades: DataFrame, sign: int = 1) -> DataFrame:
    """Convert each trade to a delta for its report row. Pass ``sign=-1`` to retract the trades."""
    bought = value_on_side(BUY)
    sold = value_on_side(SELL)
    return trades.select(
        F.col("trade_date").alias("report_date"),
        *HOLDING_KEY,
        (bought if sign > 0 else -bought).alias("total_bought"),
        (sold if sign > 0 else -sold).alias("total_sold"),
        F.lit(sign).alias("trade_count"),
    )


def add_up_pnl(entries: DataFrame) -> DataFrame:
    """Aggregate deltas or pre-aggregated rows into one PnL row per day, trader and symbol."""
    bought = coalesce_zero(F.sum("total_bought"))
    sold = coalesce_zero(F.sum("total_sold"))
    return entries.groupBy(*REPORT_KEY).agg(
        cast_to_money(bought).alias("total_bought"),
        cast_to_money(sold).alias("total_sold"),
        cast_to_money(sold - bought).alias("net_pnl"),
        F.sum("trade_count").cast("int").alias("trade_count"),
    )


def compute_daily_pnl(trades: DataFrame) -> DataFrame:
    """Compute value bought, value sold and net PnL per day, trader and symbol."""
    return add_up_pnl(to_pnl_deltas(trades))


def breach_counts(log: DataFrame, trades: DataFrame) -> DataFrame:
    """Count log entries, including duplicates, by trade date and the entry's trader and symbol.

    Entries with no matching trade have no trade date and are excluded.
    """
    return (
        log.select("trade_id", *HOLDING_KEY)
        .join(
            trades.select("trade_id", F.col("trade_date").alias("report_date")),
            "trade_id",
        )
        .groupBy(*REPORT_KEY)
        .agg(F.count("*").cast("int").alias("breach_count"))
    )


def with_breach_counts(pnl: DataFrame, log: DataFrame, trades: DataFrame) -> DataFrame:
    joined_df = pnl.join(breach_counts(log, trades), REPORT_KEY, "left")
    return joined_df.withColumn("breach_count", coalesce_zero("breach_count"))


def build_daily_report(
    trades: DataFrame, log: DataFrame, logged_trades: DataFrame | None = None
) -> DataFrame:
    """Build the daily PnL report with logged breach counts. Rules are not evaluated.

    If given, ``logged_trades`` replaces ``trades`` in the join to the log to reduce the join input.
    It must contain the ID and date of at least every trade in ``trades`` that the log references.
    """
    return with_breach_counts(
        compute_daily_pnl(trades),
        log,
        trades if logged_trades is None else logged_trades,
    )


def get_top_pnl_rows(pnl: DataFrame, size: int = LEADERBOARD_SIZE) -> DataFrame:
    """Return the top ``size`` rows per day by net PnL, with their row number in ``place``.

    Spark keeps only ``size`` rows per day and task before the shuffle, so busy days cause no skew.
    """
    rank_window = Window.partitionBy("report_date").orderBy(
        F.desc("net_pnl"), *HOLDING_KEY
    )
    return pnl.withColumn("place", F.row_number().over(rank_window)).filter(
        F.col("place") <= size
    )


def _format_summary_line() -> Column:
    """Format a report row as one line of fixed-width text."""
    key_cols = map(F.col, HOLDING_KEY)
    metric_cols = [
        F.format_number("net_pnl", 2),
        F.col("trade_count"),
        F.col("breach_count"),
    ]
    fields = [
        *map(align_left, key_cols, _NAME_WIDTHS),
        *map(align_right, metric_cols, _FIGURE_WIDTHS),
    ]
    return F.concat(F.lit(_INDENT), F.concat_ws(" ", *fields))


def build_leaderboard(ranked_df: DataFrame) -> DataFrame:
    """Select the leaderboard columns from ranked report rows and add a formatted summary line."""
    output_cols = [
        "report_date",
        "place",
        *HOLDING_KEY,
        "net_pnl",
        "trade_count",
        "breach_count",
    ]
    return ranked_df.select(*output_cols, _format_summary_line().alias("line"))


def format_leaderboard(leaderboard: DataFrame) -> str:
    """Collect one day's leaderboard (only a few rows) and format it as text with a header."""
    key_headers = map(str.ljust, ["trader", "symbol"], _NAME_WIDTHS)
    metric_headers = map(str.rjust, ["net PnL", "trades", "breaches"], _FIGURE_WIDTHS)
    lines = [line for _, line in sorted(leaderboard.select("place", "line").collect())]
    return "\n".join([_INDENT + " ".join([*key_headers, *metric_headers]), *lines])


def build_monthly_statements(report: DataFrame) -> DataFrame:
    """Sum report rows per month, trader and symbol, using the values as is and ignoring nulls."""
    money_cols = ["total_bought", "total_sold", "net_pnl"]
    return report.groupBy(month_of("report_date").alias("month"), *HOLDING_KEY).agg(
        F.count("*").alias("report_days"),
        *(F.sum(name).cast(WIDE_MONEY).alias(name) for name in money_cols),
        F.sum("trade_count").alias("trade_count"),
        F.sum("breach_count").alias("breach_count"),
    )


def reconcile_reports(stored: DataFrame, trades: DataFrame) -> DataFrame:
    """Compare stored rows with recomputed PnL, as 'missing', 'unfounded', 'agrees' or 'differs'.

    Only dates that have both a report and trades are read and compared.
    """
    trades = filter_by_dates(trades, collect_distinct_dates(stored, "report_date"))
    stored = stored.filter(F.col("report_date").isin(collect_distinct_dates(trades)))
    actual = compute_daily_pnl(trades)
    metrics = F.struct("net_pnl", "trade_count")
    joined_df = stored.select(*REPORT_KEY, metrics.alias("stored")).join(
        actual.select(*REPORT_KEY, metrics.alias("actual")), REPORT_KEY, "full"
    )
    status = (
        F.when(F.col("stored").isNull(), "missing")
        .when(F.col("actual").isNull(), "unfounded")
        .when(F.col("stored") == F.col("actual"), "agrees")
        .otherwise("differs")
    )
    return joined_df.select(
        *REPORT_KEY,
        F.col("stored.net_pnl").alias("stored_net_pnl"),
        F.col("actual.net_pnl").alias("actual_net_pnl"),
        F.col("stored.trade_count").alias("stored_trade_count"),
        F.col("actual.trade_count").alias("actual_trade_count"),
        status.alias("status"),
    )
