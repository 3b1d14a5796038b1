"""Management reports aggregated by trader, desk and reporting line."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deskwatch.functions.amounts import (
    net_cash_flow,
    coalesce_zero,
    turnover,
    value_on_side,
)
from deskwatch.functions.clock import month_of
from deskwatch.functions.text import coalesce_unknown
from deskwatch.operators.breach_log import count_daily_logged_breaches
from deskwatch.operators.desks import with_desk, with_desk_or_unknown
from deskwatch.operators.graphs import sum_over_descendants
from deskwatch.operators.ordered import Scan, scan_groups
from deskwatch.schemas import BUY, HOLDING_KEY, SELL, TRADER_DAY_KEY, WIDE_MONEY
from deskwatch.sources.scratch import materialize

_TRADER_MONTH_KEY = ["month", "trader_id"]


def build_scorecards(
    trades: DataFrame, breach_log: DataFrame, traders: DataFrame
) -> DataFrame:
    """Aggregate activity, PnL and logged breaches per month and trader, ranked by PnL per desk."""
    month = month_of("trade_date").alias("month")
    daily_totals = trades.groupBy(*TRADER_DAY_KEY).agg(
        F.count("*").alias("trades"),
        turnover().alias("turnover"),
        net_cash_flow().alias("pnl"),
    )
    monthly_totals = (
        daily_totals.join(
            count_daily_logged_breaches(breach_log, trades), TRADER_DAY_KEY, "full"
        )
        .groupBy(month, "trader_id")
        .agg(
            F.count("trades").alias("active_days"),
            F.sum("trades").alias("trade_count"),
            F.sum("turnover").alias("turnover"),
            F.sum("pnl").cast(WIDE_MONEY).alias("net_pnl"),
            F.count_if(F.col("pnl") > 0).alias("winning_days"),
            coalesce_zero(F.sum("breaches")).alias("breaches"),
        )
        .filter(F.col("active_days") > 0)
    )
    metric_cols = monthly_totals.drop(*_TRADER_MONTH_KEY).columns
    ranked_df = _with_desk_rank(materialize(with_desk(monthly_totals, traders)))
    return ranked_df.select(
        *_TRADER_MONTH_KEY, "desk", *metric_cols, F.col("desk_rank").cast("int")
    )


def _with_desk_rank(scorecards: DataFrame) -> DataFrame:
    """Rank by descending PnL, with gaps after ties, without sending a large desk to one task."""
    loss = F.col("loss")

    def add_rank(df: DataFrame, scan: Scan) -> DataFrame:
        df = scan.sums(df, {"place": F.lit(1)})
        # The running max loss is the current row's; the lowest row number with that loss is the rank.
        df = scan.maxima(
            df, {"tie": F.struct(loss, (-F.col("place")).alias("negated_place"))}
        )
        return df.withColumn("desk_rank", -F.col("tie.negated_place"))

    loss_df = scorecards.withColumn("loss", -F.col("net_pnl"))
    return scan_groups(loss_df, ["month", "desk"], ["loss", "trader_id"], add_rank)


def pnl_rollup(
    trades: DataFrame, traders: DataFrame, instruments: DataFrame
) -> DataFrame:
    """Roll up PnL by month, desk and sector, with desk and month subtotals and a grand total."""
    holdings = trades.groupBy(month_of("trade_date").alias("month"), *HOLDING_KEY).agg(
        F.sum(value_on_side(BUY)).alias("bought"),
        F.sum(value_on_side(SELL)).alias("sold"),
        F.count("*").alias("trades"),
    )
    enriched_df = (
        with_desk_or_unknown(holdings, traders)
        .join(instruments.select("symbol", "sector"), "symbol", "left")
        .withColumn("sector", coalesce_unknown("sector"))
    )
    level = (
        F.when(F.grouping("month") == 1, "total")
        .when(F.grouping("desk") == 1, "month")
        .when(F.grouping("sector") == 1, "desk")
        .otherwise("sector")
    )
    bought = coalesce_zero(F.sum("bought"))
    sold = coalesce_zero(F.sum("sold"))
    totals = enriched_df.rollup("month", "desk", "sector").agg(
        level.alias("level"),
        bought.cast(WIDE_MONEY).alias("total_bought"),
        sold.cast(WIDE_MONEY).alias("total_sold"),
        (sold - bought).cast(WIDE_MONEY).alias("net_pnl"),
        F.sum("trades").alias("trade_count"),
        F.count_distinct("trader_id").alias("trader_count"),
    )
    return totals.select("level", *totals.drop("level").columns)


def compute_drawdowns(trades: DataFrame) -> DataFrame:
    """Compute each trader's cumulative PnL by day and its drawdown from the running peak.

    The window runs over daily totals, so even the busiest trader has one row per calendar day.
    """
    running_window = Window.partitionBy("trader_id").orderBy("trade_date")
    peak = F.greatest(F.max("cumulative_pnl").over(running_window), F.lit(0))
    daily_pnl = (
        trades.groupBy("trader_id", "trade_date")
        .agg(net_cash_flow().alias("day_pnl"))
        .withColumn("cumulative_pnl", F.sum("day_pnl").over(running_window))
        .withColumn("peak_pnl", peak)
        .withColumn("drawdown", F.col("peak_pnl") - F.col("cumulative_pnl"))
    )
    money_cols = daily_pnl.drop(*TRADER_DAY_KEY).columns
    return daily_pnl.withColumns(
        {name: F.col(name).cast(WIDE_MONEY) for name in money_cols}
    )


def compute_team_totals(
    traders: DataFrame, trades: DataFrame, breach_log: DataFrame
) -> DataFrame:
    """Sum headcount, trades, PnL and breaches over each trader and their direct and indirect reports."""
    activity = trades.groupBy("trader_id").agg(
        F.count("*").alias("trade_count"),
        net_cash_flow().cast(WIDE_MONEY).alias("net_pnl"),
    )
    breach_counts = breach_log.groupBy("trader_id").agg(
        F.count("*").alias("breach_count")
    )
    metric_cols = ["trade_count", "net_pnl", "breach_count"]
    nodes = (
        traders.join(activity, "trader_id", "left")
        .join(breach_counts, "trader_id", "left")
        .select(
            F.col("trader_id").alias("node"),
            F.col("supervisor_id").alias("parent"),
            F.lit(1).cast("bigint").alias("team_size"),
            *(coalesce_zero(name).alias(name) for name in metric_cols),
        )
    )
    team_totals = sum_over_descendants(nodes, ["team_size", *metric_cols])
    return team_totals.withColumnRenamed("node", "trader_id")
