"""Column expressions for trade quantities and monetary amounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from deskwatch.schemas import BUY, MONEY, SELL, SIDES, WIDE_MONEY


def is_buy() -> Column:
    return F.col("trade_type") == BUY


def affects_position() -> Column:
    """Return whether a trade has a valid side and a positive quantity."""
    return F.col("trade_type").isin(*SIDES) & (F.col("quantity") > 0)


def signed_quantity() -> Column:
    """Return a trade's position change: its quantity for a buy, negated for anything else."""
    quantity = F.col("quantity").cast("bigint")
    return F.when(is_buy(), quantity).otherwise(-quantity)


def value_on_side(side: str) -> Column:
    """Return ``trade_value`` for trades on ``side``, otherwise null."""
    return F.when(F.col("trade_type") == side, F.col("trade_value"))


def coalesce_zero(amount: Column | str) -> Column:
    return F.coalesce(amount, F.lit(0))


def net_cash_flow() -> Column:
    """Return an aggregate of sell value minus buy value."""
    return coalesce_zero(F.sum(F.coalesce(value_on_side(SELL), -value_on_side(BUY))))


def turnover() -> Column:
    """Return an aggregate of absolute trade value, regardless of side."""
    return F.sum(F.abs("trade_value")).cast(WIDE_MONEY)


def cast_to_money(amount: Column) -> Column:
    """Cast an amount to the stored money type, failing the job on overflow.

    A plain cast would silently return null when ANSI mode is disabled.
    """
    message = F.concat(
        amount.cast("string"), F.lit(f" does not fit {MONEY.simpleString()}")
    )
    return F.coalesce(
        amount.try_cast(MONEY), F.when(amount.isNotNull(), F.raise_error(message))
    )
