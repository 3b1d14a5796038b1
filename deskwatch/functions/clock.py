"""Arithmetic on exchange clock times, in whole microseconds.

Nothing here passes through the session's time zone, so daylight saving cannot move a trade.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# The market session, as times of day. Both ends belong to it.
SESSION_OPEN = 9 * HOUR + 15 * MINUTE
SESSION_CLOSE = 15 * HOUR + 30 * MINUTE

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROSECOND = "INTERVAL '0.000001' SECOND"


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def micros_between(start: Column | str, end: Column | str) -> Column:
    return F.call_function(
        "div", _to_column(end) - _to_column(start), F.expr(_MICROSECOND)
    )


def epoch_micros(time: Column | str) -> Column:
    """Microseconds on the clock since the start of 1970."""
    return micros_between(F.expr(_EPOCH), time)


def add_micros(time: Column | str, amount: Column | int) -> Column:
    return _to_column(time) + F.expr(_MICROSECOND) * amount


def to_instant(time: Column | str, zone: str) -> Column:
    """The instant at which clocks in ``zone`` show ``time``."""
    return F.timestamp_micros(
        epoch_micros(F.convert_timezone(F.lit(zone), F.lit("UTC"), time))
    )


def to_local_time(instant: Column | str, zone: str) -> Column:
    """What clocks in ``zone`` show at ``instant``."""
    in_utc = add_micros(F.expr(_EPOCH), F.unix_micros(instant))
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), in_utc)


def time_of_day(time: Column | str) -> Column:
    """Microseconds since midnight."""
    return F.pmod(epoch_micros(time), F.lit(DAY))


def floor_time(time: Column | str, width: int) -> Column:
    """The start of the clock interval, ``width`` microseconds long, that holds ``time``."""
    return add_micros(time, -F.pmod(epoch_micros(time), F.lit(width)))


def day_of(time: Column | str) -> Column:
    return _to_column(time).cast("date")


def month_of(day: Column | str) -> Column:
    return F.trunc(day, "month")


def arrival_time() -> Column:
    """When a trade reached the firm: when it was stored or, failing that, executed."""
    return F.coalesce("created_at", "trade_ts")


def is_booked_late() -> Column:
    """Whether a trade was stored on a later day than it was executed. Never null."""
    return F.coalesce(day_of("created_at") > day_of("trade_ts"), F.lit(False))
