import pytest
from deskwatch.operators.corrections import find_restated_breaches
from deskwatch.schemas import BUY, TEXT, TRADER_DAY_KEY, build_schema
from tests.support.compare import values
from tests.support.joins import sizes_joined_on
from tests.support.rows import (
    DAY,
    NEXT_DAY,
    make_timestamp,
    make_correction,
    make_df,
    table,
    make_trade,
    make_trades_df,
)

# Each of the 300 traders has two trades and exceeds the position limit.
TRADES = [make_trade(n, BUY, 5500, trader_id=f"T{n % 300}") for n in range(1, 601)]
CORRECTIONS = [
    make_correction(1, "#001", "CANCEL"),
    make_correction(2, "#002", "AMEND", trade_ts=make_timestamp("10:00", NEXT_DAY)),
    make_correction(3, "#999", "CANCEL"),
]
EXPECTED_RESTATEMENTS = [
    (DAY, "T1", 11_000, 5500),
    (DAY, "T2", 11_000, 5500),
    (NEXT_DAY, "T2", None, 5500),
]


def names(*name_values: str | None):
    return make_df(({"name": name} for name in name_values), build_schema(name=TEXT))


def collect_restatements() -> list[tuple]:
    result_df = find_restated_breaches(
        make_trades_df(TRADES), table("trade_corrections", CORRECTIONS)
    )
    return values(result_df, *TRADER_DAY_KEY, "value_before", "value_after")


def test_restatement_filters_trades_before_joining():
    with sizes_joined_on("trade_id", TRADER_DAY_KEY) as join_input_sizes:
        assert collect_restatements() == EXPECTED_RESTATEMENTS
    assert max(join_input_sizes) < 30
