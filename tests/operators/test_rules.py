from datetime import date, timedelta
from decimal import Decimal

import pytest

from deskwatch.limits import EXPOSURE_CAP, POSITION_LIMIT, TRADE_FREQUENCY, Limits
from deskwatch.operators.calendar import collect_distinct_dates, filter_by_dates
from deskwatch.operators.limit_setting import (
    find_trader_limit_breaches,
    compute_limit_utilisation,
    simulate_limit_scenarios,
)
from deskwatch.operators.rules import (
    build_daily_summary,
    find_breaches,
    compute_net_positions,
)
from deskwatch.schemas import BUY, SELL
from tests.support.awkward import generate_edge_case_trades
from tests.support.compare import collect_column, sort_rows, values
from tests.support.rows import (
    DAY,
    NEXT_DAY,
    make_timestamp,
    shift_to_next_day,
    table,
    make_trade,
    make_trades_df,
    make_triple_breach_trades,
)


def make_trade_series(
    count: int, start_time: str, first: int = 1, minutes: int = 1, day: date = DAY
) -> list[dict]:
    timestamps = (
        make_timestamp(start_time, day) + timedelta(minutes=minutes * step)
        for step in range(count)
    )
    return [
        make_trade(number, trade_ts=ts) for number, ts in enumerate(timestamps, first)
    ]


# Each case holds one trader's trades and the expected (breach_type, trade_id, breach_value) rows.
CASES = {
    "position at the limit": ([make_trade(1, BUY, 3000), make_trade(2, BUY, 2000)], []),
    "short position names its last trade": (
        [make_trade(1, SELL, 4000), make_trade(2, SELL, 1500), make_trade(3, BUY, 499)],
        [(POSITION_LIMIT, "#003", 5001)],
    ),
    "excess unwound by the close": (
        [make_trade(1, BUY, 6000), make_trade(2, SELL, 2000)],
        [],
    ),
    "positions reset overnight": (
        [make_trade(1, BUY, 3000), shift_to_next_day(make_trade(2, BUY, 3000))],
        [],
    ),
    "greatest id is last among equal times": (
        [
            make_trade(2, BUY, 3000, trade_ts=make_timestamp("10:00")),
            make_trade(1, BUY, 3000),
        ],
        [(POSITION_LIMIT, "#002", 6000)],
    ),
    "unknown side counts as a sale": (
        [make_trade(1, SELL, 3000), make_trade(2, "HOLD", 3000)],
        [(POSITION_LIMIT, "#002", 6000)],
    ),
    "symbols compare exactly": (
        [make_trade(1, BUY, 3000), make_trade(2, BUY, 3000, symbol="ACME ")],
        [],
    ),
    "one cent over the cap": (
        [make_trade(1, BUY, 2000, "2500"), make_trade(2, SELL, 1, "5000000.01")],
        [(EXPOSURE_CAP, "#002", Decimal("5000000.01"))],
    ),
    "exposure is the signed value as booked": (
        [make_trade(1, trade_value=6_000_000), make_trade(2, trade_value=-6_000_000)],
        [(EXPOSURE_CAP, "#001", 6_000_000)],
    ),
    "ten trades in an hour": (make_trade_series(10, "10:00"), []),
    "a trade 60 minutes ago is outside": (
        make_trade_series(11, "10:00", minutes=6),
        [],
    ),
    "one microsecond less is inside": (
        [
            *make_trade_series(10, "10:00", minutes=6),
            make_trade(11, trade_ts=make_timestamp("10:59:59.999999")),
        ],
        [(TRADE_FREQUENCY, "#011", 11)],
    ),
    "frequency spans symbols and clock hours": (
        [
            *make_trade_series(10, "10:55"),
            make_trade(11, symbol="OTHER", trade_ts=make_timestamp("11:05")),
        ],
        [(TRADE_FREQUENCY, "#011", 11)],
    ),
    "earliest of equal peaks": (
        make_trade_series(12, "10:00") + make_trade_series(12, "14:00", first=13),
        [(TRADE_FREQUENCY, "#012", 12)],
    ),
    "highest peak, not first crossing": (
        make_trade_series(11, "10:00") + make_trade_series(13, "14:00", first=12),
        [(TRADE_FREQUENCY, "#024", 13)],
    ),
    "equal times count each other": (
        make_trade_series(11, "10:00", minutes=0),
        [(TRADE_FREQUENCY, "#011", 11)],
    ),
    "the hour does not reach across midnight": (make_trade_series(11, "23:55"), []),
    "daylight saving does not shorten the hour": (
        make_trade_series(6, "01:50", day=date(2024, 3, 10))
        + make_trade_series(6, "03:05", 7, day=date(2024, 3, 10)),
        [],
    ),
    "one trade breaks all rules": (
        make_triple_breach_trades(),
        [
            (EXPOSURE_CAP, "#011", 6_000_000),
            (POSITION_LIMIT, "#011", 7000),
            (TRADE_FREQUENCY, "#011", 11),
        ],
    ),
}


@pytest.fixture(scope="module")
def breaches_of_cases() -> list[tuple]:
    rows = [
        {**row, "trader_id": case}
        for case, (trades, _) in CASES.items()
        for row in trades
    ]
    breaches_df = find_breaches(make_trades_df(rows))
    return values(breaches_df, "trader_id", "breach_type", "trade_id", "breach_value")


@pytest.mark.parametrize("case", CASES)
def test_breach_boundary_conditions(breaches_of_cases, case):
    _, expected = CASES[case]
    assert [
        tuple(breach) for trader_id, *breach in breaches_of_cases if trader_id == case
    ] == expected


def test_limits_are_configurable():
    limits = Limits(position=7000, exposure=Decimal("5999999.99"), frequency=3)
    breaches_df = find_breaches(make_trades_df(make_triple_breach_trades()), limits)
    assert values(breaches_df, "breach_type", "threshold") == [
        (EXPOSURE_CAP, Decimal("5999999.99")),
        (TRADE_FREQUENCY, 3),
    ]


def test_net_positions_do_not_overflow_int32():
    trades_df = make_trades_df(
        [make_trade(1, SELL, 2**31 - 1), make_trade(2, BUY, -(2**31))]
    )
    assert collect_column(compute_net_positions(trades_df), "net_position") == [
        1 - 2**32
    ]


def test_full_run_matches_runs_split_by_date():
    trades_df = make_trades_df(generate_edge_case_trades(seed=1, count=400))
    dates = collect_distinct_dates(trades_df)
    split_results = [
        find_breaches(filter_by_dates(trades_df, dates[offset::3])).collect()
        for offset in range(3)
    ]
    assert values(find_breaches(trades_df.repartition(5))) == sort_rows(
        sum(split_results, [])
    )


def test_swapping_sides_preserves_breaches_and_looser_limits_yield_subset():
    def collect_breaches(rows: list[dict], limits: Limits) -> set[tuple]:
        return set(
            values(find_breaches(make_trades_df(rows), limits).drop("threshold"))
        )

    opposite_side = {BUY: SELL, SELL: BUY}
    trades = [
        row
        for row in generate_edge_case_trades(seed=7)
        if row["trade_type"] in opposite_side
    ]
    swapped_trades = [
        {**row, "trade_type": opposite_side[row["trade_type"]]} for row in trades
    ]
    baseline = collect_breaches(trades, Limits())
    assert collect_breaches(swapped_trades, Limits()) == baseline
    assert collect_breaches(trades, Limits(8000, 6_000_000, 30)) < baseline


def test_daily_summary_reports_zeros_for_day_without_breaches():
    trades_df = make_trades_df(
        [*make_triple_breach_trades(), shift_to_next_day(make_trade(12))]
    )
    assert values(build_daily_summary(trades_df)) == [
        (DAY, 11, 1, 1, 1, 3),
        (NEXT_DAY, 1, 0, 0, 0, 0),
    ]


def test_trader_limit_applies_from_effective_date_until_revoked():
    limit_key = {"trader_id": "T1", "breach_type": POSITION_LIMIT}
    limit_changes = [
        {**limit_key, "limit_id": 1, "valid_from": DAY, "threshold": 9000},
        {**limit_key, "limit_id": 2, "valid_from": DAY, "threshold": 0},
        {**limit_key, "limit_id": 3, "valid_from": NEXT_DAY, "threshold": None},
    ]
    days = [date(2024, 6, 13), DAY, NEXT_DAY]
    trades_df = make_trades_df(
        make_trade(n, trade_ts=make_timestamp("10:00", day))
        for n, day in enumerate(days)
    )
    breaches_df = find_trader_limit_breaches(
        trades_df, table("risk_limits", limit_changes)
    )
    assert values(breaches_df, "trade_date", "threshold") == [(DAY, 0)]


def test_utilisation_warning_starts_at_80_percent():
    quantities = [3999, 4000, 5000, 5001]
    utilisation_df = compute_limit_utilisation(
        make_trades_df(
            make_trade(1, BUY, qty, trader_id=str(qty)) for qty in quantities
        )
    )
    assert values(utilisation_df, "trader_id", "status") == [
        ("3999", "ok"),
        ("4000", "warning"),
        ("5000", "warning"),
        ("5001", "breach"),
    ]


def test_limit_simulation_returns_all_scenarios_for_empty_input():
    assert (
        collect_column(simulate_limit_scenarios(make_trades_df([])), "breaches")
        == [0] * 15
    )
