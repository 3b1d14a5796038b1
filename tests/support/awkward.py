"""Edge-case input tables for a small trading firm.

All data is synthetic, including the malformed strings and JSON. It is skewed (one trader makes over
a third of the trades), has duplicate timestamps and covers a daylight saving time transition.
"""

import json
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from deskwatch.limits import RULES
from deskwatch.schemas import BUY, INPUT_SCHEMAS, SELL, TRADE_SCHEMA
from tests.support.rows import (
    make_arrow_table,
    make_raw_trade,
    make_timestamp,
    make_feed_rows,
    make_trade,
)

DAYS = [
    date(2024, 3, 10),
    date(2024, 5, 31),
    *(date(2024, 6, day) for day in (13, 14, 15)),
]
SYMBOLS = [
    "ACME",
    "ACME ",
    "acme",
    "",
    "NULL",
    "007",
    'A,"B"',
    "ZÜ\\N",
    "\U0001d538",
    "ｚ",
]
TRADERS = ["HOT", "T1", "t1", "T1 ", "", "T2", "T3", "a trader with a very long name"]
BREACH_TYPES = [*RULES, *RULES, "manual", "Position_Limit"]
INVALID_STRINGS = [
    None,
    "",
    " 1",
    "1e3",
    "HOLD",
    "9" * 30,
    "0.005",
    "2024-02-30 10:00:00",
    "1\n",
]


def _random_timestamp(rng: Random) -> datetime:
    base_times = [
        "00:00",
        "02:30",
        "09:15",
        "10:00",
        "10:00",
        "10:00",
        "15:30",
        "23:59",
    ]
    minute_offsets = [0, 0, 1, 5, 6, 10, 30, 59, 60, 61]
    offset = timedelta(
        minutes=rng.choice(minute_offsets), microseconds=rng.choice([0, 0, 0, 1, -1])
    )
    return make_timestamp(rng.choice(base_times), rng.choice(DAYS)) + offset


def generate_edge_case_trades(seed: int = 0, count: int = 900) -> list[dict]:
    rng, trades = Random(seed), []
    for number in rng.sample(range(count), count):
        trade_ts = _random_timestamp(rng)
        trader = rng.choice(TRADERS)
        symbol = rng.choice(["ACME"] * 8 + SYMBOLS)
        if number % 3 == 0:
            trader = "HOT"
            symbol = rng.choice(["ACME"] * 9 + ["007"])
            trade_ts = make_timestamp("09:30", DAYS[-1]) + timedelta(
                minutes=rng.randrange(200)
            )
        delay = timedelta(minutes=rng.choice([0, 1, 1, 1, 60, 61, -5, 3000]))
        row = make_trade(
            number,
            rng.choice([BUY, SELL] * 12 + ["HOLD"]),
            rng.choice([100, 100, 100, 500, 500, 2500, 2500, 5001, 0, -100]),
            rng.choice(["100", "100", "100.05", "2000", "2000.01", "0", "-3.5"]),
            trader_id=trader,
            symbol=symbol,
            trade_ts=trade_ts,
            created_at=rng.choice([trade_ts + delay] * 9 + [None]),
        )
        if number % 12 == 0:
            row |= make_trade(
                number, trader_id="HOT", trade_ts=make_timestamp("11:00", DAYS[-1])
            )
        elif number % 17 == 0:
            noon_ts = make_timestamp("12:00", rng.choice(DAYS[1:]))
            row |= make_trade(
                number, row["trade_type"], trader_id=trader, trade_ts=noon_ts
            )
        elif number % 37 == 0:
            row |= {"trade_value": Decimal(rng.choice([6_000_000, -6_000_000, 1]))}
        elif number % 101 == 0:
            row |= {"quantity": 2_000_000_000}
        trades.append(row)
    return trades


def _generate_rows(rng: Random, count: int, key: str, **choices: list) -> list[dict]:
    return [
        {
            key: row_id,
            **{name: rng.choice(options) for name, options in choices.items()},
        }
        for row_id in range(count)
    ]


def _generate_incoming_rows(rng: Random, count: int) -> list[dict]:
    rows = [make_raw_trade(rng.randrange(895, 1300)) for _ in range(count)]
    for row in rng.sample(rows, count // 6):
        row[rng.choice(TRADE_SCHEMA.names)] = rng.choice(INVALID_STRINGS)
    return rows


def _generate_messages(rng: Random) -> list[dict]:
    payloads = [json.dumps(row) for row in _generate_incoming_rows(rng, 150)]
    payloads += [None, "", "[]", "not json", payloads[0][:-9], f"[{payloads[1]}]"]
    payloads.append(
        json.dumps(make_raw_trade(2000, quantity=7, price=1.25, extra={"price": "x"}))
    )
    messages = [
        {
            "message_id": message_id,
            "received_at": _random_timestamp(rng),
            "payload": payload,
        }
        for message_id, payload in enumerate(payloads)
    ]
    return messages + rng.sample(messages, 30)


def _generate_reports(rng: Random) -> list[dict]:
    amounts = [None, Decimal(0), Decimal("-10000"), Decimal("0.07")]
    rows = _generate_rows(
        rng,
        90,
        "report_id",
        report_date=[date(2024, 3, 1), date(2024, 3, 10), DAYS[-1]],
        trader_id=TRADERS,
        symbol=SYMBOLS,
        **dict.fromkeys(["total_bought", "total_sold", "net_pnl"], amounts),
        **dict.fromkeys(["trade_count", "breach_count"], [None, 1, 1, 2]),
    )
    rows.append(
        {"report_id": 90, "report_date": DAYS[2], "trader_id": "gone", "symbol": "ACME"}
    )
    rows_by_key = {
        (row["report_date"], row["trader_id"], row["symbol"]): row for row in rows
    }
    return list(rows_by_key.values())


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    rng = Random(seed)
    trades = generate_edge_case_trades(seed)
    trade_ids = (
        [row["trade_id"] for row in trades[:120]]
        + ["#000"] * 50
        + [None, "unknown"] * 8
    )
    timestamps = [_random_timestamp(rng) for _ in range(40)]
    limits = [None, Decimal(0), Decimal(10), Decimal(5000), Decimal("5000025")]
    incoming_rows = _generate_incoming_rows(rng, 360)
    corrections = _generate_rows(
        rng,
        160,
        "correction_id",
        trade_id=trade_ids,
        correction_type=["AMEND", "AMEND", "AMEND", "CANCEL", "amend", None],
        quantity=[None, 9000],
        price=[None, Decimal(7)],
        trade_value=[None, Decimal(1), Decimal(7_000_000)],
        trade_ts=[None] * 40 + timestamps,
        corrected_at=timestamps[:6],
    )
    events = _generate_rows(
        rng, 200, "event_id", ts=[None, *timestamps], user_id=[None, -1, 3, 10**7]
    )
    return {
        "trades": trades,
        "breach_log": _generate_rows(
            rng,
            400,
            "breach_id",
            trade_id=trade_ids,
            symbol=["ACME"] * 10 + SYMBOLS,
            trader_id=["HOT"] * 4 + TRADERS,
            breach_type=BREACH_TYPES,
            breach_value=limits,
            threshold=limits,
            flagged_at=[None, *timestamps],
        ),
        "stored_reports": _generate_reports(rng),
        "trade_feed": make_feed_rows(
            *(incoming_rows[start : start + 3] for start in range(0, 360, 3))
        ),
        "trade_messages": _generate_messages(rng),
        "trade_corrections": corrections + corrections[:30],
        "breach_reviews": _generate_rows(
            rng,
            300,
            "review_id",
            breach_id=list(range(420)),
            reviewed_at=timestamps[:3],
            upheld=[True, False, None],
        ),
        "risk_limits": _generate_rows(
            rng,
            120,
            "limit_id",
            trader_id=TRADERS[:5],
            breach_type=BREACH_TYPES,
            threshold=limits,
            valid_from=DAYS[1:],
        ),
        "traders": [
            {"trader_id": "HOT", "desk": "Algo", "supervisor_id": "T1"},
            {"trader_id": "T1", "desk": "algo", "supervisor_id": "t1"},
            {"trader_id": "t1", "desk": None, "supervisor_id": "T1"},
            {"trader_id": "T2", "desk": "unknown", "supervisor_id": "has left"},
            {"trader_id": "", "desk": "Algo", "supervisor_id": ""},
            {"trader_id": "idle", "desk": "Algo", "supervisor_id": None},
        ],
        "instruments": [
            {"symbol": "ACME", "sector": "Tools", "price_low": 100, "price_high": 2000},
            {"symbol": "007", "sector": None, "price_low": None, "price_high": 100},
            {"symbol": "NULL", "sector": "unknown", "price_low": 5, "price_high": 1},
            {"symbol": "", "sector": "", "price_low": 1, "price_high": 1},
        ],
        "events": [
            *events,
            *events[:20],
            {"event_id": -1, "ts": timestamps[0], "user_id": 1},
        ],
    }


def write_tables(data_dir: Path, tables: dict[str, list[dict]]) -> None:
    """Write every input table as Parquet. Tables missing from ``tables`` are written empty."""
    for name, schema in INPUT_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, ()), schema), data_dir / f"{name}.parquet"
        )


def write_edge_case_tables(data_dir: Path, seed: int = 0) -> None:
    write_tables(data_dir, generate_edge_case_tables(seed))


def read_rows(data_dir: Path, table_name: str) -> list[dict]:
    return pq.read_table(data_dir / f"{table_name}.parquet").to_pylist()
