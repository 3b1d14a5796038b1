"""Brute-force reference implementations of the computations that cannot be expressed in SQL."""

from collections import defaultdict
from collections.abc import Callable, Iterable
from datetime import timedelta
from fractions import Fraction


def signed_quantity(trade: dict) -> int:
    return trade["quantity"] if trade["trade_type"] == "BUY" else -trade["quantity"]


def by_time(trade: dict) -> tuple:
    return trade["trade_ts"], trade["trade_id"]


def by_arrival(trade: dict) -> tuple:
    return trade["created_at"] or trade["trade_ts"], trade["trade_id"]


def compute_gate_decisions(
    trades: Iterable[dict], sort_key: Callable = by_time
) -> list[tuple]:
    accepted_trades, decisions = defaultdict(list), []
    for trade in sorted(trades, key=sort_key):
        trade_ts = trade["trade_ts"]
        prior_trades = accepted_trades[trade["trader_id"], trade_ts.date()]
        position = sum(
            signed_quantity(prior)
            for prior in prior_trades
            if prior["symbol"] == trade["symbol"]
        )
        recent_count = sum(
            trade_ts - timedelta(hours=1) < prior["trade_ts"] <= trade_ts
            for prior in prior_trades
        )
        if abs(position + signed_quantity(trade)) > 5000:
            decision = "position_limit"
        elif trade["trade_value"] > 5_000_000:
            decision = "exposure_cap"
        elif recent_count >= 10:
            decision = "trade_frequency"
        else:
            decision = "accepted"
            prior_trades.append(trade)
            position += signed_quantity(trade)
        identifiers = trade["trade_id"], trade["trader_id"], trade["symbol"]
        decisions.append((*identifiers, decision, position))
    return decisions


def compute_average_costs(trades: Iterable[dict]) -> list[tuple]:
    holdings = defaultdict(lambda: (0, Fraction(0), Fraction(0)))
    for trade in sorted(trades, key=by_time):
        if trade["quantity"] <= 0 or trade["trade_type"] not in ("BUY", "SELL"):
            continue
        key = trade["trader_id"], trade["symbol"]
        position, avg_cost, realised_pnl = holdings[key]
        delta = signed_quantity(trade)
        price = Fraction(trade["price"])
        if position * delta < 0:
            closed_quantity = position if abs(delta) >= abs(position) else -delta
            realised_pnl += closed_quantity * (price - avg_cost)
            position, delta = position - closed_quantity, delta + closed_quantity
        if delta:
            avg_cost = (position * avg_cost + delta * price) / (position + delta)
        holdings[key] = position + delta, avg_cost, realised_pnl
    return [
        (
            *key,
            position,
            float(avg_cost) if position else None,
            float(pnl * (abs(pnl) > 0.001)),
        )
        for key, (position, avg_cost, pnl) in holdings.items()
    ]


def turnover_alerts(trades: Iterable[dict]) -> list[tuple]:
    turnovers = defaultdict(int)
    baselines = {}
    rows = []
    for trade in trades:
        turnovers[trade["trader_id"], trade["trade_ts"].date()] += abs(
            trade["trade_value"]
        )
    for (trader, day), turnover in sorted(turnovers.items()):
        if not turnover:
            continue
        exact_turnover = Fraction(turnover)
        baseline = baselines.get(trader)
        if baseline is None:
            rows.append((trader, day, turnover, None, False))
            baselines[trader] = exact_turnover
        else:
            rows.append(
                (trader, day, turnover, float(baseline), exact_turnover > 3 * baseline)
            )
            baselines[trader] = (9 * baseline + min(exact_turnover, 3 * baseline)) / 10
    return rows


def compute_batch_verdicts(
    feed: Iterable[dict], invalid_feed_ids: set[int], stored_ids: set[str]
) -> list[tuple]:
    """Decide whether each batch is loaded. ``stored_ids`` holds the trade ids that already exist."""
    batches = defaultdict(list)
    stored_ids = set(stored_ids)
    verdicts = []
    for row in feed:
        batches[row["batch_id"]].append(row)
    for batch_id, rows in sorted(batches.items()):
        trade_ids = {row["trade_id"] for row in rows}
        invalid_count = sum(row["feed_id"] in invalid_feed_ids for row in rows)
        is_loaded = (
            not invalid_count
            and len(trade_ids) == len(rows)
            and stored_ids.isdisjoint(trade_ids)
        )
        if is_loaded:
            stored_ids |= trade_ids
        verdicts.append((batch_id, len(rows), invalid_count, is_loaded))
    return verdicts
