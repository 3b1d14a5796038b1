from itertools import pairwise
from random import Random

import pytest

from deskwatch.operators import rings
from deskwatch.operators.graphs import connected_components, sum_over_descendants
from deskwatch.operators.rings import find_crossing_rings
from deskwatch.plans.surveillance import CROSSING_RINGS_SQL
from deskwatch.schemas import BUY, LONG, SELL, SIDES, build_schema
from tests.support.awkward import write_tables
from tests.support.compare import assert_matches_sql, values
from tests.support.rows import make_df, make_trade, make_trades_df


def test_connected_components_of_chain_and_star_graphs():
    chain = Random(0).sample(range(100), 100)
    edges = [
        *pairwise(chain),
        *((300, leaf) for leaf in range(200, 230)),
        (7, 7),
        (229, 300),
    ]
    edges_df = make_df(
        ({"a": a, "b": b} for a, b in edges), build_schema(a=LONG, b=LONG)
    )
    assert values(connected_components(edges_df)) == [
        *((node, 0) for node in range(100)),
        *((node, 200) for node in [*range(200, 230), 300]),
    ]


PARENT_MAPS = {
    "deep line": {node: node - 1 if node else None for node in range(40)},
    "circle with a tail": {
        node: (node + 1) % 13 if node < 13 else node - 1 for node in range(20)
    },
    "tangle": {
        node: Random(node).choice([None, node, 999, *range(80)]) for node in range(80)
    },
}


@pytest.mark.parametrize("shape", PARENT_MAPS)
def test_sum_over_descendants_counts_each_node_once(shape):
    parents = PARENT_MAPS[shape]
    expected = dict.fromkeys(parents, 0)
    for node in parents:
        ancestor, visited = node, set()
        while ancestor in parents and ancestor not in visited:
            expected[ancestor] += node
            visited.add(ancestor)
            ancestor = parents[ancestor]
    rows = (
        {"node": node, "parent": parent, "x": node} for node, parent in parents.items()
    )
    nodes_df = make_df(rows, build_schema(node=LONG, parent=LONG, x=LONG))
    assert values(sum_over_descendants(nodes_df, ["x"])) == sorted(expected.items())


def make_trade_legs(legs: list[tuple[int, int, str]]) -> list[dict]:
    """Build one trade per (deal, trader, side) tuple, with each deal in a distinct minute."""
    return [
        make_trade(deal, side, trade_id=str(n), trader_id=f"T{trader:05}")
        for n, (deal, trader, side) in enumerate(legs)
    ]


@pytest.mark.parametrize("seed", [0, 1])
def test_rings_across_small_and_large_deals_match_all_pairs_sql(tmp_path, seed):
    rng = Random(seed)
    small_deal_legs = [
        (n // 3, rng.randrange(20, 45), rng.choice(SIDES)) for n in range(600)
    ]
    large_deal_legs = [
        (300 + n % 5, rng.randrange(90), rng.choice(SIDES)) for n in range(150)
    ]
    two_sided_legs = [
        (d, t, side) for d in range(400, 403) for t in range(100, 112) for side in SIDES
    ]
    trades = make_trade_legs(small_deal_legs + large_deal_legs + two_sided_legs)
    write_tables(tmp_path, {"trades": trades})
    assert_matches_sql(
        find_crossing_rings(make_trades_df(trades)), CROSSING_RINGS_SQL, tmp_path
    )


@pytest.fixture
def paired(monkeypatch) -> list[int]:
    """Record the number of pairs produced by each direct join of buyers and sellers."""
    pair_counts = []
    original_crossings = rings._crossings

    def spy_crossings(*args):
        pairs_df = original_crossings(*args)
        pair_counts.append(pairs_df.count())
        return pairs_df

    monkeypatch.setattr(rings, "_crossings", spy_crossings)
    return pair_counts


def test_overlapping_auctions_join_only_highly_active_traders(tmp_path, paired):
    rng = Random(0)
    auctions_by_trader = [
        rng.sample(range(40), 40 if trader < 2 else 5) for trader in range(1000)
    ]
    trades = make_trade_legs(
        [
            (a, t, rng.choice(SIDES))
            for t, auctions in enumerate(auctions_by_trader)
            for a in auctions
        ]
    )
    write_tables(tmp_path, {"trades": trades})
    assert_matches_sql(
        find_crossing_rings(make_trades_df(trades)), CROSSING_RINGS_SQL, tmp_path
    )
    assert sum(paired) < 2 * len(trades)


def test_largest_deals_of_active_traders_are_counted_without_pairwise_join(
    tmp_path, paired, sliced
):
    rng = Random(0)
    num_traders = 200
    group_size = 20
    deals_per_group = 12
    group_legs = [
        (group_start // group_size * deals_per_group + deal, trader, SIDES[index % 2])
        for group_start in range(0, num_traders, group_size)
        for deal in range(deals_per_group)
        for index, trader in enumerate(
            rng.sample(range(group_start, group_start + group_size), group_size)
        )
    ]
    auction_legs = [
        (deal, t, rng.choice(SIDES)) for deal in (300, 301) for t in range(num_traders)
    ]
    trades = make_trade_legs(group_legs + auction_legs)
    write_tables(tmp_path, {"trades": trades})
    assert_matches_sql(
        find_crossing_rings(make_trades_df(trades)), CROSSING_RINGS_SQL, tmp_path
    )
    assert sum(paired) == len(group_legs) * group_size // 2


def test_large_auctions_avoid_pairwise_join():
    sides = [SELL, BUY, BUY, BUY] * 10_000
    legs = [
        (deal, trader, side) for deal in range(3) for trader, side in enumerate(sides)
    ]
    members_df = find_crossing_rings(make_trades_df(make_trade_legs(legs)))
    assert values(members_df.groupBy("ring_id", "ring_size", "partners").count()) == [
        ("T00000", 40_000, 10_000, 30_000),
        ("T00000", 40_000, 30_000, 10_000),
    ]
