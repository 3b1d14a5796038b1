"""Test that hot (skewed) groups are split across tasks without changing results."""

from datetime import timedelta
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from deskwatch.functions import clock
from deskwatch.operators.hot_groups import SLICE_COLUMN, HotGroups
from deskwatch.operators.ordered import with_row_number, scan_groups
from deskwatch.operators.quantiles import compute_exact_percentiles
from deskwatch.operators.trailing import with_trailing_sums
from deskwatch.schemas import LONG, TEXT, TRADER_DAY_KEY, build_schema
from tests.support.awkward import generate_edge_case_trades
from tests.support.compare import collect_column, sort_rows, values
from tests.support.rows import make_timestamp, make_df, make_trade, make_trades_df

ROW_SCHEMA = build_schema(group=TEXT, place=LONG, amount=LONG)


def test_hot_group_is_split_into_balanced_slices(spark):
    key = F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 1000)
    df = spark.range(1_500_000).withColumn("key", key)
    hot_groups = HotGroups.find(df, ["key"], ["id"])
    slice_sizes = collect_column(
        hot_groups.sliced(df).groupBy(SLICE_COLUMN).count(), "count"
    )
    assert sum(slice_sizes) == 500_000
    assert max(slice_sizes) < 1_500_000 / 8
    assert hot_groups.others(df).count() == 1_000_000


def test_trailing_sums_are_unchanged_when_cell_totals_exceed_broadcast_limit(
    sliced, monkeypatch
):
    def collect_trailing_counts() -> list[tuple]:
        trades_df = make_trades_df(generate_edge_case_trades())
        return values(
            with_trailing_sums(
                trades_df, TRADER_DAY_KEY, clock.HOUR, {"recent": F.lit(1)}
            )
        )

    broadcast_result = collect_trailing_counts()
    monkeypatch.setattr("deskwatch.operators.trailing.MAX_BROADCAST_CELLS", 0)
    assert collect_trailing_counts() == broadcast_result


def test_query_plan_stays_small_with_thousands_of_slice_boundaries(
    spark, sliced, monkeypatch, capsys
):
    monkeypatch.setattr(
        "deskwatch.operators.hot_groups.shuffle_partitions", lambda spark: 2000
    )
    df = spark.range(40_000).withColumn("key", F.col("id") >= 0)
    slice_df = (
        HotGroups.find(df, ["key"], ["id"])
        .located(df)
        .filter(F.col(SLICE_COLUMN) == 1234)
    )
    slice_df.explain()
    assert len(capsys.readouterr().out) < 20_000
    assert collect_column(slice_df, "id") == list(range(12_339, 12_349))


def test_uniform_and_empty_inputs_have_no_hot_groups(spark):
    df = spark.range(1_500_000).withColumn("key", F.col("id") % 1000)
    assert HotGroups.find(df, ["key"], ["id"]) is None
    assert HotGroups.find(df.filter("id < 0"), ["key"], ["id"]) is None


def test_running_aggregates_in_both_directions(whole_or_sliced):
    amounts = [None] * 30 + [(position * 37) % 11 - 5 for position in range(170)]
    groups = {None: amounts, "hot": amounts[::-1], "small": [4, None, 2]}
    rows = [
        {"group": group, "place": position, "amount": amount}
        for group, group_amounts in groups.items()
        for position, amount in enumerate(group_amounts)
    ]

    def add_running_aggregates(ordered_df, scan):
        ordered_df = scan.sums(ordered_df, {"total": F.col("amount")})
        return scan.backwards().maxima(
            ordered_df, {"to_come": F.col("amount")}, inclusive=False
        )

    def aggregate_non_null(agg_func, window_amounts):
        non_null = [amount for amount in window_amounts if amount is not None]
        return agg_func(non_null) if non_null else None

    result_df = scan_groups(
        make_df(rows, ROW_SCHEMA), ["group"], ["place"], add_running_aggregates
    )
    assert values(result_df, "group", "place", "total", "to_come") == sort_rows(
        (
            group,
            i,
            aggregate_non_null(sum, group_amounts[: i + 1]),
            aggregate_non_null(max, group_amounts[i + 1 :]),
        )
        for group, group_amounts in groups.items()
        for i in range(len(group_amounts))
    )


def test_row_numbers_are_contiguous_across_slices(sliced):
    positions = list(accumulate(range(1, 301)))
    df = make_df(
        ({"group": "all", "place": position} for position in reversed(positions)),
        ROW_SCHEMA,
    )
    result_df = with_row_number(df, ["group"], ["place"], "number")
    assert values(result_df, "number", "place") == list(enumerate(positions, 1))


@pytest.mark.parametrize("width", [10 * clock.MINUTE, clock.HOUR, clock.DAY])
def test_trailing_sums_match_brute_force(whole_or_sliced, width):
    trades = generate_edge_case_trades(seed=2, count=600)

    def compute_expected_row(row: dict) -> tuple:
        window_end = row["trade_ts"]
        window_values = [
            other["trade_value"]
            for other in trades
            if (other["trader_id"], other["trade_ts"].date())
            == (row["trader_id"], window_end.date())
            and window_end - timedelta(microseconds=width)
            < other["trade_ts"]
            <= window_end
        ]
        return row["trade_id"], len(window_values), sum(window_values)

    sum_exprs = {"trades": F.lit(1), "value": F.col("trade_value")}
    result_df = with_trailing_sums(
        make_trades_df(trades), TRADER_DAY_KEY, width, sum_exprs
    )
    assert values(result_df, "trade_id", *sum_exprs) == sort_rows(
        map(compute_expected_row, trades)
    )


def test_trades_with_same_timestamp_are_spread_across_partitions(sliced, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    trades_df = make_trades_df(
        make_trade(n, trade_ts=make_timestamp("11:00")) for n in range(800)
    )
    result_df = with_trailing_sums(
        trades_df, TRADER_DAY_KEY, clock.HOUR, {"trades": F.lit(1)}
    )
    partition_stats = values(
        result_df.groupBy(F.spark_partition_id(), "trades").count(), "trades", "count"
    )
    assert {window_count for window_count, _ in partition_stats} == {800}
    assert max(row_count for _, row_count in partition_stats) < 200


def test_percentiles_are_exact(whole_or_sliced):
    groups = {
        "wide": [(-7) ** power for power in range(20)] + [0, 0, 1],
        "narrow": [10**12 + step * step for step in range(301)],
        "single": [5],
    }
    rows = [
        {"group": group, "amount": x}
        for group in groups
        for x in [*groups[group], None]
    ]
    result_df = compute_exact_percentiles(
        make_df(rows, ROW_SCHEMA), ["group"], "amount", {"p50": 50, "p99": 99}
    )
    assert values(result_df) == sort_rows(
        (
            group,
            *(sorted(amounts)[(p * len(amounts) + 99) // 100 - 1] for p in (50, 99)),
        )
        for group, amounts in groups.items()
    )
