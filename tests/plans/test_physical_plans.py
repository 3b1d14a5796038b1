"""Guard against physical plan regressions that would limit the scalability of core queries."""

import re
from collections.abc import Callable

import pytest
from pyspark.sql import DataFrame

from deskwatch.operators.calendar import filter_by_dates
from deskwatch.plans.catalog import discover_queries
from deskwatch.sources.inputs import read_trades
from tests.support.rows import DAY


@pytest.fixture
def plan_of(capsys, configure) -> Callable[[DataFrame], str]:
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.maxMetadataStringLength", 1000)

    def explain(df: DataFrame) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def query(spark, awkward_tables) -> Callable[[str], DataFrame]:
    return lambda name: discover_queries()[name](spark, str(awkward_tables))


@pytest.mark.parametrize(
    "name, shuffles",
    [
        ("fifo_realised_pnl", 1),
        ("average_cost_pnl", 1),
        ("intraday_position_episodes", 1),
        ("split_order_alerts", 1),
        ("trading_bursts", 1),
        ("wash_trade_alerts", 1),
    ],
)
def test_plan_has_expected_shuffle_count_and_no_expensive_operators(
    query, plan_of, name, shuffles
):
    plan = plan_of(query(name))
    assert plan.count("Exchange") == shuffles
    assert not re.search(
        "Python|InArrow|InPandas|Cartesian|NestedLoop|SinglePartition", plan
    )


def test_date_filter_is_pushed_down_as_timestamp_range(spark, awkward_tables, plan_of):
    plan = plan_of(filter_by_dates(read_trades(spark, str(awkward_tables)), [DAY]))
    assert "GreaterThanOrEqual(trade_ts,2024-06-14T00:00)" in plan
    assert "LessThan(trade_ts,2024-06-15T00:00)" in plan


@pytest.mark.parametrize("name", ["audit_sample"])
def test_window_group_limit_is_applied_before_shuffle(query, plan_of, name):
    assert re.search(r"WindowGroupLimit .* Partial", plan_of(query(name)))
