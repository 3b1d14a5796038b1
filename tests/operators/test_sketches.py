"""Check that approximate queries stay within their documented error bounds."""

from collections import Counter
from math import ceil, floor

import pytest

from deskwatch.plans import estimates
from deskwatch.plans.sql_parts import measures_sql
from tests.support.compare import fetch_sql_rows, values


def is_quantile_within_error(
    estimate, sorted_values: list, quantile: float, error: float
) -> bool:
    count = len(sorted_values)
    min_rank = floor((quantile - error) * count)
    max_rank = ceil((quantile + error) * count)
    return (
        sorted_values[max(min_rank, 1) - 1]
        <= estimate
        <= sorted_values[min(max_rank, count) - 1]
    )


def test_approx_limit_calibration(spark, data_dir):
    sql = f"SELECT breach_type, list_sort(list(breach_value)) FROM {measures_sql()} GROUP BY 1"
    measures_by_rule = dict(fetch_sql_rows(sql, data_dir))
    suggested_limits = values(estimates.approx_limit_calibration(spark, str(data_dir)))
    assert len(suggested_limits) == 12
    for rule, per_mille, count, limit in suggested_limits:
        assert count == len(measures_by_rule[rule])
        assert is_quantile_within_error(
            limit, measures_by_rule[rule], per_mille / 1000, error=0.0005
        )


def test_approx_trade_value_quantiles(spark, data_dir):
    sql = """
        SELECT date_trunc('month', trade_ts)::DATE, symbol, list_sort(list(trade_value))
        FROM trades GROUP BY ALL"""
    values_by_group = {
        (month, symbol): sorted_values
        for month, symbol, sorted_values in fetch_sql_rows(sql, data_dir)
    }
    result = values(estimates.approx_trade_value_quantiles(spark, str(data_dir)))
    assert len(result) == len(values_by_group)
    for month, symbol, count, *approx_quantiles in result:
        assert count == len(values_by_group[month, symbol])
        for estimate, quantile in zip(approx_quantiles, (0.5, 0.95, 0.99), strict=True):
            assert is_quantile_within_error(
                estimate, values_by_group[month, symbol], quantile, error=0.005
            )


def test_approx_active_traders(spark, data_dir):
    sql = """
        SELECT period, date_trunc(period, trade_ts)::DATE, symbol, count(*),
               count(DISTINCT trader_id)
        FROM (SELECT *, unnest(['week', 'month']) AS period FROM trades) GROUP BY ALL"""
    result = values(estimates.approx_active_traders(spark, str(data_dir)))
    for actual, expected in zip(
        result, sorted(fetch_sql_rows(sql, data_dir)), strict=True
    ):
        assert actual[:-1] == expected[:-1]
        assert actual[-1] >= 1
        assert actual[-1] == pytest.approx(expected[-1], rel=0.05, abs=2)


def test_approx_heavy_pairs(spark, data_dir):
    pair_counts = Counter(
        fetch_sql_rows("SELECT trader_id, symbol FROM trades", data_dir)
    )
    total = pair_counts.total()
    heavy_hitters = [
        (*pair, count, total)
        for pair, count in pair_counts.items()
        if count * 500 >= total
    ]
    assert values(estimates.approx_heavy_pairs(spark, str(data_dir))) == sorted(
        heavy_hitters
    )
