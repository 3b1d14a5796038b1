from collections import defaultdict
from math import sqrt

from deskwatch.operators import sampling
from deskwatch.plans.surveillance import audit_sample
from tests.support.awkward import generate_edge_case_tables
from tests.support.compare import fetch_sql_rows, values
from tests.support.rows import table, make_trades_df

CANDIDATES_SQL = """
SELECT trade_ts::DATE, coalesce(desk, 'unknown'), list(trade_id ORDER BY trade_ts, trade_id)
FROM trades ANTI JOIN breach_log USING (trade_id) LEFT JOIN traders USING (trader_id) GROUP BY ALL
"""


def test_samples_five_unflagged_trades_per_stratum_without_time_bias(spark, data_dir):
    strata = {
        (day, desk): trade_ids
        for day, desk, trade_ids in fetch_sql_rows(CANDIDATES_SQL, data_dir)
    }
    sample_ranks = defaultdict(dict)
    in_first_half = []
    for day, desk, rank, trade_id, stratum_size in values(
        audit_sample(spark, str(data_dir))
    ):
        assert stratum_size == len(strata[day, desk])
        sample_ranks[day, desk][trade_id] = rank
        index = strata[day, desk].index(trade_id)
        if stratum_size > 100:
            in_first_half.append(index < stratum_size / 2)
    for stratum, candidates in strata.items():
        assert (
            list(sample_ranks[stratum].values()) == [1, 2, 3, 4, 5][: len(candidates)]
        )
    assert abs(sum(in_first_half) - len(in_first_half) / 2) < 2 * sqrt(
        len(in_first_half)
    )


def test_sample_depends_on_seed_but_not_row_order():
    tables = generate_edge_case_tables()
    traders_df, breach_log_df = (
        table(name, tables[name]) for name in ("traders", "breach_log")
    )

    def draw_sample(trades: list[dict], seed: int) -> list[tuple]:
        return values(
            sampling.audit_sample(
                make_trades_df(trades), traders_df, breach_log_df, seed=seed
            )
        )

    baseline = draw_sample(tables["trades"], seed=1)
    assert baseline == draw_sample(tables["trades"][::-1], seed=1)
    assert baseline != draw_sample(tables["trades"], seed=2)
