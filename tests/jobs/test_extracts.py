import pyarrow.parquet as pq

from deskwatch.jobs.extracts import write_blotter
from tests.support.awkward import generate_edge_case_trades
from tests.support.brute_force import by_time
from tests.support.rows import make_trades_df


def test_blotter_partitions_contain_trades_sorted_by_line_number(
    folder, tmp_path, whole_or_sliced
):
    trades = generate_edge_case_trades()
    for day in write_blotter(make_trades_df(trades), folder).days():
        files = sorted((tmp_path / f"trade_date={day}").glob("*.parquet"))
        rows = [
            row for file in files for row in pq.ParquetFile(file).read().to_pylist()
        ]
        expected = sorted(
            (row for row in trades if row["trade_ts"].date() == day), key=by_time
        )
        assert [(row["line_no"], row["trade_id"]) for row in rows] == [
            (line_no, row["trade_id"]) for line_no, row in enumerate(expected, 1)
        ]
