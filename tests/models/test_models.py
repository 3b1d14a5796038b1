"""Evaluate the models on held-out days and check that no data leaks from those days."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from deskwatch.models import anomalies, forecast, propensity, segments, triage
from deskwatch.plans import estimates
from deskwatch.schemas import BUY, SIDES
from deskwatch.sources.inputs import read_table, read_trades
from tests.support.compare import (
    assert_matches_sql,
    collect_column,
    run_sql,
    fetch_sql_rows,
    values,
)
from tests.support.rows import (
    make_timestamp,
    make_breach_log_entry,
    table,
    make_trade,
    make_trades_df,
)

FIRST_DAY = estimates.FIRST_SCORED_DAY
PROBE_DAY = date(2024, 6, 12)


@pytest.fixture(params=["sf0.01", "sf0.1"])
def data_dir(request, given_tables):
    return given_tables / request.param


def compute_roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / negatives
    )


def test_triage_outperforms_base_rate(spark, data_dir):
    scored_pdf = estimates.breach_triage_model(spark, str(data_dir)).toPandas()
    held_out_sql = f"SELECT breach_id FROM breach_log WHERE flagged_at >= '{FIRST_DAY}'"
    assert sorted(scored_pdf.breach_id) == sorted(
        breach_id for (breach_id,) in fetch_sql_rows(held_out_sql, data_dir)
    )
    assert scored_pdf.score.between(0, 1).all()
    scores = scored_pdf.dropna().score
    labels = scored_pdf.dropna().label.astype(bool)
    assert compute_roc_auc(scores, labels) > 0.72
    assert ((scores - labels) ** 2).mean() < labels.var(ddof=0)


def test_triage_scores_have_no_label_leakage(spark, given_tables):
    input_dir = str(given_tables / "sf0.01")
    log_df, reviews_df = (
        read_table(spark, input_dir, name) for name in ("breach_log", "breach_reviews")
    )
    train_reviews_df = reviews_df.join(
        log_df.where(F.col("flagged_at") < FIRST_DAY), "breach_id", "left_semi"
    )
    full_scores_df, train_only_scores_df = (
        triage.score_breaches(
            log_df, labels_df, read_trades(spark, input_dir), FIRST_DAY
        ).drop("label")
        for labels_df in (reviews_df, train_reviews_df)
    )
    assert values(full_scores_df) == values(train_only_scores_df)


def test_triage_learns_synthetic_rule_and_scores_edge_case_entries():
    train_ts = make_timestamp("12:00", date(2024, 5, 31))
    test_ts = make_timestamp("00:00", FIRST_DAY)
    log_entries = [
        make_breach_log_entry(
            n,
            None,
            breach_value=101 + n % 2 * 400,
            threshold=100,
            flagged_at=flagged_at,
        )
        for n, flagged_at in enumerate([train_ts] * 60 + [test_ts, test_ts, None])
    ]
    log_entries.append(
        make_breach_log_entry(
            63, "unknown", breach_type="?", threshold=0, flagged_at=test_ts
        )
    )
    labels = [
        *((n, n % 2 == 1) for n in range(60)),
        (60, True),
        (60, False),
        (60, None),
    ]
    reviews = [
        {
            "review_id": review_id,
            "breach_id": breach_id,
            "upheld": upheld,
            "reviewed_at": test_ts,
        }
        for review_id, (breach_id, upheld) in enumerate(labels)
    ]
    inputs = (
        table("breach_log", log_entries),
        table("breach_reviews", reviews),
        make_trades_df([]),
    )
    minor, severe, edge_case = sorted(
        triage.score_breaches(*inputs, FIRST_DAY).collect()
    )
    assert (minor.label, severe.label, edge_case.breach_id) == (False, None, 63)
    assert minor.score < 0.2 and severe.score > 0.8 and 0 <= edge_case.score <= 1


def test_propensity_ranks_traders_by_history_and_scores_new_traders():
    days = [*(date(2024, 5, day) for day in range(1, 21)), FIRST_DAY]
    trades = [
        make_trade(
            1,
            BUY,
            quantity,
            trade_id=f"{trader}{day}",
            trader_id=trader,
            trade_ts=make_timestamp("10:00", day),
        )
        for trader, quantity in {"careful": 10, "reckless": 6000}.items()
        for day in days
    ]
    trades.append(
        make_trade(
            1,
            "HOLD",
            -5,
            "-1",
            trader_id="new",
            trade_ts=make_timestamp("10:00", FIRST_DAY),
        )
    )
    scored_df = propensity.score_trader_days(make_trades_df(trades), FIRST_DAY)
    careful, new, reckless = sorted(scored_df.collect())
    assert (careful.breached, new.breached, reckless.breached) == (False, False, True)
    assert careful.score < new.score < reckless.score


def test_forecast_reproduces_constant_volumes_and_excludes_new_symbols():
    days = [date(2024, 5, day) for day in range(1, 21)]
    day_symbols = [(day, symbol) for day in days for symbol in ["ACME"] * 7 + [""] * 2]
    day_symbols += [(FIRST_DAY, "ACME"), (FIRST_DAY, "NEW")]
    trades_df = make_trades_df(
        make_trade(n, symbol=symbol, trade_ts=make_timestamp("10:00", day))
        for n, (day, symbol) in enumerate(day_symbols)
    )
    assert values(forecast.forecast_volumes(trades_df, FIRST_DAY)) == [
        (FIRST_DAY, "", pytest.approx(2, abs=0.01), 0),
        (FIRST_DAY, "ACME", pytest.approx(7, abs=0.01), 1),
    ]


def test_propensity_ranks_breaching_days_first(spark, data_dir):
    scored_pdf = estimates.breach_propensity_model(spark, str(data_dir)).toPandas()
    assert scored_pdf.score.between(0, 1).all()
    assert compute_roc_auc(scored_pdf.score, scored_pdf.breached) > 0.72


def test_forecast_outperforms_naive_baselines(spark, data_dir):
    sql = "SELECT trade_ts::DATE AS day, symbol, count(*) AS trades FROM trades GROUP BY ALL"
    counts = run_sql(sql, data_dir).to_pandas().set_index(["day", "symbol"]).trades
    lagged_counts = counts.unstack(fill_value=0).shift().stack()
    result_pdf = estimates.symbol_volume_forecast(spark, str(data_dir)).toPandas()
    result_pdf = result_pdf.set_index(["trade_date", "symbol"])
    assert (
        result_pdf.actual_trades == counts.reindex(result_pdf.index, fill_value=0)
    ).all()
    assert (result_pdf.forecast_trades >= 0).all()

    predictions = (
        result_pdf.forecast_trades,
        lagged_counts.reindex(result_pdf.index),
        0,
    )
    model_sse, *baseline_sses = (
        ((predicted - result_pdf.actual_trades) ** 2).sum() for predicted in predictions
    )
    assert model_sse < 0.75 * min(baseline_sses)


@pytest.mark.parametrize(
    "predict", [propensity.score_trader_days, forecast.forecast_volumes]
)
def test_predictions_ignore_same_day_and_future_trades(spark, given_tables, predict):
    trades_df = read_trades(spark, str(given_tables / "sf0.01"))
    is_past = F.col("trade_date") < PROBE_DAY
    is_probe_day = F.col("trade_date") == PROBE_DAY
    subset_df = trades_df.where(is_past | (is_probe_day & (F.col("trade_type") == BUY)))
    full_predictions, subset_predictions = (
        {row[:-1] for row in predict(df, FIRST_DAY).where(is_probe_day).collect()}
        for df in (trades_df, subset_df)
    )
    assert subset_predictions and subset_predictions <= full_predictions


def test_segments_are_compact_and_deterministic(spark, data_dir):
    result_df = estimates.trader_segments(spark, str(data_dir))
    assert_matches_sql(
        result_df.drop("segment"), estimates.TRADING_STYLES_SQL, data_dir
    )
    traders_pdf = result_df.toPandas()
    features = traders_pdf[segments.STYLE_FEATURES]
    scaled = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled.groupby(traders_pdf.segment).mean().to_numpy()
    squared_distances = ((scaled.to_numpy()[:, None] - centroids) ** 2).sum(axis=2)
    assert sorted(set(traders_pdf.segment)) == [0, 1, 2, 3]
    assert (squared_distances.argmin(axis=1) == traders_pdf.segment).mean() > 0.97
    assert (
        squared_distances[np.arange(len(traders_pdf)), traders_pdf.segment].sum()
        < (scaled**2).sum().sum() / 2
    )

    rerun_df = segments.segment_traders(
        read_trades(spark, str(data_dir)).repartition(3)
    )
    assert values(rerun_df, "trader_id", "segment") == values(
        result_df, "trader_id", "segment"
    )


def test_style_features_match_sql_on_edge_cases(spark, awkward_tables):
    features_df = segments.trading_style_features(
        read_trades(spark, str(awkward_tables))
    )
    assert_matches_sql(features_df, estimates.TRADING_STYLES_SQL, awkward_tables)


def test_four_imbalanced_styles_produce_four_segments():
    prices = ["1"] * 300 + ["1.5", "2", "900000"]
    trades_df = make_trades_df(
        make_trade(n, price=price, trader_id=str(n)) for n, price in enumerate(prices)
    )
    assert set(collect_column(segments.segment_traders(trades_df), "segment")) == {
        0,
        1,
        2,
        3,
    }


def test_detects_injected_anomalies_with_reasons():
    anomaly_overrides = {
        ("T0", 5): {"price": "90000"},
        ("T1", 9): {"hour": 22},
        ("T2", 12): {"symbol": "NEVER BEFORE"},
        ("T3", 20): {"price": "6000000"},
    }
    trades = []
    for trader in (f"T{n}" for n in range(10)):
        for day in range(1, 29):
            fields = {
                "price": str(100 + day % 5),
                "hour": 10,
                **anomaly_overrides.get((trader, day), {}),
            }
            trade_ts = make_timestamp(
                f"{fields.pop('hour')}:{day:02}", date(2024, 5, day)
            )
            for side in SIDES:
                trades.append(
                    make_trade(
                        len(trades), side, trader_id=trader, trade_ts=trade_ts, **fields
                    )
                )
    anomalies_df = anomalies.detect_anomalous_days(
        make_trades_df(trades), table("traders")
    )
    # The last anomaly is excluded because it breaches the exposure cap, which the risk job handles.
    assert values(anomalies_df, "trader_id", "main_reason") == [
        ("T0", "size"),
        ("T1", "hours"),
        ("T2", "symbols"),
    ]
    assert collect_column(anomalies_df, "desk_rank") == [1, 2, 3]
