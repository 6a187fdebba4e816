"""Compare approximate aggregates with exact values, and models with simple baselines on the holdout period."""

import math
import random
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import expr

from tapelake import Dataset
from tapelake.models import activity, anomalies, impact, mid_move, regimes
from tapelake.plans import books, models, trades
from tests.builders import at, make_book, make_book_log, trade, make_trade_log, values


@pytest.fixture
def sample(spark, data_root):
    return Dataset(spark, str(data_root / "sf0.01"))


def assert_within_rank_error(
    estimates: dict[float, float], exact: pd.Series, rank_error: float
) -> None:
    sorted_values, n = np.sort(exact), len(exact)
    for q, estimate in estimates.items():
        min_rank, max_rank = np.clip(
            [math.floor((q - rank_error) * n), math.ceil((q + rank_error) * n) + 1],
            1,
            n,
        )
        assert sorted_values[min_rank - 1] <= estimate <= sorted_values[max_rank - 1]


def test_trade_size_quantiles(spark, sample):
    exact = (
        sample.clean_trades()
        .select("symbol", expr("price * quantity AS notional"))
        .toPandas()
    )
    actual = trades.trade_size_quantiles(spark, sample.folder).collect()
    assert len(actual) == exact["symbol"].nunique() + 1
    for row in actual:
        sizes = (
            exact["notional"]
            if row.scope == "market"
            else exact["notional"][exact["symbol"] == row.symbol]
        )
        assert row.trade_count == len(sizes)
        assert_within_rank_error(
            {0.5: row.p50, 0.9: row.p90, 0.99: row.p99}, sizes, 0.001
        )


def test_spread_quantiles(spark, awkward_dir):
    exact = (
        Dataset(spark, awkward_dir)
        .current_books()
        .where("best_bid > 0 AND best_ask > 0")
        .toPandas()
    )
    spreads = exact.eval("10000 * spread / ((best_bid + best_ask) / 2)").groupby(
        [exact["symbol"], exact["tick_size"]]
    )
    actual = books.spread_bps_approx(spark, awkward_dir).collect()
    assert {
        (row.symbol, row.tick_size): row.book_count for row in actual
    } == spreads.size().to_dict()
    for row in actual:
        estimates = {
            0.25: row.p25_bps,
            0.5: row.p50_bps,
            0.75: row.p75_bps,
            0.99: row.p99_bps,
        }
        assert_within_rank_error(
            estimates, spreads.get_group((row.symbol, row.tick_size)), 0.005
        )


def test_approx_distinct_counts(spark, awkward_dir):
    log = Dataset(spark, awkward_dir).table("trades").toPandas().dropna(subset="ts")
    actual = trades.distinct_trades_approx(spark, awkward_dir).collect()
    assert sum(row.row_count for row in actual) == len(log)
    for row in actual:
        trades_to_date = log[
            (log["symbol"] == row.symbol) & (log["ts"].dt.date <= row.trade_date)
        ]
        daily_trades = trades_to_date[trades_to_date["ts"].dt.date == row.trade_date]
        assert row.distinct_trades == pytest.approx(
            daily_trades["agg_trade_id"].nunique(), rel=0.05, abs=3
        )
        assert row.distinct_to_date == pytest.approx(
            trades_to_date["agg_trade_id"].nunique(), rel=0.05, abs=3
        )


def area_under_roc(scores: pd.Series, labels: pd.Series) -> float:
    return (scores.rank()[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()


def test_mid_move_auc_is_comparable_to_imbalance_baseline(spark, sample):
    quotes = (
        sample.quotes()
        .toPandas()
        .sort_values(["symbol", "ts"])
        .eval("mid = (best_bid + best_ask) / 2")
    )
    next_quotes = quotes.groupby("symbol")[["ts", "mid"]].shift(-1)
    move = (next_quotes["mid"] - quotes["mid"]).where(
        next_quotes["ts"] - quotes["ts"] <= timedelta(seconds=45)
    )
    expected = quotes.assign(went_up=move > 0)[
        (move.abs() > 1e-9 * quotes["mid"]) & (quotes["ts"] >= "2025-02-20")
    ]

    scored = (
        models.mid_move_classifier(spark, sample.folder)
        .toPandas()
        .sort_values(["symbol", "ts"])
    )

    columns = ["symbol", "ts", "went_up"]
    assert scored[columns].to_numpy().tolist() == expected[columns].to_numpy().tolist()
    assert scored["p_up"].between(0, 1).all()
    baseline_auc = area_under_roc(expected["imbalance"], expected["went_up"])
    assert area_under_roc(scored["p_up"], scored["went_up"]) >= baseline_auc - 0.05


def test_training_excludes_labels_from_holdout_period(site):
    asks = {"09:59:00": 101.0, "09:59:30": 102.0, "10:00:00": 101.0, "10:00:30": 103.0}
    examples = mid_move.build_move_examples(
        make_book_log(*(make_book(0, ts, best_ask=ask) for ts, ask in asks.items()))
    )
    mid_move.train_move_model(examples, at("10:00"), site.folder)
    scored = mid_move.score_moves(examples, site.folder)
    assert values(scored, "went_up", "p_up") == [(False, 0.5), (True, 0.5), (True, 0.5)]


def test_forecast_outperforms_previous_hour_baseline(spark, sample):
    trades_by_ts = (
        sample.clean_trades().select("symbol", "ts", "price").toPandas().set_index("ts")
    )
    hourly_counts = (
        trades_by_ts.groupby("symbol")["price"]
        .resample("h")
        .count()
        .rename("trades")
        .reset_index()
    )
    hourly_counts["previous"] = hourly_counts.groupby("symbol")["trades"].shift()
    expected = hourly_counts[hourly_counts["ts"] >= "2025-02-20"].dropna()

    scored = (
        models.activity_forecast(spark, sample.folder)
        .toPandas()
        .sort_values(["symbol", "hour_start"])
    )

    assert (
        scored.iloc[:, :3].to_numpy().tolist()
        == expected.iloc[:, :3].to_numpy().tolist()
    )
    assert scored["forecast"].between(0, math.inf, inclusive="left").all()
    msle = np.mean(
        (np.log1p(scored["forecast"]) - np.log1p(scored["trade_count"])) ** 2
    )
    assert msle < np.mean(
        (np.log1p(expected["previous"]) - np.log1p(expected["trades"])) ** 2
    )


@pytest.mark.parametrize("trained_before", ["00:00", "02:00", "08:00"])
def test_forecast_has_no_leakage_from_target_hour(site, trained_before):
    hourly_trades = [trade(hour, f"{hour:02}:30") for hour in range(12)]
    activity.train_activity_model(
        activity.hourly_activity(make_trade_log(*hourly_trades)),
        at(trained_before),
        site.folder,
    )
    baseline_df, spike_df = (
        activity.forecast_activity(
            activity.hourly_activity(make_trade_log(*rows)), site.folder
        )
        for rows in (
            hourly_trades,
            hourly_trades + [trade(100 + i, "11:45") for i in range(50)],
        )
    )
    assert (
        values(baseline_df, "forecast")
        == values(spike_df, "forecast")
        == pytest.approx([1] * 11)
    )


def test_price_impact_requires_nonzero_variance():
    def make_trade_pair(symbol, hour, is_sell, last_price):
        first_trade = trade(
            2 * hour, f"{hour:02}:10", 100, symbol=symbol, is_buyer_maker=is_sell
        )
        return [
            first_trade,
            trade(2 * hour + 1, f"{hour:02}:20", last_price, symbol=symbol),
        ]

    rows = []
    for n in range(10):
        rows += make_trade_pair("ALWAYS_BOUGHT", n, False, 100 + n) + make_trade_pair(
            "FLAT", n, n < 5, 100
        )
        rows += make_trade_pair(
            "LINEAR", n, n < 5, 100 * math.exp(0.0001 if n < 5 else 0.0004)
        )
    assert values(impact.fit_price_impact(make_trade_log(*rows))) == [
        ("ALWAYS_BOUGHT", 10, None, None, None),
        ("FLAT", 10, 0, 0, None),
        ("LINEAR", 10, pytest.approx(3), pytest.approx(1), pytest.approx(1)),
    ]


def test_snapshots_are_assigned_to_nearest_regime_centroid(spark, sample):
    quotes = sample.quotes().where("bid_qty_1 > 0 AND ask_qty_1 > 0").toPandas()
    rows = quotes.merge(
        models.liquidity_regimes(spark, sample.folder).toPandas(),
        "outer",
        validate="1:1",
    )
    spread, depth = rows.eval(
        "log1p(10000 * (best_ask - best_bid) / best_bid)"
    ), rows.eval("log(bid_qty_1 + ask_qty_1)")
    features = pd.DataFrame({"width": spread, "depth": depth})
    features -= features.groupby(rows["symbol"]).transform("mean")
    centroids = features.groupby(rows["regime"]).mean()
    nearest_regime = np.linalg.norm(
        features.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    ).argmin(axis=1)

    assert len(rows) == len(quotes)
    assert list(centroids.sort_values("width").index) == [0, 1, 2]
    assert (nearest_regime == rows["regime"]).mean() >= 0.98


@pytest.mark.parametrize(
    ("asks", "used"),
    [([], []), ([101, 101], [0]), ([101] * 50 + [102, 103, 150], [0, 1, 2])],
)
def test_regime_clustering_handles_few_distinct_snapshots(site, asks, used):
    features = regimes.liquidity_features(
        make_book_log(*(make_book(0, best_ask=ask) for ask in asks))
    )
    regimes.learn_regimes(features, site.folder)
    assert (
        sorted(set(values(regimes.assign_regimes(features, site.folder), "regime")))
        == used
    )
    unseen_symbol_features = regimes.liquidity_features(
        make_book_log(make_book(0, symbol="NEW"))
    )
    assert values(
        regimes.assign_regimes(unseen_symbol_features, site.folder), "regime"
    ) == [None]


def test_detects_injected_anomalies_with_reasons(site):
    rng = random.Random(6)
    times = [at("00:00") + timedelta(minutes=minute) for minute in range(300)]
    trade_rows = [
        trade(i, ts, 100 + rng.random() + 30 * (i >= 200), 1 + rng.random())
        for i, ts in enumerate(times)
    ]
    book_rows = [
        make_book(i, ts, bids=[(99, 1 + rng.random())], best_ask=101 + rng.random())
        for i, ts in enumerate(times)
    ]
    (
        trade_rows[50]["quantity"],
        book_rows[100]["best_ask"],
        book_rows[150]["bid_qty_1"],
    ) = (500, 140, 900)
    high_volume_rows = [
        trade(i, ts, quantity=500 + rng.random(), symbol="BIG")
        for i, ts in enumerate(times)
    ]

    metrics = anomalies.minute_measures(
        make_trade_log(*trade_rows, *high_volume_rows), make_book_log(*book_rows)
    )
    anomalies.learn_baselines(metrics, site.folder)
    actual = anomalies.rank_anomalies(metrics, site.folder)

    expected = [
        (times[50], "volume"),
        (times[100], "spread"),
        (times[150], "depth"),
        (times[200], "return"),
    ]
    assert values(actual, "ts", "reason") == expected
    assert [position for _, position in values(actual, "score", "position")] == [
        4,
        3,
        2,
        1,
    ]
