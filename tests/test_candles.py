import math
import random
from datetime import timedelta

import pandas as pd
import pyarrow as pa
import pytest

from tapelake.functions.time import MINUTE
from tapelake.functions.timeframes import parse_timeframe
from tapelake.operators.candles import candles, multi_timeframe_candles
from tapelake.operators.series import with_ema
from tests.builders import at, make_df, trade, make_trade_log, values
from tests.comparison import assert_same_rows

CLOSES_SCHEMA = "symbol string, ts timestamp_ntz, close double"


def test_candles_handle_timestamp_ties_boundaries_and_gaps():
    trades_df = make_trade_log(
        trade(2, "10:05", 102, 2),
        trade(1, "10:05", 100, 1),
        trade(3, "10:59:59.999", 99, 0.5),
        trade(4, "12:00", 105, 1.5),
        trade(1, "11:30", 10, 4, "BBB"),
    )
    assert values(candles(trades_df)) == [
        ("AAA", at("10:00"), 100, 102, 99, 99, 3.5),
        ("AAA", at("11:00"), None, None, None, None, 0),
        ("AAA", at("12:00"), 105, 105, 105, 105, 1.5),
        ("BBB", at("11:00"), 10, 10, 10, 10, 4),
    ]


def test_candles_accept_minimal_schema_and_skip_nulls_and_nans():
    trades_df = make_trade_log(
        trade(1, "10:01", None),
        trade(2, "10:02", 5, math.nan),
        trade(3, "10:03", math.nan),
        trade(4, None),
    )
    assert values(candles(trades_df.select("ts", "price", "quantity"))) == [
        (at("10:00"), 5, 5, 5, 5, 2)
    ]


@pytest.mark.parametrize(
    ("timeframes", "start", "length"),
    [
        (["250ms", "7s", "1min"], "2025-03-09 01:55", timedelta(minutes=25)),
        (["7min", "90min", "5h", "2D"], "1969-12-29 17:00", timedelta(days=6)),
        (
            ["D", "W", "W-WED", "MS", "ME", "QS", "QE", "YS", "YE"],
            "2023-11-15",
            timedelta(days=500),
        ),
    ],
)
def test_timeframes_match_pandas_resample(timeframes, start, length):
    rng = random.Random(1)
    rows = [
        trade(i, at(start) + rng.random() * length, rng.random(), i, rng.choice("AB"))
        for i in range(60)
    ]
    expected = []
    for symbol, group in (
        pd.DataFrame(rows).set_index("ts").sort_index().groupby("symbol")
    ):
        for timeframe in timeframes:
            resampler = group.resample(timeframe)
            bars = (
                resampler["price"]
                .ohlc()
                .assign(volume=resampler["quantity"].sum().astype(float))
            )
            expected.append(
                bars.reset_index().assign(timeframe=timeframe, symbol=symbol)
            )

    actual = multi_timeframe_candles(make_trade_log(*rows), timeframes).toArrow()
    assert_same_rows(actual, pa.Table.from_pandas(pd.concat(expected), actual.schema))


@pytest.mark.parametrize("name", ["", "hourly", "0h", "-1h", "1.5h", "2W", "1m"])
def test_rejects_unknown_timeframes(name):
    with pytest.raises(ValueError, match="Unknown timeframe"):
        parse_timeframe(name)


@pytest.mark.parametrize("spans", [(2,), (12, 500)])
def test_ema_matches_pandas_across_blocks_gaps_and_spikes(spans):
    rng = random.Random(2)
    minutes = sorted([*range(1500), *rng.sample(range(1500, 90_000), 300)])
    series = pd.DataFrame(
        {
            "symbol": "AAA",
            "ts": [at("00:00") + timedelta(minutes=minute) for minute in minutes],
        }
    )
    series["close"] = [
        rng.choice([1.0] * 200 + [1e6]) * (1 + rng.random()) for _ in minutes
    ]
    expected = series.assign(
        **{
            f"ema_{span}": series["close"].ewm(span=span, adjust=False).mean()
            for span in spans
        }
    )

    actual = with_ema(
        make_df(CLOSES_SCHEMA, series.to_dict("records")), MINUTE, spans
    ).toArrow()
    assert_same_rows(actual, pa.Table.from_pandas(expected, actual.schema))


def test_ema_of_a_constant_price_is_exactly_that_price():
    closes_df = make_df(
        CLOSES_SCHEMA,
        [("AAA", at("00:00") + timedelta(minutes=7 * i), 0.1) for i in range(500)],
    )
    assert set(values(with_ema(closes_df, MINUTE, [12]), "ema_12")) == {0.1}
