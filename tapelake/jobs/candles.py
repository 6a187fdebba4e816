"""Materialize candle tables and refresh them incrementally as trades are inserted or updated."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tapelake.folders import stage, staging_scope
from tapelake.functions.time import floor_time
from tapelake.functions.timeframes import parse_timeframe
from tapelake.operators.candles import candles
from tapelake.operators.validation import filter_valid_trades
from tapelake.operators.versions import union_all
from tapelake.schemas import CANDLE, TRADES
from tapelake.sources.site import Site
from tapelake.sources.tables import StagedMerge


def save_candles(site: Site, trades: DataFrame, timeframe: str = "1h") -> DataFrame:
    """Overwrite a timeframe's table with candles built from ``trades``, including empty ones, and read it back."""
    table = site.candles(timeframe)
    table.replace(candles(trades, timeframe))
    return table.read()


@staging_scope()
def merge_and_renew_candles(
    site: Site, batch: DataFrame, timeframe: str = "1h", *, version: Sequence[str] = ()
) -> DataFrame:
    """Upsert trades into the store, and refresh and return the affected candles.

    A candle is affected if it contains an incoming trade or the stored version that trade replaces. Candles are
    computed from the staged post-merge state and written first, because a rerun after the merge could no longer
    identify the candles that contained the replaced versions. See ``Table.merge`` for ``version``.
    """
    interval = parse_timeframe(timeframe)
    if interval.width != interval.grain:
        raise ValueError(
            f"Only timeframes that divide a day can be renewed in place, not {timeframe}"
        )
    store = site.store(TRADES)

    def refresh_candles(merge: StagedMerge) -> DataFrame:
        trade_times = union_all(
            df.select("symbol", "ts") for df in (merge.arrivals, merge.matching)
        ).dropna()
        affected_keys = stage(
            trade_times.select(
                "symbol", floor_time("ts", interval.width).alias("ts")
            ).distinct()
        )
        sparse_candles = candles(
            filter_valid_trades(
                store.read_periods(affected_keys, interval.width, after=merge)
            ),
            timeframe,
            dense=False,
        )
        refreshed_df = affected_keys.join(sparse_candles, ["ts", "symbol"], "left")
        refreshed_df = stage(
            refreshed_df.select(CANDLE.names).fillna({"volume": 0.0}), result=True
        )
        site.candles(timeframe).merge(refreshed_df)
        return refreshed_df

    return store.merge(batch, version=version, first=refresh_candles)
