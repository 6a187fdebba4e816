"""Streaming candles, either revised as trades change or final once published."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    greatest,
    lead,
    lit,
    shiftright,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tapelake.folders import cache_in_scope, stage
from tapelake.functions.numbers import floor_to
from tapelake.functions.time import MINUTE, duration_micros, micros
from tapelake.jobs.candles import merge_and_renew_candles
from tapelake.operators.candles import candles
from tapelake.operators.ordering import running_max
from tapelake.operators.ranges import UNBOUNDED
from tapelake.operators.validation import check_trades
from tapelake.operators.versions import deduplicate_keep_last, union_all
from tapelake.schemas import CANDLE, LONG, STRING, TRADE, TRADE_KEY, struct
from tapelake.sources.ledgers import BatchLog
from tapelake.sources.pages import ARRIVAL_ORDER, decode_pages, extract_page_trades
from tapelake.sources.site import Site
from tapelake.streaming.runner import for_each_batch

GRACE_PERIOD = timedelta(minutes=2)
IDLE = timedelta(hours=6)

_PAGE_BLOCK_BITS = 16
_RECORD_SCHEMA = struct(TRADE, page_id=LONG, page_position=LONG)
_EXCLUDED_TRADE_SCHEMA = struct(_RECORD_SCHEMA, reason=STRING)
_OPEN_STATE_SCHEMA = struct(_RECORD_SCHEMA, newest=LONG, closed_until=LONG)


def maintain_candles(
    site: Site,
    trade_updates: DataFrame,
    timeframe: str = "1min",
    *,
    every: str | None = None,
) -> StreamingQuery:
    """Update the site's trade store and candles from a stream of trade writes.

    A correction retracts the earlier version, possibly from a different candle, which a streaming aggregation cannot
    do. Each batch therefore recomputes the affected candles from the store. A candle that loses all its trades is kept
    as an empty candle. For each trade, the version with the highest ``write_seq`` across the batch and store is kept.
    """

    def process_batch(batch: DataFrame, _batch_id: int) -> None:
        merge_and_renew_candles(site, batch, timeframe, version=["write_seq"])

    return for_each_batch(
        site, f"candles_{timeframe}", trade_updates, process_batch, every, staged=False
    )


def closed_candles(site: Site) -> BatchLog:
    """Return the log of finalized one-minute candles."""
    return BatchLog(site.folder / "closed_candles/candles", CANDLE)


def get_excluded_trades_log(site: Site) -> BatchLog:
    """Return the log of records excluded from closed candles, each with a ``reason``: invalid, future or late."""
    return BatchLog(site.folder / "closed_candles/set_aside", _EXCLUDED_TRADE_SCHEMA)


def get_open_minutes_log(site: Site) -> BatchLog:
    """Return the publisher's state log, which holds the trades in open minutes and one watermark row per symbol.

    Batches alternate between two slots, so a replayed batch can still read the previous batch's state.
    """
    return BatchLog(site.folder / "closed_candles/open", _OPEN_STATE_SCHEMA)


def publish_closed_candles(
    site: Site,
    pages: DataFrame,
    *,
    grace: timedelta = GRACE_PERIOD,
    idle: timedelta = IDLE,
    every: str | None = None,
) -> StreamingQuery:
    """Publish each one-minute candle once, when its symbol's latest trade is ``grace`` past the end of the minute.

    Watermarks are per symbol, so an active symbol does not close the minutes of one that is polled less often. An idle
    symbol's watermark advances to ``idle`` before the market's latest trade; set ``idle`` longer than the slowest
    polling interval.

    Until its minute closes, a trade may be duplicated or revised, and only its last valid version is counted. A record
    is excluded as late if earlier pages, in the same batch or a previous one, had already closed its minute. Results
    are therefore independent of batch boundaries as long as pages arrive in ``page_id`` order. A record timestamped
    more than ``grace`` after its page was fetched is also excluded, since it would close candles early. Closed minutes
    are evicted from state, so a revision that moves a published trade into an open minute is counted there as well.
    """
    close_policy = _WindowClosePolicy(duration_micros(grace), duration_micros(idle))
    state_log = get_open_minutes_log(site)
    is_future_dated = micros("ts") > micros("fetched_at") + close_policy.grace
    reason = when(col("violations") != "", "invalid").when(is_future_dated, "future")
    records = check_trades(
        extract_page_trades(decode_pages(pages), "fetched_at")
    ).withColumn("reason", reason)
    is_closed = micros("ts") < col("closed_until")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        prev_state = state_log.read_batch((batch_id - 1) % 2)
        prev_watermarks = prev_state.filter(col("ts").isNull()).select(
            "symbol", "newest", "closed_until"
        )
        page_watermarks, new_watermarks = close_policy.progress(
            prev_watermarks, batch.filter(col("reason").isNull())
        )
        classified = batch.join(page_watermarks, ["page_id", "symbol"], "left")
        classified = classified.withColumn(
            "reason", coalesce("reason", when(is_closed, "late"))
        )
        get_excluded_trades_log(site).record(
            classified.filter(col("reason").isNotNull()).distinct(), batch_id
        )

        versions = union_all(
            [
                prev_state.filter(col("ts").isNotNull()),
                classified.filter(col("reason").isNull()),
            ]
        )
        trades = cache_in_scope(
            _select_effective_versions(versions).join(new_watermarks, "symbol")
        )
        closed_candles(site).record(
            candles(trades.filter(is_closed), "1min", dense=False), batch_id
        )
        pending_trades = trades.filter(~is_closed).withColumn(
            "closed_until", col("on_arrival")
        )
        state_log.record(union_all([pending_trades, new_watermarks]), batch_id % 2)

    return for_each_batch(
        site,
        "closed_candles",
        records.select(_EXCLUDED_TRADE_SCHEMA.names),
        process_batch,
        every,
    )


@dataclass(frozen=True)
class _WindowClosePolicy:
    """Watermark policy that determines when one-minute windows close. All times are in microseconds."""

    grace: int
    idle: int

    def progress(
        self, prev_watermarks: DataFrame, records: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Return the ``closed_until`` watermark at each page's arrival, and each symbol's watermark and ``newest``
        trade time after the last page. ``prev_watermarks`` is the second result from the previous batch.
        """
        pages = stage(
            records.groupBy("page_id", "symbol").agg(
                F.max(micros("ts")).alias("brings")
            )
        )
        combined = union_all([prev_watermarks, pages])
        prev_max_ts, batch_max_ts = (
            lit(ts).cast("long")
            for ts in combined.agg(*_max_aggregations("newest", "brings")).first()
        )

        page_events = pages.withColumns(
            {"is_read": explode(lit([False, True])), "market": lit("all")}
        )
        block = shiftright("page_id", _PAGE_BLOCK_BITS)
        order = ["page_id", "is_read"]
        for group in ("symbol", "market"):
            page_events = running_max(
                page_events,
                [group],
                block,
                order,
                when(col("is_read"), col("brings")),
                f"of_{group}",
            )
        watermark = self._until(
            greatest("newest", "of_symbol"), greatest(prev_max_ts, "of_market")
        )
        page_watermarks = (
            page_events.filter("NOT is_read")
            .join(prev_watermarks, "symbol", "left")
            .select("page_id", "symbol", watermark)
        )

        symbol_maxima = combined.groupBy("symbol").agg(
            *_max_aggregations("newest", "brings", "closed_until")
        )
        symbol_max_ts = greatest("newest", "brings").alias("newest")
        return stage(page_watermarks), symbol_maxima.select(
            "symbol",
            symbol_max_ts,
            self._until(symbol_max_ts, greatest(prev_max_ts, batch_max_ts)),
        )

    def _until(self, symbol_max_ts: Column, market_max_ts: Column) -> Column:
        watermark = floor_to(
            greatest(symbol_max_ts - self.grace, market_max_ts - self.idle), MINUTE
        )
        return greatest("closed_until", watermark).alias("closed_until")


def _max_aggregations(*names: str) -> list[Column]:
    return [F.max(name).alias(name) for name in names]


def _select_effective_versions(versions: DataFrame) -> DataFrame:
    """Return the trade versions not superseded while their minute was open, with their ``on_arrival`` watermark."""
    versions = versions.select(
        *_RECORD_SCHEMA.names, col("closed_until").alias("on_arrival")
    )
    dedup_key = [*TRADE_KEY, "minute", "on_arrival"]
    deduplicated = deduplicate_keep_last(
        versions.withColumn("minute", floor_to(micros("ts"), MINUTE)),
        dedup_key,
        ARRIVAL_ORDER,
    )
    arrival_window = Window.partitionBy(*TRADE_KEY).orderBy(
        "on_arrival", *ARRIVAL_ORDER
    )
    next_watermark = lead("on_arrival", default=UNBOUNDED).over(arrival_window)
    return (
        deduplicated.withColumn("at_next", next_watermark)
        .filter("minute < at_next")
        .select(versions.columns)
    )
