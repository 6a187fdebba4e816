"""Buy and sell volume following each depth snapshot, updated incrementally from the depth and trade feeds."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit
from pyspark.sql.types import DateType
from pyspark.sql.streaming import StreamingQuery

from tapelake.folders import stage
from tapelake.functions.market import taker_buy_amount, mid_price, taker_sell_amount
from tapelake.functions.numbers import floor_div
from tapelake.functions.time import (
    DAY,
    SECOND,
    from_micros,
    in_days,
    in_range,
    micros,
    utc_date,
)
from tapelake.operators.ranges import TIME_SCALE, summarize_ranges
from tapelake.operators.versions import union_all
from tapelake.schemas import DOUBLE, LONG, STRING, TIME, struct
from tapelake.sources.depth import decode_snapshots
from tapelake.sources.layouts import Layout, time_blocks
from tapelake.sources.ledgers import BatchLog
from tapelake.sources.site import Site
from tapelake.sources.tables import Table
from tapelake.streaming.first_seen import deduplicate_trade_stream
from tapelake.streaming.runner import for_each_batch

HORIZON = 30 * SECOND

_SNAPSHOT_SCHEMA = struct(snapshot_id=LONG, symbol=STRING, ts=TIME, mid=DOUBLE)
_TRADE_TOTALS_SCHEMA = struct(trade_count=LONG, buy_volume=DOUBLE, sell_volume=DOUBLE)
_FLOW_LAYOUT = Layout(
    struct(_SNAPSHOT_SCHEMA, _TRADE_TOTALS_SCHEMA),
    key=("snapshot_id",),
    order=("ts", "snapshot_id"),
    block=time_blocks(DAY),
)
_TRADE_ACTIVITY_SCHEMA = struct(
    struct(symbol=STRING, ts=TIME), _TRADE_TOTALS_SCHEMA, date=DateType()
)


def book_flow(site: Site) -> Table:
    """Return the table holding each valid snapshot's mid price and trade totals for the next 30 seconds."""
    return site.table("book_flow/snapshots", _FLOW_LAYOUT)


def publish_book_flow(
    site: Site, snapshots: DataFrame, pages: DataFrame, *, every: str | None = None
) -> StreamingQuery:
    """Update the book flow table as either feed advances, regardless of the lag between them.

    A stream-stream join would need unbounded state to tolerate arbitrary lag. Instead, trade totals are logged per
    timestamp, and each batch recomputes its own snapshots plus the stored ones whose horizon contains a new trade.
    """
    flow_table = book_flow(site)
    activity_log = BatchLog(
        site.folder / "book_flow/trading", _TRADE_ACTIVITY_SCHEMA, split_by=["date"]
    )
    sum_aggs = [F.sum(name).alias(name) for name in _TRADE_TOTALS_SCHEMA.names]

    def process_batch(events: DataFrame, batch_id: int) -> None:
        is_trade = col("snapshot_id").isNull()
        new_trades = events.filter(is_trade)
        activity_log.record(
            new_trades.groupBy("ts", "symbol")
            .agg(*sum_aggs)
            .withColumn("date", utc_date("ts")),
            batch_id,
        )

        candidates = union_all(
            [
                events.filter(~is_trade),
                _find_candidate_snapshots(flow_table.recover(), new_trades),
            ]
        )
        bounds = {"lo": micros("ts"), "hi": micros("ts") + (HORIZON - 1)}
        affected = stage(
            candidates.select(_SNAPSHOT_SCHEMA.names).distinct().withColumns(bounds)
        )
        start, end = affected.agg(F.min("ts"), from_micros(F.max("hi"))).first()
        if start is not None:
            activity = activity_log.read().filter(
                in_days("date", start, end) & in_range("ts", start, end)
            )
            totals = summarize_ranges(
                activity.withColumn("at", micros("ts")), affected, TIME_SCALE, sum_aggs
            )
            flow_table.merge(stage(totals.fillna(0, _TRADE_TOTALS_SCHEMA.names)))

    valid_snapshots = (
        decode_snapshots(snapshots)
        .filter(col("problem").isNull())
        .withColumn("mid", mid_price())
    )
    metrics = {
        "trade_count": lit(1),
        "buy_volume": taker_buy_amount("quantity"),
        "sell_volume": taker_sell_amount("quantity"),
    }
    trades = (
        deduplicate_trade_stream(pages)
        .filter(col("ts").isNotNull())
        .withColumns(metrics)
    )
    events = union_all(
        [
            valid_snapshots.select(_SNAPSHOT_SCHEMA.names),
            trades.select("symbol", "ts", *metrics),
        ]
    )
    return for_each_batch(site, "book_flow", events, process_batch, every)


def _find_candidate_snapshots(flow_table: Table, trades: DataFrame) -> DataFrame:
    """Return a superset of the stored snapshots whose horizon contains any of the trades."""
    bucket = floor_div(micros("ts"), HORIZON)
    buckets = trades.select(
        "symbol", explode(array(bucket - 1, bucket)).alias("slot")
    ).distinct()
    snapshots = flow_table.read_folders(
        stage(
            flow_table.folders_for(
                buckets.withColumn("ts", from_micros(col("slot") * HORIZON))
            )
        )
    )
    return snapshots.withColumn("slot", bucket).join(
        buckets, ["slot", "symbol"], "left_semi"
    )
