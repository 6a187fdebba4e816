"""Streaming prices: the latest trade per symbol and sliding-window volume-weighted average price (VWAP)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, try_divide, window
from pyspark.sql.streaming import StreamingQuery

from tapelake.folders import stage
from tapelake.functions.market import notional
from tapelake.functions.time import HOUR, MINUTE
from tapelake.operators.flow import LATEST_TRADE_COLUMNS
from tapelake.schemas import DOUBLE, LONG, STRING, TIME, TRADE_ORDER, struct
from tapelake.sources.layouts import Layout, period_blocks
from tapelake.sources.pages import ARRIVAL_ORDER, decode_pages, extract_page_trades
from tapelake.sources.site import Site
from tapelake.sources.tables import Table
from tapelake.streaming.first_seen import deduplicate_trade_stream
from tapelake.streaming.runner import for_each_batch

_LATEST_PRICES_LAYOUT = Layout(
    struct(symbol=STRING, agg_trade_id=LONG, ts=TIME, price=DOUBLE, quantity=DOUBLE),
    ("symbol",),
    ("ts",),
)

WINDOW_DURATION = HOUR
SLIDE_DURATION = 15 * MINUTE
_WINDOWS_LAYOUT = Layout(
    struct(
        symbol=STRING,
        window_start=TIME,
        trade_count=LONG,
        volume=DOUBLE,
        notional=DOUBLE,
        batch_id=LONG,
    ),
    key=("window_start", "symbol"),
    order=("window_start",),
    block=period_blocks(SLIDE_DURATION, "window_start"),
)


def price_board(site: Site) -> Table:
    """Return the table holding the latest trade for each symbol."""
    return site.table("price_board", _LATEST_PRICES_LAYOUT)


def publish_latest_prices(
    site: Site, pages: DataFrame, *, every: str | None = None
) -> StreamingQuery:
    """Maintain the ``price_board`` table. Older trades that arrive late never overwrite a newer price."""
    prices_table = price_board(site)
    latest_trade = F.max(
        F.struct(*TRADE_ORDER, *ARRIVAL_ORDER, "price", "quantity")
    ).alias("latest")
    updates = (
        _filter_positive_trades(extract_page_trades(decode_pages(pages)))
        .groupBy("symbol")
        .agg(latest_trade)
    )
    latest_prices = updates.select(
        "symbol", *(f"latest.{name}" for name in LATEST_TRADE_COLUMNS)
    )

    def process_batch(batch: DataFrame, _batch_id: int) -> None:
        prices_table.write(batch.subtract(prices_table.read()))

    return for_each_batch(
        site, "latest_prices", latest_prices, process_batch, every, output_mode="update"
    )


def sliding_vwap(site: Site) -> DataFrame:
    """Read the published VWAP windows. ``batch_id`` marks each window's last update, enabling incremental reads."""
    return (
        site.table("sliding_vwap", _WINDOWS_LAYOUT)
        .read()
        .withColumn("vwap", try_divide("notional", "volume"))
    )


def publish_sliding_vwap(
    site: Site, pages: DataFrame, *, every: str | None = None
) -> StreamingQuery:
    """Maintain volume and VWAP over one-hour windows that slide every 15 minutes.

    Each trade is counted once, using its first version, no matter how late it arrives. Running totals are stored in
    the table rather than in memory.
    """
    windows_table = site.table("sliding_vwap", _WINDOWS_LAYOUT)
    metrics = {"trade_count": lit(1), "volume": col("quantity"), "notional": notional()}
    window_start = window(
        "ts", f"{WINDOW_DURATION} microseconds", f"{SLIDE_DURATION} microseconds"
    )["start"]

    def process_batch(trades: DataFrame, batch_id: int) -> None:
        batch_totals = trades.groupBy(window_start.alias("window_start"), "symbol").agg(
            *(F.sum(metric).alias(name) for name, metric in metrics.items())
        )
        totals = (
            batch_totals.unionByName(
                windows_table.recover().matching(batch_totals), allowMissingColumns=True
            )
            .groupBy(*_WINDOWS_LAYOUT.key)
            .agg(
                *(F.sum(name).alias(name) for name in metrics),
                F.max("batch_id").alias("batch_id"),
            )
        )
        pending_updates = totals.filter(~col("batch_id").eqNullSafe(batch_id))
        windows_table.merge(
            stage(pending_updates.withColumn("batch_id", lit(batch_id)))
        )

    return for_each_batch(
        site,
        "sliding_vwap",
        _filter_positive_trades(deduplicate_trade_stream(pages)),
        process_batch,
        every,
    )


def _filter_positive_trades(trades: DataFrame) -> DataFrame:
    return trades.filter((col("price") > 0) & (col("quantity") > 0))
