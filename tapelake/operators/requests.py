"""Serve a table of read requests in a single batch job.

Request volume grows with the data and is skewed toward a few symbols, so requests are never range-joined to the
underlying rows. Each request is first resolved to the positions or buckets it returns, and only those are fetched.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    shiftleft,
    shiftright,
    struct,
    when,
)

from tapelake.folders import stage
from tapelake.functions.numbers import floor_to, zero_if_null
from tapelake.functions.time import MINUTE, from_micros, micros
from tapelake.functions.timeframes import STANDARD_TIMEFRAMES, parse_timeframe
from tapelake.operators.candles import candle_merge_aggregates
from tapelake.operators.paging import find_pages
from tapelake.operators.ranges import (
    TIME_SCALE,
    cover,
    near_ends,
    nest_cells,
    time_bounds,
)
from tapelake.operators.slicing import zero_filled
from tapelake.operators.validation import filter_valid_trades
from tapelake.operators.write_logs import LogSubset
from tapelake.schemas import (
    BOOK_ORDER,
    BOOKS,
    OHLCV,
    TRADE_COLUMNS,
    TRADE_ORDER,
    TRADES,
)

# Number of low trade id bits that can be packed into a long together with a time offset within a minute.
_ID_BITS = 63 - MINUTE.bit_length()


class Endpoint(NamedTuple):
    """A read endpoint and its row limits. Requests with a limit outside 1 to ``max_limit`` are dropped."""

    name: str
    default_limit: int
    max_limit: int


TRADE_READS = Endpoint("trades", default_limit=1000, max_limit=100_000)
BOOK_READS = Endpoint("orderbook", default_limit=100, max_limit=10_000)
CANDLE_READS = Endpoint("ohlcv", default_limit=100, max_limit=10_000)
DEFAULT_TIMEFRAME = "1h"


def answer_trade_reads(log: DataFrame, requests: DataFrame) -> DataFrame:
    """Return each request's page of current trades from the log, zero-filled, with a 1-based ``position``."""
    valid_requests = _filter_valid_requests(requests, TRADE_READS)
    pages = find_pages(
        LogSubset.of(log, TRADES, valid_requests), valid_requests, TRADE_ORDER
    )
    return zero_filled(pages.select("request_id", "position", *TRADE_COLUMNS))


def answer_book_reads(log: DataFrame, requests: DataFrame) -> DataFrame:
    """Return each request's page of current order book rows, for the requested tick size or for all tick sizes.

    Limits apply to rows. Pagination runs on the keys only, and levels are fetched just for the returned rows.
    """

    def series_key(tick_size: Column) -> Column:
        return struct("symbol", tick_size.cast("double").alias("tick_size"))

    valid_requests = _filter_valid_requests(requests, BOOK_READS)
    books = LogSubset.of(log, BOOKS, valid_requests)
    # Each row is paginated in two series: its symbol at its own tick size, and its symbol across all tick sizes.
    series_keys = explode(
        array(series_key(col("tick_size")), series_key(lit(None)))
    ).alias("symbol")
    keys = LogSubset(
        *(
            df.select("write_seq", *BOOK_ORDER, series_keys)
            for df in (books.writes, books.superseded)
        )
    )
    pages = find_pages(
        keys,
        valid_requests.withColumn("symbol", series_key(col("tick_size"))),
        BOOK_ORDER,
    )
    full_rows = books.fetch(stage(pages.select("request_id", "position", "write_seq")))
    return zero_filled(
        full_rows.selectExpr("request_id", "position", *log.drop("write_seq").columns)
    )


def answer_candle_reads(log: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the latest candles for each request, including empty ones, from the log's current valid trades.

    Trades are filtered by time first, so the first and last candles may be partial.
    """
    widths = {name: parse_timeframe(name).width for name in STANDARD_TIMEFRAMES}
    timeframe = coalesce("timeframe", lit(DEFAULT_TIMEFRAME))
    step = coalesce(*(when(timeframe == name, width) for name, width in widths.items()))
    valid_requests = (
        _filter_valid_requests(requests, CANDLE_READS)
        .withColumn("step", step)
        .filter(col("step").isNotNull())
    )
    trades = LogSubset.of(log, TRADES, valid_requests)
    valid_requests = valid_requests.select(
        "request_id", "symbol", "row_limit", "step", "lo", "hi"
    )

    valid_trades = filter_valid_trades(trades.writes).withColumn("at", micros("ts"))
    boundary_candles = _build_partial_candles(
        trades.standing(near_ends(valid_trades, valid_requests, TIME_SCALE)), 1
    )
    minute_candles = _build_partial_candles(trades.standing(valid_trades), MINUTE)
    aggregates = [
        *candle_merge_aggregates(),
        F.min("opened").alias("opened"),
        F.max("closed").alias("closed"),
    ]
    cells = stage(
        nest_cells(
            boundary_candles, minute_candles, TIME_SCALE, aggregates, ["id_range"]
        )
    )

    step = col("step")
    last = floor_to(F.max("closed"), step)
    first = greatest(
        floor_to(F.min("opened"), step), last - (col("row_limit") - 1) * step
    )
    extents = (
        cover(valid_requests, cells, TIME_SCALE)
        .groupBy(*valid_requests.columns)
        .agg(first.alias("first"), last.alias("last"))
    )
    clamped_bounds = {
        "lo": greatest("lo", "first"),
        "hi": least("hi", col("last") + step - 1),
    }
    output_ranges = stage(
        extents.filter(col("last").isNotNull()).withColumns(clamped_bounds)
    )

    max_cell_width = coalesce(
        *(when(step % width == 0, width) for width in reversed(TIME_SCALE.coarse))
    )
    sparse_candles = (
        cover(output_ranges, cells, TIME_SCALE, max_cell_width)
        .withColumns({name: struct(name, "id_range") for name in ("opened", "closed")})
        .groupBy(floor_to("start", step).alias("bucket"), "request_id")
        .agg(*candle_merge_aggregates())
    )
    buckets = output_ranges.select(
        "request_id",
        "symbol",
        explode(sequence("first", "last", "step")).alias("bucket"),
    )
    output_cols = {"ts": from_micros("bucket"), "volume": zero_if_null("volume")}
    dense_candles = buckets.join(
        sparse_candles, ["bucket", "request_id"], "left"
    ).withColumns(output_cols)
    return dense_candles.select("request_id", "symbol", "ts", *OHLCV)


def _filter_valid_requests(requests: DataFrame, endpoint: Endpoint) -> DataFrame:
    defaults = {"row_limit": endpoint.default_limit, "row_offset": 0, "from_tail": True}
    endpoint_requests = requests.filter(col("endpoint") == endpoint.name).fillna(
        defaults
    )
    endpoint_requests = endpoint_requests.filter(
        col("row_limit").between(1, endpoint.max_limit)
    )
    return endpoint_requests.withColumns(time_bounds("start_time", "end_time"))


def _build_partial_candles(trades: DataFrame, width: int) -> DataFrame:
    """Build candles up to a minute wide, with bucket start ``at`` and first/last trade times ``opened``/``closed``.

    Grouping by ``id_range`` lets a single long order the trades in each group, so Spark aggregates without sorting.
    """
    sort_key = shiftleft(pmod("at", lit(width)), _ID_BITS) + col(
        "agg_trade_id"
    ).bitwiseAND(2**_ID_BITS - 1)
    id_range = shiftright("agg_trade_id", _ID_BITS).alias("id_range")
    return trades.groupBy(floor_to("at", width).alias("at"), "symbol", id_range).agg(
        min_by("price", sort_key).alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        max_by("price", sort_key).alias("close"),
        F.sum("quantity").alias("volume"),
        F.min("at").alias("opened"),
        F.max("at").alias("closed"),
    )
