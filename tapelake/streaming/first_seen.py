"""Streaming deduplication that emits each trade exactly once, even with duplicate or arbitrarily late pages."""

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import shiftright
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tapelake.schemas import LONG, TRADE, struct
from tapelake.session import register_pickle_by_value
from tapelake.sources.pages import (
    ARRIVAL_ORDER,
    records_to_trades,
    decode_pages,
    explode_page_records,
)
from tapelake.sources.site import Site
from tapelake.streaming.runner import writer_for

register_pickle_by_value(__name__)

EMITTED_TRADE_SCHEMA = struct(TRADE, page_id=LONG)

_BLOCK_BITS = 16
_IDS_PER_BLOCK = 2**_BLOCK_BITS


def deduplicate_trade_stream(pages: DataFrame) -> DataFrame:
    """Deduplicate the trades in a stream of pages, keeping the first record of each.

    A watermark would drop late trades, and ``dropDuplicates`` would keep one state row per trade with no control over
    which duplicate in a batch is kept. Instead, the state is one compressed bitmap per symbol and block of ids. A full
    block takes a few dozen bytes, and a high-volume symbol is spread over as many tasks as it has blocks.
    """
    records = explode_page_records(decode_pages(pages))
    by_block = records.withColumn(
        "block", shiftright("agg_trade_id", _BLOCK_BITS)
    ).groupBy("block", "symbol")
    deduplicated = by_block.applyInPandasWithState(
        _emit_unseen,
        records.schema,
        "seen binary",
        "append",
        GroupStateTimeout.NoTimeout,
    )
    return records_to_trades(deduplicated)


def emit_trades_once(
    site: Site, pages: DataFrame, *, every: str | None = None
) -> StreamingQuery:
    """Write each trade to the site's append-only ``emitted_trades`` dataset when it is first seen."""
    trades = deduplicate_trade_stream(pages).select(EMITTED_TRADE_SCHEMA.names)
    return writer_for(site, "emit_trades_once", trades, every).start(
        (site.folder / "emitted_trades").path, "parquet"
    )


def emitted_trades(site: Site) -> DataFrame:
    """Read all emitted trades, each with its source ``page_id``."""
    return site.spark.read.schema(EMITTED_TRADE_SCHEMA).parquet(
        (site.folder / "emitted_trades").path
    )


def _emit_unseen(
    _key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    packed_bitmap = (
        zlib.decompress(state.get[0]) if state.exists else bytes(_IDS_PER_BLOCK // 8)
    )
    seen_bitmap = np.unpackbits(np.frombuffer(packed_bitmap, np.uint8))
    new_records = None
    for chunk in chunks:
        unseen = chunk[seen_bitmap[chunk["agg_trade_id"] % _IDS_PER_BLOCK] == 0]
        new_records = (
            pd.concat([new_records, unseen])
            .sort_values(list(ARRIVAL_ORDER))
            .drop_duplicates("agg_trade_id")
        )
    if len(new_records):
        seen_bitmap[new_records["agg_trade_id"] % _IDS_PER_BLOCK] = 1
        state.update((zlib.compress(np.packbits(seen_bitmap).tobytes()),))
        yield new_records.drop(columns="block")
