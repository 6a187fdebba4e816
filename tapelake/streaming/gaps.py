"""Streaming detection of gaps in the feed's trade ids."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, explode, greatest
from pyspark.sql.streaming import StreamingQuery

from tapelake.folders import stage
from tapelake.operators.gaps import find_gaps_between_runs, find_id_runs, merge_id_runs
from tapelake.schemas import LONG, STRING, struct
from tapelake.sources.layouts import Layout, id_blocks
from tapelake.sources.ledgers import AppendOnlyTable
from tapelake.sources.pages import decode_pages, explode_page_records
from tapelake.sources.site import Site
from tapelake.sources.tables import filter_by_symbols
from tapelake.streaming.runner import for_each_batch

_ID_RANGES_LAYOUT = Layout(
    struct(symbol=STRING, first_id=LONG, last_id=LONG),
    ("first_id", "symbol"),
    ("first_id",),
    id_blocks("first_id"),
)


def monitor_id_gaps(
    site: Site, pages: DataFrame, history: DataFrame, *, every: str | None = None
) -> StreamingQuery:
    """Maintain the site's ``open_gaps("feed")`` table for ids above each symbol's maximum in ``history``.

    ``history`` is read only on the first start. Seen ids are stored as contiguous ranges, so state size depends mainly
    on the number of gaps rather than the number of trades.
    """
    baseline_table = AppendOnlyTable(site.folder / "seen_ids/floors", ["symbol"])
    if not (site.folder / "seen_ids/STARTED").exists():
        baseline_table.add(
            history.groupBy("symbol").agg(F.max("agg_trade_id").alias("floor")),
            unique=True,
        )
        (site.folder / "seen_ids").mark("STARTED")
    ranges_table = site.table("seen_ids/runs", _ID_RANGES_LAYOUT)

    def process_batch(trade_ids: DataFrame, _batch_id: int) -> None:
        baseline_and_clamped_id = array_compact(
            array("floor", greatest("agg_trade_id", "floor"))
        )
        seen_ids = trade_ids.join(baseline_table.read(), "symbol", "left").withColumn(
            "agg_trade_id", explode(baseline_and_clamped_id)
        )
        new_ranges = stage(find_id_runs(seen_ids))
        ranges_table.rewrite(
            lambda existing: merge_id_runs(existing.unionByName(new_ranges)),
            ranges_table.folders_for(new_ranges),
        )
        site.open_gaps("feed").replace(
            find_gaps_between_runs(filter_by_symbols(ranges_table.read(), new_ranges)),
            new_ranges,
        )

    trade_ids = explode_page_records(decode_pages(pages)).select(
        "symbol", "agg_trade_id"
    )
    return for_each_batch(site, "id_gaps", trade_ids, process_batch, every)
