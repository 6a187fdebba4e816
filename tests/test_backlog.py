"""Test that a backlog is processed in page order despite misleading file mtimes, across restarts and new arrivals."""

import os
from functools import partial

import pyarrow.parquet as pq
import pytest

from tapelake import Dataset
from tapelake.plans import sql
from tapelake.schemas import TRADE_PAGE
from tapelake.session import settings
from tapelake.sources.landing import process_backlog
from tapelake.streaming.candles import (
    closed_candles,
    publish_closed_candles,
    get_excluded_trades_log,
)
from tests.builders import make_arrow_table, at, page, trade, values
from tests.comparison import connect


class OutOfOrderFeed:
    """A landing directory of trade pages where each new file's mtime is a month earlier than the previous file's."""

    def __init__(self, spark, root):
        self.data = Dataset(spark, str(root))
        self.folder = root / "trade_pages.parquet"
        self.folder.mkdir()

    def land(self, pages, num_files=3):
        for offset in range(num_files):
            file_index = len(list(self.folder.iterdir()))
            pq.write_table(
                pages.take(list(range(offset, len(pages), num_files))),
                path := self.folder / f"{file_index}.parquet",
            )
            os.utime(path, (1_700_000_000 - file_index * 30 * 86_400,) * 2)

    def run(self, job, site, bytes_per_batch=1):
        with settings(
            site.spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
        ):
            feed = self.data.stream("trade_pages", site, bytes_per_batch)
            feed.sort_new_files()
        process_backlog(partial(job, site), feed)

    def defined(self, plan):
        return connect(self.data.folder).sql(sql.build_plan_sql(plan)).to_arrow_table()


@pytest.fixture
def backlog(spark, tmp_path):
    return OutOfOrderFeed(spark, tmp_path)


@pytest.fixture(scope="module")
def sample(data_root):
    return pq.read_table(data_root / "sf0.01/trade_pages.parquet").sort_by("page_id")


def count_committed_batches(site):
    (job_name,) = (site.folder / "checkpoints").names()
    return len((site.folder / f"checkpoints/{job_name}/commits").names("[0-9]*"))


@pytest.mark.parametrize("bytes_per_batch", [1, 2**30])
def test_revised_trade_is_retracted_only_from_open_candles(
    site, backlog, bytes_per_batch
):
    pages = [
        page(1, trade(1, "10:00")),
        page(2, trade(2, "10:10"), trade(3, "10:09")),
        page(
            3,
            trade(1, "10:10", quantity=7),
            trade(3, "10:10", quantity=20),
            trade(4, "10:07"),
            trade(5, "10:20"),
        ),
    ]
    backlog.land(make_arrow_table(TRADE_PAGE, pages))
    backlog.run(publish_closed_candles, site, bytes_per_batch)
    assert values(closed_candles(site).read(), "ts", "volume") == [
        (at("10:00"), 1),
        (at("10:10"), 28),
    ]
    assert values(get_excluded_trades_log(site).read(), "agg_trade_id", "reason") == [
        (4, "late")
    ]
