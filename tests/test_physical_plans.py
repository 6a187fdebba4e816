"""Check physical plans for scalability problems that results on small inputs would not reveal."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, lit
from tapelake.jobs.loads import load_write_log
from tapelake.operators.ordering import newest
from tapelake.plans import books, candles, quality, trades
from tapelake.schemas import TRADE_ORDER
from tests.builders import trade, make_trade_log


@pytest.fixture
def explained(spark, capsys):
    def explain(df: DataFrame) -> str:
        df.explain()
        return capsys.readouterr().out

    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    yield explain
    spark.conf.unset("spark.sql.maxMetadataStringLength")


@pytest.fixture
def nothing_is_small(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.mark.usefixtures("nothing_is_small")
@pytest.mark.parametrize(
    "plan",
    [
        books.build_books,
        books.depth_changes,
        books.fill_cost,
        books.spread_bps_summary,
        candles.candle_ema,
        candles.ohlcv_ungrouped,
        quality.snapshot_gaps,
        trades.execution_quality,
        trades.rolling_vwap,
        trades.volume_profile,
    ],
)
def test_no_forced_broadcast_cartesian_product_single_partition_or_python_udf(
    spark, awkward_dir, explained, plan
):
    physical_plan = explained(plan(spark, awkward_dir))
    assert not re.search(
        "Broadcast|CartesianProduct|SinglePartition|Python|Pandas", physical_plan
    )


def test_scan_prunes_unused_columns(spark, awkward_dir, explained):
    (read_schema,) = re.findall(
        r"ReadSchema: struct<(.*?)>", explained(books.book_series(spark, awkward_dir))
    )
    assert len(read_schema.split(",")) == 9


@pytest.mark.parametrize(
    ("plan", "shuffles"), [(books.latest_book, 1), (candles.ohlcv_multi_timeframe, 3)]
)
def test_plan_has_single_scan_and_expected_shuffle_count(
    spark, awkward_dir, explained, plan, shuffles
):
    physical_plan = explained(plan(spark, awkward_dir))
    assert (physical_plan.count("FileScan"), physical_plan.count("Exchange")) == (
        1,
        shuffles,
    )


def test_exploded_levels_are_never_shuffled(spark, awkward_dir, explained):
    plan_after_explode = explained(books.build_books(spark, awkward_dir)).partition(
        "Generate posexplode"
    )[0]
    assert "Window" in plan_after_explode
    assert "Exchange" not in plan_after_explode


def test_large_limit_is_applied_before_each_shuffle(explained):
    physical_plan = explained(
        newest(
            make_trade_log(trade(1)).withColumn("copy", explode(lit([1, 2]))),
            TRADE_ORDER,
            5000,
        )
    )
    assert physical_plan.count("5000, Partial") == physical_plan.count("Exchange") == 2
