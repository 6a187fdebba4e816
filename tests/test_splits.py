"""Tests for the input split size used when sorting compact trade files. All market data is synthetic."""

import pytest
from pyspark.sql import DataFrameWriter

from tapelake.plans.candles import refresh_candles
from tapelake.session import settings
from tapelake.sources.partitioned import SPLIT_BYTES, small_splits

SPLIT_OPTION = "spark.sql.files.maxPartitionBytes"


def test_refresh_candles_overrides_large_session_split_size(
    spark, awkward_dir, monkeypatch
):
    split_sizes = set()
    original_write = DataFrameWriter.parquet

    def spy_write(writer, *args, **kwargs):
        if {"price", "close"} & set(writer._df.columns):
            split_sizes.add(spark.conf.get(SPLIT_OPTION))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    with settings(spark, {SPLIT_OPTION: "1g"}):
        assert not refresh_candles(spark, awkward_dir).isEmpty()
        assert spark.conf.get(SPLIT_OPTION) == "1g"
    assert split_sizes == {str(SPLIT_BYTES)}


@pytest.mark.parametrize(
    ("chosen", "inside"), [(None, "16777216"), ("128MB", "16777216"), ("64k", "64k")]
)
def test_split_size_is_capped_and_restored_after_failure(spark, chosen, inside):
    with settings(spark, {SPLIT_OPTION: chosen} if chosen else {}):
        with pytest.raises(RuntimeError, match="made-up failure"), small_splits(spark):
            assert spark.conf.get(SPLIT_OPTION) == inside
            raise RuntimeError("made-up failure")
        assert spark.conf.get(SPLIT_OPTION, None) == chosen
