"""Helpers for inspecting output files and injecting failures into the jobs that write them."""

import pkgutil
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import functions as F

from tapelake import Site
from tapelake.sources.tables import Table
from tests.builders import values


def list_data_files(table_or_site: Table | Site) -> list[Path]:
    """List the Parquet files of a table or site. Spark generates unique file names, so a rewrite changes the list."""
    return sorted(
        Path(table_or_site.folder.path.removeprefix("file:")).rglob("*.parquet")
    )


def assert_inventory_matches_data(store: Table) -> None:
    """Assert that a daily trade store's inventory matches the statistics from a full table scan."""
    grouped = (
        store.read()
        .withColumns(store.layout.folder_values())
        .groupBy("date", "symbol_block", "symbol")
    )
    min_max_exprs = (
        agg_func(name) for name in ("ts", "agg_trade_id") for agg_func in (F.min, F.max)
    )
    assert values(store.inventory().drop("stored_at")) == values(
        grouped.agg(F.count("*"), F.count("ts"), *min_max_exprs)
    )


@contextmanager
def stopping_at(
    function: str, call: int = 1, *, completed: bool = False
) -> Iterator[None]:
    """Inject a failure before the given call of ``function`` (after it if ``completed``) and expect the block to raise."""
    original = pkgutil.resolve_name(function)
    call_counter = count(1)

    def inject_failure(*args, **kwargs):
        should_fail = next(call_counter) == call
        result = original(*args, **kwargs) if completed or not should_fail else None
        if should_fail:
            raise RuntimeError("stopped by the test")
        return result

    with mock.patch(function, inject_failure), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield
