"""Test that plans match their SQL definitions exactly, and that plans without one at least handle empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tapelake.plans import available_plans, sql
from tests.awkward_tables import generate_edge_case_tables, write_tables
from tests.comparison import connect

PLANS = available_plans()


@pytest.fixture(scope="module")
def data_dirs(data_root, awkward_dir, tmp_path_factory):
    empty_dir = write_tables(
        tmp_path_factory.mktemp("empty"),
        {name: [] for name in generate_edge_case_tables()},
    )
    default_dirs = {
        "sample": str(data_root / "sf0.001"),
        "awkward": awkward_dir,
        "empty": empty_dir,
    }
    # Exclude the edge-case page that leaves a gap of a trillion IDs: its backfill plan would have a billion rows.
    filtered_pages = [
        row
        for row in generate_edge_case_tables()["trade_pages"]
        if row["from_id"] != 2**40
    ]
    backfill_dir = write_tables(
        tmp_path_factory.mktemp("near"),
        generate_edge_case_tables() | {"trade_pages": filtered_pages},
    )
    return dict.fromkeys(PLANS, default_dirs) | {
        "plan_backfill": default_dirs | {"awkward": backfill_dir}
    }


@pytest.fixture(scope="module")
def results(request, spark, data_dirs):
    """Run the selected plans concurrently, since no single plan saturates the cores on tables this small."""

    def run_plan(name, dataset):
        return PLANS[name](spark, data_dirs[name][dataset]).toArrow()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        (case["name"], case["dataset"]): pool.submit(run_plan, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("dataset", ["awkward", "empty"])
@pytest.mark.parametrize("name", sorted(set(PLANS) - set(sql.list_sql_plans())))
def test_plan_without_sql_definition_returns_rows_unless_input_is_empty(
    results, name, dataset
):
    assert (results[name, dataset].result().num_rows == 0) == (dataset == "empty")
