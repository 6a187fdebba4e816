import pyarrow.parquet as pq
import pytest
from tapelake.cli import main
from tapelake.schemas import DEPTH_SNAPSHOT, TRADE_PAGE
from tapelake.streaming.prices import price_board
from tests.builders import make_arrow_table, page, trade, values


def test_publish_prices_and_plan_backfill(site, tmp_path):
    pages_path = str(tmp_path / "pages.pq")
    pq.write_table(
        make_arrow_table(TRADE_PAGE, [page(2, trade(9, price=7)), page(1, trade(1))]),
        pages_path,
    )
    main(["publish", site.folder.path, pages_path, "prices"])
    main(
        [
            "plan-backfill",
            site.folder.path,
            pages_path,
            "--as-of",
            "2025-03-10",
            "--page-size",
            "5",
        ]
    )
    assert values(price_board(site).read(), "price") == [7]
    assert values(site.backfill_plan().read(), "from_id", "wanted_ids") == [
        (2, 5),
        (7, 2),
    ]


def test_run_command_writes_plan_output(spark, data_root, tmp_path):
    main(
        [
            "run",
            "snapshot_gaps",
            str(data_root / "sf0.001"),
            "--output",
            str(tmp_path / "gaps"),
        ]
    )
    assert min(values(spark.read.parquet(str(tmp_path / "gaps")), "gap_seconds")) > 45


@pytest.mark.parametrize(
    ("command", "message"),
    [
        ("run nothing {data}", "invalid choice: 'nothing'"),
        (
            "update-trades {site} {data}/trades.parquet",
            "lacks required columns: page_id",
        ),
        (
            "update-trades {site} {data}/trade_pages.parquet --max-trades -1",
            "must be positive",
        ),
        ("sync-from {site} trades {site}-typo", "There is no site"),
        ("candles {site} --timeframe hourly", "Unknown timeframe"),
    ],
)
def test_reports_invalid_arguments_before_writing(
    site, awkward_dir, capsys, command, message
):
    with pytest.raises(SystemExit):
        main(
            [
                arg.format(site=site.folder.path, data=awkward_dir)
                for arg in command.split()
            ]
        )
    assert message in capsys.readouterr().err
    assert not site.folder.exists()
