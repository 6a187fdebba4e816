"""Jobs that validate rows and quarantine the invalid ones for manual review."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tapelake.operators.ticks import TickSizes
from tapelake.operators.validation import check_books, check_trades
from tapelake.schemas import BOOKS, TRADES
from tapelake.sources.ledgers import AppendOnlyTable
from tapelake.sources.site import Site
from tapelake.sources.uploads import enforce_schema, unreadable_rows


def validate_and_route_trades(site: Site, log: DataFrame) -> DataFrame:
    """File each write under ``valid/trades`` or ``quarantine/trades``, and return the quarantine."""
    return _write_valid_and_quarantined(site, TRADES, check_trades(log))


def validate_and_route_books(
    site: Site, log: DataFrame, tick_sizes: TickSizes
) -> DataFrame:
    """Route each log row to ``valid/orderbook`` or ``quarantine/orderbook``, and return all quarantined rows."""
    return _write_valid_and_quarantined(site, BOOKS, check_books(log, tick_sizes))


def validate_and_route_uploads(
    site: Site, uploads: DataFrame, *, strict: bool = False
) -> DataFrame:
    """Apply ``enforce_schema``, and write the raw text of invalid rows to the site's rejects table."""
    site.rejects("uploads").add(unreadable_rows(uploads), unique=True)
    return enforce_schema(uploads, strict=strict)


def _write_valid_and_quarantined(
    site: Site, data_type: str, checked: DataFrame
) -> DataFrame:
    valid, quarantine = (
        AppendOnlyTable(site.folder / name / data_type, ["write_seq"])
        for name in ("valid", "quarantine")
    )
    is_valid = col("violations") == ""
    valid.add(checked.filter(is_valid).drop("violations"), unique=True)
    quarantine.add(checked.filter(~is_valid), unique=True)
    return quarantine.read()
