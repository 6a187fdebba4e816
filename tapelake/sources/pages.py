"""Decode trade pages: raw API responses containing a JSON array of trades. Supports batch and streaming input."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, forall, posexplode, when
from pyspark.sql.types import ArrayType, DataType, VariantType

from tapelake.functions.text import once, parse_json_strict
from tapelake.functions.time import from_millis
from tapelake.operators.versions import deduplicate_keep_last
from tapelake.schemas import (
    BOOLEAN,
    DOUBLE,
    LONG,
    STRING,
    TRADE_COLUMNS,
    TRADE_KEY,
    TRADE_PAGE,
    struct,
)
from tapelake.sources.responses import (
    DECIMAL_STRING_PATTERN,
    is_decimal_string,
    classify_response_error,
)

# The record schema and its JSON keys, in matching order. Doubles are serialized as strings.
_RECORD_SCHEMA = struct(
    agg_trade_id=LONG,
    epoch_ms=LONG,
    price=DOUBLE,
    quantity=DOUBLE,
    first_trade_id=LONG,
    last_trade_id=LONG,
    is_buyer_maker=BOOLEAN,
    is_best_match=BOOLEAN,
)
_JSON_KEYS = ("a", "T", "p", "q", "f", "l", "m", "M")
_CANONICAL_PAGE_PATTERN = (
    rf'^\[(?:\{{"a":\d++,"p":{DECIMAL_STRING_PATTERN},"q":{DECIMAL_STRING_PATTERN},"f":\d++,"l":\d++,"T":\d++,'
    r'"m":(?:true|false),"M":(?:true|false)\},?+)*+\]$'
)

ARRIVAL_ORDER = ("page_id", "page_position")


def decode_pages(pages: DataFrame) -> DataFrame:
    """Parse pages, adding ``problem`` and ``records``. An invalid record rejects its whole page, but no other pages.

    Valid pages have a null ``problem`` and ``payload``. Rejected pages retain their payload and have null ``records``.
    """
    parsed = pages.withColumn("records", once(_parse_payload(STRING)))
    classified = parsed.withColumn(
        "problem",
        once(classify_response_error(col("records").isNotNull() & _is_well_formed())),
    )
    is_valid = col("problem").isNull()
    columns = {
        "records": when(is_valid, col("records").cast(ArrayType(_RECORD_SCHEMA))),
        "payload": when(~is_valid, col("payload")),
    }
    return classified.withColumns(columns)


def rejected_pages(decoded: DataFrame) -> DataFrame:
    """Return the rejected pages in their raw schema, with the ``problem`` column."""
    return decoded.filter(col("problem").isNotNull()).select(
        *TRADE_PAGE.names, "problem"
    )


def explode_page_records(decoded: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one row per record with its page ID and 1-based position. Timestamps remain in epoch milliseconds."""
    records = decoded.select(
        "symbol", "page_id", *extra_cols, posexplode("records").alias("index", "record")
    )
    position = (col("index") + 1).cast("long").alias("page_position")
    return records.select("symbol", "record.*", "page_id", position, *extra_cols)


def records_to_trades(records: DataFrame) -> DataFrame:
    """Convert records to the trade schema, keeping any extra columns at the end."""
    extra_cols = records.drop("epoch_ms", *TRADE_COLUMNS).columns
    return records.withColumn("ts", from_millis("epoch_ms")).select(
        *TRADE_COLUMNS, *extra_cols
    )


def extract_page_trades(decoded: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one trade row per record, without deduplicating trades that appear in multiple pages."""
    return records_to_trades(explode_page_records(decoded, *extra_cols))


def fetched_trades(decoded: DataFrame) -> DataFrame:
    """Return deduplicated trades, keeping the latest version of each by arrival order."""
    return deduplicate_keep_last(extract_page_trades(decoded), TRADE_KEY, ARRIVAL_ORDER)


def _is_well_formed() -> Column:
    """Match the canonical format as a fast path for most pages, falling back to validating each record."""

    def is_valid_record(record: Column) -> Column:
        not_null_checks = (
            record[field.name].isNotNull()
            for field in _RECORD_SCHEMA
            if field.dataType != DOUBLE
        )
        return (
            reduce(and_, not_null_checks)
            & is_decimal_string(record["price"])
            & is_decimal_string(record["quantity"])
        )

    return col("payload").rlike(_CANONICAL_PAGE_PATTERN) | forall(
        _parse_payload(VariantType()), is_valid_record
    )


def _parse_payload(value_type: DataType) -> Column:
    """Parse the payload into records, reading price and quantity as ``value_type``.

    Spark resolves names case-insensitively, making "m" and "M" ambiguous, so fields are renamed by a positional cast.
    """
    field_types = [
        value_type if field.dataType == DOUBLE else field.dataType
        for field in _RECORD_SCHEMA
    ]

    def build_array_schema(field_names: Sequence[str]) -> ArrayType:
        return ArrayType(struct(**dict(zip(field_names, field_types, strict=True))))

    return parse_json_strict("payload", build_array_schema(_JSON_KEYS)).cast(
        build_array_schema(_RECORD_SCHEMA.names)
    )
