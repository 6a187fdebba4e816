"""JSON envelopes for exchanging rows between sites: ``symbol``, ``count``, ``data`` and a few header fields."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    forall,
    from_json,
    lit,
    posexplode,
    sort_array,
    try_element_at,
    when,
)
from pyspark.sql.types import ArrayType, LongType, StructField, VariantType

from tapelake.functions.numbers import is_finite
from tapelake.functions.text import json_string, once, parse_json_strict, read_text
from tapelake.functions.time import format_timestamp
from tapelake.operators.ordering import newest, with_distributed_position
from tapelake.schemas import (
    API_RESPONSE,
    CANDLE,
    DOUBLE,
    STRING,
    TRADE,
    WIDE_BOOK,
    struct,
)
from tapelake.sources.responses import classify_response_error

CANDLES = "ohlcv"
MAX_RECORDS = 100_000

# Data types of all trade, book and candle fields, excluding symbol and timestamp.
_FIELD_TYPES = {
    field.name: field.dataType
    for field in struct(TRADE, WIDE_BOOK, CANDLE)
    if field.name not in ("symbol", "ts")
}
_TIMESTAMP_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?\z"


def encode_envelopes(
    df: DataFrame,
    order_by: Sequence[str],
    limit: int | None,
    *,
    zero_fill: bool,
    time_digits: int,
    **header: Column,
) -> DataFrame:
    """Build one envelope per symbol from its latest ``limit`` rows, oldest first, with ``ts`` as a ``timestamp`` string.

    Without a limit, all timestamped rows of a symbol are split into consecutive envelopes of at most ``MAX_RECORDS``.
    JSON cannot represent NaN or infinity, so they are treated as missing: 0 with ``zero_fill``, otherwise null.
    """
    if limit is not None and not 1 <= limit <= MAX_RECORDS:
        raise ValueError(f"An envelope holds 1 to {MAX_RECORDS} records, not {limit}")

    def encode_field(field: StructField) -> Column:
        if field.name == "ts":
            return format_timestamp("ts", time_digits).alias("timestamp")
        column = col(field.name)
        if field.dataType == DOUBLE:
            column = when(is_finite(column), column).otherwise(
                0.0 if zero_fill else None
            )
        return column.alias(field.name)

    if limit is None:
        ranked = with_distributed_position(
            df.filter(col("ts").isNotNull()), ["symbol"], order_by
        )
        grouped = ranked.groupBy("symbol", expr(f"(position - 1) div {MAX_RECORDS}"))
    else:
        grouped = newest(df, order_by, limit).groupBy("symbol")
    entry = F.struct(
        "position", F.struct(*map(encode_field, df.schema)).alias("record")
    )
    envelopes = grouped.agg(
        count("*").alias("count"),
        sort_array(collect_list(entry))["record"].alias("data"),
    )
    return envelopes.select(
        "symbol",
        *(column.alias(name) for name, column in header.items()),
        "count",
        "data",
    )


def describe_envelopes(bodies: DataFrame) -> DataFrame:
    """Return the symbol, record count, and first and last record timestamps of each JSON ``body``."""
    summary_schema = struct(
        symbol=STRING, count=LongType(), data=ArrayType(struct(timestamp=STRING))
    )
    return bodies.withColumn(
        "envelope", once(from_json("body", summary_schema))
    ).select(
        "envelope.symbol",
        col("envelope.count").alias("record_count"),
        try_element_at("envelope.data.timestamp", lit(1)).alias("first_time"),
        try_element_at("envelope.data.timestamp", lit(-1)).alias("last_time"),
        "body",
    )


def decode_envelopes(responses: DataFrame) -> DataFrame:
    """Parse responses, adding ``problem``, ``kind``, ``symbol``, ``timeframe`` and ``records`` with string fields."""
    record_schema = struct(timestamp=STRING, **dict.fromkeys(_FIELD_TYPES, STRING))
    envelope_schema = struct(
        symbol=VariantType(),
        data_type=STRING,
        timeframe=STRING,
        data=ArrayType(record_schema),
    )
    parsed = responses.withColumn(
        "_envelope", once(parse_json_strict("body", envelope_schema))
    )
    envelope = col("_envelope")
    symbol = json_string(envelope["symbol"])
    is_well_formed = symbol.isNotNull() & forall(
        envelope["data"], lambda record: record.isNotNull()
    )
    is_valid = col("problem").isNull()
    columns = {
        "kind": when(col("endpoint") == "hot", envelope["data_type"]).otherwise(
            col("endpoint")
        ),
        "symbol": symbol,
        "timeframe": envelope["timeframe"],
        "records": when(is_valid, envelope["data"]),
        "body": when(~is_valid, col("body")),
    }
    return (
        parsed.withColumn("problem", classify_response_error(is_well_formed))
        .withColumns(columns)
        .drop("_envelope")
    )


def rejected_responses(decoded: DataFrame) -> DataFrame:
    """Return the rejected responses in their raw schema, with the ``problem`` column."""
    return decoded.filter(col("problem").isNotNull()).select(
        *API_RESPONSE.names, "problem"
    )


def explode_envelope_records(decoded: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return one row per record with source metadata, timestamp and typed ``fields`` (null if missing or invalid)."""
    metadata_cols = ["response_id", "kind", "symbol", "timeframe"]
    records = decoded.select(
        *metadata_cols, posexplode("records").alias("index", "record")
    )
    raw_timestamp = col("record.timestamp")
    return records.select(
        "response_id",
        (col("index") + 1).cast("long").alias("position"),
        *metadata_cols[1:],
        when(raw_timestamp.rlike(_TIMESTAMP_PATTERN), raw_timestamp)
        .try_cast("timestamp_ntz")
        .alias("ts"),
        *(
            read_text(f"record.{name}", _FIELD_TYPES[name]).alias(name)
            for name in fields
            if name in _FIELD_TYPES
        ),
    )
