"""Decode depth snapshots: raw API responses containing the resting bids and asks for one symbol."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat,
    forall,
    get,
    octet_length,
    size,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, DataType, VariantType

from tapelake.functions.numbers import zero_if_null
from tapelake.functions.text import once, parse_json_strict
from tapelake.operators.books import explode_levels
from tapelake.operators.partitioning import spread
from tapelake.operators.ticks import TickSizes, with_all_ticks
from tapelake.operators.versions import deduplicate_keep_last
from tapelake.schemas import DEPTH_SNAPSHOT, STRING, struct
from tapelake.sources.responses import (
    DECIMAL_STRING_PATTERN,
    is_decimal_string,
    classify_response_error,
)

# Aggregating and sorting uses about 700 bytes per price level.
LEVELS_PER_TASK = 2**18

_CHARACTERS_PER_LEVEL = 28
_SIDES = ("bids", "asks")
_CANONICAL_SIDE_PATTERN = (
    rf"\[(?:\[{DECIMAL_STRING_PATTERN},{DECIMAL_STRING_PATTERN}\],?+)*+\]"
)
_CANONICAL_SNAPSHOT_PATTERN = rf'^\{{"lastUpdateId":\d++,"bids":{_CANONICAL_SIDE_PATTERN},"asks":{_CANONICAL_SIDE_PATTERN}\}}$'


def decode_snapshots(snapshots: DataFrame) -> DataFrame:
    """Parse snapshots, adding ``problem``, the best prices, and ``bids`` and ``asks`` with string-typed values.

    The best prices come from the first level on each side. A snapshot is rejected if its ``problem`` is ``failed``,
    ``malformed``, ``empty_side`` or ``zero_best``. The raw payload is retained only for rejected snapshots.
    """
    parsed = snapshots.withColumn("_wire", once(_parse_payload(STRING)))
    classified = parsed.withColumn(
        "problem",
        once(classify_response_error(col("_wire").isNotNull() & _is_well_formed())),
    )
    valid_book = when(col("problem").isNull(), col("_wire"))
    with_sides = classified.withColumns(
        {side: transform(valid_book[side], _as_level) for side in _SIDES}
    )

    best_bid, best_ask = (
        get(get(valid_book[side], 0), 0).cast("double") for side in _SIDES
    )
    problem = coalesce(
        "problem",
        when(best_bid.isNull() | best_ask.isNull(), "empty_side"),
        when((best_bid == 0) | (best_ask == 0), "zero_best"),
    )
    payload = when(problem.isNotNull(), col("payload"))
    columns = {
        "best_bid": best_bid,
        "best_ask": best_ask,
        "problem": problem,
        "payload": payload,
    }
    return with_sides.withColumns(columns).drop("_wire")


def rejected_snapshots(decoded: DataFrame) -> DataFrame:
    """Return the rejected snapshots in their raw schema, with the ``problem`` column."""
    return decoded.filter(col("problem").isNotNull()).select(
        *DEPTH_SNAPSHOT.names, "problem"
    )


def estimate_level_count(snapshots: DataFrame) -> int:
    """Estimate the total number of price levels in raw snapshots from their payload size."""
    return (
        snapshots.agg(zero_if_null(F.sum(octet_length("payload")))).first()[0]
        // _CHARACTERS_PER_LEVEL
    )


def usable_snapshots(decoded: DataFrame, level_count: int | None = None) -> DataFrame:
    """Return the latest usable snapshot for each symbol and timestamp.

    Downstream level processing reuses this partitioning, so the partition count is derived from ``level_count``.
    If it is omitted, the levels are counted, which costs an extra scan.
    """
    usable = decoded.filter(col("problem").isNull()).drop(
        "http_status", "payload", "problem"
    )
    if level_count is None:
        level_count = usable.agg(
            zero_if_null(F.sum(size("bids") + size("asks")))
        ).first()[0]
    dedup_key = ["ts", "symbol"]
    return deduplicate_keep_last(
        spread(usable, dedup_key, level_count / LEVELS_PER_TASK),
        dedup_key,
        ["snapshot_id"],
    )


def usable_with_ticks(
    decoded: DataFrame, tick_sizes: TickSizes, raw: DataFrame | None = None
) -> DataFrame:
    """Return ``usable_snapshots`` with their ``ticks``, sizing partitions by the level count across all tick sizes.

    Tick sizes are joined before repartitioning, because a later non-broadcast join would shuffle each symbol's
    levels back into one partition. If ``raw`` snapshots are given, levels are estimated instead of counted.
    """
    if raw is None:
        level_counts = decoded.select(
            "symbol", (array_size("bids") + array_size("asks")).alias("levels")
        )
    else:
        level_counts = raw.select(
            "symbol", (octet_length("payload") / _CHARACTERS_PER_LEVEL).alias("levels")
        )
    by_symbol = with_all_ticks(
        level_counts.groupBy("symbol").agg(F.sum("levels").alias("levels")), tick_sizes
    )
    total_levels = by_symbol.agg(
        zero_if_null(F.sum(col("levels") * size("ticks")))
    ).first()[0]
    return usable_snapshots(with_all_ticks(decoded, tick_sizes), int(total_levels))


def explode_depth_levels(decoded: DataFrame) -> DataFrame:
    """Explode well-formed snapshots into one numeric row per price level, with its ``position`` within its side."""
    levels = explode_levels(decoded, ["snapshot_id", "symbol", "ts"], "position")
    column_types = {"position": "long", "price": "double", "qty": "double"}
    return levels.withColumns(
        {name: col(name).cast(data_type) for name, data_type in column_types.items()}
    )


def validate_snapshots(decoded: DataFrame) -> DataFrame:
    """Return each snapshot's best prices and most severe error. ``bad_level`` and ``crossed`` ones remain usable."""
    all_nonzero = forall(
        concat(*_SIDES),
        lambda level: level["price"].rlike("[1-9]") & level["qty"].rlike("[1-9]"),
    )
    book_status = (
        when(~all_nonzero, "bad_level")
        .when(col("best_ask") < col("best_bid"), "crossed")
        .otherwise("ok")
    )
    verdict = coalesce("problem", book_status).alias("verdict")
    is_usable = col("problem").isNull().alias("usable")
    return decoded.select(
        "snapshot_id", "symbol", "ts", "best_bid", "best_ask", verdict, is_usable
    )


def _parse_payload(value_type: DataType) -> Column:
    return parse_json_strict(
        "payload", struct(**dict.fromkeys(_SIDES, ArrayType(ArrayType(value_type))))
    )


def _is_well_formed() -> Column:
    """Match the canonical format as a fast path for most snapshots, falling back to validating each pair."""
    book = _parse_payload(VariantType())
    pairs = concat(*(book[side] for side in _SIDES))
    all_pairs_valid = forall(
        pairs, lambda pair: (size(pair) == 2) & forall(pair, is_decimal_string)
    )
    return col("payload").rlike(_CANONICAL_SNAPSHOT_PATTERN) | all_pairs_valid


def _as_level(pair: Column) -> Column:
    return F.struct(pair[0].alias("price"), pair[1].alias("qty"))
