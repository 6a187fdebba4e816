"""Strict parsers for raw strings and JSON. Malformed input yields null rather than an error or a coerced value."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    explode,
    from_json,
    get,
    json_object_keys,
    lit,
    size,
    to_json,
    trim,
    when,
)
from pyspark.sql.types import ArrayType, DataType

from tapelake.functions import ColumnOrName
from tapelake.functions.numbers import is_finite
from tapelake.schemas import BOOLEAN, DOUBLE, LONG, STRING, TIME, struct

# Accepted formats per type. Spark's casts alone would also accept "yes", "1d", "NaN" or a date without a time.
_TYPE_PATTERNS = {
    LONG: r"[+-]?[0-9]+",
    DOUBLE: r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?",
    TIME: r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?",
    BOOLEAN: r"(?i:true|false|1|0)",
    STRING: r"(?s:.+)",
}

_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def read_text(text: ColumnOrName, data_type: DataType) -> Column:
    """Trim surrounding spaces and parse the text as ``data_type``, returning null if it is invalid."""
    trimmed = trim(text)
    value = when(
        trimmed.rlike(rf"\A(?:{_TYPE_PATTERNS[data_type]})\z"), trimmed
    ).try_cast(data_type)
    return when(is_finite(value), value) if data_type == DOUBLE else value


def parse_json_strict(text: ColumnOrName, data_type: DataType) -> Column:
    """Parse the text as exactly one JSON document of ``data_type``, returning null otherwise.

    On its own, ``from_json`` ignores trailing content, accepts an object as a single-element array, and returns partial
    results for malformed documents. Parsing inside a wrapper detects all three cases. Crafted input could close that
    wrapper itself, but not also a second wrapper with different brackets, which is used only for validation.
    """
    wrapper_schema = struct(
        documents=ArrayType(data_type), closed=BOOLEAN, corrupt=STRING
    )
    parsed = from_json(
        concat(lit('{"documents":['), text, lit('],"closed":true}')),
        wrapper_schema,
        _STRICT_JSON,
    )
    valid = F.filter(
        array(parsed),
        lambda x: x["closed"] & x["corrupt"].isNull() & (size(x["documents"]) == 1),
    )
    is_balanced = json_object_keys(
        concat(lit('{"document":'), text, lit("}"))
    ).isNotNull()
    return when(is_balanced, get(get(valid, 0)["documents"], 0))


def json_string(value: Column) -> Column:
    """Extract a JSON string from a variant, returning null for numbers and all other types."""
    return when(to_json(value).startswith('"'), value.try_cast("string"))


def once(value: Column) -> Column:
    """Wrap an expression in a generator so it is evaluated only once, however many filters reference it.

    The optimizer inlines a plain expression into every filter on it, which would re-parse a payload each time.
    Generator output can't be inlined, so it acts as an optimization barrier.
    """
    return explode(array(value))
