"""Shared validation helpers for raw HTTP responses."""

from pyspark.sql import Column
from pyspark.sql.functions import col, to_json, when

from tapelake.schemas import FAILED, MALFORMED

# A JSON-encoded price or quantity: a quoted number with up to 12 integer digits and 8 decimal places.
DECIMAL_STRING_PATTERN = r'"[0-9]{1,12}+(?:\.[0-9]{1,8}+)?+"'

_HTTP_OK = 200


def classify_response_error(is_well_formed: Column) -> Column:
    """Return ``failed`` unless the status is 200, then ``malformed`` unless the body is well-formed, otherwise null."""
    return when(~col("http_status").eqNullSafe(_HTTP_OK), FAILED).when(
        ~is_well_formed.eqNullSafe(True), MALFORMED
    )


def is_decimal_string(value: Column) -> Column:
    """Check a variant against ``DECIMAL_STRING_PATTERN``. If parsed as a string, an unquoted number would also pass."""
    return to_json(value).rlike(f"^{DECIMAL_STRING_PATTERN}$")
