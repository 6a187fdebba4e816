"""Helpers for comparing Spark results with DuckDB results computed from the same tables."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.sql(
            f"CREATE VIEW {path.stem} AS SELECT * FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order. Floats use a tolerance; null and NaN are distinct."""
    actual, expected = (
        _sort_table(data.toArrow() if isinstance(data, DataFrame) else data)
        for data in (actual, expected)
    )
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for name, left, right in zip(
        actual.column_names, actual.columns, expected.columns, strict=True
    ):
        matches = pc.equal(left.is_null(), right.is_null()).to_numpy()
        if pa.types.is_floating(left.type):
            matches = matches & np.isclose(
                left.to_numpy(), right.to_numpy(), rtol=1e-9, atol=1e-12, equal_nan=True
            )
        else:
            matches = matches & pc.equal(left, right).fill_null(True).to_numpy()
        mismatch_indices = np.flatnonzero(~matches)[:2]
        assert (
            matches.all()
        ), f"{name}: {actual.take(mismatch_indices).to_pylist()} != {expected.take(mismatch_indices).to_pylist()}"


def _sort_table(table: pa.Table) -> pa.Table:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])
