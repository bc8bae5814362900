"""Helpers for comparing Spark results against DuckDB reference results."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa

from stayrank.queries.tables import TABLES, get_table_path


def create_duckdb_connection(data_dir) -> duckdb.DuckDBPyConnection:
    """Create an in-process DuckDB connection with the tables in ``data_dir`` registered as views."""
    connection = duckdb.connect(config={"temp_directory": ""})
    for name in TABLES:
        path = Path(get_table_path(data_dir, name))
        if path.exists():
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
    return connection


def _sort_table(table: pa.Table) -> pa.Table:
    fields_floats_last = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in fields_floats_last])


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point rounding error."""
    assert actual.schema.names == expected.schema.names, (
        actual.schema.names,
        expected.schema.names,
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    actual = _sort_table(actual)
    expected = _sort_table(expected)
    for name, actual_col, expected_col in zip(
        actual.schema.names, actual.columns, expected.columns
    ):
        assert (
            actual_col.type == expected_col.type
        ), f"{name} is {actual_col.type} instead of {expected_col.type}"
        assert actual_col.is_null().equals(
            expected_col.is_null()
        ), f"{name} has other nulls"
        actual_col = actual_col.drop_null().to_numpy()
        expected_col = expected_col.drop_null().to_numpy()
        if actual_col.dtype.kind == "f":
            np.testing.assert_allclose(
                actual_col,
                expected_col,
                rtol=1e-9,
                atol=1e-10,
                equal_nan=False,
                err_msg=name,
            )
        else:
            np.testing.assert_array_equal(actual_col, expected_col, err_msg=name)
