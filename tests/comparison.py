"""Compare a DataFrame with the result of a DuckDB query over the same Parquet files."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def connect(folder: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with every extract in ``folder`` registered as a view."""
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection


def _normalise_type(data_type: pa.DataType) -> pa.DataType:
    if pa.types.is_timestamp(data_type):
        return pa.timestamp("us")
    if pa.types.is_list(data_type):
        return pa.list_(_normalise_type(data_type.value_type))
    if pa.types.is_struct(data_type):
        return pa.struct(
            [(field.name, _normalise_type(field.type)) for field in data_type]
        )
    return data_type


def _normalise_table(table: pa.Table) -> pa.Table:
    return table.cast(
        pa.schema([(field.name, _normalise_type(field.type)) for field in table.schema])
    )


def _sorted_rows(table: pa.Table) -> list[tuple]:
    sort_key_indices = [
        index for index, field in enumerate(table.schema) if field.type != pa.float64()
    ]
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(
        rows, key=lambda row: repr([row[index] for index in sort_key_indices])
    )


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_matches_sql(df: DataFrame, sql: str, folder: str) -> int:
    """Assert that ``df`` has the same schema and rows as the query result, in any row order. Return the row count."""
    actual = _normalise_table(df.toArrow())
    expected = _normalise_table(connect(folder).sql(sql).to_arrow_table())
    assert (
        actual.schema == expected.schema
    ), f"{actual.schema}\ninstead of\n{expected.schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(
            map(_values_match, row, expected_row)
        ), f"{row} instead of {expected_row}"
    return actual.num_rows
