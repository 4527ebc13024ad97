"""Helpers for comparing query results with DuckDB or pure Python reference results."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(query).to_arrow_table()


def run_sql_as_pandas(data_dir: str, query: str) -> pd.DataFrame:
    """Return the result of ``run_sql`` as a pandas DataFrame."""
    return run_sql(data_dir, query).to_pandas()


def run_sql_as_tuples(data_dir: str, query: str) -> list[tuple]:
    """Return the result of ``run_sql`` as a list of tuples."""
    return [tuple(row.values()) for row in run_sql(data_dir, query).to_pylist()]


def _normalize_table(table: pa.Table) -> pa.Table:
    """Drop time zones and sort rows, using float columns last so rounding errors do not affect the order."""
    fields = [
        pa.field(
            f.name, pa.timestamp("us") if pa.types.is_timestamp(f.type) else f.type
        )
        for f in table.schema
    ]
    sortable = [field for field in fields if not pa.types.is_nested(field.type)]
    sort_fields = sorted(sortable, key=lambda field: pa.types.is_floating(field.type))
    return table.cast(pa.schema(fields)).sort_by(
        [(field.name, "ascending") for field in sort_fields]
    )


def assert_same_rows(
    result: DataFrame | pa.Table, expected: pa.Table | DataFrame | list[tuple]
) -> None:
    """Assert that schemas and rows match, ignoring row order and comparing floats with a tolerance."""
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    if isinstance(expected, DataFrame):
        expected = expected.toArrow()
    elif isinstance(expected, list):
        records = [dict(zip(actual.column_names, row, strict=True)) for row in expected]
        expected = pa.Table.from_pylist(
            records, pa.schema([field.with_nullable(True) for field in actual.schema])
        )
    actual, expected = _normalize_table(actual), _normalize_table(expected)
    assert (
        actual.schema == expected.schema
    ), f"{actual.schema}\nis not\n{expected.schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for name in actual.column_names:
        if pa.types.is_floating(actual[name].type):
            assert (
                actual[name].is_null().equals(expected[name].is_null())
            ), f"the nulls of {name} differ"
            np.testing.assert_allclose(
                actual[name], expected[name], rtol=1e-9, atol=1e-12, err_msg=name
            )
        else:
            assert actual[name].equals(
                expected[name]
            ), f"{name} is {actual[name]} instead of {expected[name]}"
