"""Helpers for comparing Spark and DuckDB results over the same Parquet tables."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def run_sql(sql, data_dir):
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{path}')"
            )
        return connection.sql(sql).to_arrow_table()


def assert_same_table(actual, expected, tolerance=1e-9):
    """Assert that columns, types and rows match in any order, comparing floats within ``tolerance``."""
    assert sorted(actual.column_names) == sorted(expected.column_names)
    assert actual.num_rows == expected.num_rows
    actual, expected = _sort_table(actual), _sort_table(
        expected.select(actual.column_names)
    )
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        assert actual_col.type == expected_col.type, name
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(expected_col.is_null()), name
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                1e-9,
                tolerance,
                err_msg=name,
            )
        else:
            assert actual_col.equals(expected_col), name


def _sort_table(table):
    for index, field in enumerate(table.schema):
        if pa.types.is_list(field.type):
            table = table.set_column(
                index, field.name, pa.array(map(repr, table[index].to_pylist()))
            )
    exact = [
        values for values in table.columns if not pa.types.is_floating(values.type)
    ]
    rounded = [
        pc.round(values, 6).cast(pa.float32())
        for values in table.columns
        if pa.types.is_floating(values.type)
    ]
    sort_keys = pa.table(
        {str(index): values for index, values in enumerate(exact + rounded)}
    )
    return table.take(
        pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.column_names]
        )
    )
