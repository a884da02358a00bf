"""Helpers for comparing results regardless of row order."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def rows(df, *columns):
    """Collect rows as sorted tuples, with nulls first."""
    collected = [
        tuple(row) for row in (df.select(*columns) if columns else df).collect()
    ]
    return sort_rows(collected)


def sort_rows(tuples):
    return sorted(tuples, key=lambda row: [(value is not None, value) for value in row])


def run_sql(data_dir, statement) -> pa.Table:
    """Run a DuckDB statement against the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        for file in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {file.stem} AS FROM read_parquet('{file}')"
            )
        return connection.sql(statement).to_arrow_table()


def assert_same_rows(df, expected: pa.Table):
    """Assert that column names, types and rows match, with a small tolerance for floats."""
    actual = df.toArrow()
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    actual, expected = _sort_table(actual), _sort_table(expected)
    for name in actual.column_names:
        if pa.types.is_floating(actual[name].type):
            assert actual[name].is_null() == expected[name].is_null(), name
            np.testing.assert_allclose(
                actual[name], expected[name], 1e-11, 1e-8, err_msg=name
            )
        else:
            assert actual[name].to_pylist() == expected[name].to_pylist(), name


def _sort_table(table):
    float_columns = [
        field.name for field in table.schema if pa.types.is_floating(field.type)
    ]
    keys = {
        name: table[name] for name in table.column_names if name not in float_columns
    }
    keys |= {f"rounded {name}": pc.round(table[name], 5) for name in float_columns}
    keys |= {name: table[name] for name in float_columns}
    return table.take(
        pc.sort_indices(pa.table(keys), [(name, "ascending") for name in keys])
    )
