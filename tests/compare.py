"""Helpers for comparing job results, ignoring row order."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from loanloom.plain_sql import build_plain_sql
from loanloom.sources.schemas import SCHEMAS


def run_plain_sql(name: str, warehouse: Path) -> pa.Table:
    """Run one of the library's SQL files in DuckDB against a folder of Parquet tables."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            path = Path(warehouse, f"{table}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {table} AS SELECT * FROM '{files}'")
        return pa.table(connection.sql(build_plain_sql(name)))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and values match, with a small tolerance for floating-point values."""
    actual_table, expected_table = (
        _to_sorted_table(rows) for rows in (actual, expected)
    )
    assert _column_types(actual_table) == _column_types(expected_table)
    assert actual_table.num_rows == expected_table.num_rows
    for name in actual_table.column_names:
        if pa.types.is_floating(actual_table[name].type):
            assert (
                actual_table[name].is_null().equals(expected_table[name].is_null())
            ), name
            np.testing.assert_allclose(
                actual_table[name],
                expected_table[name],
                rtol=1e-9,
                atol=1e-12,
                err_msg=name,
            )
        elif not actual_table[name].equals(expected_table[name]):
            mismatch_index = next(
                index
                for index, pair in enumerate(
                    zip(actual_table[name], expected_table[name])
                )
                if pair[0] != pair[1]
            )
            raise AssertionError(
                f"{actual_table.slice(mismatch_index, 1).to_pylist()} should be {expected_table.slice(mismatch_index, 1).to_pylist()}"
            )


def to_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, with dates as ISO strings, for comparison with hand-written expected rows."""
    selected = df.select(*columns) if columns else df
    projection = [
        selected[name].cast("string") if dtype == "date" else selected[name]
        for name, dtype in selected.dtypes
    ]
    rows = [tuple(row) for row in selected.select(*projection).collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type)) for field in table.schema]


def _to_sorted_table(rows: DataFrame | pa.Table) -> pa.Table:
    table = rows.toArrow() if isinstance(rows, DataFrame) else rows
    return table.sort_by(
        [
            (field.name, "ascending")
            for field in table.schema
            if not pa.types.is_floating(field.type)
        ]
    )
