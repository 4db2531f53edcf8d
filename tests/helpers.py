"""Shared test utilities."""

import math
import re
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from matchform.schemas import SOURCE_SCHEMAS
from matchform.sources.store import Store

# Matches Cartesian and nested loop joins, row-at-a-time Python UDFs, and unpartitioned windows.
UNSCALABLE_PLAN_PATTERN = re.compile(
    r"CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython"
    r"|windowspecdefinition\((?:specifiedwindowframe|\S+ (?:ASC|DESC))"
)
ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<double>": pa.list_(pa.float64()),
}


class Dataset:
    """A directory of source tables, readable as Python rows and through DuckDB."""

    def __init__(self, data_dir: Path):
        self.path = str(data_dir)
        self.duck = duckdb.connect()
        for name in SOURCE_SCHEMAS:
            self.duck.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")

    def rows(self, name: str) -> list[dict]:
        return pq.read_table(f"{self.path}/{name}.parquet").to_pylist()

    def sql(self, statement: str, **tables: list[dict]) -> list[dict]:
        for name, rows in tables.items():
            self.duck.register(name, pa.Table.from_pylist(rows))
        return self.duck.sql(statement).to_arrow_table().to_pylist()


class FaultInjectingStore(Store):
    """A view of a store that raises ``InterruptedError`` on any commit beyond ``writes``."""

    def __init__(self, store: Store, writes: int):
        super().__init__(store.spark, store.root)
        self.writes_left = writes

    def _commit(self, *args) -> None:
        self.writes_left -= 1
        if self.writes_left < 0:
            raise InterruptedError("stopped by the test")
        super()._commit(*args)


def arrow_table(schema: str, rows: Iterable[dict | tuple]) -> pa.Table:
    """Build an Arrow table given a DDL schema or source table name. Missing keys become null."""
    fields = [field.split() for field in SOURCE_SCHEMAS.get(schema, schema).split(", ")]
    arrow_schema = pa.schema([(name, ARROW_TYPES[dtype]) for name, dtype in fields])
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def write_tables(data_dir: Path, **tables: list) -> str:
    """Write every source table and return the directory. Those not in ``tables`` are empty."""
    for name in SOURCE_SCHEMAS:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def create_df(
    spark: SparkSession, schema: str, rows: Iterable[dict | tuple]
) -> DataFrame:
    return spark.createDataFrame(arrow_table(schema, rows))


def to_records(rows: DataFrame | Iterable[dict]) -> list[dict]:
    if isinstance(rows, DataFrame):
        return [row.asDict(recursive=True) for row in rows.collect()]
    return list(rows)


def to_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected_df.collect()), key=lambda r: [(x is not None, x) for x in r]
    )


def assert_same_rows(actual, expected, tolerance: float = 1e-12) -> None:
    """Assert that both inputs are non-empty and have the same columns and rows, in any order."""
    actual, expected = to_records(actual), to_records(expected)
    assert expected, "an empty expectation proves nothing"
    assert len(actual) == len(expected)
    assert set(actual[0]) == set(expected[0])
    float_columns = {
        name
        for row in expected
        for name, value in row.items()
        if isinstance(value, float)
    }
    sort_columns = sorted(expected[0], key=lambda name: (name in float_columns, name))

    def sort_key(row: dict) -> list:
        return [(row[name] is not None, row[name]) for name in sort_columns]

    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        for name in sort_columns:
            if isinstance(actual_row[name], float) and isinstance(
                expected_row[name], float
            ):
                is_equal = math.isclose(
                    actual_row[name],
                    expected_row[name],
                    rel_tol=tolerance,
                    abs_tol=tolerance,
                )
            else:
                is_equal = actual_row[name] == expected_row[name] and type(
                    actual_row[name]
                ) is type(expected_row[name])
            assert (
                is_equal
            ), f"{name}: {actual_row[name]!r} is not {expected_row[name]!r} in\n{actual_row}\n{expected_row}"


def select_columns(rows: Iterable[dict], *columns: str) -> list[dict]:
    return [{name: row[name] for name in columns} for row in rows]
