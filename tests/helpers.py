"""Helpers for comparing results and building small test inputs."""

import hashlib
import math
from collections.abc import Iterable, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from chatmood.plans.definitions import with_shared_relations
from chatmood.sources.tables import SCHEMAS


def create_arrow_table(schema: str, rows: Iterable[tuple]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def create_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(schema, rows))


def collect_sorted_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as sorted tuples, with timestamps normalized to naive UTC."""
    arrow_table = table.toArrow() if isinstance(table, DataFrame) else table
    return _sort_rows(
        zip(
            *(
                map(_normalize_value, column.to_pylist())
                for column in arrow_table.columns
            ),
            strict=True,
        )
    )


def assert_rows_equal(
    actual: DataFrame, expected: Iterable[tuple], tolerance: float = 1e-9
) -> None:
    """Assert that rows match in any order, including duplicates. Floats are compared within ``tolerance``."""
    actual_rows = collect_sorted_rows(actual)
    expected_rows = _sort_rows(tuple(map(_normalize_value, row)) for row in expected)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}: {actual_rows[:5]} / {expected_rows[:5]}"
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=True):
        for a, b in zip(actual_row, expected_row, strict=True):
            use_tolerance = isinstance(a, float) and isinstance(b, int | float)
            is_equal = (
                math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
                if use_tolerance
                else a == b
            )
            assert is_equal, f"{actual_row} instead of {expected_row}"


def run_sql(data_dir: Path | str, query: str) -> pa.Table:
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return conn.sql(query).to_arrow_table()


def fetch_sql_rows(data_dir: Path | str, query: str) -> list[tuple]:
    """Query the shared relations and return the rows, for use in brute-force reference implementations."""
    return collect_sorted_rows(run_sql(data_dir, with_shared_relations(query)))


def assert_matches_sql(actual: DataFrame, data_dir: Path | str, query: str) -> None:
    expected = run_sql(data_dir, query)
    assert actual.columns == expected.column_names
    assert_rows_equal(actual, collect_sorted_rows(expected))


def digest(user: str) -> str:
    return hashlib.sha224(user.encode()).hexdigest()


def make_log_line(
    channel: str,
    user: str,
    message: str,
    time: str = "10:00:00",
    date: str = "2023-05-01",
) -> str:
    return f"[{date} {time}] #{channel} {user}: {message}"


def write_dataset(directory: Path, tables: Mapping[str, Iterable[tuple]]) -> str:
    for name, schema in SCHEMAS.items():
        pq.write_table(
            create_arrow_table(schema, tables.get(name, [])),
            directory / f"{name}.parquet",
        )
    return str(directory)


def write_files(directory: Path, contents: Mapping[str, str]) -> str:
    directory.mkdir(parents=True, exist_ok=True)
    for name, text in contents.items():
        (directory / name).write_bytes(text.encode())
    return str(directory)


def snapshot_files(directory: Path) -> dict[Path, tuple[int, bytes]]:
    return {
        path: (path.stat().st_mtime_ns, path.read_bytes())
        for path in directory.rglob("*")
        if path.is_file()
    }


def get_executed_plan(df: DataFrame) -> str:
    """Run the query and return the final physical plan chosen by adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def override_spark_conf(spark: SparkSession, overrides: Mapping[str, str]):
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return tuple(value) if isinstance(value, list) else value


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort by non-float columns first so that floating-point error does not reorder rows."""
    rows = list(rows)
    is_float_column = [
        any(isinstance(value, float) for value in column)
        for column in zip(*rows, strict=True)
    ]
    sort_indices = sorted(range(len(is_float_column)), key=is_float_column.__getitem__)
    return sorted(
        rows,
        key=lambda row: [(row[index] is None, row[index]) for index in sort_indices],
    )
