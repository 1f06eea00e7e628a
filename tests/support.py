"""Helpers to run DuckDB over a directory of tables and to compare results as multisets of rows."""

import importlib.util
import json
import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from atalaya.filesystem import Location
from atalaya.schemas import TABLES
from atalaya.sources.topics import FolderTopics


def get_reference_sql(job: Callable) -> str | None:
    """Return the job's ``<JOB_NAME>_SQL`` constant from its sibling ``_sql`` module, or None if there is none."""
    module_name = f"{job.__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(
        importlib.import_module(module_name), f"{job.__name__.upper()}_SQL", None
    )


def run_duckdb_sql(sql: str, data_dir: object) -> pa.Table:
    """Run a DuckDB query with the Parquet tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for path in Path(str(data_dir)).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{file_pattern}')"
            )
        return connection.sql(sql).to_arrow_table()


def _normalize_value(value: object) -> object:
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return value


def records(result: DataFrame | pa.Table) -> list[dict]:
    """Return the rows as dictionaries, converting timezone-aware timestamps to naive UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return [
        {name: _normalize_value(value) for name, value in row.items()}
        for row in table.to_pylist()
    ]


def read_table_records(data_dir: object, table_name: str) -> list[dict]:
    return records(pq.read_table(f"{data_dir}/{table_name}.parquet"))


def write_table(
    data_dir: object,
    table_name: str,
    rows: Sequence[Mapping],
    file_name: str = "part-0",
) -> str:
    """Write a Parquet file to an input table, filling missing columns with null. Requires an active SparkSession."""
    table_dir = Path(str(data_dir)) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    schema = to_arrow_schema(StructType.fromDDL(TABLES[table_name]))
    pq.write_table(
        pa.Table.from_pylist(list(rows), schema), table_dir / f"{file_name}.parquet"
    )
    return str(data_dir)


def _sort_key(row: Mapping) -> tuple[str, list[float]]:
    non_float_values = [value for value in row.values() if not isinstance(value, float)]
    return repr(non_float_values), [
        value for value in row.values() if isinstance(value, float)
    ]


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-11, abs_tol=1e-12)
    return type(left) is type(right) and left == right


def assert_same_rows(
    actual: DataFrame | Iterable[Mapping], expected: Iterable[Mapping]
) -> None:
    """Assert that columns, types and values match, ignoring row order and floating-point rounding error."""
    actual = sorted(
        records(actual) if isinstance(actual, DataFrame) else actual, key=_sort_key
    )
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        rows_match = list(actual_row) == list(expected_row) and all(
            _values_match(actual_row[name], expected_row[name]) for name in expected_row
        )
        assert rows_match, f"\n   got {actual_row}\nwanted {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, wanted {len(expected)}"


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: object) -> None:
    expected = run_duckdb_sql(sql, data_dir)
    assert actual.columns == expected.column_names
    assert_same_rows(actual, records(expected))


def evaluate(
    spark: SparkSession, values: Iterable[str | None], expression: Column
) -> list:
    """Evaluate an expression over a string column named ``value`` and return the results in input order."""
    df = spark.createDataFrame([(value,) for value in values], "value string")
    return [row["result"] for row in records(df.select(expression.alias("result")))]


def without_nulls(fields: Mapping) -> dict:
    non_null_fields = {
        name: value for name, value in fields.items() if value is not None
    }
    return {
        name: without_nulls(value) if isinstance(value, dict) else value
        for name, value in non_null_fields.items()
    }


def read_json_lines(directory: Path) -> list[dict]:
    return [
        json.loads(line)
        for file in directory.rglob("*.json")
        for line in file.read_bytes().splitlines()
    ]


def read_topic_messages(spark: SparkSession, out_dir: Path, *topics: str) -> list[dict]:
    return records(FolderTopics(Location(spark, out_dir / "topics")).read(*topics))
