"""Helpers for building small test inputs and comparing results regardless of row order."""

import json
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from requestlake.operators.cleaning import current_requests
from requestlake.plans.lake import Lake
from requestlake.schema import RECORD_SCHEMA
from requestlake.storage.location import Location

TABLES = [
    "portal_requests",
    "bronze_requests",
    "archived_records",
    "landing_files",
    "api_pages",
]
TABLES += ["live_records", "live_changes"]


def record(
    key: str | None, modified: str | None = "2025-04-30T09:00:00.000", **fields
) -> dict:
    """Build a raw record that passes silver validation unless given invalid field values."""
    defaults = {"created_date": "2025-04-30T08:00:00.000"}
    return {"sr_number": key, "last_modified_date": modified} | defaults | fields


def frame(
    spark: SparkSession, records: Iterable[dict], schema: StructType = RECORD_SCHEMA
) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_pylist(list(records), to_arrow_schema(schema)), schema
    )


def make_silver(spark: SparkSession, requests: Iterable[dict]) -> DataFrame:
    """Build a silver DataFrame with one request per dict of fields, numbered from R00000."""
    records = (record(f"R{i:05d}", **fields) for i, fields in enumerate(requests))
    return current_requests(frame(spark, records))


def rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Return the rows as tuples in ascending order, nulls first."""
    if isinstance(result, DataFrame):
        result = (result.select(*columns) if columns else result).toArrow()

    def sort_key(row: tuple) -> list:
        return [
            (v is not None, round(v, 7) if isinstance(v, float) else v) for v in row
        ]

    return sorted(zip(*(column.to_pylist() for column in result.columns)), key=sort_key)


def values(df: DataFrame, column: str = "sr_number") -> list:
    return [value for (value,) in rows(df, column)]


def run_sql(statement: str, data_dir: Path) -> pa.Table:
    with duckdb.connect() as connection:
        for table in TABLES:
            connection.read_parquet(str(data_dir / f"{table}.parquet")).create_view(
                table
            )
        return connection.sql(statement).to_arrow_table()


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(rows(actual), rows(expected)):
        if actual_row != expected_row:
            assert actual_row == tuple(
                pytest.approx(v, rel=1e-9, abs=1e-7) if isinstance(v, float) else v
                for v in expected_row
            )


def local(location: Location) -> Path:
    return Path(location.path.removeprefix("file:"))


def write_landing_file(lake: Lake, name: str, content: list[dict] | str) -> None:
    """Write a file to the landing directory to simulate an upstream delivery."""
    path = local(lake.landing.folder) / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(
        content if isinstance(content, str) else json.dumps(content), encoding="utf-8"
    )


def list_moved_files(lake: Lake, target_dir: str) -> list[str]:
    """Return the names of files moved from the landing directory to `target_dir`."""
    return sorted(entry.name for entry in local(lake.root / target_dir).glob("*/[!.]*"))


def list_pending_files(lake: Lake) -> list[str]:
    return sorted(entry.name for entry in local(lake.landing.folder).glob("[!.]*"))


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.partition("\n+- == Initial Plan ==")[0]
