"""Helpers for building small tables and comparing results."""

import csv
import math
import os
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime
from decimal import Decimal
from pathlib import Path
from typing import Any

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from marketlens.jobs.ingest import MANIFEST
from marketlens.sources.schemas import SCHEMAS

# Default values for non-nullable columns in test rows, unless a test overrides them.
DEFAULTS = {
    "order_id": "o1",
    "customer_id": "c1",
    "customer_unique_id": "u1",
    "order_status": "delivered",
    "order_purchase_timestamp": "2018-01-05 12:00",
    "order_item_id": 1,
    "product_id": "p1",
    "seller_id": "s1",
    "price": 100,
    "freight_value": 10,
    "payment_sequential": 1,
    "payment_value": 110,
    "review_id": "r1",
    "review_score": 5,
    "review_creation_date": "2018-01-20",
    "campaign_id": 1,
    "market_id": 1,
    "date_id": 20180105,
    "channel": "A",
    "reported_at": "2018-01-06 02:00",
    "entry_id": 1,
    "booked_at": "2018-01-05 13:00",
    "cpm": 10,
    "cpc": 1,
    "base_ctr": 0.01,
    "saturation_cap": 0,
    "adstock_decay": 0.5,
    "is_organic": False,
    "is_negator": False,
    "is_stop_word": False,
}

Rows = Iterable[Mapping[str, Any]]


def get_sample_dir(name: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def make_arrow_table(name: str, rows: Rows) -> pa.Table:
    """Build an Arrow input table, accepting numbers for decimals and ISO strings for timestamps."""
    schema = to_arrow_schema(SCHEMAS[name])

    def coerce_value(value: Any, data_type: pa.DataType) -> Any:
        if value is not None and pa.types.is_decimal(data_type):
            return Decimal(str(value))
        if isinstance(value, str) and pa.types.is_timestamp(data_type):
            return datetime.fromisoformat(value)
        return value

    rows = list(rows)
    assert {column for row in rows for column in row} <= set(schema.names)
    columns = {
        field.name: [
            coerce_value({**DEFAULTS, **row}.get(field.name), field.type)
            for row in rows
        ]
        for field in schema
    }
    return pa.table(columns, schema)


def table(spark: SparkSession, name: str, rows: Rows) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows), SCHEMAS[name])


def append_table_file(folder: Path, name: str, arrow_table: pa.Table) -> None:
    """Append rows to a table in a data folder as a new Parquet part file."""
    table_dir = folder / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        arrow_table, table_dir / f"part-{len(list(table_dir.iterdir())):05d}.parquet"
    )


def write_data_folder(folder: Path, tables: Mapping[str, Rows]) -> str:
    """Write the given tables to a data folder, creating all other tables empty."""
    for name in SCHEMAS:
        append_table_file(folder, name, make_arrow_table(name, tables.get(name, [])))
    return str(folder)


class Dataset:
    """A data folder whose tables DuckDB can query by name."""

    def __init__(self, folder: str) -> None:
        self.folder = folder
        self._duckdb = duckdb.connect()
        for name in SCHEMAS:
            self._duckdb.register(name, self.read(name))

    def read(self, name: str) -> pa.Table:
        return pq.read_table(f"{self.folder}/{name}.parquet")

    def sql(self, text: str, **views: DataFrame | pa.Table) -> pa.Table:
        """Run SQL against the tables, first registering each keyword argument as a view."""
        for name, data in views.items():
            self._duckdb.register(name, _as_arrow(data))
        return self._duckdb.sql(text).to_arrow_table()

    def value(self, text: str, **views: DataFrame | pa.Table) -> Any:
        return self.sql(text, **views)[0][0].as_py()


def write_exports(dataset: Dataset, folder: Path, line_terminator: str = "\n") -> str:
    """Write the raw tables as source-system CSV exports, without using Spark."""
    folder.mkdir()
    for export in MANIFEST:
        if export.table in SCHEMAS:
            with open(
                folder / export.file_name, "w", encoding="utf-8-sig", newline=""
            ) as file:
                reversed_columns = SCHEMAS[export.table].names[::-1]
                writer = csv.DictWriter(
                    file, reversed_columns, lineterminator=line_terminator
                )
                writer.writeheader()
                writer.writerows(dataset.read(export.table).to_pylist())
    return str(folder)


def write_shuffled_copy(dataset: Dataset, folder: Path, num_parts: int = 3) -> str:
    """Copy the dataset with each table's rows shuffled and split across several part files."""
    for name in SCHEMAS:
        for part in shuffle_and_split(dataset.read(name), num_parts):
            append_table_file(folder, name, part)
    return str(folder)


def shuffle_and_split(arrow_table: pa.Table, num_parts: int) -> list[pa.Table]:
    permutation = np.random.default_rng(arrow_table.num_rows).permutation(
        arrow_table.num_rows
    )
    return [
        arrow_table.take(indices) for indices in np.array_split(permutation, num_parts)
    ]


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, with decimals as floats so tests can use plain literals."""
    rows = (df.select(*columns) if columns else df).collect()
    tuples = [
        tuple(float(v) if isinstance(v, Decimal) else v for v in row) for row in rows
    ]
    return sorted(tuples, key=_sort_key)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and float rounding error."""
    actual, expected = _as_arrow(actual), _as_arrow(expected)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    sort_columns = sorted(
        actual.column_names, key=lambda n: pa.types.is_floating(actual[n].type)
    )
    actual_rows, expected_rows = (
        sorted(
            zip(*arrow_table.select(sort_columns).to_pydict().values()), key=_sort_key
        )
        for arrow_table in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{sort_columns}: {actual_row} != {expected_row}"


def _as_arrow(data: DataFrame | pa.Table) -> pa.Table:
    return data.toArrow() if isinstance(data, DataFrame) else data


def _sort_key(row: tuple) -> tuple:
    return tuple((False, 0) if value is None else (True, value) for value in row)


def _values_match(one: Any, other: Any) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(one, list) and isinstance(other, list):
        return len(one) == len(other) and all(map(_values_match, one, other))
    return one == other
