"""Versioned Parquet tables with atomic commits.

Overwriting a directory deletes the old data before the new data is written, and a job cannot
overwrite a table it is reading. Each write therefore goes to a new directory, and a small
manifest, published last, lists the directories that make up each table:

    <root>/fact_orders/stored_version=<id>/partition_month=201801/part-....parquet
    <root>/_manifests/000000007.json

A failed job leaves the previous manifest active, and a DataFrame read before a commit keeps its
snapshot. Nothing is deleted; `superseded` lists the directories that can be expired. A store
supports only one writer at a time.
"""

import json
import re
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketlens.functions.dates import month_id
from marketlens.session import map_concurrently
from marketlens.sources.files import FileSystem
from marketlens.sources.formats import PARQUET, FileFormat, get_file_format

MONTH_PARTITION_COLUMN = "partition_month"
BUCKET_PARTITION_COLUMN = "partition_bucket"


def with_month_partition(df: DataFrame, date_column: str = "date_id") -> DataFrame:
    """Add the month partition column, derived from a date key that must not be null."""
    return df.withColumn(MONTH_PARTITION_COLUMN, month_id(date_column))


def collect_partition_values(df: DataFrame) -> list[int]:
    """Collect the sorted, distinct month or bucket partition values. Their count is bounded."""
    values = df.select(_find_partition_column(df.columns)).distinct()
    return sorted(value for (value,) in values.collect())


def _find_partition_column(columns: Sequence[str]) -> str | None:
    return next(
        (
            name
            for name in (MONTH_PARTITION_COLUMN, BUCKET_PARTITION_COLUMN)
            if name in columns
        ),
        None,
    )


class TableStore:
    """A namespace of versioned tables stored under `root`."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.files = FileSystem(spark, root)
        self._known_commits = 0

    def __getitem__(self, name: str) -> DataFrame:
        return Transaction(self)[name]

    def __contains__(self, name: str) -> bool:
        return name in Transaction(self)

    def names(self) -> list[str]:
        return sorted(Transaction(self).tables)

    def marks(self) -> dict[str, Any]:
        """Return the metadata committed with the tables, such as the last applied batch IDs."""
        return Transaction(self).marks

    def folders(self, name: str) -> list[str]:
        """Return the directories that contain the table's current data files."""
        versions = Transaction(self).tables[name]["versions"]
        return [f"{self.root}/{name}/{version}" for version in versions]

    def superseded(self) -> list[str]:
        """List unreferenced version directories that a retention policy can expire between runs."""
        return [
            f"{self.root}/{name}/{version}"
            for name, table in Transaction(self).tables.items()
            for version in self.files.names(f"{self.root}/{name}/*")
            if version not in table["versions"]
        ]

    @contextmanager
    def transaction(self) -> Iterator["Transaction"]:
        """Open a transaction that commits atomically on exit, or is discarded if the block raises."""
        txn = Transaction(self)
        yield txn
        txn.commit()

    def replace(
        self, tables: Mapping[str, DataFrame], file_format: FileFormat = PARQUET
    ) -> None:
        """Overwrite several tables concurrently and commit them atomically."""
        with self.transaction() as txn:
            txn.replace_all(tables, file_format)

    @property
    def namespace(self) -> str:
        """The catalog namespace, derived from the name of the root directory."""
        return re.sub(r"\W", "_", self.root.rpartition("/")[2])

    def register(self) -> None:
        """Create the catalog namespace if needed and register a view of each current Parquet table."""
        create_database = (
            f"CREATE DATABASE IF NOT EXISTS `{self.namespace}` LOCATION {{folder}}"
        )
        self.spark.sql(create_database, folder=self.files.absolute(self.root))
        snapshot = Transaction(self)
        statements = [
            f"CREATE OR REPLACE VIEW `{self.namespace}`.`{name}` AS {snapshot.sql_text(name)}"
            for name, table in snapshot.tables.items()
            if table["format"] == PARQUET.name
        ]
        map_concurrently(self.spark, self.spark.sql, statements)

    def manifest_path(self, commit_number: int) -> str:
        return f"{self.root}/_manifests/{commit_number:09d}.json"

    def commits(self) -> int:
        """Find the latest commit number by exponential search, as the numbers are consecutive."""
        latest, stride = self._known_commits, 1
        while stride:
            if self.files.exists(self.manifest_path(latest + stride)):
                latest, stride = latest + stride, 2 * stride
            else:
                stride //= 2
        self._known_commits = latest
        return latest


class Transaction:
    """A snapshot of a store's latest manifest, plus any uncommitted changes.

    A table's `versions` maps each directory to its active partitions, or to None if unpartitioned.
    """

    def __init__(self, store: TableStore) -> None:
        self._store = store
        latest = store.commits()
        manifest = (
            json.loads(store.files.read_text(store.manifest_path(latest)))
            if latest
            else {}
        )
        self._number = latest + 1
        self.tables: dict[str, dict[str, Any]] = manifest.get("tables", {})
        self.marks: dict[str, Any] = manifest.get("marks", {})

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self.tables:
            raise KeyError(f"no table {name} in {self._store.root}")
        return self._read(name)

    def get(
        self, name: str, like: DataFrame, partitions: Sequence[int] | None = None
    ) -> DataFrame:
        """Read a table, optionally restricted to `partitions`.

        If the table does not exist yet, return an empty DataFrame with the schema of `like`.
        """
        return (
            self._read(name, partitions) if name in self else self._no_rows(like.schema)
        )

    def by_key(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Add a hash bucket partition column for `keys`. The column is dropped on read.

        The bucket count is fixed per store, taken from `spark.sql.shuffle.partitions` on first use.
        """
        shuffle_partitions = int(
            self._store.spark.conf.get("spark.sql.shuffle.partitions")
        )
        num_buckets = self.marks.setdefault("buckets", shuffle_partitions)
        return df.withColumn(
            BUCKET_PARTITION_COLUMN,
            F.pmod(F.xxhash64(*keys), F.lit(num_buckets)).cast("int"),
        )

    def sql_text(self, name: str) -> str:
        """Build a SELECT statement over the current files of a Parquet table."""
        schema = self._schema(name)
        columns = ", ".join(
            f"`{column}`"
            for column in schema.names
            if column != BUCKET_PARTITION_COLUMN
        )
        selects = []
        for version, active_partitions in self._versions(name).items():
            values = ", ".join(map(str, active_partitions or ()))
            where = (
                f" WHERE {_find_partition_column(schema.names)} IN ({values})"
                if active_partitions
                else ""
            )
            path = self._store.files.absolute(f"{self._store.root}/{name}/{version}")
            selects.append(f"SELECT {columns} FROM parquet.`{path}`{where}")
        return " UNION ALL ".join(selects) or _select_nothing(schema)

    def replace(
        self, name: str, df: DataFrame, file_format: FileFormat = PARQUET
    ) -> DataFrame:
        """Overwrite the table with `df` and return the result read back from storage."""
        self._write(name, df, file_format, kept={})
        return self[name]

    def replace_all(
        self, tables: Mapping[str, DataFrame], file_format: FileFormat = PARQUET
    ) -> None:
        """Overwrite several tables concurrently."""
        map_concurrently(
            self._store.spark,
            lambda name: self.replace(name, tables[name], file_format),
            tables,
        )

    def append(self, name: str, df: DataFrame) -> None:
        """Append `df` as a new directory. To compact the directories, replace the table with itself."""
        self._require_same_columns(name, df)
        self._write(name, df, PARQUET, kept=self._versions(name))

    def replace_partitions(
        self, name: str, df: DataFrame, partitions: Sequence[int]
    ) -> None:
        """Overwrite the given month or bucket partitions with `df`, without rewriting the others."""
        self._require_same_columns(name, df)
        retained_versions = {}
        replaced_partitions = set(partitions)
        for version, active_partitions in self._versions(name).items():
            if remaining := [
                value for value in active_partitions if value not in replaced_partitions
            ]:
                retained_versions[version] = remaining
        self._write(name, df, PARQUET, retained_versions)

    def commit(self) -> None:
        manifest = json.dumps({"tables": self.tables, "marks": self.marks})
        self._store.files.publish_text(
            self._store.manifest_path(self._number), manifest
        )

    def _require_same_columns(self, name: str, df: DataFrame) -> None:
        """Raise if the column names or types of `df` differ from the existing table schema."""
        if name in self:
            stored_types = {
                field.name: field.dataType.simpleString()
                for field in self._schema(name)
            }
            if stored_types != dict(df.dtypes):
                raise ValueError(
                    f"{name} is stored as {self._schema(name).simpleString()}"
                )

    def _schema(self, name: str) -> StructType:
        return StructType.fromJson(self.tables[name]["schema"])

    def _versions(self, name: str) -> dict[str, list[int] | None]:
        return self.tables[name]["versions"] if name in self else {}

    def _no_rows(self, schema: StructType) -> DataFrame:
        return self._store.spark.sql(_select_nothing(schema))

    def _read(self, name: str, partitions: Sequence[int] | None = None) -> DataFrame:
        schema = self._schema(name)
        file_format = get_file_format(self.tables[name]["format"])
        base_path = f"{self._store.root}/{name}"
        partition_column = _find_partition_column(schema.names)
        paths = []
        for version, active_partitions in self._versions(name).items():
            if active_partitions is None:
                paths.append(f"{base_path}/{version}")
            else:
                selected = (
                    active_partitions
                    if partitions is None
                    else sorted(set(active_partitions).intersection(partitions))
                )
                paths += [
                    f"{base_path}/{version}/{partition_column}={value}"
                    for value in selected
                ]
        if not paths:
            return self._no_rows(schema)
        df = file_format.read(self._store.spark, paths, schema, basePath=base_path)
        return df.select(schema.names).drop(BUCKET_PARTITION_COLUMN)

    def _write(
        self, name: str, df: DataFrame, file_format: FileFormat, kept: Mapping
    ) -> None:
        version = f"stored_version={self._number:09d}-{uuid.uuid4().hex[:8]}"
        path = f"{self._store.root}/{name}/{version}"
        active_partitions = None
        if partition_column := _find_partition_column(df.columns):
            # Rebalance so small partitions get one file each and large ones are split across tasks.
            file_format.write(
                df.hint("rebalance", partition_column),
                path,
                partition_by=[partition_column],
            )
            partition_dirs = self._store.files.names(f"{path}/{partition_column}=*")
            active_partitions = [
                int(dir_name.partition("=")[2]) for dir_name in partition_dirs
            ]
        else:
            file_format.write(df, path)
        self.tables[name] = {
            "format": file_format.name,
            "schema": df.schema.jsonValue(),
            "versions": (
                dict(kept)
                if active_partitions == []
                else {**kept, version: active_partitions}
            ),
        }


def _select_nothing(schema: StructType) -> str:
    fields = [field for field in schema if field.name != BUCKET_PARTITION_COLUMN]
    null_columns = (
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in fields
    )
    return f"SELECT {', '.join(null_columns)} WHERE false"
