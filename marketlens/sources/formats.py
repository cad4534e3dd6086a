"""File formats with read and write options that preserve text across a round trip."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# RFC 4180: a header row, with quotes escaped by doubling. By default, Spark escapes with
# backslashes and trims whitespace on write.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

_MICROSECOND_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}


@dataclass(frozen=True)
class FileFormat:
    name: str
    read_options: Mapping[str, Any] = field(default_factory=dict)
    write_options: Mapping[str, Any] = field(default_factory=dict)

    def read(
        self, spark: SparkSession, paths: list[str], schema: StructType, **options: str
    ) -> DataFrame:
        return spark.read.load(paths, self.name, schema, **self.read_options, **options)

    def write(
        self,
        df: DataFrame,
        path: str,
        mode: str = "errorifexists",
        partition_by: Sequence[str] | None = None,
    ) -> None:
        """Write one file per task under `path`. By default, fail if the path already exists."""
        df.write.save(path, self.name, mode, partition_by, **self.write_options)


# Spark's default codec, Snappy, only compresses repeated sequences, so it does not shrink IDs
# and other high-entropy strings.
PARQUET = FileFormat("parquet", write_options={"compression": "zstd"})
CSV = FileFormat(
    "csv",
    {**CSV_DIALECT, "multiLine": True},
    {**CSV_DIALECT, **_MICROSECOND_TIMESTAMP_OPTIONS},
)

# Use JSON Lines because a single JSON array cannot be written in parallel.
JSON = FileFormat(
    "json", write_options={"ignoreNullFields": False, **_MICROSECOND_TIMESTAMP_OPTIONS}
)


def get_file_format(name: str) -> FileFormat:
    return {file_format.name: file_format for file_format in (PARQUET, CSV, JSON)}[name]
