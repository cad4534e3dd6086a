"""Read input tables by name."""

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from marketlens.sources.schemas import SCHEMAS


class Tables(Protocol):
    """A source of DataFrames keyed by table name, such as a `DataFolder`, `TableStore` or dict."""

    def __getitem__(self, name: str, /) -> DataFrame: ...


@dataclass(frozen=True)
class DataFolder:
    """A directory of input tables, each stored as a file or directory named `<name>.parquet`."""

    spark: SparkSession
    path: str

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.path}/{name}.parquet"
        )

    def stream(self, name: str, files_per_batch: int = 1000) -> DataFrame:
        """Read the table as a stream that processes each existing and new file once."""
        reader = self.spark.readStream.schema(SCHEMAS[name])
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # Use a glob so a single file also matches; a literal path must be a directory.
        return reader.parquet(f"{self.path}/{{{name}.parquet}}")
