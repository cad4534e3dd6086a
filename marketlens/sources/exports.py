"""CSV exports at stable paths for external tools."""

import uuid
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from marketlens.sources.csv import read_csv
from marketlens.sources.files import FileSystem
from marketlens.sources.formats import CSV


@dataclass(frozen=True)
class ExportFolder:
    """A directory of CSV exports, where `<path>/<name>` holds exactly the current rows of `name`."""

    spark: SparkSession
    path: str

    def __getitem__(self, name: str) -> DataFrame:
        """Read an export as plain CSV, with all columns as strings."""
        return read_csv(self.spark, f"{self.path}/{name}", multi_line=True)

    def replace(self, name: str, df: DataFrame) -> None:
        """Replace an export via a staging directory, so a failed write leaves the old one intact.

        The previous export is archived under `<path>/_earlier` for a retention policy to expire.
        The swap takes two renames, which object stores implement as copies.
        """
        fs = FileSystem(self.spark, self.path)
        export_path = f"{self.path}/{name}"
        version = f"{name}-{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
        staging_path = f"{self.path}/_drafts/{version}"
        CSV.write(df, staging_path)
        if fs.exists(export_path):
            fs.move(export_path, f"{self.path}/_earlier/{version}")
        fs.move(staging_path, export_path)
