"""A store of previously seen line hashes, organized as LSM-style levels of sorted runs.

A run is a Parquet folder of `hash` and `doc_id` (the document that retains the line), bucketed and
sorted by hash. Spark sort-merge joins a batch to it per bucket, without shuffling the history.

Batch `n` adds run `n` at level 0, and `fanout` adjacent runs are compacted into one run at the next
level. The runs covering all batches before `n` can therefore be derived from the base-`fanout`
digits of `n`, so no manifest of runs is needed.
"""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.columns import evaluate_once
from marketlens.sources.files import FileSystem

_RUN_SCHEMA = "hash BINARY, doc_id BIGINT"


class LineRunStore:
    """Manages the sorted runs in `folder`. Does not support concurrent writers.

    `buckets` (default: the session's shuffle partition count) and `fanout` are fixed when the
    folder is first used. Size `buckets` for the expected history, at tens of millions of lines per
    bucket. Compacted runs are left in place for a retention policy to expire.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        buckets: int | None = None,
        fanout: int = 2,
    ) -> None:
        if fanout < 2:
            raise ValueError("fanout must be at least 2")
        self._spark = spark
        self._files = FileSystem(spark, folder)
        self._folder = self._files.absolute(folder)
        layout_path = f"{self._folder}/layout.json"
        if not self._files.exists(layout_path):
            buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
            layout = json.dumps({"buckets": buckets, "fanout": fanout})
            self._files.publish_text(layout_path, layout)
        layout = json.loads(self._files.read_text(layout_path))
        self.buckets = layout["buckets"]
        self.fanout = layout["fanout"]

    def add(self, batch_id: int, lines_df: DataFrame) -> DataFrame:
        """Store and return the batch's new hashes, each with its minimum `doc_id`.

        Batch ids must be consecutive from 0. This is idempotent: adding a batch again changes
        nothing and returns the same rows, so a failed job can safely retry.
        """
        if not self._is_written(0, batch_id):
            self._write(self.unseen(batch_id, lines_df), 0, batch_id)
        return self._read(0, batch_id)

    def unseen(self, batch_id: int, lines_df: DataFrame) -> DataFrame:
        """Return the hashes absent from all earlier batches, partitioned like a run."""
        unseen_df = self._as_run(lines_df)
        for level, run_id in self.runs_before(batch_id):
            unseen_df = unseen_df.join(
                self._read(level, run_id).hint("merge"), "hash", "left_anti"
            )
        return unseen_df

    def runs_before(self, batch_id: int) -> list[tuple[int, int]]:
        """Return (level, run_id) for the minimal set of runs covering all earlier batches."""
        runs, level = [], 0
        while batch_id:
            runs += [
                (level, run_id)
                for run_id in range(batch_id - batch_id % self.fanout, batch_id)
            ]
            batch_id, level = batch_id // self.fanout, level + 1
        return runs

    def _read(self, level: int, run_id: int) -> DataFrame:
        path = self._complete_run(level, run_id)
        with self._passing_table() as table_name:
            self._spark.sql(
                f"CREATE TABLE {table_name} ({_RUN_SCHEMA}) USING parquet"
                f" CLUSTERED BY (hash) SORTED BY (hash) INTO {self.buckets} BUCKETS"
                " LOCATION {path}",
                path=path,
            )
            return self._spark.table(table_name)

    def _complete_run(self, level: int, run_id: int) -> str:
        """Return a run's path, lazily compacting it from the level below on first use."""
        if not self._is_written(level, run_id):
            if level == 0:
                raise ValueError(f"batch {run_id} has not been added")
            child_ids = range(run_id * self.fanout, (run_id + 1) * self.fanout)
            child_paths = [
                self._complete_run(level - 1, child_id) for child_id in child_ids
            ]
            merged_df = self._spark.read.schema(_RUN_SCHEMA).parquet(*child_paths)
            self._write(self._as_run(merged_df), level, run_id)
        return self._path(level, run_id)

    def _as_run(self, lines_df: DataFrame) -> DataFrame:
        deduped_df = lines_df.groupBy("hash").agg(F.min("doc_id").alias("doc_id"))
        # Optimizer barrier: a join pushed below the aggregation would process every duplicate line.
        barrier_df = deduped_df.select(
            evaluate_once(F.col("hash")).alias("hash"), "doc_id"
        )
        return barrier_df.repartition(self.buckets, "hash")

    def _write(self, run_df: DataFrame, level: int, run_id: int) -> None:
        # Appending after a failed attempt can only add duplicates, which do not affect anti-joins.
        writer = (
            run_df.write.bucketBy(self.buckets, "hash").sortBy("hash").mode("append")
        )
        with self._passing_table() as table_name:
            writer.saveAsTable(
                table_name, format="parquet", path=self._path(level, run_id)
            )

    @contextmanager
    def _passing_table(self) -> Iterator[str]:
        """Yield a temporary external table name, since Spark only tracks buckets in its catalog."""
        table_name = f"line_run_{uuid.uuid4().hex}"
        try:
            yield table_name
        finally:
            self._spark.sql(f"DROP TABLE IF EXISTS {table_name}")

    def _is_written(self, level: int, run_id: int) -> bool:
        return self._files.exists(f"{self._path(level, run_id)}/_SUCCESS")

    def _path(self, level: int, run_id: int) -> str:
        return f"{self._folder}/level-{level}/run-{run_id:08d}"
