"""Write a corpus as a single ordered stream of token ids, and read documents back from it.

A corpus directory contains `shards/`, with one file in the `planes` format per document id range,
and `index/`, a Parquet table that maps each document to its shard and offset.

Each task attempt writes to a unique file name, and only attempts that Spark accepted are indexed,
so a lost executor leaves at most an orphaned file. Always treat the index as the source of truth.
"""

import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.llm.batches import (
    limit_arrow_batch_size,
    to_binary_array,
    to_list_array,
    flatten_lists,
    lengths_to_offsets,
)
from marketlens.llm.planes import PlaneLayout, PlaneReader, PlaneWriter
from marketlens.session import broadcast_if_small, materialize
from marketlens.sources.files import FileSystem

_IDS_PER_BATCH = 2**19

# Maps a batch of texts to one list of token ids per text, e.g. `ByteBpe.encode_batch`.
Encoder = Callable[[pa.Array], pa.Array]


def write_corpus(
    documents: DataFrame,
    encode: Encoder,
    folder: str,
    end_id: int = 0,
    layout: PlaneLayout = PlaneLayout(),
) -> None:
    """Tokenize each `text`, append `end_id`, and write a new corpus in ascending `doc_id` order.

    `folder` must be accessible to executors through PyArrow: a shared mount, HDFS, S3 or GCS.
    Texts are sorted before encoding because they are smaller than their token ids.

    A document with no tokens is written as just `end_id`. Null document ids sort first, and rows
    with duplicate ids are all written, ordered by text hash. Empty input produces an empty index.
    """
    filesystem = FileSystem(documents.sparkSession, folder)
    folder = filesystem.absolute(folder)
    if filesystem.exists(f"{folder}/index"):
        raise FileExistsError(f"{folder} already holds a corpus")
    limit_arrow_batch_size(documents.sparkSession)
    sort_keys = [F.col("doc_id"), F.xxhash64("text")]
    shard_entries = materialize(
        documents.select(F.col("doc_id").cast("long"), "text")
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", F.make_valid_utf8("text").alias("text"))
        .mapInArrow(
            partial(_write_shard, f"{folder}/shards", encode, end_id, layout),
            "doc_id long, n_tokens long, shard string, shard_start long",
        )
    )
    # One row per task. Shard names sort in range partition order.
    shard_sizes = shard_entries.groupBy("shard").agg(F.sum("n_tokens").alias("size"))
    ids_before = F.sum("size").over(Window.orderBy("shard")) - F.col("size")
    shard_offsets = broadcast_if_small(
        shard_sizes.select("shard", ids_before.alias("ids_before"))
    )
    start = (F.col("ids_before") + F.col("shard_start")).alias("start")
    entries_with_offsets = shard_entries.join(shard_offsets, "shard")
    index = entries_with_offsets.select(
        "doc_id", start, "n_tokens", "shard", "shard_start"
    )
    index.sortWithinPartitions("start").write.parquet(f"{folder}/index")


def read_corpus(
    spark: SparkSession,
    folder: str,
    where: Column | None = None,
    as_bytes: bool = False,
) -> DataFrame:
    """Return `doc_id`, `start`, `n_tokens` and `ids` for each document, including its end token.

    `start` is the document's token offset in the corpus. `where` filters on the first three
    columns, and only blocks containing matching documents are read. `ids` is an array or, with
    `as_bytes`, packed little-endian uint32 values, which are useful for checksums and flat exports.
    """
    folder = FileSystem(spark, folder).absolute(folder)
    index = spark.read.parquet(f"{folder}/index")
    if where is not None:
        index = index.filter(where)
    # The index is much smaller than the token data, so its size must not determine parallelism.
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ids_type = "binary" if as_bytes else "array<int>"
    return (
        index.repartitionByRange(num_partitions, "start")
        .sortWithinPartitions("start")
        .mapInArrow(
            partial(
                _read_documents,
                f"{folder}/shards",
                _as_bytes if as_bytes else _as_lists,
            ),
            f"doc_id long, start long, n_tokens long, ids {ids_type}",
        )
    )


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to a PyArrow filesystem and path."""
    scheme, _, path = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + path.lstrip("/")
    return fs.FileSystem.from_uri(f"s3:{path}" if scheme == "s3a" else uri)


def _write_shard(
    folder: str,
    encode: Encoder,
    end_id: int,
    layout: PlaneLayout,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    first_batch = next(batches, None)
    if first_batch is None:
        return
    filesystem, folder = _resolve_filesystem(folder)
    filesystem.create_dir(folder)
    shard_name = f"{TaskContext.get().partitionId():08d}-{uuid.uuid4().hex}.ids"
    with filesystem.open_output_stream(f"{folder}/{shard_name}") as file:
        writer = PlaneWriter(file, layout)
        for batch in chain([first_batch], batches):
            ids, offsets = flatten_lists(encode(batch["text"]))
            token_counts = np.diff(offsets) + 1
            starts = writer.count + lengths_to_offsets(token_counts)[:-1]
            writer.append(np.insert(ids, offsets[1:], end_id))
            pa.default_memory_pool().release_unused()
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_tokens": token_counts,
                    "shard": pa.repeat(shard_name, len(batch)),
                    "shard_start": starts,
                }
            )
        writer.finish()


def _read_documents(
    folder: str,
    cut: Callable[[np.ndarray, np.ndarray], pa.Array],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    filesystem, folder = _resolve_filesystem(folder)
    with ExitStack() as stack:
        current_shard = reader = None
        for entries in chain.from_iterable(map(_iter_bounded_slices, batches)):
            documents = []
            locations = (
                entries.select(["shard", "shard_start", "n_tokens"])
                .to_pydict()
                .values()
            )
            for shard, start, count in zip(*locations):
                if shard != current_shard:
                    stack.close()
                    file = stack.enter_context(
                        filesystem.open_input_file(f"{folder}/{shard}")
                    )
                    current_shard, reader = shard, PlaneReader(file)
                documents.append(reader.read(start, count))
            ids = cut(
                np.concatenate(documents),
                lengths_to_offsets(entries["n_tokens"].to_numpy()),
            )
            yield entries.select(["doc_id", "start", "n_tokens"]).append_column(
                "ids", ids
            )


def _as_lists(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return to_list_array(pa.array(ids).cast(pa.int32()), offsets)


def _as_bytes(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return to_binary_array(ids.astype("<u4"), 4 * offsets).cast(pa.binary())


def _iter_bounded_slices(entries: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Split index rows into contiguous slices covering roughly `_IDS_PER_BATCH` tokens each."""
    slice_ids = (
        lengths_to_offsets(entries["n_tokens"].to_numpy())[:-1] // _IDS_PER_BATCH
    )
    _, starts, lengths = np.unique(slice_ids, return_index=True, return_counts=True)
    return map(entries.slice, starts, lengths)
