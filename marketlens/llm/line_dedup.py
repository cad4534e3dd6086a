"""Deduplicate lines across documents, such as boilerplate, licences and copied passages.

A line's key is the line with ASCII whitespace trimmed and A-Z lower-cased. Keys are compared by a
128-bit hash, so the collision probability is below 10^-14 even for 10^12 distinct lines.
"""

from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.arrays import count_below
from marketlens.functions.columns import evaluate_once
from marketlens.llm.batches import make_arrow_udf, to_list_array
from marketlens.llm.joins import pack_rows, unpack_rows
from marketlens.llm.line_runs import LineRunStore
from marketlens.session import new_scratch_path


def drop_repeated_lines(
    documents: DataFrame,
    min_key_length: int = 10,
    batches: int = 4,
    run_store: LineRunStore | None = None,
) -> DataFrame:
    """Keep each line only in the lowest `doc_id` that contains it; add `n_lines` and `n_dropped`.

    The corpus is added to `run_store` in `batches` ascending id ranges, which limits the size of
    each shuffle without affecting the result. To continue incrementally, pass an empty `run_store`
    and reuse it with `drop_seen_lines`, starting at batch id `batches`.

    Lines whose key has fewer than `min_key_length` code points are always kept, as are duplicates
    within the document that keeps a line. Null or empty text counts as one empty line and is
    returned unchanged. Text becomes empty if all its lines are dropped. Duplicate rows get the same
    result, and rows with a null id are excluded from deduplication.
    """
    spark = documents.sparkSession
    run_store = run_store or LineRunStore(spark, new_scratch_path(spark, "line-runs"))
    probabilities = [i / batches for i in range(batches)]
    boundaries = documents.select("doc_id").approxQuantile(
        "doc_id", probabilities, 0.01
    )[1:]
    batch_id = count_below(boundaries, "double", "doc_id")
    lines = _stored(_explode_line_hashes(documents, min_key_length, batch_id))
    first_occurrences = [
        run_store.add(i, lines.filter(lines.batch == i)) for i in range(batches)
    ]
    return _filter_lines(documents, lines, reduce(DataFrame.union, first_occurrences))


def drop_seen_lines(
    documents: DataFrame,
    run_store: LineRunStore,
    batch_id: int,
    min_key_length: int = 10,
) -> DataFrame:
    """Deduplicate one batch like `drop_repeated_lines`, also dropping lines from earlier batches.

    Suitable for use in `foreachBatch`: reprocessing a batch is idempotent.
    """
    lines = _stored(_explode_line_hashes(documents, min_key_length, F.lit(batch_id)))
    return _filter_lines(documents, lines, run_store.add(batch_id, lines))


def _row_key() -> list[Column]:
    """Return `doc_id` and a text hash, since line numbers are per text and ids may be shared."""
    return [F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash")]


def _explode_line_hashes(
    documents: DataFrame, min_key_length: int, batch_id: Column
) -> DataFrame:
    """Return one row per line that is long enough to be deduplicated."""
    hashes = make_arrow_udf(partial(_hash_keys, min_key_length), "array<binary>")(
        "text"
    )
    return (
        documents.filter(F.col("doc_id").isNotNull())
        .select(*_row_key(), batch_id.alias("batch"), hashes.alias("hashes"))
        .select(
            "doc_id", "text_hash", "batch", F.posexplode("hashes").alias("line", "hash")
        )
        .filter(F.col("hash").isNotNull())
    )


def _stored(lines: DataFrame) -> DataFrame:
    """Stage the lines in shared scratch storage, partitioned by batch for partition pruning."""
    spark = lines.sparkSession
    path = new_scratch_path(spark, "line-hashes")
    lines.write.partitionBy("batch").parquet(path)
    return spark.read.schema(lines.schema).parquet(path)


def _filter_lines(
    documents: DataFrame, lines: DataFrame, first_occurrences: DataFrame
) -> DataFrame:
    # Including `doc_id` in the join key avoids skew, even for a line found in every document.
    dropped_lines = (
        lines.join(first_occurrences, ["hash", "doc_id"], "left_anti")
        .groupBy("doc_id", "text_hash")
        .agg(F.collect_set("line").alias("dropped"))
    )
    joined = (
        pack_rows(documents, *_row_key())
        .join(dropped_lines, ["doc_id", "text_hash"], "left")
        .withColumn(
            "lines", evaluate_once(F.split(F.coalesce("row.text", F.lit("")), "\n"))
        )
    )
    retained_indices = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "dropped"
    )
    deduped_text = F.array_join(
        F.transform(retained_indices, lambda idx: F.col("lines")[idx]), "\n"
    )
    updates = {
        "text": F.when(F.col("dropped").isNotNull(), deduped_text).otherwise(
            F.col("row.text")
        ),
        "n_lines": F.size("lines").cast("long"),
        "n_dropped": F.coalesce(F.array_size("dropped"), F.lit(0)).cast("long"),
    }
    return unpack_rows(joined, updates)


def _hash_keys(min_key_length: int, texts: pa.Array) -> pa.Array:
    """Return a list of line key hashes per text, with null for keys that are too short."""
    lines = pc.split_pattern(pc.ascii_lower(texts.fill_null("")), "\n")
    keys = pc.ascii_trim_whitespace(lines.flatten())
    too_short = pc.utf8_length(keys).to_numpy() < min_key_length
    key_bytes = keys.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    hashes = pa.array(
        list(map(xxhash.xxh3_128_digest, key_bytes)), pa.binary(), mask=too_short
    )
    return to_list_array(hashes, np.asarray(lines.offsets))
