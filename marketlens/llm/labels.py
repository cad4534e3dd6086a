"""Quality labels: a table of `doc_id` and `quality`, which is 1 for good text and 0 for bad."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.columns import ColumnOrName, as_column

BAD, GOOD = 0, 1

# Limits the broadcast of sampled ids to about 50 MB.
MAX_SAMPLE_ROWS = 1_000_000


def clean_labels(labels: DataFrame) -> DataFrame:
    """Return one label per document, ignoring values other than 0 and 1. Conflicts resolve to 0."""
    is_valid = F.col("doc_id").isNotNull() & F.col("quality").isin(BAD, GOOD)
    return (
        labels.filter(is_valid).groupBy("doc_id").agg(F.min("quality").alias("quality"))
    )


def sample_labels(labels: DataFrame, max_rows: int) -> DataFrame:
    """Sample at most `max_rows` valid labels and add a broadcast hint.

    The sample is deterministic regardless of partitioning and row order.
    """
    if not 0 < max_rows <= MAX_SAMPLE_ROWS:
        raise ValueError(f"a sample has from 1 to {MAX_SAMPLE_ROWS} rows")
    return F.broadcast(
        clean_labels(labels).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    )


def is_held_out(doc_id: ColumnOrName, n_folds: int = 5) -> Column:
    """Return whether a document is in the holdout fold used to measure accuracy."""
    return F.crc32(as_column(doc_id).cast("string")) % n_folds == 0
