"""Exact positions, ranks and quantiles without sorting a whole group in one task.

A window partition runs in a single task, which fails on skewed data, such as one day or category
holding a third of a table. Instead, each group is split into range buckets along its sort order.
Buckets are sorted in parallel, and a running sum over the few bucket sizes gives their offsets.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.functions.arrays import count_below
from marketlens.functions.columns import ColumnOrName, as_column, zero_if_null
from marketlens.operators.relational import lookup

MAX_BUCKETS = 16_384
_BUCKETS_PER_TASK = 4
_BUCKETS_PER_LOG_UNIT = 512


def bucket_count(spark: SparkSession) -> int:
    """Return the number of buckets needed to spread one group across all shuffle partitions."""
    return min(
        _BUCKETS_PER_TASK * int(spark.conf.get("spark.sql.shuffle.partitions")),
        MAX_BUCKETS,
    )


def magnitude_bucket(value: ColumnOrName) -> Column:
    """Assign distinct numbers to log-scale buckets 0.2% wide. Money spans under 40,000 buckets."""
    value = as_column(value).cast("double")
    return F.floor(F.signum(value) * F.log1p(F.abs(value)) * _BUCKETS_PER_LOG_UNIT)


def key_range_bucket(df: DataFrame, key: str) -> Column:
    """Assign string keys to range buckets of roughly equal size, whatever their distribution.

    The keys with the smallest hashes form a uniform sample of at most `MAX_BUCKETS` boundaries.
    The boundaries only affect how the work is distributed, never the results.
    """
    boundaries = (
        df.select(key).orderBy(F.xxhash64(key)).limit(bucket_count(df.sparkSession) - 1)
    )
    return count_below(
        sorted({row[key] for row in boundaries.collect()}), "string", key
    )


def with_running_count(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[ColumnOrName],
    bucket: Column,
    weight: ColumnOrName | None = None,
) -> DataFrame:
    """Add `rows_before`, the number of preceding rows in the group, and `group_rows`, its size.

    `order_by` must be unique within a group and `bucket` must be non-decreasing in that order.
    Grouping keys must not be null. If `weight` is given, each row counts as that many rows.
    """
    weight = F.lit(1) if weight is None else as_column(weight)
    bucket_keys = [*by, "_bucket"]
    df = df.withColumn("_bucket", zero_if_null(bucket))
    running_frame = (Window.unboundedPreceding, Window.currentRow)
    group_window = Window.partitionBy(*by)
    running_bucket_window = group_window.orderBy("_bucket").rowsBetween(*running_frame)
    running_row_window = (
        Window.partitionBy(*bucket_keys).orderBy(*order_by).rowsBetween(*running_frame)
    )
    bucket_offsets = (
        df.groupBy(*bucket_keys)
        .agg(F.sum(weight).alias("_size"))
        .select(
            *bucket_keys,
            (F.sum("_size").over(running_bucket_window) - F.col("_size")).alias(
                "_start"
            ),
            F.sum("_size").over(group_window).alias("group_rows"),
        )
    )
    return (
        df.withColumn("_offset", F.sum(weight).over(running_row_window) - weight)
        .join(bucket_offsets, bucket_keys)
        .withColumn("rows_before", F.col("_start") + F.col("_offset"))
        .drop("_bucket", "_start", "_offset")
    )


def compute_distribution(
    df: DataFrame, value_col: str, by: Sequence[str] = (), weight: str | None = None
) -> DataFrame:
    """Return one row per distinct non-null number with `ties`, `rows_before` and `group_rows`."""
    counts = (
        df.filter(F.col(value_col).isNotNull())
        .groupBy(*by, value_col)
        .agg(F.sum(weight or F.lit(1)).alias("ties"))
    )
    return with_running_count(
        counts, by, [value_col], magnitude_bucket(value_col), "ties"
    )


def exact_quantiles(
    df: DataFrame,
    value_col: str,
    probabilities: Mapping[str, float],
    by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Compute linearly interpolated quantiles per group, with one column per named probability.

    Spark's `percentile` gives the same results but buffers a group's values in one task's memory.
    """

    def get_value_at(position: Column) -> Column:
        offset = position - F.col("rows_before")
        return F.max(
            F.when(
                (offset >= 0) & (offset < F.col("ties")),
                F.col(value_col).cast("double"),
            )
        )

    def compute_quantile(probability: float) -> Column:
        position = (F.col("group_rows") - 1) * probability
        lower = get_value_at(F.floor(position))
        upper = get_value_at(F.ceil(position))
        return lower + (upper - lower) * F.max(position - F.floor(position))

    quantiles = [
        compute_quantile(probability).alias(name)
        for name, probability in probabilities.items()
    ]
    return compute_distribution(df, value_col, by, weight).groupBy(*by).agg(*quantiles)


def rank_descending(df: DataFrame, value_col: str, output_col: str) -> DataFrame:
    """Add a descending rank: 1 plus the number of rows with a greater value. Ties share a rank."""
    greater_count = F.col("group_rows") - F.col("rows_before") - F.col("ties")
    ranks = compute_distribution(df, value_col).select(
        value_col, (greater_count + 1).alias(output_col)
    )
    return lookup(df, ranks, value_col).select(*df.columns, output_col)


def top_per_group(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[ColumnOrName],
    limit: int,
    output_col: str = "position",
) -> DataFrame:
    """Return the first `limit` rows of each group, numbered from 1.

    For limits up to 1,000, Spark keeps only that many rows per group in each task before the
    shuffle, so a large group never ends up in a single task.
    """
    position = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn(output_col, position).filter(F.col(output_col) <= limit)
