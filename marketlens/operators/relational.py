"""Join, union and filter helpers that tolerate skewed keys."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.columns import zero_if_null, safe_divide
from marketlens.functions.dates import Period


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: str | Sequence[str],
    how: str = "left",
    defaults: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Join `df` to a lookup table with one row per key, filling nulls from `defaults`.

    Spark broadcasts a small lookup table. Otherwise, adaptive execution splits a skewed key across
    tasks, but only when both sides come directly from a shuffle, which a table just aggregated by
    the same key does not. Adding the key's hash to the join keys forces that shuffle.
    """
    join_keys = [join_keys] if isinstance(join_keys, str) else list(join_keys)
    key_hash = F.xxhash64(*join_keys)
    joined_df = df.withColumn("_key_hash", key_hash).join(
        lookup_df.withColumn("_key_hash", key_hash), ["_key_hash", *join_keys], how
    )
    filled_cols = {
        name: F.coalesce(name, F.lit(value)) for name, value in (defaults or {}).items()
    }
    return joined_df.drop("_key_hash").withColumns(filled_cols)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def sum_by_key(df: DataFrame, by: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """Sum measures per key, keeping their names and types. Nulls count as 0."""
    dtypes = dict(df.dtypes)
    sums = [
        zero_if_null(F.sum(name)).cast(dtypes[name]).alias(name) for name in measures
    ]
    return df.groupBy(*by).agg(*sums)


def reconcile(dfs: Iterable[DataFrame], by: Sequence[str]) -> DataFrame:
    """Return one row per key found in any DataFrame, summing all non-key columns.

    This is a full outer join of per-key totals with 0 for a missing side, in a single shuffle.
    """
    combined_df = union_by_name(dfs)
    return sum_by_key(
        combined_df, by, [name for name in combined_df.columns if name not in by]
    )


def with_share_of_total(
    df: DataFrame, value_col: str, by: Sequence[str] = (), output_col: str = "share"
) -> DataFrame:
    """Add each row's share of its group total, or null when the total is 0.

    The totals are aggregated and joined back, as a window would put a whole group in one task.
    """
    totals = df.groupBy(*by).agg(F.sum(value_col).alias("_total"))
    if not by:
        return df.withColumn(output_col, safe_divide(value_col, totals.scalar()))
    return lookup(df, totals, by).select(
        *df.columns, safe_divide(value_col, "_total").alias(output_col)
    )


def filter_by_period(
    df: DataFrame, period: Period, date_id_col: str = "date_id"
) -> DataFrame:
    return df.filter(period.holds(date_id_col))


def exclude_days(df: DataFrame, excluded_days: DataFrame) -> DataFrame:
    """Drop rows whose `date_id` is in `excluded_days`, such as outages or blackouts."""
    return df.join(excluded_days.select("date_id"), "date_id", "left_anti")


def filter_channels(
    df: DataFrame,
    column: str = "channel",
    include: Sequence[str] | None = None,
    exclude: Sequence[str] = (),
) -> DataFrame:
    """Filter rows by exact channel name. Rows with a null channel are always dropped."""
    channel = F.col(column)
    is_included = (
        channel.isNotNull() if include is None else channel.isin(list(include))
    )
    return df.filter(is_included & ~channel.isin(list(exclude)))
