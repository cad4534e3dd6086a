"""Join helpers for wide rows with arbitrary schemas and for skewed keys."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.columns import ColumnOrName


def pack_rows(
    df: DataFrame, *columns: ColumnOrName, blank: str | None = None
) -> DataFrame:
    """Select `columns` and pack the full row into a `row` struct to avoid column name collisions.

    `blank` names a column to set to null in the struct because `unpack_rows` will replace it.
    """
    row = F.struct("*")
    if blank:
        row = row.withField(blank, F.lit(None).cast(df.schema[blank].dataType))
    return df.select(*columns, row.alias("row"))


def unpack_rows(
    packed: DataFrame, updates: Mapping[str, Column] | None = None
) -> DataFrame:
    """Expand the `row` struct into columns, adding or replacing those named in `updates`."""
    row = F.col("row")
    for name, value in (updates or {}).items():
        row = row.withField(name, value)
    return packed.select(row.alias("row")).select("row.*")


def salted_left_join(
    df: DataFrame, lookup: DataFrame, join_keys: Sequence[str], spread_by: ColumnOrName
) -> DataFrame:
    """Left-join `df` to a lookup table with one row per key, salting the keys to avoid skew.

    The salt is derived from `spread_by` (e.g. the row id), so task retries are deterministic. Each
    lookup row is replicated only for the salts that occur with its key, which costs an extra pass
    over the keys of `df`.
    """
    n_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(spread_by), F.lit(n_salts)))
    salts_by_key = salted.groupBy(*join_keys).agg(F.collect_set("_salt").alias("_salt"))
    salted_lookup = salts_by_key.join(lookup, list(join_keys)).withColumn(
        "_salt", F.explode("_salt")
    )
    return salted.join(salted_lookup, [*join_keys, "_salt"], "left").drop("_salt")
