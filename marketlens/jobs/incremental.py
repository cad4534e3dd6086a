"""Incremental loads of new and changed items into the order fact table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.operators.warehouse import ITEM_KEY
from marketlens.session import materialize
from marketlens.sources.store import (
    MONTH_PARTITION_COLUMN,
    TableStore,
    with_month_partition,
)

TABLE = "current_order_items"


def get_applied_batches(store: TableStore, table: str = TABLE) -> list[int]:
    return store.marks().get(f"{table}.batches", [])


def upsert_batches(store: TableStore, df: DataFrame, table: str = TABLE) -> None:
    """Upsert item rows, each with a `batch` number, into a table with one row per item.

    Each item takes its values from its latest batch, so the upsert is idempotent and batches may
    arrive out of order. An item's `date_id` must not change, because only the month partitions in
    `df` are read and rewritten. Batch numbers are recorded in the same commit as the rows.
    """
    source_df = materialize(with_month_partition(df))
    months, batch_ids = source_df.agg(
        F.collect_set(MONTH_PARTITION_COLUMN), F.collect_set("batch")
    ).first()
    value_columns = [
        name
        for name in source_df.columns
        if name not in (*ITEM_KEY, "batch", MONTH_PARTITION_COLUMN)
    ]
    updates_df = source_df.withColumns(
        dict.fromkeys(["first_batch", "last_batch"], F.col("batch"))
    )
    with store.transaction() as txn:
        target_df = txn.get(table, like=updates_df, partitions=months)
        merged_df = (
            updates_df.unionByName(target_df, allowMissingColumns=True)
            .groupBy(*ITEM_KEY, MONTH_PARTITION_COLUMN)
            .agg(
                F.max_by(F.struct(*value_columns), "last_batch").alias("latest"),
                F.min("first_batch").alias("first_batch"),
                F.max("last_batch").alias("last_batch"),
            )
            .select(
                *ITEM_KEY,
                "latest.*",
                "first_batch",
                "last_batch",
                MONTH_PARTITION_COLUMN,
            )
        )
        txn.replace_partitions(table, merged_df, months)
        txn.marks[f"{table}.batches"] = sorted(
            {*get_applied_batches(store, table), *batch_ids}
        )


def load_new_batches(store: TableStore, df: DataFrame, table: str = TABLE) -> None:
    """Upsert only the batches not yet applied, so an interrupted load can resume."""
    upsert_batches(
        store, df.filter(~F.col("batch").isin(get_applied_batches(store, table))), table
    )
