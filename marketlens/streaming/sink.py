"""Write micro-batches to a table store with exactly-once semantics."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from marketlens.sources.store import TableStore, Transaction
from marketlens.streaming.history import upsert_summary


def start_foreach_batch_query(
    store: TableStore,
    name: str,
    stream: DataFrame,
    process_batch: Callable[[Transaction, DataFrame], None],
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that calls `process_batch` on each micro-batch of new or updated rows.

    `every` is the trigger interval, such as '5 minutes'. If omitted, the query processes all
    available data and stops. The checkpoint is kept in the store, and each batch ID is committed
    with the batch's changes, so a committed batch that is replayed after a crash is skipped.
    Concurrent queries must use separate stores.
    """
    last_batch_key = f"{name}.last_batch"

    def process_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= store.marks().get(last_batch_key, -1):
            # An upstream aggregation only commits its state if the batch is evaluated.
            batch_df.write.save(format="noop", mode="append")
            return
        with store.transaction() as txn:
            process_batch(txn, batch_df)
            txn.marks[last_batch_key] = batch_id

    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream.writeStream.outputMode("update")
        .foreachBatch(process_batch_once)
        .option("checkpointLocation", f"{store.root}/_streams/{name}")
        .trigger(**trigger)
        .start()
    )


def start_aggregate_upsert_query(
    store: TableStore,
    table: str,
    aggregate: DataFrame,
    keys: Sequence[str],
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that upserts the updated groups of a streaming aggregate into a small table."""

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        upsert_summary(txn, table, batch_df, keys)

    return start_foreach_batch_query(store, table, aggregate, process_batch, every)
