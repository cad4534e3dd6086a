"""Tests that streams match batch results regardless of arrival order, batching and failures."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from marketlens.plans import audits_sql, streams, streams_sql
from marketlens.sources.formats import FileFormat
from marketlens.sources.schemas import SCHEMAS
from marketlens.sources.store import Transaction
from marketlens.sources.tables import DataFolder
from marketlens.streaming import media
from tests.support import (
    append_table_file,
    make_arrow_table,
    assert_same_rows,
    shuffle_and_split,
    collect_sorted_tuples,
    write_data_folder,
)

CASES = [
    (
        streams.stream_order_facts,
        streams_sql.DISTINCT_ORDER_FACTS,
        "raw_orders raw_order_items",
    ),
    (streams.stream_order_channels, streams_sql.CURRENT_ORDER_CHANNELS, "order_ledger"),
    (streams.stream_seller_plans, streams_sql.LATEST_SELLER_PLANS, "raw_order_items"),
    (streams.stream_channel_daily_media, streams_sql.CHANNEL_DAILY_MEDIA, "media_feed"),
    (streams.stream_drift_monitor, audits_sql.DAILY_DRIFT, "media_feed order_ledger"),
    (
        streams.stream_campaign_adstock,
        streams_sql.LATEST_CAMPAIGN_ADSTOCK,
        "media_feed",
    ),
    (
        streams.stream_review_sentiment,
        streams_sql.DAILY_REVIEW_SENTIMENT,
        "raw_reviews",
    ),
]


@pytest.mark.parametrize(
    ("query", "sql", "streamed"), CASES, ids=[c[0].__name__ for c in CASES]
)
def test_out_of_order_stream_recovers_from_crashes_before_and_after_commit(
    spark, store, small, tmp_path, monkeypatch, query, sql, streamed
):
    input_dir = tmp_path / "arrivals"
    pending_batches = {
        name: shuffle_and_split(small.read(name), 3) for name in streamed.split()
    }
    for name in SCHEMAS.keys() - pending_batches.keys():
        append_table_file(input_dir, name, small.read(name))

    def append_next_batch():
        for name, batches in pending_batches.items():
            append_table_file(input_dir, name, batches.pop())

    def run_and_crash(after_commit):
        original_commit = Transaction.commit

        def failing_commit(txn):
            if after_commit:
                original_commit(txn)
            raise RuntimeError("power cut")

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="power"
        ):
            patch.setattr(Transaction, "commit", failing_commit)
            query(spark, str(input_dir), store.root)

    append_next_batch()
    query(spark, str(input_dir), store.root)
    append_next_batch()
    run_and_crash(after_commit=False)
    run_and_crash(after_commit=True)
    append_next_batch()
    assert_same_rows(query(spark, str(input_dir), store.root), small.sql(sql))


@pytest.mark.parametrize(
    ("query", "streamed"),
    [
        (streams.stream_order_facts, "raw_order_items"),
        (streams.stream_order_channels, "order_ledger"),
        (streams.stream_seller_plans, "raw_order_items"),
        (streams.stream_campaign_adstock, "media_feed"),
    ],
)
def test_single_key_batch_touches_one_partition_per_table(
    spark, store, tmp_path, monkeypatch, query, streamed
):
    keys = [{"order_id": f"o{i}"} for i in range(1, 25)]
    months = [
        {"order_purchase_timestamp": f"2018-{1 + n % 9:02d}-01"} for n in range(24)
    ]
    tables = {
        "raw_orders": [{**key, **month} for key, month in zip(keys, months)],
        "raw_order_items": [
            {**k, "order_item_id": 2, "seller_id": k["order_id"]} for k in keys
        ],
        "order_ledger": keys,
        "media_feed": [{"campaign_id": i, "spend": 5} for i in range(24)],
        "channel_params": [{}],
    }
    input_dir = write_data_folder(tmp_path / "arrivals", tables)
    query(spark, input_dir, store.root)
    partitions_before = set(Path(store.root).glob("*/*/partition_*"))

    folders_read = []
    original_read = FileFormat.read
    original_commit = Transaction.commit

    def spy_read(file_format, session, folders, *args, **kwargs):
        folders_read.append(folders)
        return original_read(file_format, session, folders, *args, **kwargs)

    def commit_and_unpatch(txn):
        original_commit(txn)
        monkeypatch.undo()

    monkeypatch.setattr(FileFormat, "read", spy_read)
    monkeypatch.setattr(Transaction, "commit", commit_and_unpatch)
    append_table_file(Path(input_dir), streamed, make_arrow_table(streamed, [{}]))
    query(spark, input_dir, store.root)

    written_tables = [
        path.parts[-3]
        for path in set(Path(store.root).glob("*/*/partition_*")) - partitions_before
    ]
    assert len(partitions_before) > 4 * len(written_tables) and 0 < len(
        written_tables
    ) == len(set(written_tables))
    assert {len(folders) for folders in folders_read} == {1}


def test_late_ledger_entry_clears_alert_in_running_drift_monitor(
    spark, store, tmp_path
):
    data = DataFolder(
        spark, write_data_folder(tmp_path / "arrivals", {"media_feed": [{"spend": 50}]})
    )
    sources = data.stream("order_ledger"), data.stream("media_feed", files_per_batch=1)
    drift_query = media.start_drift_query(store, *sources, every="100 milliseconds")
    try:
        drift_query.processAllAvailable()
        assert collect_sorted_tuples(store[media.DAILY_DRIFT], "status") == [
            ("Unallocated Waste (Critical)",)
        ]
        late_entry = make_arrow_table(
            "order_ledger", [{"acquisition_cost": 50, "booked_at": "2021-01-01"}]
        )
        append_table_file(Path(data.path), "order_ledger", late_entry)
        drift_query.processAllAvailable()
        assert collect_sorted_tuples(store[media.DAILY_DRIFT]) == [
            (20180105, 50, 50, 0, "Balanced")
        ]
    finally:
        drift_query.stop()
