"""Tests for TableStore and its default shared directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from marketlens.session import new_scratch_path, get_shared_dir
from marketlens.sources.store import (
    MONTH_PARTITION_COLUMN,
    TableStore,
    with_month_partition,
)
from tests.support import collect_sorted_tuples


@pytest.fixture
def dated(spark):
    return lambda *rows: with_month_partition(
        spark.createDataFrame(list(rows), "k string, date_id int")
    )


def test_replace_preserves_snapshot_for_existing_readers(spark, store):
    store.replace({"numbers": spark.range(3)})
    snapshot = store["numbers"]
    store.replace({"numbers": snapshot.filter("id > 0")})
    assert collect_sorted_tuples(snapshot) == [(0,), (1,), (2,)]
    assert collect_sorted_tuples(TableStore(spark, store.root)["numbers"]) == [
        (1,),
        (2,),
    ]
    assert len(store.superseded()) == 1 and store.superseded() != store.folders(
        "numbers"
    )


def test_failed_write_leaves_all_tables_unchanged(spark, store):
    store.replace({"a": spark.range(1), "b": spark.range(1)})
    with pytest.raises(PySparkException):
        store.replace(
            {
                "a": spark.range(5),
                "b": spark.range(5).filter("raise_error('no') IS NULL"),
            }
        )
    assert (
        collect_sorted_tuples(store["a"]) == collect_sorted_tuples(store["b"]) == [(0,)]
    )


def test_second_concurrent_commit_is_rejected(spark, store):
    with pytest.raises(FileExistsError), store.transaction() as stale_txn:
        stale_txn.replace("a", spark.range(1))
        store.replace({"b": spark.range(1)})
    assert store.names() == ["b"]


def test_unknown_table_error_includes_table_name(store):
    with pytest.raises(KeyError, match="no table nothing"):
        store["nothing"]


def test_replace_partitions_preserves_other_partition_files(store, dated):
    store.replace(
        {"t": dated(("a", 20180101), ("b", 20180201), ("c", 20180202), ("d", 20180301))}
    )
    january_files = {path for path in store["t"].inputFiles() if "=201801" in path}
    with store.transaction() as txn:
        updates = dated(("b", 20180205), ("e", 20180402))
        txn.replace_partitions("t", updates, [201802, 201803, 201804])
    assert collect_sorted_tuples(store["t"], "k", "date_id") == [
        ("a", 20180101),
        ("b", 20180205),
        ("e", 20180402),
    ]
    assert january_files <= set(store["t"].inputFiles())
    written_partitions = sorted(
        path.name
        for path in Path(store.folders("t")[-1]).glob(f"{MONTH_PARTITION_COLUMN}=*")
    )
    assert written_partitions == [
        f"{MONTH_PARTITION_COLUMN}=201802",
        f"{MONTH_PARTITION_COLUMN}=201804",
    ]


def test_register_adds_appended_and_empty_tables_to_catalog(spark, store, dated):
    store.replace({"grown": dated(("a", 20180101)), "bare": dated()})
    with store.transaction() as txn:
        txn.append("grown", dated(("b", 20180102)))
        txn.append("grown", dated())
    store.register()
    assert collect_sorted_tuples(spark.sql("SELECT k FROM store.grown")) == [
        ("a",),
        ("b",),
    ]
    assert spark.table("store.bare").columns == ["k", "date_id", MONTH_PARTITION_COLUMN]


def test_write_with_mismatched_schema_is_rejected(store, dated):
    store.replace({"flat": dated(("a", 20180101)).drop(MONTH_PARTITION_COLUMN)})
    with pytest.raises(
        ValueError, match="flat is stored as"
    ), store.transaction() as txn:
        txn.replace_partitions("flat", dated(("b", 20180201)), [201802])
    assert collect_sorted_tuples(store["flat"]) == [("a", 20180101)]


def test_store_resolves_latest_commit(spark, store):
    for i in range(20):
        with store.transaction() as txn:
            txn.append("log", spark.range(i, i + 1, numPartitions=1))
        assert TableStore(spark, store.root).commits() == i + 1
    assert collect_sorted_tuples(store["log"]) == [(i,) for i in range(20)]


def test_month_filter_prunes_partitions(store, dated, capsys):
    store.replace({"t": dated(("a", 20180101), ("b", 20180201))})
    store["t"].filter(F.col(MONTH_PARTITION_COLUMN) == 201802).explain("formatted")
    plan_lines = capsys.readouterr().out.splitlines()
    assert any(
        line.startswith("PartitionFilters") and "= 201802" in line
        for line in plan_lines
    )


def test_scratch_path_is_under_checkpoint_dir(spark):
    assert new_scratch_path(spark, "x").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_cluster_without_shared_dir_is_rejected():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_unique_ids_are_stored_compressed(spark, store):
    ids = spark.range(20_000, numPartitions=1).selectExpr("md5(string(id)) AS order_id")
    store.replace({"ids": ids})
    stored_bytes = sum(
        file.stat().st_size for file in Path(store.folders("ids")[0]).glob("*.parquet")
    )
    assert stored_bytes < 0.7 * 32 * 20_000
    assert collect_sorted_tuples(store["ids"]) == collect_sorted_tuples(ids)
