import random

import pyarrow.parquet as pq
import pytest

from marketlens.llm import queries
from marketlens.llm.line_dedup import drop_repeated_lines, drop_seen_lines
from marketlens.llm.line_runs import LineRunStore
from marketlens.llm.queries_sql import REPEATED_LINES
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    make_documents,
    preserves_conflicting_columns,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_sorted_tuples

LINES = [
    "",
    "short",
    "123456789",
    "ééééééééé",
    "1234567890",
    "ÄÄÄÄÄÄÄÄÄÄ",
    "ääääääääää",
]
LINES += [
    "All rights reserved",
    " ALL RIGHTS RESERVED\t\r",
    "\u00a0All rights reserved",
]
LINES += [f"line number {i}" for i in range(60)]


def make_random_rows(doc_ids):
    return [(i, "\n".join(random.Random(i).choices(LINES, k=i % 9))) for i in doc_ids]


def brute_force_line_dedup(rows):
    first_doc_id_by_line, results = {}, []
    for doc_id, text in sorted(rows, key=lambda row: row[0]):
        lines = (text or "").split("\n")
        retained_lines = []
        for line in lines:
            key = ascii_lower(line).strip(" \t\n\v\f\r")
            if len(key) < 10 or first_doc_id_by_line.setdefault(key, doc_id) == doc_id:
                retained_lines.append(line)
        results.append(
            (
                doc_id,
                text and "\n".join(retained_lines),
                len(lines),
                len(lines) - len(retained_lines),
            )
        )
    return results


@pytest.mark.parametrize("batches", [1, 5])
def test_dedup_matches_brute_force_regardless_of_batch_count(spark, batches):
    rows = [
        *make_random_rows([*range(-3, 50), 8]),
        *enumerate(EDGE_CASE_TEXTS * 2, 100),
    ]
    rows.append((200, "\n".join(f"line number {i % 30_000}" for i in range(60_000))))
    null_id_row = (None, "All rights reserved")
    deduped_df = drop_repeated_lines(
        make_documents(spark, [*reversed(rows), null_id_row]), batches=batches
    )
    assert collect_sorted_tuples(deduped_df) == [
        (*null_id_row, 1, 0),
        *brute_force_line_dedup(rows),
    ]


def test_incremental_dedup_drops_seen_lines_and_is_idempotent(spark, tmp_path, plan_of):
    batches = [make_random_rows(range(start, start + 6)) for start in range(0, 30, 6)]
    results_by_batch = {}
    for batch_id in (0, 1, 2, 1, 3, 4):
        run_store = LineRunStore(spark, str(tmp_path), buckets=3)
        results_by_batch[batch_id] = collect_sorted_tuples(
            drop_seen_lines(
                make_documents(spark, batches[batch_id]), run_store, batch_id
            )
        )
    assert sum(results_by_batch.values(), []) == brute_force_line_dedup(
        sum(batches, [])
    )

    assert run_store.runs_before(5) == [(0, 4), (2, 0)]
    compacted_hashes = [
        pq.read_table(f)["hash"].to_pylist() for f in tmp_path.glob("level-2/*/part*")
    ]
    assert len(compacted_hashes) == 3 and all(
        hashes == sorted(hashes) for hashes in compacted_hashes
    )

    lines_df = spark.createDataFrame([(b"1", 1)], "hash binary, doc_id long")
    plan_with_history, plan_without_history = (
        plan_of(run_store.unseen(batch, lines_df)) for batch in (5, 0)
    )
    assert plan_with_history.count("SortMergeJoin LeftAnti") == 2
    assert plan_with_history.count("Exchange") == plan_without_history.count("Exchange")
    with pytest.raises(ValueError, match="batch 6"):
        run_store.add(7, lines_df)


def test_handles_empty_input_and_conflicting_columns(spark):
    assert drop_repeated_lines(make_documents(spark, [])).collect() == []
    conflicting_df = with_conflicting_columns(
        make_documents(spark, make_random_rows(range(20)))
    )
    assert preserves_conflicting_columns(drop_repeated_lines(conflicting_df, batches=1))


def test_repeated_lines_report_matches_sql(spark, sample, corpus, tmp_path):
    edge_case_df = make_documents(spark, enumerate(EDGE_CASE_TEXTS, -20))
    docs_df = corpus("documents").select(edge_case_df.columns).union(edge_case_df)
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    expected = sample.sql(REPEATED_LINES, documents=docs_df)
    assert_same_rows(queries.repeated_lines(spark, str(tmp_path)), expected)
