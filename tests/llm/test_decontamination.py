import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from marketlens.llm import decontamination, queries
from marketlens.llm.automaton import SuffixAutomaton
from marketlens.llm.decontamination import LeakSettings, find_leaks, remove_leaks
from marketlens.llm.queries_sql import BENCHMARK_LEAKS
from marketlens.session import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    make_documents,
    preserves_conflicting_columns,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_sorted_tuples

QUESTION = "What is the boiling point of water at sea level in degrees Celsius?"


def items(spark, rows):
    return spark.createDataFrame(rows, "item_id long, text string")


def tokenize_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def brute_force_contamination(text, item_rows, limits):
    words = tokenize_words(text)
    hit_positions = set()
    matched_item_ids = set()
    for item_id, item in item_rows:
        item = tokenize_words(item)
        ngram_size = limits.window(len(item))
        ngrams = {
            tuple(item[i : i + ngram_size]) for i in range(len(item) - ngram_size + 1)
        } - {()}
        for start in range(len(words) - ngram_size + 1):
            if tuple(words[start : start + ngram_size]) in ngrams:
                hit_positions.update(range(start, start + ngram_size))
                matched_item_ids.add(item_id)
    return len(words), len(hit_positions), sorted(map(str, matched_item_ids - {None}))


@given(
    st.lists(st.lists(st.integers(0, 2), max_size=9), max_size=4),
    st.lists(st.integers(0, 3)),
)
def test_automaton_tracks_longest_match(sequences, stream):
    substrings = {
        tuple(s[a:b]) for s in sequences for b in range(len(s) + 1) for a in range(b)
    }
    expected = {
        end: length
        for end in range(len(stream) + 1)
        for length in range(1, end + 1)
        if tuple(stream[end - length : end]) in substrings
    }
    automaton = SuffixAutomaton(sequences, [1] * len(sequences))
    assert {end: length for end, length, _ in automaton.matches(stream)} == expected


@pytest.mark.parametrize(
    "limits", [LeakSettings(), LeakSettings(4, 0.5), LeakSettings(automaton_bytes=150)]
)
def test_leaks_match_brute_force(spark, limits):
    item_rows = [(i, generate_text(i, i, vocabulary=3)) for i in range(3, 14)]
    item_rows += [
        (20, None),
        (21, "?!"),
        (None, "TWO, words"),
        (22, "straße"),
        (22, "straße"),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(seed, 40, vocabulary=3) for seed in range(20)),
    ]
    texts.append(generate_text(1, 30_000, vocabulary=4))
    rows = [
        *enumerate(texts),
        (5, texts[5]),
        (5, texts[-3]),
        (None, texts[-2]),
        (None, texts[-4]),
    ]
    actual = find_leaks(
        make_documents(spark, rows), items(spark, item_rows), limits
    ).collect()
    assert len(actual) == len(rows)
    for row in actual:
        assert (row.n_words, row.n_hit, row.item_ids) == brute_force_contamination(
            row.text, item_rows, limits
        )


@pytest.mark.parametrize("limits", [LeakSettings(), LeakSettings(automaton_bytes=70)])
def test_removes_contaminated_spans_and_preserves_clean_rows(spark, limits):
    prefix = generate_text(1, 20) + " é"
    suffix = generate_text(2, 20)
    rows = [
        (1, f"{prefix} {QUESTION.upper()} {suffix} name a noble gas"),
        (2, QUESTION),
        (3, f"{prefix} What is the boiling point of water {suffix}"),
        (4, None),
        (5, ""),
        (6, f"{prefix} {suffix} {QUESTION[:35]} {QUESTION} {QUESTION[35:]}"),
    ]
    benchmark_df = items(spark, [(1, QUESTION), (2, "Name a noble gas.")])
    clean_df = remove_leaks(make_documents(spark, rows), benchmark_df, limits)
    assert collect_sorted_tuples(clean_df) == [(1, f"{prefix} ? {suffix} "), *rows[2:5]]


def test_additional_passes_materialize_only_matches(spark, monkeypatch):
    materialized_dfs = []

    def materialize_spy(df):
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr(decontamination, "materialize", materialize_spy)
    item_rows = [(item_id, generate_text(-item_id, 12)) for item_id in range(1, 5)]
    rows = [(doc_id, generate_text(doc_id, 30)) for doc_id in range(10, 200)]
    rows.append((0, " and ".join(text for _, text in item_rows)))
    leaks_df = find_leaks(
        make_documents(spark, rows),
        items(spark, item_rows),
        LeakSettings(automaton_bytes=80),
    )
    assert collect_sorted_tuples(leaks_df.filter("n_hit > 0"), "doc_id", "n_hit") == [
        (0, 48)
    ]
    assert [df.count() for df in materialized_dfs] == [1, 1, 1]
    assert not any({"text", "row"} & set(df.columns) for df in materialized_dfs)


@pytest.mark.parametrize("limits", [LeakSettings(), LeakSettings(automaton_bytes=70)])
def test_handles_empty_input_and_conflicting_columns(spark, limits):
    docs_df = make_documents(spark, [(1, "a clean text")])
    benchmark_df = items(spark, [(1, QUESTION), (2, "Name a noble gas.")])
    assert remove_leaks(docs_df.limit(0), benchmark_df, limits).count() == 0
    assert collect_sorted_tuples(
        find_leaks(docs_df, benchmark_df.limit(0), limits), "n_words", "n_hit"
    ) == [(3, 0)]
    conflicting_df = with_conflicting_columns(docs_df)
    assert preserves_conflicting_columns(
        remove_leaks(conflicting_df, with_conflicting_columns(benchmark_df), limits)
    )


def test_leak_report_matches_sql(spark, sample):
    tables = {name: sample.read(name) for name in ("documents", "benchmark")}
    expected = sample.sql(BENCHMARK_LEAKS, **tables)
    assert any(expected["contaminated"].to_pylist())
    assert_same_rows(queries.benchmark_leaks(spark, sample.folder), expected)
