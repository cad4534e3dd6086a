"""Tests for chat template formatting. All chat turns in this module are synthetic."""

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from marketlens.llm.chat import ChatTemplate, format_conversations, formatted_text
from marketlens.llm.queries import conversation_digests
from tests.llm.corpus import EDGE_CASE_TEXTS, with_conflicting_columns
from tests.support import collect_sorted_tuples

BRACKET_TEMPLATE = ChatTemplate("[|start|]", "[|text|]", "[|end|]")


def make_turns_df(spark, rows):
    return spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )


def make_conversation_rows(conv_id, *roles):
    return [(conv_id, turn, role, f"text {turn}") for turn, role in enumerate(roles)]


def compute_expected_digests(rows):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append(
            (turn is not None, turn or 0, role or "", text or "")
        )
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        transcript_hash, loss_hash = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, loss_text)
        )
        yield conv_id, len(turns), transcript_hash, len(loss_text), loss_hash


def test_formats_segments_with_loss_mask(spark):
    rows = [(1, 1, "assistant", "a\\b</turn>"), (1, 0, "user", "hi")]
    (segments,) = (
        format_conversations(make_turns_df(spark, rows)).select("segments").first()
    )
    assert "".join(segment.text for segment in segments) == (
        "<turn>user<says>hi</turn>\n<turn>assistant<says>a\\\\b<\\/turn></turn>\n"
    )
    assert [segment.text for segment in segments if segment.loss] == ["a\\\\b<\\/turn>"]
    closing_loss_row = format_conversations(
        make_turns_df(spark, rows), ChatTemplate(learn_closing=True)
    ).first()
    assert [segment.text for segment in closing_loss_row.segments if segment.loss][
        1:
    ] == ["</turn>"]


@pytest.mark.parametrize("turns_per_part", [1, 3, 512])
def test_turn_order_is_validated_across_parts(spark, turns_per_part):
    rows = [
        *make_conversation_rows(
            1, "system", "user", "assistant", "tool", "assistant", "user"
        ),
        *make_conversation_rows(2, "assistant", "user"),
        *make_conversation_rows(3, "user", "assistant", "user", "user", "system"),
        *make_conversation_rows(4, "user", None),
        *make_conversation_rows(None, "user", "assistant"),
        (5, None, "user", "first"),
        (5, 90_000, "assistant", "after a gap"),
    ]
    parts_df = format_conversations(
        make_turns_df(spark, rows), turns_per_part=turns_per_part
    )
    violation_counts_df = parts_df.groupBy("conv_id").agg(F.sum("n_out_of_order"))
    assert collect_sorted_tuples(violation_counts_df) == [
        (None, 0),
        (1, 0),
        (2, 1),
        (3, 2),
        (4, 1),
        (5, 0),
    ]


@pytest.mark.parametrize("template", [ChatTemplate(), BRACKET_TEMPLATE])
def test_escaping_prevents_marker_injection_and_round_trips(spark, template):
    fragments = [
        template.opening,
        template.divider,
        template.closing,
        "turn>",
        "|end|]",
        *"\\<[\n$1",
    ]
    texts = [
        "".join(random.Random(seed).choices(fragments, k=seed % 9))
        for seed in range(200)
    ]
    roles = ["user", "assistant", "assistant", None, template.divider + "\\"]
    texts += EDGE_CASE_TEXTS
    rows = [
        (n % 7 or None, n // 20 or None, roles[n % 5], text)
        for n, text in enumerate(texts)
    ]
    rows += rows[:3]
    turns_df = with_conflicting_columns(make_turns_df(spark, rows))
    texts = (
        format_conversations(turns_df, template)
        .select(formatted_text("segments"))
        .collect()
    )
    for marker in fragments[:3]:
        assert sum(text.count(marker) for (text,) in texts) == len(rows)
    actual = conversation_digests(turns_df, template).collect()
    assert {row[:5] for row in actual} == set(compute_expected_digests(rows))


def test_splits_long_conversation_into_bounded_parts(spark):
    rows = (
        make_conversation_rows(1, *["user", "assistant"] * 3_000)
        + [(2, 0, "user", "tie")] * 1_000
    )
    part_sizes_df = format_conversations(make_turns_df(spark, rows)).select(
        F.size("segments") / 4
    )
    assert max(collect_sorted_tuples(part_sizes_df)) == (512,)
    actual = collect_sorted_tuples(conversation_digests(make_turns_df(spark, rows)))
    assert [row[:5] for row in actual] == list(compute_expected_digests(rows))


def test_is_whole_is_true_only_for_single_part_conversations(spark):
    rows = [
        *make_conversation_rows(1, "user", "assistant"),
        *make_conversation_rows(2, "user", "assistant", "user"),
        *make_conversation_rows(3, "user") * 3,
        (4, None, "user", "no number"),
        (4, 0, "assistant", "numbered"),
        (None, 77, "user", "alone"),
    ]
    parts_df = format_conversations(make_turns_df(spark, rows), turns_per_part=2)
    assert collect_sorted_tuples(parts_df.groupBy("conv_id", "is_whole").count()) == [
        (None, True, 1),
        (1, True, 1),
        (2, False, 2),
        (3, False, 2),
        (4, False, 2),
    ]


def test_edge_case_texts_round_trip_in_single_part_conversations(spark):
    rows = [
        (n, 0, "assistant", text)
        for n, text in enumerate([*EDGE_CASE_TEXTS, "100%s %n"])
    ]
    actual = conversation_digests(make_turns_df(spark, rows)).collect()
    assert {row[:5] for row in actual} == set(compute_expected_digests(rows))


def test_sample_and_empty_input_round_trip(corpus):
    turns_df = corpus("conversations")
    actual = conversation_digests(turns_df).collect()
    assert {row[:5] for row in actual} == set(
        compute_expected_digests(turns_df.collect())
    )
    assert conversation_digests(turns_df.limit(0)).collect() == []


@pytest.mark.parametrize("markers", ["### <b> <c>", "<a <a> <c>", "< [b] [c]"])
def test_rejects_markers_that_cannot_be_escaped(markers):
    with pytest.raises(ValueError, match="marker"):
        ChatTemplate(*markers.split())
