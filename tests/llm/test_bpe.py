import base64
import hashlib
import random

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marketlens.llm import queries
from marketlens.llm.bpe import ByteBpe
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, generate_text
from tests.support import collect_sorted_tuples

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Synthetic fuzz input built from characters that exercise the split pattern's boundaries.
TEXT_FRAGMENTS = [
    *"aZsé語 1٣'.!\n\t\r",
    "  ",
    "'ll",
    "\u00a0",
    "\u3000",
    "\x1c",
    "\x85",
    "🙂",
    "the",
]
RANDOM_TEXTS = [
    "".join(random.Random(seed).choices(TEXT_FRAGMENTS, k=60)) for seed in range(300)
]
TEXTS = [*EDGE_CASE_TEXTS, *RANDOM_TEXTS, RANDOM_TEXTS[0], generate_text(1, 200_000)]


@pytest.fixture(scope="module")
def by_ranks(tokenizer_dir):
    lines = (tokenizer_dir / queries.MULTILINGUAL_VOCABULARY).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        "", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def english(spark):
    return queries.load_vocabulary(spark, queries.ENGLISH_VOCABULARY)


def test_rank_file_encoding_matches_tiktoken_and_round_trips(spark, by_ranks):
    tokenizer = queries.load_vocabulary(spark, queries.MULTILINGUAL_VOCABULARY)
    encoded_df = make_documents(spark, enumerate(TEXTS)).withColumn(
        "ids", tokenizer.encode("text")
    )
    rows = encoded_df.withColumn("back", tokenizer.decode("ids")).collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        assert row.ids == by_ranks.encode_ordinary(row.text or "")
        assert row.back == (row.text or "")


def test_ids_and_offsets_match_full_text_encoding(spark, english, tokenizer_dir):
    reference_tokenizer = Tokenizer.from_file(
        str(tokenizer_dir / queries.ENGLISH_VOCABULARY)
    )
    reference_tokenizer.encode_special_tokens, reference_tokenizer.post_processor = (
        True,
        None,
    )
    docs_df = make_documents(spark, enumerate(TEXTS[:-1]))
    for text, actual in docs_df.select(
        "text", english.encode_with_offsets("text")
    ).collect():
        expected = reference_tokenizer.encode(text or "", add_special_tokens=False)
        assert (actual.ids, list(zip(actual.starts, actual.ends))) == (
            expected.ids,
            expected.offsets,
        )


def test_decodes_multibyte_characters_split_across_tokens(spark, english):
    encoded_df = make_documents(spark, [(1, "a🦩")]).select(
        english.encode("text").alias("ids")
    )
    truncated_ids = F.slice("ids", 1, F.size("ids") - 1)
    tokens, truncated_text = encoded_df.select(
        english.decode_tokens("ids"), english.decode(truncated_ids)
    ).first()
    assert tokens == ["a", "", "", "🦩"]
    assert truncated_text == "a\ufffd"


def test_handles_null_ids_invalid_utf8_and_empty_input(spark, english):
    invalid_utf8 = F.unhex(F.lit("61ff62")).cast("string")
    encoded_df = spark.range(1).select(english.encode(invalid_utf8).alias("ids"))
    null_ids = F.lit(None).cast("array<int>")
    assert collect_sorted_tuples(
        encoded_df.select(english.decode("ids"), english.decode(null_ids))
    ) == [("a\ufffdb", "")]
    assert make_documents(spark, []).select(english.encode("text")).collect() == []


def test_rejects_non_byte_level_vocabulary(spark, tokenizer_dir):
    with pytest.raises(ValueError, match="byte-level"):
        ByteBpe.from_file(spark, str(tokenizer_dir / "word_bpe_49k.json"))


def test_round_trip_report_matches_tiktoken(spark, small, by_ranks):
    expected = []
    for row in small.read("documents").to_pylist():
        ids = np.array(by_ranks.encode_ordinary(row["text"]), "<u4")
        digests = (
            hashlib.sha256(data).hexdigest() for data in (ids, row["text"].encode())
        )
        expected.append((row["doc_id"], len(ids), *digests))
    assert collect_sorted_tuples(
        queries.token_round_trips(spark, small.folder)
    ) == sorted(expected)
