import io
import json
import zlib

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marketlens.llm import queries
from marketlens.llm.planes import PlaneLayout, PlaneReader, PlaneWriter
from marketlens.llm.token_files import read_corpus, write_corpus
from tests.llm.corpus import make_documents, with_conflicting_columns
from tests.support import settings, collect_sorted_tuples


def write_test_file(batches, layout):
    file = io.BytesIO()
    writer = PlaneWriter(file, layout)
    for batch in batches:
        writer.append(np.array(batch, np.int64))
    writer.finish()
    return file


@pytest.fixture
def numbers():
    """Return a stub encoder that parses each text as a JSON list of token IDs."""
    ids_type = pa.list_(pa.int32())
    return lambda texts: pa.array(
        [json.loads(t or "[]") for t in texts.to_pylist()], ids_type
    )


@given(
    st.lists(st.lists(st.integers(0, 2**32 - 1))),
    st.builds(PlaneLayout, st.integers(1, 20), st.sampled_from([1, 8])),
    st.data(),
)
def test_any_token_range_round_trips(batches, layout, data):
    ids = sum(batches, [])
    start = data.draw(st.integers(0, len(ids)))
    count = data.draw(st.integers(0, len(ids) - start))
    reader = PlaneReader(write_test_file(batches, layout))
    assert reader.read(start, count).tolist() == ids[start : start + count]


@pytest.mark.parametrize("plane_bits", [1, 8])
def test_unused_high_bits_add_negligible_storage_overhead(plane_bits):
    ids = np.random.default_rng(0).integers(0, 2**16, 200_000)
    assert len(
        write_test_file([ids], PlaneLayout(plane_bits=plane_bits)).getvalue()
    ) < 2.03 * len(ids)


def test_detects_truncated_and_corrupted_files():
    data = bytearray(write_test_file([range(1000)], PlaneLayout()).getvalue())
    with pytest.raises(ValueError, match="complete"):
        PlaneReader(io.BytesIO(data[:-1]))
    data[40] ^= 1
    with pytest.raises(zstandard.ZstdError):
        PlaneReader(io.BytesIO(data)).read(0, 1000)


def test_documents_are_ordered_and_contiguous_across_shards(spark, tmp_path, numbers):
    ids_by_doc = {doc_id: list(range(1, doc_id % 9)) for doc_id in range(-5, 200)}
    ids_by_doc[77] = list(range(300_000))
    sorted_docs = [
        (None, [5]),
        *sorted([*ids_by_doc.items(), (3, ids_by_doc[3])]),
        (500, []),
    ]
    rows = [
        (doc_id, str(ids) if doc_id != 500 else None)
        for doc_id, ids in reversed(sorted_docs)
    ]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        documents_df = with_conflicting_columns(make_documents(spark, rows))
        write_corpus(
            documents_df,
            numbers,
            str(tmp_path),
            end_id=9,
            layout=PlaneLayout(block_ids=64),
        )
    assert len(list(tmp_path.glob("shards/*.ids"))) > 4
    (tmp_path / "shards" / "00000001-lost-attempt.ids").write_bytes(b"half a file")

    actual = read_corpus(spark, str(tmp_path)).orderBy("start").collect()
    assert [(row.doc_id, row.ids) for row in actual] == [
        (i, [*ids, 9]) for i, ids in sorted_docs
    ]
    assert [row.start for row in actual] == [
        0,
        *np.cumsum([row.n_tokens for row in actual])[:-1],
    ]
    assert read_corpus(spark, str(tmp_path), F.col("doc_id") == 4).first().ids == [
        1,
        2,
        3,
        9,
    ]
    binary_rows = (
        read_corpus(spark, str(tmp_path), as_bytes=True).orderBy("start").collect()
    )
    assert [np.frombuffer(row.ids, "<u4").tolist() for row in binary_rows] == [
        row.ids for row in actual
    ]
    with pytest.raises(FileExistsError):
        write_corpus(documents_df, numbers, str(tmp_path))


def test_empty_input_produces_empty_corpus(spark, tmp_path, numbers):
    write_corpus(make_documents(spark, []), numbers, str(tmp_path))
    assert read_corpus(spark, str(tmp_path)).collect() == []


def test_token_file_report_matches_reference_tokenizer(spark, small, tokenizer_dir):
    tokenizer = Tokenizer.from_file(str(tokenizer_dir / queries.ENGLISH_VOCABULARY))
    expected, start = [], 0
    for row in small.read("documents").sort_by("doc_id").to_pylist():
        ids = np.array(
            [*tokenizer.encode(row["text"], add_special_tokens=False).ids, 0], "<u4"
        )
        expected.append((row["doc_id"], start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert (
        collect_sorted_tuples(queries.token_file_contents(spark, small.folder))
        == expected
    )
