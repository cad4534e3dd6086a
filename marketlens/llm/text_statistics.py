"""Text statistics used by the quality rules."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from marketlens.functions.columns import ColumnOrName
from marketlens.llm.batches import (
    make_arrow_udf,
    offsets_to_segment_ids,
    to_struct_array,
    segment_sums,
    flatten_texts,
)
from marketlens.llm.words import (
    WHITE_SPACE,
    WordBatch,
    byte_membership_mask,
    split_words,
)

REPEAT_WINDOW = 3

_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
_CHARACTER_CLASSES = {
    "n_symbols": b"#*$%&|<>",
    "n_exclamations": b"!?",
    "n_capitals": string.ascii_uppercase.encode(),
    "n_digits": string.digits.encode(),
}
STATISTICS = (
    "n_words",
    "word_chars",
    *_CHARACTER_CLASSES,
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)


def text_statistics(text: ColumnOrName) -> Column:
    """Return a struct of `STATISTICS` for the whole text. All fields are zero for null input.

    Words are split on ASCII whitespace, and `word_chars` counts their code points. `n_lines` counts
    non-blank lines, and `n_dup_lines` counts those that duplicate an earlier line.
    `n_repeat_words` counts the words covered by any trigram that occurs more than once in the text.
    """
    fields = ", ".join(f"{name}: long" for name in STATISTICS)
    return make_arrow_udf(_compute_statistics, f"struct<{fields}>")(text)


def _compute_statistics(texts: pa.Array) -> pa.Array:
    data, offsets = flatten_texts(texts)
    words = split_words(data, offsets, WHITE_SPACE)

    def count_bytes(byte_set: bytes) -> np.ndarray:
        return np.diff(
            np.searchsorted(
                np.flatnonzero(byte_membership_mask(data, byte_set)), offsets
            )
        )

    n_lines, n_dup_lines = _count_lines(texts)
    return to_struct_array(
        n_words=words.counts,
        word_chars=np.diff(offsets) - count_bytes(WHITE_SPACE + _CONTINUATION_BYTES),
        **{
            name: count_bytes(byte_set) for name, byte_set in _CHARACTER_CLASSES.items()
        },
        n_lines=n_lines,
        n_dup_lines=n_dup_lines,
        n_repeat_words=_count_repeated_words(words),
    )


def _dictionary_encode(values: pa.Array | np.ndarray) -> np.ndarray:
    """Map values to dense integer codes, where equal values share a code."""
    return pc.dictionary_encode(values).indices.to_numpy().astype(np.int64)


def _dictionary_encode_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return _dictionary_encode(first << 32 | second)


def _count_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    line_lists = pc.split_pattern(texts.fill_null(""), "\n")
    lines = line_lists.flatten()
    is_nonblank = pc.binary_length(pc.ascii_trim_whitespace(lines)).to_numpy() > 0
    text_ids = offsets_to_segment_ids(np.asarray(line_lists.offsets))[is_nonblank]
    line_codes = _dictionary_encode_pairs(
        text_ids, _dictionary_encode(lines)[is_nonblank]
    )
    first_indices = np.unique(line_codes, return_index=True)[1]
    n_lines = np.bincount(text_ids, minlength=len(texts))
    return n_lines, n_lines - np.bincount(text_ids[first_indices], minlength=len(texts))


def _count_repeated_words(words: WordBatch) -> np.ndarray:
    word_codes = _dictionary_encode(words.spellings)
    starts = np.flatnonzero(words.remaining >= REPEAT_WINDOW)
    prefix_codes = offsets_to_segment_ids(words.offsets)[starts]
    # An n-gram can only repeat if its prefix does, so each step prunes the candidates.
    for position in range(REPEAT_WINDOW):
        prefix_codes = _dictionary_encode_pairs(
            prefix_codes, word_codes[starts + position]
        )
        is_repeated = np.bincount(prefix_codes)[prefix_codes] > 1
        starts = starts[is_repeated]
        prefix_codes = prefix_codes[is_repeated]
    in_repeated_ngram = np.zeros(len(word_codes), bool)
    in_repeated_ngram[starts[:, None] + np.arange(REPEAT_WINDOW)] = True
    return segment_sums(in_repeated_ngram, words.offsets)
