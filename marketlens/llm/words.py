"""Vectorized word splitting for batches of texts.

Only ASCII bytes are used as separators, since they never occur inside a multi-byte UTF-8 sequence.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from marketlens.llm.batches import to_binary_array, lengths_to_offsets

WHITE_SPACE = b" \t\n\v\f\r"
ASCII_NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())


def byte_membership_mask(data: bytes, members: bytes) -> np.ndarray:
    """Return a boolean mask marking the bytes of `data` that are in `members`."""
    lookup_table = np.zeros(256, bool)
    lookup_table[list(members)] = True
    return np.frombuffer(data.translate(lookup_table.tobytes()), bool)


@dataclass(frozen=True)
class WordBatch:
    """The words in a batch of texts, in order.

    `starts` and `ends` are byte offsets into the batch. The words of text `i` are at indices
    `offsets[i]:offsets[i + 1]`.
    """

    spellings: pa.Array
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def remaining(self) -> np.ndarray:
        """The number of words from each word to the end of its text, inclusive."""
        return np.repeat(self.offsets[1:], self.counts) - np.arange(len(self.starts))


def split_words(data: bytes, text_offsets: np.ndarray, separators: bytes) -> WordBatch:
    """Split `data` into non-empty words at separator bytes and text boundaries."""
    in_word = ~byte_membership_mask(data, separators)
    word_before = np.append(False, in_word)
    word_after = np.append(in_word, False)
    is_boundary = word_before ^ word_after
    is_boundary[text_offsets] = True
    starts = np.flatnonzero(is_boundary & word_after)
    ends = np.flatnonzero(is_boundary & word_before)
    words = to_binary_array(
        data.translate(None, separators), lengths_to_offsets(ends - starts)
    )
    return WordBatch(words, starts, ends, np.searchsorted(starts, text_offsets))
