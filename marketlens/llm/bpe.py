"""Byte-level BPE: encode text to token ids and offsets, and decode ids back to text.

The `tokenizers` library handles pre-tokenization and merges. Its vocabularies map every byte to a
printable character, and decoding reverses that mapping.
"""

import base64
import codecs
import json
from collections.abc import Callable, Sequence
from functools import partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from marketlens.functions.columns import ColumnOrName
from marketlens.llm.batches import (
    make_arrow_udf,
    to_binary_array,
    to_list_array,
    flatten_lists,
    lengths_to_offsets,
    to_struct_array,
    flatten_texts,
)
from marketlens.llm.words import byte_membership_mask

# Limits the vocabulary broadcast to about 50 MB.
MAX_VOCABULARY_SIZE = 1_000_000

# Per-worker size limit for the cache of encoded pieces; about a million words.
_MAX_CACHE_BYTES = 40 * 2**20
_PIECES_PER_CALL = 5_000

_ASCII_LETTERS = bytes(code for code in range(128) if chr(code).isalpha())
_OTHER_ASCII = bytes(code for code in range(128) if not chr(code).isalpha())
# The UTF-8 encoding of every whitespace character starts with one of these bytes.
_WHITESPACE_LEAD_BYTES = bytes([*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])


def bytes_to_unicode() -> list[str]:
    """Map each byte to a character: itself if visible, else the next unused one from U+0100."""
    substitutes = map(chr, range(256, 512))
    characters = map(chr, range(256))
    return [
        char if char.isprintable() and char != " " else next(substitutes)
        for char in characters
    ]


def tokenizer_from_ranks(path: str) -> Tokenizer:
    """Build a tokenizer from a rank file with one base64-encoded token and its rank per line.

    Any adjacent pair that forms a token can merge, lowest rank first, and a piece already in the
    vocabulary is never split. Text is pre-tokenized with the standard byte-level split pattern.
    """
    byte_encoder = dict(enumerate(bytes_to_unicode()))
    ranks = {
        base64.b64decode(token).decode("latin-1").translate(byte_encoder): int(rank)
        for token, rank in map(
            bytes.split, filter(None, Path(path).read_bytes().splitlines())
        )
    }
    merges = [
        (token[:i], token[i:])
        for token in sorted(ranks, key=ranks.get)
        for i in range(1, len(token))
        if token[:i] in ranks and token[i:] in ranks
    ]
    tokenizer = Tokenizer(models.BPE(ranks, merges, ignore_merges=True))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    return tokenizer


class ByteBpe:
    """Column functions for encoding and decoding with a byte-level BPE vocabulary.

    Null texts and id lists are treated as empty. Special token strings are encoded as ordinary
    text to prevent special token injection. Invalid UTF-8 bytes are encoded as U+FFFD.
    """

    def __init__(self, spark: SparkSession, tokenizer: Tokenizer) -> None:
        config_json = tokenizer.to_str()
        _require_plain_byte_level(json.loads(config_json))
        if tokenizer.get_vocab_size() > MAX_VOCABULARY_SIZE:
            raise ValueError(
                f"a vocabulary may have {MAX_VOCABULARY_SIZE} tokens at most"
            )
        base_tokenizer = Tokenizer(tokenizer.model)
        base_tokenizer.pre_tokenizer = tokenizer.pre_tokenizer
        broadcast = spark.sparkContext.broadcast
        self._token_bytes = broadcast(_token_bytes(tokenizer))
        self._encoder = _Encoder(
            broadcast(base_tokenizer), self._token_bytes, broadcast({})
        )

    @classmethod
    def from_file(cls, spark: SparkSession, path: str) -> "ByteBpe":
        """Load a tokenizer `.json` file or a rank file. Only the driver needs access to it."""
        loader = Tokenizer.from_file if path.endswith(".json") else tokenizer_from_ranks
        return cls(spark, loader(path))

    def encode(self, text: ColumnOrName) -> Column:
        """Encode the full text as an array of token ids."""
        return make_arrow_udf(self._encoder.ids, "array<int>")(F.make_valid_utf8(text))

    @property
    def encode_batch(self) -> Callable[[pa.Array], pa.Array]:
        """The equivalent of `encode` for an Arrow batch of valid UTF-8 texts."""
        return self._encoder.ids

    def encode_with_offsets(self, text: ColumnOrName) -> Column:
        """Return a struct of token `ids` and their code point offsets, `starts` and `ends`.

        A character split across tokens is included in the span of each of those tokens.
        """
        return_type = "struct<ids: array<int>, starts: array<int>, ends: array<int>>"
        return make_arrow_udf(self._encoder.ids_and_offsets, return_type)(
            F.make_valid_utf8(text)
        )

    def decode_bytes(self, ids: ColumnOrName) -> Column:
        """Decode token ids to their exact bytes. An out-of-vocabulary id raises an error."""
        return make_arrow_udf(partial(_decode_token_ids, self._token_bytes), "binary")(
            ids
        )

    def decode(self, ids: ColumnOrName) -> Column:
        """Decode token ids to text. Incomplete UTF-8 sequences are replaced with U+FFFD."""
        return F.make_valid_utf8(self.decode_bytes(ids).cast("string"))

    def decode_tokens(self, ids: ColumnOrName) -> Column:
        """Decode to one string per token. A split character goes to the token that completes it."""
        token_bytes = self._token_bytes

        def decode_batch(lists: pa.Array) -> pa.Array:
            values, offsets = flatten_lists(lists)
            decoder = codecs.getincrementaldecoder("utf-8")("replace")
            is_last = np.isin(np.arange(len(values)), offsets - 1).tolist()
            texts = map(
                decoder.decode, token_bytes.value.take(values).to_pylist(), is_last
            )
            return to_list_array(pa.array(list(texts), pa.string()), offsets)

        return make_arrow_udf(decode_batch, "array<string>")(ids)

    def round_trip(self, text: ColumnOrName) -> Column:
        """Return a struct of token `ids`, their `little_endian` form and the `decoded` bytes.

        `little_endian` packs the ids as unsigned 32-bit integers. This runs in one Python worker,
        whereas nesting the separate UDFs would need two.
        """
        encode = self._encoder.ids
        token_bytes = self._token_bytes

        def round_trip_batch(texts: pa.Array) -> pa.Array:
            ids = encode(texts)
            decoded = _decode_token_ids(token_bytes, ids)
            return to_struct_array(
                ids=ids, little_endian=_to_little_endian(ids), decoded=decoded
            )

        return_type = "struct<ids: array<int>, little_endian: binary, decoded: binary>"
        return make_arrow_udf(round_trip_batch, return_type)(F.make_valid_utf8(text))


def _to_little_endian(lists: pa.Array) -> pa.Array:
    values, offsets = flatten_lists(lists)
    return to_binary_array(values.astype("<u4"), 4 * offsets).cast(pa.binary())


def _decode_token_ids(token_bytes: Broadcast, lists: pa.Array) -> pa.Array:
    values, offsets = flatten_lists(lists)
    data, token_offsets = flatten_texts(token_bytes.value.take(values))
    return to_binary_array(data, token_offsets[offsets]).cast(pa.binary())


def _require_plain_byte_level(config: dict) -> None:
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    if (
        model["type"] != "BPE"
        or model["dropout"]
        or not model["vocab"].keys() >= set(bytes_to_unicode())
        or config["normalizer"]
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer["use_regex"]
        or not all(token["special"] for token in config["added_tokens"])
    ):
        raise ValueError(
            "expected a byte-level BPE that splits as usual and changes no text"
        )


def _token_bytes(tokenizer: Tokenizer) -> pa.Array:
    """Return the bytes of each token, indexed by token id."""
    byte_decoder = {ord(char): byte for byte, char in enumerate(bytes_to_unicode())}
    bytes_by_id = {
        token_id: token.translate(byte_decoder).encode("latin-1")
        for token, token_id in tokenizer.get_vocab(with_added_tokens=False).items()
    }
    for token_id, special_token in tokenizer.get_added_tokens_decoder().items():
        bytes_by_id[token_id] = special_token.content.encode()
    return pa.array(
        [bytes_by_id.get(token_id, b"") for token_id in range(max(bytes_by_id) + 1)],
        pa.large_binary(),
    )


def _find_leading_spaces(data: bytes) -> np.ndarray:
    """Return a mask of the offsets where a space is followed by a visible character."""
    mask = np.zeros(len(data) + 1, bool)
    mask[:-2] = (
        byte_membership_mask(data, b" ")[:-1]
        & ~byte_membership_mask(data, _WHITESPACE_LEAD_BYTES)[1:]
    )
    return mask


def _piece_offsets(data: bytes, text_offsets: np.ndarray) -> np.ndarray:
    """Return offsets where the pre-tokenizer always splits, regardless of context.

    It splits between an ASCII letter and a following ASCII non-letter, and before a space followed
    by a visible character. The pieces between these offsets can be encoded independently.
    """
    is_boundary = _find_leading_spaces(data)
    is_boundary[1:-1] |= (
        byte_membership_mask(data, _ASCII_LETTERS)[:-1]
        & byte_membership_mask(data, _OTHER_ASCII)[1:]
    )
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


class _Encoder:
    """Encodes batches of texts. Words repeat, so each distinct piece is encoded once and cached.

    A worker process reuses its copy of a broadcast variable, so `cache` persists across tasks.
    """

    def __init__(
        self, tokenizer: Broadcast, token_bytes: Broadcast, cache: Broadcast
    ) -> None:
        self._tokenizer = tokenizer
        self._token_bytes = token_bytes
        self._memory = cache

    def ids(self, texts: pa.Array) -> pa.Array:
        data, text_offsets = flatten_texts(texts)
        piece_offsets = _piece_offsets(data, text_offsets)
        pieces = to_binary_array(data, piece_offsets).dictionary_encode()
        ids, id_offsets = flatten_lists(
            self._recall(pieces.dictionary).take(pieces.indices)
        )
        return to_list_array(
            ids, id_offsets[np.searchsorted(piece_offsets, text_offsets)]
        )

    def ids_and_offsets(self, texts: pa.Array) -> pa.Array:
        lists = self.ids(texts)
        ids, id_offsets = flatten_lists(lists)
        data, text_offsets = flatten_texts(texts)
        cumulative_chars = lengths_to_offsets(
            ~byte_membership_mask(data, bytes(range(0x80, 0xC0)))
        )
        text_starts = np.repeat(
            cumulative_chars[text_offsets[:-1]], np.diff(id_offsets)
        )
        token_offsets = self._byte_offsets(ids)
        starts = cumulative_chars[token_offsets[:-1] + 1] - 1 - text_starts
        ends = cumulative_chars[token_offsets[1:]] - text_starts
        return to_struct_array(
            ids=lists,
            starts=to_list_array(starts.astype(np.int32), id_offsets),
            ends=to_list_array(ends.astype(np.int32), id_offsets),
        )

    def _recall(self, pieces: pa.Array) -> pa.Array:
        """Look up token ids for distinct pieces in the worker's cache, encoding any cache misses."""
        cache = self._memory.value
        cached_pieces = cache.get("pieces", pa.array([], pa.large_binary()))
        ids = cache.get("ids", pa.array([], pa.list_(pa.int32())))
        if cached_pieces.nbytes + ids.nbytes > _MAX_CACHE_BYTES:
            # Evict the newer half of the cache, since frequent words tend to be cached first.
            cached_pieces = cached_pieces[: len(cached_pieces) // 2]
            ids = ids[: len(ids) // 2]

        # Build the hash table on the batch, which is smaller than the cache.
        batch_indices = pc.index_in(cached_pieces, pieces).fill_null(-1).to_numpy()
        cache_indices = np.full(len(pieces), -1)
        cache_indices[batch_indices[batch_indices >= 0]] = np.flatnonzero(
            batch_indices >= 0
        )
        misses = pieces.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(cached_pieces) + np.arange(len(misses))
        chunk_bounds = pairwise([*range(0, len(misses), _PIECES_PER_CALL), len(misses)])
        ids = pa.concat_arrays(
            [ids, *(self._encode(misses[start:end]) for start, end in chunk_bounds)]
        )
        cache.update(pieces=pa.concat_arrays([cached_pieces, misses]), ids=ids)
        return ids.take(cache_indices)

    def _encode(self, pieces: pa.Array) -> pa.Array:
        """Encode pieces, concatenating those the tokenizer will re-split to reduce per-string overhead."""
        data, offsets = flatten_texts(pieces)
        can_concat = (
            _find_leading_spaces(data)[offsets]
            & (np.diff(offsets, append=0) > 1)
            & (offsets > 0)
        )
        strings = (
            to_binary_array(data, offsets[~can_concat])
            .cast(pa.large_string())
            .to_pylist()
        )
        (encoding,) = self._tokenizer.value.encode_batch_fast(
            [strings], is_pretokenized=True, add_special_tokens=False
        )
        ids = np.array(encoding.ids, np.int32)
        return to_list_array(ids, np.searchsorted(self._byte_offsets(ids), offsets))

    def _byte_offsets(self, ids: Sequence[int]) -> np.ndarray:
        return lengths_to_offsets(
            pc.binary_length(self._token_bytes.value).to_numpy()[ids]
        )
