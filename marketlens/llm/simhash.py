"""Near-duplicate document detection using SimHash and a meet-in-the-middle search.

Two fingerprints are within Hamming distance `r` only if some value is within `ceil(r / 2)` of both.
Each distinct fingerprint therefore emits every variant within that radius, and shuffling by variant
co-locates every close pair. Fingerprints are deduplicated first, so the number of rows per variant
is bounded by the size of the Hamming ball, regardless of data skew.
"""

from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.arrays import complex_literal
from marketlens.functions.columns import ColumnOrName
from marketlens.llm.batches import make_arrow_udf, offsets_to_segment_ids, flatten_texts
from marketlens.llm.components import connected_components
from marketlens.llm.joins import pack_rows, salted_left_join, unpack_rows
from marketlens.llm.words import WHITE_SPACE, split_words
from marketlens.session import materialize

BITS = 64
HASH_SEED = 42
# Each fingerprint emits 65 variants up to distance 2 and 2,081 up to 4. Distance 5 needs 43,745.
MAX_DISTANCE = 4


def fingerprint(text: ColumnOrName, shingle_words: int = 3) -> Column:
    """Compute the text's SimHash as a signed long: the bitwise majority of its shingles' XXH64.

    Words are split on ASCII whitespace, with A-Z lowercased. A shingle is `shingle_words`
    consecutive words joined by spaces, weighted by its frequency. Shorter texts produce a single
    shingle. Null texts and texts with no words have a fingerprint of zero.
    """
    return make_arrow_udf(
        lambda texts: _compute_fingerprints(texts, shingle_words), "long"
    )(text)


def near_duplicate_groups(
    documents_df: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id` for each row.

    Documents are connected if their fingerprints differ in at most `max_distance` bits, and
    `component_id` is the minimum id in the connected component. Texts with no words are all
    connected. Duplicate rows are preserved. Rows with a null id have no edges and a null component.
    """
    fingerprints_df = materialize(
        documents_df.select(
            "doc_id", fingerprint("text", shingle_words).alias("fingerprint")
        )
    )
    has_id = F.col("doc_id").isNotNull()
    nodes_df = (
        fingerprints_df.filter(has_id)
        .groupBy("fingerprint")
        .agg(F.min("doc_id").alias("node"))
    )
    roots_df = connected_components(find_near_duplicate_edges(nodes_df, max_distance))
    components_df = nodes_df.join(roots_df, "node", "left").select(
        "fingerprint", F.coalesce("root", "node").alias("component_id")
    )
    return salted_left_join(
        fingerprints_df, components_df, ["fingerprint"], "doc_id"
    ).select(
        "doc_id",
        "fingerprint",
        F.when(has_id, F.col("component_id")).alias("component_id"),
    )


def drop_near_duplicates(
    documents_df: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep one copy of the lowest-id document in each group, plus rows with a null id."""
    groups_df = near_duplicate_groups(documents_df, shingle_words, max_distance)
    duplicates_df = groups_df.filter(F.col("doc_id") != F.col("component_id")).select(
        "doc_id"
    )
    retained_df = pack_rows(
        documents_df, "doc_id", F.xxhash64("text").alias("text_hash")
    ).join(duplicates_df, "doc_id", "left_anti")
    return unpack_rows(retained_df.dropDuplicates(["doc_id", "text_hash"]))


def find_near_duplicate_edges(nodes_df: DataFrame, max_distance: int) -> DataFrame:
    """Return edges connecting all near-duplicates, given rows of `node` and unique `fingerprint`.

    Within a variant, each fingerprint is paired only with the one nearest to the variant. If the
    variant lies on a shortest path of at most `max_distance` bits between two others, both are in
    range of that nearest one, so connectivity is preserved without generating all pairs.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance must be from 0 to {MAX_DISTANCE}")
    masks = complex_literal(_hamming_ball_masks((max_distance + 1) // 2), "array<long>")
    variants_df = nodes_df.select(
        "node", "fingerprint", F.explode(masks).alias("flipped")
    ).select(
        "node",
        "flipped",
        F.col("fingerprint").bitwiseXOR(F.col("flipped")).alias("variant"),
    )
    variant_window = Window.partitionBy("variant").orderBy(
        F.bit_count("flipped"), "node"
    )
    variant_window = variant_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    differing_bits = F.col("flipped").bitwiseXOR(
        F.first("flipped").over(variant_window)
    )
    pairs_df = variants_df.select(
        "node",
        F.first("node").over(variant_window).alias("other"),
        F.bit_count(differing_bits).alias("distance"),
    )
    return pairs_df.filter(F.col("distance").between(1, max_distance)).select(
        "node", "other"
    )


def _hamming_ball_masks(radius: int) -> list[int]:
    """Return all masks with at most `radius` bits set, as signed longs."""
    bits = [1 << position for position in range(BITS - 1)] + [-(1 << (BITS - 1))]
    return [
        sum(subset)
        for n_bits in range(radius + 1)
        for subset in combinations(bits, n_bits)
    ]


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    hashes, text_ids = _hash_shingles(texts, shingle_words)
    nonempty_ids, hash_offsets, counts = np.unique(
        text_ids, return_index=True, return_counts=True
    )
    fingerprints = np.zeros(len(texts), np.uint64)
    for position in np.arange(BITS, dtype=np.uint64):
        votes = np.add.reduceat((hashes >> position) & np.uint64(1), hash_offsets)
        fingerprints[nonempty_ids] |= (2 * votes > counts).astype(np.uint64) << position
    return pa.array(fingerprints.view(np.int64))


def _hash_shingles(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = flatten_texts(texts)
    words = split_words(data.lower(), offsets, WHITE_SPACE)
    empty, space = pa.array([b"", b" "], pa.large_binary())
    buffer, word_offsets = flatten_texts(
        pc.binary_join_element_wise(words.spellings, empty, space)
    )

    text_ids = offsets_to_segment_ids(words.offsets)
    remaining = words.remaining
    start_indices = np.flatnonzero(
        remaining >= np.minimum(words.counts, shingle_words)[text_ids]
    )
    starts = word_offsets[start_indices]
    ends = (
        word_offsets[
            start_indices + np.minimum(remaining[start_indices], shingle_words)
        ]
        - 1
    )
    hash_fn = xxhash.xxh64_intdigest
    hashes = (
        hash_fn(buffer[start:end], HASH_SEED)
        for start, end in zip(starts.data, ends.data)
    )
    return np.fromiter(hashes, np.uint64, len(start_indices)), text_ids[start_indices]
