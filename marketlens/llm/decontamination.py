"""Detect and remove benchmark contamination in training documents.

The normalised words of the benchmark items are indexed in a generalised suffix automaton. Each task
streams its documents through the automaton without a shuffle. If the items need several automata,
each takes a separate pass, and each pass materializes only its matches.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.automaton import SuffixAutomaton
from marketlens.llm.batches import (
    BroadcastModel,
    make_arrow_udf,
    to_list_array,
    to_struct_array,
    flatten_texts,
)
from marketlens.llm.joins import pack_rows, unpack_rows
from marketlens.llm.words import ASCII_NON_ALPHANUMERIC, WordBatch, split_words
from marketlens.session import materialize

_FINDINGS_SCHEMA = (
    "struct<n_words: long, n_hit: long, item_ids: array<string>,"
    " spans: array<struct<first_word: long, n_words: long, start_byte: long, end_byte: long>>>"
)


@dataclass(frozen=True)
class LeakSettings:
    """Thresholds for treating an overlap between a document and a benchmark item as a leak.

    A shared passage is a leak if it has at least `min_words` words or covers at least
    `min_coverage` of the item's words. `automaton_bytes` limits the item text per automaton, and
    therefore the size of each broadcast. Items beyond that limit require extra passes over the
    documents, which do not change the results.
    """

    min_words: int = 10
    min_coverage: float = 1.0
    automaton_bytes: int = 2**20

    def __post_init__(self) -> None:
        if self.min_words < 1 or not 0 < self.min_coverage <= 1:
            raise ValueError(
                "min_words must be positive, and min_coverage over 0 and at most 1"
            )

    def window(self, n_item_words: int) -> int:
        return min(self.min_words, math.ceil(self.min_coverage * n_item_words))


def find_leaks(
    documents: DataFrame, items: DataFrame, settings: LeakSettings = LeakSettings()
) -> DataFrame:
    """Add `n_words`, `n_hit`, `item_ids` and `spans` to documents with `doc_id` and `text`.

    Words are runs of ASCII letters, ASCII digits and non-ASCII characters, with A-Z lower-cased.
    `n_hit` counts the words inside leaks. `spans` are the maximal runs of those words, with word
    and UTF-8 byte offsets. `item_ids` are the distinct ids of the leaked items, sorted as strings.

    Null or empty text has no words, and an item without words matches nothing. An item with a null
    id is matched but not listed. Duplicate items count once; duplicate documents are preserved.
    Documents with a null or non-unique id are each evaluated on their own text.
    """
    *other_automata, last_automaton = _build_automata(items, settings)
    scanned = _with_findings(
        _apply_automata(pack_rows(documents, "doc_id", "text"), other_automata),
        last_automaton,
    )
    output_columns = ("n_words", "n_hit", "item_ids", "spans")
    return unpack_rows(scanned, {name: F.col("found")[name] for name in output_columns})


def remove_leaks(
    documents: DataFrame,
    items: DataFrame,
    settings: LeakSettings = LeakSettings(),
    max_hit_share: float = 0.5,
) -> DataFrame:
    """Remove all leaked spans from `text`. Clean, null and empty texts are unchanged.

    A document is dropped if the fraction of leaked words exceeds `max_hit_share`, or if removing a
    span joins the surrounding words into a new leak. The result therefore contains no leaks.
    """
    *other_automata, last_automaton = _build_automata(items, settings)
    remove_spans = make_arrow_udf(
        partial(_remove_leaked_spans, last_automaton, max_hit_share),
        "struct<rest: binary, stays: boolean>",
    )
    cleaned = (
        _apply_automata(pack_rows(documents, "doc_id", "text"), other_automata)
        .select("row", "doc_id", remove_spans("text", "found").alias("cut"))
        .filter("cut.stays")
        .select("row", "doc_id", F.col("cut.rest").cast("string").alias("text"))
    )
    if other_automata:
        cleaned = _apply_automata(materialize(cleaned), other_automata).filter(
            F.col("found").isNull()
        )
    return unpack_rows(cleaned, {"text": F.coalesce("text", "row.text")})


def _build_automata(items: DataFrame, settings: LeakSettings) -> list[BroadcastModel]:
    groups = _iter_item_groups(items, settings.automaton_bytes)
    return [
        BroadcastModel(items.sparkSession, _BenchmarkIndex(group, settings))
        for group in groups
    ]


def _apply_automata(rows: DataFrame, automata: Sequence[BroadcastModel]) -> DataFrame:
    """Add `found`: the `item_ids` and `spans` any automaton matches in `text`, or null if none."""
    null_findings = F.lit(None).cast(_FINDINGS_SCHEMA)
    if not automata:
        return rows.withColumn("found", null_findings)
    # Include the id in the join key to avoid skew from duplicate texts. Its hash is never null.
    join_keys = {"id_hash": F.xxhash64("doc_id"), "text_hash": F.xxhash64("text")}
    keyed = rows.withColumns(join_keys)
    texts = keyed.filter(F.col("text").isNotNull()).select(
        *join_keys, "text", null_findings.alias("found")
    )

    def scan_for_leaks(automaton: BroadcastModel) -> DataFrame:
        contaminated = _with_findings(texts, automaton).filter(F.col("found.n_hit") > 0)
        return materialize(contaminated.drop("text").dropDuplicates(list(join_keys)))

    agg_exprs = (
        F.flatten(F.collect_list(f"found.{name}")).alias(name)
        for name in ("item_ids", "spans")
    )
    leaks = reduce(DataFrame.union, map(scan_for_leaks, automata))
    merged = leaks.groupBy(*join_keys).agg(F.struct(*agg_exprs).alias("found"))
    return keyed.join(merged, list(join_keys), "left").drop(*join_keys)


def _with_findings(rows: DataFrame, automaton: BroadcastModel) -> DataFrame:
    scan = make_arrow_udf(partial(_scan_batch, automaton), _FINDINGS_SCHEMA)
    return rows.withColumn("found", scan("text", "found"))


def _iter_item_groups(
    items: DataFrame, max_bytes: int
) -> Iterator[list[tuple[str | None, bytes]]]:
    """Yield the items in size-limited groups, or a single empty group if there are no items."""
    items = items.filter(F.col("text") != "").select(
        F.col("item_id").cast("string"), F.col("text").cast("binary")
    )
    total_bytes = items.agg(F.sum(F.length("text"))).first()[0] or 0
    repartitioned = items.repartition(total_bytes // max_bytes + 1)
    group, group_bytes = [], 0
    for item_id, text in repartitioned.toLocalIterator():
        if group and group_bytes + len(text) > max_bytes:
            yield group
            group, group_bytes = [], 0
        group.append((item_id, bytes(text)))
        group_bytes += len(text)
    yield group


def _split_normalised_words(texts: pa.Array) -> tuple[WordBatch, np.ndarray]:
    data, offsets = flatten_texts(texts)
    return split_words(data.lower(), offsets, ASCII_NON_ALPHANUMERIC), offsets


def _find_flagged_spans(
    flags: np.ndarray, text_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, start and end of each maximal run of flagged words."""
    before = np.append(False, flags)
    after = np.append(flags, False)
    is_boundary = before ^ after
    is_boundary[text_offsets] = True
    starts = np.flatnonzero(is_boundary & after)
    ends = np.flatnonzero(is_boundary & before)
    return np.searchsorted(text_offsets, starts, "right") - 1, starts, ends


class _BenchmarkIndex:
    """Search index over one group of benchmark items."""

    def __init__(
        self, items: Sequence[tuple[str | None, bytes]], settings: LeakSettings
    ) -> None:
        words, _ = _split_normalised_words(
            pa.array([text for _, text in items], pa.binary())
        )
        encoded = words.spellings.dictionary_encode()
        word_ids = encoded.indices.to_pylist()
        sequences = [word_ids[start:end] for start, end in pairwise(words.offsets)]
        self._ids = [item_id for item_id, _ in items]
        self._vocabulary = encoded.dictionary
        self._automaton = SuffixAutomaton(
            sequences, [settings.window(len(s)) for s in sequences]
        )

    def search(
        self, words: WordBatch, hit_mask: np.ndarray, item_ids: list[set[str]]
    ) -> None:
        """Flag leaked words in `hit_mask` and add the matched ids to `item_ids`, both in place."""
        word_ids = (
            pc.index_in(words.spellings, self._vocabulary).fill_null(-1).to_numpy()
        )
        # Out-of-vocabulary words reset the automaton, so scan each run of known words separately.
        runs = np.column_stack(_find_flagged_spans(word_ids >= 0, words.offsets))
        matches = set()
        is_long_enough = runs[:, 2] - runs[:, 1] >= self._automaton.narrowest
        for text_idx, start, stop in runs[is_long_enough].tolist():
            for end, width, state in self._automaton.occurrences(
                word_ids[start:stop].tolist()
            ):
                hit_mask[start + end - width : start + end] = True
                matches.add((text_idx, width, state))
        for text_idx, width, state in matches:
            item_ids[text_idx].update(
                self._ids[i] for i in self._automaton.items_with(width, state)
            )


def _scan_batch(items: BroadcastModel, texts: pa.Array, earlier: pa.Array) -> pa.Array:
    """Scan a batch of texts for one group of items and merge in the `earlier` findings."""
    words, byte_offsets = _split_normalised_words(texts)
    hit_mask = np.zeros(len(words.starts), bool)
    item_ids = [set() for _ in range(len(texts))]
    for text_idx, findings in enumerate(earlier.to_pylist()):
        if findings:
            item_ids[text_idx].update(findings["item_ids"])
            for span in findings["spans"]:
                start = words.offsets[text_idx] + span["first_word"]
                hit_mask[start : start + span["n_words"]] = True
    items.value.search(words, hit_mask, item_ids)

    text_idx, starts, ends = _find_flagged_spans(hit_mask, words.offsets)
    spans = to_struct_array(
        first_word=starts - words.offsets[text_idx],
        n_words=ends - starts,
        start_byte=words.starts[starts] - byte_offsets[text_idx],
        end_byte=words.ends[ends - 1] - byte_offsets[text_idx],
    )
    return to_struct_array(
        n_words=words.counts,
        n_hit=np.bincount(text_idx, ends - starts, len(texts)).astype(np.int64),
        item_ids=pa.array(
            [sorted(ids - {None}) for ids in item_ids], pa.list_(pa.string())
        ),
        spans=to_list_array(spans, np.searchsorted(starts, words.offsets)),
    )


def _remove_leaked_spans(
    items: BroadcastModel, max_hit_share: float, texts: pa.Array, earlier: pa.Array
) -> pa.Array:
    """Return each cleaned text (`rest`, null if it had no leaks) and a keep flag (`stays`)."""
    findings = _scan_batch(items, texts, earlier)
    n_words, n_hit = (findings.field(name).to_numpy() for name in ("n_words", "n_hit"))
    cleaned = [None] * len(texts)
    for text_idx in np.flatnonzero(n_hit):
        data, spans = (
            texts[text_idx].as_buffer().to_pybytes(),
            findings[text_idx]["spans"].as_py(),
        )
        starts = [0, *(span["end_byte"] for span in spans)]
        ends = [*(span["start_byte"] for span in spans), len(data)]
        cleaned[text_idx] = b"".join(
            data[start:end] for start, end in zip(starts, ends)
        )
    cleaned = pa.array(cleaned, pa.binary())
    remaining_hits = (
        _scan_batch(items, cleaned, pa.nulls(len(cleaned))).field("n_hit").to_numpy()
    )
    return to_struct_array(
        rest=cleaned, stays=(n_hit <= max_hit_share * n_words) & (remaining_hits == 0)
    )
