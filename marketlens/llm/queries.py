"""Predefined reports on a corpus directory, one per operator.

The directory contains `documents`, `labels`, `benchmark`, `pages` and `conversations` as
`<name>.parquet`. Reports output digests instead of long texts, so runs are cheap to compare.
"""

import hashlib
import os
from collections import Counter
from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from marketlens.functions.columns import ColumnOrName
from marketlens.llm import chat, token_files, urls
from marketlens.llm.batches import limit_arrow_batch_size
from marketlens.llm.bpe import ByteBpe
from marketlens.llm.classifier import QualityClassifier, fit_classifier
from marketlens.llm.decontamination import find_leaks
from marketlens.llm.extraction import extract_main_text
from marketlens.llm.labels import is_held_out
from marketlens.llm.line_dedup import drop_repeated_lines
from marketlens.llm.quality_rules import fit_rules, measure
from marketlens.llm.simhash import near_duplicate_groups
from marketlens.session import materialize, new_scratch_path

ENGLISH_VOCABULARY = "byte_bpe_50k.json"
MULTILINGUAL_VOCABULARY = "byte_bpe_multi_50k.tiktoken"

# Below 0.5 because dropping a good document costs more than keeping a bad one.
MIN_QUALITY_SCORE = 0.3

URL_RULES = (
    urls.Rule(urls.BLOCK, "net", "/"),
    urls.Rule(urls.ALLOW, "example.net", "/en/"),
    urls.Rule(urls.BLOCK, "example.com", "/de/"),
    urls.Rule(urls.ALLOW, "org", "/fr/"),
)

_CONVERSATION_DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
        "n_out_of_order": pa.int64(),
    }
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_vocabulary(
    spark: SparkSession, name: str, tokenizer_dir: str | None = None
) -> ByteBpe:
    """Load a vocabulary file from `tokenizer_dir`, falling back to the `TOKENIZER_DIR` env var."""
    vocabulary_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return ByteBpe.from_file(spark, os.path.join(vocabulary_dir, name))


def train_quality_classifier(spark: SparkSession, data_dir: str) -> QualityClassifier:
    """Train a quality classifier, excluding the labels of held-out documents."""
    train_labels_df = read_table(spark, data_dir, "labels").where(
        ~is_held_out("doc_id")
    )
    return fit_classifier(read_table(spark, data_dir, "documents"), train_labels_df)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's contaminated word count and the benchmark items it overlaps."""
    documents_df, benchmark_df = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_leaks(documents_df, benchmark_df).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        _sha256(F.array_join("item_ids", ",")).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def token_file_contents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write and read back token files, reporting each document's offset, length and checksum."""
    tokenizer = load_vocabulary(spark, ENGLISH_VOCABULARY, tokenizer_dir)
    output_dir = new_scratch_path(spark, "token-files")
    documents_df = read_table(spark, data_dir, "documents")
    token_files.write_corpus(documents_df, tokenizer.encode_batch, output_dir)
    return token_files.read_corpus(spark, output_dir, as_bytes=True).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's hex SimHash and the minimum `doc_id` in its near-duplicate group."""
    groups_df = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups_df.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def conversation_digests(
    turns_df: DataFrame, template: chat.ChatTemplate = chat.ChatTemplate()
) -> DataFrame:
    """Format conversations, then hash the re-parsed turns and the text used for training loss.

    Single-part conversations are hashed without another shuffle. Hashing is sequential, so
    multi-part conversations are repartitioned by `conv_id` and hashed incrementally in part order.
    """
    limit_arrow_batch_size(turns_df.sparkSession)
    text = chat.formatted_text("segments")
    turn_texts = F.transform(
        "turns", lambda turn: F.format_string("%s\n%s\n", turn.role, turn.text)
    )
    parts_df = (
        chat.format_conversations(turns_df, template)
        .withColumn("turns", template.read_turns(text))
        .withColumns(
            {
                "n_turns": F.size("turns").cast("long"),
                "said": F.array_join(turn_texts, ""),
                "learned": chat.loss_text("segments"),
                "formatted_chars": F.length(text).cast("long"),
            }
        )
        .drop("segments", "turns")
    )
    single_part_df = parts_df.where(parts_df.is_whole).select(
        "conv_id",
        "n_turns",
        _sha256("said").alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        _sha256("learned").alias("loss_sha256"),
        "formatted_chars",
        "n_out_of_order",
    )
    multi_part_df = (
        parts_df.where(~parts_df.is_whole)
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
        .mapInArrow(_digest_batches, from_arrow_schema(_CONVERSATION_DIGEST_SCHEMA))
    )
    return single_part_df.unionByName(multi_part_df)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages_df = read_table(spark, data_dir, "pages")
    texts_df = pages_df.select(
        "page_id", "url", extract_main_text("html").alias("text")
    )
    return texts_df.withColumn("n_chars", F.length("text").cast("long"))


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's main statistics and its heuristic and anomaly filter results."""
    documents_df = read_table(spark, data_dir, "documents").select("doc_id", "text")
    stats_df = materialize(measure(documents_df).drop("text"))
    rules = fit_rules(stats_df, read_table(spark, data_dir, "labels"))
    stat_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return rules.judge(stats_df).select(
        "doc_id", *stat_columns, "base_failed", "kept", "anomaly"
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's lines duplicated from earlier documents, and hash the remaining text.

    Null text is hashed as the empty string.
    """
    documents_df = read_table(spark, data_dir, "documents").select("doc_id", "text")
    text_digest = _sha256(F.coalesce("text", F.lit(""))).alias("kept_sha256")
    return drop_repeated_lines(documents_df).select(
        "doc_id", "n_lines", "n_dropped", text_digest
    )


def token_round_trips(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report digests of each document's token ids and their decoded bytes."""
    tokenizer = load_vocabulary(spark, MULTILINGUAL_VOCABULARY, tokenizer_dir)
    documents_df = read_table(spark, data_dir, "documents")
    return documents_df.select(
        "doc_id", tokenizer.round_trip("text").alias("tokens")
    ).select(
        "doc_id",
        F.size("tokens.ids").cast("long").alias("n_tokens"),
        _sha256("tokens.little_endian").alias("ids_sha256"),
        _sha256("tokens.decoded").alias("decoded_sha256"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decide which URLs to keep crawling, based on `URL_RULES` and spam found at similar URLs."""
    pages_df = read_table(spark, data_dir, "pages")
    return urls.classify_urls(pages_df, urls.is_likely_spam("html"), URL_RULES)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the probability that each document is good, and whether it was held out."""
    score = train_quality_classifier(spark, data_dir).score("text").alias("score")
    documents_df = read_table(spark, data_dir, "documents")
    scored_df = documents_df.select(
        "doc_id", is_held_out("doc_id").alias("held_out"), score
    )
    return scored_df.withColumn(
        "predicted", (F.col("score") >= MIN_QUALITY_SCORE).cast("int")
    )


def _sha256(value: ColumnOrName) -> Column:
    return F.sha2(value, 256)


def _digest_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parts = (part for batch in batches for part in batch.to_pylist())
    digests = (
        _digest_conversation(*conversation)
        for conversation in groupby(parts, itemgetter("conv_id"))
    )
    while rows := list(islice(digests, 10_000)):
        yield pa.RecordBatch.from_pylist(rows, _CONVERSATION_DIGEST_SCHEMA)


def _digest_conversation(conv_id: int | None, parts: Iterator[dict]) -> dict:
    turns_hasher = hashlib.sha256()
    loss_hasher = hashlib.sha256()
    counts = Counter()
    for part in parts:
        turns_hasher.update(part["said"].encode())
        loss_hasher.update(part["learned"].encode())
        counts.update(
            n_turns=part["n_turns"],
            loss_chars=len(part["learned"]),
            formatted_chars=part["formatted_chars"],
            n_out_of_order=part["n_out_of_order"],
        )
    digests = {
        "turns_sha256": turns_hasher.hexdigest(),
        "loss_sha256": loss_hasher.hexdigest(),
    }
    return {"conv_id": conv_id, **counts, **digests}
