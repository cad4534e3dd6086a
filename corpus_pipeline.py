"""Convert raw documents to training tokens: filter, deduplicate, decontaminate and encode.

Each stage takes the session, the previous stage's output, and the corpus directory, which also
contains `labels` and `benchmark`. All stages except the last preserve the input columns.
Empty input produces empty output.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import queries
from marketlens.llm.decontamination import remove_leaks
from marketlens.llm.joins import pack_rows, unpack_rows
from marketlens.llm.line_dedup import drop_repeated_lines
from marketlens.llm.simhash import drop_near_duplicates
from marketlens.session import new_scratch_path
from marketlens.sources.files import FileSystem


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter by quality score. Null text is scored as empty, and duplicates get the same score."""
    score = queries.train_quality_classifier(spark, sf_dir).score("text")
    return docs.filter(score >= queries.MIN_QUALITY_SCORE)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines seen in an earlier document. All rows are kept, even if left empty."""
    deduped_df = drop_repeated_lines(pack_rows(docs, "doc_id", "text", blank="text"))
    return _update_char_counts(unpack_rows(deduped_df, {"text": F.col("text")}))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate group. Texts without words form one group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def remove_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove benchmark passages, and drop documents that consist mostly of them."""
    return _update_char_counts(
        remove_leaks(docs, queries.read_table(spark, sf_dir, "benchmark"))
    )


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents, replacing `text` with `ids`, `n_tokens` and `round_trip`.

    `round_trip` is true if the tokens decode to the original text. Null text produces no tokens.
    """
    vocabulary = queries.load_vocabulary(spark, queries.MULTILINGUAL_VOCABULARY)
    encoded_df = pack_rows(docs, vocabulary.round_trip("text").alias("tokens"))
    output_columns = {
        "ids": F.col("tokens.ids"),
        "n_tokens": F.size("tokens.ids").cast("long"),
        "round_trip": F.col("tokens.decoded")
        == F.coalesce("row.text", F.lit("")).cast("binary"),
    }
    return unpack_rows(encoded_df, output_columns).drop("text")


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", remove_benchmark_passages),
    ("byte_level_bpe", encode_documents),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the stages on `documents`, each reading the previous stage's Parquet output.

    Output goes to `<output_dir>/<stage>`, by default under a new shared scratch path. A stage's
    directory appears only once complete, so reusing an interrupted run's `output_dir` resumes it.
    """
    output_dir = output_dir or new_scratch_path(spark, "corpus")
    fs = FileSystem(spark, output_dir)
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_dir = f"{output_dir}/{name}"
        if not fs.exists(stage_dir):
            temp_dir = f"{output_dir}/_drafts/{name}-{uuid.uuid4().hex}"
            stage(spark, docs, sf_dir).write.parquet(temp_dir)
            fs.move(temp_dir, stage_dir)
        docs = spark.read.parquet(stage_dir)
    return docs


def _update_char_counts(docs: DataFrame) -> DataFrame:
    """Recompute `n_chars` from the text, if that column exists."""
    if "n_chars" not in docs.columns:
        return docs
    n_chars = F.length("text").cast(docs.schema["n_chars"].dataType)
    return docs.withColumn("n_chars", F.coalesce(n_chars, "n_chars"))
