"""Small test corpora and helpers. All texts are synthetic."""

import random
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "\n\n",
    "one",
    "Two words",
    "ÄÖÜ ǅ İ STRASSE straße \u00a0no-break\u2003em \u0085next\u2028line",
    "日本語のテキスト 🙂🙂 e\u0301 👩‍👩‍👧",
    "nul\x00inside and\x1fcontrols\x7f",
    "it's we'll I'VE 'tis  two  spaces   \n  12345 3.14 <|endoftext|>",
    "x" * 30_000,
]

# Column names the operators use internally. None is an input or output column.
INTERNAL_COLUMN_NAMES = (
    "row found counts hash hashes text_hash line lines dropped batch node root variant _salt"
    " _key_hash quality point evidence block is_turn state position shape segment shard is_bad"
).split()

# Disable AQE and automatic broadcast joins so that neither can mask key skew.
NO_AQE_OR_BROADCAST_SETTINGS = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def largest_task_share(rows: DataFrame) -> float:
    partition_stats_df = rows.groupBy(F.spark_partition_id()).agg(
        F.count("*"), F.max(F.hash(*rows.columns))
    )
    sizes = [size for _, size, _ in partition_stats_df.collect()]
    return max(sizes) / sum(sizes)


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )


def generate_text(seed: int, num_words: int, vocabulary: int = 5_000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def make_documents(spark: SparkSession, rows) -> DataFrame:
    """Create a DataFrame of (doc_id, text) rows with at most three partitions."""
    return spark.createDataFrame(list(rows), "doc_id long, text string").coalesce(3)


def with_conflicting_columns(rows: DataFrame) -> DataFrame:
    extra_columns = {name: F.lit(name) for name in INTERNAL_COLUMN_NAMES}
    return rows.withColumns({**extra_columns, "a.b": F.create_map(F.lit(1), F.lit(2))})


def preserves_conflicting_columns(result_df: DataFrame) -> bool:
    rows = result_df.collect()
    return bool(rows) and all(
        row["a.b"] == {1: 2}
        and all(row[name] == name for name in INTERNAL_COLUMN_NAMES)
        for row in rows
    )
