"""Streaming sentiment scoring for reviews."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketlens.functions.columns import safe_divide
from marketlens.functions.dates import to_date_id
from marketlens.operators.sentiment import MESSAGE_COLUMN, score_reviews
from marketlens.operators.warehouse import REVIEW_KEY
from marketlens.session import materialize
from marketlens.sources.store import TableStore, Transaction
from marketlens.streaming.history import append_new_rows, upsert_summary
from marketlens.streaming.sink import start_foreach_batch_query

SCORED_REVIEWS = "scored_reviews"
DAILY_SENTIMENT = "daily_review_sentiment"


def start_sentiment_query(
    store: TableStore, reviews: DataFrame, lexicon: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start a query that scores reviews and maintains a daily sentiment summary.

    Reviews are deduplicated across batches, no matter how late a duplicate arrives.
    """
    date_id = to_date_id("review_creation_date").alias("date_id")

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        scored = materialize(score_reviews(batch_df, lexicon, keep=["date_id"]))
        months = append_new_rows(txn, SCORED_REVIEWS, scored, REVIEW_KEY)
        daily_sentiment = (
            txn.get(SCORED_REVIEWS, like=scored, partitions=months)
            .groupBy("date_id")
            .agg(
                F.count("*").alias("review_count"),
                F.count_if("has_text").alias("commented_count"),
                F.count_if(F.col("sentiment") < 0).alias("negative_count"),
                safe_divide(F.sum("hybrid_score"), F.count("*")).alias(
                    "avg_hybrid_score"
                ),
            )
        )
        upsert_summary(txn, DAILY_SENTIMENT, daily_sentiment, ["date_id"])

    reviews_with_date = reviews.select(
        *REVIEW_KEY, "review_score", MESSAGE_COLUMN, date_id
    )
    return start_foreach_batch_query(
        store, DAILY_SENTIMENT, reviews_with_date, process_batch, every
    )
