"""Jobs that write imputed products and scored reviews to separate tables beside their sources.

Each job also writes small report tables in the same transaction as its main table.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.operators.imputation import impute_products, is_category_missing
from marketlens.operators.profiling import (
    profile_completeness,
    describe,
    get_distinct_values,
    preview,
    get_top_values,
)
from marketlens.operators.sentiment import (
    MESSAGE_COLUMN,
    score_reviews,
    with_satisfaction,
    with_words,
)
from marketlens.operators.topics import fit_topics
from marketlens.operators.warehouse import ITEM_KEY, REVIEW_KEY, review_context
from marketlens.session import materialize, run_concurrently
from marketlens.sources.store import TableStore


def enrich_products(
    warehouse: TableStore, products_df: DataFrame, seed: int = 42
) -> DataFrame:
    """Write the imputed product dimension to `products_enriched` and return it."""
    with warehouse.transaction() as txn:
        enriched_df = txn.replace(
            "products_enriched", impute_products(products_df, seed)
        )
        reports = {
            "most_predicted_categories": get_top_values(
                enriched_df.filter("category_imputed"), "category"
            ),
            "products_still_unknown": enriched_df.agg(
                F.count_if(is_category_missing()).alias("products")
            ),
        }
        txn.replace_all(reports)
    return enriched_df


def score_satisfaction(
    warehouse: TableStore, reviews_df: DataFrame, lexicon_df: DataFrame
) -> DataFrame:
    """Write each review's satisfaction score to `review_scores` and return the table."""
    scored_df = score_reviews(reviews_df, lexicon_df).select(
        *REVIEW_KEY, "hybrid_score"
    )
    with warehouse.transaction() as txn:
        satisfaction_df = txn.replace("review_scores", with_satisfaction(scored_df))
        reports = {
            "review_score_preview": preview(satisfaction_df, REVIEW_KEY),
            "satisfaction_summary": describe(
                satisfaction_df.select("satisfaction_score")
            ),
        }
        txn.replace_all(reports)
    return satisfaction_df


def enrich_reviews(
    warehouse: TableStore,
    reviews_df: DataFrame,
    lexicon_df: DataFrame,
    facts_df: DataFrame,
    products_df: DataFrame,
    customers_df: DataFrame,
) -> DataFrame:
    """Write and return `reviews_enriched`: one row per review and item, without the review text.

    Scores and topics are fitted on distinct reviews before joining to order items, so orders
    with many items are not overweighted.
    """
    reviews_df = materialize(
        with_words(reviews_df.select(*REVIEW_KEY, "review_score", MESSAGE_COLUMN))
    )
    scored_df, topic_model = run_concurrently(
        warehouse.spark,
        lambda: with_satisfaction(score_reviews(reviews_df, lexicon_df)),
        lambda: fit_topics(reviews_df, lexicon_df),
    )
    labeled_df = topic_model.with_reason(scored_df)
    items_df = facts_df.select(*ITEM_KEY, "product_id", "customer_id").distinct()
    review_items_df = review_context(
        labeled_df, items_df, products_df, customers_df
    ).select(
        *REVIEW_KEY,
        "order_item_id",
        "review_score",
        "product_id",
        "category",
        "customer_state",
        "customer_city",
        "satisfaction_score",
        "cohort",
        "satisfaction_reason",
    )
    with warehouse.transaction() as txn:
        enriched_df = txn.replace("reviews_enriched", review_items_df)
        reports = {
            "comment_rate": profile_completeness(
                reviews_df.select(MESSAGE_COLUMN)
            ).select("filled_share"),
            "satisfaction_reasons": get_distinct_values(
                "satisfaction_reason", enriched_df
            ),
        }
        txn.replace_all(reports)
    return enriched_df
