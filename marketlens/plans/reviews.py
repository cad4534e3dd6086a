"""Queries for review sentiment, customer satisfaction and topic modeling."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.jobs import enrichment
from marketlens.operators import sentiment, terms
from marketlens.operators.profiling import compute_histogram
from marketlens.operators.sketches import with_approximate_satisfaction
from marketlens.operators.topics import fit_topics
from marketlens.operators.warehouse import REVIEW_KEY, fact_orders
from marketlens.plans.inputs import InputTables, open_store


def review_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each review's lexicon-based sentiment and blend it with the star rating."""
    data = InputTables(spark, data_dir)
    return sentiment.score_reviews(data.reviews, data.lexicon).drop("has_text")


def satisfaction_scores(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Map hybrid scores to a normal distribution on a 0-100 scale using exact quantiles."""
    data = InputTables(spark, data_dir)
    return enrichment.score_satisfaction(
        open_store(spark, store_dir), data.reviews, data.lexicon
    )


def approx_satisfaction_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each review's satisfaction score from a quantile sketch of the hybrid scores."""
    scored_reviews = review_sentiment(spark, data_dir).select(
        *REVIEW_KEY, "hybrid_score"
    )
    return with_approximate_satisfaction(scored_reviews)


def satisfaction_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 50-bin histogram of satisfaction scores to check their distribution."""
    scores = sentiment.with_satisfaction(review_sentiment(spark, data_dir))
    return compute_histogram(scores, "satisfaction_score", low=0.0, high=100.0, bins=50)


def satisfaction_by_category_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate satisfaction, rating and comment rate by product category and customer state."""
    data = InputTables(spark, data_dir)
    return sentiment.summarize_satisfaction_by_market(
        data.reviews,
        data.lexicon,
        data.orders,
        data.items,
        data.products,
        data.customers,
    )


def review_term_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each review's TF-IDF term weights within its low or high rating cohort."""
    data = InputTables(spark, data_dir)
    return terms.explode_term_weights(
        terms.vectorize_reviews(data.reviews, data.lexicon)
    )


def review_keyword_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each commented review a reason from its top TF-IDF terms, without fitting a model."""
    data = InputTables(spark, data_dir)
    vectors = terms.vectorize_reviews(data.reviews, data.lexicon)
    return terms.assign_keyword_reasons(vectors.filter(F.size("terms") > 0))


def review_topic_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit four topics per rating cohort and return their term weights."""
    data = InputTables(spark, data_dir)
    return fit_topics(data.reviews, data.lexicon).topic_terms()


def review_topic_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dominant topic and its label for each commented review."""
    data = InputTables(spark, data_dir)
    return fit_topics(data.reviews, data.lexicon).assignments()


def enrich_reviews(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Write and return reviews with satisfaction, topic-based reason, products and location."""
    data = InputTables(spark, data_dir)
    store = open_store(spark, store_dir)
    order_facts = fact_orders(data.orders, data.items)
    return enrichment.enrich_reviews(
        store, data.reviews, data.lexicon, order_facts, data.products, data.customers
    )
