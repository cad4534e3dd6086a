"""Review scoring from lexicon-based sentiment and star ratings, mapped to a normal distribution."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.columns import clamp, zero_if_null
from marketlens.functions.statistics import normal_quantile
from marketlens.functions.text import tokenize
from marketlens.labels import UNKNOWN
from marketlens.operators.ranking import compute_distribution
from marketlens.operators.relational import lookup
from marketlens.operators.warehouse import REVIEW_KEY
from marketlens.session import materialize

MESSAGE_COLUMN = "review_comment_message"

# Negation flips the sign of a word's valence and reduces its magnitude.
NEGATION_FACTOR = -0.74

# Normalisation constant: larger values require more valence for sentiment to approach 1 or -1.
VALENCE_DAMPING = 15


def with_words(reviews: DataFrame) -> DataFrame:
    """Tokenise the review message into a `words` column, unless that column already exists."""
    return (
        reviews
        if "words" in reviews.columns
        else reviews.withColumn("words", tokenize(MESSAGE_COLUMN))
    )


def score_reviews(
    reviews: DataFrame, lexicon: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Return one row per distinct review with `has_text`, `sentiment` (-1 to 1) and `hybrid_score`.

    The hybrid score (0 to 1) is the mean of the rescaled rating and sentiment, or the rating alone
    if the review has no text. Tokens are scored map-side, so no text is shuffled.
    """
    review_cols = [*REVIEW_KEY, "review_score", "has_text", *keep]
    preceding = F.array_prepend("term", F.lit(None)).alias("preceding")
    # The shifted array is one longer, so each row ends in a null term, used to count duplicate rows.
    tokens = (
        with_words(reviews)
        .withColumn("has_text", zero_if_null(F.octet_length(MESSAGE_COLUMN)) > 0)
        .withColumnRenamed("words", "term")
        .select(*review_cols, F.inline_outer(F.arrays_zip("term", preceding)))
    )
    valences = lexicon.select("term", "valence")
    negators = lexicon.filter("is_negator").select(
        F.col("term").alias("preceding"), "is_negator"
    )
    is_sentinel = F.col("term").isNull()
    valence = F.col("valence") * F.when(F.col("is_negator"), NEGATION_FACTOR).otherwise(
        1.0
    )
    valence_totals = (
        tokens.join(valences, "term", "left")
        .filter(is_sentinel | F.col("valence").isNotNull())
        .join(negators, "preceding", "left")
        .groupBy(*review_cols)
        .agg((zero_if_null(F.sum(valence)) / F.count_if(is_sentinel)).alias("valence"))
    )
    sentiment = F.col("valence") / F.sqrt(F.col("valence") ** 2 + VALENCE_DAMPING)
    star_score = (F.col("review_score") - 1) * Decimal("0.25")
    text_score = (F.col("sentiment") + 1) * Decimal("0.5")
    hybrid = F.when(
        F.col("has_text"), (star_score + text_score) * Decimal("0.5")
    ).otherwise(star_score)
    return valence_totals.select(
        *review_cols, sentiment.cast("decimal(5,4)").alias("sentiment")
    ).withColumn("hybrid_score", hybrid.cast("decimal(7,6)"))


def with_satisfaction(
    scored_reviews: DataFrame, mean: float = 50, stddev: float = 15
) -> DataFrame:
    """Add the exact global `quantile` of each hybrid score and its `satisfaction_score`.

    Ties get their average rank. The minimum score maps to quantile 0 and the maximum to 1.
    """
    scored_reviews = materialize(scored_reviews)
    rows_before = F.col("rows_before")
    ties = F.col("ties")
    total_rows = F.col("group_rows")
    quantile = (
        F.when(rows_before == 0, 0.0)
        .when(rows_before + ties == total_rows, 1.0)
        .otherwise((rows_before + (ties - 1) / 2) / (total_rows - 1))
    )
    quantiles = compute_distribution(scored_reviews, "hybrid_score").withColumn(
        "quantile", quantile
    )
    return with_satisfaction_from_quantiles(scored_reviews, quantiles, mean, stddev)


def with_satisfaction_from_quantiles(
    scored_reviews: DataFrame,
    quantiles: DataFrame,
    mean: float = 50,
    stddev: float = 15,
) -> DataFrame:
    """Join each hybrid score to its `quantile` and add its normal score, clamped to [0, 100]."""
    score = clamp(mean + stddev * normal_quantile("quantile"), 0.0, 100.0)
    score_lookup = quantiles.select(
        "hybrid_score", "quantile", score.alias("satisfaction_score")
    )
    # Safe to broadcast: hybrid scores are multiples of 0.000025 in [0, 1], so at most 40,001 rows.
    return scored_reviews.join(
        F.broadcast(score_lookup), "hybrid_score", "left"
    ).select(*scored_reviews.columns, "quantile", "satisfaction_score")


def summarize_satisfaction_by_market(
    reviews: DataFrame,
    lexicon: DataFrame,
    orders: DataFrame,
    items: DataFrame,
    products: DataFrame,
    customers: DataFrame,
) -> DataFrame:
    """Aggregate satisfaction by category and customer state, counting a review once per category."""
    flagged_reviews = reviews.withColumn(
        "has_message", F.col(MESSAGE_COLUMN).isNotNull()
    )
    scored_reviews = with_satisfaction(
        score_reviews(flagged_reviews, lexicon, keep=["has_message"])
    )
    numerators = {
        "comment_rate": F.count_if("has_message"),
        "avg_stars": F.sum("review_score"),
        "avg_satisfaction": F.sum("satisfaction_score"),
    }
    order_totals = scored_reviews.groupBy("order_id").agg(
        F.count("*").alias("reviews"),
        *(total.alias(name) for name, total in numerators.items()),
    )
    order_categories = (
        items.join(products, "product_id").select("order_id", "category").distinct()
    )
    customer_states = lookup(
        orders, customers, "customer_id", "inner", {"customer_state": UNKNOWN}
    )
    return (
        order_totals.join(customer_states, "order_id")
        .join(order_categories, "order_id")
        .groupBy("category", "customer_state")
        .agg(
            F.sum("reviews").alias("review_count"),
            *((F.sum(name) / F.sum("reviews")).alias(name) for name in numerators),
        )
    )
