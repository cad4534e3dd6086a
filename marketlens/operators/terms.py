"""Review text analysis: rating cohorts, TF-IDF weights and keyword-based reason labels."""

from decimal import Decimal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.columns import ColumnOrName, first_match, evaluate_once
from marketlens.functions.text import matches_keywords
from marketlens.operators.ranking import top_per_group
from marketlens.operators.sentiment import MESSAGE_COLUMN, with_words
from marketlens.operators.warehouse import REVIEW_KEY
from marketlens.session import materialize, register_pickle_by_value

register_pickle_by_value(__name__)

DOCUMENT_KEY = (*REVIEW_KEY, "cohort")

MIN_MESSAGE_LENGTH = 4
MIN_TERM_LENGTH = 2
TOP_TERMS = 5

_TERMS_TYPE = "array<struct<term:string, term_id:int, theme:string, term_count:long, weight:double>>"

# Per cohort: reason labels in priority order, mapped to the lexicon themes that trigger them, and
# the fallback label used when none matches.
REASON_RULES = {
    "low": (
        {
            "Order Not Received": ("not_received",),
            "Delivery Delay / Issues": ("delivery",),
            "Product Quality / Defect": ("product",),
            "Customer Service Issue": ("service",),
            "Mixed Feedback / Partial Satisfaction": ("mild_praise",),
        },
        "General Dissatisfaction",
    ),
    "high": (
        {
            "Fast / On-time Delivery": ("delivery",),
            "Good Product Quality": ("product",),
            "Great Customer Service": ("service",),
            "Highly Recommended / General Praise": ("praise", "mild_praise"),
        },
        "General Satisfaction",
    ),
}


def build_rating_cohorts(reviews: DataFrame) -> DataFrame:
    """Tokenise distinct commented reviews and label them as rated below ('low') or above ('high') the mean."""
    ratings = reviews.select(*REVIEW_KEY, "review_score").distinct()
    mean_rating = F.lit(ratings.agg(F.avg("review_score")).first()[0])
    rating = F.col("review_score")
    cohort = F.when(rating < mean_rating, "low").otherwise("high")
    filtered_words = F.filter("words", lambda word: F.length(word) >= MIN_TERM_LENGTH)
    return (
        reviews.filter(
            (rating != mean_rating)
            & (F.length(F.lower(MESSAGE_COLUMN)) >= MIN_MESSAGE_LENGTH)
        )
        .transform(with_words)
        .select(*REVIEW_KEY, cohort.alias("cohort"), filtered_words.alias("words"))
        .distinct()
    )


def build_vocabulary(
    documents: DataFrame,
    lexicon: DataFrame,
    min_doc_count: int = 2,
    max_doc_share: Decimal = Decimal("0.95"),
    max_terms: int = 1000,
) -> pa.Table:
    """Return each cohort's `max_terms` most frequent terms with `idf`, `theme` and `term_id`.

    `term_id` is the zero-based frequency rank. Excludes stop words and terms that appear in fewer
    than `min_doc_count` or more than `max_doc_share` of the cohort's reviews.
    """
    # Prepend each review's distinct words to count document and term frequency in a single pass.
    is_occurrence = F.col("place") >= F.col("distinct_words")
    term_stats = (
        documents.withColumn("distinct", F.array_distinct("words"))
        .select(
            "cohort",
            F.size("distinct").alias("distinct_words"),
            F.concat("distinct", "words").alias("listed"),
        )
        .select(
            "cohort",
            "distinct_words",
            F.posexplode_outer("listed").alias("place", "term"),
        )
        .groupBy("cohort", "term")
        .agg(
            F.count_if(~is_occurrence).alias("documents"),
            F.count_if(is_occurrence).alias("uses"),
        )
    )
    eligible_terms = (
        term_stats.join(F.broadcast(count_cohort_documents(documents)), "cohort")
        .join(lexicon.select("term", "is_stop_word", "theme"), "term", "left")
        .filter(F.col("term").isNotNull() & ~F.coalesce("is_stop_word", F.lit(False)))
        .filter(
            F.col("documents").between(
                min_doc_count, F.col("cohort_size") * max_doc_share
            )
        )
    )
    idf = F.log((1 + F.col("cohort_size")) / (1 + F.col("documents"))) + 1
    vocabulary = top_per_group(
        eligible_terms, ["cohort"], [F.desc("uses"), "term"], max_terms
    ).select(
        "cohort",
        "term",
        (F.col("position") - 1).alias("term_id"),
        idf.alias("idf"),
        "theme",
    )
    return vocabulary.toArrow()


def count_cohort_documents(documents: DataFrame) -> DataFrame:
    """Count the documents in each cohort. Returns at most two rows."""
    return documents.groupBy("cohort").agg(F.count("*").alias("cohort_size"))


def build_term_vectors(documents: DataFrame, vocabulary: pa.Table) -> DataFrame:
    """Return one row per document with its vocabulary `terms` (possibly empty) by descending weight.

    Each term has a `term_count` and a TF-IDF `weight`, L2-normalised within the document.
    The vocabulary is bounded in size and captured in the UDF closure, which avoids exploding
    documents into rows and shuffling to regroup them.
    """
    vocabulary = vocabulary.sort_by("term")

    @F.arrow_udf(_TERMS_TYPE)
    def compute_tfidf(cohorts: pa.Array, tokens: pa.Array) -> pa.Array:
        return _compute_tfidf_batch(cohorts, tokens, vocabulary)

    return documents.select(
        *DOCUMENT_KEY, evaluate_once(compute_tfidf("cohort", "words")).alias("terms")
    )


def vectorize_reviews(reviews: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Build TF-IDF vectors for both rating cohorts, using a separate vocabulary for each."""
    documents = materialize(build_rating_cohorts(reviews))
    return build_term_vectors(documents, build_vocabulary(documents, lexicon))


def explode_term_weights(vectors: DataFrame) -> DataFrame:
    """Explode term vectors into one row per document and term."""
    return vectors.select(*DOCUMENT_KEY, F.inline("terms")).select(
        *REVIEW_KEY, "term", "cohort", "term_count", "weight"
    )


def reason_label(themes: ColumnOrName) -> Column:
    """Map an array of lexicon themes to a reason label using the rules for the row's `cohort`."""
    cohort_cases = [
        (
            F.col("cohort") == cohort,
            first_match(
                [
                    (matches_keywords(themes, rule_themes), label)
                    for label, rule_themes in rules.items()
                ],
                fallback,
            ),
        )
        for cohort, (rules, fallback) in REASON_RULES.items()
    ]
    return first_match(cohort_cases, None)


def assign_keyword_reasons(vectors: DataFrame, top_n: int = TOP_TERMS) -> DataFrame:
    """Label each document based on the themes of its `top_n` highest-weighted terms."""
    return vectors.select(
        *DOCUMENT_KEY, F.slice("terms", 1, top_n).alias("top")
    ).select(
        *DOCUMENT_KEY,
        F.col("top.term").alias("top_terms"),
        reason_label("top.theme").alias("reason")
    )


def _compute_tfidf_batch(
    cohorts: pa.Array, tokens: pa.ListArray, vocabulary: pa.Table
) -> pa.ListArray:
    """Compute TF-IDF `terms` for a batch of documents, breaking weight ties by `vocabulary` order."""
    parent_indices = pc.list_parent_indices(tokens)
    vocab_indices = pc.index_in(
        pc.binary_join_element_wise(
            cohorts.take(parent_indices), tokens.flatten(), " "
        ),
        pc.binary_join_element_wise(vocabulary["cohort"], vocabulary["term"], " "),
    )
    # Encode each (document, term) pair as one integer so that a single sort can count all pairs.
    pair_keys = pc.add(
        pc.multiply(parent_indices, vocabulary.num_rows), vocab_indices
    ).drop_null()
    pair_keys, counts = np.unique(pair_keys.to_numpy(), return_counts=True)
    doc_indices, term_indices = np.divmod(pair_keys, vocabulary.num_rows)

    tfidf = counts * vocabulary["idf"].to_numpy()[term_indices]
    weights = tfidf / np.sqrt(np.bincount(doc_indices, tfidf * tfidf))[doc_indices]
    sort_order = np.lexsort((term_indices, -tfidf, doc_indices))
    term_metadata = vocabulary.select(["term", "term_id", "theme"]).take(
        term_indices[sort_order]
    )
    terms = pa.StructArray.from_arrays(
        [
            *(column.combine_chunks() for column in term_metadata),
            counts[sort_order],
            weights[sort_order],
        ],
        [*term_metadata.column_names, "term_count", "weight"],
    )
    return pa.ListArray.from_arrays(
        doc_indices.searchsorted(np.arange(len(tokens) + 1)), terms
    )
