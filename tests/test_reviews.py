"""Tests for sentiment, satisfaction scoring and topic modelling. All review text is synthetic."""

import math
from decimal import Decimal
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlens.operators import sentiment, terms
from marketlens.operators.factorization import factorize
from marketlens.operators.topics import fit_topics
from marketlens.plans import reviews as plans
from marketlens.plans import reviews_sql
from marketlens.plans.inputs_sql import PRODUCTS
from tests.awkward import EDGE_CASE_TABLES
from tests.support import assert_same_rows, table, collect_sorted_tuples


@pytest.fixture(scope="module")
def lexicon(spark):
    return table(spark, "review_lexicon", EDGE_CASE_TABLES["review_lexicon"])


def make_reviews(spark, rated_messages):
    rows = [
        {
            "review_id": f"r{i:03d}",
            "review_score": rating,
            "review_comment_message": message,
        }
        for i, (rating, message) in enumerate(rated_messages)
    ]
    return table(spark, "raw_reviews", rows)


def brute_force_explained_sum_of_squares(matrix, topics):
    """Return the total explained sum of squares using each row's optimal non-negative loadings."""
    best = np.zeros(len(matrix))
    for size in range(1, len(topics) + 1):
        for subset in map(list, combinations(range(len(topics)), size)):
            loadings = matrix @ np.linalg.pinv(topics[subset])
            explained = (loadings * (matrix @ topics[subset].T)).sum(axis=1)
            best = np.maximum(best, np.where((loadings >= 0).all(axis=1), explained, 0))
    return best.sum()


def test_scoring_combines_valence_negation_and_rating(spark, lexicon):
    long_text = "x " * 9999 + "ruim"
    messages = [
        (5, None),
        (5, ""),
        (5, " "),
        (3, "BOM"),
        (3, "não... bom"),
        (1, long_text),
    ]
    valences = [0, 0, 0, 1.8, -0.3 - 0.74 * 1.8, -2.4]
    expected_sentiments = [
        round(valence / math.sqrt(valence**2 + 15), 4) for valence in valences
    ]
    scored = sentiment.score_reviews(make_reviews(spark, messages), lexicon)
    _, actual_sentiments, actual_scores = zip(
        *collect_sorted_tuples(scored, "review_id", "sentiment", "hybrid_score")
    )
    assert list(actual_sentiments) == expected_sentiments
    assert actual_scores[:4] == pytest.approx(
        [1, 1, 0.75, 0.25 + (expected_sentiments[3] + 1) / 4]
    )


@pytest.mark.parametrize(
    ("scores", "expected"),
    [
        ([0, 0.25, 0.5, 0.75, 1], [0, 39.88, 50, 60.12, 100]),
        ([0.5, 0.5], [0, 0]),
        ([1], [0]),
    ],
)
def test_hybrid_scores_map_to_satisfaction_scale(spark, scores, expected):
    df = spark.createDataFrame(
        [(Decimal(s),) for s in scores], "hybrid_score decimal(7,6)"
    )
    actual = collect_sorted_tuples(
        sentiment.with_satisfaction(df), "satisfaction_score"
    )
    assert [round(score, 2) for (score,) in actual] == expected


def test_reason_label_depends_on_cohort(spark):
    df = spark.createDataFrame([("low",), ("high",)], "cohort string")
    labelled = df.select(
        "cohort", terms.reason_label(F.lit(["delivery", "not_received"]))
    )
    assert collect_sorted_tuples(labelled) == [
        ("high", "Fast / On-time Delivery"),
        ("low", "Order Not Received"),
    ]


def test_model_recovers_synthetic_topics(spark, lexicon):
    messages = [
        (1, " ".join(f"w{topic}x{word}" for word in range(6) if word != i % 6))
        for topic in range(4)
        for i in range(10 + 3 * topic)
    ]
    model = fit_topics(
        make_reviews(spark, [*messages, (5, "too few to model")]), lexicon
    )
    assignments = collect_sorted_tuples(
        model.assignments(), "review_id", "topic", "top_terms"
    )
    assert (
        len(assignments) == len(messages)
        and len({topic for _, topic, _ in assignments}) == 4
    )
    for (_, message), (_, _, top_terms) in zip(messages, assignments):
        assert {term[:2] for term in top_terms} == {message[:2]}


def test_cohorts_with_single_term_or_empty_vocabulary_get_reasons(spark, lexicon):
    messages = (
        [(1, "entrega")] * 5 + [(1, "!!!!")] * 5 + [(5, f"only{n}") for n in range(10)]
    )
    model = fit_topics(make_reviews(spark, messages), lexicon)
    assert collect_sorted_tuples(model.topic_terms()) == [
        ("low", topic, "entrega", 1, 1) for topic in range(4)
    ]
    groups = model.assignments().groupBy("cohort", "topic", "top_terms", "reason")
    assert collect_sorted_tuples(groups.count()) == [
        ("high", 0, [], "General Satisfaction", 10),
        ("low", 0, ["entrega"], "Delivery Delay / Issues", 10),
    ]


def test_topic_fit_is_close_to_truncated_svd_bound(spark, dataset):
    topic_terms = plans.review_topic_terms(spark, dataset.folder).toPandas()
    weights = dataset.sql(reviews_sql.REVIEW_TERM_WEIGHTS).to_pandas()
    assert (topic_terms.weight >= 0).all() and (
        topic_terms.groupby(["cohort", "topic"]).weight.max() > 0
    ).all()
    ranked = topic_terms.sort_values(["weight", "term"], ascending=[False, True])
    assert (
        ranked.groupby(["cohort", "topic"]).cumcount() + 1 == ranked.term_rank
    ).all()
    for cohort, cohort_weights in weights.groupby("cohort"):
        matrix = cohort_weights.pivot(
            index=["review_id", "order_id"], columns="term", values="weight"
        )
        topics = topic_terms[topic_terms.cohort == cohort].pivot(
            index="topic", columns="term", values="weight"
        )
        assert list(topics.index) == [0, 1, 2, 3] and list(topics) == list(matrix)
        matrix = matrix.fillna(0).to_numpy()
        upper_bound = (np.linalg.svd(matrix, compute_uv=False)[:4] ** 2).sum()
        assert (
            brute_force_explained_sum_of_squares(matrix, topics.to_numpy())
            >= 0.9 * upper_bound
        )


def test_topics_do_not_depend_on_row_order(spark, sample, reshuffled_sample):
    original, shuffled = (
        plans.review_topic_terms(spark, data.folder).drop("term_rank")
        for data in (sample, reshuffled_sample)
    )
    assert_same_rows(original, shuffled)


def test_topic_assignments_match_review_terms(spark, sample):
    assignments = plans.review_topic_assignments(spark, sample.folder).toArrow()
    cohort_stats = sample.sql(
        f"""
        SELECT cohort, count(*) AS reviews, count(DISTINCT topic) AS topics,
               count(DISTINCT (topic, top_terms)) AS term_lists,
               bool_and(topic = list_position(topic_weights, list_max(topic_weights)) - 1
                        AND list_min(topic_weights) >= 0
                        AND (has_terms OR list_max(topic_weights) = 0)
                        AND reason = {reviews_sql.REASON_FROM_THEMES}) AS consistent,
               avg(list_has_any(words, top_terms)::INT) FILTER (has_terms) AS mentioned
        FROM (SELECT *, (SELECT list(theme) FROM review_lexicon WHERE term IN top_terms) AS themes,
                     review_id || order_id IN (
                         SELECT review_id || order_id FROM ({reviews_sql.REVIEW_TERM_WEIGHTS})
                     ) AS has_terms
              FROM assigned JOIN ({reviews_sql.RATING_COHORTS}) USING (review_id, order_id, cohort))
        GROUP BY cohort""",
        assigned=assignments,
    ).to_pandas()
    expected_count = sample.sql(reviews_sql.RATING_COHORTS).num_rows
    assert cohort_stats.reviews.sum() == assignments.num_rows == expected_count
    assert list(cohort_stats.topics) == list(cohort_stats.term_lists) == [4, 4]
    assert cohort_stats.consistent.all() and (cohort_stats.mentioned >= 0.65).all()


def test_enriched_reviews_join_scores_and_reasons_to_distinct_items(
    spark, store, dataset
):
    enriched = plans.enrich_reviews(spark, dataset.folder, store.root)
    expected = dataset.sql(
        f"""
        SELECT DISTINCT review_id, order_id, order_item_id, review_score, product_id, category,
               customer_state, customer_city, satisfaction_score, cohorts.cohort,
               coalesce(reason, 'No Comment / Neutral') AS satisfaction_reason
        FROM raw_reviews
        JOIN ({reviews_sql.SATISFACTION_SCORES}) USING (review_id, order_id)
        LEFT JOIN ({reviews_sql.RATING_COHORTS}) cohorts USING (review_id, order_id)
        LEFT JOIN assigned USING (review_id, order_id)
        JOIN raw_orders USING (order_id)
        JOIN raw_order_items USING (order_id)
        JOIN {PRODUCTS} USING (product_id)
        JOIN raw_customers USING (customer_id)""",
        assigned=plans.review_topic_assignments(spark, dataset.folder),
    )
    assert_same_rows(enriched, expected)
    reasons = store["reviews_enriched"].select("satisfaction_reason").distinct()
    assert collect_sorted_tuples(
        store["satisfaction_reasons"]
    ) == collect_sorted_tuples(reasons)
    expected_rate = dataset.value(
        "SELECT count(review_comment_message) / count(*) FROM raw_reviews"
    )
    assert collect_sorted_tuples(store["comment_rate"]) == [
        (pytest.approx(expected_rate),)
    ]


def test_scoring_stores_preview_and_summary(spark, store, small):
    scores = collect_sorted_tuples(
        plans.satisfaction_scores(spark, small.folder, store.root)
    )
    assert collect_sorted_tuples(store["review_score_preview"]) == scores[:10]
    values = np.array([row[-1] for row in scores])
    quartiles = np.quantile(values, [0, 0.25, 0.5, 0.75, 1])
    (summary,) = collect_sorted_tuples(store["satisfaction_summary"])
    expected = (len(values), values.mean(), values.std(ddof=1), *quartiles)
    assert summary[1:] == pytest.approx(expected)


def test_factorize_logs_non_convergence(spark, caplog):
    df = spark.createDataFrame(
        [("m", [0, 1], [1.0, 2.0])], ["matrix", "columns", "values"]
    )
    factorize(df.coalesce(1), {"m": 2}, rank=1, max_passes=1)
    assert "did not converge" in caplog.text


def test_undersized_cohort_keeps_label_and_gets_default_reason(spark, lexicon):
    reviews = make_reviews(spark, [(1, "entrega ruim"), (5, None)])
    labelled = fit_topics(reviews, lexicon).with_reason(reviews)
    assert collect_sorted_tuples(labelled, "cohort", "satisfaction_reason") == [
        (None, "No Comment / Neutral"),
        ("low", "No Comment / Neutral"),
    ]
