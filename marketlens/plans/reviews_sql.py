"""DuckDB SQL reference implementations of the review queries that do not train a model."""

from marketlens.plans.inputs_sql import PRODUCTS

_REVIEWS = r"""(
SELECT *, regexp_extract_all(lower(review_comment_message), '[\pL\pN_]+') AS words
FROM (SELECT DISTINCT * FROM raw_reviews))"""

REVIEW_SENTIMENT = f"""
WITH tokens AS (
    SELECT *, lag(term) OVER (PARTITION BY review_id, order_id ORDER BY place) AS previous
    FROM (SELECT review_id, order_id, unnest(words) AS term, generate_subscripts(words, 1) AS place
          FROM {_REVIEWS})
), sums AS (
    SELECT review_id, order_id,
           sum(if(previous IN (SELECT term FROM review_lexicon WHERE is_negator), -0.74, 1)
               * valence) AS s
    FROM tokens JOIN review_lexicon USING (term) GROUP BY review_id, order_id
)
SELECT review_id, order_id, review_score,
       CAST(round(coalesce(s / sqrt(s * s + 15), 0), 4) AS DECIMAL(5, 4)) AS sentiment,
       CAST(if(coalesce(review_comment_message, '') = '', (review_score - 1) * 0.25,
               (review_score - 1) * 0.125 + (sentiment + 1) * 0.25)
            AS DECIMAL(7, 6)) AS hybrid_score
FROM {_REVIEWS} LEFT JOIN sums USING (review_id, order_id)
"""

# Invert the normal CDF with Newton's method on its power series. Scores are clipped before the
# 0.0001 and 0.9999 quantiles, so the input can safely be clamped to that range.
_INVERSE_NORMAL_CDF = """
list_reduce(
    [CAST(step AS DOUBLE) FOR step IN range(25)],
    lambda z, step: z + (least(greatest(quantile, 0.0001), 0.9999) - 0.5)
                        * sqrt(2 * pi()) * exp(z * z / 2)
                    - list_sum([pow(z, 2 * k + 1) * pow(2, k) * gamma(k + 1) / gamma(2 * k + 2)
                                FOR k IN range(60)]))
"""

SATISFACTION_SCORES = f"""
WITH scored AS MATERIALIZED ({REVIEW_SENTIMENT}),
ranked AS (
    SELECT DISTINCT hybrid_score,
           CASE WHEN hybrid_score = min(hybrid_score) OVER () THEN 0
                WHEN hybrid_score = max(hybrid_score) OVER () THEN 1
                ELSE (rank() OVER (ORDER BY hybrid_score) - 1
                      + (count(*) OVER (PARTITION BY hybrid_score) - 1) / 2)
                     / (count(*) OVER () - 1) END AS quantile
    FROM scored
), scale AS MATERIALIZED (
    SELECT *, least(greatest(50 + 15 * {_INVERSE_NORMAL_CDF}, 0), 100) AS satisfaction_score FROM ranked
)
SELECT review_id, order_id, hybrid_score, quantile, satisfaction_score
FROM scored JOIN scale USING (hybrid_score)
"""

SATISFACTION_HISTOGRAM = f"""
SELECT CAST(least(floor(satisfaction_score / 2), 49) AS INTEGER) AS bin,
       bin * 2e0 AS bin_start, bin * 2e0 + 2 AS bin_end, count(*) AS row_count,
       count(*) / sum(count(*)) OVER () AS share
FROM ({SATISFACTION_SCORES}) GROUP BY bin
"""

SATISFACTION_BY_CATEGORY_STATE = f"""
SELECT category, state AS customer_state, count(*) AS review_count,
       count(review_comment_message) / count(*) AS comment_rate, avg(review_score) AS avg_stars,
       avg(satisfaction_score) AS avg_satisfaction
FROM (SELECT DISTINCT raw_reviews.*, category, coalesce(customer_state, 'Unknown') AS state
      FROM raw_reviews
      JOIN raw_orders USING (order_id)
      JOIN raw_customers USING (customer_id)
      JOIN raw_order_items USING (order_id)
      JOIN {PRODUCTS} USING (product_id))
JOIN ({SATISFACTION_SCORES}) USING (review_id, order_id)
GROUP BY category, state
"""

RATING_COHORTS = f"""
SELECT review_id, order_id, if(review_score < mean, 'low', 'high') AS cohort, words
FROM (SELECT *, avg(review_score) OVER () AS mean FROM {_REVIEWS})
WHERE length(lower(review_comment_message)) > 3 AND review_score <> mean
"""

REVIEW_TERM_WEIGHTS = f"""
WITH counts AS (
    SELECT *, count(*) AS term_count
    FROM (SELECT review_id, order_id, cohort, count(*) OVER (PARTITION BY cohort) AS n,
                 unnest(words) AS term
          FROM ({RATING_COHORTS}))
    WHERE length(term) > 1 AND term NOT IN (SELECT term FROM review_lexicon WHERE is_stop_word)
    GROUP BY ALL
), vocabulary AS (
    SELECT cohort, term, ln((1 + n) / (1 + count(*))) + 1 AS idf
    FROM counts GROUP BY cohort, term, n HAVING count(*) BETWEEN 2 AND 0.95 * n
    QUALIFY row_number() OVER (PARTITION BY cohort ORDER BY sum(term_count) DESC, term) <= 1000
)
SELECT review_id, order_id, term, cohort, term_count,
       term_count * idf / sqrt(sum(pow(term_count * idf, 2)) OVER review) AS weight
FROM counts JOIN vocabulary USING (cohort, term)
WINDOW review AS (PARTITION BY review_id, order_id)
"""

REASON_FROM_THEMES = """
CASE WHEN cohort = 'low' THEN
    CASE WHEN 'not_received' IN themes THEN 'Order Not Received'
         WHEN 'delivery' IN themes THEN 'Delivery Delay / Issues'
         WHEN 'product' IN themes THEN 'Product Quality / Defect'
         WHEN 'service' IN themes THEN 'Customer Service Issue'
         WHEN 'mild_praise' IN themes THEN 'Mixed Feedback / Partial Satisfaction'
         ELSE 'General Dissatisfaction' END
     WHEN 'delivery' IN themes THEN 'Fast / On-time Delivery'
     WHEN 'product' IN themes THEN 'Good Product Quality'
     WHEN 'service' IN themes THEN 'Great Customer Service'
     WHEN 'praise' IN themes OR 'mild_praise' IN themes THEN 'Highly Recommended / General Praise'
     ELSE 'General Satisfaction' END
"""

REVIEW_KEYWORD_REASONS = f"""
SELECT review_id, order_id, cohort, top_terms, {REASON_FROM_THEMES} AS reason
FROM (SELECT review_id, order_id, cohort,
             list(term ORDER BY weight DESC, term)[:5] AS top_terms,
             list(theme ORDER BY weight DESC, term)[:5] AS themes
      FROM ({REVIEW_TERM_WEIGHTS}) LEFT JOIN review_lexicon USING (term)
      GROUP BY review_id, order_id, cohort)
"""
