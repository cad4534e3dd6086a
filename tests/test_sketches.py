"""Tests that compare sketch-based approximations with exact results."""

from statistics import NormalDist

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlens.operators import sketches
from marketlens.plans import profiles, reviews, reviews_sql
from marketlens.plans.inputs_sql import PRODUCTS, SOLD_ITEMS
from tests.support import assert_same_rows


@pytest.fixture(params=["large", "awkward"])
def data(request):
    return request.getfixturevalue(request.param)


def test_distinct_buyers(spark, data):
    approx = profiles.approx_distinct_buyers(spark, data.folder).toArrow()
    exact = data.sql(f"""
        SELECT kind AS category, coalesce(month, 0) AS month_id, count(*) AS item_rows,
               count(DISTINCT customer_unique_id) AS people
        FROM (SELECT *, coalesce(category, 'Unknown') AS kind, date_id // 100 AS month
              FROM {SOLD_ITEMS} JOIN raw_customers USING (customer_id)
              LEFT JOIN {PRODUCTS} USING (product_id))
        GROUP BY GROUPING SETS ((kind, month), (kind))""")
    assert_same_rows(approx.drop_columns("buyers"), exact.drop_columns("people"))
    merged = approx.to_pandas().merge(exact.to_pandas())
    error = (merged.buyers - merged.people).abs()
    assert (error <= np.maximum(0.05 * merged.people, 2)).all()


def test_price_quartiles(spark, data):
    approx = profiles.approx_price_quartiles(spark, data.folder).collect()
    exact = data.sql(
        "SELECT seller_id, list(price ORDER BY price) FROM raw_order_items GROUP BY 1"
    )
    prices_by_seller = dict(zip(*exact.to_pydict().values()))
    assert len(approx) == len(prices_by_seller)
    for seller, row_count, min_price, *quartiles, max_price in approx:
        prices = prices_by_seller[seller]
        assert (row_count, min_price, max_price) == (len(prices), prices[0], prices[-1])
        assert quartiles == sorted(quartiles)
        for quantile, price in zip((0.25, 0.5, 0.75), quartiles):
            ranks = [rank for rank, value in enumerate(prices, 1) if value == price]
            assert (
                min(abs(rank - quantile * row_count) for rank in ranks)
                <= 0.01 * row_count + 1
            )


def assert_best_sellers(estimates, exact_counts):
    total = sum(exact_counts.values())
    reported_ids = {row.product_id for row in estimates}
    assert {
        product for product, units in exact_counts.items() if units >= 0.002 * total
    } <= reported_ids
    assert len(reported_ids) == len(estimates)
    for product, units, total_units in estimates:
        assert (
            exact_counts[product] >= 0.001 * total >= abs(units - exact_counts[product])
        )
        assert total_units == total


def test_best_sellers(spark, data):
    exact = data.sql("SELECT product_id, count(*) FROM raw_order_items GROUP BY 1")
    approx = profiles.approx_best_sellers(spark, data.folder).collect()
    assert_best_sellers(approx, dict(zip(*exact.to_pydict().values())))


def test_best_sellers_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = F.col("id")
    product = (
        F.when(row_id % 2 == 0, -F.floor(F.sqrt(row_id)))
        .otherwise(row_id)
        .cast("string")
    )
    items = spark.range(220_000, numPartitions=3).select(product.alias("product_id"))
    approx = sketches.estimate_best_sellers(items).collect()
    assert approx
    assert_best_sellers(approx, dict(items.groupBy("product_id").count().collect()))


def test_best_sellers_with_empty_input(spark, empty):
    assert profiles.approx_best_sellers(spark, empty.folder).collect() == []


def test_approximate_satisfaction(spark, data):
    join_keys = ["review_id", "order_id", "hybrid_score"]
    approx = reviews.approx_satisfaction_scores(spark, data.folder).toArrow()
    exact = data.sql(reviews_sql.SATISFACTION_SCORES)
    assert_same_rows(approx.select(join_keys), exact.select(join_keys))
    merged = approx.to_pandas().merge(
        exact.to_pandas(), on=join_keys, suffixes=("", "_exact")
    )
    scale = (
        merged.drop(columns=join_keys[:2]).drop_duplicates().sort_values("hybrid_score")
    )
    assert (
        scale.hybrid_score.is_unique
        and scale.satisfaction_score.is_monotonic_increasing
    )
    for _, quantile, score, exact_quantile, _ in scale.itertuples(index=False):
        if exact_quantile in (0, 1):
            assert (quantile, score) == (exact_quantile, 100 * exact_quantile)
        else:
            assert quantile == pytest.approx(exact_quantile, abs=0.005)
            assert score == pytest.approx(
                np.clip(NormalDist(50, 15).inv_cdf(quantile), 0, 100)
            )
