"""Approximate aggregations using fixed-size sketches that are built per task and then merged."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.arrays import count_below
from marketlens.functions.columns import clamp
from marketlens.functions.dates import month_id
from marketlens.operators.profiling import QUARTILES
from marketlens.operators.sentiment import with_satisfaction_from_quantiles
from marketlens.operators.warehouse import with_category
from marketlens.session import materialize

ALL_TIME_MONTH_ID = 0

# Number of intermediate groups that task-level sketches are merged into before the final merge.
_MERGE_GROUPS = 64


def estimate_distinct_buyers(
    orders: DataFrame,
    items: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    precision_bits: int = 13,
) -> DataFrame:
    """Estimate distinct buyers per category, by month and for all time (`month_id` 0).

    HyperLogLog's relative error is about 1.2% at 13 bits and halves with every two extra bits.
    """
    buyers = orders.join(customers, "customer_id").select(
        "order_id",
        month_id().alias("month_id"),
        F.xxhash64("customer_unique_id").alias("person"),
    )
    monthly_sketches = (
        with_category(items, products)
        .join(buyers, "order_id")
        .groupBy("category", "month_id")
        .agg(
            F.count("*").alias("rows"),
            F.hll_sketch_agg("person", precision_bits).alias("people"),
        )
    )
    return (
        monthly_sketches.withColumn(
            "month_id", F.explode(F.array("month_id", F.lit(ALL_TIME_MONTH_ID)))
        )
        .groupBy("category", "month_id")
        .agg(
            F.sum("rows").alias("item_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("people")).alias("buyers"),
        )
    )


def estimate_price_quartiles(items: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Return each seller's exact price range and approximate quartiles (rank error <= 1/accuracy)."""
    quartiles = F.percentile_approx("price", list(QUARTILES.values()), accuracy)
    return items.groupBy("seller_id").agg(
        F.count("*").alias("item_rows"),
        F.min("price").alias("min_price"),
        *(quartiles[index].alias(name) for index, name in enumerate(QUARTILES)),
        F.max("price").alias("max_price"),
    )


def estimate_best_sellers(items: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return every product with at least `min_share` of all units, and none below half that share.

    A frequent-items sketch with m counters has an error of at most 3.5/m of all units. It is sized
    to keep the error within a quarter of `min_share`, with the threshold midway between the bounds.
    """
    num_counters = int(16 / min_share)
    sketches = items.groupBy(
        (F.spark_partition_id() % _MERGE_GROUPS).alias("merge_group")
    ).agg(
        F.expr(f"approx_top_k_accumulate(product_id, {num_counters})").alias("sketch"),
        F.count("*").alias("rows"),
    )
    # Group by a constant so that empty input yields no rows; merging zero sketches would fail.
    merged = sketches.groupBy(F.lit(True)).agg(
        F.expr(f"approx_top_k_combine(sketch, {num_counters})").alias("sketch"),
        F.sum("rows").alias("total_units"),
    )
    candidates = F.expr(f"approx_top_k_estimate(sketch, {int(2 / min_share)})")
    estimates = merged.select(
        F.inline(candidates).alias("product_id", "units"), "total_units"
    )
    return estimates.filter(F.col("units") >= 0.75 * min_share * F.col("total_units"))


def with_approximate_satisfaction(
    scored_reviews: DataFrame, num_knots: int = 1000
) -> DataFrame:
    """Approximate `with_satisfaction` using a sketch, with quantile error up to about 1/num_knots."""
    scored_reviews = materialize(scored_reviews)
    score = F.col("hybrid_score").cast("double")
    probabilities = ", ".join(f"{(i + 0.5) / num_knots}D" for i in range(num_knots))
    sketch = F.percentile_approx(
        score, F.expr(f"array({probabilities})"), 10 * num_knots
    )
    summary = scored_reviews.agg(F.count("*"), F.min(score), F.max(score), sketch)
    num_reviews, min_score, max_score, knots = summary.first()
    below, at_or_below = (
        count_below(knots or [], "double", score, inclusive)
        for inclusive in (False, True)
    )
    avg_rank = clamp(
        (below + at_or_below) * (num_reviews / (2 * num_knots)) - 0.5,
        1,
        num_reviews - 2,
    )
    quantile = (
        F.when(score == F.lit(min_score), 0.0)
        .when(score == F.lit(max_score), 1.0)
        .otherwise(avg_rank / max(num_reviews - 1, 1))
    )
    quantiles = (
        scored_reviews.select("hybrid_score")
        .distinct()
        .withColumn("quantile", quantile)
    )
    return with_satisfaction_from_quantiles(scored_reviews, quantiles)
