"""Management reports over the financial fact tables and the raw sales tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.columns import safe_divide
from marketlens.functions.dates import month_id
from marketlens.functions.money import CENT, round_money, money_sum
from marketlens.labels import UNKNOWN
from marketlens.operators.finance import (
    STANDARD_FEE_SCHEDULE,
    FeeSchedule,
    is_delivered,
)
from marketlens.operators.ranking import rank_descending, top_per_group
from marketlens.operators.relational import lookup, reconcile, sum_by_key
from marketlens.operators.subscriptions import bill_months, seller_monthly_gmv
from marketlens.operators.warehouse import (
    ITEM_KEY,
    PAYMENT_KEY,
    REVIEW_KEY,
    with_category,
)
from marketlens.session import materialize

ORDER_ECONOMICS_QUERY = """
SELECT order_id,
       marketing_channel,
       COUNT(*) AS item_rows,
       CAST(SUM(price) AS DECIMAL(18, 2)) AS price,
       CAST(SUM(acquisition_cost) AS DECIMAL(18, 2)) AS acquisition_cost,
       CAST(SUM(commission_revenue) AS DECIMAL(18, 2)) AS commission_revenue,
       CAST(SUM(net_contribution) AS DECIMAL(18, 2)) AS net_contribution
FROM fact_financials
GROUP BY order_id, marketing_channel
"""


def build_pnl_report(pnl: DataFrame) -> DataFrame:
    """Return the key daily P&L metrics, sorted by date."""
    return pnl.select(
        "date_id",
        "total_marketing_spend",
        "acquisition_cost",
        "marketing_waste",
        "net_profit_loss",
    ).orderBy("date_id")


def select_item_economics(financials: DataFrame) -> DataFrame:
    """Select each item's price, acquisition cost, commission revenue and net contribution."""
    return financials.select(
        *ITEM_KEY,
        "marketing_channel",
        "price",
        "acquisition_cost",
        "commission_revenue",
        "net_contribution",
    )


def compute_monthly_waste(daily_pnl: DataFrame) -> DataFrame:
    """Compute the percentage of each month's advertising spend not attributed to any order."""
    amount_cols = ["total_marketing_spend", "marketing_waste"]
    return sum_by_key(_with_month(daily_pnl), ["month_id"], amount_cols).withColumn(
        "waste_pct",
        safe_divide(F.col("marketing_waste") * 100, "total_marketing_spend"),
    )


def build_monthly_statement(
    financials: DataFrame, pnl: DataFrame, subscriptions: DataFrame
) -> DataFrame:
    """Combine the totals of the three financial fact tables into one row per month."""
    one = F.lit(1).cast("long")
    fact_dfs = [
        _with_month(financials).select(
            "month_id",
            one.alias("item_rows"),
            F.col("price").alias("gmv"),
            "net_contribution",
        ),
        _with_month(pnl).select(
            "month_id", "total_marketing_spend", "marketing_waste", "net_profit_loss"
        ),
        _with_month(subscriptions).select(
            "month_id",
            one.alias("billed_sellers"),
            F.col("subscription_fee").alias("subscription_fees"),
        ),
    ]
    return reconcile(fact_dfs, ["month_id"])


def compute_channel_return(financials: DataFrame, media: DataFrame) -> DataFrame:
    """Compute each channel's monthly return on its total spend, including wasted spend."""
    channel = F.coalesce("marketing_channel", F.lit(UNKNOWN)).alias("channel")
    sales = (
        _with_month(financials)
        .groupBy("month_id", channel)
        .agg(
            F.count_distinct("order_id").alias("order_count"),
            money_sum("price").alias("gmv"),
            money_sum(F.col("net_contribution") + F.col("acquisition_cost")).alias(
                "margin"
            ),
        )
    )
    spend = _with_month(media).select("month_id", "channel", "spend")
    return reconcile([spend, sales], ["month_id", "channel"]).withColumns(
        {
            "net_return": round_money(F.col("margin") - F.col("spend")),
            "cost_per_order": safe_divide("spend", "order_count"),
            "return_on_spend": F.when(
                F.col("spend") > 0, safe_divide("margin", "spend")
            ),
        }
    )


def rank_sellers_by_profit(financials: DataFrame) -> DataFrame:
    """Rank sellers by net contribution plus subscription fees."""
    amount_cols = ("commission_revenue", "sla_penalty", "net_contribution")
    # Each order belongs to one month, so a seller's monthly distinct order counts are additive.
    monthly_totals = seller_monthly_gmv(
        financials,
        F.count_distinct("order_id").alias("order_count"),
        *(money_sum(name).alias(name) for name in amount_cols),
    )
    billed_months = bill_months(monthly_totals).withColumnRenamed(
        "subscription_fee", "subscription_fees"
    )
    seller_totals = sum_by_key(
        billed_months,
        ["seller_id"],
        ["order_count", "gmv", *amount_cols, "subscription_fees"],
    ).withColumn(
        "total_profit",
        round_money(F.col("net_contribution") + F.col("subscription_fees")),
    )
    return rank_descending(materialize(seller_totals), "total_profit", "profit_rank")


def get_top_products_by_category(
    financials: DataFrame, products: DataFrame, limit: int = 5
) -> DataFrame:
    """Return each category's top products by net contribution. `financials` needs `product_id`."""
    product_sales = financials.groupBy("product_id").agg(
        F.count("*").alias("units"),
        money_sum("price").alias("gmv"),
        money_sum("net_contribution").alias("net_contribution"),
    )
    product_sales = materialize(with_category(product_sales, products))
    top_products = top_per_group(
        product_sales, ["category"], [F.desc("net_contribution"), "product_id"], limit
    )
    category_gmv = product_sales.groupBy("category").agg(
        F.sum("gmv").alias("category_gmv")
    )
    return top_products.join(category_gmv, "category").select(
        "category",
        "position",
        "product_id",
        "units",
        "gmv",
        "net_contribution",
        safe_divide("gmv", "category_gmv").alias("gmv_share"),
    )


def summarize_late_deliveries(
    orders: DataFrame,
    items: DataFrame,
    customers: DataFrame,
    reviews: DataFrame,
    fee_schedule: FeeSchedule = STANDARD_FEE_SCHEDULE,
) -> DataFrame:
    """Summarize late deliveries, SLA penalties and review scores per month and customer state."""
    delivered_orders = orders.filter(is_delivered()).select(
        "order_id",
        "customer_id",
        month_id().alias("month_id"),
        fee_schedule.is_late().alias("is_late"),
    )
    customer_states = customers.select("customer_id", "customer_state")
    ratings = (
        reviews.select(*REVIEW_KEY, "review_score")
        .distinct()
        .groupBy("order_id")
        .agg(F.sum("review_score").alias("stars"), F.count("*").alias("reviews"))
    )
    is_late = F.col("is_late")
    mean_ratings = [
        safe_divide(
            *(
                F.sum(F.when(condition, F.col(column)))
                for column in ("stars", "reviews")
            )
        ).alias(name)
        for name, condition in {
            "late_stars": is_late,
            "on_time_stars": ~is_late,
        }.items()
    ]
    return (
        lookup(
            delivered_orders,
            customer_states,
            "customer_id",
            defaults={"customer_state": UNKNOWN},
        )
        .join(sum_by_key(items, ["order_id"], ["freight_value"]), "order_id")
        .join(ratings, "order_id", "left")
        .groupBy("month_id", "customer_state")
        .agg(
            F.count("*").alias("delivered_orders"),
            F.count_if(is_late).alias("late_orders"),
            money_sum(fee_schedule.late_penalty("freight_value")).alias("sla_penalty"),
            *mean_ratings,
        )
    )


def find_payment_mismatches(items: DataFrame, payments: DataFrame) -> DataFrame:
    """Find orders whose paid and billed totals differ by over a cent, ignoring duplicate rows."""
    item_total = round_money(F.col("price") + F.col("freight_value"))
    deduped_items = items.select(*ITEM_KEY, item_total.alias("billed")).distinct()
    deduped_payments = payments.select(
        *PAYMENT_KEY, F.col("payment_value").alias("paid")
    ).distinct()
    one = F.lit(1).cast("long")
    amount_dfs = [
        deduped_items.select("order_id", "billed", one.alias("items")),
        deduped_payments.select("order_id", "paid", one.alias("payments")),
    ]
    difference = round_money(F.col("paid") - F.col("billed"))
    finding = (
        F.when(F.col("items") == 0, "no_items")
        .when(F.col("payments") == 0, "no_payment")
        .when(difference > 0, "overpaid")
        .otherwise("underpaid")
    )
    return (
        reconcile(amount_dfs, ["order_id"])
        .withColumns({"difference": difference, "finding": finding})
        .filter(F.abs("difference") > CENT)
        .select("order_id", "billed", "paid", "difference", "finding")
    )


def _with_month(df: DataFrame) -> DataFrame:
    return df.withColumn("month_id", month_id())
