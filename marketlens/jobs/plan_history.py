"""SCD Type 2 dimension of seller plans: one row per interval of consecutive months on a plan."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.dates import from_date_id, to_date_id
from marketlens.functions.money import money_sum
from marketlens.session import materialize
from marketlens.sources.store import TableStore

TABLE = "dim_seller_plans"


def apply_bills(store: TableStore, bills: DataFrame) -> None:
    """Merge a batch of `seller_subscriptions` rows into the stored plan history.

    Batches must arrive in month order. Months before a seller's stored `billed_until` watermark
    are already loaded and are skipped, so replaying a batch is idempotent.
    """
    updates = bills.select(
        "seller_id",
        F.col("date_id").alias("valid_from"),
        to_date_id(F.add_months(from_date_id(), 1)).alias("billed_until"),
        "plan_type",
        F.col("subscription_fee").alias("fees"),
    )
    with store.transaction() as txn:
        existing = txn.get(TABLE, like=updates).select(updates.columns)
        intervals = existing.withColumn(
            "stored_until", F.col("billed_until")
        ).unionByName(updates, True)
        watermark = F.max("stored_until").over(Window.partitionBy("seller_id"))
        is_replay = F.col("stored_until").isNull() & (F.col("valid_from") < watermark)
        deduplicated = intervals.withColumn("is_replay", is_replay).filter(
            "is_replay IS NOT TRUE"
        )
        txn.replace(
            TABLE,
            _merge_plan_intervals(
                deduplicated, intervals.agg(F.max("billed_until")).first()[0]
            ),
        )


def load_history(
    store: TableStore, bills: DataFrame, months_per_load: int = 12
) -> DataFrame:
    """Load all bills in batches of `months_per_load` months and return the plan history."""
    bills = materialize(bills)
    months = sorted(month for (month,) in bills.select("date_id").distinct().collect())
    for start in range(0, max(len(months), 1), months_per_load):
        batch_months = months[start : start + months_per_load]
        apply_bills(store, bills.filter(F.col("date_id").isin(batch_months)))
    return store[TABLE].drop("billed_until")


def _merge_plan_intervals(
    intervals: DataFrame, max_billed_until: int | None
) -> DataFrame:
    """Merge each seller's consecutive same-plan intervals. Those ending at `max_billed_until` are current."""
    seller_window = Window.partitionBy("seller_id").orderBy("valid_from")
    is_plan_change = ~F.col("plan_type").eqNullSafe(F.col("plan_before"))
    is_current = F.max("billed_until") == F.lit(max_billed_until)
    return (
        intervals.withColumn("plan_before", F.lag("plan_type").over(seller_window))
        .withColumn("run", F.count_if(is_plan_change).over(seller_window))
        .groupBy("seller_id", "run")
        .agg(
            F.min("valid_from").alias("valid_from"),
            F.when(~is_current, F.max("billed_until")).alias("valid_to"),
            F.min("plan_type").alias("plan_type"),
            F.min_by("plan_before", "valid_from").alias("previous_plan"),
            is_current.alias("is_current"),
            money_sum("fees").alias("fees"),
            F.max("billed_until").alias("billed_until"),
        )
        .drop("run")
    )
