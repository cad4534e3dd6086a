"""Duplicate and referential integrity checks for the raw tables.

Failures are rare, so a check first finds the failing keys from the key columns alone and then
fetches their rows. As long as those keys are few enough to broadcast, full rows are not shuffled.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.operators.relational import lookup, reconcile, union_by_name
from marketlens.operators.warehouse import ITEM_KEY, PAYMENT_KEY, REVIEW_KEY
from marketlens.session import broadcast_if_small, map_concurrently, materialize
from marketlens.sources.tables import Tables


@dataclass(frozen=True)
class ForeignKeyCheck:
    """Flags rows of `table` whose non-null `key` has no match in `target`."""

    name: str
    table: str
    key: str
    target: str

    def failures(self, tables: Tables) -> DataFrame:
        df = tables[self.table]
        target_keys = tables[self.target].select(self.key, F.lit(1).alias("listings"))
        orphan_keys = reconcile([df.select(self.key), target_keys], [self.key]).filter(
            "listings = 0"
        )
        return _filter_by_keys(df, orphan_keys.select(self.key)).withColumn(
            "occurrences", F.lit(1)
        )


@dataclass(frozen=True)
class DuplicateCheck:
    """Flags duplicate rows, reporting each once with its number of extra copies."""

    name: str
    table: str
    keys: tuple[str, ...]

    def failures(self, tables: Tables) -> DataFrame:
        df = tables[self.table]
        duplicate_keys = (
            df.groupBy(*self.keys).count().filter("count > 1").select(*self.keys)
        )
        duplicate_count = (F.count("*") - 1).alias("occurrences")
        return (
            _filter_by_keys(df, duplicate_keys)
            .groupBy(*df.columns)
            .agg(duplicate_count)
        )


Check = ForeignKeyCheck | DuplicateCheck

CHECKS = (
    ForeignKeyCheck("items_without_order", "raw_order_items", "order_id", "raw_orders"),
    ForeignKeyCheck(
        "items_without_product", "raw_order_items", "product_id", "raw_products"
    ),
    ForeignKeyCheck(
        "items_without_seller", "raw_order_items", "seller_id", "raw_sellers"
    ),
    ForeignKeyCheck(
        "orders_without_items", "raw_orders", "order_id", "raw_order_items"
    ),
    ForeignKeyCheck(
        "orders_without_customer", "raw_orders", "customer_id", "raw_customers"
    ),
    ForeignKeyCheck("payments_without_order", "raw_payments", "order_id", "raw_orders"),
    ForeignKeyCheck("reviews_without_order", "raw_reviews", "order_id", "raw_orders"),
    ForeignKeyCheck(
        "products_without_translation",
        "raw_products",
        "product_category_name",
        "raw_category_translation",
    ),
    DuplicateCheck("repeated_items", "raw_order_items", ITEM_KEY),
    DuplicateCheck("repeated_payments", "raw_payments", PAYMENT_KEY),
    DuplicateCheck("repeated_reviews", "raw_reviews", REVIEW_KEY),
)


def rejected_rows(tables: Tables, checks: Sequence[Check] = CHECKS) -> DataFrame:
    """Return each failing row as a JSON `record`, with its check name and occurrence count."""

    def run_check(check: Check) -> DataFrame:
        return check.failures(tables).select(
            F.lit(check.name).alias("check_name"),
            F.lit(check.table).alias("table_name"),
            F.to_json(F.struct(*tables[check.table].columns)).alias("record"),
            F.col("occurrences").cast("long"),
        )

    return union_by_name(
        map_concurrently(tables[checks[0].table].sparkSession, run_check, checks)
    )


def summarize_integrity_checks(
    tables: Tables, rejected_rows: DataFrame, checks: Sequence[Check] = CHECKS
) -> DataFrame:
    """Count checked and failed rows per check, including checks with no failures."""
    row_counts = [
        tables[table]
        .agg(F.count("*").alias("rows_checked"))
        .withColumn(
            "check_name", F.explode(F.lit([c.name for c in checks if c.table == table]))
        )
        for table in sorted({check.table for check in checks})
    ]
    failure_counts = rejected_rows.select(
        "check_name", F.col("occurrences").alias("rows_failed")
    )
    return reconcile([*row_counts, failure_counts], ["check_name"])


def _filter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    return lookup(
        df, broadcast_if_small(materialize(keys_df)), keys_df.columns, "left_semi"
    )
