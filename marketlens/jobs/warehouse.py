"""Build the star schema and validate its raw source tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.dates import Period
from marketlens.functions.money import round_money, money_sum
from marketlens.operators import warehouse as model
from marketlens.operators.integrity import summarize_integrity_checks, rejected_rows
from marketlens.operators.relational import union_by_name
from marketlens.sources.store import TableStore, with_month_partition
from marketlens.sources.tables import Tables

TABLE_KEYS = {
    "dim_sellers": ("seller_id",),
    "dim_customers": ("customer_id",),
    "dim_products": ("product_id",),
    "dim_date": ("date_id",),
    "fact_orders": model.ITEM_KEY,
    "fact_payments": model.PAYMENT_KEY,
    "fact_reviews": model.REVIEW_KEY,
}
CONTROL_TOTAL_COLUMNS = {"fact_orders": "total_value", "fact_payments": "payment_value"}


def build_dimensions(
    raw: Tables, calendar: Period = model.CALENDAR_PERIOD
) -> dict[str, DataFrame]:
    products = model.dim_products(raw["raw_products"], raw["raw_category_translation"])
    return {
        "dim_sellers": model.dim_sellers(raw["raw_sellers"]),
        "dim_customers": model.dim_customers(raw["raw_customers"]),
        "dim_products": products,
        "dim_date": model.dim_date(products.sparkSession, calendar),
    }


def build_warehouse(
    warehouse: TableStore, raw: Tables, calendar: Period = model.CALENDAR_PERIOD
) -> None:
    """Atomically overwrite all dimension and fact tables and register them in the catalog."""
    facts = {
        "fact_orders": with_month_partition(
            model.fact_orders(raw["raw_orders"], raw["raw_order_items"])
        ),
        "fact_payments": model.build_fact_payments(raw["raw_payments"]),
        "fact_reviews": model.fact_reviews(raw["raw_reviews"]),
    }
    warehouse.replace({**facts, **build_dimensions(raw, calendar)})
    warehouse.register()


def warehouse_report(warehouse: Tables) -> DataFrame:
    """Return the row count, distinct key count and control total of each warehouse table."""

    def summarize_table(name: str) -> DataFrame:
        amount = (
            money_sum(CONTROL_TOTAL_COLUMNS[name])
            if name in CONTROL_TOTAL_COLUMNS
            else round_money(F.lit(None))
        )
        return warehouse[name].agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.count_distinct(*TABLE_KEYS[name]).alias("key_count"),
            amount.alias("amount"),
        )

    return union_by_name(map(summarize_table, TABLE_KEYS))


def validate_raw_tables(store: TableStore, raw: Tables) -> DataFrame:
    """Write invalid raw rows to `rejected_rows` and return the failure count for each check."""
    with store.transaction() as txn:
        return summarize_integrity_checks(
            raw, txn.replace("rejected_rows", rejected_rows(raw))
        )
