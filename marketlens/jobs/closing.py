"""Financial close job."""

from pyspark.sql import DataFrame

from marketlens.operators.reports import build_monthly_statement
from marketlens.operators.subscriptions import seller_subscriptions
from marketlens.session import run_concurrently
from marketlens.sources.store import TableStore, with_month_partition


def close_books(
    warehouse: TableStore, financials_df: DataFrame, pnl_df: DataFrame
) -> DataFrame:
    """Atomically overwrite the three financial fact tables and return their monthly statement."""
    with warehouse.transaction() as txn:

        def write_financials_and_subscriptions() -> None:
            stored_df = txn.replace(
                "fact_financials", with_month_partition(financials_df)
            )
            txn.replace("fact_seller_subscriptions", seller_subscriptions(stored_df))

        def write_daily_pnl() -> None:
            txn.replace("fact_daily_pnl", pnl_df)

        run_concurrently(
            warehouse.spark, write_financials_and_subscriptions, write_daily_pnl
        )
    return build_monthly_statement(
        txn["fact_financials"], txn["fact_daily_pnl"], txn["fact_seller_subscriptions"]
    )
