"""DuckDB reference SQL for the expected database totals after the financials are published."""

from marketlens.plans.finance_sql import (
    DAILY_PNL,
    ITEM_FINANCIALS,
    SELLER_SUBSCRIPTIONS,
)
from marketlens.plans.inputs_sql import money_sum, bigint_sum
from marketlens.plans.media_sql import MARKETING_DAILY


def _monthly_totals_query(table_name: str, source_sql: str, amount_column: str) -> str:
    return f"""
    SELECT '{table_name}' AS table_name, date_id // 100 AS month_id, count(*) AS row_count,
           {bigint_sum("len(cells) - list_count(cells)")} AS null_cells,
           {money_sum(amount_column)} AS amount
    FROM (SELECT *, list_value(UNPACK(COLUMNS(*)::VARCHAR)) AS cells FROM ({source_sql}))
    GROUP BY month_id"""


PUBLISHED_TABLE_TOTALS = " UNION ALL ".join(
    [
        _monthly_totals_query("fact_marketing_daily", MARKETING_DAILY, "spend"),
        _monthly_totals_query("fact_financials", ITEM_FINANCIALS, "net_contribution"),
        _monthly_totals_query("fact_daily_pnl", DAILY_PNL, "net_profit_loss"),
        _monthly_totals_query(
            "fact_seller_subscriptions", SELLER_SUBSCRIPTIONS, "subscription_fee"
        ),
    ]
)
