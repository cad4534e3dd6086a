"""Queries that audit the ledger or newly computed financials against the advertising feed."""

from pyspark.sql import DataFrame, SparkSession

from marketlens.jobs import audit as jobs
from marketlens.operators import audits
from marketlens.operators.warehouse import ITEM_KEY
from marketlens.plans import finance
from marketlens.plans.inputs import InputTables, open_store


def audit_impossible_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders attributed to a paid channel with no spend in the 30-day lookback window."""
    data = InputTables(spark, data_dir)
    return audits.find_orders_without_spend(data.ledger, data.feed)


def audit_future_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders attributed to a channel before its first activity date."""
    data = InputTables(spark, data_dir)
    return audits.find_future_leakage(data.ledger, data.feed)


def audit_financial_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when ledger acquisition cost differs from spend, and classify the likely cause."""
    data = InputTables(spark, data_dir)
    return audits.find_financial_drift(data.ledger, data.feed)


def audit_grain_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate order item keys in the ledger."""
    return audits.find_duplicate_keys(InputTables(spark, data_dir).ledger)


def audit_organic_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spend reported on organic channels, which should have none."""
    return audits.find_organic_spend(InputTables(spark, data_dir).feed)


def audit_demand_overflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when a channel's order count is implausibly high relative to its clicks."""
    data = InputTables(spark, data_dir)
    return audits.find_demand_overflow(data.ledger, data.feed)


def audit_implausible_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spend spikes where click growth is too high for diminishing returns."""
    return audits.find_implausible_scaling(InputTables(spark, data_dir).feed)


def audit_attribution_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find channels whose daily order share far exceeds their daily spend share."""
    data = InputTables(spark, data_dir)
    return audits.find_attribution_skew(data.ledger, data.feed)


def audit_rolling_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily and rolling seven-day drift between spend and ledger cost."""
    data = InputTables(spark, data_dir)
    return audits.compute_rolling_drift(data.ledger, data.feed)


def audit_judgment_report(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Snapshot the ledger and feed; report incidents, financial impact and recommended actions."""
    data = InputTables(spark, data_dir)
    store = open_store(spark, store_dir)
    jobs.take_snapshots(store, data.ledger, data.feed)
    return jobs.judge(store)


def audit_dynamics_report(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Snapshot the ledger and feed, then count failures for the four plausibility audits."""
    data = InputTables(spark, data_dir)
    store = open_store(spark, store_dir)
    jobs.take_snapshots(store, data.ledger, data.feed)
    return jobs.run_plausibility_audits(store)


def audit_closed_books(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Report audit incidents in newly computed financials before they are published."""
    store = open_store(spark, store_dir)
    financials = finance.item_financials(spark, data_dir)
    jobs.take_snapshots(store, financials, InputTables(spark, data_dir).feed)
    return jobs.judge(store)


def audit_warehouse_by_day(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Snapshot order facts, ledger and feed separately; return daily integrity audit results."""
    data = InputTables(spark, data_dir)
    store = open_store(spark, store_dir)
    orders = data.items.join(data.tracked_orders, "order_id")
    orders = orders.select(*ITEM_KEY, "date_id", "price", "marketing_channel")
    jobs.take_snapshots(store, data.ledger, data.feed, orders)
    return jobs.run_integrity_audits(store)


def repair_ledger(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Deduplicate the ledger and revoke invalid attributions, keeping a record of removed data."""
    data = InputTables(spark, data_dir)
    return jobs.repair_ledger(open_store(spark, store_dir), data.ledger, data.feed)
