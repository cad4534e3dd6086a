"""Jobs that audit snapshots of the financial tables and repair the ledger."""

from pyspark.sql import DataFrame

from marketlens.operators import audits
from marketlens.operators.repair import get_quarantined_entries, repaired_ledger
from marketlens.sources.store import MONTH_PARTITION_COLUMN, TableStore
from marketlens.sources.views import register_views

BOOKS = "snapshot_books"
MEDIA = "snapshot_media"
ORDERS = "snapshot_orders"


def take_snapshots(
    store: TableStore,
    financials_df: DataFrame,
    media_df: DataFrame,
    orders_df: DataFrame | None = None,
) -> None:
    """Snapshot the inputs atomically, so all audits see the same rows despite later writes.

    If `orders_df` is omitted, the financials snapshot is also used as the orders snapshot.
    """
    tables = {BOOKS: financials_df, MEDIA: media_df} | (
        {} if orders_df is None else {ORDERS: orders_df}
    )
    with store.transaction() as txn:
        txn.replace_all(
            {name: df.drop(MONTH_PARTITION_COLUMN) for name, df in tables.items()}
        )
        txn.marks["order_snapshot"] = BOOKS if orders_df is None else ORDERS


def judge(store: TableStore) -> DataFrame:
    """Register views of causal, financial and structural snapshot violations; return a report."""
    violations = audits.build_integrity_audits(*_load_snapshots(store))
    report_df = audits.integrity_report(violations)
    register_views({**violations, "judgment_report": report_df})
    return report_df


def run_integrity_audits(store: TableStore) -> DataFrame:
    """Register the same views as `judge` and return each day's integrity status."""
    judge(store)
    return audits.daily_verdicts(*_load_snapshots(store))


def run_plausibility_audits(store: TableStore) -> DataFrame:
    """Register the snapshots' plausibility audits as views and return their failure counts."""
    audit_results = audits.build_plausibility_audits(store[BOOKS], store[MEDIA])
    register_views(audit_results)
    return audits.plausibility_report(audit_results)


def repair_ledger(
    store: TableStore, ledger_df: DataFrame, media_df: DataFrame
) -> DataFrame:
    """Write and return `ledger_repaired`, saving the rejected entries to `ledger_quarantine`."""
    with store.transaction() as txn:
        repaired_df = txn.replace(
            "ledger_repaired", repaired_ledger(ledger_df, media_df)
        )
        txn.replace(
            "ledger_quarantine", get_quarantined_entries(ledger_df, repaired_df)
        )
    return repaired_df


def _load_snapshots(store: TableStore) -> list[DataFrame]:
    return [store[name] for name in (BOOKS, MEDIA, store.marks()["order_snapshot"])]
