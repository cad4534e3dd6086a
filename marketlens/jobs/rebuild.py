"""Full rebuild pipeline, from CSV exports to the daily P&L and enriched tables."""

import logging
import time
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from marketlens.functions.dates import Period
from marketlens.jobs import attribution, closing, enrichment, ingest, marketing
from marketlens.jobs.warehouse import build_warehouse
from marketlens.operators.finance import (
    compute_daily_pnl_from_facts,
    compute_item_financials_from_facts,
)
from marketlens.operators.media import MEDIA_PERIOD
from marketlens.operators.warehouse import CALENDAR_PERIOD
from marketlens.sources.store import TableStore
from marketlens.sources.tables import Tables

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class StageResult:
    """The result of one pipeline stage.

    `outcome` is 'done', 'failed', or 'skipped' if an earlier attempt of the run completed it.
    `details` holds each export's load status, or the count of rows outside the configured period.
    """

    stage: str
    outcome: str
    seconds: float
    details: Mapping[str, Any]


class IncompleteLoadError(RuntimeError):
    """Raised when a required export is missing or unreadable."""

    def __init__(self, tables: Sequence[str], statuses: Mapping[str, str]) -> None:
        super().__init__(f"not loaded: {', '.join(tables)}")
        self.statuses = statuses


class RebuildError(RuntimeError):
    """Raised when a stage fails. `results` ends with the failed stage; later stages did not run."""

    def __init__(self, run_id: str, stage: str, results: list[StageResult]) -> None:
        super().__init__(f"run {run_id} stopped at stage {stage}")
        self.results = results


@dataclass(frozen=True)
class RebuildPipeline:
    """A resumable rebuild pipeline. Each stage reads the tables written by upstream stages.

    `inputs` supplies tables the shop does not export: media_feed, channel_params, review_lexicon.
    Spend is modelled and booked only within `media_period`, and `dim_date` spans `calendar`.
    """

    export_folder: str
    inputs: Tables
    raw: TableStore
    warehouse: TableStore
    manifest: Sequence[ingest.Export] = ingest.MANIFEST
    seed: int = 42
    media_period: Period = MEDIA_PERIOD
    calendar: Period = CALENDAR_PERIOD

    def run(self, run_id: str | None = None) -> list[StageResult]:
        """Run all stages in order. Pass the `run_id` of an interrupted run to resume it.

        Each stage overwrites its output tables atomically, so an interrupted stage is safe
        to retry.
        """
        run_id = run_id or uuid.uuid4().hex
        checkpoint = self.warehouse.marks().get("rebuild", {})
        completed = checkpoint["finished"] if checkpoint.get("run_id") == run_id else []
        stages = (
            self.ingest_exports,
            self.build_warehouse,
            self.model_marketing,
            self.attribute_orders,
            self.close_books,
            self.enrich_products,
            self.enrich_reviews,
        )
        results = []
        for stage in stages:
            name = stage.__name__
            start_time = time.monotonic()
            outcome = "skipped"
            details = {}
            try:
                if name not in completed:
                    details = stage() or {}
                    completed, outcome = [*completed, name], "done"
                    with self.warehouse.transaction() as txn:
                        txn.marks["rebuild"] = {"run_id": run_id, "finished": completed}
            except Exception as error:
                outcome = "failed"
                details = (
                    error.statuses if isinstance(error, IncompleteLoadError) else {}
                )
                raise RebuildError(run_id, name, results) from error
            finally:
                results.append(
                    StageResult(name, outcome, time.monotonic() - start_time, details)
                )
                log.info(
                    "run %s: %s %s in %.1f s",
                    run_id,
                    name,
                    outcome,
                    results[-1].seconds,
                )
        self.warehouse.register()
        return results

    def ingest_exports(self) -> dict[str, str]:
        """Load all readable exports. Fail if a required one did not load, to avoid stale financials."""
        statuses = ingest.ingest(self.raw, self.export_folder, self.manifest)
        required = [export.table for export in self.manifest if export.required]
        if missing := [table for table in required if statuses[table] != ingest.LOADED]:
            raise IncompleteLoadError(missing, statuses)
        return statuses

    def build_warehouse(self) -> dict[str, int]:
        build_warehouse(self.warehouse, self.raw, self.calendar)
        return _rows_outside(self.warehouse, "fact_orders", self.calendar)

    def model_marketing(self) -> dict[str, int]:
        feed = self.inputs["media_feed"]
        params = self.inputs["channel_params"]
        marketing.build_marketing_fact(self.warehouse, feed, params, self.media_period)
        return _rows_outside(self.inputs, "media_feed", self.media_period)

    def attribute_orders(self) -> None:
        media = self.warehouse["fact_marketing_daily"]
        attribution.attribute_stored_orders(self.warehouse, media, self.seed)

    def close_books(self) -> None:
        table_names = ("fact_orders", "dim_sellers", "fact_marketing_daily")
        source_dfs = [self.warehouse[name] for name in table_names]
        financials = compute_item_financials_from_facts(*source_dfs)
        pnl = compute_daily_pnl_from_facts(*source_dfs)
        closing.close_books(self.warehouse, financials, pnl)

    def enrich_products(self) -> None:
        enrichment.enrich_products(
            self.warehouse, self.warehouse["dim_products"], self.seed
        )

    def enrich_reviews(self) -> None:
        enrichment.enrich_reviews(
            self.warehouse,
            self.warehouse["fact_reviews"],
            self.inputs["review_lexicon"],
            self.warehouse["fact_orders"],
            self.warehouse["dim_products"],
            self.warehouse["dim_customers"],
        )


def _rows_outside(tables: Tables, name: str, period: Period) -> dict[str, int]:
    count = tables[name].filter(~period.holds()).count()
    if count:
        log.warning(
            "%d rows of %s lie outside %s to %s", count, name, period.start, period.end
        )
    return {f"{name}_rows_outside": count}
