"""End-to-end refresh: ingest the landed pages, then rebuild and validate every model."""

import logging
import time
from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame

from almanark.ingest.loader import IngestionResult, ingest_pages
from almanark.plans.build import Outcome, build_warehouse, fill_skipped_results
from almanark.plans.warehouse import Warehouse
from almanark.sources.scratch import scratch_location

logger = logging.getLogger(__name__)

ATTEMPTS = 3
RETRY_PAUSE_SECONDS = 5.0


class IngestionFailed(RuntimeError):
    """Raised when all ingestion attempts fail."""


def with_retries(
    ingest_fn: Callable[[], IngestionResult],
    max_attempts: int = ATTEMPTS,
    pause: float = RETRY_PAUSE_SECONDS,
) -> IngestionResult:
    """Try an ingestion up to ``max_attempts`` times. Retrying is safe because its single append is atomic."""
    for attempt in range(1, max_attempts):
        try:
            return ingest_fn()
        except Exception as error:
            logger.warning(
                "ingestion attempt %d of %d failed: %s", attempt, max_attempts, error
            )
            time.sleep(pause)
    try:
        return ingest_fn()
    except Exception as error:
        raise IngestionFailed(f"ingestion failed {max_attempts} times") from error


def ingest_into(
    warehouse: Warehouse,
    pages: DataFrame,
    history: str | None = None,
    grow: bool = False,
) -> IngestionResult:
    """Load pages into the warehouse's raw log with retries; ``grow`` adds typed columns for new fields.

    Writes each fetch's status to ``fetch_report`` and each run's counts and outcome to ``run_report``.
    """
    report = warehouse.table("fetch_report")
    work_dir = scratch_location(warehouse.spark, "load")
    ingestion = with_retries(
        lambda: ingest_pages(pages, warehouse.raw_log(history, grow), report, work_dir)
    )
    return replace(
        ingestion, runs=warehouse.table("run_report").replace(ingestion.runs)
    )


def refresh_warehouse(
    warehouse: Warehouse,
    pages: DataFrame,
    lookup: DataFrame,
    history: str | None = None,
    grow: bool = False,
    strict_years: bool = False,
) -> list[Outcome]:
    """Ingest, build and validate, returning results for the raw log and every downstream relation.

    The build is skipped if no run yields any records. Rerunning against the same warehouse is idempotent.
    """
    ingestion = ingest_into(warehouse, pages, history, grow)
    raw = warehouse.publish_view("raw_data", warehouse.raw_log().read())
    if not ingestion.n_fetched:
        return [
            Outcome("raw_data", "table", "failed", raw.count(), 0),
            *fill_skipped_results({}),
        ]
    build_results = build_warehouse(raw, lookup, warehouse, strict_years=strict_years)
    return [Outcome("raw_data", "table", "ok", raw.count(), 0), *build_results]
