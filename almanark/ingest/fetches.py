"""Validate fetches for completeness.

A fetch is the set of pages for one run and indicator. It is read from page 1 until a page reports no further pages.
A missing or invalid page in that range discards the whole fetch, since partial data would look complete downstream.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, min_by, pmod, when, zeroifnull

from almanark.ingest.envelopes import is_terminal_page, is_valid_page, read_envelopes
from almanark.operators.joins import join_salted
from almanark.operators.layout import ensure_min_parallelism
from almanark.schemas import FETCH_KEY, PAGE_KEY
from almanark.sources.scratch import materialize, scratch_location
from almanark.sources.table import Table

logger = logging.getLogger(__name__)

# Page numbers are 32-bit, so a fetch has at most about a million blocks of this many pages.
BLOCK_PAGES = 2_048


@dataclass(frozen=True)
class PageReview:
    """Result of :func:`review_pages`: the stored fetch report, the accepted pages and their record count."""

    fetches: DataFrame
    accepted: DataFrame
    n_records: int


def resolve_fetch_states(
    envelopes: DataFrame, block_pages: int = BLOCK_PAGES
) -> DataFrame:
    """Resolve each fetch's state from its consecutive pages starting at page 1, ignoring duplicate envelopes.

    ``state`` is ``complete``, ``failed`` (invalid page) or ``waiting`` (missing page), and ``reason`` explains
    an incomplete fetch. ``good_pages``, ``n_records``, the first ``announced`` total and ``last_fetched_at``
    cover the valid pages reached. Pages are aggregated per block, then blocks per fetch, so a long fetch
    never ends up in a single task.
    """
    page = col("page").cast("bigint")
    is_valid = is_valid_page() & (page >= 1)
    page_ranges = envelopes.distinct().select(
        *FETCH_KEY,
        (page - pmod(page - 1, lit(block_pages))).alias("block_start"),
        page.alias("start"),
        when(is_terminal_page(), col("verdict")).alias("ending"),
        is_valid.cast("bigint").alias("good_pages"),
        "n_records",
        col("total").alias("announced"),
        when(is_valid, col("fetched_at")).alias("last_fetched_at"),
    )
    blocks = _merge_page_ranges(
        page_ranges, [*FETCH_KEY, "block_start"], origin=col("block_start")
    )
    fetches = _merge_page_ranges(
        blocks.withColumnRenamed("block_start", "start"), FETCH_KEY, origin=lit(1)
    )

    end_status = col("ending")
    return fetches.select(
        *FETCH_KEY,
        when(end_status.isNull(), "waiting")
        .when(end_status == "ok", "complete")
        .otherwise("failed")
        .alias("state"),
        when(end_status.isNull(), "missing_page")
        .when(end_status != "ok", end_status)
        .alias("reason"),
        "good_pages",
        "n_records",
        "announced",
        "last_fetched_at",
    )


def _merge_page_ranges(
    ranges: DataFrame, group_keys: Sequence[str], origin: Column
) -> DataFrame:
    """Merge the contiguous page ranges reachable from ``origin`` into one range per group.

    Ranges don't overlap, so one is reachable exactly when earlier non-terminal ranges cover every preceding page.
    """
    preceding = (
        Window.partitionBy(*group_keys)
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    n_covered = zeroifnull(
        F.sum(when(col("ending").isNull(), col("good_pages"))).over(preceding)
    )
    flagged = ranges.withColumn("reached", n_covered == col("start") - origin)

    def when_reached(name: str) -> Column:
        return when(col("reached"), col(name))

    return flagged.groupBy(*group_keys).agg(
        F.max(when_reached("ending")).alias("ending"),
        zeroifnull(F.sum(when_reached("good_pages"))).alias("good_pages"),
        zeroifnull(F.sum(when_reached("n_records"))).alias("n_records"),
        min_by(
            "announced", when(when_reached("announced").isNotNull(), col("start"))
        ).alias("announced"),
        F.max(when_reached("last_fetched_at")).alias("last_fetched_at"),
    )


def reconcile(fetches: DataFrame) -> DataFrame:
    """Add the final ``outcome``, ``failed_page`` and ``received`` record count to each resolved fetch.

    The outcome is ``failed``, ``ok``, or ``mismatch`` if the service's reported total differs from the number
    of records received. A mismatch is only a warning.
    """
    is_complete = col("state") == "complete"
    is_mismatch = col("announced") != col("n_records")
    return fetches.withColumns(
        {
            "outcome": when(~is_complete, "failed")
            .when(is_mismatch, "mismatch")
            .otherwise("ok"),
            "failed_page": when(~is_complete, col("good_pages") + 1).cast("int"),
            "announced": when(is_complete, col("announced")),
            "received": when(is_complete, col("n_records")).otherwise(0),
        }
    )


def accepted_pages(pages: DataFrame, fetches: DataFrame) -> DataFrame:
    """Return the key and ``body`` of each page within a complete fetch's page range, deduplicated."""
    complete = fetches.filter(col("state") == "complete")
    ranges = complete.select(
        *FETCH_KEY, lit(1).alias("first_page"), col("good_pages").alias("last_page")
    )
    return ensure_min_parallelism(
        filter_pages_in_ranges(pages.select(*PAGE_KEY, "body"), ranges), scan=pages
    )


def filter_pages_in_ranges(pages: DataFrame, ranges: DataFrame) -> DataFrame:
    """Return the pages from each fetch's ``first_page`` to its ``last_page``, deduplicated.

    Out-of-range and duplicate pages are identified from the keys alone, and only those keys are joined to the
    bodies. Joining on the full page key avoids the skew of shuffling a long fetch into one task.
    """
    key_counts = pages.groupBy(*PAGE_KEY).agg(count("*").alias("copies"))
    in_range = col("page").between(col("first_page"), col("last_page")).eqNullSafe(True)
    flagged = join_salted(key_counts, ranges, FETCH_KEY, ["page"], "left").withColumn(
        "wanted", in_range
    )
    exceptions = materialize(
        flagged.filter("NOT wanted OR copies > 1").select(*PAGE_KEY, "wanted")
    )
    unique = pages.join(exceptions, list(PAGE_KEY), "left_anti")
    deduplicated = pages.join(
        exceptions.filter("wanted"), list(PAGE_KEY), "left_semi"
    ).dropDuplicates(list(PAGE_KEY))
    return unique.union(deduplicated).select(pages.columns)


def review_pages(pages: DataFrame, report: Table | None = None) -> PageReview:
    """Validate every fetch, write the outcomes to ``report`` and warn about discarded fetches and count mismatches.

    The report lists each affected fetch with its reason. If no table is given, it is written to scratch storage.
    """
    spark = pages.sparkSession
    report = report or Table(spark, scratch_location(spark, "fetch_report"))
    fetches = report.replace(
        reconcile(resolve_fetch_states(read_envelopes(ensure_min_parallelism(pages))))
    )
    outcome_counts = (
        fetches.groupBy("outcome", "reason")
        .agg(count("*").alias("n_fetches"), F.sum("received").alias("received"))
        .collect()
    )
    for outcome, reason, n_fetches, _ in outcome_counts:
        if outcome == "failed":
            logger.warning(
                "%d fetches discarded for %s; see %s",
                n_fetches,
                reason,
                report.location,
            )
        elif outcome == "mismatch":
            logger.warning(
                "%d fetches differ from their announced total; see %s",
                n_fetches,
                report.location,
            )
    return PageReview(
        fetches,
        accepted_pages(pages, fetches),
        sum(row.received for row in outcome_counts),
    )
