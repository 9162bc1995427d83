"""Paginate indicator requests and write the responses to the landing table."""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    greatest,
    lit,
    timestamp_micros,
    unix_micros,
)

from almanark.ingest.envelopes import is_terminal_page, read_envelopes
from almanark.ingest.fetches import filter_pages_in_ranges, resolve_fetch_states
from almanark.operators.joins import union_all
from almanark.schemas import FETCH_KEY, PAGES
from almanark.sources.literals import create_literal_df
from almanark.sources.scratch import materialize
from almanark.sources.service import PageService
from almanark.sources.table import Table

_MAX_PAGE_NUMBER = 2**31 - 1


@dataclass(frozen=True)
class RecordedService:
    """Replays previously landed pages. Each fetch's last page is known, so one batch covers any number of pages."""

    recorded: DataFrame

    def walk(self, cursors: DataFrame) -> DataFrame:
        last_page = (col("good_pages") + (col("state") != "complete").cast("int")).cast(
            "int"
        )
        fetch_states = resolve_fetch_states(read_envelopes(self.recorded)).withColumn(
            "last_page", last_page
        )
        is_unrecorded = col("last_page").isNull() | (
            col("last_page") < col("first_page")
        )
        ranges = materialize(
            cursors.join(fetch_states, list(FETCH_KEY), "left").select(
                *cursors.columns,
                greatest("first_page", "last_page").alias("last_page"),
                (is_unrecorded | (col("state") == "waiting")).alias("unanswered"),
            )
        )
        unanswered_pages = ranges.filter("unanswered").selectExpr(
            *FETCH_KEY, "last_page AS page", "run_at AS fetched_at"
        )
        return union_all(
            [filter_pages_in_ranges(self.recorded, ranges), unanswered_pages]
        )


def plan_run(spark: SparkSession, codes: Iterable[str], run_at: datetime) -> DataFrame:
    """Return the fetches for a run, as one (``run_at``, ``code``) row per indicator."""
    return create_literal_df(
        spark, [(run_at, code) for code in codes], "run_at timestamp, code string"
    )


def land_pages(fetches: DataFrame, service: PageService, landing: Table) -> DataFrame:
    """Paginate each fetch from page 1 to its last page or first invalid page, and return the landed pages.

    All fetches advance together in multi-page batches. Each batch is written to ``landing`` before it is read,
    so neither downstream steps nor a restart with the same fetches will request a landed page again.
    """
    fetch_keys = materialize(fetches.select(*FETCH_KEY).distinct())
    cursors = fetch_keys.withColumn("first_page", lit(1))
    batches = [create_literal_df(landing.spark, [], PAGES)]
    if landing.exists():
        first_run, last_run = fetch_keys.agg(
            F.min(unix_micros("run_at")), F.max(unix_micros("run_at"))
        ).first()
        in_run_range = col("run_at").between(
            *(timestamp_micros(lit(run).cast("long")) for run in (first_run, last_run))
        )
        batches.append(
            filter_pages_in_ranges(
                landing.read().filter(in_run_range),
                cursors.withColumn("last_page", lit(_MAX_PAGE_NUMBER)),
            )
        )
        unstarted = cursors.join(
            batches[-1].select(*FETCH_KEY).distinct(), list(FETCH_KEY), "left_anti"
        )
        cursors = materialize(unstarted.union(_next_cursors(batches[-1])))
    while not cursors.isEmpty():
        batches.append(landing.append(service.walk(cursors)))
        cursors = materialize(_next_cursors(batches[-1]))
    landing.consolidate()
    return union_all(batches)


def _next_cursors(pages: DataFrame) -> DataFrame:
    """Return a cursor for each fetch without a terminal page, with ``first_page`` set to the next page to request."""
    pages_by_fetch = read_envelopes(pages).groupBy(*FETCH_KEY)
    progress = pages_by_fetch.agg(
        bool_or(is_terminal_page()).alias("ended"), F.max("page").alias("last_page")
    )
    pending = progress.filter(~col("ended") & (col("last_page") < _MAX_PAGE_NUMBER))
    return pending.select(*FETCH_KEY, (col("last_page") + 1).alias("first_page"))
