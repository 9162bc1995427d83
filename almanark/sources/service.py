"""Client for the paginated JSON API."""

import http.client
import json
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from typing import Protocol

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from almanark.schemas import FETCH_KEY, PAGES
from almanark.session import register_module_by_value

register_module_by_value(__name__)

RECORDS_PER_PAGE = 20_000

PageResponse = tuple[int | None, str | None]


class PageService(Protocol):
    """Interface for fetching API pages."""

    def walk(self, cursors_df: DataFrame) -> DataFrame:
        """Fetch one or more consecutive raw pages per ``run_at`` and ``code``, starting at ``first_page``.

        Pagination never continues past the last page or the first failed one. A page with no response has a
        null status.
        """


def request_path(per_page: int = RECORDS_PER_PAGE) -> Column:
    """Build the request path for a row's ``code`` and ``page``, relative to the API's base URL."""
    return concat("code", lit(_query_string(per_page)), "page")


def http_get(url: str, timeout: float) -> PageResponse:
    """Send a GET request and return its status and body, or ``(None, None)`` if there is no response."""
    try:
        try:
            response = urllib.request.urlopen(url, timeout=timeout)
        except urllib.error.HTTPError as error_response:
            response = error_response
        with response:
            return response.status, response.read().decode(
                "utf-8-sig", errors="replace"
            )
    except (OSError, http.client.HTTPException):
        return None, None


@dataclass(frozen=True)
class LiveService:
    """Rate-limited API client that runs ``connections`` tasks, each pausing after every request.

    A task paginates sequentially and requests the next page only if the previous one succeeded. It stops after
    ``pages_per_wave`` pages of a fetch, which limits how many must be refetched after a crash.
    """

    address: str
    connections: int = 4
    timeout: float = 30.0
    pause: float = 0.5
    per_page: int = RECORDS_PER_PAGE
    pages_per_wave: int = 200
    get: Callable[[str, float], PageResponse] = http_get

    def walk(self, cursors_df: DataFrame) -> DataFrame:
        schema = StructType.fromDDL(PAGES)
        arrow_schema = to_arrow_schema(schema)

        def fetch_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for cursor in batch.to_pylist():
                    yield from (
                        pa.RecordBatch.from_pylist([page], arrow_schema)
                        for page in self._follow(**cursor)
                    )

        return (
            cursors_df.select(*FETCH_KEY, "first_page")
            .repartition(self.connections)
            .mapInArrow(fetch_partition, schema)
        )

    def _follow(self, run_at: datetime, code: str, first_page: int) -> Iterator[dict]:
        for page_number in range(first_page, first_page + self.pages_per_wave):
            url = f"{self.address.rstrip('/')}/{urllib.parse.quote(code, safe='')}{_query_string(self.per_page)}{page_number}"
            status, body = self.get(url, self.timeout)
            response = {"status": status, "body": body, "fetched_at": datetime.now(UTC)}
            yield {"run_at": run_at, "code": code, "page": page_number, **response}
            time.sleep(self.pause)
            if status != http.HTTPStatus.OK or page_number >= _parse_page_count(body):
                return


def _query_string(per_page: int) -> str:
    return f"?format=json&per_page={per_page}&page="


def _parse_page_count(body: str | None) -> int:
    """Return the page count from a response body, or 0 if the body is invalid.

    Used only to stop pagination; landed pages are validated later in Spark.
    """
    try:
        # parse_constant=int rejects NaN and Infinity, which are not valid JSON.
        payload = json.loads(body or "", parse_constant=int)
    except (ValueError, RecursionError):
        return 0
    match payload:
        case [{"total": _, "pages": int(page_count)}, list(), *_] if page_count < 2**63:
            return page_count
    return 0
