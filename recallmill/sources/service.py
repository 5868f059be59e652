"""Source for the live recall API, where each Spark task paginates through one year."""

import json
import time
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from datetime import UTC, date, datetime, timedelta
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.parse import urlencode
from urllib.request import urlopen

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BooleanType, StructType

from recallmill.schemas import API_RESPONSES_SCHEMA, make_schema
from recallmill.vocabulary import MAX_PAGES_PER_RANGE, PAGE_SIZE, PULL_YEARS

# API query syntax for an inclusive range of initiation dates.
DATE_SEARCH_TEMPLATE = "recall_initiation_date:[{first} TO {last}]"
EARLIEST_DAY = "00000101"

# Size of the ranges reserved in a response id for the year and for that year's request index.
ID_STRIDE = 1_000_000

# When a year is split, ``page_skip`` is cumulative across its date ranges, and ``continued``
# indicates whether more pages follow for that year.
LIVE_RESPONSES_SCHEMA = StructType(
    [*API_RESPONSES_SCHEMA, *make_schema(continued=BooleanType())]
)

ApiResponse = tuple[int | None, str | None]
DateRange = tuple[date, date]


def http_get(url: str, timeout_seconds: float = 30) -> ApiResponse:
    """Return the status and body of a GET request, or ``(None, None)`` if the connection fails."""
    try:
        with urlopen(url, timeout=timeout_seconds) as response:
            return response.status, response.read().decode()
    except HTTPError as error:
        return error.code, error.read().decode(errors="replace")
    except (OSError, HTTPException):
        return None, None


@dataclass(frozen=True)
class RecallService:
    """Client that fetches paginated records from one API endpoint.

    With ``open_ended``, the first and last years also cover all earlier and later dates, which
    captures records with a mistyped year. A year with more records than the offset cap allows is
    bisected until each date range fits; only a single day over the cap cannot be fully ingested.
    """

    url: str
    years: range = PULL_YEARS
    open_ended: bool = False
    page_size: int = PAGE_SIZE
    max_pages: int = MAX_PAGES_PER_RANGE
    attempts: int = 4
    pause_seconds: float = 0.3
    transport: Callable[[str], ApiResponse] = http_get

    def responses(
        self, spark: SparkSession, run_id: int, fetch: int, years: Sequence[int | None]
    ) -> DataFrame:
        """Return all API responses for ``years``, where None denotes the initial request.

        A later ``fetch`` produces higher response ids. A retried task simply refetches its year.
        """
        schema = to_arrow_schema(LIVE_RESPONSES_SCHEMA)

        def fetch_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for year in (
                years[index] for batch in batches for index in batch["id"].to_pylist()
            ):
                first_id = (fetch * ID_STRIDE + (year or 0)) * ID_STRIDE
                for response_id, response in enumerate(
                    self._page_through(year), start=first_id
                ):
                    ids = {
                        "response_id": response_id,
                        "run_id": run_id,
                        "range_year": year,
                    }
                    yield pa.RecordBatch.from_pylist([ids | response], schema)

        return spark.range(len(years), numPartitions=len(years)).mapInArrow(
            fetch_partition, LIVE_RESPONSES_SCHEMA
        )

    def _page_through(self, year: int | None) -> Iterator[dict]:
        """Yield a year's responses. One that lands no page is superseded by the next at its offset."""
        ranges = [self._days_of(year) if year else None]
        was_split = False
        landed_pages = range_pages = failures = 0
        while ranges and failures < self.attempts:
            status, body = self.transport(
                self._request_url(ranges[0], range_pages * self.page_size)
            )
            record_count = _count_response_records(status, body)
            skip = landed_pages * self.page_size
            failures = failures + 1 if record_count is None else 0
            if (
                record_count
                and year
                and not range_pages
                and self._must_split(ranges[0], body)
            ):
                ranges[:1], was_split = _bisect_date_range(ranges[0]), True
            elif record_count is not None:
                landed_pages = landed_pages + bool(record_count)
                range_pages = range_pages + 1
                is_full = record_count >= self.page_size
                is_http_error = status >= 300 and status != 404
                if (
                    not year
                    or is_http_error
                    or (is_full and range_pages == self.max_pages)
                ):
                    ranges = []
                elif not is_full:
                    ranges, range_pages = ranges[1:], 0
            yield {
                "page_skip": skip,
                "page_limit": self.page_size,
                "http_status": status,
                "received_at": datetime.now(UTC).replace(tzinfo=None),
                "body": body,
                "continued": bool(ranges) if was_split else None,
            }
            if ranges:
                time.sleep(self.pause_seconds * 4**failures)

    def _days_of(self, year: int) -> DateRange:
        start = (
            date.min if self.open_ended and year == self.years[0] else date(year, 1, 1)
        )
        end = (
            date.max
            if self.open_ended and year == self.years[-1]
            else date(year, 12, 31)
        )
        return start, end

    def _must_split(self, days: DateRange, first_page: str) -> bool:
        """Return whether the range spans multiple days and its reported total reaches the cap."""
        try:
            total = int(json.loads(first_page)["meta"]["results"]["total"])
        except (KeyError, TypeError, ValueError):
            return False
        return days[0] < days[1] and total >= self.max_pages * self.page_size

    def _request_url(self, days: DateRange | None, skip: int) -> str:
        query = {"limit": self.page_size, "skip": skip}
        if days:
            start, end = (day.isoformat().replace("-", "") for day in days)
            start = EARLIEST_DAY if days[0] == date.min else start
            query["search"] = DATE_SEARCH_TEMPLATE.format(first=start, last=end)
        return f"{self.url}{'&' if '?' in self.url else '?'}{urlencode(query)}"


def _bisect_date_range(days: DateRange) -> list[DateRange]:
    start, end = days
    midpoint = start + timedelta(days=(end - start).days // 2)
    return [(start, midpoint), (midpoint + timedelta(days=1), end)]


def _count_response_records(status: int | None, body: str | None) -> int | None:
    """Return the number of records in a response, or None if the request should be retried."""
    if status is None or status == 429 or status >= 500:
        return None
    if not 200 <= status < 300:
        return 0
    try:
        results = json.loads(body).get("results")
    except (ValueError, AttributeError):
        return None
    return len(results) if isinstance(results, list) else 0
