"""Fetch pages from the annotation server on the executors, producing rows with the ``server_pages`` schema."""

import datetime
import http.client
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxframe.operators.screening import filter_accepted
from boxframe.sources.csv_files import PAGE_SIZE
from boxframe.sources.server_pages import parse_responses
from boxframe.sources.tables import VERSION_KEY
from boxframe.tasks import flat_map
from boxframe.workspace import materialize

MAX_CONNECTIONS = 16


class Request(NamedTuple):
    """Parameters of one API request. The ``tags`` endpoint is not paginated, so it has no limit or offset."""

    namespace: str
    version_id: int
    endpoint: str
    page_limit: int | None
    page_offset: int | None


Fetcher = Callable[[Request], tuple[int | None, str | None]]


@dataclass(frozen=True)
class HttpFetcher:
    """Fetches ``<base_url>/files`` and ``<base_url>/tags``, retrying 5xx, 429 and network errors with backoff."""

    base_url: str
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    attempts: int = 3
    pause_seconds: float = 1.0
    timeout_seconds: float = 60.0

    def url(self, request: Request) -> str:
        query = {
            "namespace": request.namespace,
            "filter[namespace]": request.namespace,
            "filter[versionId]": request.version_id,
        }
        if request.endpoint == "files":
            query |= {
                "filter[hasTag]": "true",
                "page[limit]": request.page_limit,
                "page[offset]": request.page_offset,
            }
        return f"{self.base_url.rstrip('/')}/{request.endpoint}?{urllib.parse.urlencode(query)}"

    def __call__(self, request: Request) -> tuple[int | None, str | None]:
        status, body = self._get(request)
        for retry in range(self.attempts - 1):
            if (
                status is not None
                and status < 500
                and status != http.HTTPStatus.TOO_MANY_REQUESTS
            ):
                break
            time.sleep(self.pause_seconds * 2**retry)
            status, body = self._get(request)
        return status, body

    def _get(self, request: Request) -> tuple[int | None, str | None]:
        http_request = urllib.request.Request(
            self.url(request), headers=dict(self.headers)
        )
        try:
            with urllib.request.urlopen(
                http_request, timeout=self.timeout_seconds
            ) as response:
                return response.status, response.read().decode("utf-8", "replace")
        except urllib.error.HTTPError as error:
            return error.code, None
        except (OSError, http.client.HTTPException):
            return None, None


def fetch_annotation_pages(
    versions: DataFrame,
    fetcher: Fetcher,
    page_size: int = PAGE_SIZE,
    connections: int = MAX_CONNECTIONS,
) -> DataFrame:
    """Fetch the tag dictionary and all pages of each version, with at most ``connections`` concurrent requests.

    Each version's first page gives its total file count; the remaining pages are then fetched in parallel, even
    within one version. Failed requests are kept as rows for ``compute_page_coverage`` to report. Both passes are
    materialized, so reading the result never calls the server again.
    """
    initial_requests_expr = f"stack(2, 'tags', NULL, NULL, 'files', {int(page_size)}, 0L) AS (endpoint, page_limit, page_offset)"
    first_pages = _fetch_all(
        versions.select(*VERSION_KEY)
        .distinct()
        .selectExpr(*VERSION_KEY, initial_requests_expr),
        fetcher,
        connections,
    )
    multi_page_versions = filter_accepted(
        parse_responses(first_pages.filter("endpoint = 'files'"))
    ).filter(F.col("total") > page_size)
    offsets = F.sequence(
        F.lit(page_size).cast("long"), F.col("total") - 1, F.lit(page_size)
    )
    remaining_requests = multi_page_versions.select(
        *VERSION_KEY, "endpoint", "page_limit", F.explode(offsets).alias("page_offset")
    )
    return first_pages.unionByName(_fetch_all(remaining_requests, fetcher, connections))


def _fetch_all(requests: DataFrame, fetcher: Fetcher, connections: int) -> DataFrame:
    def fetch_page(*request_fields: object) -> Iterator[tuple]:
        # Use the timestamp as the request ID so that a later fetch of a page supersedes an earlier one.
        started_ns = time.time_ns()
        fetched_at = datetime.datetime.fromtimestamp(
            started_ns / 1e9, datetime.UTC
        ).replace(tzinfo=None)
        yield started_ns, fetched_at, *fetcher(Request(*request_fields))

    output_schema = (
        "request_id BIGINT, fetched_at TIMESTAMP_NTZ, http_status INT, body STRING"
    )
    responses = flat_map(
        requests.repartition(connections),
        fetch_page,
        Request._fields,
        output_schema,
        keep=Request._fields,
    )
    return materialize(responses, "responses")
