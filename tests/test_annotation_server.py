import io
import json
import urllib.error
import urllib.parse

from boxframe.operators.screening import filter_accepted
from boxframe.plans import server_pages
from boxframe.sources.annotation_server import (
    HttpFetcher,
    Request,
    fetch_annotation_pages,
)
from boxframe.sources.server_pages import (
    get_latest_pages,
    explode_page_files,
    compute_page_coverage,
    parse_responses,
    get_latest_tags,
)
from tests.support.tables import assert_same_rows, get_local_output_path, write_tables


def test_fetches_all_pages_for_reported_total(spark):
    def fake_fetch(request):
        """Simulate a server where a version's file count equals its ID and the page at offset 600 always fails."""
        if request.endpoint == "tags":
            return 200, json.dumps(
                {"data": {"tags": [{"id": "t", "labelMapId": 1, "name": "cat"}]}}
            )
        file_ids = range(request.version_id)[request.page_offset :][
            : request.page_limit
        ]
        files = [{"url": str(file_id)} for file_id in file_ids]
        body = json.dumps({"data": {"files": files, "total": request.version_id}})
        return (503, None) if request.page_offset == 600 else (200, body)

    versions_df = spark.sql(
        "SELECT 'account' AS namespace, explode(array(0L, 200, 201, 400, 400, 900)) AS version_id"
    )
    responses_df = parse_responses(
        fetch_annotation_pages(versions_df, fake_fetch, connections=3)
    )
    coverage_df = compute_page_coverage(responses_df).select(
        "total", "n_expected", "n_missing", "resume_offset"
    )
    complete_versions = [
        (total, n_pages, 0, None)
        for total, n_pages in ((0, 1), (200, 1), (201, 2), (400, 2))
    ]
    assert_same_rows(coverage_df, [*complete_versions, (900, 5, 1, 600)])
    assert responses_df.count() == 5 + 11
    assert (
        explode_page_files(get_latest_pages(filter_accepted(responses_df))).count()
        == 200 + 201 + 400 + 700
    )
    assert get_latest_tags(filter_accepted(responses_df)).count() == 5


def test_fetched_pages_can_be_extracted(spark, tmp_path, output, monkeypatch):
    def make_fake_fetcher(base_url, headers):
        data = {
            "tags": [],
            "files": [{"url": f"{base_url}/image", "name": headers["Authorization"]}],
            "total": 1,
        }
        return lambda request: (200, json.dumps({"data": data}))

    monkeypatch.setattr(server_pages, "HttpFetcher", make_fake_fetcher)
    # The token is a dummy test value.
    (tmp_path / "headers.json").write_text('{"Authorization": "made-up"}')
    data_dir = write_tables(
        tmp_path,
        job_requests=[(1, "train", "account", 3), (2, "convert", "account", 4)],
    )
    coverage_df = server_pages.fetch_server_pages(
        spark, data_dir, "host", output, headers_file=f"{tmp_path}/headers.json"
    )
    assert_same_rows(coverage_df, [("account", 3, 1, 1, 0, 0, None)])
    extracted_df = server_pages.extract_manifest_pages(
        spark, str(get_local_output_path(spark, output))
    )
    assert_same_rows(
        extracted_df, [("account", 3, "host/image", "made-up", "", "", 0.0)]
    )


def test_http_fetcher_retries_only_transient_errors(monkeypatch):
    class Response(io.BytesIO):
        status = 200

    def fake_urlopen(http_request, timeout):
        calls.append(http_request)
        outcome = outcomes.pop(0)
        if isinstance(outcome, int):
            raise urllib.error.HTTPError(http_request.full_url, outcome, "", {}, None)
        if outcome is None:
            raise TimeoutError
        return Response(outcome)

    calls = []
    outcomes = [None, 503, b"{}", 404, 429, 500, 502]
    monkeypatch.setattr("urllib.request.urlopen", fake_urlopen)
    # The URL and token are dummy test values.
    fetch = HttpFetcher(
        "https://annotations.example/api/",
        {"Authorization": "made-up"},
        pause_seconds=0,
    )
    request = Request("a b", 7, "files", 200, 400)
    assert [fetch(request) for _ in range(3)] == [(200, "{}"), (404, None), (502, None)]
    url = urllib.parse.urlsplit(calls[0].full_url)
    query = dict(urllib.parse.parse_qsl(url.query))
    assert (url.path, query["filter[namespace]"], query["page[offset]"]) == (
        "/api/files",
        "a b",
        "400",
    )
    assert calls[0].get_header("Authorization") == "made-up" and "made-up" not in repr(
        fetch
    )
