import gzip
import hashlib
import re
import zlib

import pytest

from boxframe.llm import queries, warc
from tests.llm.corpus import (
    generate_text,
    table,
    with_conflicting_columns,
    write_corpus,
)
from tests.support.tables import assert_same_rows

PAGES = [
    (
        n,
        f"https://host.invalid/{n % 150 if n % 3 else 'hot'}",
        generate_text(n, 20 + n % 200),
    )
    for n in range(600)
]


def iter_gzip_members(content):
    while content:
        decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)
        yield decompressor.decompress(content)
        content = decompressor.unused_data


def contents(directory):
    return {file.name: file.read_bytes() for file in sorted(directory.iterdir())}


def test_archives_are_sorted_size_limited_listed_in_manifest_and_independent_of_partitioning(
    spark, tmp_path
):
    pages_df = table(spark, "pages", PAGES)
    options = {"max_file_bytes": 30_000, "min_ranges": 4}
    manifest = warc.write_warc(pages_df, str(tmp_path / "one"), **options).collect()
    warc.write_warc(pages_df.repartition(7), str(tmp_path / "other"), **options)
    files = contents(tmp_path / "one")
    assert files == contents(tmp_path / "other")

    del files[warc.MANIFEST]
    assert [
        (row.name, row.n_records + 1, row.n_bytes, row.sha256) for row in manifest
    ] == [
        (
            name,
            len(list(iter_gzip_members(file))),
            len(file),
            hashlib.sha256(file).hexdigest(),
        )
        for name, file in files.items()
    ]
    assert (
        len(files) > len({name[:11] for name in files}) > 1
        and max(map(len, files.values())) <= 30_000
    )

    stored_pages = []
    for record in (
        record
        for file in files.values()
        for record in list(iter_gzip_members(file))[1:]
    ):
        header_text, block = (
            record.removesuffix(b"\r\n\r\n").decode().split("\r\n\r\n", 1)
        )
        headers = dict(re.findall(r"\n(.+?): ([^\r]*)", header_text))
        assert header_text.startswith("WARC/1.1\r\n") and int(
            headers["Content-Length"]
        ) == len(block)
        stored_pages.append(
            (
                int(headers["X-Page-ID"]),
                headers["WARC-Target-URI"],
                block.split("\r\n\r\n")[1],
            )
        )
    assert stored_pages == sorted(PAGES, key=lambda page: (page[1], page[0]))


def test_round_trips_edge_case_pages_and_revisit_records(spark, tmp_path):
    large_body = "é" * 500
    small_body = "x" * 999
    long_body = "\r\n\r\nWARC/1.1\r\n" + generate_text(0, 500_000)
    responses = [
        (9, None, large_body),
        (9, None, large_body),
        (4, "", small_body),
        (5, "u", small_body),
    ]
    responses += [(6, "u", None), (7, "u", ""), (8, "u", long_body)]
    revisits = [
        (1, "a b\r\nWARC-Type: é", large_body),
        (2, "u", large_body),
        (2, "u", large_body),
        (None, "u", large_body),
    ]

    def make_expected_row(page, *record_fields):
        payload = (page[2] or "").encode()
        return page[0], len(payload), hashlib.sha1(payload).hexdigest(), *record_fields

    expected = [make_expected_row(page, "response", None) for page in responses]
    expected += [make_expected_row(page, "revisit", 9) for page in revisits]
    assert_same_rows(
        queries.warc_archives(
            spark, write_corpus(tmp_path, pages=responses + revisits)
        ),
        expected,
    )


def test_output_is_unreadable_before_manifest_commit_and_never_overwritten_after(
    spark, tmp_path, monkeypatch
):
    pages_df = with_conflicting_columns(table(spark, "pages", PAGES[:20]))
    output_dir = str(tmp_path)
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(warc, "_commit", None)
        warc.write_warc(pages_df, output_dir)
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        warc.read_warc(spark, output_dir)
    warc.write_warc(pages_df, output_dir)
    assert_same_rows(
        warc.read_warc(spark, output_dir).selectExpr(
            "page_id", "url", "string(payload)"
        ),
        PAGES[:20],
    )
    with pytest.raises(FileExistsError):
        warc.write_warc(pages_df, output_dir)


def test_detects_corrupted_payload(spark, tmp_path):
    archive = (
        tmp_path
        / warc.write_warc(table(spark, "pages", [(1, "u", "payload")]), str(tmp_path))
        .first()
        .name
    )
    # Simulate corruption by modifying the stored payload.
    archive.write_bytes(
        gzip.compress(
            gzip.decompress(archive.read_bytes()).replace(b"payload", b"PAYLOAD")
        )
    )
    with pytest.raises(Exception, match="is damaged"):
        warc.read_warc(spark, str(tmp_path)).collect()


def test_empty_table_writes_empty_manifest(spark, tmp_path):
    assert (
        queries.warc_archives(
            spark, write_corpus(tmp_path), str(tmp_path / "archives")
        ).collect()
        == []
    )
    assert contents(tmp_path / "archives") == {warc.MANIFEST: b""}
