"""Serialize and parse WARC 1.1 records (ISO 28500), each stored as a separate gzip member."""

import base64
import gzip
import hashlib
import string
import uuid
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE_ID_HEADER = "X-Page-ID"

_COMPRESSION_LEVEL = 6
_END_OF_HEADERS = b"\r\n\r\n"


class CaptureMetadata(NamedTuple):
    """Page metadata used to build a record's headers. ``digest`` is the payload's SHA-1 in hex."""

    page_id: int | None
    url: str
    digest: str

    @property
    def target(self) -> str:
        return quote(self.url, safe=string.punctuation) or "about:blank"

    @property
    def record_id(self) -> str:
        return _record_id(f"{self.page_id} {self.digest} {self.target}")


def build_warcinfo_record(file_name: str, date: str) -> bytes:
    headers = {"WARC-Filename": file_name, "Content-Type": "application/warc-fields"}
    fields = b"software: boxframe\r\nformat: WARC File Format 1.1\r\n"
    return _build_record("warcinfo", _record_id(file_name), date, headers, fields)


def build_page_record(
    page: CaptureMetadata, payload: bytes, date: str, original: CaptureMetadata | None
) -> bytes:
    """Build a response record, or a revisit record without the payload if ``original`` already stores it."""
    headers = {
        "WARC-Target-URI": page.target,
        PAGE_ID_HEADER: page.page_id,
        "WARC-Payload-Digest": _format_digest(bytes.fromhex(page.digest)),
        "Content-Type": "application/http; msgtype=response",
    }
    http_headers = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    if original is None:
        return _build_record(
            "response", page.record_id, date, headers, http_headers + payload
        )
    headers |= {
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": original.record_id,
        "WARC-Refers-To-Target-URI": original.target,
        "WARC-Refers-To-Date": date,
    }
    return _build_record("revisit", page.record_id, date, headers, http_headers)


def read_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes | None]]:
    """Yield each record's headers and, for responses, payload. Raise ``ValueError`` on a length or digest mismatch."""
    with gzip.GzipFile(fileobj=stream, mode="rb") as archive:
        while version := archive.readline():
            if not version.startswith(b"WARC/1."):
                raise ValueError(f"A WARC record cannot begin with {version[:40]!r}")
            lines = iter(lambda: archive.readline().decode().rstrip("\r\n"), "")
            headers = dict(line.split(": ", 1) for line in lines)
            block = archive.read(int(headers["Content-Length"]))
            payload = (
                block.partition(_END_OF_HEADERS)[2]
                if headers["WARC-Type"] == "response"
                else None
            )
            is_valid_block = archive.read(4) == _END_OF_HEADERS and headers[
                "WARC-Block-Digest"
            ] == _compute_digest(block)
            if (
                not is_valid_block
                or payload is not None
                and headers["WARC-Payload-Digest"] != _compute_digest(payload)
            ):
                raise ValueError(
                    f"The WARC record {headers['WARC-Record-ID']} is damaged"
                )
            yield headers, payload


def digest_to_hex(labelled_digest: str) -> str:
    return base64.b32decode(labelled_digest.removeprefix("sha1:")).hex()


def _build_record(
    record_type: str, record_id: str, date: str, headers: dict, block: bytes
) -> bytes:
    fields = {
        "WARC-Type": record_type,
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
        **headers,
    }
    fields |= {
        "WARC-Block-Digest": _compute_digest(block),
        "Content-Length": len(block),
    }
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return gzip.compress(
        _END_OF_HEADERS.join(["\r\n".join(lines).encode(), block, b""]),
        _COMPRESSION_LEVEL,
        mtime=0,
    )


def _record_id(name: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _compute_digest(content: bytes) -> str:
    return _format_digest(hashlib.sha1(content).digest())


def _format_digest(digest: bytes) -> str:
    return "sha1:" + base64.b32encode(digest).decode()
