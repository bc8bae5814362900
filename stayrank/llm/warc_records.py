"""Deterministic serialization and parsing of WARC 1.1 records as gzip members."""

import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_DEFAULT_URL = "about:blank"
_DEFAULT_DATE = "1970-01-01T00:00:00Z"
_END_OF_HEADERS = b"\r\n\r\n"
_UNSAFE_URL_CHARS = re.compile(r"[\x00-\x20\x7f]")


def _digest(data: bytes) -> str:
    return f"sha256:{hashlib.sha256(data).hexdigest()}"


def _sanitize_target_uri(url: str | None) -> str:
    """Percent-encode spaces and control characters in a URL to prevent header injection."""
    return (
        _UNSAFE_URL_CHARS.sub(lambda match: quote(match[0]), url)
        if url
        else _DEFAULT_URL
    )


def _record_id(*key_parts) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, ' '.join(map(str, key_parts))).urn}>"


def _build_gzip_member(headers: dict, block: bytes) -> bytes:
    headers = {
        **headers,
        "WARC-Block-Digest": _digest(block),
        "Content-Length": len(block),
    }
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in headers.items() if value is not None),
    ]
    return gzip.compress(
        "\r\n".join(lines).encode() + _END_OF_HEADERS + block + _END_OF_HEADERS,
        6,
        mtime=0,
    )


def build_warcinfo_member(file_name: str) -> bytes:
    """Build the warcinfo record written at the start of each file."""
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(file_name),
        "WARC-Date": _DEFAULT_DATE,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return _build_gzip_member(
        headers, b"software: stayrank\r\nformat: WARC File Format 1.1\r\n"
    )


def build_page_member(
    page_id: int | None,
    url: str | None,
    date: str | None,
    payload: bytes,
    original: dict | None,
) -> bytes:
    """Build a response record, or a revisit without the payload if ``original`` (page_id, url, date) stores it."""
    target_uri = _sanitize_target_uri(url)
    date = date or _DEFAULT_DATE
    digest = _digest(payload)
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page_id, target_uri, date, digest),
        "WARC-Date": date,
        "WARC-Target-URI": target_uri,
        "WARC-Payload-Digest": digest,
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    http_headers = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}".encode()
    if not original:
        return _build_gzip_member(headers, http_headers + _END_OF_HEADERS + payload)
    original_uri = _sanitize_target_uri(original["url"])
    original_date = original["date"] or _DEFAULT_DATE
    headers |= {
        "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": _record_id(
            original["page_id"], original_uri, original_date, digest
        ),
        "WARC-Refers-To-Target-URI": original_uri,
        "WARC-Refers-To-Date": original_date,
        "Refers-To-Page-ID": original["page_id"],
    }
    return _build_gzip_member(headers, http_headers + _END_OF_HEADERS)


def _parse_headers(lines) -> dict[str, str]:
    pairs = (line.decode().partition(":") for line in lines)
    return {name.lower(): value.strip(" \t\r\n") for name, _, value in pairs}


def _read_header_lines(stream: BinaryIO) -> Iterator[bytes]:
    while (line := stream.readline()) != b"\r\n":
        if not line:
            raise ValueError("the archive ends within a record's headers")
        yield line


def read_pages(compressed_stream: BinaryIO) -> Iterator[dict]:
    """Yield a file's response and revisit records, raising on a digest mismatch or truncated record."""
    with gzip.open(compressed_stream) as stream:
        while version := stream.readline():
            if not version.startswith(b"WARC/"):
                raise ValueError(f"expected a WARC record, found {version[:40]!r}")
            headers = _parse_headers(_read_header_lines(stream))
            block = stream.read(int(headers["content-length"]))
            if (
                stream.read(4) != _END_OF_HEADERS
                or _digest(block) != headers["warc-block-digest"]
            ):
                raise ValueError(f"record {headers['warc-record-id']} is damaged")
            if headers["warc-type"] not in ("response", "revisit"):
                continue
            http_headers, _, payload = block.partition(_END_OF_HEADERS)
            is_response = headers["warc-type"] == "response"
            if is_response and _digest(payload) != headers["warc-payload-digest"]:
                raise ValueError(
                    f"the payload of record {headers['warc-record-id']} is damaged"
                )
            yield {
                "page_id": int(headers["page-id"]) if "page-id" in headers else None,
                "url": headers["warc-target-uri"],
                "date": headers["warc-date"],
                "record_id": headers["warc-record-id"],
                "record_type": headers["warc-type"],
                "refers_to": None if is_response else int(headers["refers-to-page-id"]),
                "refers_to_record": headers.get("warc-refers-to"),
                "payload_bytes": int(
                    _parse_headers(http_headers.split(b"\r\n")[1:])["content-length"]
                ),
                "payload_digest": headers["warc-payload-digest"].removeprefix(
                    "sha256:"
                ),
                "payload": payload if is_response else None,
            }
