import gzip
import hashlib
import io
import random
from pathlib import Path

import pytest

from stayrank.llm.warc import read_archive, write_archive
from stayrank.llm.warc_records import build_page_member, read_pages
from tests.llm.corpus import to_sorted_tuples, prose, table

PAGES_SCHEMA = "page_id long, url string, html string"
SMALL_FILE_OPTIONS = {"max_file_bytes": 9000, "shard_bytes": 60_000}


def make_pages():
    """Return shuffled page rows, a third of which share the same payload."""
    rng = random.Random(0)
    shared_html = prose(rng, 100)
    pages = [
        (
            n,
            f"https://example.org/{n}",
            shared_html if n % 3 == 1 else prose(rng, rng.randint(20, 400)),
        )
        for n in range(300)
    ]
    return rng.sample(pages, len(pages))


def read_warc_files(archive_dir):
    return {
        path.name: path.read_bytes()
        for path in sorted(Path(archive_dir).glob("*.warc.gz"))
    }


def test_archive_is_sorted_size_bounded_deterministic_and_matches_manifest(
    spark, tmp_path
):
    pages_df = table(spark, make_pages(), PAGES_SCHEMA)
    manifest = sorted(
        write_archive(
            pages_df, str(tmp_path / "first run"), **SMALL_FILE_OPTIONS
        ).collect()
    )
    write_archive(
        pages_df.repartition(7, "url"), str(tmp_path / "second"), **SMALL_FILE_OPTIONS
    )
    files = read_warc_files(tmp_path / "first run")
    assert files == read_warc_files(tmp_path / "second")
    assert (
        max(map(len, files.values())) <= 9000
        and len({name.split("-")[1] for name in files}) > 3
    )
    assert [(row.file_name, row.bytes, row.sha256) for row in manifest] == [
        (name, len(content), hashlib.sha256(content).hexdigest())
        for name, content in files.items()
    ]
    records = [
        record
        for content in files.values()
        for record in read_pages(io.BytesIO(content))
    ]
    assert [record["page_id"] for record in records] == list(range(300))
    assert [record["refers_to"] for record in records] == [
        1 if n % 3 == 1 and n > 1 else None for n in range(300)
    ]
    assert records[4]["refers_to_record"] == records[1]["record_id"]
    assert not list((tmp_path / "second").glob(".*.open"))


def test_edge_case_pages_round_trip(spark, tmp_path):
    # Synthetic URL and payload that imitate WARC record syntax, to catch injection bugs in the writer.
    injected_url = "http://a/\r\nWARC-Type: x"
    injected_html = "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n"
    below_threshold = "b" * 99
    at_threshold = "é" * 50
    large_html = prose(random.Random(1), 400_000)
    rows = [
        (1, None, None),
        (2, "", ""),
        (3, injected_url, injected_html),
        (4, "u", below_threshold),
        (5, "u", below_threshold),
        (-6, "ü", at_threshold),
    ]
    rows += [
        (7, "u", at_threshold),
        (7, "u", at_threshold),
        (None, "u", at_threshold),
        (8, "u", large_html),
        (8, "u", large_html),
    ]
    pages_df = table(spark, rows, PAGES_SCHEMA).selectExpr(
        "*", "1 AS digest", "2 AS payload", "timestamp_seconds(86399) AS seen"
    )
    write_archive(pages_df, str(tmp_path), fetched_at="seen", max_file_bytes=5000)
    records = read_archive(spark, str(tmp_path)).collect()
    expected = []
    for page_id, _, html in rows:
        payload = (html or "").encode()
        record_fields = (
            ("revisit", -6, None) if page_id == 7 else ("response", None, payload)
        )
        expected.append(
            (page_id, len(payload), hashlib.sha256(payload).hexdigest(), *record_fields)
        )
    actual = [
        (
            r.page_id,
            r.payload_bytes,
            r.payload_digest,
            r.record_type,
            r.refers_to,
            r.payload,
        )
        for r in records
    ]
    assert to_sorted_tuples(actual) == to_sorted_tuples(expected)
    assert {record.url for record in records} == {
        "about:blank",
        "http://a/%0D%0AWARC-Type:%20x",
        "u",
        "ü",
    }
    assert {record.date for record in records} == {"1970-01-01T23:59:59Z"}


def test_read_ignores_unlisted_files_and_write_refuses_overwrite(spark, tmp_path):
    empty_df = table(spark, [], PAGES_SCHEMA)
    assert write_archive(empty_df, str(tmp_path)).collect() == []
    # Simulate an orphaned file that is not listed in the manifest.
    (tmp_path / "pages-00009-00000.warc.gz").write_bytes(b"cut off")
    assert read_archive(spark, str(tmp_path)).collect() == []
    with pytest.raises(FileExistsError):
        write_archive(empty_df, str(tmp_path))


def test_corrupted_payload_is_detected():
    # The record is deliberately corrupted.
    corrupted = gzip.decompress(
        build_page_member(1, "u", None, b"payload", None)
    ).replace(b"\npayload", b"\nPAYLOAD")
    with pytest.raises(ValueError, match="damaged"):
        list(read_pages(io.BytesIO(gzip.compress(corrupted))))
