"""Tests for WARC archives. The pages and corrupt files are synthetic."""

from __future__ import annotations

import base64
import gzip
import hashlib
from pathlib import Path

import pytest

from tests.comparing import sorted_tuples
from tests.llm.corpus import create_df, generate_text, read_sample_rows
from tillbook.llm import queries, warc

PAGES_SCHEMA = "page_id long, url string, html string, digest string"
FORGED_RECORD = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\r\n\r\né"


def payload_length_and_digest(html):
    payload = (html or "").encode()
    return len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()


def make_warc_record(record_id: int, block: bytes) -> bytes:
    header = (
        f"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID:\r\n <urn:{record_id}>\r\n"
    )
    return (
        f"{header}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"
    )


def round_trip(spark, pages, base_dir):
    warc.write_archives(create_df(spark, pages, PAGES_SCHEMA), f"{base_dir}/in")
    warc.normalise(spark, f"{base_dir}/in", f"{base_dir}/out")
    return warc.describe_captures(
        warc.read_records(warc.read_index(spark, f"{base_dir}/out"))
    )


def test_duplicate_payloads_become_revisits_of_lowest_page_id(spark, tmp_path):
    long_text = generate_text(1, 400_000)
    pages = [
        (7, "http://a.test/x y\r\nWARC-Type: revisit", FORGED_RECORD, "response", None),
        (9, "http://a.test/copy", FORGED_RECORD, "revisit", 7),
        (9, "http://a.test/copy", FORGED_RECORD, "revisit", 7),
        (None, None, FORGED_RECORD, "revisit", 7),
        (3, None, None, "response", None),
        (3, None, None, "response", None),
        (4, "", "", "revisit", 3),
        (5, "http://a.test/long", long_text, "response", None),
    ]
    result = round_trip(
        spark, [(*page[:3], "clash") for page in pages], tmp_path / "a b+c%"
    )
    expected = [
        (page_id, *payload_length_and_digest(html), warc_type, refers_to)
        for page_id, _, html, warc_type, refers_to in pages
    ]
    assert sorted(sorted_tuples(result), key=str) == sorted(expected, key=str)


def test_empty_input_produces_no_records(spark, tmp_path):
    assert round_trip(spark, [], tmp_path).isEmpty()


def test_each_record_is_a_gzip_member_at_its_indexed_offset(spark, tmp_path):
    records = [
        make_warc_record(n, generate_text(n, 50 * n).encode() + FORGED_RECORD.encode())
        for n in range(20)
    ]
    warc_bytes = b"".join(records)
    files = {
        "one/crawl.warc.gz": gzip.compress(warc_bytes),
        "two/crawl.warc.gz": gzip.compress(warc_bytes[:999])
        + gzip.compress(warc_bytes[999:]),
        "plain.warc": warc_bytes,
    }
    for name, content in files.items():
        (tmp_path / "in" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "in" / name).write_bytes(content)

    summary = warc.normalise(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert sorted_tuples(summary, "n_records", "damage") == [(20, None)] * 3
    index = warc.read_index(spark, str(tmp_path / "out"))
    entries = sorted_tuples(index, "file", "offset", "length")
    for archive in (tmp_path / "out").glob("*.warc.gz"):
        content = archive.read_bytes()
        members = [
            content[offset : offset + length]
            for name, offset, length in entries
            if name == archive.name
        ]
        assert list(map(gzip.decompress, members)) == records
        assert b"".join(members) == content

    selected_records = warc.read_records(index.filter("record_id = '<urn:0>'"))
    assert sorted_tuples(selected_records, "payload") == [(FORGED_RECORD.encode(),)] * 3
    with pytest.raises(FileExistsError):
        warc.normalise(spark, str(tmp_path / "in"), str(tmp_path / "out"))


def test_corrupt_archive_is_reported_and_valid_records_are_recovered(spark, tmp_path):
    valid_record = make_warc_record(1, b"kept")
    last_record = make_warc_record(2, generate_text(2, 9000).encode())
    files = {
        "cut-stream": gzip.compress(valid_record + last_record)[:-500],
        "cut-record": gzip.compress(valid_record + last_record[:-9]),
        "wrong-length": gzip.compress(
            valid_record + valid_record.replace(b": 4", b": 3")
        ),
        "no-record": valid_record + b"<html>",
        "empty": b"",
    }
    (tmp_path / "in").mkdir()
    for name, content in files.items():
        (tmp_path / "in" / name).write_bytes(content)
    summary = warc.normalise(
        spark, str(tmp_path / "in"), str(tmp_path / "out")
    ).collect()
    corrupt_archives = [row for row in summary if not row.source.endswith("empty")]
    assert len(corrupt_archives) == 4
    for row in corrupt_archives:
        assert row.damage and row.n_records == 1
        assert (
            gzip.decompress(Path(row.path.removeprefix("file:")).read_bytes())
            == valid_record
        )


def test_sample_pages_round_trip(spark, sample_dir):
    pages = read_sample_rows(sample_dir("sf0.01"), "pages")
    result = queries.archive_pages(spark, sample_dir("sf0.01"))
    expected = sorted(
        (page["page_id"], *payload_length_and_digest(page["html"])) for page in pages
    )
    assert (
        sorted_tuples(result, "page_id", "payload_bytes", "payload_digest") == expected
    )
