import base64
import gzip
import hashlib
import zlib

import pytest

from quotemill.llm import warc, warc_records
from tests.llm.corpus import table
from tests.support.builders import parse_utc, collect_column, collect_records
from tests.support.compare import assert_dataframes_equal

LARGE = "<p>é</p>\r\n\r\n" * 200
OTHER = "<b>other</b>" * 200


def make_captures_df(spark, html_by_page_id: dict[int, str | None]):
    rows = [
        (page_id, f"https://example.org/{page_id}", html)
        for page_id, html in html_by_page_id.items()
    ]
    pages_df = table(spark, "page_id long, url string, html string", rows)
    return warc.pages_to_captures(pages_df, parse_utc("2024-03-01"))


def make_external_warc_record(record_type: str, block: bytes, *fields: str) -> bytes:
    lines = [
        "WARC/1.0",
        f"warc-type: {record_type}",
        *fields,
        f"Content-Length: {len(block)}",
        "",
        "",
    ]
    return "\r\n".join(lines).encode() + block + b"\r\n\r\n"


def test_captures_round_trip_through_write_and_deduplication(spark, tmp_path):
    first_df = make_captures_df(spark, {1: LARGE, 2: LARGE, 3: "small", 4: None})
    second_df = make_captures_df(spark, {5: LARGE, 6: OTHER, 7: "small"})
    warc.write_archives(first_df, f"{tmp_path}/crawls/a")
    warc.write_archives(second_df, f"{tmp_path}/crawls/b")
    warc.deduplicate_archives(spark, f"{tmp_path}/crawls/*", f"{tmp_path}/merged")

    assert_dataframes_equal(
        warc.read_captures(spark, f"{tmp_path}/merged"), first_df.unionAll(second_df)
    )
    resolved_df = warc.resolve_revisits(warc.read_archives(spark, f"{tmp_path}/merged"))
    assert collect_column(resolved_df, "refers_to", "page_id") == [
        5,
        5,
        None,
        None,
        None,
        None,
        None,
    ]


def test_each_record_is_a_gzip_member_with_correct_length_and_digest(spark, tmp_path):
    warc.write_archives(
        make_captures_df(spark, {1: LARGE, 2: LARGE, 3: ""}).coalesce(1),
        f"{tmp_path}/out",
    )
    remaining = b"".join(path.read_bytes() for path in tmp_path.glob("out/part-*"))
    summaries = []
    while remaining:
        decompressor = zlib.decompressobj(wbits=31)
        header, _, block = (
            decompressor.decompress(remaining)
            .removesuffix(b"\r\n\r\n")
            .partition(b"\r\n\r\n")
        )
        version, *lines = header.decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        remaining = decompressor.unused_data
        digest = base64.b32encode(hashlib.sha1(block).digest()).decode()
        assert (version, fields["WARC-Block-Digest"]) == ("WARC/1.1", f"sha1:{digest}")
        assert int(fields["Content-Length"]) == len(block)
        summaries.append(
            (fields["WARC-Type"], "WARC-Profile" in fields, LARGE.encode() in block)
        )
    assert sorted(summaries) == [
        ("response", False, False),
        ("response", False, True),
        ("revisit", True, False),
    ]


def test_external_revisit_records_resolve_by_payload_digest(spark, tmp_path):
    headers = b"HTTP/1.0 200 OK\r\n\r\n"
    digest = hashlib.sha1(b"body").hexdigest()
    records = [
        make_external_warc_record("warcinfo", b"software: test"),
        make_external_warc_record(
            "response", headers + b"body", "WARC-Record-ID:\r\n <urn:a>"
        ),
        make_external_warc_record(
            "revisit", headers, f"WARC-Payload-Digest: SHA1:{digest.upper()}"
        ),
        make_external_warc_record(
            "revisit", headers, f"WARC-Payload-Digest: sha1:{'A' * 32}"
        ),
    ]
    (tmp_path / "plain.warc").write_bytes(b"".join(records))
    resolved_df = warc.resolve_revisits(
        warc.read_archives(spark, f"{tmp_path}/plain.warc")
    )
    revisits = collect_records(
        resolved_df.filter("record_type = 'revisit'"), "payload_digest"
    )
    actual = [(row["refers_to_record"], row["payload_bytes"]) for row in revisits]
    assert actual == [(None, None), ("<urn:a>", 4)]
    with pytest.raises(Exception, match="No response has the payload"):
        warc.deduplicate_archives(spark, f"{tmp_path}/plain.warc", f"{tmp_path}/out")


def test_corrupt_archive_error_includes_file_name(spark, tmp_path):
    # Deliberately truncate the gzip stream.
    record = gzip.compress(
        make_external_warc_record("response", b"HTTP/1.0 200 OK\r\n\r\nbody")
    )
    (tmp_path / "broken.warc.gz").write_bytes(record[:-20])
    with pytest.raises(Exception, match="broken.warc.gz is not a sound archive"):
        warc.read_archives(spark, str(tmp_path)).collect()


def test_oversized_record_ends_with_null_byte():
    payload = b"x" * (warc_records.MAX_GZIP_MEMBER_BYTES + 9)
    capture = {
        **dict.fromkeys(["page_id", "url", "date", "original"]),
        "payload_digest": hashlib.sha1(payload).hexdigest(),
        "http_headers": b"HTTP/1.1 200 OK\r\n\r\n",
        "payload": payload,
    }
    record = warc_records.format_record(capture)
    (parsed,) = warc_records.parse_records(record)
    assert record[-1] == 0 and parsed["payload"] == payload
