"""Serialize and parse WARC 1.1 (ISO 28500) response and revisit records."""

import base64
import gzip
import hashlib
import io
import string
import uuid
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PLACEHOLDER_URL = "about:blank"
LINE_END = b"\r\n"
COMPRESSION_LEVEL = 3
# Up to this uncompressed size, a gzip member ends in a zero byte: the high byte of its size field.
MAX_GZIP_MEMBER_BYTES = 2**24 - 1


def format_record(capture: dict) -> bytes:
    """Serialize a capture as a gzipped record with new WARC headers, always ending in a zero byte.

    ``capture`` has a page_id, url, date, payload_digest, http_headers, payload and ``original``.
    ``original`` is None for a response; for a revisit it has the response's page_id, url and date.
    """
    original = capture["original"]
    digest = capture["payload_digest"]
    block = capture["http_headers"] + (b"" if original else capture["payload"])
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _make_record_id(capture, digest),
        "WARC-Date": capture["date"],
        "WARC-Target-URI": _format_target_uri(capture["url"]),
        "WARC-Page-ID": capture["page_id"],
        "WARC-Payload-Digest": _format_digest(bytes.fromhex(digest)),
        "WARC-Block-Digest": _format_digest(hashlib.sha1(block).digest()),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _make_record_id(original, digest),
            "WARC-Refers-To-Target-URI": _format_target_uri(original["url"]),
            "WARC-Refers-To-Date": original["date"],
        }
    lines = (
        f"{name}: {value}".encode()
        for name, value in fields.items()
        if value is not None
    )
    record = LINE_END.join([b"WARC/1.1", *lines, b"", block, b"", b""])
    members = (
        record[start : start + MAX_GZIP_MEMBER_BYTES]
        for start in range(0, len(record), MAX_GZIP_MEMBER_BYTES)
    )
    return b"".join(
        gzip.compress(member, COMPRESSION_LEVEL, mtime=0) for member in members
    )


def parse_records(archive: bytes) -> Iterator[dict]:
    """Yield the HTTP responses and revisits of a gzipped or plain archive, skipping other records.

    A response's digest is computed from its payload. A corrupt archive raises an error.
    """
    stream = io.BytesIO(archive)
    if archive.startswith(b"\x1f\x8b"):
        stream = gzip.GzipFile(fileobj=stream)
    for fields, block in _iter_raw_records(stream):
        record_type = fields.get("warc-type")
        if record_type == "revisit":
            headers, payload = block, None
            digest = _digest_to_hex(fields.get("warc-payload-digest", ""))
        elif record_type == "response" and block.startswith(b"HTTP/"):
            head, blank_line, payload = block.partition(2 * LINE_END)
            headers = head + blank_line
            digest = hashlib.sha1(payload).hexdigest()
        else:
            continue
        page_id = fields.get("warc-page-id", "")
        yield {
            "record_id": fields.get("warc-record-id"),
            "record_type": record_type,
            "refers_to_record": fields.get("warc-refers-to"),
            "page_id": int(page_id) if page_id.removeprefix("-").isdecimal() else None,
            "url": fields.get("warc-target-uri"),
            "date": fields.get("warc-date"),
            "payload_digest": digest,
            "payload_bytes": None if payload is None else len(payload),
            "http_headers": headers,
            "payload": payload,
        }


def _iter_raw_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    for version_line in filter(bytes.strip, stream):
        if not version_line.startswith(b"WARC/"):
            raise ValueError(f"Expected a record, found {version_line[:40]!r}")
        fields, name = {}, ""
        while line := stream.readline().rstrip().decode(errors="replace"):
            if line[0] in " \t":
                fields[name] = f"{fields.get(name, '')} {line.strip()}".strip()
            else:
                name, _, value = line.partition(":")
                fields[name := name.lower()] = value.strip()
        length = int(fields.get("content-length", -1))
        if len(block := stream.read(length)) != length:
            raise ValueError("A record is cut short")
        yield fields, block


def _make_record_id(capture: dict, digest: str) -> str:
    """Derive a deterministic record id from the capture, so a retried task writes the same bytes."""
    name = f"{capture['page_id']} {_format_target_uri(capture['url'])} {capture['date']} {digest}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _format_target_uri(url: str | None) -> str:
    return quote(url or PLACEHOLDER_URL, safe=string.punctuation)


def _format_digest(digest: bytes) -> str:
    return f"sha1:{base64.b32encode(digest).decode()}"


def _digest_to_hex(labelled_digest: str) -> str | None:
    algorithm, _, value = labelled_digest.partition(":")
    if algorithm.lower() != "sha1":
        return None
    return (
        base64.b32decode(value, casefold=True).hex()
        if len(value) == 32
        else value.lower()
    )
