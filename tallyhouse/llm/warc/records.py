"""Serialize and parse WARC 1.1 (ISO 28500) records, each compressed as a separate gzip member."""

import base64
import gzip
import hashlib
import re
import string
import uuid
import zlib
from collections.abc import Iterator, Mapping
from datetime import datetime, timedelta
from typing import NamedTuple
from urllib.parse import quote

RESPONSE, REVISIT = "response", "revisit"
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
# Every capture requires a target URI.
PLACEHOLDER_URL = "about:blank"
BLANK_LINE = b"\r\n\r\n"
HTTP_HEADER_TEMPLATE = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
)
COMPRESSION_LEVEL = 6
READ_BYTES = 1 << 14

URL_PATTERN = re.compile(
    r"(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:]*)([^/?#]*)([^?#]*)"
)
DEFAULT_PORTS = (":", ":80", ":443")


class Capture(NamedTuple):
    """A single fetch of a page. ``seconds`` is the fetch time as a Unix timestamp."""

    page_id: int | None
    url: str | None
    seconds: int

    @property
    def target(self) -> str:
        """The target URI, percent-encoded so that it is safe in headers and index lines."""
        return _escape_url(self.url) if self.url else PLACEHOLDER_URL

    @property
    def date(self) -> str:
        """The fetch time in ISO 8601 UTC format, as required by ``WARC-Date``."""
        return (
            f"{(datetime(1970, 1, 1) + timedelta(seconds=self.seconds)).isoformat()}Z"
        )

    def record_id(self, digest: str) -> str:
        """Return a deterministic id, so any task can write a revisit without waiting for its response."""
        return _record_id(f"{self.page_id} {self.date} {self.target} {digest}")


class Record(NamedTuple):
    """A parsed capture record. ``fields`` holds its headers, keyed by lowercase name."""

    offset: int
    length: int
    fields: dict[str, str]
    payload: bytes


def payload_digest(payload: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest of ``payload``."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def build_capture_record(
    capture: Capture, payload: bytes, original: Capture | None = None
) -> bytes:
    """Build a response record, or a revisit with no payload if ``original`` is a different capture."""
    digest = payload_digest(payload)
    fields = {
        "WARC-Type": RESPONSE,
        "WARC-Record-ID": capture.record_id(digest),
        "WARC-Date": capture.date,
        "WARC-Target-URI": capture.target,
        "WARC-Page-ID": capture.page_id,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http;msgtype=response",
    }
    http_header = HTTP_HEADER_TEMPLATE % len(payload) + BLANK_LINE
    if original in (None, capture):
        return _compress_record(fields, http_header + payload)
    revisit_fields = {
        "WARC-Type": REVISIT,
        "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": original.record_id(digest),
        "WARC-Refers-To-Target-URI": original.target,
        "WARC-Refers-To-Date": original.date,
    }
    return _compress_record(fields | revisit_fields, http_header)


def build_warcinfo_record(first_capture: Capture, first_record: bytes) -> bytes:
    """Build an archive's ``warcinfo`` record, deriving its date and id from the first capture."""
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(payload_digest(first_record)),
        "WARC-Date": first_capture.date,
        "Content-Type": "application/warc-fields",
    }
    return _compress_record(
        fields, b"software: tallyhouse\r\nformat: WARC File Format 1.1\r\n"
    )


def read_captures(archive: memoryview, filename: str) -> Iterator[Record]:
    """Yield an archive's response and revisit records. Raises ``ValueError`` on a corrupt record."""
    offset = 0
    while offset < len(archive):
        try:
            data, length = _decompress_member(archive[offset:])
            fields, payload = _parse_record(data) if data else ({}, b"")
        except (ValueError, KeyError, zlib.error) as error:
            raise ValueError(
                f"{filename} is damaged at byte {offset}: {error}"
            ) from error
        if fields.get("warc-type") in (RESPONSE, REVISIT):
            yield Record(offset, length, fields, payload)
        offset += length


def url_key(url: str) -> str:
    """Canonicalize a URL into its sort-friendly SURT form, such as ``com,a)/b?c``.

    Ignores case, scheme, user info, ``www.``, default ports, trailing slashes, query parameter
    order and the fragment. A URL without a host is only escaped, lowercased and defragmented.
    """
    url = _escape_url(url).lower().partition("#")[0]
    if not (url_match := URL_PATTERN.match(url)):
        return url or PLACEHOLDER_URL
    host, port, path = url_match.groups()
    labels = host.removeprefix("www.").strip(".").split(".")
    authority = ",".join(reversed(labels)) + ("" if port in DEFAULT_PORTS else port)
    query = "&".join(sorted(filter(None, url[url_match.end() + 1 :].split("&"))))
    return f"{authority}){path.rstrip('/') or '/'}{'?' if query else ''}{query}"


def _escape_url(url: str) -> str:
    return quote(url, safe=string.punctuation)


def _record_id(name: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _compress_record(fields: Mapping[str, object], block: bytes) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"]).encode()
    return gzip.compress(
        header + BLANK_LINE + block + BLANK_LINE, COMPRESSION_LEVEL, mtime=0
    )


def _decompress_member(data: memoryview) -> tuple[bytes, int]:
    """Decompress the first gzip member in ``data`` and return its contents and compressed length."""
    decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)
    output_chunks = []
    bytes_read = 0
    while not decompressor.eof:
        chunk = data[bytes_read : bytes_read + READ_BYTES]
        if not chunk:
            raise ValueError("the file ends inside a record")
        output_chunks.append(decompressor.decompress(chunk))
        bytes_read += len(chunk)
    return b"".join(output_chunks), bytes_read - len(decompressor.unused_data)


def _parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    header, _, body = record.partition(BLANK_LINE)
    version, *lines = header.decode().split("\r\n")
    pairs = (line.partition(":") for line in lines)
    fields = {name.lower(): value.strip() for name, _, value in pairs}
    length = int(fields["content-length"])
    if not version.startswith("WARC/1.") or body[length:] != BLANK_LINE:
        raise ValueError("the gzip member is not exactly one record")

    payload = body[:length]
    if fields.get("content-type", "").startswith("application/http"):
        payload = payload.partition(BLANK_LINE)[2]
    if fields["warc-type"] == RESPONSE:
        actual_digest = f"sha1:{payload_digest(payload)}"
        expected_digest = fields.get("warc-payload-digest", actual_digest)
        if expected_digest.startswith("sha1:") and expected_digest != actual_digest:
            raise ValueError("the payload does not match its digest")
        fields["warc-payload-digest"] = actual_digest
    return fields, payload
