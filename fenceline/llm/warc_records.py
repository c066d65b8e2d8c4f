"""Serialize and parse individual WARC 1.1 records (ISO 28500) and their CDXJ index lines."""

import base64
import hashlib
import json
import re
import string
import zlib
from urllib.parse import quote

from fenceline.llm.zip_directory import CorruptArchiveError

UNKNOWN_URL = "about:blank"
GZIP_LEVEL = 1

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_BLANK_LINE = b"\r\n\r\n"
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HOST_AND_PATH = re.compile(r"[a-z]+://(?:www\.)?([^/?#:]*)([^#]*)")


def encode_target_uri(url: str | None) -> str:
    """Percent-encode URL characters that are not allowed in a header, such as line breaks."""
    return quote(url, safe=string.punctuation) if url else UNKNOWN_URL


def format_record(page: dict, date: str) -> bytes:
    """Serialize a page to its own gzip member as a response record, or as a revisit record if `refers_to` is set."""
    http_headers = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {page['payload_bytes']}"
    block = (
        http_headers.encode()
        + _BLANK_LINE
        + (b"" if page["refers_to"] else page["payload"])
    )
    headers = {
        "WARC-Type": "revisit" if page["refers_to"] else "response",
        "WARC-Record-ID": page["record_id"],
        "WARC-Date": date,
        "WARC-Target-URI": page["url"],
        "WARC-Page-ID": page["page_id"],
        "WARC-Refers-To": page["refers_to"],
        "WARC-Profile": page["refers_to"] and _IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Payload-Digest": f"sha1:{page['payload_digest']}",
        "WARC-Block-Digest": _labelled_digest(block),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    raw_headers = "\r\n".join(
        [
            "WARC/1.1",
            *(
                f"{name}: {value}"
                for name, value in headers.items()
                if value is not None
            ),
        ]
    )
    return zlib.compress(
        raw_headers.encode() + _BLANK_LINE + block + _BLANK_LINE,
        GZIP_LEVEL,
        _GZIP_WBITS,
    )


def parse_record(data: bytes) -> dict:
    """Parse the fields and payload of an optionally gzipped record, validating its length and SHA-1 block digest."""
    raw_headers, _, body = (
        zlib.decompress(data, _GZIP_WBITS) if data.startswith(b"\x1f\x8b") else data
    ).partition(_BLANK_LINE)
    version, *lines = re.split(r"\r\n(?![ \t])", raw_headers.decode(errors="replace"))
    headers = {
        name.lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }
    content_length = headers.get("content-length", "")
    if not (
        version.startswith("WARC/")
        and content_length.isdecimal()
        and int(content_length) <= len(body)
    ):
        raise CorruptArchiveError(
            "the index points to something other than a whole WARC record"
        )
    block = body[: int(content_length)]
    expected_digest = headers.get("warc-block-digest", "")
    if re.fullmatch(
        "sha1:[A-Z2-7]{32}", expected_digest
    ) and expected_digest != _labelled_digest(block):
        raise CorruptArchiveError("a record does not match its digest")
    is_http = headers.get("content-type", "").startswith("application/http")
    http_headers, _, payload = (
        block.partition(_BLANK_LINE) if is_http else (None, None, block)
    )
    page_id = headers.get("warc-page-id", "")
    return {
        "record_id": headers.get("warc-record-id"),
        "record_type": headers.get("warc-type"),
        "page_id": int(page_id) if re.fullmatch("-?[0-9]{1,19}", page_id) else None,
        "url": headers.get("warc-target-uri"),
        "date": headers.get("warc-date"),
        "refers_to": headers.get("warc-refers-to"),
        "http_headers": http_headers.decode("latin-1") if is_http else None,
        "payload": None if headers.get("warc-type") == "revisit" else payload,
    }


def format_index_line(
    page: dict, date: str, filename: str, offset: int, length: int
) -> str:
    """Format a CDXJ index line that sorts by reversed hostname, path and timestamp."""
    url_match = _HOST_AND_PATH.match(url := page["url"].lower())
    surt_key = (
        f"{','.join(reversed(url_match[1].split('.')))}){url_match[2] or '/'}"
        if url_match
        else url
    )
    fields = {
        "url": page["url"],
        "mime": "warc/revisit" if page["refers_to"] else "text/html",
        "status": 200,
        "digest": f"sha1:{page['payload_digest']}",
        "filename": filename,
        "offset": offset,
        "length": length,
    }
    return f"{surt_key} {re.sub('[^0-9]', '', date)} {json.dumps(fields)}\n"


def parse_index_line(line: bytes) -> dict | None:
    """Parse the JSON fields of a CDXJ index line. Return None for blank lines and `!meta` lines."""
    return (
        json.loads(line.split(b" ", 2)[-1])
        if line.strip() and not line.startswith(b"!meta ")
        else None
    )


def _labelled_digest(data: bytes) -> str:
    return f"sha1:{base64.b32encode(hashlib.sha1(data).digest()).decode()}"
