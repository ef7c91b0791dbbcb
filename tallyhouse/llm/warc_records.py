"""Encode and decode WARC 1.1 records (ISO 28500), one per gzip member to allow random access."""

import gzip
import string
import uuid
from urllib.parse import quote

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_BLANK_LINE = b"\r\n\r\n"


def _target_uri(url: str | None) -> str:
    return quote(url, safe=string.punctuation) if url else "about:blank"


def encode_record(page: dict, payload: bytes, crawl_id: uuid.UUID, date: str) -> bytes:
    """Encode a page, given as its index row, as a gzipped WARC record. Revisits omit the payload."""
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % page["payload_bytes"]
    )
    fields = {
        "WARC-Type": page["record_type"],
        "WARC-Record-ID": f"<{uuid.uuid5(crawl_id, str(page['page_id'])).urn}>",
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page["url"]),
        "WARC-Payload-Digest": f"sha256:{page['payload_digest']}",
        "Page-ID": page["page_id"],
    }
    if page["refers_to"] is None:
        block += payload
    else:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": f"<{uuid.uuid5(crawl_id, str(page['refers_to'])).urn}>",
            "WARC-Truncated": "length",
            "Refers-To-Page-ID": page["refers_to"],
        }
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
    )
    return gzip.compress(_BLANK_LINE.join([header.encode(), block, b""]), 3, mtime=0)


def _split_message(message: bytes) -> tuple[dict[str, str], bytes]:
    header, _, body = message.partition(_BLANK_LINE)
    return dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:]), body


def decode_record(member: bytes) -> dict:
    """Decode a gzip member written by ``encode_record``. Raises if the member is corrupt."""
    fields, body = _split_message(gzip.decompress(member))
    http_fields, payload = _split_message(body[: int(fields["Content-Length"])])
    original_id = fields.get("Refers-To-Page-ID")
    return {
        "page_id": int(fields["Page-ID"]),
        "url": fields["WARC-Target-URI"],
        "payload_bytes": int(http_fields["Content-Length"]),
        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha256:"),
        "record_type": fields["WARC-Type"],
        "refers_to": original_id and int(original_id),
        "payload": None if original_id else payload,
    }
