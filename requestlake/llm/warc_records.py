"""Serialize and parse WARC 1.1 records: responses, and revisits for duplicate payloads."""

import base64
import hashlib
import uuid
from urllib.parse import quote, unquote

# The profile URI that the WARC standard defines for revisits with an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_HEADER_TERMINATOR = b"\r\n\r\n"
_URI_CHARACTERS = "!#$&'()*+,/:;=?@[]"


def record_id(page_id: int | None, digest: str) -> str:
    """Return a deterministic record ID derived from the page ID and payload digest."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page_id}:{digest}')}>"


def payload_digest(payload: bytes) -> str:
    """Return the payload's SHA-1 digest in uppercase Base32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def format_record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    refers_to: int | None,
    date: str,
) -> tuple[str, bytes]:
    """Return a record's ID and serialized bytes: a revisit if `refers_to` is set, else a response.

    A revisit omits the payload but keeps the HTTP headers, including the payload length.
    """
    digest = payload_digest(payload)
    identifier = record_id(page_id, digest)
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _format_headers("HTTP/1.1 200 OK", http_headers) + (
        payload if refers_to is None else b""
    )
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": identifier,
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", _URI_CHARACTERS + "%"),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
        # Extension fields, used to reconstruct the original page row exactly.
        "Page-ID": page_id,
        "Page-URL": url and quote(url, _URI_CHARACTERS),
    }
    if refers_to is not None:
        fields["WARC-Profile"] = _REVISIT_PROFILE
        fields["WARC-Refers-To"] = record_id(refers_to, digest)
        fields["Refers-To-Page-ID"] = refers_to
    return identifier, _format_headers("WARC/1.1", fields) + block + _HEADER_TERMINATOR


def parse_record(record: bytes) -> dict:
    """Parse `format_record` output. A revisit's `payload` is None. Raises ValueError if corrupt."""
    header, _, body = record.partition(_HEADER_TERMINATOR)
    fields = _fields(header)
    if (
        not header.startswith(b"WARC/1.")
        or body[int(fields["Content-Length"]) :] != _HEADER_TERMINATOR
    ):
        raise ValueError("not one whole WARC record")
    http_headers, _, payload = body.removesuffix(_HEADER_TERMINATOR).partition(
        _HEADER_TERMINATOR
    )
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    is_response = fields["WARC-Type"] == "response"
    if is_response and payload_digest(payload) != digest:
        raise ValueError(
            f"the payload of {fields['WARC-Record-ID']} doesn't match its digest"
        )

    def get_optional(name: str, convert):
        return convert(fields[name]) if name in fields else None

    return {
        "record_id": fields["WARC-Record-ID"],
        "page_id": get_optional("Page-ID", int),
        "url": get_optional("Page-URL", unquote),
        "record_type": fields["WARC-Type"],
        "refers_to": get_optional("Refers-To-Page-ID", int),
        "payload_bytes": (
            len(payload)
            if is_response
            else int(_fields(http_headers)["Content-Length"])
        ),
        "payload_digest": digest,
        "payload": payload if is_response else None,
    }


def _format_headers(start_line: str, fields: dict) -> bytes:
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return "\r\n".join([start_line, *lines]).encode() + _HEADER_TERMINATOR


def _fields(header: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
