"""Derivatives of web archive records: metadata and plain text for each response.

Every response gives a ``metadata`` record with its source headers and digests, and a
``conversion`` record with its text. Both name the response in ``WARC-Refers-To``, and the
metadata names the conversion. Ids are derived from the response's id, so that running the
job again gives the same records.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from quarry.llm.html_text import visible_text

SCHEMA = "record_id string, record_type string, refers_to string, target_uri string, block_digest string, text string, record binary"


def parse_headers(block: bytes) -> tuple[str, list[tuple[str, str]], bytes]:
    """First line, named fields and content of a WARC record or an HTTP message."""
    end = re.search(rb"\r?\n\r?\n", block)
    head, content = (block[:end.start()], block[end.end():]) if end else (block, b"")
    first, *lines = re.sub(rb"\r?\n[ \t]+", b" ", head).decode("utf-8", "replace").splitlines() or [""]
    return first, [(name.strip(), value.strip()) for name, colon, value in (line.partition(":") for line in lines) if colon], content


def field(fields: list[tuple[str, str]], name: str) -> str | None:
    return next((value for key, value in fields if key.lower() == name.lower()), None)


def digest(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def build_record(kind: str, record_id: str, fields: list[tuple[str, str | None]], content_type: str, content: bytes) -> bytes:
    """A WARC 1.1 record; fields without a value are left out."""
    fields = [("WARC-Type", kind), ("WARC-Record-ID", record_id), *fields, ("WARC-Block-Digest", digest(content)),
              ("Content-Type", content_type), ("Content-Length", str(len(content)))]
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields if value is not None) + "\r\n"
    return head.encode() + content + b"\r\n\r\n"


def _unchunk(body: bytes) -> bytes:
    """A chunked body put together. Some archives keep the header but store the plain body,
    which is returned as it is; of a truncated one, what there is."""
    parts, at = [], 0
    while at < len(body):
        size = re.compile(rb"([0-9a-fA-F]{1,15})[ \t]*(?:;[^\n]*)?\r?\n").match(body, at)
        if not size:
            return body
        length = int(size[1], 16)
        if not length:
            break
        parts.append(body[size.end():size.end() + length])
        at = size.end() + length
        at += 2 if body[at:at + 2] == b"\r\n" else body[at:at + 1] == b"\n"
    return b"".join(parts)


def _undo(coding: str, body: bytes) -> bytes | None:
    """The body before ``coding`` was applied, or None if it can't be read."""
    try:
        if coding == "chunked":
            return _unchunk(body)
        if coding in ("gzip", "x-gzip"):
            return gzip.decompress(body)
        if coding == "deflate" and body:
            try:
                return zlib.decompress(body)
            except zlib.error:  # many servers leave out the zlib header
                return zlib.decompress(body, -zlib.MAX_WBITS)
    except (OSError, EOFError, zlib.error):
        return None
    return None if coding in ("br", "zstd", "compress", "x-compress") else body


def _body_text(fields: list[tuple[str, str]], body: bytes) -> str | None:
    """The text of an HTTP body, or None if it isn't text."""
    codings = [c.strip().lower() for name in ("Content-Encoding", "Transfer-Encoding") for c in (field(fields, name) or "").split(",")]
    for coding in reversed(codings):  # the last one was applied last
        body = _undo(coding, body)
        if body is None:
            return None
    kind = (field(fields, "Content-Type") or "text/html").lower()
    charset = re.search(r"charset=[\"']?([\w.:-]+)", kind)
    try:
        text = body.decode(charset[1] if charset else "utf-8", "replace")
    except (LookupError, UnicodeError):  # an unknown name, or a coding that is not for text
        text = body.decode("utf-8", "replace")
    if "html" in kind:
        return visible_text(text)
    return text if kind.startswith("text/") else None


def derive(record: bytes | None) -> list[tuple]:
    """The rows that one archived record gives: none, unless it is a response with an id."""
    version, fields, rest = parse_headers(record or b"")
    source = field(fields, "WARC-Record-ID")
    if not version.startswith("WARC/") or (field(fields, "WARC-Type") or "").lower() != "response" or not source:
        return []
    length = field(fields, "Content-Length") or ""
    block = rest[:int(length)] if re.fullmatch(r"[0-9]{1,18}", length) else rest
    status, source_fields, body = parse_headers(block)
    made = {kind: f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{kind} {source}')}>" for kind in ("metadata", "conversion")}
    text = _body_text(source_fields, body)
    uri, shared = field(fields, "WARC-Target-URI"), [("WARC-Refers-To", source), *((n, field(fields, n)) for n in ("WARC-Target-URI", "WARC-Date"))]
    about = {"status": status, "source-headers": source_fields, "source-block-digest": field(fields, "WARC-Block-Digest") or digest(block),
             "source-payload-digest": field(fields, "WARC-Payload-Digest") or digest(body), "conversion": made["conversion"] if text is not None else None}
    contents = [("metadata", "application/json", json.dumps(about, ensure_ascii=False).encode(), None)]
    if text is not None:
        contents.append(("conversion", "text/plain; charset=utf-8", text.encode("utf-8", "replace"), text))
    return [(made[kind], kind, source, uri, digest(content), shown, build_record(kind, made[kind], shared, mime, content))
            for kind, mime, content, shown in contents]


def derivatives(records: DataFrame) -> DataFrame:
    """The metadata and conversion records of the responses among ``records``.

    ``records`` has the column ``record``, the bytes of one uncompressed WARC record. The
    result has one row per derived record: its id, type, the response it refers to, the
    target, the digest of its content, its text (conversions only) and its own bytes, ready
    to be appended to a WARC file. Responses that are not text, or are
    packed in a way that can't be undone here, have metadata only. Other
    record types, malformed records and nulls give no rows; a repeated response gives
    repeated rows; other columns play no part.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [part.split()[0] for part in SCHEMA.split(", ")]
        kinds = [pa.binary() if name == "record" else pa.string() for name in names]
        for batch in batches:
            for i in range(0, len(batch), 200):
                rows = [row for record in batch.column(0).slice(i, 200) for row in derive(record.as_py())]
                yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds)], names)

    return records.select("record").mapInArrow(run, SCHEMA)
