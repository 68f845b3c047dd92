"""Derived records on small archive records written for the test."""

import gzip
import json
import zlib

from quarry.llm.warc import build_record, derivatives, derive, digest, field, parse_headers


def response(number, body, headers="Content-Type: text/html\r\nX-Own: a: b", kind="response"):
    http = b"HTTP/1.1 200 OK\r\n" + headers.encode() + b"\r\n\r\n" + body
    return build_record(kind, f"<urn:uuid:{number}>", [("WARC-Target-URI", f"http://a.example/{number}"), ("WARC-Date", "2025-06-01T00:00:00Z"),
                                                       ("WARC-Payload-Digest", digest(body))], "application/http", http)


def test_derivatives_are_linked(spark):
    rows = [response(1, "<p>Zoë</p>".encode()), response(2, gzip.compress(b"<p>packed"), "Content-Encoding: gzip"),
            response(3, b"\x89PNG", "Content-Type: image/png"), response(4, b"x", kind="request"), None, b"", b"WARC/1.0\r\n\r\n", b"\xff\x00",
            response(5, b""), response(5, b""), response(6, b"<p>" + b"word " * 100_000)]
    made = derivatives(spark.createDataFrame([(r, "x") for r in rows], "record binary, text string").coalesce(2)).collect()
    by = {(r["refers_to"], r["record_type"]): r for r in made}
    assert len(made) == 11 and len(by) == 9
    assert by["<urn:uuid:1>", "conversion"]["text"] == "Zoë" and by["<urn:uuid:2>", "conversion"]["text"] == "packed"
    assert ("<urn:uuid:3>", "conversion") not in by and by["<urn:uuid:5>", "conversion"]["text"] == ""
    for r in made:
        version, fields, content = parse_headers(bytes(r["record"]))
        content = content[:int(field(fields, "Content-Length"))]
        assert field(fields, "WARC-Refers-To") == r["refers_to"] and field(fields, "WARC-Block-Digest") == digest(content) == r["block_digest"]
        assert field(fields, "WARC-Date") == "2025-06-01T00:00:00Z" and bytes(r["record"]).endswith(b"\r\n\r\n")
    about = json.loads(parse_headers(bytes(by["<urn:uuid:1>", "metadata"]["record"]))[2])
    assert about["source-headers"] == [["Content-Type", "text/html"], ["X-Own", "a: b"]]
    assert about["conversion"] == by["<urn:uuid:1>", "conversion"]["record_id"]
    assert about["source-payload-digest"] == digest("<p>Zoë</p>".encode())


def test_transfer_and_content_encodings():
    page = b"<p>Some words of a page"
    chunked = lambda body: b"".join(b"%x;a=b\r\n%s\r\n" % (len(body[i:i + 9]), body[i:i + 9]) for i in range(0, len(body), 9)) + b"0\r\n\r\n"
    bare = zlib.compressobj(wbits=-15)
    for body, headers in [(chunked(page), "Transfer-Encoding: chunked"), (page, "Transfer-Encoding: chunked"),
                          (chunked(gzip.compress(page)), "Content-Encoding: gzip\r\nTransfer-Encoding: chunked"),
                          (zlib.compress(page), "Content-Encoding: deflate"), (bare.compress(page) + bare.flush(), "Content-Encoding: deflate")]:
        assert [row[5] for row in derive(response(1, body, headers))] == [None, "Some words of a page"]


def test_odd_lengths_and_charsets():
    """Made-up records with headers that no server should send."""
    for length, charset in [("9" * 5000, "utf-8"), ("-1", "idna"), ("", "undefined"), ("x", "hex")]:
        record = (f"WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:x>\r\nContent-Length: {length}\r\n\r\n"
                  f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset={charset}\r\n\r\n<p>Hello").encode()
        assert [row[5] for row in derive(record)] == [None, "Hello"]
