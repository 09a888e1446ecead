import base64
import gzip
import hashlib
import io
import json
import os
import zipfile

import pytest

from tessera.llm import web_archive
from tessera.llm.web_archive import member_start, read_archives, write_archives, zip_members


@pytest.mark.parametrize("limit", [100, zipfile.ZIP64_LIMIT])
def test_directories_with_and_without_zip64_fields(monkeypatch, limit):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", limit)
    raw = io.BytesIO()
    with zipfile.ZipFile(raw, "w") as package:
        for i in range(5):
            package.writestr(f"é{i}.txt", f"payload {i} " * 50)
        package.writestr("packed", "x" * 500, zipfile.ZIP_DEFLATED)
        package.comment = b"a comment"
    members = zip_members(raw, len(raw.getvalue()))
    assert len(members) == 6
    for i in range(5):
        start = member_start(raw, members[f"é{i}.txt"])
        assert raw.getvalue()[start : start + members[f"é{i}.txt"].size].decode() == f"payload {i} " * 50
    with pytest.raises(ValueError, match="compressed"):
        member_start(raw, members["packed"])


def test_not_a_zip():
    with pytest.raises(ValueError, match="not a ZIP"):
        zip_members(io.BytesIO(b"x" * 100), 100)


@pytest.mark.parametrize("archive_bytes", [300, 64 << 20])
def test_round_trip(spark, scratch, monkeypatch, archive_bytes):
    monkeypatch.setattr(web_archive, "ARCHIVE_BYTES", archive_bytes)
    rows = [(i, f"http://a/{i}\n", f"<p>{i % 7}é</p>\r\n\r\n") for i in range(60)] + [(60, None, None), (61, "u", ""), (None, "u", "lonely"), (None, None, "<p>1é</p>\r\n\r\n"), (62, "u", "x" * 300_000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "1 AS digest", "2 AS refers_to")
    archives = write_archives(pages.repartition(3), f"file://{scratch}")
    found = {r["page_id"]: r for r in read_archives(archives).collect() if r["page_id"] is not None}
    assert read_archives(archives).count() == len(rows) and (archives.count() > 5) == (archive_bytes == 300)
    last = {}
    for i, _, html in rows:
        if i is not None:
            last[html or ""] = i
    for i, _, html in rows:
        if i is None:
            continue
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        keeper = last[html or ""]
        expected = ("response", None, payload) if keeper == i else ("revisit", keeper, None)
        r = found[i]
        assert (r["payload_bytes"], r["payload_digest"], r["record_type"], r["refers_to"], r["payload"]) == (len(payload), digest, *expected)
    for name in os.listdir(scratch):
        if name.endswith(".wacz"):
            assert zipfile.ZipFile(f"{scratch}/{name}").testzip() is None


def test_small_payloads_are_written_whole(spark, scratch):
    pages = spark.createDataFrame([(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abcd"), (4, "u", "abcd")], "page_id long, url string, html string")
    found = read_archives(write_archives(pages, f"file://{scratch}", least_revisit=3))
    assert {r["page_id"]: r["refers_to"] for r in found.collect()} == {1: None, 2: None, 3: 4, 4: None}


def test_empty_table(spark, scratch):
    assert read_archives(write_archives(spark.createDataFrame([], "page_id long, url string, html string"), f"file://{scratch}")).count() == 0


def foreign_record(kind, uri, block, content_type="application/http; msgtype=response", **fields):
    more = "".join(f"{k.replace('_', '-')}:{v}\r\n" for k, v in fields.items())
    return f"WARC/1.0\r\nwarc-type: {kind}\r\nWARC-Record-ID: <urn:uuid:{uri}>\r\nWARC-Target-URI: {uri}\r\nContent-Type: {content_type}\r\n{more}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"


def test_packages_of_other_tools(spark, scratch):
    """Two archives, two indexes (one compressed), other member names and records without the fields that this writer adds."""
    body = b"HTTP/1.1 200 OK\r\nServer: x\r\n\r\n"
    digest = base64.b32encode(hashlib.sha1(b"hello").digest()).decode()
    first = [gzip.compress(foreign_record("warcinfo", "info", b"software: x", "application/warc-fields")), gzip.compress(foreign_record("response", "http://a", body + b"hello", WARC_Payload_Digest=f"sha1:{digest}"))]
    second = [foreign_record("resource", "http://b", b"\r\n\r\nplain", "text/plain"), foreign_record("revisit", "http://c", body, WARC_Payload_Digest=f"sha1:{digest}"),
              foreign_record("response", "http://d", b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n5\r\nhello\r\n0\r\n\r\n", WARC_Payload_Digest=f"sha1:{digest}")]
    line = lambda name, records, i: f"com,a)/ 2024 " + json.dumps({"offset": str(sum(map(len, records[:i]))), "length": str(len(records[i])), "filename": name})
    with zipfile.ZipFile(f"{scratch}/other.wacz", "w") as package:
        package.writestr("datapackage.json", "{}", zipfile.ZIP_DEFLATED)
        package.writestr("archive/a.warc.gz", b"".join(first))
        package.writestr("archive/b.warc", b"".join(second))
        package.writestr("indexes/a.cdxj", "!meta {}\n" + line("a.warc.gz", first, 1))
        package.writestr("indexes/b.cdx.gz", gzip.compress("\n".join(line("archive/b.warc", second, i) for i in range(3)).encode()))
        package.writestr("indexes/b.idx", "not read")
    found = read_archives(spark.createDataFrame([(f"file://{scratch}/other.wacz",)], "path string")).collect()
    assert {r["url"]: (r["page_id"], r["record_type"], r["payload_bytes"], r["payload"] and bytes(r["payload"])) for r in found} == {
        "http://a": (None, "response", 5, b"hello"), "http://b": (None, "resource", 9, b"\r\n\r\nplain"),
        "http://c": (None, "revisit", None, None), "http://d": (None, "response", 15, b"5\r\nhello\r\n0\r\n\r\n"),
    }
    assert {r["payload_digest"] for r in found if r["url"] in ("http://a", "http://c")} == {digest}


def test_damaged_payloads_are_found():
    with pytest.raises(ValueError, match="digest"):
        web_archive.parse_record(foreign_record("response", "http://a", b"HTTP/1.1 200 OK\r\n\r\nhellO", WARC_Payload_Digest="sha1:" + base64.b32encode(hashlib.sha1(b"hello").digest()).decode()))
