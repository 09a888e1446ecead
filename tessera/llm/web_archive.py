"""Web archives packaged as ZIP files, written and read in parallel.

A package holds stored (uncompressed) members: archives of WARC records, each
compressed on its own, under ``archive/``, and indexes with one line per record under ``indexes/``.  Readers parse the
ZIP's central directory, with its ZIP64 fields, to find where these members lie, read the
indexes, and then read only the bytes of the records they want.  Nothing is extracted.  Packages
that other tools wrote are read in the same way.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import struct
import uuid
import zipfile
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.staging import stage

RECORDS, INDEX = "archive/records.warc.gz", "indexes/index.cdxj"
ARCHIVES, INDEXES = "archive/", "indexes/"
INDEX_ENDINGS = (".cdx", ".cdxj", ".cdx.gz", ".cdxj.gz")
#: An archive is closed once it holds so many bytes of compressed records.
ARCHIVE_BYTES = 64 << 20
#: Neighbouring records are read together up to so many bytes.
RANGE_BYTES = 4 << 20

PAGE_ID = "urn:page:"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


@dataclass(frozen=True)
class Member:
    """A member of a ZIP file: where its entry begins, its size, and whether it is stored as it is."""

    name: str
    header_offset: int
    size: int
    stored: bool


def zip_members(file: BinaryIO, size: int) -> dict[str, Member]:
    """The members that a ZIP file's central directory lists, read from its end."""
    tail_at = max(0, size - 65_557 - 20)  # the longest comment, the end record and the ZIP64 locator
    file.seek(tail_at)
    tail = file.read(size - tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("not a ZIP file: no end of central directory")
    count, length, at = struct.unpack_from("<HII", tail, end + 10)
    if 0xFFFFFFFF in (length, at) or count == 0xFFFF:
        signature, _, record_at, _ = struct.unpack_from("<4sIQI", tail, end - 20)
        if signature != b"PK\x06\x07":
            raise ValueError("ZIP64 locator missing")
        file.seek(record_at)
        count, length, at = struct.unpack_from("<QQQ", file.read(56), 32)
    file.seek(at)
    directory, members, here = file.read(length), {}, 0
    for _ in range(count):
        method, = struct.unpack_from("<H", directory, here + 10)
        packed, full, name_length, extra_length, comment_length = struct.unpack_from("<IIHHH", directory, here + 20)
        header, = struct.unpack_from("<I", directory, here + 42)
        name = directory[here + 46 : here + 46 + name_length].decode()
        extra = directory[here + 46 + name_length : here + 46 + name_length + extra_length]
        while len(extra) >= 4:  # the ZIP64 field has those of these values that do not fit, in this order
            kind, field_length = struct.unpack_from("<HH", extra)
            if kind == 1:
                wide = iter(struct.unpack_from(f"<{field_length // 8}Q", extra, 4))
                full = next(wide) if full == 0xFFFFFFFF else full
                packed = next(wide) if packed == 0xFFFFFFFF else packed
                header = next(wide) if header == 0xFFFFFFFF else header
            extra = extra[4 + field_length :]
        members[name] = Member(name, header, packed, method == 0)
        here += 46 + name_length + extra_length + comment_length
    return members


def member_start(file: BinaryIO, member: Member) -> int:
    """Where a stored member's bytes begin, after its local header."""
    if not member.stored:
        raise ValueError(f"{member.name} is compressed; only stored members can be read in ranges")
    file.seek(member.header_offset + 26)
    return member.header_offset + 30 + sum(struct.unpack("<HH", file.read(4)))


def record_bytes(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One WARC record: the whole response, or for a revisit only its HTTP header."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    target = "".join(c if 0x20 < ord(c) != 0x7F else f"%{ord(c):02X}" for c in url or "about:blank")
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{PAGE_ID}{page_id}>" if page_id is not None else f"<urn:uuid:{uuid.uuid4()}>",
        "WARC-Target-URI": target,
        "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "WARC-Refers-To": f"<{PAGE_ID}{refers_to}>" if refers_to is not None else None,
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if refers_to is not None else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def _fields(head: bytes) -> dict[str, str]:
    """Header fields by lower-case name."""
    pairs = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def _page_number(uri: str | None) -> int | None:
    return int(uri[len(PAGE_ID) + 1 : -1]) if uri and uri.startswith(f"<{PAGE_ID}") else None


def parse_record(raw: bytes) -> dict:
    """Page, type, target, payload and digest of one WARC record; a SHA-1 digest of the payload is checked.

    The page is null if another tool wrote the record.  The payload of an HTTP message is its body as
    stored; other records (``resource``, ``metadata``) are payload as a whole.  A revisit has no payload, and
    its size is what its HTTP header says, if there is one.
    """
    head, _, rest = raw.partition(b"\r\n\r\n")
    fields = _fields(head)
    block = rest[: int(fields["content-length"])]
    http, payload = {}, block
    if fields.get("content-type", "").startswith("application/http"):
        http_head, _, payload = block.partition(b"\r\n\r\n")
        http = _fields(http_head)
    revisit, stated = fields["warc-type"] == "revisit", fields.get("warc-payload-digest", "")
    digest = stated.removeprefix("sha1:") if revisit else payload_digest(payload)
    # Tools disagree on whether the digest of a body sent in chunks covers the chunks' marks.
    if stated.startswith("sha1:") and "transfer-encoding" not in http and stated[5:].upper() != digest.upper():
        raise ValueError(f"payload of {fields.get('warc-record-id')} does not match its digest")
    size = int(http["content-length"]) if revisit and "content-length" in http else None if revisit else len(payload)
    return {
        "page_id": _page_number(fields.get("warc-record-id")), "url": fields.get("warc-target-uri"), "record_type": fields["warc-type"], "refers_to": _page_number(fields.get("warc-refers-to")),
        "payload_bytes": size, "payload_digest": digest or None, "payload": None if revisit else payload,
    }


RECORD_ARROW = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())])
RECORD_SCHEMA = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"


def _write(folder: str):
    """Archives get names of their own in every attempt, so a task that runs again never touches a file that is in use."""

    def archive(rows: Iterator[dict]) -> dict:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        name = f"{uuid.uuid4().hex}.wacz"
        index, written = [], 0
        with store.open_output_stream(f"{root}/{name}") as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
            with package.open(RECORDS, "w", force_zip64=True) as records:
                for row in rows:
                    packed = gzip.compress(record_bytes(**row), 4, mtime=0)
                    records.write(packed)
                    index.append(json.dumps({"page": row["page_id"], "filename": RECORDS.removeprefix(ARCHIVES), "offset": written, "length": len(packed)}))
                    written += len(packed)
                    if written >= ARCHIVE_BYTES:
                        break
            with package.open(INDEX, "w", force_zip64=True) as lines:
                lines.write("\n".join(index).encode())
        return {"path": f"{folder}/{name}", "records": len(index), "bytes": written}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for at in range(0, batch.num_rows, 64) for row in batch.slice(at, 64).to_pylist())
        for row in rows:  # each archive takes rows until it is full; the next one goes on from there
            yield pa.RecordBatch.from_pylist([archive(chain([row], rows))], schema=pa.schema([("path", pa.string()), ("records", pa.int64()), ("bytes", pa.int64())]))

    return run


def write_archives(pages: DataFrame, folder: str, least_revisit: int = 0, id_column: str = "page_id", url_column: str = "url", payload_column: str = "html") -> DataFrame:
    """Write one record per page into archives under ``folder``, a URI that all executors reach; returns ``(path, records, bytes)``.

    Of pages with the same payload of at least ``least_revisit`` bytes, the one with the largest id is
    written whole and the others refer to it.

    A null payload counts as empty.  Pages without an id are written whole and never referred to.
    Rows that repeat an id are all written; those with the largest id of their payload are all whole.
    An empty table writes no archive.
    """
    pages = pages.select(F.col(id_column).cast("long").alias("page_id"), F.col(url_column).cast("string").alias("url"), F.coalesce(F.col(payload_column).cast("binary"), F.lit(b"")).alias("payload"))
    digests = stage(pages.where("page_id IS NOT NULL").select("page_id", F.unhex(F.sha1("payload")).alias("digest"), F.length("payload").alias("size")).where(F.col("size") >= least_revisit), "page-digests")
    shared = digests.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.min("page_id").alias("least")).where("least < refers_to").drop("least")
    revisits = digests.join(shared, "digest").where("page_id < refers_to").select("page_id", "refers_to", "digest").distinct()
    # The digest tells apart rows that share an id but not a payload.
    joined = pages.withColumn("digest", F.unhex(F.sha1("payload"))).join(revisits, ["page_id", "digest"], "left").select("page_id", "url", "payload", "refers_to")
    return stage(joined.mapInArrow(_write(folder), "path string, records long, bytes long"), "archives")


def indexed_records(file: BinaryIO, members: dict[str, Member]) -> list[tuple[str, int, int]]:
    """``(member, offset, length)`` of every record that the package's indexes list, in the order of the bytes.

    An index line ends with a JSON object; what stands before it (a sort key, a time) is not needed.  Lines
    that start with ``!`` describe the index itself.  A line may leave out its archive member if there is only one.
    """
    archives = [name for name in members if name.startswith(ARCHIVES) and not name.endswith("/")]
    found = set()
    for member in members.values():
        if not member.name.startswith(INDEXES) or not member.name.endswith(INDEX_ENDINGS):
            continue
        file.seek(member_start(file, member))
        raw = file.read(member.size)
        for line in (gzip.decompress(raw) if member.name.endswith(".gz") else raw).splitlines():
            if not line.strip() or line.startswith(b"!"):
                continue
            entry = json.loads(line[max(0, line.find(b"{")) :])
            name = entry.get("filename") or (archives[0] if len(archives) == 1 else "")
            name = name if name in members else ARCHIVES + name
            if name not in members:
                raise ValueError(f"{member.name} lists a record of {name}, which the package lacks")
            found.add((name, int(entry["offset"]), int(entry["length"])))
    return sorted(found)


def _record(raw: bytes) -> dict:
    return parse_record(gzip.decompress(raw) if raw.startswith(b"\x1f\x8b") else raw)


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for path in (x for batch in batches for x in batch.column(0).to_pylist()):
        store, inner = fs.FileSystem.from_uri(path)
        with store.open_input_file(inner) as file:
            members = zip_members(file, file.size())
            entries = indexed_records(file, members)
            starts = {name: member_start(file, members[name]) for name in {name for name, _, _ in entries}}
            at = 0
            while at < len(entries):
                name, first, length = entries[at]
                last = at + 1
                while last < len(entries) and entries[last][0] == name and entries[last][1] + entries[last][2] - first <= RANGE_BYTES:
                    last += 1
                file.seek(starts[name] + first)
                block = file.read(max(offset + length for _, offset, length in entries[at:last]) - first)
                records = [_record(block[offset - first : offset - first + length]) for _, offset, length in entries[at:last]]
                yield pa.RecordBatch.from_pylist(records, schema=RECORD_ARROW)
                at = last


def read_archives(archives: DataFrame) -> DataFrame:
    """All indexed records of the packages whose URIs are in column ``path``; the payload of a revisit is null."""
    return archives.select("path").repartition(max(1, archives.count())).mapInArrow(_read, RECORD_SCHEMA)
