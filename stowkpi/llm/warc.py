"""Web archives: WARC records in ZIP packages, read in place.

A package stores its members uncompressed: ``archive/data.warc.gz``, in which
every record is a gzip member of its own, and ``indexes/index.jsonl``, which has
the place of every record. So a reader that knows the ZIP directory can fetch a
record with one ranged read; nothing is unpacked. Packages of other writers are
read as well: archives may have any name in ``archive/``, and lines of an index
may carry a sort key before their JSON.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import json
import struct
import zipfile
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .work import materialise, shuffle_partitions

ARCHIVE_MEMBER, INDEX_MEMBER = "archive/data.warc.gz", "indexes/index.jsonl"
PACKAGE_BYTES = 64 << 20
END, END64_LOCATOR, END64, ENTRY, LOCAL = b"PK\5\6", b"PK\6\7", b"PK\6\6", b"PK\1\2", b"PK\3\4"
FULL_32, FULL_16, ZIP64_FIELD = 0xFFFFFFFF, 0xFFFF, 1
RANGES_PER_ROW = 256
GZIP = b"\x1f\x8b"


def _record(kind: str, page_id: int | None, url: str | None, html: bytes, first_id: int | None) -> bytes:
    digest = base64.b32encode(hashlib.sha1(html).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(html)}\r\n\r\n".encode()
    block = http + (html if kind == "response" else b"")
    head = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:page:{page_id}>",
            "WARC-Target-URI: " + " ".join((url or "").split()), "WARC-Date: 1970-01-01T00:00:00Z",
            f"WARC-Payload-Digest: sha1:{digest}", f"Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if kind == "revisit":
        head[2:2] = [f"WARC-Refers-To: <urn:page:{first_id}>",
                     "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


class _Package:
    """A package being written to a stream; the index follows the records."""

    def __init__(self, store: fs.FileSystem, path: str):
        self.path, self.stream = path, store.open_output_stream(path)
        self.zip = zipfile.ZipFile(self.stream, "w", zipfile.ZIP_STORED)
        self.member = self.zip.open(ARCHIVE_MEMBER, "w", force_zip64=True)
        self.index, self.size = io.BytesIO(), 0

    def add(self, record: bytes) -> None:
        packed = gzip.compress(record, 1, mtime=0)
        self.index.write(json.dumps({"offset": self.size, "length": len(packed)}).encode() + b"\n")
        self.member.write(packed)
        self.size += len(packed)

    def close(self) -> str:
        self.member.close()
        self.zip.writestr(INDEX_MEMBER, self.index.getvalue())
        self.zip.close()
        self.stream.close()
        return self.path


def write_archives(pages: DataFrame, folder: str, min_payload: int = 0, key: str = "page_id", url: str = "url",
                   html: str = "html") -> DataFrame:
    """Write a record per page to packages in ``folder``; one row (path) per package.

    ``folder`` is a URI or path that all executors can write to. Of pages whose
    payloads are equal and have ``min_payload`` bytes or more, the one with the
    smallest id is a response and the others revisit it (rows that repeat that
    id are responses, too). Null payloads are empty; null ids are never referred
    to unless no equal page has an id, when all of them are responses. A task
    that is repeated writes new packages; only those named in the result count.
    """
    rows = pages.select(F.col(f"`{key}`").cast("long").alias("id"), F.col(f"`{url}`").alias("url"),
                        F.coalesce(F.col(f"`{html}`"), F.lit("")).alias("html")) \
        .withColumn("content", F.coalesce(F.sha2("html", 256), F.lit("")))
    firsts = rows.where(F.octet_length("html") >= min_payload).groupBy("content") \
        .agg(F.min("id").alias("first"), F.count("*").alias("copies")).where("copies > 1").drop("copies")
    marked = rows.join(firsts, "content", "left").select("id", "url", "html", F.when(F.col("first") != F.coalesce("id", F.col("first") - 1), F.col("first")).alias("first"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(folder)
        store.create_dir(base, recursive=True)
        task, paths, package = TaskContext.get(), [], None
        for batch in batches:
            for page_id, address, payload, first in zip(*(batch.column(name) for name in ("id", "url", "html", "first"))):
                if package is None:
                    package = _Package(store, f"{base}/{task.taskAttemptId()}-{len(paths)}.wacz")
                first_id = first.as_py()
                package.add(_record("response" if first_id is None else "revisit", page_id.as_py(), address.as_py(),
                                    payload.as_buffer().to_pybytes(), first_id))
                if package.size >= PACKAGE_BYTES:
                    paths.append(package.close())
                    package = None
        if package:
            paths.append(package.close())
        yield pa.RecordBatch.from_arrays([pa.array(paths, pa.string())], names=["path"])

    return marked.mapInArrow(write, "path string")


def directory(file: pa.NativeFile) -> dict[str, tuple[int, int]]:
    """(offset of the data, size) of every stored member of a ZIP file, from its central directory.

    Reads the ZIP64 records where the plain ones are full. Raises ValueError for
    a file without a directory; compressed members are left out, as they can't
    be read in place.
    """
    size = file.size()

    def read(at: int, count: int) -> bytes:
        file.seek(at)
        return file.read(count)

    tail_at = max(0, size - 22 - FULL_16)
    tail = read(tail_at, size - tail_at)
    end = tail.rfind(END)
    if end < 0:
        raise ValueError("not a ZIP file: it has no end record")
    length, start = struct.unpack_from("<II", tail, end + 12)
    locator = read(tail_at + end - 20, 20) if tail_at + end >= 20 else b""
    if locator.startswith(END64_LOCATOR):
        record = read(struct.unpack_from("<Q", locator, 8)[0], 56)
        if not record.startswith(END64):
            raise ValueError("the ZIP64 end record is not where its locator points")
        length, start = struct.unpack_from("<QQ", record, 40)
    entries, at, members = read(start, length), 0, {}
    while entries[at:at + 4] == ENTRY:
        method, = struct.unpack_from("<H", entries, at + 10)
        stored, full, name_size, extra_size, note_size = struct.unpack_from("<IIHHH", entries, at + 20)
        offset, = struct.unpack_from("<I", entries, at + 42)
        name = entries[at + 46:at + 46 + name_size].decode()
        extra, field = entries[at + 46 + name_size:at + 46 + name_size + extra_size], 0
        while field + 4 <= len(extra):
            tag, count = struct.unpack_from("<HH", extra, field)
            if tag == ZIP64_FIELD:
                # Only the values that are full in the entry are here, in this order.
                large = iter(struct.unpack_from(f"<{count // 8}Q", extra, field + 4))
                full = next(large) if full == FULL_32 else full
                stored = next(large) if stored == FULL_32 else stored
                offset = next(large) if offset == FULL_32 else offset
            field += 4 + count
        if method == zipfile.ZIP_STORED:
            local = read(offset, 30)
            if not local.startswith(LOCAL):
                raise ValueError(f"no local header for {name}")
            members[name] = offset + 30 + sum(struct.unpack_from("<HH", local, 26)), stored
        at += 46 + name_size + extra_size + note_size
    return members


def _fields(head: bytes) -> dict[str, str]:
    """Header fields by lower-case name; the first line is the version or status."""
    lines = (line.partition(":") for line in head.decode(errors="replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in lines}


def _parsed(record: bytes) -> dict:
    """One record of any type. What it doesn't state is null, apart from the size and digest of a payload that it has."""
    head, _, block = record.partition(b"\r\n\r\n")
    fields = _fields(head)
    payload, http = block[:int(fields.get("content-length", len(block)))], {}
    if fields.get("content-type", "").startswith("application/http"):
        lines, _, payload = payload.partition(b"\r\n\r\n")
        http = _fields(lines)
    digest = fields.get("warc-payload-digest")
    if digest and digest.startswith("sha1:"):
        digest = digest.removeprefix("sha1:")
    size, kind = http.get("content-length", ""), fields.get("warc-type")
    if kind == "revisit":
        size, payload = int(size) if size.isdigit() else None, None
    else:
        own, size = base64.b32encode(hashlib.sha1(payload).digest()).decode(), len(payload)
        # Writers differ in whether a digest covers a transfer encoding.
        if digest and len(digest) == len(own) and digest.upper() != own and "transfer-encoding" not in http:
            raise ValueError(f"the payload of {fields.get('warc-record-id')} is damaged")
        digest = digest or own

    def page(name: str) -> int | None:
        value = fields.get(name, "")
        number = value.removeprefix("<urn:page:").removesuffix(">")
        return int(number) if number != value and number.lstrip("-").isdigit() else None
    return {"page_id": page("warc-record-id"), "url": fields.get("warc-target-uri"), "record_type": kind,
            "refers_to": page("warc-refers-to"), "payload_bytes": size, "payload_digest": digest, "payload": payload,
            "record_id": fields.get("warc-record-id"), "refers_to_record": fields.get("warc-refers-to")}


RECORD = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                    ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary()),
                    ("record_id", pa.string()), ("refers_to_record", pa.string())])


def _places(file: pa.NativeFile) -> Iterator[tuple[int, int]]:
    """(offset in the file, length) of every record that the package's indexes name, in their order.

    An index is a member of ``indexes/`` with a JSON object per line, gzipped or
    not: ``offset``, ``length`` and, if there are several archives, ``filename``.
    """
    members = directory(file)
    archives = {name.removeprefix("archive/"): at for name, (at, _) in members.items()
                if name.startswith("archive/") and name.endswith((".warc", ".warc.gz"))}
    indexes = [place for name, place in members.items() if name.startswith("indexes/") and
               name.removesuffix(".gz").endswith((".jsonl", ".cdxj", ".cdx"))]
    if archives and not indexes:
        raise ValueError("the package has archives, but no index that can be read in place")
    sole = next(iter(archives.values())) if len(archives) == 1 else None
    for at, size in indexes:
        file.seek(at)
        index = file.read(size)
        for line in (gzip.decompress(index) if index.startswith(GZIP) else index).splitlines():
            start = line.find(b"{")
            entry = json.loads(line[start:]) if start >= 0 else {}
            if "offset" in entry:
                archive = archives.get(entry.get("filename"), sole)
                if archive is None:
                    raise ValueError(f"the index names an archive that can't be read in place: {entry}")
                yield archive + int(entry["offset"]), int(entry["length"])


def read_archives(archives: DataFrame, folder: str, payloads: bool = True) -> DataFrame:
    """All indexed records of the packages named in ``archives`` (path), with their payloads if wanted.

    First the indexes are read, then runs of records, dealt out evenly, so that
    large packages are read by many tasks. ``folder`` tells the kind of storage.
    ``page_id`` and ``refers_to`` are those of pages that ``write_archives`` wrote;
    ``record_id`` and ``refers_to_record`` name records of any writer. A package
    without records gives no rows; a damaged payload is an error.
    """
    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for path in batch.column("path").to_pylist():
                with store.open_input_file(path) as file:
                    places = _places(file)
                    while own := list(islice(places, RANGES_PER_ROW)):
                        starts, lengths = (pa.array([list(values)], pa.list_(pa.int64())) for values in zip(*own))
                        yield pa.RecordBatch.from_arrays([pa.array([path]), starts, lengths], names=["path", "starts", "lengths"])

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for row in batch.to_pylist():
                found = []
                with store.open_input_file(row["path"]) as file:
                    for start, length in zip(row["starts"], row["lengths"]):
                        file.seek(start)
                        record = file.read(length)
                        record = _parsed(gzip.decompress(record) if record.startswith(GZIP) else record)
                        found.append(record if payloads else record | {"payload": None})
                yield pa.RecordBatch.from_pylist(found, RECORD)

    return archives.mapInArrow(locate, "path string, starts array<long>, lengths array<long>") \
        .repartition(shuffle_partitions(archives)) \
        .mapInArrow(fetch, "page_id long, url string, record_type string, refers_to long, payload_bytes long, "
                           "payload_digest string, payload binary, record_id string, refers_to_record string")


def archived(pages: DataFrame, folder: str, min_payload: int = 0) -> DataFrame:
    """Pages written to packages in ``folder`` and read back, without payloads."""
    written = materialise(write_archives(pages, folder, min_payload), "packages")
    return read_archives(written.repartition(shuffle_partitions(pages)), folder, payloads=False).drop("payload")
