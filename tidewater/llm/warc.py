"""WARC archives as a Spark data source.

Writing: each task writes archives of gzip members, one a record, and each commit
lists its finished files in a manifest of its own, so appending keeps what is there and
nothing that a failed or repeated task leaves behind is read. Each member's
gzip header states its compressed length.

Reading: the files of all manifests, and all ``.warc`` and ``.warc.gz`` files that
other programs put into the folder, are planned as partitions. Filters on record type
and other header fields are taken over by the source. If a filter refuses a record, or
no payload is asked for, the rest behind its headers is skipped: by the stated
length in archives written here, unpacked piece by piece in others.

``spark.sql.python.filterPushdown.enabled`` must be true for reading.
"""

from __future__ import annotations

import hashlib
import io
import json
import struct
import uuid
import zlib
from base64 import b32encode
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceWriter, EqualTo, Filter, In, InputPartition, WriterCommitMessage
from pyspark.sql.types import Row, StructType

FIELDS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "refers_to": "WARC-Refers-To",
    "target_uri": "WARC-Target-URI",
    "payload_digest": "WARC-Payload-Digest",
    "payload_bytes": "X-Payload-Length",
}
SCHEMA = ", ".join(f"{f} string" for f in FIELDS if f != "payload_bytes") + ", payload_bytes long, payload binary"
ARCHIVE_BYTES = 256 << 20
BATCH_BYTES = 8 << 20
SKIP_BYTES = 1 << 20
OWN_ARCHIVE, MANIFEST = "spark-", "manifest-"
_MEMBER = struct.Struct("<4sIBBHBBHII")
_FIXED = _MEMBER.size


def digest(payload: bytes) -> str:
    return "sha1:" + b32encode(hashlib.sha1(payload).digest()).decode()


def member(headers: dict[str, str | None], body: bytes) -> bytes:
    """One record as a gzip member that tells its own length, and the length of
    its uncompressed content, in the ``sl`` field of its header."""
    lines = ["WARC/1.1", *(f"{k}: {v}" for k, v in headers.items() if v is not None), f"Content-Length: {len(body)}"]
    record = "\r\n".join(lines).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"
    packer = zlib.compressobj(6, zlib.DEFLATED, -15)
    packed = packer.compress(record) + packer.flush()
    head = _MEMBER.pack(b"\x1f\x8b\x08\x04", 0, 0, 255, 12, ord("s"), ord("l"), 8, _FIXED + len(packed) + 8, len(record))
    return head + packed + struct.pack("<II", zlib.crc32(record), len(record) & 0xFFFFFFFF)


def records(file: pa.NativeFile, wanted: dict[str, set[str]], with_payload: bool) -> Iterator[tuple[dict[str, str], bytes | None]]:
    """Headers and payloads of the records whose header fields have a wanted value."""
    start = file.read(_FIXED)
    file.seek(0)
    if start[:4] == b"\x1f\x8b\x08\x04" and start[12:16] == b"sl\x08\x00":
        return _measured_records(file, wanted, with_payload)
    content = pa.CompressedInputStream(file, "gzip") if start[:2] == b"\x1f\x8b" else file
    return _plain_records(io.BufferedReader(content), wanted, with_payload)


def _header_lines(file: BinaryIO) -> Iterator[str]:
    while line := file.readline().rstrip(b"\r\n"):
        yield line.decode(errors="replace")


def _plain_records(file: BinaryIO, wanted: dict[str, set[str]], with_payload: bool) -> Iterator[tuple[dict[str, str], bytes | None]]:
    """Records as any program writes them. Header names may be in any letter case
    and go on over several lines; the payload of an HTTP message comes after its headers."""
    names = {name.lower(): name for name in (*FIELDS.values(), "Content-Length", "Content-Type")}
    while line := file.readline():
        if not line.startswith(b"WARC/"):
            continue
        headers: dict[str, str] = {}
        name = ""
        for text in _header_lines(file):
            if text[0] in " \t":
                headers[name] = f"{headers.get(name, '')} {text.strip()}"
            else:
                name, _, value = text.partition(":")
                name = names.get(name.strip().lower(), name)
                headers[name] = value.strip()
        left, payload = int(headers["Content-Length"]), None
        if all(headers.get(name) in values for name, values in wanted.items()):
            if headers.get("Content-Type", "").startswith("application/http"):
                while left > 0 and (line := file.readline(left)):
                    left -= len(line)
                    if not line.strip():
                        break
            headers.setdefault(FIELDS["payload_bytes"], str(left))
            if with_payload:
                payload, left = file.read(left), 0
            yield headers, payload
        while left > 0 and (skipped := file.read(min(left, SKIP_BYTES))):
            left -= len(skipped)


def _measured_records(file: BinaryIO, wanted: dict[str, set[str]], with_payload: bool) -> Iterator[tuple[dict[str, str], bytes | None]]:
    """Records of archives written here, skipped by the length that each states."""
    while head := file.read(_FIXED):
        *_, length, _ = _MEMBER.unpack(head)
        rest, unpack = length - _FIXED - 8, zlib.decompressobj(-15)
        content = b""
        while b"\r\n\r\n" not in content:
            chunk = file.read(min(rest, 1024))
            rest -= len(chunk)
            content += unpack.decompress(chunk)
        top, _, body = content.partition(b"\r\n\r\n")
        headers = dict(line.split(": ", 1) for line in top.decode().split("\r\n")[1:])
        passed = all(headers.get(name) in values for name, values in wanted.items())
        if passed and with_payload:
            body += unpack.decompress(file.read(rest)) + unpack.flush()
            rest = 0
        file.seek(rest + 8, 1)
        if passed:
            yield headers, body[: int(headers["Content-Length"])] if with_payload else None


def _open_folder(path: str) -> tuple[fs.FileSystem, str]:
    """File system and folder of a path or address; ``file:/x`` is a local path."""
    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path[5:].lstrip("/")
    return fs.FileSystem.from_uri(path) if "://" in path else (fs.LocalFileSystem(), path)


def _manifests(system: fs.FileSystem, folder: str) -> dict[str, dict[str, list[str]]]:
    """Files of each commit, and the commits it replaced."""
    found = {}
    for info in system.get_file_info(fs.FileSelector(folder)):
        if info.base_name.startswith(MANIFEST):
            with system.open_input_stream(info.path) as file:
                found[info.base_name] = json.loads(file.read())
    return found


def _listed(system: fs.FileSystem, folder: str) -> list[str]:
    commits = _manifests(system, folder)
    replaced = {name for commit in commits.values() for name in commit["replaces"]}
    return [file for name, commit in commits.items() if name not in replaced for file in commit["files"]]


@dataclass
class Archive(InputPartition):
    path: str


@dataclass
class Written(WriterCommitMessage):
    files: list[str]


class WarcReader(DataSourceReader):
    def __init__(self, options: dict[str, str], schema: StructType):
        self.folder, self.columns = options["path"], schema.names
        self.with_payload = options.get("payload", "true") == "true"
        self.wanted: dict[str, set[str]] = {}

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        """Take over equality and membership tests of text header fields."""
        for f in filters:
            values = {f.value} if isinstance(f, EqualTo) else set(f.value) if isinstance(f, In) else None
            field = FIELDS.get(f.attribute[0]) if values and len(f.attribute) == 1 else None
            if field and field != FIELDS["payload_bytes"]:
                self.wanted[field] = self.wanted.get(field, values) & values
            else:
                yield f

    def partitions(self) -> list[Archive]:
        system, folder = _open_folder(self.folder)
        found = [f.base_name for f in system.get_file_info(fs.FileSelector(folder)) if f.is_file]
        others = [f for f in found if f.endswith((".warc", ".warc.gz")) and not f.startswith(OWN_ARCHIVE)]
        return [Archive(name) for name in sorted({*others, *_listed(system, folder)})] or [Archive("")]

    def read(self, partition: Archive) -> Iterator[pa.RecordBatch]:
        if not partition.path:
            return
        system, folder = _open_folder(self.folder)
        rows, size = [], 0
        with system.open_input_file(f"{folder}/{partition.path}") as file:
            for headers, payload in records(file, self.wanted, self.with_payload):
                row = {column: headers.get(field) for column, field in FIELDS.items()}
                rows.append(row | {"payload_bytes": int(row["payload_bytes"] or 0), "payload": payload})
                size += 500 + len(payload or b"")
                if size > BATCH_BYTES:
                    yield self._batch(rows)
                    rows, size = [], 0
        if rows:
            yield self._batch(rows)

    def _batch(self, rows: list[dict]) -> pa.RecordBatch:
        kinds = {"payload_bytes": pa.int64(), "payload": pa.binary()}
        return pa.RecordBatch.from_arrays([pa.array([r[c] for r in rows], kinds.get(c, pa.string())) for c in self.columns], self.columns)


class WarcWriter(DataSourceWriter):
    """Writes rows ``(record_id, target_uri, refers_to, payload)``: a record with
    ``refers_to`` is a revisit and holds no payload, others are responses."""

    def __init__(self, options: dict[str, str], overwrite: bool):
        self.folder, self.overwrite = options["path"], overwrite

    def write(self, rows: Iterator[Row]) -> Written:
        system, folder = _open_folder(self.folder)
        system.create_dir(folder, recursive=True)
        now, files, out, size = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ"), [], None, 0
        for row in rows:
            if out is None:
                files.append(f"{OWN_ARCHIVE}{uuid.uuid4().hex}.warc.gz")
                out, size = system.open_output_stream(f"{folder}/{files[-1]}", compression=None), 0
            payload = bytes(row.payload or b"")
            headers = {
                "WARC-Type": "revisit" if row.refers_to else "response", "WARC-Record-ID": row.record_id, "WARC-Date": now,
                "WARC-Target-URI": quote(row.target_uri, safe="/:?#[]@!$&'()*+,;=%~") if row.target_uri else None,
                "WARC-Refers-To": row.refers_to, "WARC-Payload-Digest": digest(payload), "X-Payload-Length": str(len(payload)),
                "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if row.refers_to else None,
            }
            size += out.write(member(headers, b"" if row.refers_to else payload))
            if size > ARCHIVE_BYTES:
                out.close()
                out = None
        if out is not None:
            out.close()
        return Written(files)

    def commit(self, messages: list[Written | None]) -> None:
        system, folder = _open_folder(self.folder)
        system.create_dir(folder, recursive=True)
        replaces = list(_manifests(system, folder)) if self.overwrite else []
        commit = {"files": [f for m in messages if m for f in m.files], "replaces": replaces}
        with system.open_output_stream(f"{folder}/{MANIFEST}{uuid.uuid4().hex}.json") as file:
            file.write(json.dumps(commit).encode())


class WarcSource(DataSource):
    """``format("warc")`` with the folder as path. Overwriting hides earlier records
    written here but leaves their files, and those of other programs, in place. Option ``payload`` (true by
    default) set to false leaves payloads packed and returns NULL for them."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(dict(self.options), schema)

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        return WarcWriter(dict(self.options), overwrite)


def register(spark: SparkSession) -> None:
    """Make ``format("warc")`` known and let it take over filters."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)
