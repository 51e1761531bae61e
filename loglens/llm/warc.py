"""Web archives (WARC): writing pages as records, and a reader that salvages damaged files."""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm.storage import stored

VERSION = b"WARC/1.1\r\n"
GZIP_MAGIC = b"\x1f\x8b\x08"
#: An archive file is closed once it holds this many bytes.
FILE_BYTES = 32 << 20
_VERSION_LINE = re.compile(rb"WARC/\d\.\d\r\n")
_START = re.compile(rb"\x1f\x8b\x08|WARC/\d\.\d\r\n")
_LENGTH = re.compile(rb"(?im)^content-length:[ \t]*(\d+)[ \t]*\r$")


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


@dataclass
class Piece:
    """A record read from an archive, or (``gap`` set) a quarantined range of bytes and the reason."""

    offset: int
    length: int
    headers: dict[str, str] = field(default_factory=dict)
    block: bytes = b""
    gap: str | None = None


def make_record(headers: dict[str, str], block: bytes) -> bytes:
    """One record as a gzip member of its own."""
    lines = "".join(f"{name}: {value}\r\n" for name, value in {**headers, "Content-Length": str(len(block))}.items())
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(VERSION + lines.encode() + b"\r\n" + block + b"\r\n\r\n") + packer.flush()


def _parse(data: bytes, at: int) -> tuple[Piece | None, str]:
    """The record that starts at ``at``, or what is wrong with it."""
    version = _VERSION_LINE.match(data, at)
    if not version:
        return None, "no version line"
    end = data.find(b"\r\n\r\n", at)
    length = _LENGTH.search(data, version.end(), end + 2) if end >= 0 else None
    if not length:
        return None, "no header end or content length"
    start, stop = end + 4, end + 4 + int(length[1])
    if data[stop : stop + 4] != b"\r\n\r\n":
        return None, "block does not end where its length says"
    lines = data[version.end() : end].decode("utf-8", "replace").split("\r\n")
    headers = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
    block, digest = data[start:stop], headers.get("warc-block-digest", "")
    if digest.lower().startswith("sha1:") and digest[5:] != payload_digest(block):
        return None, "block digest differs"
    return Piece(at, stop + 4 - at, headers, block), ""


def _plain(data: bytes) -> Iterator[Piece]:
    """Records of uncompressed bytes; after a failed check, reading goes on at the next version line."""
    at = 0
    while at < len(data):
        piece, wrong = _parse(data, at)
        if piece is None:
            later = _VERSION_LINE.search(data, at + 1)
            end = later.start() if later else len(data)
            piece = Piece(at, end - at, gap=wrong)
        yield piece
        at += piece.length


def _unpack(data: memoryview, at: int) -> tuple[bytes, int, str]:
    """The content of the gzip member at ``at`` as far as it unpacks, where reading ended, and how: whole, cut off or damaged."""
    reader, out = zlib.decompressobj(31), []
    for start in range(at, len(data), 1 << 16):
        before = reader.copy()
        try:
            out.append(reader.decompress(data[start : start + (1 << 16)]))
        except zlib.error:
            break
        if reader.eof:
            return b"".join(out), min(start + (1 << 16), len(data)) - len(reader.unused_data), "whole"
    else:
        return b"".join(out), len(data), "cut off"
    # An error discards the output of its call, so the last stretch is read again byte by byte.
    try:
        for end in range(start, len(data)):
            out.append(before.decompress(data[end : end + 1]))
    except zlib.error:
        pass
    return b"".join(out), end, "damaged"


def _before_damage(content: bytes, state: str) -> list[Piece]:
    """The records of a member that is not whole, without those that its damage may have changed.

    In a damaged member, the first record that fails its checks shows where the damage is.  Later text may be
    copied from damaged text, so later records need a digest of their own.  If no record fails, the damage can be
    in any, and so it is in a record that is alone.
    """
    pieces = list(_plain(content))
    failed = next((k for k, piece in enumerate(pieces) if piece.gap), len(pieces) if state == "cut off" else 0)
    if state == "damaged" and len(pieces) == 1:
        return []
    checked = lambda piece: piece.headers.get("warc-block-digest", "").lower().startswith("sha1:")
    return [piece for k, piece in enumerate(pieces) if not piece.gap and (k < failed or checked(piece))]


def salvage(data: bytes) -> Iterator[Piece]:
    """Every readable record of an archive file, compressed or not, and the gaps between them.

    After damage, reading goes on at the next gzip member that unpacks or the next version line, whichever comes
    first.  Adjoining ranges without either are one gap.  Offsets count bytes of the file; for records of a
    member that holds several, they are those of the member.  A member that is damaged or cut off is a gap, and
    the records unpacked before the damage come as well.
    """
    at, gap, view = 0, 0, memoryview(data)
    reason = lacking = "no whole gzip member"
    broken, broken_end = b"", 0
    while start := _START.search(data, at):
        at = start.start()
        if start[0] == GZIP_MAGIC:
            lacking = "no whole gzip member"
            content, end, state = _unpack(view, at)
            pieces = _plain(content) if state == "whole" else _before_damage(content, state)
            found = (Piece(at, end - at, piece.headers, piece.block, piece.gap) for piece in pieces)
            if state != "whole":
                yield from found
                if end > broken_end:
                    broken, broken_end = content, end
                at += 1
                continue
        else:
            lacking = "no version line"
            piece, wrong = _parse(data, at)
            if piece is None:
                if gap < at:
                    yield Piece(gap, at - gap, gap=reason)
                gap, reason, at = at, wrong, at + 1
                continue
            if at < broken_end and data[at : at + piece.length] in broken:  # stored uncompressed in a damaged member
                at += piece.length
                continue
            found, end = [piece], at + piece.length
        if gap < at:
            yield Piece(gap, at - gap, gap=reason)
        yield from found
        at = gap = end
        reason = lacking
    if gap < len(data):
        yield Piece(gap, len(data) - gap, gap=reason)


def _store(folder: str) -> tuple[pa.fs.FileSystem, str]:
    """The file system of ``folder``, and its path there."""
    if not re.match(r"[a-z][a-z0-9+.-]*:", folder, re.I):
        return pa.fs.LocalFileSystem(), folder
    try:
        return pa.fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", folder))
    except pa.ArrowInvalid as error:
        raise ValueError(f"archives cannot be written to {folder}: use a file:, hdfs:, s3a:, gs: or abfss: folder") from error


def write_archives(pages: DataFrame, folder: str, id_column: str = "page_id", url_column: str = "url", body_column: str = "html") -> DataFrame:
    """Write one record per page into gzip-compressed archive files in ``folder``, a path all executors share.

    Of pages with equal bodies, that with the smallest id becomes a ``response`` record, and the others become
    ``revisit`` records that refer to it and leave the body out.  Null bodies count as empty, and null urls as
    ``urn:page:<id>``.  Rows that repeat both the id and the body of a response are responses too.  Pages with a
    null id come after all others.  Returns ``path`` and ``n_records`` of the files of completed tasks only; a
    task that is run again writes files of its own, which take no part unless it completes.  A folder in a kind
    of storage that cannot be written to raises ``ValueError`` before any work is done.
    """
    _store(folder)
    rows = pages.select(
        F.col(id_column).alias("id"), F.col(url_column).alias("url"), F.coalesce(F.col(body_column), F.lit("")).alias("body")
    ).withColumn("digest", F.sha1(F.encode("body", "UTF-8")))
    first = rows.groupBy("digest").agg(F.min("id").alias("first"))
    rows = rows.join(first, "digest").select("id", "url", "first", "body")

    def write(batches):
        store, root = _store(folder)
        store.create_dir(root, recursive=True)
        task, number, out, size, records = f"{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex}", 0, None, 0, 0
        for batch in batches:
            for page, url, response, body in zip(*(batch[c].to_pylist() for c in ("id", "url", "first", "body")), strict=True):
                if out is None:
                    name = f"pages-{task}-{number}.warc.gz"
                    out, size, records, number = store.open_output_stream(f"{root}/{name}", compression=None), 0, 0, number + 1
                record = make_record(*_page_record(page, url, response, body.encode()))
                out.write(record)
                size, records = size + len(record), records + 1
                if size >= FILE_BYTES:
                    out.close()
                    yield _file_row(f"{folder}/{name}", records)
                    out = None
        if out is not None:
            out.close()
            yield _file_row(f"{folder}/{name}", records)

    return stored(rows.mapInArrow(write, "path string, n_records long"), "archive-files")


def _file_row(path: str, records: int) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({"path": pa.array([path]), "n_records": pa.array([records], pa.int64())})


def _record_id(page: int | str | None) -> str:
    return f"<urn:page:{page}>"


def _page_record(page, url: str | None, response, body: bytes) -> tuple[dict[str, str], bytes]:
    digest = f"sha1:{payload_digest(body)}"
    headers = {
        "WARC-Type": "response" if page == response else "revisit",
        "WARC-Record-ID": _record_id(page),
        "WARC-Target-URI": re.sub(r"[\r\n]+", " ", url or f"urn:page:{page}"),
        "WARC-Payload-Digest": digest,
        "X-Payload-Length": str(len(body)),
    }
    if page == response:
        return {**headers, "WARC-Block-Digest": digest}, body
    return {**headers, "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", "WARC-Refers-To": _record_id(response)}, b""


COLUMNS = "path string, offset long, length long, record_type string, record_id string, target_uri string, refers_to string, payload_digest string, payload_bytes long, payload binary, gap string"


def read_archives(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """All records of the archive files in ``paths``, in any file system Spark reads, and the damage between them.

    A row is either a record (``gap`` is null) or a quarantined byte range of ``length`` bytes at ``offset``
    with the reason in ``gap``.  Digests are checked while reading and come without their ``sha1:`` label;
    ``payload_bytes`` is the length of the full payload, also of revisits, whose ``payload`` is empty.  A file
    is read in one piece, so files should stay well below an executor's memory.
    """

    def read(batches):
        for batch in batches:
            for path, content in zip(batch["path"].to_pylist(), batch["content"], strict=True):
                rows, size = [], 0
                for piece in salvage(content.as_py()):
                    rows.append(_row(path, piece))
                    size += len(piece.block)
                    if size > 1 << 23:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    kinds = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
    schema = pa.schema([(name, kinds[kind]) for name, kind in map(str.split, COLUMNS.split(", "))])
    return spark.read.format("binaryFile").load(paths).select("path", "content").mapInArrow(read, COLUMNS)


def from_files(records: DataFrame, files: DataFrame) -> DataFrame:
    """The ``records`` of a folder that are in one of ``files`` (column ``path``), as ``write_archives`` returns them.

    Both sides stay on the executors.  Select the needed columns first: those are what is shuffled.
    """
    name = F.substring_index("path", "/", -1).alias("archive_name")
    return records.select("*", name).join(files.select(name), "archive_name", "left_semi").drop("archive_name")


def _row(path: str, piece: Piece) -> dict:
    found, row = piece.headers, {"path": path, "offset": piece.offset, "length": piece.length, "gap": piece.gap}
    if piece.gap:
        return row
    full = found.get("x-payload-length", "")
    return row | {
        "record_type": found.get("warc-type"),
        "record_id": found.get("warc-record-id"),
        "target_uri": found.get("warc-target-uri"),
        "refers_to": found.get("warc-refers-to"),
        "payload_digest": found.get("warc-payload-digest", "").removeprefix("sha1:") or None,
        "payload_bytes": int(full) if full.isdigit() else len(piece.block),
        "payload": piece.block,
    }
