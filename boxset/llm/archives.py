"""Web archives: old ARC files become WARC files, and WARC files become rows.

An ARC record is a header line, whose fields depend on the file's version, and
as many bytes as the line declares. WARC asks for more: an identifier, a type, a
time in ISO form and a digest per record. These are made from what the old file
holds, so that converting it again gives the same records.

The first pass indexes all records without their contents. The index decides
which records repeat an earlier payload; the second pass turns each ARC file
into one WARC file by these decisions. Contents never cross the network.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boxset.session import stage
from boxset.sinks.named_files import filesystem_of

#: Header lines of both versions: URL, address, time, content type, (result code,
#: checksum, location, offset, file name,) length. URLs may hold spaces.
HEADERS = {
    "1": re.compile(rb"(\S.*) (\S+) (\d{4,14}) (.*) (\d+)\r?\n"),
    "2": re.compile(rb"(\S.*) (\S+) (\d{4,14}) (.*) (?:\S+) (?:\S+) (?:\S+) (?:\S+) (?:\S+) (\d+)\r?\n"),
}
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
MIN_REVISIT = 100
_BATCH = 8 << 20
_INDEX = ("file string, position long, url string, ip string, date string, mime string, "
          "is_http boolean, payload_bytes long, payload_digest string")
_RECORD = ("file string, position long, record_id string, record_type string, date string, url string, "
           "refers_to string, refers_to_url string, payload_bytes long, payload_digest string, payload binary")


def _open(path: str):
    """A file's bytes as a stream, unpacked if it is compressed."""
    storage, name = filesystem_of(path)
    stream = io.BufferedReader(storage.open_input_stream(name, compression=None))
    return gzip.GzipFile(fileobj=stream) if stream.peek(2)[:2] == b"\x1f\x8b" else stream


def arc_records(stream) -> Iterator[tuple[int, re.Match, bytes, bool]]:
    """Position, header fields, content and completeness of each record of an ARC file.

    The file's first record names its version. Lines that are no header where one
    should be are passed over, so a wrong length costs one record. A file that
    breaks off ends with an incomplete record."""
    version, position = None, 0
    while True:
        try:
            line = stream.readline()
        except (EOFError, zlib.error, gzip.BadGzipFile):
            return
        if not line:
            return
        found = HEADERS[version or "1"].fullmatch(line)
        if not found:
            continue
        length, content, whole = int(found[5]), [], True
        while length:
            try:
                part = stream.read(min(length, 1 << 20))
            except (EOFError, zlib.error, gzip.BadGzipFile):
                part = b""
            if not part:
                whole = False
                break
            content.append(part)
            length -= len(part)
        content = b"".join(content)
        if version is None:
            version = "2" if content.startswith(b"2") else "1"
        yield position, found, content, whole
        position += 1


def _payload(content: bytes) -> tuple[bytes, bytes]:
    """A record's HTTP header (empty if it has none) and what follows."""
    if not content.startswith(b"HTTP/"):
        return b"", content
    end = re.search(rb"\r?\n\r?\n", content)
    return (content[: end.end()], content[end.end() :]) if end else (content, b"")


def _time(digits: str) -> str | None:
    """``19970102030405`` in ISO form; missing parts are the first ones, impossible times null."""
    digits += "00000101000000"[len(digits) :]
    try:
        return datetime.strptime(digits, "%Y%m%d%H%M%S").isoformat() + "Z"
    except ValueError:
        return None


def _files(spark: SparkSession, path: str) -> DataFrame:
    return (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
            .select(F.col("path").alias("file")))


def index_arc(spark: SparkSession, path: str) -> DataFrame:
    """All records of the ARC files under ``path``, without their contents.

    Returns ``file``, ``position`` (from 0), ``url``, ``ip``, ``date`` (ISO),
    ``mime``, ``is_http``, and length and SHA-256 of the payload, which is the
    content without HTTP headers."""
    def read(batches):
        for batch in batches:
            for file in batch.column(0).to_pylist():
                rows, own = [], None
                for position, header, content, _ in arc_records(_open(file)):
                    url, ip, date, mime = (x.decode("utf-8", "replace") for x in header.groups()[:4])
                    own = own or _time(date)
                    head, payload = _payload(content)
                    rows.append((file, position, url, ip, _time(date) or own or "1970-01-01T00:00:00Z", mime,
                                 bool(head), len(payload), hashlib.sha256(payload).hexdigest()))
                    if len(rows) == 10_000:
                        yield _batch(rows, _INDEX)
                        rows = []
                if rows:
                    yield _batch(rows, _INDEX)

    return _files(spark, path).mapInArrow(read, _INDEX)


def _batch(rows: list[tuple], ddl: str) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "string": pa.string(), "boolean": pa.bool_(), "binary": pa.binary()}
    names, types = zip(*map(str.split, ddl.split(", ")))
    return pa.record_batch([pa.array(x, kinds[t]) for x, t in zip(zip(*rows), types)], list(names))


def record_id(file: str, position: int) -> str:
    """The identifier of a converted record, the same whenever it is converted."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{file}#{position}')}>"


def _warc_record(row: dict, header: re.Match, content: bytes, whole: bool) -> bytes:
    """One compressed WARC record."""
    head, _ = _payload(content)
    digest = f"sha256:{row['payload_digest']}"
    fields = {"WARC-Type": "response" if head else "resource", "WARC-Record-ID": record_id(row["file"], row["position"]),
              "WARC-Date": row["date"], "WARC-Target-URI": row["url"], "WARC-IP-Address": row["ip"],
              "WARC-Payload-Digest": digest, "WARC-Payload-Length": row["payload_bytes"],
              "Content-Type": "application/http; msgtype=response" if head else row["mime"]}
    if row["url"].startswith("filedesc:"):
        fields |= {"WARC-Type": "warcinfo", "WARC-Filename": row["url"].removeprefix("filedesc://")}
        del fields["WARC-Target-URI"], fields["WARC-IP-Address"]
    elif row["first_file"] is not None:
        content = head
        fields |= {"WARC-Type": "revisit", "WARC-Profile": SAME_PAYLOAD,
                   "WARC-Refers-To": record_id(row["first_file"], row["first_position"]),
                   "WARC-Refers-To-Target-URI": row["first_url"], "WARC-Refers-To-Date": row["first_date"]}
    if not whole:
        fields["WARC-Truncated"] = "unspecified"
    fields["Content-Length"] = len(content)
    lines = "".join(f"{k}: {v}\r\n" for k, v in fields.items())
    return gzip.compress(b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + content + b"\r\n\r\n", 6, mtime=0)


def convert_arc(spark: SparkSession, path: str, out_dir: str, order: Column | None = None) -> DataFrame:
    """Convert every ARC file under ``path`` to a compressed WARC file in ``out_dir``.

    Of HTTP records with equal payloads of at least 100 bytes the first by
    ``order``, an expression over the columns of ``index_arc`` (time and URL by
    default), stays a response; the others become revisits that refer to it. File
    descriptions become ``warcinfo``, records without HTTP headers ``resource``.
    Returns ``path`` and ``records`` per file written. Files without any record,
    empty ones included, give none. A task that runs again replaces its own file."""
    index = stage(index_arc(spark, path), "arc-index")
    order = F.struct("date", "url") if order is None else order
    place = F.struct(order.alias("order"), "file", "position")
    first = (index.where(F.col("is_http") & (F.col("payload_bytes") >= MIN_REVISIT)).groupBy("payload_digest")
             .agg(F.min_by(F.struct("file", "position", "url", "date"), place).alias("first"),
                  F.count("*").alias("copies")).where("copies > 1"))
    repeats = F.col("is_http") & (F.struct("file", "position") != F.struct("first.file", "first.position"))
    decided = index.join(first, "payload_digest", "left").select(
        *index.columns, *[F.when(repeats, F.col(f"first.{c}")).alias(f"first_{c}")
                          for c in ("file", "position", "url", "date")])

    def write(batches):
        storage, folder = filesystem_of(out_dir)
        storage.create_dir(folder, recursive=True)
        rows = (row for batch in batches for row in batch.to_pylist())
        for file, of_file in groupby(rows, lambda row: row["file"]):
            name = re.sub(r"(\.arc|\.txt)?(\.gz)?$", "", file.rsplit("/", 1)[-1])
            final = f"{folder.rstrip('/')}/{name}-{hashlib.sha256(file.encode()).hexdigest()[:12]}.warc.gz"
            draft, count = f"{final}.{uuid.uuid4().hex}.tmp", 0
            with storage.open_output_stream(draft, compression=None) as out:
                for row, (_, header, content, whole) in zip(of_file, arc_records(_open(file)), strict=True):
                    out.write(_warc_record(row, header, content, whole))
                    count += 1
            storage.move(draft, final)
            yield _batch([(final, count)], "path string, records long")

    # a file is one task's; its rows come in the order of its records
    rows = decided.repartition(max(1, _files(spark, path).count()), "file").sortWithinPartitions("file", "position")
    return stage(rows.mapInArrow(write, "path string, records long"), "warc-files")


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Rows of all records of the WARC files under ``path``.

    ``payload`` is the content without HTTP headers, null for revisits;
    ``payload_bytes`` and ``payload_digest`` (SHA-256) are computed from it, and
    for revisits are those that the record names for the whole payload.
    ``refers_to`` and ``refers_to_url`` name the record that a revisit repeats."""
    def read(batches):
        for batch in batches:
            for file in batch.column(0).to_pylist():
                rows, size = [], 0
                for position, (fields, content) in enumerate(_warc_records(_open(file))):
                    payload = _payload(content)[1]
                    length, digest = len(payload), hashlib.sha256(payload).hexdigest()
                    if fields.get("warc-type") == "revisit":
                        length = int(fields.get("warc-payload-length", -1))
                        payload, digest = None, fields.get("warc-payload-digest", "").removeprefix("sha256:")
                    rows.append((file, position, fields.get("warc-record-id"), fields.get("warc-type"),
                                 fields.get("warc-date"), fields.get("warc-target-uri"),
                                 fields.get("warc-refers-to"), fields.get("warc-refers-to-target-uri"),
                                 None if length < 0 else length, digest or None, payload))
                    size += len(content)
                    if size > _BATCH:
                        yield _batch(rows, _RECORD)
                        rows, size = [], 0
                if rows:
                    yield _batch(rows, _RECORD)

    return _files(spark, path).mapInArrow(read, _RECORD)


def _warc_records(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (names in lower case) and content of each record."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue
        fields = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            fields[name.strip().lower()] = value.strip()
        yield fields, stream.read(int(fields.get("content-length", 0)))
