"""Web archives: WARC files with one gzip member per record.

The writer stores equal payloads once: later records revisit the first. The
reader goes through an archive from start to end, one record in memory at a
time, and checks the framing and the digests. Archives may lie on any file
system that Arrow can open; executors write and read them directly.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mixrank.llm.common import small_side, with_code, written

#: An archive is closed once it holds this many compressed bytes.
ARCHIVE_BYTES = 256 << 20
READ_BYTES = 1 << 20

_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORDS = ("record_id string, record_type string, target_uri string, refers_to string, payload_digest string, "
            "payload_bytes long, payload binary")


def file_system(folder: str):
    """The file system of a folder, and the folder's path on it."""
    from pyarrow.fs import FileSystem

    return FileSystem.from_uri(folder.replace("file:/", "file:///") if folder.startswith("file:/") and folder[6:7] != "/" else folder)


def digest(data: bytes) -> str:
    """SHA-1 in upper-case base32."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def record(record_id: str, uri: str | None, payload: bytes, date: str, refers_to: str | None = None) -> bytes:
    """One record as a gzip member: a response, or a revisit without payload if it refers to another."""
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    kind = "response" if refers_to is None else "revisit"
    fields = {"WARC-Type": kind, "WARC-Record-ID": f"<{record_id}>", "WARC-Date": date,
              "WARC-Payload-Digest": f"sha1:{digest(payload)}", "Content-Type": "application/http; msgtype=response"}
    if uri is not None:
        fields["WARC-Target-URI"] = quote(uri, safe="!#$&'()*+,/:;=?@[]~")
    if refers_to is None:
        block += payload
    else:
        fields |= {"WARC-Profile": _PROFILE, "WARC-Refers-To": f"<{refers_to}>"}
    fields |= {"WARC-Block-Digest": f"sha1:{digest(block)}", "Content-Length": str(len(block))}
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items())
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n") + packer.flush()


def members(stream) -> Iterator[bytes]:
    """The content of each gzip member of a stream in turn."""
    data, unpacker, content = stream.read(READ_BYTES), None, []
    while data:
        unpacker = unpacker or zlib.decompressobj(31)
        content.append(unpacker.decompress(data))
        data = unpacker.unused_data
        if unpacker.eof:
            yield b"".join(content)
            unpacker, content = None, []
        data = data or stream.read(READ_BYTES)
    if unpacker:
        raise ValueError("the archive ends inside a record")


def _fields(head: bytes) -> tuple[str, dict[str, str]]:
    first, *lines = head.decode("utf-8").split("\r\n")
    return first, {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}


def parse(member: bytes) -> dict:
    """The fields of one record, after its length and digests have been checked."""
    head, _, rest = member.partition(b"\r\n\r\n")
    version, fields = _fields(head)
    size = int(fields.get("content-length", -1))
    block = rest[:size]
    if not version.startswith("WARC/") or size < 0 or len(block) != size or rest[size:] != b"\r\n\r\n":
        raise ValueError("a record is not framed by its content length")
    if fields.get("warc-block-digest", f"sha1:{digest(block)}") != f"sha1:{digest(block)}":
        raise ValueError("a record's block does not match its digest")
    http, _, payload = block.partition(b"\r\n\r\n")
    stored, kind = fields.get("warc-payload-digest", "").removeprefix("sha1:"), fields["warc-type"]
    if kind == "response" and stored != digest(payload):
        raise ValueError("a payload does not match its digest")
    uri, refers = fields.get("warc-target-uri"), fields.get("warc-refers-to")
    return {"record_id": fields["warc-record-id"].strip("<>"), "record_type": kind, "target_uri": uri and unquote(uri),
            "refers_to": refers and refers.strip("<>"), "payload_digest": stored,
            "payload_bytes": int(_fields(http)[1].get("content-length", len(payload))), "payload": payload if kind == "response" else None}


def write_archives(pages: DataFrame, folder: str, revisit_bytes: int = 0) -> DataFrame:
    """Writes a record for each row and returns the written archives: path, records.

    `pages` has record_id, uri and payload (text, null as empty); other columns
    are ignored. Of the records with equal payloads of at least `revisit_bytes`
    bytes, the one with the smallest record_id is a response and the others
    revisit it. Rows that repeat that smallest record_id are responses too, and
    so is a row without record_id. Only archives in the returned table count: a task that is run
    again writes new files, and those of its lost attempt stay unlisted.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = with_code(pages).select("record_id", "uri", F.coalesce("payload", F.lit("")).alias("payload")) \
        .withColumn("sha1", F.sha1("payload"))
    seen = rows.where(F.octet_length("payload") >= revisit_bytes).groupBy("sha1") \
        .agg(F.min("record_id").alias("first"), F.count("*").alias("n")).where("n > 1").select("sha1", "first")
    seen = small_side(written(seen, "payloads"), 64)
    marked = rows.join(seen, "sha1", "left").select(
        "record_id", "uri", "payload", F.when(F.col("first") < F.col("record_id"), F.col("first")).alias("refers_to"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import uuid

        store, top = file_system(folder)
        store.create_dir(top, recursive=True)
        out, name, count, size = None, "", 0, 0
        done = []
        for batch in batches:
            for row in zip(*(batch.column(i) for i in range(4)), strict=True):
                key, uri, payload, refers = (x.as_py() for x in row)
                if out is None:
                    name = f"{top}/{uuid.uuid4()}.warc.gz"
                    out, count, size = store.open_output_stream(name, compression=None), 0, 0
                name_of = lambda k: f"urn:record:{k}"
                data = record(name_of(key) if key is not None else f"urn:uuid:{uuid.uuid4()}", uri, payload.encode(), date,
                              None if refers is None else name_of(refers))
                out.write(data)
                count, size = count + 1, size + len(data)
                if size >= ARCHIVE_BYTES:
                    out.close()
                    done.append((name, count))
                    out = None
        if out is not None:
            out.close()
            done.append((name, count))
        yield pa.RecordBatch.from_arrays([pa.array([f"{d[0]}" for d in done], pa.string()), pa.array([d[1] for d in done], pa.int64())],
                                         ["path", "records"])

    return written(marked.mapInArrow(run, "path string, records long"), "archives")


def read_archives(archives: DataFrame, folder: str, payloads: bool = True) -> DataFrame:
    """The records of the archives named in column path, on the file system of `folder`.

    Columns: record_id, record_type, target_uri, refers_to, payload_digest and
    payload_bytes (both of the full payload, also for a revisit) and payload
    (null for a revisit, or if `payloads` is false). A damaged archive raises an error.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = file_system(folder)
        schema = pa.schema([("record_id", pa.string()), ("record_type", pa.string()), ("target_uri", pa.string()),
                            ("refers_to", pa.string()), ("payload_digest", pa.string()), ("payload_bytes", pa.int64()),
                            ("payload", pa.binary())])
        for batch in batches:
            for path in batch.column("path").to_pylist():
                rows, size = [], 0
                with store.open_input_stream(path, compression=None) as stream:
                    for member in members(stream):
                        row = parse(member)
                        if not payloads:
                            row["payload"] = None
                        rows.append(row)
                        size += len(row["payload"] or b"")
                        if len(rows) == 2000 or size > 8 << 20:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    files = archives.select("path")
    return files.repartition(max(1, files.count())).mapInArrow(run, _RECORDS)
