"""Web archives: writes pages as WARC records and reads the archives back.

Every record is a gzip member of its own.  The reader goes through an archive once: it
decompresses piece by piece, takes each block's length from its header and checks digests.
A page whose payload another record already holds is written as a revisit of that record.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from typing import BinaryIO

import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stormlens.llm.tables import written
from stormlens.session import work_path

READ_BYTES = 1 << 20
_VERSION = b"WARC/1.1"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PAGE = "urn:x-page:"

RECORD = ("page_id long, url string, payload_bytes long, payload_digest string, record_type string, "
          "refers_to long, payload binary")


def _digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def encode_record(page_id: int | None, url: str | None, payload: bytes, date: str,
                  refers_to: int | None = None, revisit: bool = False) -> bytes:
    """A response record, or a revisit without the payload, as one gzip member."""
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    digest = _digest(payload)
    if not revisit:
        block += payload
    name = lambda n: f"<{_PAGE}{'' if n is None else n}>"
    fields = {"WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": name(page_id), "WARC-Date": date}
    if url is not None:                      # line breaks would end the field
        fields["WARC-Target-URI"] = "".join(c if c >= " " else f"%{ord(c):02X}" for c in url)
    if revisit:
        fields |= {"WARC-Profile": _PROFILE, "WARC-Refers-To": name(refers_to)}
    fields |= {"WARC-Payload-Digest": f"sha1:{digest}", "WARC-Block-Digest": f"sha1:{_digest(block)}",
               "Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items()).encode("utf-8", "surrogatepass")
    packer = zlib.compressobj(wbits=31)
    return packer.compress(_VERSION + b"\r\n" + head + b"\r\n" + block + b"\r\n\r\n") + packer.flush()


def _members(source: BinaryIO) -> Iterator[bytes]:
    """The content of each gzip member, decompressed as the file is read."""
    unpacker, parts = zlib.decompressobj(wbits=31), []
    data = source.read(READ_BYTES)
    while data:
        parts.append(unpacker.decompress(data))
        data = unpacker.unused_data
        if unpacker.eof:
            yield b"".join(parts)
            unpacker, parts = zlib.decompressobj(wbits=31), []
        data = data or source.read(READ_BYTES)
    if parts:                                # a member has begun, even if it gave nothing yet
        raise ValueError("the archive ends within a record")


def read_records(source: BinaryIO) -> Iterator[dict]:
    """The records of an archive, in order.  A wrong length or digest is an error."""
    for member in _members(source):
        head, _, rest = member.partition(b"\r\n\r\n")
        version, *lines = head.split(b"\r\n")
        fields = dict(line.decode("utf-8", "surrogatepass").split(": ", 1) for line in lines)
        size = int(fields["Content-Length"])
        block = rest[:size]
        if version != _VERSION or rest[size:] != b"\r\n\r\n":
            raise ValueError(f"record {fields.get('WARC-Record-ID')} is not framed by its length")
        if f"sha1:{_digest(block)}" != fields["WARC-Block-Digest"]:
            raise ValueError(f"record {fields['WARC-Record-ID']} fails its block digest")
        http, _, payload = block.partition(b"\r\n\r\n")
        number = lambda name: int(t) if (t := fields.get(name, "<>")[1:-1].removeprefix(_PAGE)) else None
        record = {"page_id": number("WARC-Record-ID"), "url": fields.get("WARC-Target-URI"),
                  "payload_bytes": int(http.rpartition(b"Content-Length: ")[2]),
                  "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"),
                  "record_type": fields["WARC-Type"], "refers_to": number("WARC-Refers-To"), "payload": payload}
        if record["record_type"] == "revisit":
            record["payload"] = None
        elif _digest(payload) != record["payload_digest"] or len(payload) != record["payload_bytes"]:
            raise ValueError(f"record {fields['WARC-Record-ID']} fails its payload digest")
        yield record


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0) -> DataFrame:
    """Writes every row of ``pages`` (``page_id``, ``url``, ``html``) to archives in ``folder``.

    Returns ``path`` and ``records`` of each archive.  Of equal payloads of ``least_bytes`` or
    more, the one with the smallest page id becomes a response and all others revisit it; of
    repeated rows with that id one is the response.  A null id counts as the largest, null
    html as empty.  An archive gets its name only when it is complete, so a task that runs
    again replaces what it left.  ``folder`` must be one that all executors share.
    """
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload")).withColumn(
        "digest", F.sha1("payload"))
    counts = rows.where(F.octet_length("payload") >= least_bytes).groupBy("digest", "page_id").agg(
        F.count("*").alias("rows"))
    firsts = written(counts.groupBy("digest").agg(
        F.min(F.struct(F.col("page_id").isNull().alias("unnamed"), "page_id", "rows")).alias("first")))
    is_first = F.col("page_id").eqNullSafe(F.col("first.page_id"))
    repeated = is_first & (F.col("first.rows") > 1)
    columns = ("page_id", "url", "payload", F.col("first.page_id").alias("refers_to"))
    single = rows.join(firsts, "digest", "left").where(F.col("first").isNull() | ~repeated).select(
        *columns, (F.col("first").isNotNull() & ~is_first).alias("revisit"))
    # Few pages are delivered more than once; only those need an order.  Their digests are
    # written, so that Spark knows the size and, if it is small, shuffles no payload for them.
    turn = F.row_number().over(Window.partitionBy("digest").orderBy("url"))
    several = rows.join(written(firsts.where("first.rows > 1")), "digest").where(is_first).select(
        *columns, (turn > 1).alias("revisit"))
    typed = single.union(several)
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = pyarrow.fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        name = f"{root}/part-{TaskContext.get().partitionId():05d}.warc.gz"
        unfinished, records = f"{name}.{uuid.uuid4().hex}", 0
        with store.open_output_stream(unfinished, compression=None) as out:
            for batch in batches:
                for r in batch.to_pylist():
                    out.write(encode_record(r["page_id"], r["url"], r["payload"], date, r["refers_to"], r["revisit"]))
                    records += 1
        store.move(unfinished, name)
        yield pa.RecordBatch.from_pydict({"path": [name], "records": pa.array([records], pa.int64())})

    return written(typed.mapInArrow(write, "path string, records long"))


def read_archives(archives: DataFrame, folder: str) -> DataFrame:
    """The records of the archives (``path``) that ``folder`` holds, each archive in one task."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = pyarrow.fs.FileSystem.from_uri(folder)
        schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()),
                            ("payload_digest", pa.string()), ("record_type", pa.string()),
                            ("refers_to", pa.int64()), ("payload", pa.binary())])
        for batch in batches:
            for path in batch["path"].to_pylist():
                with store.open_input_stream(path, compression=None) as source:
                    some, size = [], 0
                    for record in read_records(source):
                        some.append(record)
                        size += len(record["payload"] or b"")
                        if size > READ_BYTES or len(some) == 1000:
                            yield pa.RecordBatch.from_pylist(some, schema)
                            some, size = [], 0
                    yield pa.RecordBatch.from_pylist(some, schema)

    paths = archives.where("records > 0").select("path")
    return paths.repartition(max(1, paths.count())).mapInArrow(read, RECORD)


def page_archive_records(spark, data_dir: str) -> DataFrame:
    """Writes all pages to archives and returns what the archives say of each."""
    folder = work_path(spark, "llm", f"warc-{uuid.uuid4().hex}")
    archives = write_archives(spark.read.parquet(f"{data_dir}/pages.parquet"), folder)
    return read_archives(archives, folder).drop("url", "payload")
