"""Write web pages to WARC archives and read archives back.

Every record is a gzip member of its own. A page whose payload equals another's
is stored as a revisit that refers to it. The reader inflates one member after
the other from a stream, frames records by their content length and verifies
payload digests, so its memory is bounded by the largest record.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.session import local_path, new_run_dir, ship_package

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_END = b"\r\n\r\n"
_EMPTY_MEMBER = zlib.compressobj(6, zlib.DEFLATED, 31).flush()


def record_id(page_id: int) -> str:
    """A page's record id; ``page_id_of`` turns it back."""
    return f"<urn:uuid:{uuid.UUID(int=page_id % (1 << 64))}>"


def page_id_of(record: str) -> int:
    value = uuid.UUID(record.removeprefix("<urn:uuid:").removesuffix(">")).int
    return value - (1 << 64) if value >> 63 else value


def sha1_base32(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def page_record(page_id: int, url: str | None, payload: bytes, original: int | None, date: str) -> bytes:
    """One gzip member: a response, or a revisit of the page ``original``."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}".encode() + _END
    block = http if original is not None else http + payload
    target = re.sub(r"[\x00-\x20]", lambda m: f"%{ord(m[0]):02X}", url) if url else record_id(page_id).strip("<>")
    fields = {
        "WARC-Type": "response" if original is None else "revisit",
        "WARC-Record-ID": record_id(page_id),
        "WARC-Target-URI": target,
        "WARC-Date": date,
        "WARC-Payload-Digest": f"sha1:{sha1_base32(payload)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if original is not None:
        fields |= {"WARC-Refers-To": record_id(original), "WARC-Profile": REVISIT_PROFILE}
    head = "WARC/1.1\r\n" + "\r\n".join(f"{name}: {value}" for name, value in fields.items())
    member = zlib.compressobj(6, zlib.DEFLATED, 31)
    return member.compress(head.encode() + _END + block + _END) + member.flush()


def write_pages(pages: DataFrame, folder: str, revisit_from: int = 0) -> None:
    """Write a record per page to gzipped archives in a new folder.

    ``pages`` has page_id, url and html. Of pages with equal payloads of at
    least ``revisit_from`` bytes the one with the largest page_id is the
    response and the others revisit it; rows that repeat that page_id are
    responses too. A null html is an empty payload, a null url is replaced by
    the record id, rows without a page_id are not archived, and an empty table
    writes no record.

    Spark's text writer makes the files, so they can be on any file system it
    reaches and a lost task leaves nothing behind. It ends each line with one
    separator byte; a gzip member below 16 MB ends in a zero byte, which serves
    as that separator. Larger ones are followed by an empty member.
    """
    ship_package(pages.sparkSession)
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    pages = pages.where("page_id is not null").select(
        F.col("page_id").cast("long"), "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload")
    )
    pages = pages.withColumn("key", F.sha1("payload"))
    shared = pages.where(F.length("payload") >= revisit_from).groupBy("key")
    shared = shared.agg(F.max("page_id").alias("original"), F.count("*").alias("n")).where("n > 1").drop("n")
    joined = pages.join(shared, "key", "left").select(
        "page_id", "url", "payload", F.when(F.col("original") != F.col("page_id"), F.col("original")).alias("original")
    )

    def archive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                member = page_record(*(batch.column(i)[row].as_py() for i in range(4)), date)
                if member[-1]:
                    member += _EMPTY_MEMBER
                yield pa.RecordBatch.from_arrays([pa.array([member[:-1]], pa.binary())], ["value"])

    lines = joined.mapInArrow(archive, "value binary").select(F.col("value").cast("string"))
    lines.write.option("lineSep", "\0").text(folder)


def read_records(stream: BinaryIO, chunk: int = 1 << 20) -> Iterator[tuple[dict[str, str], bytes]]:
    """The header fields (lower-case names) and block of every record of a gzipped archive, in order."""
    pending = stream.read(chunk)
    while pending:
        inflater, record = zlib.decompressobj(31), bytearray()
        while not inflater.eof:
            if not pending:
                raise ValueError("the archive ends inside a record")
            record += inflater.decompress(pending)
            pending = inflater.unused_data or stream.read(chunk)
        if not record:
            continue
        head, _, rest = bytes(record).partition(_END)
        fields = _fields(head)
        length = int(fields["content-length"])
        if rest[length:] != _END:
            raise ValueError(f"record {fields.get('warc-record-id')} does not match its content length")
        yield fields, rest[:length]


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def _open(path: str) -> BinaryIO:
    local = local_path(path)
    if local is not None:
        return fs.LocalFileSystem().open_input_stream(local, compression=None)
    system, inner = fs.FileSystem.from_uri(path)
    return system.open_input_stream(inner, compression=None)


READ_SCHEMA = (
    "record_id string, record_type string, target_uri string, refers_to string, "
    "payload_bytes long, payload_digest string, payload binary"
)


def read_archives(spark: SparkSession, folder: str, with_payload: bool = True) -> DataFrame:
    """All HTTP responses and revisits of a folder's gzipped archives, one task per group of files.

    ``payload_digest`` is the bare base32 SHA-1 of the full payload: worked out
    and compared with the header for responses (a difference raises an error),
    taken from the header for revisits, whose payload is null. Other record
    types are skipped; a folder without records gives no rows.
    """
    ship_package(spark)
    files = spark.read.format("binaryFile").load(folder).select("path")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["record_id", "record_type", "target_uri", "refers_to", "payload_bytes", "payload_digest", "payload"]
        for path in (path for batch in batches for path in batch.column(0).to_pylist()):
            with _open(path) as stream:
                for fields, block in read_records(stream):
                    row = _response(fields, block, with_payload)
                    if row:
                        types = [pa.string()] * 4 + [pa.int64(), pa.string(), pa.binary()]
                        yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types)], names)

    return files.mapInArrow(read, READ_SCHEMA)


def _response(fields: dict[str, str], block: bytes, with_payload: bool) -> tuple | None:
    kind = fields["warc-type"]
    if kind not in ("response", "revisit"):
        return None
    head, _, payload = block.partition(_END)
    digest = fields.get("warc-payload-digest", "").removeprefix("sha1:")
    size = int(_fields(head).get("content-length", len(payload)))
    if kind == "response":
        found, size = sha1_base32(payload), len(payload)
        if digest and digest != found:
            raise ValueError(f"record {fields['warc-record-id']} has payload digest {found}, not {digest}")
        digest = found
    shown = payload if with_payload and kind == "response" else None
    return fields["warc-record-id"], kind, fields.get("warc-target-uri"), fields.get("warc-refers-to"), size, digest, shown


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive all ``pages`` and return the index of the archives as read back."""
    folder = new_run_dir(spark, "warc")
    write_pages(spark.read.parquet(f"{sf_dir}/pages.parquet"), folder)
    page = F.udf(lambda record: page_id_of(record) if record else None, "long")
    return read_archives(spark, folder, with_payload=False).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to")
    )
