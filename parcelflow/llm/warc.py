"""Web archives (WARC) written and read as tables of chunks.

A payload travels as rows of a record's identifier and a chunk number, so that no task holds more
than a chunk of it beside the text it was given, however long it is. When archives are read, each
chunk carries the length and the SHA-256 digest of the payload up to its end; the last one's are
those of the payload.

Every record is a gzip member of its own, as readers of web archives expect. Each task writes a
file under a new name, and the manifest lists the files of the tasks that counted, so files that a
lost or repeated task left behind are never read.
"""

from __future__ import annotations

import datetime as dt
import gzip
import hashlib
import os
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelflow.llm.token_files import mapped_folder
from parcelflow.session import materialize
from parcelflow.sources.shipping import ship_package

CHUNK_BYTES = 64 << 10
# Payloads from this length on are stored once; later records with the same payload refer to the first.
SHARED_BYTES = 100
# Groups of equal payloads with more than this share of all records: there are at most 1 / share of them.
_LARGE_SHARE = 0.001
_BATCH_BYTES = 4 << 20
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_ID = "urn:record:"
_CHUNKS = (
    "id string, record_type string, url string, refers_to string, chunk bigint, is_last boolean, "
    "payload_bytes bigint, payload_digest string, data binary"
)


def first_of_equals(records: DataFrame) -> DataFrame:
    """Adds ``first``: the smallest ``id`` among records with the same long payload, if there are several.

    Groups that hold a large share of the records are few, so they are joined by broadcast; the
    others are joined by digest.
    """
    long = records.where(F.col("size") >= SHARED_BYTES)
    groups = long.groupBy("digest").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("copies"))
    groups = materialize(groups.where("copies > 1"), "equal-payloads")
    large = F.col("copies") > _LARGE_SHARE * records.count()
    few = groups.where(large).select("digest", F.col("first").alias("_large"))
    others = groups.where(~large).select(F.col("digest").alias("_key"), F.col("first").alias("_other"))
    marked = records.join(F.broadcast(few), "digest", "left")
    # Records that need no match get keys of their own, which spreads them evenly.
    settled = F.col("_large").isNotNull() | (F.col("size") < SHARED_BYTES)
    key = F.when(settled, F.concat_ws("-", "digest", "id")).otherwise(F.col("digest"))
    joined = marked.withColumn("_key", key).join(others, "_key", "left")
    return joined.withColumn("first", F.coalesce("_large", "_other")).drop("_key", "_large", "_other")


def payload_chunks(records: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """One row per record and chunk; the chunks of a record follow each other in one partition."""
    stored = F.when(F.col("refers_to").isNull(), F.col("size")).otherwise(0)
    last = F.greatest(F.floor((stored - 1) / chunk_bytes), F.lit(0)).cast("int")
    chunked = records.select("*", last.alias("last"), F.explode(F.sequence(F.lit(0), last)).alias("chunk"))
    data = F.substring("payload", F.col("chunk") * chunk_bytes + 1, F.lit(chunk_bytes))
    return chunked.select(
        "id", "url", "size", "digest", "refers_to", "chunk", (F.col("chunk") == F.col("last")).alias("is_last"),
        F.when(F.col("refers_to").isNull(), data).alias("data"),
    )


def _record_id(key: str | None) -> str:
    return f"<{_ID}{quote(key, safe='')}>" if key is not None else f"<urn:uuid:{uuid.uuid4()}>"


def _key(record_id: str | None) -> str | None:
    inner = (record_id or "").strip("<>")
    return unquote(inner[len(_ID) :]) if inner.startswith(_ID) else None


def _head(row: dict, date: str) -> bytes:
    """Headers of a record, and of the HTTP response in it."""
    response = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['size']}\r\n\r\n".encode()
    revisit = row["refers_to"] is not None
    fields = [
        ("WARC-Type", "revisit" if revisit else "response"),
        ("WARC-Record-ID", _record_id(row["id"])),
        ("WARC-Date", date),
        # No control character or space of an address may end its header line.
        ("WARC-Target-URI", None if row["url"] is None else quote(row["url"], safe="%:/?#[]@!$&'()*+,;=~")),
        ("WARC-Payload-Digest", f"sha256:{row['digest']}"),
        ("WARC-Profile", _PROFILE if revisit else None),
        ("WARC-Refers-To", _record_id(row["refers_to"]) if revisit else None),
        ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", str(len(response) + (0 if revisit else row["size"]))),
    ]
    lines = "".join(f"{name}: {value}\r\n" for name, value in fields if value is not None)
    return f"WARC/1.1\r\n{lines}\r\n".encode() + response


def write_archives(
    records: DataFrame, path: str, id: str = "id", url: str = "url", payload: str = "html", date: dt.datetime | None = None
) -> None:
    """Write one record per row below ``path``, a new folder on a file system that all workers mount.

    Among records with equal payloads of at least ``SHARED_BYTES`` the one with the smallest
    ``id`` is a response and the others revisit it; all other records are responses. A missing
    payload is empty, a missing url is left out, and a record without an id gets a random one
    and reads back without. Rows that share both id and payload are all responses.
    """
    spark = records.sparkSession
    ship_package(spark)
    folder = mapped_folder(path)
    os.makedirs(folder, exist_ok=True)
    written_at = (date or dt.datetime.now(dt.timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")

    data = F.coalesce(F.col(payload), F.lit("")).cast("binary")
    own = records.select(F.col(id).alias("id"), F.col(url).alias("url"), data.alias("payload"))
    own = own.select("*", F.octet_length("payload").cast("bigint").alias("size"), F.sha2("payload", 256).alias("digest"))
    first = first_of_equals(own)
    refers_to = F.when(~F.col("first").eqNullSafe(F.col("id")), F.col("first")).cast("string")
    chunks = payload_chunks(first.select(F.col("id").cast("string"), "url", "payload", "size", "digest", refers_to.alias("refers_to")))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, count = f"{uuid.uuid4().hex}.warc.gz", 0
        file = member = None
        for batch in batches:
            for row in _rows(batch):
                file = file or open(f"{folder}/{name}", "wb")
                if row["chunk"] == 0:
                    member = zlib.compressobj(wbits=31)
                    file.write(member.compress(_head(row, written_at)))
                    count += 1
                file.write(member.compress(row["data"] or b""))
                if row["is_last"]:
                    file.write(member.compress(b"\r\n\r\n") + member.flush())
        if file:
            file.close()
            yield pa.record_batch([pa.array([name]), pa.array([count])], ["file", "n_records"])

    chunks.mapInArrow(write, "file string, n_records bigint").write.parquet(f"{path}/manifest")


def _rows(batch: pa.RecordBatch) -> Iterator[dict]:
    """The rows of a batch, made one by one."""
    for values in zip(*batch.columns):
        yield {name: value.as_py() for name, value in zip(batch.schema.names, values)}


def _headers(file: BinaryIO) -> dict[str, str]:
    """Header fields up to the next empty line, names in lower case."""
    fields = {}
    while line := file.readline().rstrip(b"\r\n"):
        name, _, value = line.decode().partition(":")
        fields[name.strip().lower()] = value.strip()
    return fields


def _read_file(file: BinaryIO, with_data: bool, chunk_bytes: int) -> Iterator[tuple]:
    """Chunk rows of the response and revisit records of an archive, in order."""
    while version := file.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError(f"not a web archive record: {version[:40]!r}")
        fields = _headers(file)
        left, kind = int(fields["content-length"]), fields["warc-type"]
        stated = fields.get("warc-payload-digest", "").removeprefix("sha256:")
        if kind in ("response", "revisit"):
            begin = file.tell()
            response = _headers(file)
            left -= file.tell() - begin
            about = (_key(fields["warc-record-id"]), kind, fields.get("warc-target-uri"), _key(fields.get("warc-refers-to")))
        if kind == "revisit":
            yield (*about, 0, True, int(response["content-length"]), stated, None)
        elif kind == "response":
            digest, size, chunk = hashlib.sha256(), 0, 0
            while left or not chunk:
                data = file.read(min(left, chunk_bytes))
                if left and not data:
                    raise EOFError(f"{about[0]}: the archive ends within the record")
                digest.update(data)
                size, left = size + len(data), left - len(data)
                if not left and stated and digest.hexdigest() != stated:
                    raise ValueError(f"{about[0]}: the payload does not have the stated digest")
                yield (*about, chunk, not left, size, digest.hexdigest(), data if with_data else None)
                chunk += 1
        while left:
            left -= len(file.read(min(left, chunk_bytes))) or left
        file.read(4)


def read_chunks(spark: SparkSession, path: str, with_data: bool = True, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """The records below ``path`` as chunk rows; ``with_data`` false leaves the payload's bytes out.

    ``payload_bytes`` and ``payload_digest`` (lower-case hex) cover the payload up to the chunk's
    end. A revisit has one row, with both of the payload that it refers to. Raises if a payload
    does not have the digest that its record states.
    """
    ship_package(spark)
    folder = mapped_folder(path)
    schema = spark.createDataFrame([], _CHUNKS).schema
    names = schema.names

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        kinds = [pa.string()] * 4 + [pa.int64(), pa.bool_(), pa.int64(), pa.string(), pa.binary()]
        return pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name in (n for b in batches for n in b["file"].to_pylist()):
            with gzip.open(f"{folder}/{name}") as file:
                rows, size = [], 0
                for row in _read_file(file, with_data, chunk_bytes):
                    rows.append(row)
                    size += 256 + len(row[-1] or b"")
                    if size > _BATCH_BYTES:
                        yield batch(rows)
                        rows, size = [], 0
                if rows:
                    yield batch(rows)

    manifest = spark.read.parquet(f"{path}/manifest")
    return manifest.select("file").repartition(max(1, manifest.count()), "file").mapInArrow(read, _CHUNKS)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """One row per record: id, record_type, url, refers_to, payload_bytes and payload_digest."""
    return read_chunks(spark, path, with_data=False).where("is_last").drop("chunk", "is_last", "data")

