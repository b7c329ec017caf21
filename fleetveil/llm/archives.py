"""Web pages as WARC archives that can be read record by record.

Archives often come as one gzip stream, which has to be inflated from its
start to reach any record.  The normaliser inflates such a stream once,
writes every record as a gzip member of its own, and puts an index of the
members' offsets beside the archive.
"""

from __future__ import annotations

import gzip
import io
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetveil.session import materialize, ship_package, stage_folder
from fleetveil.tables import read_table

CRLF = "\r\n"
CHUNK = 1 << 20
#: Payload bytes that a reading task gathers before it passes rows on.
BATCH_BYTES = 8 << 20
NAME = "urn:page:"
INDEX = "path string, offset bigint, length bigint, record_id string"
RECORD = ("record_id string, record_type string, url string, refers_to string, "
          "payload_digest string, payload_bytes bigint, payload binary")


def base32_sha1(payload: Column) -> Column:
    """SHA-1 in upper-case base32: five hex digits give four base32 digits."""

    def digits(digest: Column) -> Column:
        return F.concat(*[F.lpad(F.conv(F.substring(digest, 5 * i + 1, 5), 16, 32), 4, "0")
                          for i in range(8)])

    # Through an array, the payload is digested once and not for every part.
    return F.translate(F.transform(F.array(F.sha1(payload)), digits)[0],
                       "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archives(pages: DataFrame, folder: str, min_bytes: int = 0) -> None:
    """Write ``page_id``, ``url`` and ``html`` as WARC, one gzip stream per file.

    Of records with equal payloads of at least ``min_bytes`` bytes the one
    with the smallest ``page_id`` is a response and the others revisit it,
    without their payload.  A null ``html`` is an empty payload.  Of repeated
    rows one is the response; a null ``page_id`` comes last.
    """
    payload = F.coalesce("html", F.lit(""))
    rows = pages.select(F.col("page_id").cast("string").alias("page"), "page_id",
                        F.regexp_replace("url", r"[\r\n]", "").alias("url"),
                        payload.alias("payload"),
                        F.octet_length(payload).alias("size"),
                        base32_sha1(F.encode(payload, "utf-8")).alias("digest"))
    first = rows.where(F.col("size") >= min_bytes).groupBy("digest").agg(
        F.min("page_id").alias("first"), F.count("*").alias("pages")).where("pages > 1")
    again = F.row_number().over(Window.partitionBy("digest", "page_id").orderBy("url")) > 1
    rows = rows.join(first, "digest", "left").withColumn("revisit", F.col("pages").isNotNull() & (
        again | ~F.col("page_id").eqNullSafe(F.col("first"))))
    revisit, stamp = F.col("revisit"), datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=utf-8{CRLF}"
                          "Content-Length: "), F.col("size"), F.lit(CRLF + CRLF))
    block = F.concat(http, F.when(revisit, "").otherwise(F.col("payload")))
    head = F.concat_ws(
        CRLF, F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit(f"WARC-Record-ID: <{NAME}"), F.coalesce("page", F.lit("")), F.lit(">")),
        F.lit(f"WARC-Date: {stamp}"), F.concat(F.lit("WARC-Target-URI: "), F.col("url")),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("digest")),
        F.when(revisit, F.concat(F.lit(f"WARC-Refers-To: <{NAME}"),
                                 F.coalesce(F.col("first").cast("string"), F.lit("")), F.lit(">"))),
        F.when(revisit, "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/"
                        "identical-payload-digest"),
        F.lit("Content-Type: application/http;msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length(block)))
    rows.select(F.concat(head, F.lit(CRLF + CRLF), block)).write.text(
        folder, compression="gzip", lineSep=CRLF + CRLF)


def _store(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a Hadoop-style URI and the path in it."""
    scheme, _, rest = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    return fs.FileSystem.from_uri(uri.replace("s3a:", "s3:", 1))


def read_record(stream: io.BufferedIOBase) -> tuple[dict[str, str], int] | None:
    """The headers of the next record, its raw head included as ``""``, and its length."""
    raw = stream.readline()
    while raw in (b"\r\n", b"\n"):
        raw = stream.readline()
    if not raw:
        return None
    fields = {}
    for line in iter(stream.readline, b"\r\n"):
        if not line:
            raise ValueError("the archive ends within a record's header")
        raw += line
        name, _, value = line.decode("utf-8", "replace").partition(":")
        fields[name.lower()] = value.strip()
    fields[""] = (raw + b"\r\n").decode("latin-1")
    return fields, int(fields["content-length"])


def split_members(source: io.BufferedIOBase, target) -> Iterator[tuple[int, int, str]]:
    """Copy each record into a gzip member; give its offset, length and id."""
    stream, offset = io.BufferedReader(gzip.GzipFile(fileobj=source), CHUNK), 0
    while record := read_record(stream):
        fields, left = record
        member, length = zlib.compressobj(6, zlib.DEFLATED, 31), 0
        length += target.write(member.compress(fields[""].encode("latin-1")))
        while left:
            data = stream.read(min(left, CHUNK))
            if not data:
                raise ValueError("the archive ends within a record")
            left -= len(data)
            length += target.write(member.compress(data))
        length += target.write(member.compress(b"\r\n\r\n") + member.flush())
        yield offset, length, fields.get("warc-record-id", "")
        offset += length


def normalise(archives: DataFrame, folder: str) -> DataFrame:
    """Rewrite gzipped archives with one member per record; return the index.

    ``archives`` has a ``path`` per file.  Each file keeps its name in
    ``folder``, with the index beside it as ``<name>.idx`` (offset, length and
    record id, tab-separated).  Files are written under another name and
    moved when whole, so a task may run again.  Memory does not depend on the
    size of a file or record.
    """
    ship_package(archives.sparkSession)

    def rewritten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = _store(folder)
        store.create_dir(base)
        attempt = TaskContext.get().taskAttemptId()
        for batch in batches:
            for path in batch.column(0).to_pylist():
                name = path.rpartition("/")[2]
                origin, at = _store(path)
                part = f"{base}/_{attempt}-{name}"
                with (origin.open_input_stream(at, compression=None) as source,
                      store.open_output_stream(part, compression=None) as target):
                    members = list(split_members(source, target))
                with store.open_output_stream(f"{part}.idx", compression=None) as index:
                    index.write("".join(f"{o}\t{n}\t{i}\n" for o, n, i in members).encode())
                for end in (".idx", ""):
                    store.move(part + end, f"{base}/{name}{end}")
                offsets, lengths, names = zip(*members) if members else ((), (), ())
                yield pa.RecordBatch.from_arrays(
                    [pa.array([f"{folder}/{name}"] * len(members), pa.string()),
                     pa.array(offsets, pa.int64()), pa.array(lengths, pa.int64()),
                     pa.array(names, pa.string())], ["path", "offset", "length", "record_id"])

    files = archives.select("path").repartition(archives.sparkSession.sparkContext.defaultParallelism)
    return materialize(files.mapInArrow(rewritten, INDEX))


def read_records(index: DataFrame) -> DataFrame:
    """The records that ``index`` names, each read from its own offset.

    ``payload`` is null for a revisit; ``payload_bytes`` is the length of the
    full payload for either.
    """
    ship_package(index.sparkSession)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened, file, rows, size = None, None, [], 0
        for batch in batches:
            for path, offset, length in zip(*(c.to_pylist() for c in batch.columns)):
                if path != opened:
                    store, at = _store(path)
                    opened, file = path, store.open_input_file(at)
                file.seek(offset)
                stream = io.BytesIO(zlib.decompress(file.read(length), 31))
                fields, left = read_record(stream)
                http, _, payload = stream.read(left).partition(b"\r\n\r\n")
                full = int(http.lower().rpartition(b"content-length:")[2].split()[0])
                kind = fields["warc-type"]
                rows.append((fields["warc-record-id"], kind, fields.get("warc-target-uri"),
                             fields.get("warc-refers-to"),
                             fields["warc-payload-digest"].removeprefix("sha1:"), full,
                             payload if kind == "response" else None))
                size += len(payload)
                if size > BATCH_BYTES:
                    yield _records(rows)
                    rows, size = [], 0
        yield _records(rows)

    return index.select("path", "offset", "length").mapInArrow(read, RECORD)


def _records(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.string()] * 5 + [pa.int64(), pa.binary()]
    columns = list(zip(*rows)) or [()] * len(kinds)
    return pa.RecordBatch.from_arrays(
        [pa.array(c, k) for c, k in zip(columns, kinds)],
        [x.split()[0] for x in RECORD.split(", ")])


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive all ``pages``, normalise the archives and read every record back."""
    folder = stage_folder(spark)
    write_archives(read_table(spark, root, "pages"), f"{folder}/streams")
    files = spark.read.format("binaryFile").load(f"{folder}/streams").select("path")
    records = read_records(normalise(files, f"{folder}/records"))

    def page(record: str) -> Column:
        return F.regexp_extract(record, f"{NAME}([^>]*)", 1).try_cast("bigint")

    return records.select(
        page("record_id").alias("page_id"), "payload_bytes",
        F.coalesce(base32_sha1(F.col("payload")), "payload_digest").alias("payload_digest"),
        "record_type", page("refers_to").alias("refers_to"))
