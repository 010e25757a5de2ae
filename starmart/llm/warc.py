"""Web archives: write pages as WARC files, make them seekable, and read them back.

Spark's own writer produces each archive as a single gzip stream, which can only be read
from its start. The normaliser inflates such a stream once, writes every record as a gzip
member of its own, and keeps an index of where the members lie. After that any record can
be read by itself.

Pages with equal payloads are stored once; the others refer to the stored one.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Payloads of fewer bytes are always stored.
LEAST_SHARED = 1000
#: A payload that very many pages have is spread over so many join keys.
SALTS = 16
CRLF = "\r\n"
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX = "archive string, offset long, length long, record_id string"
RECORD = (
    "record_id string, record_type string, target_uri string, refers_to string, "
    "payload_bytes long, payload_digest string, payload binary"
)


def _stored_pages(pages: DataFrame) -> DataFrame:
    """Add ``stored``, the largest ``page_id`` with the same payload, to pages whose payload another page stores."""
    shared = (
        pages.filter(F.col("size") >= LEAST_SHARED)
        .groupBy("digest")
        .agg(F.max("page_id").alias("stored"), F.count(F.lit(1)).alias("pages"))
        .filter(F.col("pages") > 1)
        .select("digest", "stored", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))
    )
    salted = pages.withColumn("salt", F.pmod(F.xxhash64("page_id"), F.lit(SALTS)).cast("int"))
    return salted.join(shared, ["digest", "salt"], "left").withColumn(
        "stored", F.when(F.col("stored") != F.col("page_id"), F.col("stored"))
    )


def _record(date: str) -> Column:
    """A page as WARC record without the two line ends after it."""
    reply = F.concat(
        F.lit(f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=utf-8{CRLF}Content-Length: "),
        F.col("size").cast("string"),
        F.lit(CRLF + CRLF),
        F.when(F.col("stored").isNull(), F.col("payload")).otherwise(""),
    )
    link = lambda page: F.concat(F.lit("<urn:page:"), F.coalesce(page.cast("string"), F.lit("")), F.lit(">"))
    fields = {
        "WARC-Type": F.when(F.col("stored").isNull(), "response").otherwise("revisit"),
        "WARC-Record-ID": link(F.col("page_id")),
        "WARC-Date": F.lit(date),
        "WARC-Target-URI": F.regexp_replace("url", r"[\x00-\x20]", ""),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), F.col("digest")),
        "WARC-Refers-To": F.when(F.col("stored").isNotNull(), link(F.col("stored"))),
        "WARC-Profile": F.when(F.col("stored").isNotNull(), REVISIT),
        "Content-Type": F.lit("application/http;msgtype=response"),
        "Content-Length": F.octet_length(reply).cast("string"),
    }
    head = [F.concat(F.lit(f"{name}: "), value) for name, value in fields.items()]
    return F.concat(F.concat_ws(CRLF, F.lit("WARC/1.1"), *head), F.lit(CRLF + CRLF), reply)


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write ``pages`` (``page_id``, ``url``, ``html``) to ``folder``, each file one gzip stream of WARC records.

    A NULL ``html`` is an empty payload and a NULL ``url`` leaves its field out. Of pages with
    equal payloads of ``LEAST_SHARED`` bytes or more the one with the largest id is a response
    and the others are revisits. Pages without an id are responses.
    """
    payload = F.coalesce("html", F.lit(""))
    read = pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        F.col("url"),
        payload.alias("payload"),
        F.octet_length(payload).alias("size"),
        F.sha1(payload).alias("digest"),
    )
    # the separator of lines ends a record
    writer = _stored_pages(read).select(_record(date).alias("value")).write
    writer.option("compression", "gzip").option("lineSep", CRLF + CRLF).text(folder)


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub("^file:/*", "file:///", path))


def read_record(stream: BinaryIO) -> tuple[dict[str, str], bytes, bytes] | None:
    """The next record of an inflated archive: its fields, its head and its block. None at the end."""
    head = [stream.readline()]
    while head[-1] == b"\r\n":
        head = [stream.readline()]
    if not head[-1]:
        return None
    while head[-1] not in (b"\r\n", b""):
        head.append(stream.readline())
    pairs = (line.decode("utf-8", "replace").partition(":") for line in head[1:-1])
    fields = {name.strip().lower(): value.strip() for name, _, value in pairs}
    size = int(fields["content-length"])
    block = stream.read(size)
    if len(block) < size:
        raise EOFError("the archive ends within a record")
    return fields, b"".join(head), block


def _member(record: bytes) -> bytes:
    packer = zlib.compressobj(wbits=31)
    return packer.compress(record) + packer.flush()


def normalise(spark: SparkSession, archives: str, folder: str) -> DataFrame:
    """Rewrite the gzip files in ``archives`` with one member per record, and index them.

    ``folder`` gets the files under ``records`` and the index under ``index``; returns the
    index. A file is read as a stream, one record at a time. A task that runs again writes the
    same file again, and a file takes its name only when it is complete.
    """
    target = f"{folder}/records"
    names = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(archives).select("path")

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (path.as_py() for batch in batches for path in batch["path"]):
            name = f"{target}/{path.rpartition('/')[2].partition('.')[0]}.warc.gz"
            store, source = _open(path)
            out, place = _open(name)
            out.create_dir(place.rpartition("/")[0], recursive=True)
            draft = f"{place}.{hashlib.sha1(str(id(out)).encode()).hexdigest()[:8]}.part"
            rows = []
            with store.open_input_stream(source, compression=None) as packed, out.open_output_stream(draft, compression=None) as written:
                inflated = gzip.GzipFile(fileobj=packed)
                while record := read_record(inflated):
                    fields, head, block = record
                    member = _member(head + block + b"\r\n\r\n")
                    rows.append((name, written.tell(), len(member), fields.get("warc-record-id")))
                    written.write(member)
            out.move(draft, place)
            columns = list(zip(*rows)) or [()] * 4
            types = (pa.string(), pa.int64(), pa.int64(), pa.string())
            yield pa.RecordBatch.from_arrays(list(map(pa.array, columns, types)), ["archive", "offset", "length", "record_id"])

    names.repartition(max(1, names.count())).mapInArrow(rewrite, INDEX).write.parquet(f"{folder}/index")
    return spark.read.schema(INDEX).parquet(f"{folder}/index")


@lru_cache(maxsize=1)
def _archive(path: str) -> pa.NativeFile:
    store, place = _open(path)
    return store.open_input_file(place)


def read_pages(index: DataFrame) -> DataFrame:
    """Read the records that an index names, each by itself.

    Size and digest are those of the whole payload: measured for a response, as stated for a
    revisit, whose payload is NULL.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for place in batch.to_pylist():
                member = _archive(place["archive"]).read_at(place["length"], place["offset"])
                fields, _, block = read_record(gzip.GzipFile(fileobj=pa.BufferReader(member)))
                head, _, payload = block.partition(b"\r\n\r\n")
                size, digest = len(payload), hashlib.sha1(payload).hexdigest()
                if fields["warc-type"] == "revisit":
                    size = int(re.search(rb"(?i)content-length: *(\d+)", head)[1])
                    digest, payload = fields["warc-payload-digest"].removeprefix("sha1:"), None
                rows.append(
                    {
                        "record_id": fields["warc-record-id"],
                        "record_type": fields["warc-type"],
                        "target_uri": fields.get("warc-target-uri"),
                        "refers_to": fields.get("warc-refers-to"),
                        "payload_bytes": size,
                        "payload_digest": digest,
                        "payload": payload,
                    }
                )
            yield pa.RecordBatch.from_pylist(rows, schema=schema)

    text = ("record_id", "record_type", "target_uri", "refers_to")
    schema = pa.schema(
        [*((name, pa.string()) for name in text), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
         ("payload", pa.binary())]
    )
    return index.select("archive", "offset", "length").mapInArrow(read, RECORD)


def page_of(record: Column) -> Column:
    """The page id in a record's id."""
    return F.regexp_extract(record, r"<urn:page:(-?\d+)>", 1).try_cast("long")
