"""Web archives (WARC) of pages, made readable at random.

Many archives are one gzip stream from first to last record, so that reading the last
record means inflating all of them.  The normaliser inflates such a file once, writes
every record as a gzip member of its own, and keeps an index of where each member
lies.  Records can then be read singly, and many tasks can share one archive.

Pages whose payload was archived already become revisit records, which name the
record that holds it.  Files are opened by URI through Arrow, in any store it knows.
Each task attempt writes files of its own, and only those listed by finished tasks are
used, so lost executors leave no half-written archive behind.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newslens.session import stored, work_dir

CHUNK = 1 << 20
GZIP = 16 + zlib.MAX_WBITS
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX = "file string, record_id string, record_type string, at long, length long"


def open_store(uri: str) -> tuple[pafs.FileSystem, str]:
    """The file system and path of ``uri``.  Hadoop's names for S3 are understood too."""
    uri = re.sub("^s3[an]://", "s3://", uri)
    return pafs.FileSystem.from_uri(uri if "://" in uri or uri.startswith("file:") else f"file://{uri}")


def record(page_id: str, url: str, payload: bytes, digest: str, refers_to: str | None) -> bytes:
    """One WARC record: the page as an HTTP response, or without its payload if
    another record has it.  Either way the HTTP header gives the payload's length."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http + (payload if refers_to is None else b"")
    sha1 = base64.b32encode(bytes.fromhex(digest)).decode()
    one_line = url.replace("\r", "%0D").replace("\n", "%0A")
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: <urn:page:{page_id}>", f"WARC-Target-URI: {one_line}",
            "WARC-Date: 1970-01-01T00:00:00Z", f"WARC-Payload-Digest: sha1:{sha1}",
            "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if refers_to is not None:
        head += [f"WARC-Profile: {PROFILE}", f"WARC-Refers-To: <urn:page:{refers_to}>"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def headers(data: bytes) -> dict[str, str]:
    lines = data.decode("utf-8", "replace").split("\r\n")[1:]
    return {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}


def bare_id(field: str) -> str:
    return field.removeprefix("<urn:page:").removesuffix(">")


def split_records(chunks: Iterator[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """(headers, whole record) of each record in a stream of inflated bytes."""
    held, offset, chunks = bytearray(), 0, iter(chunks)

    def fill(enough) -> bool:
        while not enough():
            more = next(chunks, None)
            if more is None:
                return False
            held.extend(more)
        return True

    while True:
        if not fill(lambda: held.find(b"\r\n\r\n", offset) >= 0):
            if held[offset:].strip():
                raise ValueError("the archive ends within a record")
            return
        start = held.index(b"\r\n\r\n", offset) + 4
        fields = headers(bytes(held[offset:start]))
        end = start + int(fields["content-length"]) + 4
        if not fill(lambda: len(held) >= end):
            raise ValueError("the archive ends within a record")
        yield fields, bytes(held[offset:end])
        offset = end
        if offset > CHUNK:
            del held[:offset]
            offset = 0


def inflate(stream) -> Iterator[bytes]:
    """The content of a gzip file, whether of one member or of several."""
    z = zlib.decompressobj(GZIP)
    while data := stream.read(CHUNK):
        while data:
            yield z.decompress(data)
            data = z.unused_data
            if z.eof:
                z = zlib.decompressobj(GZIP)


def write_archives(pages: DataFrame, folder: str, level: int = 3) -> DataFrame:
    """(file): archives of one gzip stream each, a file for every partition of ``pages``
    with (page_id, url, html, digest, refers_to)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_store(f"{folder}/{uuid.uuid4().hex}.warc.gz")
        out, z = None, zlib.compressobj(level, zlib.DEFLATED, GZIP)
        for batch in batches:
            out = out or store.open_output_stream(path, compression=None)
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                page_id, url, html, digest, refers_to = row
                out.write(z.compress(record(page_id, url, html, digest, refers_to)))
        if out:
            out.write(z.flush())
            out.close()
            yield pa.RecordBatch.from_pydict({"file": [f"{folder}/{path.rsplit('/', 1)[1]}"]})

    return pages.select("page_id", "url", F.col("html").cast("binary"), "digest", "refers_to").mapInArrow(run, "file string")


def normalise_archives(files: DataFrame, folder: str, level: int = 3) -> DataFrame:
    """Rewrite each archive in ``files`` (file) with a gzip member per record, beside it an
    index ``.cdx`` of record id, type, offset and length; return that index.

    An archive is streamed: no more than one record and a chunk are held in memory."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file in (f for b in batches for f in b.column(0).to_pylist()):
            source, source_path = open_store(file)
            name = f"{folder}/{uuid.uuid4().hex}.warc.gz"
            store, path = open_store(name)
            at, rows = 0, []
            with source.open_input_stream(source_path, compression=None) as stream, \
                    store.open_output_stream(path, compression=None) as out:
                for fields, whole in split_records(inflate(stream)):
                    z = zlib.compressobj(level, zlib.DEFLATED, GZIP)
                    member = z.compress(whole) + z.flush()
                    out.write(member)
                    rows.append((name, bare_id(fields["warc-record-id"]), fields["warc-type"], at, len(member)))
                    at += len(member)
            with store.open_output_stream(f"{path}.cdx", compression=None) as index:
                index.write("".join(f"{r[1]} {r[2]} {r[3]} {r[4]}\n" for r in rows).encode())
            columns = zip(*rows) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, [pa.string()] * 3 + [pa.int64()] * 2)],
                ["file", "record_id", "record_type", "at", "length"])

    return files.mapInArrow(run, INDEX)


def read_records(index: DataFrame, payloads: bool = True, batch_bytes: int = 1 << 24) -> DataFrame:
    """(record_id, record_type, refers_to, payload_bytes, payload_digest, payload) of the
    records that ``index`` lists, each read on its own.

    A revisit has no payload here; its length and digest are those of the full one.
    A payload that does not match its digest is an error.  Without ``payloads`` they are
    checked but not returned.  A task holds one record and at most ``batch_bytes`` of payloads."""
    fields = {"record_id": pa.string(), "record_type": pa.string(), "refers_to": pa.string(), "payload_bytes": pa.int64(),
              "payload_digest": pa.string()} | ({"payload": pa.binary()} if payloads else {})

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        name, stream = None, None
        for batch in batches:
            for file, record_id, kind, at, length in zip(*(c.to_pylist() for c in batch.columns)):
                if file != name:
                    store, path = open_store(file)
                    name, stream = file, store.open_input_file(path)
                stream.seek(at)
                head, _, block = zlib.decompress(stream.read(length), GZIP).partition(b"\r\n\r\n")
                http, _, payload = block[:-4].partition(b"\r\n\r\n")
                about = headers(head)
                digest = base64.b32decode(about["warc-payload-digest"].removeprefix("sha1:")).hex()
                if kind == "response" and hashlib.sha1(payload).hexdigest() != digest:
                    raise ValueError(f"record {record_id} in {file} is damaged")
                refers_to = about.get("warc-refers-to")
                yield (record_id, kind, refers_to and bare_id(refers_to), int(headers(http)["content-length"]), digest,
                       *([payload if kind == "response" else None] if payloads else []))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), fields.values())], list(fields))

        rows, held = [], 0
        for row in read(batches):
            size = len(row[-1] or b"") if payloads else 0
            if rows and (held + size > batch_bytes or len(rows) == 10_000):
                yield batch()
                rows, held = [], 0
            rows.append(row)
            held += size
        if rows:
            yield batch()

    return index.mapInArrow(run, "record_id string, record_type string, refers_to string, payload_bytes long, "
                                 "payload_digest string" + ", payload binary" * payloads)


def archive_pages(pages: DataFrame, revisit_bytes: int = 1000) -> DataFrame:
    """Write ``pages`` (page_id, url, html) to archives, normalise them and read them back:
    (page_id, payload_bytes, payload_digest, record_type, refers_to).

    Of equal payloads of at least ``revisit_bytes`` the one with the largest page_id is
    stored, the others refer to it.  Null html is an empty payload, a null url an empty
    one.  Of rows that repeat a page_id and payload each is a record, stored if its
    page_id is the largest.  An empty table gives an empty result.  The archives stay in
    the session's checkpoint folder."""
    spark = pages.sparkSession
    id_type = pages.schema["page_id"].dataType
    rows = pages.select("page_id", F.coalesce("url", F.lit("")).alias("url"), F.coalesce("html", F.lit("")).alias("html"))
    rows = rows.withColumn("digest", F.sha1(F.col("html").cast("binary")))
    copies = stored(rows.where(F.octet_length("html") >= revisit_bytes).groupBy("digest").agg(
        F.max("page_id").alias("holder"), F.count(F.lit(1)).alias("n")).where(F.col("n") > 1), "page-copies")
    known = rows.join(copies.select(F.col("digest").alias("copied"), "holder"), F.col("digest") == F.col("copied"), "left")
    refers_to = F.when(F.col("holder") != F.col("page_id"), F.col("holder").cast("string"))
    folder = work_dir(spark, "archives")
    open_store(folder)[0].create_dir(open_store(folder)[1], recursive=True)
    files = stored(write_archives(known.select(
        F.coalesce(F.col("page_id").cast("string"), F.lit("")).alias("page_id"), "url", "html", "digest",
        refers_to.alias("refers_to")), folder), "archive-files")
    index = stored(normalise_archives(files.repartition(max(1, files.count()), "file"), folder), "archive-index")
    back = read_records(index, payloads=False)
    as_id = lambda c: F.when(F.col(c) != "", F.col(c)).cast(id_type).alias("page_id" if c == "record_id" else c)
    return back.select(as_id("record_id"), "payload_bytes", "payload_digest", "record_type", as_id("refers_to"))
