"""Write pages as WARC archives and read them back in splits.

Each record is a gzip member of its own. A reading task gets a range of bytes of an
archive: it looks for the mark that gzip members begin with, takes a place for the
start of a record only if it decodes to a WARC header, and reads the records that
start inside its range, the last of them beyond its end.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.session import scratch_dir

#: Payloads of fewer bytes are always stored, equal or not.
LEAST_SHARED = 100
#: Tasks among which the splits are dealt.
MOST_TASKS = 50_000
#: Bytes of an archive that a task reads.
SPLIT_BYTES = 16 << 20

_MAGIC = b"\x1f\x8b\x08"
_PAGE = "urn:page:"
FIELDS = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string"


def mark_revisits(pages: DataFrame, least: int = LEAST_SHARED) -> DataFrame:
    """Pages (``page_id``, ``url``, ``html``) with their ``digest`` and, in ``refers_to``, the page that stores an equal payload.

    The smallest id of a group stores the payload. Payloads under ``least`` bytes and
    those of pages without an id are stored with each page.
    """
    hashed = pages.select("page_id", "url", "html", F.sha2(F.coalesce("html", F.lit("")), 256).alias("digest"))
    stored = (hashed.where((F.octet_length("html") >= least) & F.col("page_id").isNotNull())
              .groupBy("digest").agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n"))
              .where("n > 1").drop("n"))
    refers_to = F.when(F.col("page_id") != F.col("first"), F.col("first"))
    return hashed.join(stored, "digest", "left").select("page_id", "url", "html", "digest", refers_to.alias("refers_to"))


def _record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: <{_PAGE}{page_id}>" if page_id is not None else f"WARC-Record-ID: <{uuid.uuid4().urn}>",
            f"WARC-Date: {date}", f"WARC-Payload-Digest: sha256:{digest}",
            "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if url is not None:
        head.append("WARC-Target-URI: " + "".join(c if c >= " " else f"%{ord(c):02X}" for c in url))
    if refers_to is not None:
        head += [f"WARC-Refers-To: <{_PAGE}{refers_to}>",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, path: str, date: str = "2026-01-01T00:00:00Z") -> DataFrame:
    """Write one archive per task below ``path`` and return the list of them (``file``, ``bytes``).

    The list names only archives whose task ended well; what a lost task left is never read.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, folder = FileSystem.from_uri(path)
        fs.create_dir(folder, recursive=True)
        name, size = f"pages-{uuid.uuid4().hex}.warc.gz", 0
        with fs.open_output_stream(f"{folder}/{name}", compression=None) as out:
            for batch in batches:
                columns = [batch[c] for c in ("page_id", "url", "html", "digest", "refers_to")]
                for page_id, url, html, digest, refers_to in zip(*columns):
                    squeeze = zlib.compressobj(6, wbits=31)
                    record = _record(page_id.as_py(), url.as_py(), (html.as_py() or "").encode(), digest.as_py(),
                                     refers_to.as_py(), date)
                    size += out.write(squeeze.compress(record) + squeeze.flush())
        yield pa.RecordBatch.from_pydict({"file": [f"{path}/{name}"], "bytes": [size]})

    listed = f"{path}/archives"
    mark_revisits(pages).mapInArrow(write, "file string, bytes long").write.parquet(listed)
    return pages.sparkSession.read.parquet(listed)


class _Source:
    """A file read forward from one place, through a buffer."""

    def __init__(self, file: pa.NativeFile, at: int, chunk: int = 1 << 20):
        self.file, self.at, self.chunk, self.held = file, at, chunk, b""
        file.seek(at)

    def more(self) -> bool:
        read = self.file.read(self.chunk)
        self.held += read
        return bool(read)

    def skip(self, n: int) -> None:
        self.at, self.held = self.at + n, self.held[n:]


def _is_record(source: _Source) -> bool:
    """Whether a gzip member starts here that decodes to a WARC header."""
    while len(source.held) < 512 and source.more():
        pass
    try:
        return zlib.decompressobj(31).decompress(source.held[:512], 16).startswith(b"WARC/")
    except zlib.error:
        return False


def records(file: pa.NativeFile, start: int, stop: int) -> Iterator[bytes]:
    """The decoded records of an archive that start at the bytes from ``start`` to before ``stop``."""
    source = _Source(file, start)
    while source.at < stop:
        found = source.held.find(_MAGIC)
        if found < 0:
            source.skip(max(0, len(source.held) - len(_MAGIC) + 1))
            if not source.more():
                return
            continue
        source.skip(found)
        if source.at >= stop:
            return
        if not _is_record(source):
            source.skip(1)
            continue
        reader, parts = zlib.decompressobj(31), []
        while not reader.eof:
            if not source.held and not source.more():
                raise ValueError(f"an archive ends inside the record at byte {source.at}")
            parts.append(reader.decompress(source.held))
            source.skip(len(source.held) - len(reader.unused_data))
        yield b"".join(parts)


def _parsed(record: bytes) -> tuple:
    head, _, block = record.partition(b"\r\n\r\n")
    named = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, body = block[:int(named["Content-Length"])].partition(b"\r\n\r\n")
    page = lambda name: int(named[name][len(_PAGE) + 1:-1]) if named.get(name, "").startswith(f"<{_PAGE}") else None
    revisit = named["WARC-Type"] == "revisit"
    size = int(http.rpartition(b"Content-Length: ")[2]) if revisit else len(body)
    digest = named["WARC-Payload-Digest"].removeprefix("sha256:") if revisit else hashlib.sha256(body).hexdigest()
    return page("WARC-Record-ID"), named.get("WARC-Target-URI"), named["WARC-Type"], page("WARC-Refers-To"), size, digest, body


def read_archives(archives: DataFrame, split_bytes: int = SPLIT_BYTES, payload: bool = True) -> DataFrame:
    """The records of the listed archives (``file``, ``bytes``), read in splits.

    With ``payload`` the stored bytes are returned too, which are empty for a revisit.
    An empty list gives no rows.
    """
    fields = FIELDS + ", payload binary" * payload
    names = [f.split()[0] for f in fields.split(", ")]
    kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kinds[i]) for i in range(len(names))], names)

        for split in (row for b in batches for row in b.to_pylist()):
            fs, name = FileSystem.from_uri(split["file"])
            rows, held = [], 0
            with fs.open_input_file(name) as file:
                for record in records(file, split["start"], split["start"] + split_bytes):
                    rows.append(_parsed(record))
                    held += len(record)
                    if held > 8 << 20:
                        yield batch(rows)
                        rows, held = [], 0
            yield batch(rows)

    starts = F.explode(F.sequence(F.lit(0).cast("long"), F.greatest("bytes", F.lit(1)) - 1, F.lit(split_bytes)))
    splits = archives.where("bytes > 0").select("file", starts.alias("start"))
    n = archives.select(F.sum(F.ceil(F.col("bytes") / split_bytes))).first()[0] or 1
    return splits.repartition(min(n, MOST_TASKS)).mapInArrow(read, fields)  # by number, or the short list would go to one task


def archived_pages(spark, sf_dir: str) -> DataFrame:
    """Archive every page, then read the archives back: size, digest and kind of each page's record."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet").select("page_id", "url", "html")
    archives = write_archives(pages, scratch_dir(spark, "archives"))
    return read_archives(archives, payload=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")
