"""Web archives: writing, normalising and reading WARC files.

Crawls often arrive as one gzip stream per file, which can only be read from
the start. The normaliser inflates such a stream once, writes every record as
a gzip member of its own, and notes each record's place in a sidecar index, so
that any record can be read by itself. Pages with a payload seen elsewhere
become revisit records that refer to the page kept.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import json
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netpulse.llm.tables import map_arrow, read_table, stored
from netpulse.session import run_dir

#: Payloads from this size on are stored once.
REVISIT_FROM = 1000
#: Records that one task reads back at a time.
SLICE_RECORDS = 500
HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _open(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a folder in the shared store, made if missing."""
    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path, recursive=True)
    return store, path


def record(headers: dict[str, str], block: bytes) -> bytes:
    """One WARC record."""
    lines = ["WARC/1.1", *(f"{k}: {v}" for k, v in headers.items()), f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def read_record(stream) -> tuple[dict[str, str], bytes] | None:
    """The next record's headers and block; None at the end."""
    if not stream.readline():
        return None
    headers = {}
    while line := stream.readline().rstrip(b"\r\n"):
        name, _, value = line.decode().partition(": ")
        headers[name] = value
    block = stream.read(int(headers["Content-Length"]))
    stream.read(4)
    return headers, block


def _page_uri(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _page_of(uri: str | None) -> int | None:
    digits = (uri or "")[len("<urn:page:") : -1]
    return int(digits) if digits else None


def write_crawl(pages: DataFrame, folder: str) -> DataFrame:
    """Write each partition of ``pages`` as one gzip stream of response records.

    Returns a row per record: ``archive``, its number ``n`` there, ``page_id``,
    ``size`` and ``digest`` of the payload. File names are new for every
    attempt, so a repeated task never touches a file that a result names.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _open(folder)
        name, n = f"{path}/{uuid.uuid4().hex}.warc.gz", 0
        with store.open_output_stream(name, compression=None) as raw, gzip.GzipFile(fileobj=raw, mode="wb", compresslevel=6, mtime=0) as out:
            for batch in batches:
                rows = []
                for page_id, url, html in zip(batch["page_id"].to_pylist(), batch["url"].to_pylist(), batch["html"], strict=True):
                    payload = (html.as_py() or "").encode("utf-8", "surrogatepass")
                    digest = hashlib.sha1(payload).digest()
                    headers = {"WARC-Type": "response", "WARC-Record-ID": _page_uri(page_id), "WARC-Payload-Digest": f"sha1:{base64.b32encode(digest).decode()}"}
                    if url:
                        headers["WARC-Target-URI"] = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url)
                    out.write(record(headers | {"Content-Type": "application/http;msgtype=response"}, HTTP + payload))
                    rows.append((name, n, page_id, len(payload), digest.hex()))
                    n += 1
                if rows:
                    kinds = (pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.string())
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], ["archive", "n", "page_id", "size", "digest"])

    return stored(map_arrow(pages.select("page_id", "url", "html"), write, "archive string, n long, page_id long, size long, digest string"), "crawl-records")


def find_revisits(records: DataFrame, least_bytes: int = REVISIT_FROM) -> DataFrame:
    """``archive``, ``n`` and ``refers_to`` of the records whose payload another page keeps.

    Of equal payloads, the record with the largest page id is kept.
    """
    place = F.struct("page_id", "archive", "n")
    large = records.where(F.col("size") >= least_bytes)
    kept = large.groupBy("digest").agg(F.max(place).alias("kept"), F.count("*").alias("copies")).where("copies > 1")
    return large.join(kept, "digest").where(~place.eqNullSafe(F.col("kept"))).select("archive", "n", F.col("kept.page_id").alias("refers_to"))


def normalise(records: DataFrame, revisits: DataFrame, folder: str) -> DataFrame:
    """Rewrite every archive with one gzip member per record and a sidecar index.

    Returns ``archive`` and ``index``, the paths of the new files. The index
    has a line of JSON for each record with its ``offset`` and ``length``.
    Each archive is inflated once, as a stream, by one task.
    """
    turned = revisits.groupBy("archive").agg(F.collect_list(F.struct("n", F.col("refers_to").alias("to"))).alias("revisits"))
    archives = records.select("archive").distinct().join(turned, "archive", "left")
    archives = archives.repartition(max(1, records.select("archive").distinct().count()), "archive")

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _open(folder)
        for batch in batches:
            for archive, changes in zip(batch["archive"].to_pylist(), batch["revisits"].to_pylist(), strict=True):
                refers = {x["n"]: x["to"] for x in changes or []}
                name = f"{path}/{uuid.uuid4().hex}.warc.gz"
                offset = n = 0
                with (
                    store.open_input_stream(archive, compression=None) as packed,
                    gzip.GzipFile(fileobj=packed) as stream,
                    store.open_output_stream(name, compression=None) as out,
                    store.open_output_stream(f"{name}.idx", compression=None) as index,
                ):
                    while found := read_record(stream):
                        headers, block = found
                        length = headers.pop("Content-Length")
                        if n in refers:
                            headers |= {"WARC-Type": "revisit", "WARC-Profile": REVISIT_PROFILE, "WARC-Refers-To": _page_uri(refers[n]), "X-Payload-Length": str(int(length) - len(HTTP))}
                            block = HTTP
                        member = gzip.compress(record(headers, block), 6, mtime=0)
                        out.write(member)
                        index.write(json.dumps({"record": headers["WARC-Record-ID"], "offset": offset, "length": len(member)}).encode() + b"\n")
                        offset, n = offset + len(member), n + 1
                yield pa.RecordBatch.from_arrays([pa.array([name]), pa.array([f"{name}.idx"])], ["archive", "index"])

    return stored(map_arrow(archives, rewrite, "archive string, index string"), "normalised-archives")


def read_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Every record of normalised archives, found by their indexes.

    ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type``,
    ``refers_to`` and ``payload``. A revisit has no payload; its size and
    digest are those of the page that it refers to.
    """

    def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = _open(folder)
        for batch in batches:
            for archive, index in zip(batch["archive"].to_pylist(), batch["index"].to_pylist(), strict=True):
                with store.open_input_stream(index, compression=None) as lines:
                    entries = [json.loads(x) for x in lines.read().splitlines()]
                parts = [entries[k : k + SLICE_RECORDS] for k in range(0, len(entries), SLICE_RECORDS)]
                if parts:
                    columns = ([archive] * len(parts), [p[0]["offset"] for p in parts], [[e["length"] for e in p] for p in parts])
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["archive", "offset", "lengths"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = _open(folder)
        names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"]
        kinds = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary())
        for batch in batches:
            for archive, offset, lengths in zip(*(batch[c].to_pylist() for c in ("archive", "offset", "lengths")), strict=True):
                rows = []
                with store.open_input_file(archive) as file:
                    file.seek(offset)
                    for length in lengths:
                        headers, block = read_record(io.BytesIO(zlib.decompress(file.read(length), 31)))
                        digest = base64.b32decode(headers["WARC-Payload-Digest"].partition(":")[2]).hex()
                        payload = block.partition(b"\r\n\r\n")[2]
                        revisit = headers["WARC-Type"] == "revisit"
                        if not revisit and hashlib.sha1(payload).hexdigest() != digest:
                            raise ValueError(f"damaged record {headers['WARC-Record-ID']} in {archive}")
                        size = int(headers["X-Payload-Length"]) if revisit else len(payload)
                        rows.append((_page_of(headers["WARC-Record-ID"]), size, digest, headers["WARC-Type"], _page_of(headers.get("WARC-Refers-To")), None if revisit else payload))
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)

    found = map_arrow(archives, slices, "archive string, offset long, lengths array<long>")
    spread = found.repartition(int(archives.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return map_arrow(spread, read, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary")


def archive_pages(pages: DataFrame, folder: str) -> DataFrame:
    """Archive ``pages`` below ``folder`` and return the normalised archives.

    ``pages`` has ``page_id``, ``url`` and ``html``; null html is an empty
    payload, and a record without a URL has no target. Repeated rows each get
    a record; a null page id counts as the smallest. Other columns are ignored.
    """
    records = write_crawl(pages, f"{folder}/crawl")
    return normalise(records, find_revisits(records), f"{folder}/normalised")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to web archives and read back what each record says."""
    folder = run_dir(spark, "warc")
    if ":" not in folder:  # a plain path
        folder = f"file://{folder}"
    archives = archive_pages(read_table(spark, data_dir, "pages"), folder)
    return read_archives(archives, folder).drop("payload")
