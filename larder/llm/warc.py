"""Web archives (WARC) with a record index.

Writing: each task appends its pages to an archive of its own and returns an
index row per record: archive, offset, length, URL and payload digest.  Records
are compressed one by one, as is usual, so each can be read alone.  The
index is written as a table right away.  A payload that an earlier page
already has becomes a revisit record, which refers to that page and holds no
body.  A task that is repeated writes another archive; only the one whose
index rows were kept is ever read.

Reading starts from the index: select its rows first, then the byte ranges of
the selected records are sorted, neighbouring ranges are joined into one read,
and only those bytes are fetched.

The folder for archives is opened with ``pyarrow.fs``, so it may be a local or
mounted path, HDFS or an object store.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.catalog import read_table
from larder.session import materialize, new_work_dir

END = b"\r\n\r\n"
# Payloads shorter than this are always stored, as a revisit record would be longer.
MIN_REVISIT_BYTES = 100
MAX_GAP, MAX_READ = 64 << 10, 8 << 20
INDEX = "page_id long, archive string, offset long, length long, url string, payload_digest string"
RECORDS = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri if ":" in uri.split("/")[0] else f"file://{uri}")


def record(page_id: int, url: str, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One WARC record of an HTTP response; with ``refers_to`` a revisit record without the body."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}"
            ).encode() + END
    block = http + payload if refers_to is None else http
    revisit = "" if refers_to is None else (
        f"WARC-Refers-To: <urn:page:{refers_to}>\r\n"
        "WARC-Profile: http://netpreserve.org/warc/1.0/revisit/identical-payload-digest\r\n")
    head = (f"WARC/1.0\r\nWARC-Type: {'response' if refers_to is None else 'revisit'}\r\n"
            f"WARC-Record-ID: <urn:page:{page_id}>\r\nWARC-Date: 1970-01-01T00:00:00Z\r\n"
            f"WARC-Target-URI: {' '.join(url.split())}\r\nWARC-Payload-Digest: sha256:{digest}\r\n{revisit}"
            f"Content-Type: application/http; msgtype=response\r\nContent-Length: {len(block)}")
    return gzip.compress(head.encode() + END + block + END, compresslevel=1, mtime=0)


def parse_record(data: bytes) -> dict[str, object]:
    """``type``, ``page_id``, ``url``, ``refers_to``, ``digest``, ``payload`` and its full ``payload_bytes``."""
    head, _, rest = gzip.decompress(data).partition(END)
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:] if ": " in line)
    http, _, payload = rest[:int(fields["Content-Length"])].partition(END)

    def number(name: str) -> int | None:
        return int(fields[name][1:-1].rpartition(":")[2]) if name in fields else None

    return {"type": fields["WARC-Type"], "page_id": number("WARC-Record-ID"), "url": fields.get("WARC-Target-URI", ""),
            "refers_to": number("WARC-Refers-To"), "digest": fields["WARC-Payload-Digest"].partition(":")[2],
            "payload": payload, "payload_bytes": int(http.rpartition(b": ")[2])}


def revisits(pages: DataFrame) -> DataFrame:
    """``page_id, refers_to`` of the pages whose payload a page with a smaller id has."""
    payload = F.coalesce("html", F.lit(""))
    digests = materialize(pages.where(F.octet_length("html") >= MIN_REVISIT_BYTES)
                          .select("page_id", F.unhex(F.sha2(payload, 256)).alias("digest")), "payload-digests")
    first = (digests.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("pages"))
             .where("pages > 1").drop("pages"))
    return digests.join(first, "digest").where("page_id > refers_to").select("page_id", "refers_to")


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write every page to archives in the new folder and return the index, already written as a table.

    A null page or URL counts as empty.  A page without an id can't be referred to and is left out.
    """
    pages = pages.where("page_id is not null")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = (b for b in batches if b.num_rows)
        first = next(batches, None)
        if first is None:
            return
        store, root = open_folder(folder)
        store.create_dir(root)
        name = f"{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}.warc.gz"
        with store.open_output_stream(f"{root}/{name}", compression=None) as out:
            offset = 0
            for batch in (b for group in ([first], batches) for b in group):
                rows = []
                for page_id, url, html, refers_to in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                    payload = (html or "").encode()
                    digest = hashlib.sha256(payload).hexdigest()
                    data = record(page_id, url or "", payload, digest, refers_to)
                    out.write(data)
                    rows.append((page_id, name, offset, len(data), url, digest))
                    offset += len(data)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (
                        pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string()), strict=True)],
                    ["page_id", "archive", "offset", "length", "url", "payload_digest"])

    rows = pages.select("page_id", "url", "html").join(revisits(pages), "page_id", "left")
    return materialize(rows.select("page_id", "url", "html", "refers_to").mapInArrow(write, INDEX), "warc-index")


def joined_ranges(ranges: list[tuple[int, int]]) -> Iterator[tuple[int, int, list[int]]]:
    """Join sorted ``(offset, length)`` ranges that lie close together: start, end and the ranges' numbers."""
    start, end, members = 0, 0, []
    for number, (offset, length) in enumerate(ranges):
        if members and (offset - end > MAX_GAP or offset + length - start > MAX_READ):
            yield start, end, members
            members = []
        if not members:
            start = offset
        end = offset + length
        members.append(number)
    if members:
        yield start, end, members


def read_records(selected: DataFrame, folder: str) -> DataFrame:
    """The records of the selected index rows, each payload checked against its digest.

    ``payload_bytes`` and ``payload_digest`` of a revisit are those of the payload it refers to.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_folder(folder)
        for batch in batches:
            archives, offsets, lengths = (batch.column(c).to_pylist() for c in range(3))
            rows, begin = [], 0
            while begin < len(archives):
                stop = begin
                while stop < len(archives) and archives[stop] == archives[begin]:
                    stop += 1
                with store.open_input_file(f"{root}/{archives[begin]}") as file:
                    spans = list(zip(offsets[begin:stop], lengths[begin:stop], strict=True))
                    for start, end, members in joined_ranges(spans):
                        data = file.read_at(end - start, start)
                        for number in members:
                            at = spans[number][0] - start
                            found = parse_record(data[at:at + spans[number][1]])
                            if found["type"] == "response" and (
                                    hashlib.sha256(found["payload"]).hexdigest() != found["digest"]):
                                raise ValueError(f"damaged record {found['page_id']} in {archives[begin]}")
                            rows.append([found[k] for k in (
                                "page_id", "payload_bytes", "digest", "type", "refers_to")])
                begin = stop
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (
                        pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()), strict=True)],
                    ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"])

    # tasks are dealt by the bytes they fetch, which the small index rows don't show
    stretch = F.floor(F.col("offset") / (2 * MAX_READ))
    tasks = selected.agg(F.coalesce(F.sum("length"), F.lit(0))).first()[0] // (2 * MAX_READ) + 1
    return (selected.select("archive", "offset", "length").repartition(tasks, "archive", stretch)
            .sortWithinPartitions("archive", "offset").mapInArrow(read, RECORDS))


def archive_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every web page, then read all records back through the index."""
    archives = new_work_dir(spark, "archives")
    index = write_archives(read_table(spark, folder, "pages"), archives)
    return read_records(index, archives)
