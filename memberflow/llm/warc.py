"""Web archives (WARC 1.1): write pages as compressed records, and read archives of any size in parallel.

Writing: each record is a gzip member of its own, as is usual for ``.warc.gz`` files.  Of pages with
equal payloads one is stored in full and the others as revisits, which only name it.  Pages travel
through the shuffle as finished, compressed records.

Reading: files are cut into ranges of bytes.  A range need not start at a record.  Its task searches
for the first bytes of a gzip member, and takes a place as a record only if it decompresses to a WARC
header.  It owns the records that start inside its range, and reads the last of them to its end in
the next range.  So every record is read once, and one huge file keeps many tasks busy.

Files are opened with pyarrow, which reaches local, HDFS, S3, GCS and Azure paths.
"""

from __future__ import annotations

import base64
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Bytes that one task searches, bytes fetched from a file at once, and bytes decompressed at once.
RANGE_BYTES, FETCH_BYTES, STEP_BYTES = 64 << 20, 4 << 20, 64 << 10
#: Payload bytes gathered before they are passed on to Spark.
BATCH_BYTES = 16 << 20

GZIP_START = b"\x1f\x8b\x08"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_ID = "<urn:page:%s>"

_PACKED = "page_id long, url string, sha1 string, payload_bytes long, payload_crc long, record binary"
_FILES = "path string, length long, records long"
_RECORDS = ("path string, start long, record_type string, record_id string, refers_to string, target_uri string, "
            "payload_digest string, payload_bytes long, payload binary")
_RECORDS_ARROW = pa.schema([
    ("path", pa.string()), ("start", pa.int64()), ("record_type", pa.string()), ("record_id", pa.string()), ("refers_to", pa.string()),
    ("target_uri", pa.string()), ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.binary())])


# ---------------------------------------------------------------------------
# Writing


def _record(kind: str, page_id: int | None, url: str | None, digest: str, payload_bytes: int, date: str,
            payload: bytes = b"", latest: int | None = None) -> bytes:
    """One record as a gzip member: an HTTP response, without its body if the record is a revisit."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {payload_bytes}\r\n\r\n".encode()
    fields = {"WARC-Type": kind, "WARC-Record-ID": RECORD_ID % ("" if page_id is None else page_id), "WARC-Date": date,
              "WARC-Payload-Digest": f"sha1:{digest}", "Content-Type": "application/http; msgtype=response",
              "Content-Length": len(http) + len(payload)}
    if url is not None:  # a header value stays on its line
        fields["WARC-Target-URI"] = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url)
    if latest is not None:
        fields |= {"WARC-Profile": SAME_PAYLOAD, "WARC-Refers-To": RECORD_ID % latest}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    squeeze = zlib.compressobj(3, zlib.DEFLATED, 31)
    return b"".join([squeeze.compress(head.encode("utf-8", "replace") + http), squeeze.compress(payload), squeeze.compress(b"\r\n\r\n"), squeeze.flush()])


def _base32(sha1: str) -> str:
    return base64.b32encode(bytes.fromhex(sha1)).decode()


def _pack(date: str):
    """Every page as a finished response record."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(*(batch[name].to_pylist() for name in ("page_id", "url", "sha1", "payload")))
            records = [_record("response", page_id, url, _base32(sha1), len(body), date, body) for page_id, url, sha1, body in rows]
            kept = ["page_id", "url", "sha1", "payload_bytes", "payload_crc"]
            yield pa.RecordBatch.from_arrays([*(batch[name] for name in kept), pa.array(records, pa.binary())], [*kept, "record"])
    return run


def _save(folder: str, date: str):
    """Write a task's records to one file, revisits in place of the records of repeated payloads."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A task that runs twice writes two files; only that of the run which Spark commits is listed.
        path, length, records, out = f"{folder}/{uuid.uuid4().hex}.warc.gz", 0, 0, None
        for batch in batches:
            for row in batch.to_pylist():
                record = row["record"]
                if row["latest"] is not None:
                    record = _record("revisit", row["page_id"], row["url"], _base32(row["sha1"]), row["payload_bytes"], date,
                                     latest=row["latest"])
                if out is None:
                    store, place = fs.FileSystem.from_uri(path)
                    store.create_dir(place.rpartition("/")[0], recursive=True)
                    out = store.open_output_stream(place, compression=None)  # the records are compressed already
                out.write(record)
                length, records = length + len(record), records + 1
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pylist([{"path": path, "length": length, "records": records}],
                                             pa.schema([("path", pa.string()), ("length", pa.int64()), ("records", pa.int64())]))
    return run


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0, date: str = "2026-01-01T00:00:00Z") -> DataFrame:
    """Write one record per row of ``pages`` (page_id long, url, html) below ``folder``; returns the files: path, length, records.

    Among payloads that are equal and have at least ``least_bytes`` bytes, that of the largest page_id is
    a response and the others are revisits of it.  All smaller payloads are responses.

    A null html is an empty payload.  A null page_id gives a record without a number, which others never
    refer to.  Rows that repeat the largest page_id of their payload stay responses.  An empty table
    gives no file.
    """
    payload = F.coalesce(F.col("html").cast("binary"), F.lit("").cast("binary"))
    # The checksum tells apart payloads made to have the same SHA-1.
    keyed = (pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), payload.alias("payload"))
             .select("*", F.sha1("payload").alias("sha1"), F.octet_length("payload").cast("long").alias("payload_bytes"),
                     F.crc32("payload").alias("payload_crc")))
    latest = (keyed.where(F.col("payload_bytes") >= least_bytes).groupBy("sha1", "payload_bytes", "payload_crc")
              .agg(F.max("page_id").alias("latest"), F.count("*").alias("copies")).where("copies > 1"))
    same = ["sha1", "payload_bytes", "payload_crc"]
    refers = F.when(F.coalesce(F.col("page_id") < F.col("latest"), F.lit(True)), F.col("latest"))
    (keyed.mapInArrow(_pack(date), _PACKED).join(latest, same, "left").withColumn("latest", refers)
     .mapInArrow(_save(f"{folder}/data", date), _FILES).write.parquet(f"{folder}/files"))
    return pages.sparkSession.read.schema(_FILES).parquet(f"{folder}/files")


# ---------------------------------------------------------------------------
# Reading


def list_archives(spark: SparkSession, pattern: str) -> DataFrame:
    """path and length of the files that match, however they were made; their content is not read."""
    return spark.read.format("binaryFile").load(pattern).select("path", "length")


class _Bytes:
    """A file's bytes by their place, fetched in large steps."""

    def __init__(self, path: str):
        store, place = fs.FileSystem.from_uri(re.sub(r"^file:/(?!/)", "file:///", path))
        self.file = store.open_input_file(place)
        self.length, self.first, self.held = self.file.size(), 0, b""

    def read(self, at: int, size: int) -> bytes:
        if at < self.first or min(at + size, self.length) > self.first + len(self.held):
            self.file.seek(at)
            self.first, self.held = at, self.file.read(max(size, FETCH_BYTES))
        return self.held[at - self.first:at - self.first + size]

    def find(self, wanted: bytes, at: int, stop: int) -> int:
        """The first place from ``at`` on and before ``stop`` where ``wanted`` starts, or -1."""
        while at < stop:
            held = self.read(at, min(STEP_BYTES, stop - at) + len(wanted) - 1)
            if (found := held.find(wanted)) >= 0:
                return at + found
            at += STEP_BYTES
        return -1


def _member(file: _Bytes, at: int) -> tuple[bytes, int] | None:
    """The record in the gzip member that starts at ``at``, and where the member ends; None if there is none."""
    expand, parts, size, checked = zlib.decompressobj(31), [], 0, False
    while not expand.eof:
        step = file.read(at, STEP_BYTES)
        if not step:
            return None  # cut short
        try:
            parts.append(expand.decompress(step))
        except zlib.error:
            return None
        at, size = at + len(step) - len(expand.unused_data), size + len(parts[-1])
        if not checked and size >= 5:
            parts, checked = [b"".join(parts)], True
            if not parts[0].startswith(b"WARC/"):
                return None
    return (b"".join(parts), at) if checked else None


def _fields(head: bytes) -> dict[str, str]:
    """Header fields by lower-case name."""
    lines = head.decode("utf-8", "replace").split("\r\n")
    return {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines[1:])}


def _parsed(record: bytes) -> dict | None:
    """What a record says, and the body of the HTTP message in it; None if its header is damaged."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = _fields(head)
    if not fields.get("content-length", "").isdecimal():
        return None
    payload, payload_bytes = rest[:int(fields["content-length"])], None
    if fields.get("content-type", "").startswith("application/http"):
        http, _, payload = payload.partition(b"\r\n\r\n")
        payload_bytes = _fields(http).get("content-length", "")
    revisit = fields.get("warc-type") == "revisit"
    return {"record_type": fields.get("warc-type"), "record_id": fields.get("warc-record-id"), "refers_to": fields.get("warc-refers-to"),
            "target_uri": fields.get("warc-target-uri"), "payload_digest": fields.get("warc-payload-digest"),
            "payload_bytes": int(payload_bytes) if revisit and payload_bytes and payload_bytes.isdecimal() else len(payload),
            "payload": None if revisit else payload}


def _read_ranges(payloads: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, held = [], 0
        for path, at, stop in (tuple(row.values()) for batch in batches for row in batch.select(["path", "first", "stop"]).to_pylist()):
            file = _Bytes(path)
            while (at := file.find(GZIP_START, at, stop)) >= 0:
                found = _member(file, at)
                row = found and _parsed(found[0])
                if row:
                    rows.append({"path": path, "start": at} | row | ({} if payloads else {"payload": None}))
                    held += len(rows[-1]["payload"] or b"") + 500
                    if held > BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, _RECORDS_ARROW)
                        rows, held = [], 0
                at = found[1] if found else at + 1
        if rows:
            yield pa.RecordBatch.from_pylist(rows, _RECORDS_ARROW)
    return run


def read_archives(files: DataFrame, range_bytes: int = RANGE_BYTES, payloads: bool = True) -> DataFrame:
    """The records of compressed archives (``files`` has path and length), one row each.

    Returns path and start (the record's place), record_type, record_id, refers_to, target_uri,
    payload_digest, payload_bytes (of a revisit: of the payload that it stands for) and payload (null for
    revisits, and if ``payloads`` is off).

    Damaged members are passed over, and reading goes on with the next sound one.  A record that is
    itself stored inside another one without compression would count too; text cannot hold one.
    """
    ranges = files.select("path", "length", F.explode(F.sequence(F.lit(0).cast("long"), F.greatest(F.col("length") - 1, F.lit(0)), F.lit(range_bytes).cast("long")))
                          .alias("first")).select("path", "first", F.least(F.col("first") + range_bytes, F.col("length")).alias("stop"))
    return ranges.repartition(max(1, ranges.count())).mapInArrow(_read_ranges(payloads), _RECORDS)
