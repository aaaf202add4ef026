"""WARC records in ZIP archives: written, then read in place.

An archive holds two stored (not deflated) members: ``archive/data.warc.gz``, where every
record is a gzip member of its own, and ``indexes/index.bin``, the records' lengths. The
reader parses the ZIP's central directory, with its 64-bit forms, finds where the members
lie, and reads ranges of whole records. Nothing is extracted.

Records are written as each task meets them. A file is named anew for each attempt, and
only files that finished tasks report are read.

Null payloads and URLs count as empty. Repeated rows become a record each; where the page
that keeps a payload is repeated, the further rows refer to the first.
"""

from __future__ import annotations

import hashlib
import struct
import zipfile
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quorum.llm.common import text_or_empty
from quorum.llm.storage import new_file, open_storage

DATA, INDEX = "archive/data.warc.gz", "indexes/index.bin"
ARCHIVE_BYTES = 1 << 28  # of records in an archive, about; the index is kept in memory
RANGE_BYTES = 1 << 22  # of records read at once, about
TASK_BYTES = 1 << 26  # of records that a task reads, about
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_ID = "<urn:page:{}>"
READ_SCHEMA = ("page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, url string")


def plan_records(pages: DataFrame, min_bytes: int = 1000) -> DataFrame:
    """What to write for each page: page_id, url, payload, payload_bytes, payload_digest, refers_to.

    Of equal payloads of at least ``min_bytes``, the page with the largest id keeps the
    payload; the others refer to it and have a null payload.
    """
    html = text_or_empty("html")
    known = pages.select("page_id", text_or_empty("url").alias("url"), html.alias("payload"),
                         F.octet_length(html).cast("long").alias("payload_bytes"), F.sha1(html.cast("binary")).alias("payload_digest"))
    small, large = (known.filter(F.col("payload_bytes") < min_bytes), known.filter(F.col("payload_bytes") >= min_bytes))
    # Each task passes on one payload of each digest, so copies of a payload never meet in one task.
    owner = F.struct("page_id", "url")
    responses = large.groupBy("payload_digest").agg(F.max(F.struct("page_id", "url", "payload", "payload_bytes")).alias("r"))
    rows = large.groupBy("payload_digest", "page_id", "url", "payload_bytes").agg(F.count("*").cast("int").alias("rows"))
    owners = rows.groupBy("payload_digest").agg(F.max(owner).alias("owner"), F.sum("rows").alias("copies")).filter("copies > 1")
    further = F.col("rows") - (F.col("owner") == owner).cast("int")
    revisits = rows.join(owners, "payload_digest").withColumn("row", F.explode(F.array_repeat(F.lit(0), further)))
    columns = ["page_id", "url", "payload", "payload_bytes", "payload_digest"]
    nothing = F.lit(None).cast("long").alias("refers_to")
    return (small.select(*columns, nothing).union(responses.select("r.*", "payload_digest", nothing)).union(
        revisits.select("page_id", "url", F.lit(None).cast("string").alias("payload"), "payload_bytes", "payload_digest", "owner.page_id")))


def warc_record(page_id: int, url: str, payload: bytes | None, size: int, digest: str, refers_to: int | None, date: str) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: {RECORD_ID.format(page_id)}",
            f"WARC-Date: {date}", f"WARC-Target-URI: {quote(url, safe=':/?#[]@!$&()*+,;=%~' + chr(39))}",
            f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http;msgtype=response",
            f"Content-Length: {len(http) + len(payload or b'')}"]
    if refers_to is not None:
        head[2:2] = [f"WARC-Refers-To: {RECORD_ID.format(refers_to)}", f"WARC-Profile: {REVISIT_PROFILE}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + http + (payload or b"") + b"\r\n\r\n"


def write_archives(records: DataFrame, folder: str, date: str) -> DataFrame:
    """Write the records of ``plan_records`` under ``folder``; gives each archive, its number of records and their bytes.

    Rows are written whenever the result is computed, so store it before using it twice.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for i in range(0, batch.num_rows, 64) for row in batch.slice(i, 64).to_pylist())
        row = next(rows, None)
        while row is not None:
            path, lengths, size = new_file(folder, ".wacz"), [], 0
            system, place = open_storage(path)
            with system.open_output_stream(place) as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as archive:
                with archive.open(DATA, "w", force_zip64=True) as data:
                    while row is not None and size < ARCHIVE_BYTES:
                        payload = None if row["payload"] is None else row["payload"].encode()
                        packer = zlib.compressobj(4, wbits=31)
                        record = packer.compress(warc_record(row["page_id"], row["url"], payload, row["payload_bytes"],
                                                             row["payload_digest"], row["refers_to"], date)) + packer.flush()
                        data.write(record)
                        lengths.append(len(record))
                        size += len(record)
                        row = next(rows, None)
                archive.writestr(INDEX, np.array(lengths, dtype="<i8").tobytes())
            yield pa.RecordBatch.from_pydict({"archive": [path], "records": [len(lengths)], "bytes": [size]})

    return records.select("page_id", "url", "payload", "payload_bytes", "payload_digest", "refers_to").mapInArrow(
        write, "archive string, records long, bytes long")


def stored_members(file: pa.NativeFile) -> dict[str, tuple[int, int]]:
    """Where the bytes of a ZIP file's stored members lie, and how many they are."""
    size = file.size()
    tail_at = max(0, size - 65_557)  # the end record and the longest comment
    tail = file.read_at(size - tail_at, tail_at)
    end = tail.rfind(b"PK\5\6")
    if end < 0:
        raise ValueError("no ZIP archive: it has no end record")
    count, _, start = struct.unpack_from("<HII", tail, end + 10)
    length = size - start
    if end >= 20 and tail[end - 20:end - 16] == b"PK\6\7":  # the 64-bit form
        at, = struct.unpack_from("<Q", tail, end - 12)
        count, length, start = struct.unpack_from("<QQQ", file.read_at(56, at), 32)
    directory, at, members = file.read_at(length, start), 0, {}
    for _ in range(count):
        if directory[at:at + 4] != b"PK\1\2":
            raise ValueError("no ZIP archive: its central directory is damaged")
        method, = struct.unpack_from("<H", directory, at + 10)
        packed, plain = struct.unpack_from("<II", directory, at + 20)
        name_length, extra_length, comment_length = struct.unpack_from("<HHH", directory, at + 28)
        header, = struct.unpack_from("<I", directory, at + 42)
        name = directory[at + 46:at + 46 + name_length].decode()
        extra = directory[at + 46 + name_length:at + 46 + name_length + extra_length]
        while len(extra) >= 4:
            kind, own = struct.unpack_from("<HH", extra)
            if kind == 1:  # 64-bit numbers, for those that are all ones in the entry
                wide = iter(struct.unpack_from(f"<{own // 8}Q", extra, 4))
                plain = next(wide) if plain == 0xFFFFFFFF else plain
                packed = next(wide) if packed == 0xFFFFFFFF else packed
                header = next(wide) if header == 0xFFFFFFFF else header
            extra = extra[4 + own:]
        at += 46 + name_length + extra_length + comment_length
        if method == 0:
            local = struct.unpack_from("<HH", file.read_at(30, header), 26)
            members[name] = header + 30 + sum(local), packed
    return members


def record_ranges(archives: DataFrame) -> DataFrame:
    """Ranges of whole records in the archives: archive, start, lengths."""
    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (x for batch in batches for x in batch.column(0).to_pylist()):
            system, place = open_storage(path)
            with system.open_input_file(place) as file:
                members = stored_members(file)
                start, size = members[INDEX]
                lengths = np.frombuffer(file.read_at(size, start), dtype="<i8")
            ends = np.cumsum(lengths)
            cuts = np.flatnonzero(np.diff((ends - lengths) // RANGE_BYTES)) + 1
            parts = np.split(lengths, cuts)
            starts = members[DATA][0] + (ends - lengths)[np.concatenate(([0], cuts))] if len(lengths) else []
            yield pa.RecordBatch.from_arrays([pa.array([path] * len(starts), pa.string()), pa.array(starts, pa.int64()),
                                              pa.array(parts[:len(starts)], pa.list_(pa.int64()))], ["archive", "start", "lengths"])

    return archives.select("archive").mapInArrow(locate, "archive string, start long, lengths array<long>")


def parse_record(record: bytes) -> dict:
    """The page of one record. A response's size and digest are those of the payload that it holds."""
    head, _, block = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = next(int(x.split(b":")[1]) for x in http.split(b"\r\n") if x.startswith(b"Content-Length:"))
    response, number = fields["WARC-Type"] == "response", lambda name: int(fields[name].rpartition(":")[2].rstrip(">"))
    return {"page_id": number("WARC-Record-ID"), "payload_bytes": len(payload) if response else size,
            "payload_digest": hashlib.sha1(payload).hexdigest() if response else fields["WARC-Payload-Digest"].removeprefix("sha1:"),
            "record_type": fields["WARC-Type"], "refers_to": None if response else number("WARC-Refers-To"),
            "url": fields["WARC-Target-URI"]}


def read_archives(archives: DataFrame) -> DataFrame:
    """Every record of the archives (archive, bytes): page_id, payload_bytes, payload_digest, record_type, refers_to, url."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (x for batch in batches for x in batch.to_pylist()):
            system, place = open_storage(part["archive"])
            with system.open_input_file(place) as file:
                data, at, found = file.read_at(sum(part["lengths"]), part["start"]), 0, []
            for length in part["lengths"]:
                found.append(parse_record(zlib.decompress(data[at:at + length], wbits=31)))
                at += length
            yield pa.RecordBatch.from_pylist(found, schema=schema)

    schema = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                        ("record_type", pa.string()), ("refers_to", pa.int64()), ("url", pa.string())])
    size = archives.agg(F.sum("bytes")).first()[0] or 0
    tasks = max(archives.sparkSession.sparkContext.defaultParallelism, size // TASK_BYTES)
    return record_ranges(archives).repartition(tasks, F.xxhash64("archive", "start")).mapInArrow(read, READ_SCHEMA)
