"""Web archives as seekable Zstandard bundles.

Records are WARC/1.1. A bundle is a series of independent Zstandard frames, each
holding whole records, followed by a seek table in a skippable frame, so any
Zstandard tool reads the whole bundle and a reader with the index fetches one
frame. The index has a row for each record: bundle, frame, and offset in the frame.

Pages with equal payloads are stored once; the others become revisit records.
"""

from __future__ import annotations

import hashlib
import re
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmint.llm.storage import new_folder, stored
from segmint.sources.tables import read_table

FRAME_BYTES = 256 << 10
BUNDLE_BYTES = 256 << 20
TASK_BYTES = 16 << 20  # compressed, for each task that reads
REVISIT_FROM_BYTES = 100
DATE = "1970-01-01T00:00:00Z"

INDEX = "page_id long, record string, bundle string, frame_start long, frame_bytes long, start long, bytes long"
PAGES = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"


def with_revisits(pages: DataFrame) -> DataFrame:
    """Columns page_id, url, payload, digest, record, refers_to, refers_record for each page.

    Of pages with equal payloads of at least 100 bytes, the smallest page_id is
    stored in full and the others refer to it; of repeated page_ids one row is.
    A NULL html is an empty payload. The input must give the same rows in the
    same order each time it is read, as a stored table does.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    rows = pages.select("page_id", "url", payload.alias("payload"), F.sha2(payload, 256).alias("digest"),
                        F.monotonically_increasing_id().alias("record"))
    first = (rows.where(F.length("payload") >= REVISIT_FROM_BYTES).groupBy("digest")
             .agg(F.min(F.struct(F.col("page_id").isNull(), "page_id", "record")).alias("first"),
                  F.count(F.lit(1)).alias("n"))
             .where("n > 1").select("digest", F.col("first.page_id").alias("refers_to"),
                                    F.col("first.record").alias("refers_record")))
    other = F.col("refers_record") != F.col("record")
    return (rows.join(first, "digest", "left")
            .withColumn("refers_to", F.when(other, F.col("refers_to")))
            .withColumn("refers_record", F.when(other, F.col("refers_record"))))


def _name(page_id: int | None, record: int) -> str:
    return f"urn:page:{'' if page_id is None else page_id}:{record}"


def record_bytes(row: dict) -> bytes:
    """One WARC record; a revisit keeps the page's HTTP headers but not its payload."""
    revisit = row["refers_record"] is not None
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(row['payload'])}\r\n\r\n").encode()
    block = http if revisit else http + row["payload"]
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}",
            f"WARC-Record-ID: <{_name(row['page_id'], row['record'])}>", f"WARC-Date: {DATE}",
            f"WARC-Payload-Digest: sha256:{row['digest']}"]
    if row["url"] is not None:
        head.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", row["url"]))
    if revisit:
        head += [f"WARC-Refers-To: <{_name(row['refers_to'], row['refers_record'])}>",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path and the path within it; Hadoop's names for S3 are understood."""
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]://", "s3://", path))


class _Bundle:
    """A bundle being written: frames, then the seek table."""

    def __init__(self, folder: str):
        self.path = f"{folder}/{uuid.uuid4().hex}.warc.zst"
        store, local = _store(self.path)
        store.create_dir(local.rpartition("/")[0], recursive=True)
        self.out, self.at, self.frames = store.open_output_stream(local, compression=None), 0, []
        self.codec = zstandard.ZstdCompressor(level=3, write_checksum=True)

    def add(self, raw: bytes) -> tuple[int, int]:
        frame = self.codec.compress(raw)
        self.out.write(frame)
        self.frames.append((len(frame), len(raw)))
        self.at += len(frame)
        return self.at - len(frame), len(frame)

    def close(self) -> None:
        table = b"".join(struct.pack("<II", *f) for f in self.frames) + struct.pack("<IBI", len(self.frames), 0, 0x8F92EAB1)
        self.out.write(struct.pack("<II", 0x184D2A5E, len(table)) + table)
        self.out.close()


def write_bundles(pages: DataFrame, folder: str) -> DataFrame:
    """Write the rows of `with_revisits` to bundles in `folder`; return the stored index.

    Each attempt of a task writes files of its own, and the index names only
    those of attempts that succeeded.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundle, held, size = None, [], 0

        def flush() -> pa.RecordBatch:
            frame_start, frame_bytes = bundle.add(b"".join(r for _, r in held))
            rows, start = [], 0
            for row, raw in held:
                rows.append((row["page_id"], _name(row["page_id"], row["record"]), bundle.path, frame_start, frame_bytes, start, len(raw)))
                start += len(raw)
            held.clear()
            return _batch(rows, INDEX)

        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(k)[i].as_py() for k, name in enumerate(batch.schema.names)}
                bundle = bundle or _Bundle(folder)
                held.append((row, record_bytes(row)))
                size += len(held[-1][1])
                if size >= FRAME_BYTES:
                    yield flush()
                    size = 0
                    if bundle.at >= BUNDLE_BYTES:
                        bundle.close()
                        bundle = None
        if held:
            yield flush()
        if bundle:
            bundle.close()

    return stored(pages.mapInArrow(write, INDEX), "warc-index")


def _batch(rows: list[tuple], ddl: str) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "string": pa.string()}
    fields = [f.split() for f in ddl.split(", ")]
    columns = list(zip(*rows, strict=True)) or [[] for _ in fields]
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[k]) for c, (_, k) in zip(columns, fields, strict=True)], [n for n, _ in fields])


def _headers(raw: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in raw.decode().split("\r\n")[1:])


def parse_record(raw: bytes) -> tuple:
    """page_id, payload size, payload digest, type and referred page of one record."""
    head, _, block = raw.partition(b"\r\n\r\n")
    warc = _headers(head)
    http, _, payload = block[:int(warc["Content-Length"])].partition(b"\r\n\r\n")
    page = lambda name: int(x) if (x := warc[name].split(":")[2]) else None
    size, digest = int(_headers(http)["Content-Length"]), warc["WARC-Payload-Digest"].removeprefix("sha256:")
    if warc["WARC-Type"] == "revisit":
        return page("WARC-Record-ID"), size, digest, "revisit", page("WARC-Refers-To")
    if len(payload) != size or hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError(f"damaged record {warc['WARC-Record-ID']}")
    return page("WARC-Record-ID"), size, digest, "response", None


def read_records(index: DataFrame) -> DataFrame:
    """Fetch the indexed records, a frame at a time, check their payloads and return PAGES.

    `index` may be any selection of rows of a stored index. Frames are dealt by the size of the
    archives; the index itself is so small that Spark would read them all in one task.
    """
    size = index.select("bundle", "frame_start", "frame_bytes").distinct().agg(F.sum("frame_bytes")).first()[0] or 0
    dealt = index.repartition(size // TASK_BYTES + 1, "bundle", "frame_start")
    frames = dealt.groupBy("bundle", "frame_start", "frame_bytes").agg(F.collect_list(F.struct("start", "bytes")).alias("at"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = zstandard.ZstdDecompressor()
        for batch in batches:
            for row in batch.to_pylist():
                store, local = _store(row["bundle"])
                with store.open_input_file(local) as file:
                    file.seek(row["frame_start"])
                    raw = codec.decompress(file.read(row["frame_bytes"]))
                yield _batch([parse_record(raw[a["start"]:a["start"] + a["bytes"]]) for a in row["at"]], PAGES)

    return frames.mapInArrow(read, PAGES)


def seek_table(bundle: str) -> list[tuple[int, int]]:
    """Compressed and plain size of each frame, from the footer of one bundle."""
    store, local = _store(bundle)
    with store.open_input_file(local) as file:
        file.seek(file.size() - 9)
        frames, _, magic = struct.unpack("<IBI", file.read(9))
        if magic != 0x8F92EAB1:
            raise ValueError(f"{bundle} has no seek table")
        file.seek(file.size() - 9 - 8 * frames)
        return list(struct.iter_unpack("<II", file.read(8 * frames)))


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page, then read all records back from the bundles."""
    pages = with_revisits(read_table(spark, data_dir, "pages"))
    return read_records(write_bundles(pages, new_folder(spark, "warc")))
