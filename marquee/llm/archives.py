"""WARC records in seekable Zstandard bundles.

A bundle holds groups of records, each group in its own Zstandard frame, so any frame can
be decompressed alone.  The last frame is a skippable one that holds the seek
table: compressed and decompressed size of every frame, as plain Zstandard
tools read it.  A side table maps each record to its frame and its offset in the
decompressed frame.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.files import new_file, open_input, open_output, shared_folder
from marquee.llm.inputs import saved, shuffle_width

FRAME = 1 << 20
LEAST_SHARED = 100
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
RECORD_DATE = "2000-01-01T00:00:00Z"


def warc_record(page_id: int, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One WARC/1.1 record; a revisit names the record that holds its payload and repeats none of it."""
    revisit = refers_to is not None
    head = [("WARC-Type", "revisit" if revisit else "response"),
            ("WARC-Record-ID", f"<urn:page:{page_id}>"), ("WARC-Date", RECORD_DATE),
            ("WARC-Target-URI", " ".join((url or "").split())),
            ("WARC-Payload-Digest", f"sha256:{digest}"), ("X-Payload-Length", len(payload))]
    if revisit:
        head += [("WARC-Refers-To", f"<urn:page:{refers_to}>"),
                 ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")]
    body = b"" if revisit else payload
    head.append(("Content-Length", len(body)))
    lines = "".join(f"{name}: {value}\r\n" for name, value in head)
    return f"WARC/1.1\r\n{lines}\r\n".encode() + body + b"\r\n\r\n"


def parse_record(data: bytes, at: int) -> tuple[dict[str, str], bytes, int]:
    """Headers and body of the record at an offset, and where the next one starts."""
    end = data.index(b"\r\n\r\n", at)
    version, *lines = data[at:end].decode().split("\r\n")
    if version != "WARC/1.1":
        raise ValueError(f"no WARC record at offset {at}")
    head = dict(line.split(": ", 1) for line in lines)
    body = end + 4
    stop = body + int(head["Content-Length"])
    return head, data[body:stop], stop + 4


class BundleWriter:
    """Appends records to frames of about ``frame_size`` bytes; close() writes the seek table."""

    def __init__(self, out, frame_size: int = FRAME):
        self.out, self.frame_size = out, frame_size
        self.packer = zstandard.ZstdCompressor(level=3)
        self.held, self.n_held = [], 0
        self.frames: list[tuple[int, int]] = []

    def add(self, record: bytes) -> tuple[int, int]:
        """Returns the record's frame and its offset in the decompressed frame."""
        if self.n_held and self.n_held + len(record) > self.frame_size:
            self._close_frame()
        place = len(self.frames), self.n_held
        self.held.append(record)
        self.n_held += len(record)
        return place

    def _close_frame(self) -> None:
        if self.held:
            packed = self.packer.compress(b"".join(self.held))
            self.out.write(packed)
            self.frames.append((len(packed), self.n_held))
            self.held, self.n_held = [], 0

    def close(self) -> None:
        self._close_frame()
        table = b"".join(struct.pack("<II", *sizes) for sizes in self.frames)
        footer = struct.pack("<IBI", len(self.frames), 0, SEEKABLE)
        self.out.write(struct.pack("<II", SKIPPABLE, len(table) + len(footer)) + table + footer)


class BundleReader:
    """Reads single frames of a bundle through its seek table."""

    def __init__(self, source):
        self.source = source
        size = source.size()
        count, _, magic = struct.unpack("<IBI", source.read_at(9, size - 9))
        if magic != SEEKABLE:
            raise ValueError("no seek table at the end of the file")
        table = source.read_at(8 * count, size - 9 - 8 * count)
        self.starts = [0]
        for packed, _ in struct.iter_unpack("<II", table):
            self.starts.append(self.starts[-1] + packed)

    def frame(self, number: int) -> bytes:
        begin, end = self.starts[number:number + 2]
        return zstandard.ZstdDecompressor().decompress(self.source.read_at(end - begin, begin))

    def record(self, frame: int, offset: int) -> tuple[dict[str, str], bytes]:
        return parse_record(self.frame(frame), offset)[:2]


def write_archives(pages: DataFrame) -> DataFrame:
    """Write one WARC record per page; returns each record's place.

    ``pages`` needs page_id, url and html; a null html is an empty payload.  Of
    pages with equal payloads of at least 100 bytes the one with the smallest
    page_id keeps the payload and the others become revisits of it.  The result
    has page_id, file, frame and offset.  Bundles that a failed attempt left are
    not in it.  Rows that repeat a page_id with the same payload each keep a
    record.  An empty table gives no bundles.
    """
    folder = shared_folder(pages.sparkSession, "archives")
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    rows = rows.withColumn("digest", F.sha2("html", 256))
    first = (rows.where(F.octet_length("html") >= LEAST_SHARED).select("digest", "page_id")
             .groupBy("digest").agg(F.min("page_id").alias("first_id"), F.count("*").alias("n"))
             .where("n > 1").select(F.col("digest").alias("shared"), "first_id"))
    rows = (rows.join(first, F.col("digest") == F.col("shared"), "left")
            .select("page_id", "url", "html", "digest",
                    F.when(F.col("page_id") != F.col("first_id"), F.col("first_id")).alias("refers_to")))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = (b for b in batches if b.num_rows)
        batch = next(batches, None)
        if batch is None:
            return
        name = new_file(folder, ".warc.zst")
        with open_output(name) as out:
            bundle = BundleWriter(out)
            while batch is not None:
                ids, urls, _, digests, refers = (c.to_pylist() for c in batch.columns)
                places = [bundle.add(warc_record(page, url, html.as_py().encode(), digest, refer))
                          for page, url, html, digest, refer
                          in zip(ids, urls, batch.column(2), digests, refers)]
                frames, offsets = zip(*places)
                yield pa.RecordBatch.from_pydict({
                    "page_id": batch.column(0), "file": [name] * len(ids), "frame": frames,
                    "offset": offsets})
                batch = next(batches, None)
            bundle.close()

    return saved(rows.mapInArrow(write, "page_id long, file string, frame long, offset long"),
                 "archive-index")


def read_archives(places: DataFrame) -> DataFrame:
    """Read every record back through the seek tables.

    Returns page_id, payload_bytes, payload_digest, record_type, refers_to and
    the payload that the record itself stores.  Fails if a stored payload does
    not have its digest.
    """
    # a fixed width, since a small list of places leads to large frames
    spread = places.repartition(shuffle_width(places.sparkSession), "file", "frame")
    spots = spread.groupBy("file", "frame").agg(F.sort_array(F.collect_list("offset")).alias("offsets"))

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for name, group in frame.groupby("file"):
                with open_input(name) as source:
                    bundle = BundleReader(source)
                    for number, offsets in zip(group["frame"], group["offsets"]):
                        data = bundle.frame(number)
                        yield pd.DataFrame([_row(*parse_record(data, at)[:2]) for at in offsets],
                                           columns=["page_id", "payload_bytes", "payload_digest",
                                                    "record_type", "refers_to", "payload"])

    found = spots.mapInPandas(read, "page_id long, payload_bytes long, payload_digest string, "
                                    "record_type string, refers_to long, payload binary")
    stored = F.sha2("payload", 256)
    wrong = (F.col("record_type") == "response") & (stored != F.col("payload_digest"))
    return found.withColumn("payload_digest", F.when(
        wrong, F.raise_error(F.concat(F.lit("damaged payload of page "), "page_id")))
        .otherwise(F.col("payload_digest")))


def _row(head: dict[str, str], body: bytes) -> tuple:
    number = lambda name: int(head[name].rpartition(":")[2].rstrip(">"))
    return (number("WARC-Record-ID"), int(head["X-Payload-Length"]),
            head["WARC-Payload-Digest"].removeprefix("sha256:"), head["WARC-Type"],
            number("WARC-Refers-To") if "WARC-Refers-To" in head else None, body)
