"""WARC archives in seekable Zstandard bundles.

Records are grouped into independent Zstandard frames, and every file ends with
the seek table of the Zstandard seekable format, so one record can be read by
decompressing one frame.  An index maps record identifiers to file, frame and
offset within the frame.  A task begins a new bundle whenever one has reached
its size, so bundles stay small enough to read whole, however much a task holds.

Spark's text writer writes the files, one bundle each, so they commit like any
other output and may lie on any file system Spark reaches.  It ends each file with
a separator.  The separator used here is the character whose UTF-8 bytes are the
last three bytes of the seek table's magic number, so it completes the table.

Records with equal payloads of at least ``MIN_SHARED`` bytes are stored once, by
the smallest key; the others are revisit records that refer to it.

Defined cases: a null payload is empty; a null address is left out of the header;
of repeated keys each row gives a record.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from resultlake.session import fresh_path, ship_package, stage
from resultlake.sources.files import open_store

MIN_SHARED = 100
# Uncompressed bytes after which a frame is closed.
FRAME_BYTES = 1 << 20
# Compressed bytes after which a bundle is closed.
BUNDLE_BYTES = 32 << 20
SEPARATOR = "꒏"
SKIPPABLE = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

INDEX = "record_id string, bundle string, frame int, frame_at long, offset int, length int"
RECORD = f"{INDEX}, record_type string, payload_bytes long, payload_digest string, refers_to string, target_uri string, payload binary"


def record_bytes(record_id: str, record_type: str, uri: str | None, digest: str, length: int, refers_to: str | None, payload: bytes) -> bytes:
    """One WARC 1.1 record whose block is an HTTP response; a revisit keeps only the response's header."""
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % length + payload
    fields = [("WARC-Type", record_type), ("WARC-Record-ID", f"<{record_id}>"), ("WARC-Date", "1970-01-01T00:00:00Z")]
    if uri is not None:
        fields.append(("WARC-Target-URI", "".join(uri.split())))
    fields.append(("WARC-Payload-Digest", f"sha256:{digest}"))
    if refers_to is not None:
        fields += [("WARC-Refers-To", f"<{refers_to}>"), ("WARC-Profile", REVISIT_PROFILE)]
    fields += [("Content-Type", "application/http;msgtype=response"), ("Content-Length", str(len(block)))]
    return "".join(["WARC/1.1\r\n", *(f"{k}: {v}\r\n" for k, v in fields), "\r\n"]).encode() + block + b"\r\n\r\n"


def split_records(frame: bytes) -> Iterator[tuple[int, int, dict[str, str], bytes]]:
    """(offset, length, header fields, payload) of each record of a decompressed frame."""
    at = 0
    while at < len(frame):
        body = frame.index(b"\r\n\r\n", at) + 4
        fields = dict(line.split(": ", 1) for line in frame[at:body].decode().split("\r\n")[1:] if line)
        end = body + int(fields["Content-Length"])
        http = frame.index(b"\r\n\r\n", body) + 4
        fields["payload-length"] = frame[body:http].rsplit(b"Content-Length: ", 1)[1].split(b"\r\n", 1)[0].decode()
        yield at, end + 4 - at, fields, frame[http:end]
        at = end + 4


def seek_table(bundle: bytes) -> list[tuple[int, int, int]]:
    """(position, compressed size, size) of each data frame of a bundle, from the table at its end."""
    count, _, magic = struct.unpack("<IBI", bundle[-9:])
    if magic != SEEKABLE_MAGIC:
        raise ValueError("the bundle has no seek table")
    entries = struct.iter_unpack("<II", bundle[-9 - 8 * count : -9])
    frames, at = [], 0
    for stored, size in entries:
        if size:
            frames.append((at, stored, size))
        at += stored
    return frames


def _frames(records: Iterator[bytes], frame_bytes: int) -> Iterator[tuple[bytes, int]]:
    """Compressed frames of whole records, each with its size before compression."""
    import zstandard

    compress = zstandard.ZstdCompressor(level=3).compress
    parts, held = [], 0
    for record in records:
        parts.append(record)
        held += len(record)
        if held >= frame_bytes:
            yield compress(b"".join(parts)), held
            parts, held = [], 0
    if parts:
        yield compress(b"".join(parts)), held


def _bundles(frames: Iterator[tuple[bytes, int]], bundle_bytes: int) -> Iterator[bytes]:
    """Frames followed by their seek table, lacking the separator that the writer adds."""

    def closed(parts: list[tuple[bytes, int]]) -> bytes:
        table = b"".join(struct.pack("<II", len(frame), size) for frame, size in parts) + struct.pack("<IBI", len(parts), 0, SEEKABLE_MAGIC)
        whole = [*(frame for frame, _ in parts), struct.pack("<II", SKIPPABLE, len(table)), table[: -len(SEPARATOR.encode())]]
        return b"".join(whole)

    parts, held = [], 0
    for frame, size in frames:
        parts.append((frame, size))
        held += len(frame)
        if held >= bundle_bytes:
            yield closed(parts)
            parts, held = [], 0
    if parts:
        yield closed(parts)


def write_bundles(
    pages: DataFrame, path: str, payload: str = "html", key: str = "page_id", uri: str = "url",
    frame_bytes: int = FRAME_BYTES, bundle_bytes: int = BUNDLE_BYTES,
) -> None:
    """Write a record per row of ``pages`` to bundles in the new folder ``path``."""
    ship_package()
    body = F.coalesce(F.col(payload).cast("binary"), F.lit(b""))
    rows = pages.select(F.col(key).cast("string").alias("id"), F.col(key).alias("key"), F.col(uri).alias("uri"), body.alias("payload"))
    described = rows.withColumns({"digest": F.sha2("payload", 256), "length": F.octet_length("payload").cast("long")})
    # Only identifiers and digests meet by digest; the payloads move once at most, spread evenly by key.
    brief = stage(described.select("key", "digest", "length"), "payload-digests")
    shared = brief.where(F.col("length") >= MIN_SHARED).groupBy("digest").agg(F.min("key").alias("first"), F.count("*").alias("n")).where("n > 1")
    revisits = brief.join(shared, "digest").where("key > first").select("key", "digest", F.col("first").cast("string").alias("first")).distinct()

    def bundle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def records() -> Iterator[bytes]:
            for batch in batches:
                for r in batch.itertuples(index=False):
                    first = None if pd.isna(r.first) else f"urn:record:{r.first}"
                    kind = "revisit" if first else "response"
                    yield record_bytes(f"urn:record:{r.id}", kind, r.uri, r.digest, r.length, first, b"" if first else r.payload)

        for content in _bundles(_frames(records(), frame_bytes), bundle_bytes):
            yield pd.DataFrame({"bundle": [content]})

    marked = described.join(revisits, ["key", "digest"], "left").select("id", "uri", "digest", "length", "first", "payload")
    bundles = marked.mapInPandas(bundle, "bundle binary").select(F.col("bundle").cast("string"))
    bundles.write.option("lineSep", SEPARATOR).option("maxRecordsPerFile", 1).text(path)


def read_bundles(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """Every record of the bundles under ``path`` with its place; payload size and digest are taken from the stored payload."""
    ship_package()

    def records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import hashlib

        import zstandard

        expand = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            for name, content in zip(batch["path"], batch["content"]):
                for number, (start, stored, size) in enumerate(seek_table(content)):
                    rows = []
                    for at, length, fields, payload in split_records(expand(content[start : start + stored], max_output_size=size)):
                        revisit = fields["WARC-Type"] == "revisit"
                        rows.append((
                            fields["WARC-Record-ID"][1:-1], name, number, start, at, length, fields["WARC-Type"],
                            int(fields["payload-length"]) if revisit else len(payload),
                            fields["WARC-Payload-Digest"].removeprefix("sha256:") if revisit else hashlib.sha256(payload).hexdigest(),
                            fields["WARC-Refers-To"][1:-1] if revisit else None,
                            fields.get("WARC-Target-URI"),
                            payload if with_payload else None,
                        ))
                    yield pd.DataFrame(rows, columns=[c.split()[0] for c in RECORD.split(", ")])

    return spark.read.format("binaryFile").load(path).where("length > 0").select("path", "content").mapInPandas(records, RECORD)


def fetch_records(places: DataFrame) -> DataFrame:
    """``(record_id, record)`` for rows of an index (the INDEX columns).

    Tasks open the bundles at the frames that hold the records and read nothing else of them, on any file system that pyarrow reaches.
    """
    ship_package()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import zstandard

        for batch in batches:
            for (bundle, frame_at), rows in batch.groupby(["bundle", "frame_at"]):
                store, name = open_store(bundle)
                with store.open_input_file(name) as file:
                    file.seek(frame_at)
                    frame = zstandard.ZstdDecompressor().stream_reader(file).read(int((rows["offset"] + rows["length"]).max()))
                yield pd.DataFrame({"record_id": rows["record_id"], "record": [frame[at : at + n] for at, n in zip(rows["offset"], rows["length"])]})

    wanted = places.select("record_id", "bundle", "frame_at", "offset", "length").repartition("bundle", "frame_at")
    return wanted.mapInPandas(cut, "record_id string, record binary")


def page_archive(spark: SparkSession, input_dir: str) -> DataFrame:
    """Archive every page, read the archives back and describe each record."""
    path = fresh_path(spark, "archive")
    write_bundles(spark.read.parquet(f"{input_dir}/pages.parquet"), path)
    number = lambda c: F.regexp_extract(c, r"(-?\d+)$", 1).cast("long")
    return read_bundles(spark, path, with_payload=False).select(
        number("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.when(F.col("refers_to").isNotNull(), number("refers_to")).alias("refers_to"),
        *("bundle", "frame", "frame_at", "offset", "length"),
    )
