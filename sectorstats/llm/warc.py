"""Read and write web archives as seekable Zstandard bundles of WARC 1.1 records.

An archive is a directory with ``bundles/*.warc.zst`` and a Parquet table, ``index``. A bundle is a sequence of
independently compressed frames of records, followed by a seek table of frame sizes. The seek table is stored in a
skippable frame, so any Zstandard tool can still decompress the whole file. The index maps each record id to its bundle,
frame and offset within the frame, so reading one record decompresses only one frame.

Tasks read and write bundles directly through PyArrow, on a shared filesystem, HDFS, S3 or GCS.
"""

import base64
import hashlib
import itertools
import re
import struct
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from operator import itemgetter
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from sectorstats.skew import split_by_bloom_filter, with_group_aggregates
from sectorstats.storage import Folder, work_folder

RESPONSE, REVISIT = "response", "revisit"

_DOUBLE_CRLF = b"\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PLACEHOLDER_URI = "urn:x-page:no-url"
_INVALID_URI_CHAR_PATTERN = re.compile(r"[\x00-\x20\x7f]")

# Magic numbers and struct layouts of the Zstandard seekable format.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_HEADER, _ENTRY, _FOOTER = "<II", "<II", "<IBI"
_ENTRY_BYTES = struct.calcsize(_ENTRY)
_FOOTER_BYTES = struct.calcsize(_FOOTER)

_INDEX_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "page_id": pa.int64(),
        "bundle": pa.string(),
        "frame": pa.int32(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
_RECORDS_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "refers_to": pa.int64(),
        "refers_to_record": pa.string(),
    }
)
_ROWS_PER_BATCH = 256

# Assign adjacent frames to the same task so that it opens their bundle only once.
_FRAMES_PER_READ = 16


@dataclass(frozen=True)
class BundleConfig:
    """Uncompressed size thresholds. Smaller frames make single-record reads cheaper; larger ones compress better.

    Payloads smaller than ``min_revisit_bytes`` are always stored in full, since a revisit record has its own overhead.
    """

    frame_bytes: int = 256 * 2**10
    bundle_bytes: int = 256 * 2**20
    min_revisit_bytes: int = 0


# Records


def _payload_digest(payload: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _target_uri(url: str | None) -> str:
    return (
        _PLACEHOLDER_URI
        if url is None
        else _INVALID_URI_CHAR_PATTERN.sub(lambda match: quote(match[0]), url)
    )


def _record_id(page: dict, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page["page_id"]} {_target_uri(page["url"])} {digest}').urn}>"


def _format_headers(start_line: str, fields: dict) -> bytes:
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return "\r\n".join([start_line, *lines]).encode() + _DOUBLE_CRLF


def _split_headers(message: bytes) -> tuple[dict[str, str], bytes]:
    headers, _, body = message.partition(_DOUBLE_CRLF)
    return (
        dict(line.split(": ", 1) for line in headers.decode().split("\r\n")[1:]),
        body,
    )


def format_record(
    page: dict, payload: bytes, original: dict | None, captured_at: str
) -> tuple[str, bytes]:
    """Return the id and serialized WARC record for a page: a revisit of ``original`` if given, otherwise a response.

    A page is a dict with ``page_id`` and ``url``. Record ids are derived deterministically from these and the payload,
    so a revisit can reference a response written by another task.
    """
    digest = _payload_digest(payload)
    http_headers = _format_headers(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)},
    )
    block = http_headers if original else http_headers + payload
    fields = {
        "WARC-Type": REVISIT if original else RESPONSE,
        "WARC-Record-ID": _record_id(page, digest),
        "WARC-Date": captured_at,
        "WARC-Target-URI": _target_uri(page["url"]),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": digest,
    }
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original, digest),
            "WARC-Refers-To-Date": captured_at,
            "WARC-Refers-To-Target-URI": _target_uri(original["url"]),
            "WARC-Refers-To-Page-ID": original["page_id"],
        }
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return (
        fields["WARC-Record-ID"],
        _format_headers("WARC/1.1", fields) + block + _DOUBLE_CRLF,
    )


def parse_record(record: bytes) -> dict:
    """Parse a record written by ``format_record``. Raise ``ValueError`` if a response has a payload digest mismatch."""
    fields, body = _split_headers(record)
    http_fields, payload = _split_headers(body[: int(fields["Content-Length"])])
    is_response = fields["WARC-Type"] == RESPONSE
    if is_response and _payload_digest(payload) != fields["WARC-Payload-Digest"]:
        raise ValueError(
            f"the payload of {fields['WARC-Record-ID']} doesn't match its digest"
        )
    page_id, refers_to = (
        fields.get(name) and int(fields[name])
        for name in ("WARC-Page-ID", "WARC-Refers-To-Page-ID")
    )
    return {
        "record_id": fields["WARC-Record-ID"],
        "page_id": page_id,
        "url": (
            None
            if fields["WARC-Target-URI"] == _PLACEHOLDER_URI
            else fields["WARC-Target-URI"]
        ),
        "record_type": fields["WARC-Type"],
        "payload": payload if is_response else None,
        "payload_bytes": (
            len(payload) if is_response else int(http_fields["Content-Length"])
        ),
        "payload_digest": fields["WARC-Payload-Digest"],
        "refers_to": refers_to,
        "refers_to_record": fields.get("WARC-Refers-To"),
    }


# Bundles


class SeekableWriter:
    """Buffers records into frames of at least ``frame_bytes``. A record never spans two frames."""

    def __init__(self, sink: BinaryIO, frame_bytes: int):
        self._sink = sink
        self._frame_bytes = frame_bytes
        self._compressor = zstandard.ZstdCompressor(write_checksum=True)
        self._pending = bytearray()
        self._entries: list[bytes] = []

    def add(self, record: bytes) -> tuple[int, int]:
        """Append a record and return its frame index and its offset in the decompressed frame."""
        location = len(self._entries), len(self._pending)
        self._pending += record
        if len(self._pending) >= self._frame_bytes:
            self._end_frame()
        return location

    def _end_frame(self) -> None:
        frame = self._compressor.compress(self._pending)
        self._sink.write(frame)
        self._entries.append(struct.pack(_ENTRY, len(frame), len(self._pending)))
        self._pending.clear()

    def finish(self) -> None:
        """Write the last frame and the seek table."""
        if self._pending:
            self._end_frame()
        seek_table = b"".join(self._entries) + struct.pack(
            _FOOTER, len(self._entries), 0, _SEEKABLE_MAGIC
        )
        self._sink.write(
            struct.pack(_HEADER, _SKIPPABLE_MAGIC, len(seek_table)) + seek_table
        )


class SeekableReader:
    """Reads individual frames from a file written by ``SeekableWriter``, using one range read per frame."""

    def __init__(self, source: pa.NativeFile):
        self._source = source
        self._decompressor = zstandard.ZstdDecompressor()
        footer_offset = source.size() - _FOOTER_BYTES
        footer = (
            source.read_at(_FOOTER_BYTES, footer_offset)
            if footer_offset >= 0
            else bytes(_FOOTER_BYTES)
        )
        n_frames, flags, magic = struct.unpack(_FOOTER, footer)
        if magic != _SEEKABLE_MAGIC or flags:
            raise ValueError("the file doesn't end in a plain seek table")
        seek_table = source.read_at(
            n_frames * _ENTRY_BYTES, footer_offset - n_frames * _ENTRY_BYTES
        )
        self._starts = list(
            itertools.accumulate(
                (size for size, _ in struct.iter_unpack(_ENTRY, seek_table)), initial=0
            )
        )

    def frame(self, frame_index: int) -> bytes:
        """Return the decompressed frame, verifying its checksum."""
        start, end = self._starts[frame_index : frame_index + 2]
        return self._decompressor.decompress(self._source.read_at(end - start, start))


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Return the PyArrow filesystem and path for a Hadoop URI, mapping the ``s3a`` and ``s3n`` schemes to ``s3``."""
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_BATCH):
            yield from batch.slice(start, _ROWS_PER_BATCH).to_pylist()


def _write_bundle(
    rows: Iterator[dict], uri: str, config: BundleConfig, captured_at: str
) -> pa.RecordBatch:
    """Write rows until the bundle is full, and return their index entries.

    The bundle is written to a temporary file and renamed to a hash of its records once complete. A failed task
    therefore never publishes a partial bundle, and a retry with the same rows writes the same file.
    """
    fs, bundle_dir = _resolve_filesystem(uri)
    fs.create_dir(bundle_dir)
    temp_path = f"{bundle_dir}/.{uuid.uuid4().hex}.draft"
    entries = []
    size = 0
    bundle_hash = hashlib.sha256(f"{config} {captured_at}".encode())
    with fs.open_output_stream(temp_path) as sink:
        writer = SeekableWriter(sink, config.frame_bytes)
        for row in rows:
            record_id, record = format_record(
                row["page"], row["payload"], row["original"], captured_at
            )
            frame_index, offset = writer.add(record)
            location = {"frame": frame_index, "offset": offset, "length": len(record)}
            entries.append(
                {"record_id": record_id, "page_id": row["page"]["page_id"], **location}
            )
            bundle_hash.update(record_id.encode())
            size += len(record)
            if size >= config.bundle_bytes:
                break
        writer.finish()
    bundle_name = f"{bundle_hash.hexdigest()[:32]}.warc.zst"
    fs.move(temp_path, f"{bundle_dir}/{bundle_name}")
    for entry in entries:
        entry["bundle"] = bundle_name
    return pa.RecordBatch.from_pylist(entries, _INDEX_SCHEMA)


def _read_indexed_records(
    batches: Iterable[pa.RecordBatch], uri: str
) -> Iterator[pa.RecordBatch]:
    fs, bundle_dir = _resolve_filesystem(uri)
    for bundle_name, bundle_entries in itertools.groupby(
        _rows(batches), itemgetter("bundle")
    ):
        with fs.open_input_file(f"{bundle_dir}/{bundle_name}") as source:
            reader = SeekableReader(source)
            for frame_index, entries in itertools.groupby(
                bundle_entries, itemgetter("frame")
            ):
                frame = reader.frame(frame_index)
                records = [
                    parse_record(
                        frame[entry["offset"] : entry["offset"] + entry["length"]]
                    )
                    for entry in entries
                ]
                yield pa.RecordBatch.from_pylist(records, _RECORDS_SCHEMA)


# Archives


def _with_revisit_targets(captures: DataFrame, min_bytes: int) -> DataFrame:
    """Add an ``original`` column with the page whose response each row revisits, or null if there is none.

    Only digests are aggregated, and payloads are shuffled only for pages that are likely to be revisits.
    """
    digest = F.unhex(F.sha2("payload", 256)).alias("sha256")
    digests = captures.where(
        F.col("page.page_id").isNotNull() & (F.length("payload") >= min_bytes)
    ).select("page", digest)
    revisits = (
        with_group_aggregates(digests, ["sha256"], original=F.min("page"))
        .where(F.col("page") != F.col("original"))
        .distinct()
        .checkpoint()
    )
    candidates, responses = split_by_bloom_filter(captures, revisits, "page")
    resolved = (
        candidates.select("*", digest)
        .join(revisits, ["page", "sha256"], "left")
        .drop("sha256")
    )
    return resolved.unionByName(responses, allowMissingColumns=True)


def write_archive(
    pages: DataFrame,
    path: str,
    config: BundleConfig = BundleConfig(),
    captured_at: datetime | None = None,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> None:
    """Write a new archive with one record per row, timestamped ``captured_at`` (default: now).

    The payload is the UTF-8 encoded HTML. Identical payloads are deduplicated: the page with the smallest integer id
    (then URL) is stored as a response and the others as revisits. The archive is complete once its index is written;
    orphaned bundles from failed attempts are not indexed. Writing to an existing archive raises an error.

    Null HTML produces an empty payload, and a large page produces a large frame. Spaces and control characters in
    URLs are percent-encoded; a null URL is read back as null. A row with a null id is always stored as a response.
    Invalid UTF-8 bytes are preserved in payloads and become replacement characters in URLs. Duplicate rows produce
    identical records. Other columns are ignored; empty input produces an empty archive.
    """
    uri = Folder(pages.sparkSession, f"{path}/bundles").uri()
    warc_date = (
        f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    )

    def write_bundles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = _rows(batches)
        for first_row in rows:
            yield _write_bundle(
                itertools.chain([first_row], rows), uri, config, warc_date
            )

    url = F.make_valid_utf8(F.col(url_col).cast("string"))
    page = F.struct(F.col(id_col).cast("long").alias("page_id"), url.alias("url"))
    captures = pages.select(
        page.alias("page"),
        F.coalesce(html_col, F.lit("")).cast("binary").alias("payload"),
    )
    index = _with_revisit_targets(captures, config.min_revisit_bytes).mapInArrow(
        write_bundles, from_arrow_schema(_INDEX_SCHEMA)
    )
    index.write.parquet(f"{path}/index")


def read_archive(
    spark: SparkSession, path: str, record_ids: DataFrame | None = None
) -> DataFrame:
    """Read all records, or only those whose ``record_id`` is in ``record_ids``. Only the required frames are read.

    A revisit has its payload's size and digest; use ``refers_to_record`` to fetch the payload itself.
    """
    uri = Folder(spark, f"{path}/bundles").uri()
    entries = spark.read.parquet(f"{path}/index")
    if record_ids is not None:
        entries = entries.join(record_ids, "record_id", "left_semi")
    # Set the partition count explicitly: index entries are far smaller than their records, so size is a poor guide.
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (
        entries.select("bundle", "frame", "offset", "length")
        .repartition(n_partitions, "bundle", F.floor(F.col("frame") / _FRAMES_PER_READ))
        .sortWithinPartitions("bundle", "frame", "offset")
        .mapInArrow(
            lambda batches: _read_indexed_records(batches, uri),
            from_arrow_schema(_RECORDS_SCHEMA),
        )
    )


def warc_round_trip(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the pages to ``web_archive``, read the bundles back, and return each record's metadata.

    If ``output_dir`` is not set, the archive is written under ``spark.checkpoint.dir``.
    """
    archive_path = f"{output_dir or work_folder(spark, 'output')}/web_archive"
    write_archive(spark.read.parquet(f"{input_dir}/pages.parquet"), archive_path)
    unprefixed_digest = F.substring_index("payload_digest", ":", -1).alias(
        "payload_digest"
    )
    return read_archive(spark, archive_path).select(
        "page_id",
        "payload_bytes",
        unprefixed_digest,
        "record_type",
        "refers_to",
        "record_id",
    )
