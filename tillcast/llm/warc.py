"""WARC utilities: write pages, convert whole-file gzip archives to a seekable format, and read records by offset.

Executors open archives through PyArrow, so they must be on shared storage that PyArrow supports:
a mounted directory, HDFS, S3 or Google Cloud Storage.
"""

import gzip
import json
import posixpath
import uuid
import zlib
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from datetime import UTC, datetime
from itertools import groupby
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
import xxhash
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.llm.arrays import SLICE_BYTES, balanced_ranges
from tillcast.llm.scratch import ScratchStorage, materialize_result
from tillcast.operators.skew import find_hot_keys, salted_join
from tillcast.sources.files import to_uri
from tillcast.sources.tables import raise_on_missing_columns
from tillcast.sources.workspace import eager_shuffle_cleanup

INDEX_SUFFIX = ".index.jsonl"
INDEX_SCHEMA = "archive string, offset bigint, length bigint, record_bytes bigint, record_id string, type string, url string"

_NEWLINE = "\r\n"
_BLANK_LINE = b"\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_PREFIX = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
)
_GZIP_WBITS = 31
_CHUNK_BYTES = 1 << 20
_BYTES_PER_READER = 32 << 20


def write_pages(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 100,
    records_per_file: int = 50_000,
) -> None:
    """Write one WARC record per ``page_id``, ``url`` and ``html`` row to a new directory, as whole-file gzip.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest ID becomes a response
    record and the rest become revisit records that refer to it and have no payload. Null IDs sort last, and
    rows tied for the smallest ID all become responses. Null HTML is written as an empty string, a null URL as
    ``about:blank``, and spaces, tabs and line breaks in URLs are percent-encoded. Other columns are ignored.
    Empty input produces an archive with no records.
    """
    raise_on_missing_columns({"pages": {"page_id", "url", "html"} - set(pages.columns)})
    html = F.coalesce(F.col("html").cast("string"), F.lit(""))
    df = pages.select(
        F.col("page_id").cast("long"), F.col("url").cast("string"), html.alias("html")
    )
    df = df.withColumn("digest", F.sha2("html", 256))
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    with ScratchStorage() as scratch, eager_shuffle_cleanup(pages.sparkSession):
        digest_stats = df.groupBy("digest").agg(
            F.min("page_id").alias("first_id"), F.count("*").alias("count")
        )
        digest_stats = scratch.store(digest_stats.filter(F.col("count") > 1))
        df = salted_join(
            df,
            digest_stats,
            ["digest"],
            "left",
            find_hot_keys(digest_stats, ["digest"]),
        )
        is_revisit_candidate = ~F.col("page_id").eqNullSafe(F.col("first_id")) & (
            F.octet_length("html") >= min_revisit_bytes
        )
        records = df.select(
            _build_record(F.when(is_revisit_candidate, F.col("first_id")), warc_date)
        )
        writer = records.write.option("maxRecordsPerFile", records_per_file)
        writer.text(output_dir, compression="gzip", lineSep=_BLANK_LINE.decode())


def normalize_archives(
    spark: SparkSession, source: str, output_dir: str, compression_level: int = 6
) -> DataFrame:
    """Rewrite gzipped archives with one gzip member per record, and write a sidecar offset index for each.

    ``source`` is a file, directory or glob pattern. Gzip is not splittable, so each file is handled by one task,
    which decompresses it in a single pass of 1 MiB chunks. Files are renamed to their final paths only when
    complete, the index last, and retries write identical bytes. A corrupt archive fails the job with an error
    that names the file, and leaves no partial output.

    Returns ``source``, ``archive``, ``n_records`` and ``n_bytes`` for each file.
    """
    output_uri = to_uri(spark, output_dir)

    def normalize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch["source"].to_pylist():
                yield pa.RecordBatch.from_pylist(
                    [_normalize_file(path, output_uri, compression_level)]
                )

    paths = (
        spark.read.format("binaryFile")
        .load(source)
        .select(F.col("_metadata.file_path").alias("source"))
    )
    return materialize_result(
        paths.mapInArrow(
            normalize_partition,
            "source string, archive string, n_records bigint, n_bytes bigint",
        )
    )


def read_index(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read all index entries from a directory of normalized archives."""
    return (
        spark.read.schema(INDEX_SCHEMA)
        .options(pathGlobFilter=f"*{INDEX_SUFFIX}", mode="FAILFAST")
        .json(archive_dir)
    )


def read_records(index: DataFrame, archive_dir: str) -> DataFrame:
    """Read the records for any subset of index entries in parallel.

    Returns ``archive``, ``offset``, ``headers`` (with lowercase names) and ``payload``, which is the record's
    content block with any HTTP header removed.
    """
    spark = index.sparkSession
    base_uri = to_uri(spark, archive_dir)

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in balanced_ranges(
                batch["record_bytes"].to_numpy(), SLICE_BYTES
            ):
                entries = batch[start:end]
                headers, payloads = zip(*_fetch_records(base_uri, entries.to_pylist()))
                yield pa.record_batch(
                    {
                        "archive": entries["archive"],
                        "offset": entries["offset"],
                        "headers": pa.array(headers, pa.map_(pa.string(), pa.string())),
                        "payload": pa.array(payloads, pa.binary()),
                    }
                )

    index_entries = index.select("archive", "offset", "length", "record_bytes")
    total_bytes = index_entries.agg(F.sum("length")).first()[0] or 0
    num_partitions = max(
        spark.sparkContext.defaultParallelism, total_bytes // _BYTES_PER_READER
    )
    sorted_entries = index_entries.repartitionByRange(
        num_partitions, "archive", "offset"
    ).sortWithinPartitions("archive", "offset")
    return sorted_entries.mapInArrow(
        fetch_partition,
        "archive string, offset bigint, headers map<string, string>, payload binary",
    )


def read_pages(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read pages written by :func:`write_pages` from their normalized archives.

    Returns ``page_id``, ``url``, ``record_type``, ``refers_to`` (the original page ID for a revisit),
    ``stated_digest`` and ``payload``, which is empty for a revisit.
    """
    headers = F.col("headers")

    def extract_page_id(header_name: str) -> Column:
        return F.regexp_extract(
            headers[header_name], r"^<urn:page:(-?[0-9]+):", 1
        ).try_cast("long")

    return read_records(read_index(spark, archive_dir), archive_dir).select(
        extract_page_id("warc-record-id").alias("page_id"),
        headers["warc-target-uri"].alias("url"),
        headers["warc-type"].alias("record_type"),
        extract_page_id("warc-refers-to").alias("refers_to"),
        F.substring_index(headers["warc-payload-digest"], ":", -1).alias(
            "stated_digest"
        ),
        "payload",
    )


def _build_record(original_id: Column, warc_date: str) -> Column:
    """Build a WARC record without its trailing blank line: a revisit if ``original_id`` is set, else a response."""

    def format_header(name: str, value: Column) -> Column:
        return F.concat(F.lit(f"{name}: "), value.cast("string"))

    def format_record_id(page_id: Column) -> Column:
        return F.format_string("<urn:page:%s:%s>", page_id, F.col("digest"))

    url = F.coalesce("url", F.lit("about:blank"))
    for character in " \t\r\n":
        url = F.replace(url, F.lit(character), F.lit(quote(character)))
    is_revisit = original_id.isNotNull()
    http_header = F.concat(
        F.lit(_HTTP_HEADER_PREFIX),
        F.octet_length("html").cast("string"),
        F.lit(2 * _NEWLINE),
    )
    block = F.when(is_revisit, http_header).otherwise(F.concat(http_header, "html"))
    return F.concat_ws(
        _NEWLINE,
        F.lit("WARC/1.1"),
        format_header("WARC-Type", F.when(is_revisit, "revisit").otherwise("response")),
        format_header("WARC-Record-ID", format_record_id(F.col("page_id"))),
        format_header("WARC-Date", F.lit(warc_date)),
        format_header("WARC-Target-URI", url),
        format_header("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        format_header("WARC-Profile", F.when(is_revisit, _REVISIT_PROFILE)),
        format_header(
            "WARC-Refers-To", F.when(is_revisit, format_record_id(original_id))
        ),
        format_header("Content-Type", F.lit("application/http; msgtype=response")),
        format_header("Content-Length", F.octet_length(block)),
        F.lit(""),
        block,
    )


def _open_uri(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(uri, safe="%/:@?&=+"))


def _normalize_file(
    source: str, output_uri: str, compression_level: int
) -> dict[str, str | int]:
    source_file_system, source_path = _open_uri(source)
    file_system, parent = _open_uri(output_uri)
    file_system.create_dir(parent)
    # Hash the source path to avoid collisions between same-named files from different directories.
    name = f"{posixpath.basename(source_path).split('.')[0]}-{xxhash.xxh3_64_hexdigest(source.encode())}.warc.gz"
    n_records = 0
    with (
        source_file_system.open_input_stream(
            source_path, compression=None, buffer_size=_CHUNK_BYTES
        ) as raw_stream,
        gzip.GzipFile(fileobj=raw_stream, mode="rb") as stream,
        _open_atomic_output(file_system, parent, name + INDEX_SUFFIX) as index,
        _open_atomic_output(file_system, parent, name) as archive,
    ):
        try:
            while raw_header := _read_header(stream):
                entry = {"archive": name} | _copy_record(
                    raw_header, stream, archive, compression_level
                )
                index.write(f"{json.dumps(entry)}\n".encode())
                n_records += 1
        except (EOFError, ValueError, gzip.BadGzipFile, zlib.error) as error:
            raise ValueError(
                f"{source} is broken after {n_records} records: {error}"
            ) from error
        n_bytes = archive.tell()
    return {
        "source": source,
        "archive": name,
        "n_records": n_records,
        "n_bytes": n_bytes,
    }


@contextmanager
def _open_atomic_output(
    file_system: FileSystem, parent: str, name: str
) -> Iterator[pa.NativeFile]:
    """Open a hidden temporary file that is renamed to ``name`` on success and deleted on failure."""
    temp_path = f"{parent}/.attempt-{uuid.uuid4().hex}"
    try:
        with file_system.open_output_stream(
            temp_path, buffer_size=_CHUNK_BYTES
        ) as output:
            yield output
        file_system.move(temp_path, f"{parent}/{name}")
    except Exception:
        with suppress(OSError):
            file_system.delete_file(temp_path)
        raise


def _read_header(stream: BinaryIO) -> bytes:
    """Read the next record header, including its terminating blank line. Return empty bytes at EOF."""
    while (line := stream.readline(_CHUNK_BYTES)) in (b"\r\n", b"\n"):
        pass
    if line and not line.startswith(b"WARC/"):
        raise ValueError("no record begins where one should")
    raw_header = bytearray(line)
    while line and not raw_header.endswith(_BLANK_LINE):
        if raw_header.endswith(b"\n\n"):
            raise ValueError("a header ends in a bare line feed")
        raw_header += (line := stream.readline(_CHUNK_BYTES))
        if not line:
            raise ValueError("a header is cut short")
    return bytes(raw_header)


def _parse_headers(raw_header: bytes) -> dict[str, str]:
    unfolded = (
        raw_header.decode(errors="replace")
        .replace(f"{_NEWLINE} ", " ")
        .replace(f"{_NEWLINE}\t", " ")
    )
    fields = (line.partition(":") for line in unfolded.split(_NEWLINE)[1:] if line)
    return {name.lower(): value.strip(" \t") for name, _, value in fields}


def _copy_record(
    raw_header: bytes, stream: BinaryIO, archive: pa.NativeFile, compression_level: int
) -> dict[str, str | int | None]:
    """Write the record whose header was just read as a single gzip member, and return its index entry."""
    headers = _parse_headers(raw_header)
    if not headers.get("content-length", "").isdecimal():
        raise ValueError("a record does not state its length")
    remaining = block_bytes = int(headers["content-length"])
    offset = archive.tell()
    compressor = zlib.compressobj(compression_level, wbits=_GZIP_WBITS)
    archive.write(compressor.compress(raw_header))
    while remaining:
        chunk = stream.read(min(remaining, _CHUNK_BYTES))
        if not chunk:
            raise ValueError("a record is shorter than it states")
        archive.write(compressor.compress(chunk))
        remaining -= len(chunk)
    archive.write(compressor.compress(_BLANK_LINE) + compressor.flush())
    return {
        "offset": offset,
        "length": archive.tell() - offset,
        "record_bytes": len(raw_header) + block_bytes + len(_BLANK_LINE),
        "record_id": headers.get("warc-record-id"),
        "type": headers.get("warc-type"),
        "url": headers.get("warc-target-uri"),
    }


def _fetch_records(
    base_uri: str, entries: list[dict]
) -> Iterator[tuple[list[tuple[str, str]], bytes]]:
    file_system, parent = _open_uri(base_uri)
    for name, group in groupby(entries, lambda entry: entry["archive"]):
        with file_system.open_input_file(f"{parent}/{name}") as archive:
            for entry in group:
                record = zlib.decompress(
                    archive.read_at(entry["length"], entry["offset"]), _GZIP_WBITS
                )
                raw_header, _, block = record.removesuffix(_BLANK_LINE).partition(
                    _BLANK_LINE
                )
                headers = _parse_headers(raw_header)
                is_http = headers.get("content-type", "").startswith("application/http")
                yield list(headers.items()), (
                    block.partition(_BLANK_LINE)[2] if is_http else block
                )
