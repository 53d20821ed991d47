"""Write pages to WARC archives and read archives into DataFrames. Executors stream the files directly.

Folders may be on a mounted file system or any store supported by ``pyarrow.fs`` (HDFS, S3, GCS, Azure). As
elsewhere in Spark, a path without a scheme resolves to the cluster's default file system.
"""

import io
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, lit, sha2

from sampletrail.llm import warc_format
from sampletrail.llm.batches import arrow_schema, configure_session, text_or_empty
from sampletrail.operators.materialize import broadcast_if_small, materialize_to_parquet
from sampletrail.sources.files import HadoopDirectory

MANIFEST_SCHEMA = "path string, records long, bytes long"
RECORD_SCHEMA = """
    path string, offset long, length long, problem string, record_type string, url string,
    page_id long, refers_to long, payload_digest string, payload_bytes long, payload binary,
    headers map<string, string>, http_headers map<string, string>
"""

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URI_CHARACTERS = "%/:?#[]@!$&'()*+,;="
_BUFFER_BYTES = 1 << 20
_BATCH_BYTES = 4 << 20
_BATCH_RECORDS = 4096


def write_archives(
    pages: DataFrame,
    folder: str,
    revisit_from_bytes: int | None = 0,
    captured_at: datetime | None = None,
    archive_bytes: int = 1 << 30,
    compression_level: int = 6,
) -> DataFrame:
    """Write one WARC record per ``(page_id, url, html)`` row to a new ``folder`` and return the manifest.

    Payloads of at least ``revisit_from_bytes`` are deduplicated: the page with the highest page_id is written as
    a response, and the others as revisit records that refer to it and have no payload. Pass None to disable
    deduplication. Output rolls over to a new archive once the current one reaches ``archive_bytes``.

    The payload is the UTF-8 encoded html, or empty if null. A null url is written as ``about:blank``, and characters
    not allowed in a URI are percent-encoded. In both columns, invalid UTF-8 bytes become U+FFFD. A page with a null
    id is never the target of a revisit. Duplicate rows produce duplicate records. Empty input produces no archives.

    Each task attempt writes its own files, and Spark commits a manifest listing only those from successful
    attempts. A lost executor can therefore leave an orphan file, but never a missing or duplicate record.
    """
    configure_session(pages.sparkSession)
    folder = HadoopDirectory(pages.sparkSession, folder).qualified()
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    schema = arrow_schema(MANIFEST_SCHEMA)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members = (
            _encode_page(page, warc_date, compression_level)
            for batch in batches
            for page in batch.to_pylist()
        )
        for first_member in members:
            yield pa.RecordBatch.from_pylist(
                [_write_archive(folder, chain([first_member], members), archive_bytes)],
                schema,
            )

    url = text_or_empty("url").alias("url")
    payload = text_or_empty("html").cast("binary").alias("payload")
    captures_df = _with_original_pages(
        pages.select(col("page_id").cast("long"), url, payload), revisit_from_bytes
    )
    captures_df.mapInArrow(write_partition, MANIFEST_SCHEMA).write.parquet(
        f"{folder}/manifest"
    )
    return read_manifest(pages.sparkSession, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``path``, ``records`` and ``bytes`` of each archive that ``write_archives`` wrote to ``folder``."""
    return spark.read.schema(MANIFEST_SCHEMA).parquet(f"{folder.rstrip('/')}/manifest")


def read_archives(archives: DataFrame, strict: bool = True) -> DataFrame:
    """Read the archives listed in ``archives.path``, returning one ``RECORD_SCHEMA`` row per record.

    ``archives`` is a manifest or any other DataFrame of paths. For a store that only Spark can access, pass
    ``binaryFile`` rows including ``content``. Rows with a null path are skipped, and empty files yield no records.

    ``offset`` and ``length`` locate the gzip member. For a revisit, ``payload_bytes`` and ``payload_digest``
    describe the referenced payload. Corruption (a bad checksum, length or digest, or a truncated file) raises an
    error if ``strict``. Otherwise it yields a row with ``problem`` set, and reading resumes at the next record.
    """
    spark = archives.sparkSession
    configure_session(spark)
    schema = arrow_schema(RECORD_SCHEMA)
    default_fs = HadoopDirectory(spark, "/").qualified().removesuffix("/")

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for archive in (archive for batch in batches for archive in batch.to_pylist()):
            with _open_archive(archive, default_fs) as stream:
                for record in warc_format.read_records(stream):
                    if record.problem and strict:
                        raise warc_format.CorruptRecordError(
                            f"{archive['path']} at {record.offset}: {record.problem}"
                        )
                    rows.append(_record_to_row(archive["path"], record))
                    buffered_bytes += len(record.payload or b"")
                    if buffered_bytes >= _BATCH_BYTES or len(rows) >= _BATCH_RECORDS:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    archives = archives.filter(col("path").isNotNull())
    if "content" in archives.columns:
        return archives.select("path", "content").mapInArrow(
            read_partition, RECORD_SCHEMA
        )
    # Repartition explicitly: each path is only a few bytes but expands to a whole file, so Spark would under-partition.
    max_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
    return (
        archives.select("path")
        .repartition(max(1, min(max_partitions, archives.count())))
        .mapInArrow(read_partition, RECORD_SCHEMA)
    )


def _with_original_pages(
    captures_df: DataFrame, revisit_from_bytes: int | None
) -> DataFrame:
    """Add the ``original`` page id for duplicate payloads. Only digests are grouped, with map-side aggregation."""
    if revisit_from_bytes is None:
        return captures_df.withColumn("original", lit(None).cast("long"))
    hashed_df = captures_df.withColumn("content_key", sha2("payload", 256))
    duplicates_df = (
        hashed_df.filter(length("payload") >= revisit_from_bytes)
        .groupBy("content_key")
        .agg(F.max("page_id").alias("original"), count("*").alias("copies"))
        .filter("copies > 1")
        .drop("copies")
    )
    return hashed_df.join(
        broadcast_if_small(materialize_to_parquet(duplicates_df)), "content_key", "left"
    ).drop("content_key")


def _encode_page(page: dict, warc_date: str, compression_level: int) -> bytes:
    page_id = page["page_id"]
    payload = page["payload"]
    original_id = page["original"]
    is_revisit = original_id not in (None, page_id)
    payload_digest = warc_format.digest(payload)

    def make_record_id(key: object) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{warc_date} {payload_digest} {key}').urn}>"

    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": make_record_id(page["url"] if page_id is None else page_id),
        "WARC-Date": warc_date,
        "WARC-Target-URI": quote(page["url"] or "about:blank", safe=_URI_CHARACTERS),
        "WARC-Payload-Digest": f"sha1:{payload_digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    if page_id is not None:
        headers["Page-ID"] = page_id
    if is_revisit:
        headers["WARC-Profile"] = _REVISIT_PROFILE
        headers |= {
            "WARC-Refers-To": make_record_id(original_id),
            "WARC-Refers-To-Date": warc_date,
            "Refers-To-Page-ID": original_id,
        }
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    return warc_format.encode_record(
        headers,
        http_header.encode() + (b"" if is_revisit else payload),
        compression_level,
    )


def _record_to_row(path: str, record: warc_format.Record) -> dict:
    headers = record.headers
    payload_bytes = None if record.problem else len(record.payload)
    if headers.get("warc-type") == "revisit":
        payload_bytes = warc_format.parse_long(
            record.http_headers.get("content-length", "")
        )
    return record._asdict() | {
        "path": path,
        "record_type": headers.get("warc-type"),
        "url": headers.get("warc-target-uri", "").strip("<>") or None,
        "page_id": warc_format.parse_long(headers.get("page-id", "")),
        "refers_to": warc_format.parse_long(headers.get("refers-to-page-id", "")),
        "payload_digest": headers.get("warc-payload-digest", "").rpartition(":")[2]
        or None,
        "payload_bytes": payload_bytes,
    }


def _write_archive(folder: str, members: Iterator[bytes], archive_bytes: int) -> dict:
    """Write gzip members to a temporary file until it reaches ``archive_bytes``, and rename it once complete."""
    filename = f"pages-{uuid.uuid4().hex}.warc.gz"
    num_records = 0
    bytes_written = 0
    filesystem, directory = _locate(folder)
    filesystem.create_dir(directory)
    with filesystem.open_output_stream(
        f"{directory}/{filename}.open", compression=None, buffer_size=_BUFFER_BYTES
    ) as stream:
        for member in members:
            num_records, bytes_written = num_records + 1, bytes_written + stream.write(
                member
            )
            if bytes_written >= archive_bytes:
                break
    filesystem.move(f"{directory}/{filename}.open", f"{directory}/{filename}")
    return {
        "path": f"{folder}/{filename}",
        "records": num_records,
        "bytes": bytes_written,
    }


def _open_archive(archive: dict, default_fs: str) -> io.BufferedIOBase:
    if "content" in archive:
        return io.BytesIO(archive["content"])
    filesystem, resolved_path = _locate(
        default_fs + archive["path"]
        if archive["path"].startswith("/")
        else archive["path"]
    )
    return io.BufferedReader(filesystem.open_input_file(resolved_path), _BUFFER_BYTES)


def _locate(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style path (no percent-encoding, ``s3a`` for S3) to a PyArrow file system and path."""
    if urlsplit(path).scheme in ("", "file"):
        return fs.LocalFileSystem(), path.removeprefix("file:").removeprefix("//")
    return fs.FileSystem.from_uri(quote(re.sub("^s3a:", "s3:", path), safe="/:@"))
