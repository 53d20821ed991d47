"""Tests for WARC reading and writing. The pages and corrupt archives in this module are synthetic."""

import gzip
import hashlib
import io
import random
from pathlib import Path

import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import isnull, lit

from sampletrail.llm.queries import archive_round_trip
from sampletrail.llm.sql import ARCHIVED_RECORDS
from sampletrail.llm.warc import read_manifest, read_archives, write_archives
from sampletrail.llm.warc_format import digest, encode_record, read_records
from tests.llm.corpus import EDGE_CASE_TEXTS, assert_agrees_with_sql, collect_by_id
from tests.support import collect_multiset, create_df, get_test_data_dir

PAGES_SCHEMA = "page_id long, url string, html string"
RECORD_LIKE_PAYLOAD = "x\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\r\n\r\n"


def make_pages(spark, htmls):
    return create_df(
        spark,
        PAGES_SCHEMA,
        [
            (page_id, f"https://site.example/{page_id}", html)
            for page_id, html in enumerate(htmls)
        ],
    )


def make_resource_record(payload, **headers):
    return encode_record(
        {"WARC-Type": "resource", "WARC-Payload-Digest": f"sha1:{digest(payload)}"}
        | headers,
        payload,
        6,
    )


def make_modified_record(old, new):
    return gzip.compress(
        gzip.decompress(make_resource_record(b"hello")).replace(old, new)
    )


class ShortReadStream(io.BytesIO):
    def read(self, size):
        return super().read(min(size, 7))


@pytest.mark.parametrize("stream", [io.BytesIO, ShortReadStream])
def test_records_are_framed_by_length_regardless_of_read_boundaries(stream):
    payloads = [
        b"",
        RECORD_LIKE_PAYLOAD.encode(),
        random.Random(0).randbytes(70_000),
        bytes(5_000_000),
        b"end",
    ]
    gzip_members = [make_resource_record(payload) for payload in payloads]
    records = list(read_records(stream(b"".join(gzip_members))))
    assert [record.payload for record in records] == payloads
    assert [
        b"".join(gzip_members)[record.offset :][: record.length] for record in records
    ] == gzip_members


@pytest.mark.parametrize(
    ("damaged", "problem"),
    [
        (make_modified_record(b"hello", b"jello"), "warc-block-digest does not match"),
        (
            make_resource_record(
                b"hello", **{"WARC-Payload-Digest": f"sha1:{digest(b'')}"}
            ),
            "warc-payload-digest does not match",
        ),
        (make_modified_record(b"Length: 5", b"Length: 4"), "Content-Length"),
        (
            make_modified_record(b"Length: 5", b"Length: 5000000000000"),
            "Content-Length",
        ),
        (
            make_modified_record(b"Length: 5", b"Length: " + b"9" * 5000),
            "Content-Length",
        ),
        (make_modified_record(b"Length: 5", b"Length: -4"), "Content-Length"),
        (make_modified_record(b"WARC/1.1", b"HTTP/1.1"), "WARC version"),
        (make_resource_record(b"hello")[:-8] + bytes(8), "incorrect data check"),
        (b"\x1f\x8b\x08 no gzip at all " * 3000, ""),
    ],
    ids=[
        "block",
        "payload",
        "short",
        "long",
        "endless",
        "negative",
        "version",
        "checksum",
        "garbage",
    ],
)
def test_corrupt_record_is_reported_once_and_reading_continues(damaged, problem):
    before, corrupt, after = read_records(
        io.BytesIO(
            make_resource_record(b"before") + damaged + make_resource_record(b"after")
        )
    )
    assert (before.payload, after.payload, corrupt.length) == (
        b"before",
        b"after",
        len(damaged),
    )
    assert corrupt.problem and problem in corrupt.problem


def test_truncated_archive_preserves_complete_records():
    first = make_resource_record(b"first")
    second = make_resource_record(b"second")
    for truncated_length in range(1, len(second)):
        complete, truncated = read_records(
            io.BytesIO(first + second[:truncated_length])
        )
        assert (complete.payload, truncated.length, truncated.problem) == (
            b"first",
            truncated_length,
            "the archive ends inside a record",
        )


def test_parses_header_variants_from_other_writers():
    header_prefix = "WARC/1.0\r\nwarc-type: metadata\r\nX-Note: one\r\n two\r\ncontent-length:2\r\nWARC-Block-Digest: sha256:"
    archive_bytes = gzip.compress(
        f"{header_prefix}{hashlib.sha256(b'ok').hexdigest()}\r\n\r\nok\r\n\r\n".encode()
    )
    (record,) = read_records(io.BytesIO(archive_bytes))
    assert (record.payload, record.headers["x-note"], record.problem) == (
        b"ok",
        "one two",
        None,
    )


def test_edge_case_pages_round_trip_through_multiple_standard_gzip_files(
    spark, tmp_path
):
    htmls = [*EDGE_CASE_TEXTS, RECORD_LIKE_PAYLOAD]
    output_dir = tmp_path / "a folder, 100%"
    archives_df = write_archives(
        make_pages(spark, htmls).coalesce(1),
        f"file://{output_dir}",
        None,
        archive_bytes=1000,
    )
    result = collect_by_id(read_archives(archives_df), "page_id")
    assert [result[page_id]["payload"] for page_id in range(len(htmls))] == [
        (html or "").encode() for html in htmls
    ]
    files = list(output_dir.glob("*.warc.gz"))
    assert len(files) == archives_df.count() > 2
    assert all(
        gzip.decompress(file.read_bytes()).startswith(b"WARC/1.1\r\n") for file in files
    )
    binary_files_df = spark.read.format("binaryFile").load(
        str(output_dir), pathGlobFilter="*.warc.gz"
    )
    assert collect_multiset(
        read_archives(binary_files_df), "page_id", "offset"
    ) == collect_multiset(read_archives(archives_df), "page_id", "offset")


@pytest.mark.parametrize("plan", ["configure", "nothing_broadcast"])
def test_duplicate_payloads_are_written_as_revisits_of_last_page(
    spark, tmp_path, request, plan
):
    request.getfixturevalue(plan)
    make_pages(
        spark, [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS[:5], *["hot"] * 50]
    ).write.parquet(str(tmp_path / "pages.parquet"))
    assert_agrees_with_sql(
        archive_round_trip(spark, tmp_path), tmp_path, ARCHIVED_RECORDS
    )


def test_corpus_round_trip_matches_sql(spark):
    data_dir = get_test_data_dir("sf0.01")
    assert_agrees_with_sql(
        archive_round_trip(spark, data_dir), data_dir, ARCHIVED_RECORDS
    )


def test_revisit_omits_payload_and_small_payloads_are_not_deduplicated(spark, tmp_path):
    archives_df = write_archives(
        make_pages(spark, ["large", "large", "tiny", "tiny"]),
        str(tmp_path),
        revisit_from_bytes=5,
    )
    result = collect_by_id(read_archives(archives_df), "page_id")
    assert [result[page_id]["record_type"] for page_id in range(4)] == [
        "revisit",
        "response",
        "response",
        "response",
    ]
    assert (
        result[0]["payload"],
        result[0]["payload_bytes"],
        result[0]["refers_to"],
    ) == (b"", 5, 1)
    assert (
        dict(result[0]["headers"])["warc-refers-to"]
        == dict(result[1]["headers"])["warc-record-id"]
    )


def test_handles_null_ids_malformed_urls_duplicate_rows_and_column_name_collisions(
    spark, tmp_path
):
    rows = [(None, None, "a"), (-1, "http://x.example/é\r\nPage-ID: 9", "a")]
    rows += [(2, "u", "b"), (2, "u", "b"), (None, "", "c")]
    input_df = create_df(spark, PAGES_SCHEMA, rows).withColumns(
        {"payload": lit(1), "original": lit(2)}
    )
    assert collect_multiset(
        read_archives(write_archives(input_df, str(tmp_path))),
        "page_id",
        "url",
        "refers_to",
    ) == {
        (None, "about:blank", -1): 1,
        (-1, "http://x.example/%C3%A9%0D%0APage-ID:%209", None): 1,
        (2, "u", None): 2,
        (None, "about:blank", None): 1,
    }


def test_invalid_utf8_is_written_as_replacement_characters(spark, tmp_path):
    input_df = spark.sql(
        "SELECT 1 AS page_id, string(X'75FF') AS url, string(X'FF') AS html"
    )
    records_df = read_archives(write_archives(input_df, str(tmp_path)))
    assert collect_multiset(records_df, "url", "payload_digest") == {
        ("u%EF%BF%BD", digest("\ufffd".encode())): 1
    }


def test_manifest_excludes_orphan_file_from_failed_task(spark, tmp_path):
    (archive,) = write_archives(
        make_pages(spark, ["a", "b"]).coalesce(1), str(tmp_path)
    ).collect()
    (tmp_path / "pages-lost.warc.gz").write_bytes(
        Path(archive.path.removeprefix("file:")).read_bytes()
    )
    assert (
        read_archives(read_manifest(spark, str(tmp_path))).count()
        == archive.records
        == 2
    )


def test_corrupt_record_fails_job_only_in_strict_mode(spark, tmp_path):
    (tmp_path / "cut.warc.gz").write_bytes(
        make_resource_record(b"whole") + make_resource_record(b"cut")[:-3]
    )
    (tmp_path / "empty.warc.gz").write_bytes(b"")
    archives_df = create_df(
        spark, "path string", [(None,), *((str(path),) for path in tmp_path.iterdir())]
    )
    assert collect_multiset(
        read_archives(archives_df, strict=False), "payload_bytes", isnull("problem")
    ) == {
        (5, True): 1,
        (None, False): 1,
    }
    with pytest.raises(PythonException, match="ends inside a record"):
        read_archives(archives_df).collect()


def test_empty_input_writes_no_archives(spark, tmp_path):
    archives_df = write_archives(make_pages(spark, []), str(tmp_path))
    assert archives_df.collect() == read_archives(archives_df).collect() == []
