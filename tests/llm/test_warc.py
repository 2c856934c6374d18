import gzip
import hashlib
from datetime import UTC, datetime

import pytest
from pyspark.errors import PySparkException

from feedloom.llm.queries import ARCHIVED_PAGES_SQL, archived_pages
from feedloom.llm.task_files import GzipMemberReader, GzipMemberWriter
from feedloom.llm.warc import WebArchive
from tests.builders import values
from tests.llm.builders import generate_text, with_clashing_columns
from tests.oracle import assert_matches, get_data_dir

# Synthetic pages, one of which mimics WARC markers. The last two fields are the expected record_type and refers_to.
PAGES = [
    (None, "http://a.example.org/n", "é" * 50, "revisit", 2),
    (
        1,
        "http://example.org/a b\r\nWARC-Type: x",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n\0",
        "response",
        None,
    ),
    (2, None, "é" * 50, "response", None),
    (2, None, "é" * 50, "response", None),
    (3, "not a url", "é" * 50, "revisit", 2),
    (4, "https://EXAMPLE.org:8080/same#top", "x" * 99, "response", None),
    (5, "http://example.org/same", "x" * 99, "response", None),
    (6, "http://example.org/same!", None, "response", None),
    (7, "http://example.organic/", "", "response", None),
    (
        8,
        "http://example-two.org/long",
        generate_text("long", 900_000),
        "response",
        None,
    ),
    (10, "http://hot.example.net/", "h" * 100, "response", None),
    *((n, "http://hot.example.net/", "h" * 100, "revisit", 10) for n in range(11, 60)),
    *(
        (
            n,
            f"http://site{n}.example.com/?page={n}",
            generate_text(n, 40),
            "response",
            None,
        )
        for n in range(60, 150)
    ),
]


@pytest.fixture(scope="module")
def pages(spark):
    df = spark.createDataFrame(
        [page[:3] for page in PAGES], "page_id bigint, url string, html string"
    )
    return with_clashing_columns(df.coalesce(2))


@pytest.fixture
def archive(spark, pages, tmp_path):
    archive = WebArchive(spark, str(tmp_path / "an archive"))
    archive.write(
        pages,
        datetime(2020, 2, 29, tzinfo=UTC),
        max_file_bytes=10_000,
        lines_per_block=7,
    )
    return archive


def urls(spark, *target_urls):
    return spark.createDataFrame(zip(target_urls), "url string").coalesce(1)


def test_archived_pages_match_reference_sql(spark):
    assert_matches(
        archived_pages(spark, get_data_dir("sf0.01")),
        get_data_dir("sf0.01"),
        ARCHIVED_PAGES_SQL,
    )


def test_edge_case_pages_round_trip(archive, pages):
    expected = [
        (n, url, record_type, refers_to, (html or "").encode())
        for n, url, html, record_type, refers_to in PAGES
    ]
    assert values(archive.read(archive.index.find(pages))) == expected


def test_null_id_page_is_revisit_only_if_its_duplicate_has_an_id(spark, tmp_path):
    rows = [
        (None, "a", "x" * 100),
        (1, "b", "x" * 100),
        (None, "c", "y" * 100),
        (None, "d", "y" * 100),
    ]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    archive = WebArchive(spark, str(tmp_path / "archive"))
    archive.write(pages)
    assert values(
        archive.read(archive.index.find(pages)), "url", "record_type", "refers_to"
    ) == [
        ("a", "revisit", 1),
        *((url, "response", None) for url in "bcd"),
    ]


def test_index_lookup_by_url_across_blocks_and_by_domain(spark, archive):
    captures_df = archive.index.find(
        urls(
            spark,
            "ftp://example.org/same",
            "http://hot.example.net",
            "http://absent.org/",
        )
    )
    assert values(captures_df, "page_id") == [4, 5, *range(10, 60)]
    assert values(archive.index.under("Example.org"), "page_id") == [None, 1, 4, 5, 6]
    assert values(archive.read(captures_df.filter("page_id = 59")), "payload") == [
        b"h" * 100
    ]


def test_files_parse_sequentially_as_standard_warc(archive, tmp_path):
    records = []
    for path in (files := list(tmp_path.glob("*/warc/*"))):
        with gzip.open(path) as stream:
            while version := stream.readline():
                headers = dict(
                    line.decode().rstrip().split(": ", 1)
                    for line in iter(stream.readline, b"\r\n")
                )
                body = stream.read(int(headers["Content-Length"])).partition(
                    b"\r\n\r\n"
                )[2]
                assert (version, stream.read(4)) == (b"WARC/1.1\r\n", b"\r\n\r\n")
                assert headers["WARC-Date"] == "2020-02-29T00:00:00Z"
                records.append((headers, body))
    assert len(records) == len(PAGES) and len(files) > 4
    bodies_by_id = {headers["WARC-Record-ID"]: body for headers, body in records}
    for headers, body in records:
        assert not (body and headers["WARC-Type"] == "revisit")
        payload = bodies_by_id[headers.get("WARC-Refers-To", headers["WARC-Record-ID"])]
        assert (
            headers["WARC-Payload-Digest"]
            == f"sha256:{hashlib.sha256(payload).hexdigest()}"
        )


def test_reads_only_requested_byte_ranges_and_detects_corruption(
    spark, archive, tmp_path
):
    corrupted_df, intact_df = (
        archive.index.find(urls(spark, f"http://site{n}.example.com/?page={n}"))
        for n in (70, 71)
    )
    capture = corrupted_df.first()
    with next(tmp_path.glob(f"*/warc/{capture.file}")).open("r+b") as file:
        file.seek(capture.offset + 30)
        file.write(b"corrupted for the test")
    assert values(archive.read(intact_df), "page_id") == [71]
    with pytest.raises(PySparkException, match="decompressing"):
        archive.read(corrupted_df).collect()


def test_retried_and_abandoned_task_attempts_commit_one_file(tmp_path):
    attempts = [GzipMemberWriter(str(tmp_path)) for _ in range(3)]
    [byte_range] = {attempt.append(b"content") for attempt in attempts}
    [file_name] = {attempt.finish("warc") for attempt in attempts[1:]}
    assert [path.name for path in tmp_path.glob("[!_]*")] == [file_name]
    assert GzipMemberReader(str(tmp_path)).read(file_name, *byte_range) == b"content"
