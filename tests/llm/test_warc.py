import base64
import hashlib

import pytest
import zstandard
from pyspark.errors import PySparkException

from hoopcast.llm import jobs, warc
from hoopcast.llm.definitions import ARCHIVED_PAGES_SQL
from hoopcast.llm.warc_format import DICTIONARY_FRAME_MAGIC, read_records
from hoopcast.sources.tables import create_local_dataframe
from tests.llm.texts import query_table, random_words, add_conflicting_columns
from tests.support import assert_same_rows

PAGES_SCHEMA = "page_id long, url string, html string"

# This record and its corrupted variants below are synthetic test data.
RECORD = (
    b"WARC/1.0\r\nWARC-Type: resource\r\nwarc-record-id: <urn:x:1>\r\nNote: two\r\n  lines\r\n"
    b"WARC-Date: 2020-01-02T03:04:05Z\r\nWARC-Block-Digest: sha1:%s\r\n"
    b"Content-Length: 5\r\n\r\nhello\r\n\r\n"
) % base64.b32encode(hashlib.sha1(b"hello").digest())
FRAME = zstandard.ZstdCompressor(write_checksum=True).compress(RECORD)


def read(archive: bytes, max_record_bytes: int = 10_000):
    return list(read_records(memoryview(archive), max_record_bytes))


@pytest.mark.parametrize("pack", [bytes, zstandard.compress])
def test_reads_raw_or_compressed_dictionary_from_leading_frame(pack):
    samples = [
        RECORD + " ".join(random_words(seed, 20)).encode() for seed in range(300)
    ]
    dictionary = zstandard.train_dictionary(2000, samples)
    frame = zstandard.ZstdCompressor(dict_data=dictionary).compress(RECORD)
    dictionary_bytes = pack(dictionary.as_bytes())
    dictionary_frame = (
        DICTIONARY_FRAME_MAGIC
        + len(dictionary_bytes).to_bytes(4, "little")
        + dictionary_bytes
    )

    first, second = read(
        dictionary_frame + frame + b"\x51\x2a\x4d\x18\x02\0\0\0hi" + frame
    )
    assert (first.offset, first.frame_bytes) == (len(dictionary_frame), len(frame))
    assert (second.payload, second.headers["note"], second.error) == (
        b"hello",
        "two lines",
        None,
    )
    assert read(frame)[0].error
    assert "dictionary" in read(dictionary_frame[:-1])[0].error


@pytest.mark.parametrize(
    ("right", "wrong", "complaint"),
    [
        (b"WARC/1.0", b"WARC/9", "no WARC header"),
        (b"Length: 5", b"Length: 4", "content-length is 4"),
        (b"Length: 5", b"Length: five", "content-length is five"),
        (b"WARC-Type", b"Kind", "missing warc-type"),
        (b"Note:", b"Note", "no colon"),
        (b"05Z", b"05", "warc-date"),
        (b"hello\r\n\r\n", b"hello", "blank line"),
        (b"hello", b"jello", "digest"),
        (RECORD, RECORD * 2, "content-length"),
        (b"hello", b"x" * 500_000, "more than 10000 bytes"),
    ],
    ids=range(10),
)
def test_reports_malformed_record_and_continues_reading(right, wrong, complaint):
    invalid_record, valid_record = read(
        zstandard.compress(RECORD.replace(right, wrong)) + FRAME
    )
    assert complaint in invalid_record.error and invalid_record.payload is None
    assert valid_record.payload == b"hello"


def test_reading_resumes_after_corrupt_and_truncated_frames():
    bit_flipped_frame = FRAME[:-9] + bytes([FRAME[-9] ^ 1]) + FRAME[-8:]
    for corrupt_frame in (
        bit_flipped_frame,
        b"junk",
        *(FRAME[:size] for size in range(1, len(FRAME))),
    ):
        assert [record.payload for record in read(corrupt_frame + FRAME)] == [
            None,
            b"hello",
        ]
        assert [record.payload for record in read(FRAME + corrupt_frame)] == [
            b"hello",
            None,
        ]
    assert read(b"") == []


def test_pages_round_trip_and_large_duplicates_become_revisit_records(spark, tmp_path):
    large_html = "é" * 500
    small_html = "a" * 999
    huge_html = "WARC/1.1\r\n\r\n\0" + " ".join(random_words(1, 500_000))
    htmls = [
        large_html,
        large_html,
        small_html,
        small_html,
        large_html,
        None,
        "",
        huge_html,
    ]
    rows = [
        (page_id, f"http://x/{page_id}", html) for page_id, html in enumerate(htmls)
    ]
    rows += [
        rows[4],
        (None, None, large_html),
        (8, "http://x/a b\r\nWARC-Type: no", "<p>"),
    ]
    pages_df = add_conflicting_columns(
        create_local_dataframe(spark, rows, PAGES_SCHEMA)
    ).repartition(3)
    warc.write_archives(pages_df, str(tmp_path / "archives"))
    records_df = warc.read_archives(spark, str(tmp_path / "archives"))

    def make_expected_row(page_id, html):
        payload = (html or "").encode()
        is_revisit = html == large_html and page_id != 4
        type_and_ref = ("revisit", 4) if is_revisit else ("response", None)
        return page_id, len(payload), hashlib.sha1(payload).hexdigest(), *type_and_ref

    actual = map(tuple, warc.summarize_archived_pages(records_df).collect())
    assert sorted(actual, key=str) == sorted(
        (make_expected_row(row[0], row[2]) for row in rows), key=str
    )
    records_by_page = {row.headers.get("page-id"): row for row in records_df.collect()}
    assert (
        records_by_page["7"].payload == huge_html.encode()
        and records_by_page["0"].payload == b""
    )
    assert (
        records_by_page["0"].headers["warc-refers-to"]
        == records_by_page["4"].headers["warc-record-id"]
    )
    assert (
        records_by_page["8"].headers["warc-target-uri"]
        == "http://x/a%20b%0D%0AWARC-Type:%20no"
    )
    assert records_by_page[None].headers["warc-target-uri"] == "about:blank"


def test_empty_input_writes_no_records_and_existing_path_is_not_overwritten(
    spark, tmp_path
):
    pages_df = create_local_dataframe(spark, [], PAGES_SCHEMA)
    path = str(tmp_path / "archives")
    warc.write_archives(pages_df, path)
    assert warc.read_archives(spark, path).collect() == []
    with pytest.raises(PySparkException, match="already exists"):
        warc.write_archives(pages_df, path)


def test_page_summary_raises_on_truncated_archive(spark, tmp_path):
    (tmp_path / "cut.warc.zst").write_bytes(FRAME[:-1])
    with pytest.raises(PySparkException, match="at byte 0: the file ends"):
        warc.summarize_archived_pages(
            warc.read_archives(spark, str(tmp_path))
        ).collect()


def test_job_matches_reference_sql_and_writes_standard_zstd_frames(
    spark, medium_dir, tmp_path
):
    result_df = jobs.archive_pages(spark, medium_dir, str(tmp_path))
    expected = query_table(medium_dir, "pages", ARCHIVED_PAGES_SQL)
    assert_same_rows(result_df, expected)

    record_count = 0
    for archive in filter(
        None, (path.read_bytes() for path in tmp_path.glob("*/*.warc.zst"))
    ):
        assert archive.startswith(DICTIONARY_FRAME_MAGIC)
        dictionary = zstandard.ZstdCompressionDict(zstandard.decompress(archive[8:]))
        decompressor = zstandard.ZstdDecompressor(dictionary)
        stream = decompressor.stream_reader(archive, read_across_frames=True)
        record_count += stream.read().count(b"WARC/1.1\r\n")
    assert record_count == len(expected)
