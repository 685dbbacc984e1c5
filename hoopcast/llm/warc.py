"""Read and write directories of `.warc.zst` web archives.

I/O uses Spark's built-in readers and writers, so any file system Spark supports will work, and
failed or retried tasks leave no partial or duplicate archives.
"""

import re
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    format_string,
    length,
    lit,
    raise_error,
    sha1,
    substring_index,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from hoopcast.llm import warc_format
from hoopcast.llm.blocks import split_by_bytes
from hoopcast.operators.skew import Lookup
from hoopcast.sources.storage import Folder

ARCHIVE_SUFFIX = ".warc.zst"
BATCH_BYTES = 1 << 21
DICTIONARY_BYTES = 1 << 16
# Spark's text writer appends a separator to each row, so use an empty skippable frame as a no-op.
EMPTY_FRAME = "\x50\x2a\x4d\x18\0\0\0\0"

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
PLACEHOLDER_URL = "about:blank"

RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "frame_bytes": pa.int64(),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "error": pa.string(),
    }
)


def read_archives(
    spark: SparkSession, path: str, max_record_bytes: int = 1 << 28
) -> DataFrame:
    """Read the archives at `path` into a `RECORD_SCHEMA` DataFrame with one row per record.

    Frames that can't be decoded or exceed `max_record_bytes`, and records with an invalid header,
    length or digest, produce a row with their location and an `error`; the rest of the file is
    still read. Empty files produce no rows. Each task loads one compressed archive at a time,
    which must be under 2 GB, and emits its records in small batches.
    """

    def parse_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_path, content in zip(batch["path"].to_pylist(), batch["content"]):
                archive = memoryview(content.as_buffer()).cast("B")
                yield from _to_record_batches(
                    file_path, warc_format.read_records(archive, max_record_bytes)
                )

    files_df = spark.read.format("binaryFile").load(
        path, pathGlobFilter=f"*{ARCHIVE_SUFFIX}"
    )
    return files_df.select("path", "content").mapInArrow(
        parse_archives, from_arrow_schema(RECORD_SCHEMA)
    )


def write_archives(
    pages_df: DataFrame,
    path: str,
    min_revisit_bytes: int = 1000,
    captured_at: datetime | None = None,
) -> None:
    """Write one WARC record per row (`page_id`, `url`, `html`) to the new directory `path`.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest
    ID is written as a response and the others as revisits that refer to it. Duplicates of that row
    are all responses, and a null ID sorts lowest. Null HTML becomes an empty payload and a null URL
    becomes `about:blank`. Each task writes one archive, with a compression dictionary trained on
    its first records.
    """
    payload = coalesce(col("html").cast("binary"), lit(b""))
    df = pages_df.select("page_id", col("url").cast("string"), payload.alias("payload"))
    df = df.withColumn("digest", sha1("payload"))
    duplicates_df = (
        df.where(length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.max("page_id").alias("response_id"), count("*").alias("copies"))
        .where(col("copies") > 1)
    )
    df = Lookup(duplicates_df, ["digest"]).join(df, spread_by=["page_id"], how="left")
    is_revisit = ~col("page_id").eqNullSafe(coalesce("response_id", "page_id"))
    df = df.select(
        "page_id", "url", "payload", "digest", when(is_revisit, col("response_id"))
    )

    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    frames_df = df.mapInArrow(partial(_compress, date), "frames binary")
    text_df = frames_df.select(col("frames").cast("string"))
    text_df.write.option("maxRecordsPerFile", 0).text(path, "none", lineSep=EMPTY_FRAME)
    folder = Folder(pages_df.sparkSession, path)
    for part_file in folder.glob("part-*.txt"):
        folder.publish(part_file, part_file.removesuffix(".txt") + ARCHIVE_SUFFIX)


def summarize_archived_pages(records_df: DataFrame) -> DataFrame:
    """Summarize each page written by `write_archives`. A corrupt record fails the query.

    `payload_bytes` and `payload_digest` describe the full payload, even for revisit records.
    """
    headers = col("headers")
    record_type = col("headers")["warc-type"]

    def resolve_payload_stat(computed: Column, declared: Column) -> Column:
        return when(record_type == "revisit", declared).otherwise(computed)

    size = col("http_headers")["content-length"].cast("long")
    digest = substring_index(headers["warc-payload-digest"], ":", -1)
    corruption_error = raise_error(
        format_string("%s at byte %d: %s", "path", "offset", "error")
    )
    return records_df.where(
        when(col("error").isNull(), True).otherwise(corruption_error)
    ).select(
        headers["page-id"].cast("long").alias("page_id"),
        resolve_payload_stat(length("payload"), size).alias("payload_bytes"),
        resolve_payload_stat(sha1("payload"), digest).alias("payload_digest"),
        record_type.alias("record_type"),
        headers["refers-to-page-id"].cast("long").alias("refers_to"),
    )


def _to_record_batches(
    path: str, records: Iterable[warc_format.Record]
) -> Iterator[pa.RecordBatch]:
    rows, size = [], 0
    for record in records:
        rows.append({"path": path, **record._asdict()})
        size += record.frame_bytes + len(record.payload or b"")
        if size >= BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
            rows, size = [], 0
    yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)


def _compress(date: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    compressor = None
    for batch in batches:
        for rows in split_by_bytes(batch["payload"], BATCH_BYTES):
            pages = zip(*(column.to_pylist() for column in batch[rows].columns))
            records = [_build_page_record(date, *page) for page in pages]
            dictionary_frame = b""
            if compressor is None:
                compressor, dictionary_frame = _train_compressor(records)
            frames = b"".join([dictionary_frame, *map(compressor.compress, records)])
            yield pa.record_batch({"frames": [frames]})


def _train_compressor(samples: list[bytes]) -> tuple[zstandard.ZstdCompressor, bytes]:
    """Return a compressor and its dictionary frame, which is empty if there are too few samples."""
    try:
        dictionary = zstandard.train_dictionary(DICTIONARY_BYTES, samples, k=256, d=8)
    except zstandard.ZstdError:
        return zstandard.ZstdCompressor(write_checksum=True), b""
    compressor = zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True)
    return compressor, warc_format.build_dictionary_frame(dictionary.as_bytes())


def _build_page_record(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    digest: str,
    original_page_id: int | None,
) -> bytes:
    def build_record_id(target_page_id: int | None) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{date}/{target_page_id}/{digest}').urn}>"

    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": build_record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(
            r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url or PLACEHOLDER_URL
        ),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http;msgtype=response",
        "Page-ID": page_id,
    }
    if original_page_id is None:
        return warc_format.serialize_record(
            headers, HTTP_HEADER_TEMPLATE % len(payload) + payload
        )
    headers |= {
        "WARC-Type": "revisit",
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": build_record_id(original_page_id),
        "Refers-To-Page-ID": original_page_id,
    }
    return warc_format.serialize_record(headers, HTTP_HEADER_TEMPLATE % len(payload))
