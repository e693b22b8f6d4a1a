"""Write pages to WARC (web archive) files and read WARC files into a DataFrame."""

import hashlib
import string
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain, count
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from clicktide.llm import task_files
from clicktide.llm.lookups import broadcast_if_small
from clicktide.llm.warc_records import (
    Record,
    base32,
    content_length,
    encode_record,
    read_records,
)
from clicktide.storage import SharedPath

FILE_BYTES = 1 << 30
BATCH_BYTES = 8 << 20

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HEADERS_TYPE = pa.map_(pa.string(), pa.string())
_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "headers": _HEADERS_TYPE,
        "http_headers": _HEADERS_TYPE,
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "error": pa.string(),
    }
)
# WARC headers that are also exposed as top-level columns, keyed by column name.
_NAMED_HEADERS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "target_uri": "warc-target-uri",
    "refers_to": "warc-refers-to",
}


def write_warc(
    pages: DataFrame,
    folder: str,
    *,
    page_id: str = "page_id",
    url: str = "url",
    payload: str = "html",
    content_type: str = "text/html; charset=utf-8",
    captured_at: datetime | None = None,
    revisit_min_bytes: int = 0,
    file_bytes: int = FILE_BYTES,
) -> None:
    """Write one WARC record per row to a new ``folder``, deduplicating payloads.

    Among pages that share a payload of at least ``revisit_min_bytes``, the one with the largest id
    is written as a response record and the rest as revisit records. Rows tied for that id, such as
    duplicates, are all written as responses; null ids sort lowest. A null payload is written as
    empty and a null URL as ``about:blank``. Payloads are never split across records. Empty input
    produces a folder with no records.
    """
    target = task_files.require_empty_folder(pages.sparkSession, folder)
    path = target.path
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    content = F.coalesce(F.col(payload).cast("binary"), F.lit(b""))
    rows = pages.select(
        F.col(page_id).cast("long").alias("id"),
        F.col(url).cast("binary").alias("url"),
        content.alias("payload"),
        F.length(content).alias("size"),
        F.unhex(F.sha1(content)).alias("digest"),
    )
    originals = (
        rows.where(F.col("size") >= revisit_min_bytes)
        .groupBy("digest")
        .agg(F.max("id").alias("original"), F.count("*").alias("pages"))
        .where("pages > 1")
        .drop("pages")
    )
    refers_to_id = F.when(~F.col("id").eqNullSafe(F.col("original")), F.col("original"))
    captures = (
        rows.join(broadcast_if_small(originals), "digest", "left")
        .withColumn("original", refers_to_id)
        .withColumn(
            "payload", F.when(F.isnull("original"), F.col("payload")).otherwise(b"")
        )
    )

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        capture_rows = chain.from_iterable(batch.to_pylist() for batch in batches)
        members = (
            _encode_capture(capture, date, content_type) for capture in capture_rows
        )
        for file_index, first_member in zip(count(), members):
            with task_files.new_file(path, file_index, ".warc.gz") as (name, stream):
                for member in chain([first_member], members):
                    stream.write(member)
                    if (size := stream.tell()) >= file_bytes:
                        break
            yield pa.record_batch({"file": [name], "bytes": [size]})

    task_files.write_manifest(
        target, captures.mapInArrow(write_files, "file string, bytes long")
    )


def read_warc(
    spark: SparkSession, folder: str, *, with_payloads: bool = True
) -> DataFrame:
    """Read the ``.warc.gz`` files under ``folder`` into a DataFrame with one row per record.

    If the folder has a manifest, only the listed files are read. Each task streams one file.
    Declared digests are verified, and ``error`` describes any invalid record or corrupt byte range.
    ``payload_bytes`` and ``payload_digest`` (base32 SHA-1) describe the full payload, which a
    revisit record declares but does not contain.
    """

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for path in chain.from_iterable(batch["file"].to_pylist() for batch in batches):
            with task_files.open_file(path) as stream:
                for record in read_records(stream):
                    rows.append(_record_to_row(path, record, with_payloads))
                    buffered_bytes += 1024 + record.length + len(record.payload or b"")
                    if buffered_bytes >= BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                        rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)

    files = task_files.repartition_by_file(_list_archives(SharedPath(spark, folder)))
    header_cols = {
        column: F.col("headers")[header] for column, header in _NAMED_HEADERS.items()
    }
    return files.mapInArrow(read_files, from_arrow_schema(_RECORD_SCHEMA)).withColumns(
        header_cols
    )


def extract_page_id(record_id: Column | str) -> Column:
    """Extract the page id from a record id written by ``write_warc``; return null for other ids."""
    return F.regexp_extract(record_id, r"^<urn:page:(-?[0-9]+):", 1).try_cast("long")


def _list_archives(folder: SharedPath) -> DataFrame:
    manifest = folder / task_files.MANIFEST
    if manifest.exists():
        paths = [f"{folder.path}/{entry['file']}" for entry in manifest.read_json()]
        return folder.spark.createDataFrame(
            pa.table({"file": pa.array(paths, pa.string())})
        )
    options = {"pathGlobFilter": "*.warc.gz", "recursiveFileLookup": "true"}
    listing = folder.spark.read.load(folder.path, "binaryFile", **options)
    return listing.select(F.col("path").alias("file"))


def _encode_capture(capture: dict, date: str, content_type: str) -> bytes:
    digest = base32(capture["digest"])

    def format_record_id(page_id: int | None) -> str:
        return f"<urn:page:{'unknown' if page_id is None else page_id}:{digest}>"

    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": format_record_id(capture["id"]),
        "WARC-Date": date,
        "WARC-Target-URI": quote(
            capture["url"] or b"about:blank", safe=string.punctuation
        ),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    if capture["original"] is not None:
        headers["WARC-Type"] = "revisit"
        headers["WARC-Profile"] = _REVISIT_PROFILE
        headers["WARC-Refers-To"] = format_record_id(capture["original"])
    http_head = (
        "HTTP/1.1 200 OK\r\n"
        f"Content-Type: {content_type}\r\n"
        f"Content-Length: {capture['size']}\r\n\r\n"
    )
    return encode_record(headers, http_head.encode() + capture["payload"])


def _record_to_row(path: str, record: Record, with_payload: bool) -> dict:
    size = digest = None
    if record.headers.get("warc-type") == "revisit":
        algorithm, _, declared_digest = record.headers.get(
            "warc-payload-digest", ""
        ).partition(":")
        size = content_length(record.http_headers)
        digest = declared_digest.upper() if algorithm.lower() == "sha1" else None
    elif record.payload is not None:
        size = len(record.payload)
        digest = base32(hashlib.sha1(record.payload).digest())
    payload = record.payload if with_payload else None
    overrides = {
        "file": path,
        "payload": payload,
        "payload_bytes": size,
        "payload_digest": digest,
    }
    return vars(record) | overrides
