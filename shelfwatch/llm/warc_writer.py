"""Write web pages as WARC 1.1 archives (ISO 28500), deduplicating identical payloads."""

import zlib
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    lit,
    md5,
    octet_length,
    regexp_replace,
    replace,
    sha2,
    struct,
    when,
)

from shelfwatch.functions.barriers import pushdown_barrier
from shelfwatch.llm.texts import map_texts
from shelfwatch.sources.folders import Folder, materialize, scratch_scope

MIN_REVISIT_BYTES = 100
RECORDS_PER_FILE = 50_000
RECORD_END = "\r\n\r\n"
PAGE_ID_FIELD = "WARC-Page-ID"
GZIP_FORMAT = 16 + zlib.MAX_WBITS

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BROADCAST_BYTES = 64 * 2**20
_FIXED_BYTES_PER_ORIGINAL = 200


def write_warc(
    pages: DataFrame,
    folder: str,
    fetched_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    records_per_file: int = RECORDS_PER_FILE,
    compressed: bool = True,
) -> None:
    """Write one record per ``page_id, url, html`` row to WARC archives in a new ``folder``.

    The output is ``*.warc.gz`` files with one gzip member per record, or plain ``*.warc`` files if
    ``compressed`` is false.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest
    id is written as a response, and the rest as revisit records that reference it. A null html
    becomes an empty payload, a null url becomes ``about:blank``, and line breaks in a url are
    percent-encoded. A null id is omitted from the record and sorts last. Duplicate rows produce
    duplicate records. Other columns are ignored.
    """
    date = (
        (fetched_at or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    record = _format_record(date)
    line_sep = RECORD_END
    suffix = ".warc"
    if compressed:
        record = map_texts(record, _to_gzip_members, "binary").cast("string")
        line_sep = "\0"
        suffix = ".warc.gz"
    pages_with_metadata = _with_record_metadata(pages)
    with scratch_scope():
        originals = materialize(
            _find_revisit_targets(pages_with_metadata, min_revisit_bytes)
        )
        estimated_size = originals.agg(
            F.sum(octet_length("original_uri") + _FIXED_BYTES_PER_ORIGINAL)
        )
        if (estimated_size.first()[0] or 0) <= _BROADCAST_BYTES:
            originals = broadcast(originals)
        records = pages_with_metadata.join(originals, "digest", "left").select(record)
        records.write.option("maxRecordsPerFile", records_per_file).text(
            folder, lineSep=line_sep
        )
    output_folder = Folder(pages.sparkSession, folder)
    for name in output_folder.names():
        if name.endswith(".txt"):
            (output_folder / name).publish_as(
                output_folder / (name.removesuffix(".txt") + suffix)
            )


def _to_gzip_members(records: list[bytes]) -> pa.Array:
    """Gzip each record and drop the trailing zero byte, which Spark restores as the line separator.

    Using the text writer lets Spark commit the files, so task retries leave no duplicates. A gzip
    member ends with the most significant byte of its uncompressed length, so a record of 16 MiB or
    more needs an empty member appended in order to end in zero.
    """
    terminator = RECORD_END.encode()
    empty_member = zlib.compress(b"", wbits=GZIP_FORMAT)
    members = (
        zlib.compress(record + terminator, wbits=GZIP_FORMAT) for record in records
    )
    return pa.array(
        [(data + empty_member if data[-1] else data)[:-1] for data in members],
        pa.binary(),
    )


def _with_record_metadata(pages: DataFrame) -> DataFrame:
    payload = coalesce("html", lit(""))
    uri = coalesce("url", lit("about:blank"))
    for character in "\r\n":
        uri = replace(uri, lit(character), lit(f"%{ord(character):02X}"))
    fields = [
        payload.alias("payload"),
        uri.alias("uri"),
        sha2(payload, 256).alias("digest"),
    ]
    # Use a deterministic, name-based UUID so that a retried task writes identical records.
    name_hash = md5(concat_ws(" ", "digest", "page_id", "uri"))
    uuid = regexp_replace(name_hash, "(.{8})(.{4}).(.{3}).(.{3})", "$1-$2-3$3-8$4-")
    record_id = concat(lit("<urn:uuid:"), uuid, lit(">"))
    return pages.select("page_id", pushdown_barrier(*fields)).withColumn(
        "record_id", record_id
    )


def _find_revisit_targets(pages_with_metadata: DataFrame, min_bytes: int) -> DataFrame:
    """Return the lowest-id page for each duplicated payload of at least ``min_bytes``."""
    sort_key = struct(col("page_id").isNull(), "page_id", "record_id", "uri")
    return (
        pages_with_metadata.filter(octet_length("payload") >= min_bytes)
        .groupBy("digest")
        .agg(F.min(sort_key).alias("first"), count("*").alias("pages"))
        .filter(col("pages") > 1)
        .selectExpr(
            "digest", "first.record_id AS original_id", "first.uri AS original_uri"
        )
    )


def _format_record(date: str) -> Column:
    is_revisit = col("original_id") != col("record_id")
    http_header = _format_header(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": lit("text/html; charset=utf-8"),
            "Content-Length": octet_length("payload"),
        },
    )
    body = when(is_revisit, "").otherwise(col("payload"))
    warc_header = _format_header(
        "WARC/1.1",
        {
            "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
            "WARC-Record-ID": col("record_id"),
            "WARC-Date": lit(date),
            "WARC-Target-URI": col("uri"),
            PAGE_ID_FIELD: col("page_id"),
            "WARC-Payload-Digest": concat(lit("sha256:"), "digest"),
            "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
            "WARC-Refers-To": when(is_revisit, col("original_id")),
            "WARC-Refers-To-Target-URI": when(is_revisit, col("original_uri")),
            "WARC-Refers-To-Date": when(is_revisit, date),
            "Content-Type": lit("application/http; msgtype=response"),
            "Content-Length": octet_length(http_header) + octet_length(body),
        },
    )
    return concat(warc_header, http_header, body)


def _format_header(first_line: str, fields: dict[str, Column]) -> Column:
    """Format a header, including its trailing blank line. Null fields are omitted."""
    lines = [
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    ]
    return concat_ws("\r\n", lit(first_line), *lines, lit("\r\n"))
