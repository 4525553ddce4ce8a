"""Splittable reader for WARC archives, either uncompressed or gzipped per record.

A task that starts mid-file cannot distinguish a real record from one embedded in another record's
payload. It therefore emits only candidates: every offset that looks like a record, along with the
offset of its successor. The real records are those reachable along this chain from offset 0.
Pointer jumping finds them in a logarithmic number of steps, first within each split and then across
splits using joins. Only offsets are shuffled; payloads are read once their records are confirmed.

Tasks read byte ranges through ``pyarrow.fs``. For filesystems it cannot open, Spark's own reader
loads each file and joins it to its splits, so whole files are shuffled and each must fit in a task.
"""

import re
import zlib
from collections.abc import Iterator
from contextlib import suppress
from itertools import pairwise
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    lit,
    sequence,
    sort_array,
    struct,
)

from shelfwatch.llm.texts import map_texts
from shelfwatch.llm.warc_writer import GZIP_FORMAT, PAGE_ID_FIELD, RECORD_END
from shelfwatch.operators.keyed import null_safe_join
from shelfwatch.sources.folders import materialize

SPLIT_BYTES = 8 * 2**20

_WARC_MAGIC = re.compile(rb"WARC/1\.[01]\r\n")
_WARC_MAGIC_BYTES = 10
_GZIP_MAGIC = re.compile(rb"\x1f\x8b\x08")
# Header field lines, each with optional indented continuation lines.
_HEADER_FIELDS_PATTERN = re.compile(
    rb"(?:[!-9;-~]+:[^\r\n]*+\r\n(?:[ \t][^\r\n]*+\r\n)*+)*+"
)
_FIELD_PATTERN = re.compile(r"([^:\r\n]+):[ \t]*((?:[^\r\n]*\r\n[ \t])*[^\r\n]*)\r\n")
_CONTENT_LENGTH_PATTERN = re.compile(
    rb"^content-length:[ \t]*(\d{1,18})[ \t]*\r$", re.IGNORECASE | re.MULTILINE
)
_RECORD_TERMINATOR = RECORD_END.encode()
_READ_AHEAD_BYTES = 2**16
_INFLATE_BYTES = 2**13
_SPLITS_PER_TASK = 16

_SPLIT_COLUMNS = ("path", "size", "split")
_CANDIDATES_SCHEMA = (
    "path string, size long, split long, offset long, successor long, exit long"
)
_RECORDS_SCHEMA = "path string, offset long, fields map<string, string>, payload binary"


class CorruptArchiveError(ValueError):
    """Raised when a file is not a contiguous sequence of WARC records from start to end."""


def read_warc(
    spark: SparkSession, path: str, split_bytes: int = SPLIT_BYTES, strict: bool = True
) -> DataFrame:
    """Read the WARC files at ``path`` into one row per record: ``path, offset, fields, payload``.

    ``fields`` maps lowercased WARC header names to their values, and ``payload`` is the content
    block without any HTTP header. A broken record chain raises ``CorruptArchiveError``; if
    ``strict`` is false, the records before the break are returned instead. Empty files produce no
    records. Files ending in ``.gz`` are treated as gzipped, and their offsets refer to gzip members.
    """
    archives = spark.read.format("binaryFile").load(path).filter("length > 0")
    files = materialize(archives.select("path", col("length").alias("size")))
    last_split = expr(f"(size - 1) div {split_bytes}")
    total_splits, max_splits_per_file = files.agg(
        F.sum(last_split + 1), F.max(last_split + 1)
    ).first()
    splits = files.select("*", explode(sequence(lit(0), last_split)).alias("split"))
    # Offset rows are so small that adaptive query execution would coalesce them into a few tasks.
    n_partitions = max(
        spark.sparkContext.defaultParallelism, (total_splits or 0) // _SPLITS_PER_TASK
    )
    supports_range_reads = _executors_can_open(files)

    def distribute_splits(splits: DataFrame) -> DataFrame:
        if supports_range_reads:
            return splits.repartition(n_partitions)
        splits_by_file = splits.groupBy("path").agg(
            collect_list(struct("*")).alias("splits")
        )
        return archives.select("path", "content").join(
            splits_by_file.hint("shuffle_hash"), "path"
        )

    candidates = materialize(find_candidates(distribute_splits(splits), split_bytes))
    entries = _find_split_entries(candidates, max_splits_per_file or 1)
    if strict:
        _validate_record_chains(files, entries)
    return (
        candidates.join(entries.select("path", "split", "entry"), ["path", "split"])
        .groupBy("path", "split", "entry")
        .agg(sort_array(collect_list(array("offset", "successor"))).alias("links"))
        .transform(distribute_splits)
        .mapInArrow(_read_records, _RECORDS_SCHEMA)
    )


def find_candidates(splits: DataFrame, split_bytes: int) -> DataFrame:
    """Find each well-formed record starting in a split, and where its chain exits or breaks."""

    def scan_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split, file in _open_splits(batches):
            scan_offsets = (
                _scan_gzip_offsets
                if split["path"].endswith(".gz")
                else _scan_plain_offsets
            )
            links = list(scan_offsets(file, split["split"] * split_bytes, split_bytes))
            offsets, successors = np.array(links, np.int64).reshape(-1, 2).T
            columns = {
                name: pa.repeat(split[name], len(links)) for name in _SPLIT_COLUMNS
            }
            columns.update(
                offset=offsets,
                successor=successors,
                exit=_find_exit_offsets(offsets, successors),
            )
            yield pa.record_batch(columns)

    return splits.mapInArrow(scan_splits, _CANDIDATES_SCHEMA)


def extract_page_records(records: DataFrame) -> DataFrame:
    """Filter ``read_warc`` output to responses and revisits, with their main fields as columns."""
    fields = col("fields")
    return records.select(
        fields[PAGE_ID_FIELD.lower()].try_cast("long").alias("page_id"),
        fields["warc-target-uri"].alias("url"),
        fields["warc-type"].alias("record_type"),
        fields["warc-record-id"].alias("record_id"),
        fields["warc-refers-to"].alias("refers_to_record"),
        "payload",
    ).filter(col("record_type").isin("response", "revisit"))


def resolve_revisits(pages: DataFrame) -> DataFrame:
    """Fill in each revisit's ``payload`` and ``refers_to`` page id from the referenced response.

    ``pages`` is the output of ``extract_page_records``, in which ``payload`` may have been replaced
    by any derived value. Both columns are null if the referenced response is missing.
    """
    is_revisit = col("record_type") == "revisit"
    responses = pages.filter(~is_revisit)
    revisits = pages.filter(is_revisit)
    referenced = (
        responses.selectExpr(
            "record_id AS refers_to_record", "page_id AS refers_to", "payload"
        )
        .join(
            revisits.select("refers_to_record").distinct(),
            "refers_to_record",
            "left_semi",
        )
        .dropDuplicates(["refers_to_record"])
    )
    resolved = null_safe_join(
        revisits.drop("payload"), referenced, ["refers_to_record"], "left"
    )
    return responses.unionByName(resolved, allowMissingColumns=True)


def _open_file(path: str) -> pa.NativeFile:
    filesystem, file_path = FileSystem.from_uri(
        quote(re.sub("^s3a:", "s3:", path), safe=":/@")
    )
    return filesystem.open_input_file(file_path)


def _executors_can_open(files: DataFrame) -> bool:
    """Check whether executors can open a sample file with ``pyarrow.fs``.

    Runs in a task because executors may have different libraries and credentials from the driver.
    """

    def can_open(path: bytes) -> bool:
        with suppress(OSError, pa.ArrowException), _open_file(path.decode()):
            return True
        return False

    is_readable = map_texts(
        col("path"), lambda paths: pa.array(map(can_open, paths), "bool"), "boolean"
    )
    return all(opened for [opened] in files.limit(1).select(is_readable).collect())


def _open_splits(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[dict, pa.NativeFile]]:
    """Yield each split with its open file.

    An input row is either a single split or a file's ``content`` and ``splits``.
    """
    for row in (row for batch in batches for row in batch.to_pylist()):
        with (
            pa.BufferReader(row["content"])
            if "content" in row
            else _open_file(row["path"])
        ) as file:
            for split in row.get("splits", [row]):
                yield split, file


def _scan_plain_offsets(
    file: pa.NativeFile, start: int, length: int
) -> Iterator[tuple[int, int]]:
    """Yield ``(offset, successor)`` for each candidate starting in ``[start, start + length)``."""
    size = file.size()
    data = file.read_at(min(length + _WARC_MAGIC_BYTES - 1, size - start), start)
    for magic in list(_WARC_MAGIC.finditer(data)):
        header_end = _HEADER_FIELDS_PATTERN.match(data, magic.end()).end()
        # Read ahead, since the buffer may end partway through a header of arbitrary length.
        while data.find(b"\n", header_end) < 0 and (pos := start + len(data)) < size:
            data += file.read_at(
                min(_READ_AHEAD_BYTES + len(data) - header_end, size - pos), pos
            )
            header_end = _HEADER_FIELDS_PATTERN.match(data, magic.end()).end()
        length_match = _CONTENT_LENGTH_PATTERN.search(data, magic.end(), header_end)
        if length_match and data.startswith(b"\r\n", header_end):
            successor = (
                start + header_end + 2 + int(length_match[1]) + len(_RECORD_TERMINATOR)
            )
            if successor <= start + len(data):
                is_terminated = data.endswith(_RECORD_TERMINATOR, 0, successor - start)
            else:
                is_terminated = (
                    successor <= size
                    and file.read_at(4, successor - 4) == _RECORD_TERMINATOR
                )
            if is_terminated:
                yield start + magic.start(), successor


def _scan_gzip_offsets(
    file: pa.NativeFile, start: int, length: int
) -> Iterator[tuple[int, int]]:
    """Like ``_scan_plain_offsets``, but for gzip members, decompressing each to find its end."""
    size = file.size()
    data = file.read_at(min(length + _READ_AHEAD_BYTES, size - start), start)
    for magic in _GZIP_MAGIC.finditer(data, 0, length + 2):
        decompressor = zlib.decompressobj(GZIP_FORMAT)
        pos = magic.start()
        with suppress(zlib.error):
            while not decompressor.eof and start + pos < size:
                chunk = data[pos : pos + _INFLATE_BYTES] or file.read_at(
                    min(_READ_AHEAD_BYTES, size - start - pos), start + pos
                )
                decompressor.decompress(chunk)
                pos += len(chunk)
        if decompressor.eof:
            yield start + magic.start(), start + pos - len(decompressor.unused_data)


def _find_exit_offsets(offsets: np.ndarray, successors: np.ndarray) -> np.ndarray:
    """Return the first offset on each candidate's chain that is not in ``offsets``."""
    next_indices = np.minimum(np.searchsorted(offsets, successors), len(offsets) - 1)
    pointers = np.where(
        offsets[next_indices] == successors, next_indices, np.arange(len(offsets))
    )
    for _ in range(len(offsets).bit_length()):
        pointers = pointers[pointers]
    return successors[pointers]


def _find_split_entries(candidates: DataFrame, max_splits_per_file: int) -> DataFrame:
    """Find each split's ``entry`` and ``exit`` offsets on the record chain starting at offset 0.

    After k pointer-jumping steps, ``jumps`` span 2^k splits and the first 2^k entries are reached.
    """
    node_keys = ["path", "offset"]
    starts = candidates.filter(col("offset") == 0).select(node_keys)
    possible_entries = starts.union(candidates.select("path", "exit")).distinct()
    entries = materialize(candidates.join(possible_entries, node_keys, "left_semi"))
    reachable = entries.filter(col("offset") == 0).select(node_keys)
    jumps = entries.select(*node_keys, col("exit").alias("landing"))
    for step in range((max_splits_per_file - 1).bit_length()):
        if step:
            next_jumps = jumps.toDF("path", "landing", "further")
            jumps = jumps.join(next_jumps, ["path", "landing"]).selectExpr(
                *node_keys, "further AS landing"
            )
            jumps = materialize(jumps)
        reachable = materialize(
            reachable.union(jumps.join(reachable, node_keys).select("path", "landing"))
        )
    return entries.join(reachable, node_keys, "left_semi").withColumnRenamed(
        "offset", "entry"
    )


def _validate_record_chains(files: DataFrame, entries: DataFrame) -> None:
    chain_ends = entries.groupBy("path").agg(F.max("exit").alias("end"))
    end_offset = coalesce("end", lit(0))
    corrupt_files = files.join(chain_ends, "path", "left").filter(
        end_offset != col("size")
    )
    if corrupt_file := corrupt_files.select("path", end_offset).first():
        raise CorruptArchiveError(
            f"no record at byte {corrupt_file[1]} of {corrupt_file[0]}"
        )


def _read_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for split, file in _open_splits(batches):
        links = dict(split["links"])
        chain = [split["entry"]]
        while chain[-1] in links:
            chain.append(links[chain[-1]])
        data = file.read_at(chain[-1] - chain[0], chain[0])
        rows = []
        for offset, successor in pairwise(chain):
            raw = data[offset - chain[0] : successor - chain[0]]
            uncompressed = (
                zlib.decompress(raw, GZIP_FORMAT)
                if split["path"].endswith(".gz")
                else raw
            )
            rows += [
                (split["path"], offset, *record)
                for record in _parse_records(uncompressed)
            ]
        field_types = (
            pa.string(),
            pa.int64(),
            pa.map_(pa.string(), pa.string()),
            pa.binary(),
        )
        row_type = pa.struct(zip(("path", "offset", "fields", "payload"), field_types))
        yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))


def _parse_records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's fields and payload. A gzip member may contain any number of records."""
    start = 0
    while start < len(data):
        if not _WARC_MAGIC.match(data, start):
            raise CorruptArchiveError(
                "a gzip member holds something other than records"
            )
        body_start = data.index(_RECORD_TERMINATOR, start) + len(_RECORD_TERMINATOR)
        header = data[start + _WARC_MAGIC_BYTES : body_start].decode(errors="replace")
        fields = {
            name.lower(): value.replace("\r\n", "")
            for name, value in _FIELD_PATTERN.findall(header)
        }
        body_end = body_start + int(fields["content-length"])
        if fields.get("content-type", "").startswith("application/http"):
            blank_line = data.find(_RECORD_TERMINATOR, body_start, body_end)
            body_start = (
                body_end if blank_line < 0 else blank_line + len(_RECORD_TERMINATOR)
            )
        yield fields, data[body_start:body_end]
        start = body_end + len(_RECORD_TERMINATOR)
