import gzip
from datetime import UTC, datetime
from hashlib import sha256

import pytest

from shelfwatch.llm.warc_reader import (
    CorruptArchiveError,
    find_candidates,
    extract_page_records,
    read_warc,
    resolve_revisits,
)
from shelfwatch.llm.warc_writer import write_warc
from tests.llm.support import prose, add_conflicting_columns
from tests.support import (
    collect_dicts,
    create_df,
    in_order,
    get_physical_plan,
    settings,
    collect_tuples,
)

PAGE_SCHEMA = "page_id long, url string, html string"


def record(block: str, declared: int | None = None) -> str:
    """Build a synthetic WARC record to write to a file or embed in another record's payload."""
    length = len(block.encode()) if declared is None else declared
    return f"WARC/1.0\r\nWARC-Type: resource\r\ncontent-length: {length}\r\n\r\n{block}\r\n\r\n"


FALSE_BOUNDARY_PAYLOADS = [
    record("inner") * 3,
    record(record(record("deep") + prose(0))),
    # Ends at the same offset as the enclosing record, so its successor is a real record.
    record("joins the chain")[:-4],
    record("far", declared=10**12),
    "WARC/1.1\r\n" * 50,
    "WARC/1.1\r\nContent-Length: 3",
]


@pytest.mark.parametrize("split_bytes", [97, 2**20])
def test_ignores_embedded_records_regardless_of_split_size(
    spark, tmp_path, split_bytes
):
    blocks = ["", *FALSE_BOUNDARY_PAYLOADS, "é"]
    (tmp_path / "with space%20.warc").write_bytes("".join(map(record, blocks)).encode())
    (tmp_path / "empty.warc").touch()
    rows = collect_tuples(
        read_warc(spark, str(tmp_path), split_bytes), "offset", "payload"
    )
    assert [payload.decode() for _, payload in rows] == blocks


@pytest.mark.parametrize("split_bytes", [41, 2**20])
def test_ignores_nested_gzip_members(spark, tmp_path, split_bytes):
    inner = gzip.compress(record("inner").encode()) * 3
    outer = record("@" * len(inner)).encode().replace(b"@" * len(inner), inner)
    # Use compression level 0 so the nested members appear verbatim in the file.
    members = [
        gzip.compress(outer, 0),
        gzip.compress(b""),
        gzip.compress(record("2").encode() * 2),
    ]
    (tmp_path / "a.warc.gz").write_bytes(b"".join(members))
    rows = collect_tuples(
        read_warc(spark, str(tmp_path), split_bytes), "offset", "payload"
    )
    assert [payload for _, payload in rows] == [inner, b"2", b"2"]


def test_falls_back_to_binary_file_source_for_spark_only_filesystem(spark, tmp_path):
    records = [record(block).encode() for block in FALSE_BOUNDARY_PAYLOADS]
    (tmp_path / "a.warc").write_bytes(b"".join(records))
    (tmp_path / "b.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    assert "binaryFile" not in get_physical_plan(read_warc(spark, str(tmp_path)))
    with settings(
        spark, {"fs.viewfs.mounttable.archives.link./crawl": tmp_path.as_uri()}
    ):
        records_df = read_warc(spark, "viewfs://archives/crawl", split_bytes=700)
        assert "binaryFile" in get_physical_plan(records_df)
        rows = collect_tuples(records_df, "path", "offset", "payload")
    assert [payload.decode() for *_, payload in rows] == 2 * FALSE_BOUNDARY_PAYLOADS


def test_split_candidates_include_false_boundaries(spark, tmp_path):
    data = record(record("inner") * 3).encode()
    (tmp_path / "a.warc").write_bytes(data)
    split_df = create_df(
        spark, "path string, size long, split long", [(f"{tmp_path}/a.warc", 0, 0)]
    )
    candidates = collect_tuples(
        find_candidates(split_df, len(data)), "offset", "successor"
    )
    assert len(candidates) == 4 and candidates[0] == (0, len(data))


@pytest.mark.parametrize("compressed", [True, False])
def test_edge_case_pages_round_trip(spark, tmp_path, compressed):
    large_html, small_html = "é" * 50, "x" * 99
    pages = [
        (7, "http://b.example/", large_html),
        (-2, "http://a.example/", large_html),
        (None, "http://c.example/", large_html),
        (-2, "http://a.example/", large_html),
        (1, "http://d.example/" + "long" * 50_000, small_html),
        (2, "http://e.example/\r\nContent-Length: 0", small_html),
        (3, None, None),
        (4, "http://g.example/", "huge" * 2**22),
        *[
            (10 + n, "http://f.example/", payload)
            for n, payload in enumerate(FALSE_BOUNDARY_PAYLOADS)
        ],
    ]
    pages_df = add_conflicting_columns(create_df(spark, PAGE_SCHEMA, pages))
    output_dir = f"{tmp_path}/new"
    write_warc(pages_df, output_dir, records_per_file=5, compressed=compressed)
    result_df = resolve_revisits(
        extract_page_records(read_warc(spark, output_dir, 2**17))
    )
    assert collect_tuples(
        result_df, "page_id", "url", "payload", "refers_to"
    ) == in_order(
        (
            page_id,
            (url or "about:blank").replace("\r\n", "%0D%0A"),
            (html or "").encode(),
            -2 if page_id in (7, None) else None,
        )
        for page_id, url, html in pages
    )


def test_written_archives_conform_to_warc_spec(spark, tmp_path):
    html = prose(0)
    pages_df = create_df(
        spark,
        PAGE_SCHEMA,
        [(1, "http://a.example/", html), (2, "http://b.example/", html)],
    )
    write_warc(
        pages_df.coalesce(1), f"{tmp_path}/new", datetime(2025, 3, 17, tzinfo=UTC)
    )
    [archive_path] = (tmp_path / "new").glob("part*.warc.gz")
    data = gzip.decompress(archive_path.read_bytes())
    records = []
    while data:
        header, _, data = data.partition(b"\r\n\r\n")
        version, *lines = header.decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        length = int(fields["Content-Length"])
        assert version == "WARC/1.1" and data[length : length + 4] == b"\r\n\r\n"
        assert (
            fields["WARC-Payload-Digest"]
            == f"sha256:{sha256(html.encode()).hexdigest()}"
        )
        records.append(
            fields | {"body": data[:length].partition(b"\r\n\r\n")[2].decode()}
        )
        data = data[length + 4 :]
    response, revisit = records
    assert (response["body"], revisit["body"]) == (html, "")
    assert (
        revisit["WARC-Refers-To"]
        == response["WARC-Record-ID"]
        != revisit["WARC-Record-ID"]
    )
    assert response["WARC-Date"] == "2025-03-17T00:00:00Z"


def test_truncated_archive_raises_only_in_strict_mode(spark, tmp_path):
    # Deliberately truncate the second record.
    text = record("whole") + record(record("inner") + "...")[:-6]
    (tmp_path / "a.warc").write_bytes(text.encode())
    with pytest.raises(CorruptArchiveError, match=f"byte {len(record('whole'))} of"):
        read_warc(spark, str(tmp_path))
    [row] = collect_dicts(read_warc(spark, str(tmp_path), strict=False))
    assert row["payload"] == b"whole"
