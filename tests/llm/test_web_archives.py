"""Tests for round-tripping pages through WACZ packages and reading third-party packages."""

import base64
import gzip
import hashlib
import io
import json
import zipfile

import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from fenceline.llm import queries, web_archives
from fenceline.llm.warc_records import parse_record
from fenceline.llm.web_archives import (
    read_indexes,
    read_records,
    resolve_revisits,
    write_packages,
)
from fenceline.llm.zip_directory import (
    CorruptArchiveError,
    iter_member_lines,
    read_directory,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, read_stored_rows
from tests.support import (
    assert_same_rows,
    make_df,
    uri_to_path,
    collect_rows,
    collect_sorted_rows,
)


def make_pages_df(spark, rows):
    return make_df(
        spark,
        [(*row, "x") for row in rows],
        page_id="bigint",
        url="string",
        html="string",
        payload="string",
    )


def make_packages_df(spark, *paths):
    return make_df(
        spark, [(path and f"file:{path}",) for path in paths], package="string"
    )


def make_resource_record(text):
    return f"WARC/1.0\r\nwarc-type: resource\r\nContent-Length: {len(text)}\r\n\r\n{text}\r\n\r\n".encode()


def build_index(filename, records):
    offset = 0
    for i, record in enumerate(records):
        fields = {
            "url": f"{filename}/{i}",
            "filename": filename,
            "offset": str(offset),
            "length": str(len(record)),
        }
        yield f"example)/ 2025 {json.dumps(fields)}\n".encode()
        offset += len(record)


def test_sample_pages_round_trip(spark, sample_dir):
    pages = [
        (page_id, html.encode())
        for page_id, html in read_stored_rows(sample_dir, "pages", "page_id", "html")
    ]
    max_id_by_html = {html: page_id for page_id, html in sorted(pages)}
    expected = [
        (page_id, len(html), base64.b32encode(hashlib.sha1(html).digest()).decode())
        + (
            ("response", None)
            if max_id_by_html[html] == page_id
            else ("revisit", max_id_by_html[html])
        )
        for page_id, html in pages
    ]
    assert_same_rows(
        collect_rows(queries.archive_round_trip(spark, sample_dir)), expected
    )


def test_edge_case_and_duplicate_pages_round_trip_through_valid_packages(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(web_archives, "PACKAGE_RECORDS", 7)
    # The synthetic inputs include a page that mimics a record boundary and a URL that attempts header injection.
    htmls = [
        *EDGE_CASE_TEXTS,
        "\r\n\r\nWARC/1.1\r\n\r\n",
        "long " * 500_000,
        *["a popular page"] * 100,
    ]
    urls = [
        None,
        "",
        "http://www.example.com/é ?q=1",
        "http://example.com/\r\nWARC-Type: revisit",
    ]
    rows = [(page_id, urls[page_id % 4], html) for page_id, html in enumerate(htmls)]
    rows += [rows[3], rows[20], (None, None, "a popular page"), (None, None, "no id")]
    packages_df = write_packages(make_pages_df(spark, rows), str(tmp_path / "web [1]"))

    max_id_by_html = {html or "": page_id for page_id, html in enumerate(htmls)}
    pages_with_original_id = (
        (page_id, html or "", max_id_by_html.get(html or ""))
        for page_id, _, html in rows
    )
    expected = [
        (page_id, html.encode(), None if original_id == page_id else original_id)
        for page_id, html, original_id in pages_with_original_id
    ]
    records_df = resolve_revisits(read_records(read_indexes(packages_df)))
    assert_same_rows(
        collect_rows(records_df, "page_id", "payload", "original_page_id"), expected
    )
    assert records_df.filter(
        "(record_type = 'revisit') != (original_page_id IS NOT NULL)"
    ).isEmpty()
    for uri, record_count, size_bytes in packages_df.collect():
        assert record_count <= 7 and uri_to_path(uri).stat().st_size == size_bytes
        with zipfile.ZipFile(uri_to_path(uri)) as package:
            assert (
                gzip.decompress(package.read("archive/data.warc.gz")).count(
                    b"WARC-Record-ID"
                )
                == record_count
            )
            for resource in json.loads(package.read("datapackage.json"))["resources"]:
                assert (
                    resource["hash"]
                    == f"sha256:{hashlib.sha256(package.read(resource['path'])).hexdigest()}"
                )


def test_small_payloads_are_not_deduplicated_and_empty_input_yields_no_records(
    spark, tmp_path
):
    pages_df = make_pages_df(
        spark,
        [(1, "a", "1234"), (2, "b", "1234"), (3, "c", "12345"), (4, "d", "12345")],
    )
    entries_df = read_indexes(
        write_packages(pages_df, str(tmp_path / "some"), min_revisit_bytes=5)
    )
    assert collect_rows(entries_df.filter("mime = 'warc/revisit'"), "url") == [("c",)]
    assert resolve_revisits(
        read_records(
            read_indexes(write_packages(pages_df.limit(0), str(tmp_path / "none")))
        )
    ).isEmpty()


def test_reads_only_selected_records_from_third_party_package(spark, tmp_path):
    uncompressed = [
        make_resource_record("first"),
        b"made-up damage: parsing this would fail",
        make_resource_record("third"),
    ]
    compressed = [gzip.compress(make_resource_record("fourth"))]
    path = tmp_path / "foreign.wacz"
    with zipfile.ZipFile(path, "w") as package:
        package.writestr(
            "indexes/one.cdx.gz",
            b"".join(map(gzip.compress, build_index("ä.warc", uncompressed))),
        )
        package.writestr(
            "indexes/two.cdx",
            b"".join(build_index("b.warc.gz", compressed)),
            zipfile.ZIP_DEFLATED,
        )
        package.writestr("archive/ä.warc", b"".join(uncompressed))
        package.writestr("archive/b.warc.gz", b"".join(compressed))
        package.comment = (
            b"PK\x05\x06 is the signature of the end record, but this is a comment"
        )
    entries_df = read_indexes(make_packages_df(spark, path, path, None))
    assert collect_sorted_rows(
        read_records(entries_df.filter("url != 'ä.warc/1'")), "payload"
    ) == [
        (b"first",),
        (b"fourth",),
        (b"third",),
    ]
    with pytest.raises(PythonException, match="foreign.wacz"):
        read_records(entries_df).collect()


def test_reads_zip64_member_at_offset_beyond_4gb(tmp_path):
    with (tmp_path / "sparse.zip").open("wb") as file:
        file.seek(2**32)
        with zipfile.ZipFile(file, "w") as package:
            package.writestr("far", b"a\nb")
    with pa.OSFile(str(tmp_path / "sparse.zip")) as file:
        (member,) = read_directory(file)
        assert (member.header_offset, list(iter_member_lines(file, member))) == (
            2**32,
            [b"a", b"b"],
        )


def test_reads_zip64_sizes_and_rejects_truncated_archives(monkeypatch):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 5)
    with zipfile.ZipFile(buffer := io.BytesIO(), "w") as package:
        package.writestr("stored", b"0123456789")
        package.writestr("deflated", b"x" * 1000, zipfile.ZIP_DEFLATED)
    file = pa.BufferReader(buffer.getvalue())
    assert [
        list(iter_member_lines(file, member)) for member in read_directory(file)
    ] == [[b"0123456789"], [b"x" * 1000]]
    for truncated in (buffer.getvalue()[:-1], buffer.getvalue()[9:], b""):
        with pytest.raises(CorruptArchiveError):
            read_directory(pa.BufferReader(truncated))


def test_rejects_record_with_digest_mismatch():
    record = make_resource_record("text").replace(
        b"warc-type", b"WARC-Block-Digest: sha1:" + b"A" * 32 + b"\r\nwarc-type"
    )
    with pytest.raises(CorruptArchiveError, match="digest"):
        parse_record(record)
