"""Tests for ZIP-packaged web archives (WACZ). All pages and malformed packages are synthetic."""

import base64
import gzip
import hashlib
import io
import json
import zipfile
from pathlib import Path

import pyarrow as pa
import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, with_conflicting_columns
from tests.support import to_multiset, frame, local_path
from wakeline.llm.archives.reader import (
    list_packages,
    read_index,
    read_records,
    resolve_revisits,
)
from wakeline.llm.archives.writer import write_packages
from wakeline.llm.archives.zip_directory import ArchiveError, ZipDirectory
from wakeline.llm.queries import archived_pages

PAGES_SCHEMA = "page_id bigint, url string, html string"


def sha1_base32(html: str | None) -> str:
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def write_third_party_package(
    path: Path, compression: int = zipfile.ZIP_STORED
) -> None:
    """Write a package of two WARC files, padded between records, and a multi-member gzip index."""
    index = gzip.compress(b'!meta 0 {"format": "cdxj"}\n')
    with zipfile.ZipFile(path, "w", compression) as package:
        for name, encode in {"a.warc": bytes, "b.warc.gz": gzip.compress}.items():
            content = b""
            for url in (f"{name}/1", f"{name}/2"):
                header = (
                    f"WARC/1.0\r\nwarc-type: resource\r\nWARC-Target-URI:\r\n {url}\r\n"
                )
                record = encode(
                    f"{header}Content-Length: {len(url)}\r\n\r\n{url}\r\n\r\n".encode()
                )
                entry = {"url": url, "filename": name, "offset": str(len(content))}
                line = json.dumps({**entry, "length": len(record)})
                index += gzip.compress(f"key 2024 {line}\n".encode())
                content += record + bytes(100_000)
            package.writestr(f"archive/{name}", content)
        package.writestr("indexes/index.cdx.gz", index)


@pytest.mark.parametrize("zip64", [False, True])
def test_zip_directory_matches_standard_library(monkeypatch, zip64):
    if zip64:
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
    members = {
        "empty": b"",
        "größe": b"PK\5\6" * 9,
        "packed": generate_text(400_000, 1).encode(),
    }
    content = io.BytesIO()
    with zipfile.ZipFile(content, "w") as archive:
        archive.comment = b"PK\5\6 a comment that looks like an end record"
        for name, data in members.items():
            archive.writestr(
                name, data, zipfile.ZIP_DEFLATED if name == "packed" else None
            )
    assert (b"PK\6\6" in content.getvalue()) == zip64

    directory = ZipDirectory(pa.BufferReader(content.getvalue()))
    assert {
        name: directory.open(m).read() for name, m in directory.members.items()
    } == members
    start = directory.data_offset(directory.members["größe"])
    assert content.getvalue()[start : start + 36] == members["größe"]


@pytest.mark.parametrize("content", [b"", b"PK\5\6", b"not a package, only some text"])
def test_rejects_file_without_central_directory(content):
    with pytest.raises(ArchiveError):
        ZipDirectory(pa.BufferReader(content))


def test_pages_round_trip_with_deduplicated_payloads(spark, tiny_tasks, tmp_path):
    htmls = [
        *EDGE_CASE_TEXTS,
        "\r\n\r\nWARC/1.1\r\n\r\n",
        generate_text(300_000, 1),
    ] * 2 + ["common"] * 30
    urls = [None, "", "http://a.test/two words\r\nWARC-Type: x", "http://é.test/\u2028"]
    rows = [(n, urls[n % 4], html) for n, html in enumerate(htmls)]
    rows += [rows[0], rows[-1], (None, None, "common")]
    pages_df = with_conflicting_columns(
        frame(spark, PAGES_SCHEMA, rows[::-1]), "payload", "digest"
    )
    pages_df.write.parquet(f"{tmp_path}/pages.parquet")

    def build_expected_row(page_id: int | None, html: str | None) -> tuple:
        first_page_id = [payload or "" for payload in htmls].index(html or "")
        record_fields = (
            ("response", None)
            if page_id in (first_page_id, None)
            else ("revisit", first_page_id)
        )
        return page_id, len((html or "").encode()), sha1_base32(html), *record_fields

    result_df = archived_pages(spark, str(tmp_path))
    assert to_multiset(result_df) == to_multiset(
        build_expected_row(page_id, html) for page_id, _, html in rows
    )


def test_written_packages_are_valid_and_support_filtered_reads(spark, tmp_path):
    rows = [
        (n, f"http://a.test/{n}", "tiny" if n % 2 else generate_text(50, n))
        for n in range(40)
    ]
    output_dir = f"{tmp_path}/a [b] 5%"
    packages_df = write_packages(
        frame(spark, PAGES_SCHEMA, rows), output_dir, None, 5, package_bytes=1000
    )
    assert to_multiset(list_packages(spark, output_dir)) == to_multiset(
        packages_df.select("path")
    )
    for path, record_count in packages_df.collect():
        with zipfile.ZipFile(local_path(path)) as package:
            assert package.testzip() is None and record_count < 5
            content = gzip.decompress(package.read("archive/data.warc.gz"))
            assert content.count(b"WARC/1.1") == record_count
    filtered_df = read_records(
        read_index(packages_df).where("url LIKE '%/1_'"), split_bytes=300
    )
    assert to_multiset(filtered_df.select("url", "payload")) == to_multiset(
        (u, h.encode()) for _, u, h in rows[10:20]
    )


def test_reads_third_party_packages_and_reports_unsupported_filename(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
    write_third_party_package(tmp_path / "good.wacz")
    paths_df = frame(spark, "path string", [(f"{tmp_path}/good.wacz",)] * 2 + [(None,)])
    records = read_records(read_index(paths_df)).collect()
    assert len(records) == 4 and all(row.payload.decode() == row.url for row in records)

    write_third_party_package(tmp_path / "deflated.wacz", zipfile.ZIP_DEFLATED)
    with pytest.raises(Exception, match=r"deflated\.wacz.*compressed as a whole"):
        read_index(list_packages(spark, str(tmp_path))).collect()


def test_empty_input_returns_no_records(spark, tmp_path):
    packages_df = write_packages(frame(spark, PAGES_SCHEMA, []), str(tmp_path))
    assert resolve_revisits(read_records(read_index(packages_df))).isEmpty()
