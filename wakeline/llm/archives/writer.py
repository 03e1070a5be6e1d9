"""Write pages to WACZ packages, deduplicating identical payloads."""

import hashlib
import json
import posixpath
import re
import uuid
import zipfile
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime
from itertools import chain
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.functions.clock import utc_now
from wakeline.llm.archives import warc
from wakeline.llm.tasks import ship_library
from wakeline.operators.joins import detect_hot_keys, join_with_salting
from wakeline.session import materialize
from wakeline.sources.folder import Folder, ManagedFolder, literal_path

PACKAGE_BYTES = 1 << 30
# Cap the records per package because its index is sorted in memory.
PACKAGE_RECORDS = 200_000

_MANIFEST_SCHEMA = "path string, records bigint"
_UNSAFE_HEADER_CHARS = re.compile(r"[\0- \x7f]")
_WARC_NAME = "data.warc.gz"
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"


class _Page(NamedTuple):
    page_id: int | None
    url: str | None
    payload: bytes
    first_id: int | None

    @property
    def target_uri(self) -> str:
        return _UNSAFE_HEADER_CHARS.sub(
            lambda match: quote(match[0]), self.url or "about:blank"
        )


def write_packages(
    pages_df: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    package_bytes: int = PACKAGE_BYTES,
    compression: int = 3,
) -> DataFrame:
    """Write one WARC record per ``(page_id, url, html)`` row to a new subfolder of ``folder``.

    Among pages sharing a payload of at least ``min_revisit_bytes``, the one with the smallest id
    is written as a response and the rest as revisits. Null html becomes an empty payload, and
    payload size is unlimited. Rows with a null id and duplicates of a response row are always
    responses. A null URL is written as ``about:blank``; spaces and control characters in URLs are
    percent-encoded. Other columns are ignored, and empty input produces no packages.

    Returns a ``(path, records)`` row per package, also saved alongside them as ``manifest``. Only
    successful tasks add to the manifest, so orphaned files from lost executors are never read.
    """
    spark = pages_df.sparkSession
    ship_library(spark)
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    hashed_df = pages_df.select(
        F.col("page_id").cast("bigint"),
        F.col("url").cast("string"),
        payload.alias("payload"),
        F.sha2(payload, 256).alias("digest"),
    )
    duplicates_df = materialize(
        hashed_df.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first_id"), F.count("*").alias("pages"))
        .where("pages > 1")
    )
    hot_keys = detect_hot_keys(duplicates_df, "digest", counted_as="pages")
    joined_df = join_with_salting(
        hashed_df, duplicates_df, "digest", "left", ["page_id"], hot_keys
    )

    output_dir = ManagedFolder(Folder(spark, folder), "crawl").path
    writer = _PackageWriter(
        output_dir, captured_at or utc_now(), package_bytes, compression
    )
    manifest_df = joined_df.select(*_Page._fields).mapInArrow(
        writer.write_all, _MANIFEST_SCHEMA
    )
    manifest_df.write.parquet(f"{output_dir}/manifest")
    return spark.read.schema(manifest_df.schema).parquet(
        literal_path(f"{output_dir}/manifest")
    )


def resolve_file_system(path: str) -> tuple[FileSystem, str]:
    """Resolve a Spark-style path to a PyArrow file system and a path within it."""
    if path.startswith(("file:", "/")):
        return LocalFileSystem(), re.sub("^file:(//)?", "", path)
    return FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", path), safe=":/@"))


@dataclass(frozen=True)
class _PackageWriter:
    folder: str
    captured_at: datetime
    package_bytes: int
    compression: int

    def write_all(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pages = (_Page(**row) for batch in batches for row in batch.to_pylist())
        for first_page in pages:
            path = f"{self.folder}/{uuid.uuid4().hex}.wacz"
            fs, fs_path = resolve_file_system(path)
            fs.create_dir(posixpath.dirname(fs_path))
            with fs.open_output_stream(fs_path, buffer_size=1 << 20) as sink:
                record_count = self._write_package(sink, chain([first_page], pages))
            yield pa.record_batch({"path": [path], "records": [record_count]})

    def _write_package(self, sink: BinaryIO, pages: Iterator[_Page]) -> int:
        """Write pages until the package is full or the input ends, and return the record count."""
        index, size, checksum = [], 0, hashlib.sha256()
        with zipfile.ZipFile(sink, "w") as package:
            with package.open(f"archive/{_WARC_NAME}", "w", force_zip64=True) as member:
                for page in pages:
                    url = page.target_uri
                    digest = warc.payload_digest(page.payload)
                    record = self._record(page, url, digest)
                    member.write(record)
                    checksum.update(record)
                    index.append(self._index_line(url, digest, size, len(record)))
                    size += len(record)
                    if size >= self.package_bytes or len(index) >= PACKAGE_RECORDS:
                        break
            index_data = "".join(sorted(index)).encode()
            package.writestr("indexes/index.cdxj", index_data, zipfile.ZIP_DEFLATED)
            resources = [
                _resource_descriptor(
                    f"archive/{_WARC_NAME}", size, checksum.hexdigest()
                ),
                _resource_descriptor(
                    "indexes/index.cdxj",
                    len(index_data),
                    hashlib.sha256(index_data).hexdigest(),
                ),
            ]
            metadata = {
                "profile": "data-package",
                "wacz_version": "1.1.1",
                "resources": resources,
            }
            package.writestr("datapackage.json", json.dumps(metadata))
        return len(index)

    def _record(self, page: _Page, url: str, digest: str) -> bytes:
        def make_record_id(page_id: int | None) -> str:
            return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id}/{digest}')}>"

        is_revisit = page.page_id is not None and page.first_id not in (
            None,
            page.page_id,
        )
        fields = {
            "WARC-Type": warc.REVISIT if is_revisit else warc.RESPONSE,
            "WARC-Record-ID": make_record_id(page.page_id),
            "WARC-Date": f"{self.captured_at:%Y-%m-%dT%H:%M:%S}Z",
            "WARC-Target-URI": url,
            "WARC-Page-ID": page.page_id,
            "WARC-Payload-Digest": f"sha1:{digest}",
            "WARC-Profile": warc.IDENTICAL_PAYLOAD_PROFILE if is_revisit else None,
            "WARC-Refers-To": make_record_id(page.first_id) if is_revisit else None,
            "Content-Type": "application/http; msgtype=response",
        }
        block = _HTTP_HEAD if is_revisit else _HTTP_HEAD + page.payload
        return warc.encode_record(fields, block, self.compression)

    def _index_line(self, url: str, digest: str, offset: int, length: int) -> str:
        """Build a CDXJ line with a SURT-style key that sorts by reversed host, then by path."""
        host, _, path = url.lower().partition("#")[0].split("://", 1)[-1].partition("/")
        key = f"{','.join(reversed(host.split('.')))})/{path}"
        location = {"offset": offset, "length": length, "filename": _WARC_NAME}
        entry = json.dumps({"url": url, "digest": f"sha1:{digest}", **location})
        return f"{key} {self.captured_at:%Y%m%d%H%M%S} {entry}\n"


def _resource_descriptor(path: str, size: int, sha256: str) -> dict[str, object]:
    name = posixpath.basename(path)
    return {"name": name, "path": path, "bytes": size, "hash": f"sha256:{sha256}"}
