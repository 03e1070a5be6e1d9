"""Read records directly from WACZ packages without extracting ZIP members.

The indexes are loaded into a DataFrame of byte ranges that can be filtered, for example by URL.
The ranges are then partitioned by offset, so a package of any size can be read in parallel.
"""

import gzip
import json
import re
import zlib
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import cache
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from wakeline.llm.archives import warc
from wakeline.llm.archives.writer import resolve_file_system
from wakeline.llm.archives.zip_directory import STORED, ArchiveError, ZipDirectory
from wakeline.llm.tasks import ship_library
from wakeline.operators.joins import join_with_salting
from wakeline.session import materialize, get_shuffle_partitions
from wakeline.sources.folder import literal_path

SPLIT_BYTES = 4 << 20

# Gaps smaller than this are cheaper to read through than to skip.
_MAX_GAP_BYTES = 64 << 10
_BATCH_ROWS = 256
_INDEX_NAME_PATTERN = re.compile(r"indexes/.*\.cdxj?(\.gz)?")
_INDEX_ENTRY_SCHEMA = pa.schema(
    {"path": "string", "url": "string", "offset": "int64", "length": "int64"}
)
_RECORD_SCHEMA = pa.schema(
    {
        "page_id": "string",
        "url": "string",
        "record_type": "string",
        "record_id": "string",
        "refers_to_record": "string",
        "payload": "binary",
        "payload_digest": "string",
    }
)


def list_packages(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the ``path`` of every package, for folders without a manifest."""
    reader = spark.read.format("binaryFile")
    reader = reader.options(recursiveFileLookup=True, pathGlobFilter="*.wacz")
    return reader.load(literal_path(folder)).select("path")


def read_index(packages_df: DataFrame) -> DataFrame:
    """Return ``(path, url, offset, length)`` for each indexed record in the packages at ``path``.

    Offsets are relative to the start of the package. Null and duplicate paths are dropped, and
    other columns are ignored. To avoid silent data loss, the job fails with the package's path if
    it is corrupt, has no index or has ZIP-compressed WARC members.
    """
    ship_library(packages_df.sparkSession)
    paths_df = packages_df.select("path").dropna()
    partitioned_df = paths_df.repartition(
        get_shuffle_partitions(packages_df.sparkSession), "path"
    ).distinct()
    return partitioned_df.mapInArrow(
        _read_index_batches, from_arrow_schema(_INDEX_ENTRY_SCHEMA)
    )


def read_records(index_df: DataFrame, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """Read the WARC record referenced by each index row.

    The output columns are ``page_id``, ``url``, ``record_type``, ``record_id``,
    ``refers_to_record``, ``payload`` and ``payload_digest``. The digest is computed from the bytes
    read. Revisit records have a null payload and digest, and missing header fields are null.
    """
    ship_library(index_df.sparkSession)
    split = F.floor(F.col("offset") / split_bytes).alias("split")
    ranges_df = index_df.select("path", split, "offset", "length")
    partitioned_df = ranges_df.repartition(
        get_shuffle_partitions(index_df.sparkSession), "path", "split"
    )
    sorted_df = partitioned_df.sortWithinPartitions("path", "offset")
    return sorted_df.mapInArrow(_read_record_batches, from_arrow_schema(_RECORD_SCHEMA))


def resolve_revisits(records_df: DataFrame) -> DataFrame:
    """Return each record's payload size and digest, resolving revisits to their original page.

    The output columns are ``page_id``, ``url``, ``record_type``, ``payload_bytes``,
    ``payload_digest`` and ``refers_to``. The last three are null for a revisit whose original
    response is missing from the input.
    """
    metadata_df = materialize(
        records_df.selectExpr(
            "* EXCEPT (payload)", "bigint(length(payload)) AS payload_bytes"
        )
    )
    record_cols = ("page_id", "url", "record_type")
    payload_cols = ("payload_bytes", "payload_digest")
    is_revisit = F.col("record_type").eqNullSafe(warc.REVISIT)
    non_revisits_df = metadata_df.where(~is_revisit)
    originals_df = non_revisits_df.groupBy("record_id").agg(
        *(F.min(name).alias(name) for name in payload_cols),
        F.min("page_id").alias("refers_to"),
    )
    revisits_df = metadata_df.where(is_revisit).selectExpr(
        *record_cols, "refers_to_record AS record_id"
    )
    resolved_df = join_with_salting(
        revisits_df, originals_df, "record_id", "left", record_cols
    ).drop("record_id")
    return non_revisits_df.select(*record_cols, *payload_cols).unionByName(
        resolved_df, allowMissingColumns=True
    )


@contextmanager
def _open_package(path: str) -> Iterator[pa.NativeFile]:
    fs, fs_path = resolve_file_system(path)
    with fs.open_input_file(fs_path) as source:
        try:
            yield source
        except (ValueError, KeyError, EOFError, zlib.error, gzip.BadGzipFile) as error:
            raise ArchiveError(f"{path}: {error!r}") from error


def _read_index_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path in batch["path"].to_pylist():
            with _open_package(path) as source:
                entries = (
                    (path, *entry)
                    for entry in _read_index_entries(ZipDirectory(source))
                )
                yield from _to_record_batches(
                    entries, _INDEX_ENTRY_SCHEMA, 16 * _BATCH_ROWS
                )


def _read_index_entries(
    directory: ZipDirectory,
) -> Iterator[tuple[str | None, int, int]]:
    @cache
    def get_member_range(filename: str) -> tuple[int, int]:
        member = directory.members[f"archive/{filename.removeprefix('archive/')}"]
        if member.method != STORED:
            raise ArchiveError(f"{member.name} is compressed as a whole")
        return directory.data_offset(member), member.size

    index_names = list(filter(_INDEX_NAME_PATTERN.fullmatch, directory.members))
    if not index_names:
        raise ArchiveError("no index")
    for name in index_names:
        stream = directory.open(directory.members[name])
        for line in gzip.open(stream) if name.endswith(".gz") else stream:
            if line.strip() and not line.startswith(b"!meta "):
                entry = json.loads(line.split(b" ", 2)[-1])
                start, size = get_member_range(entry["filename"])
                offset = int(entry["offset"])
                length = int(entry["length"])
                if not 0 <= offset <= offset + length <= size:
                    raise ArchiveError(f"{name} points outside {entry['filename']}")
                yield entry.get("url"), start + offset, length


def _read_record_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (
        row
        for batch in batches
        for row in zip(*batch.to_pydict().values(), strict=True)
    )
    for (path, _), split_rows in groupby(rows, itemgetter(0, 1)):
        with _open_package(path) as source:
            raw_records = _read_ranges(source, [row[2:] for row in split_rows])
            yield from _to_record_batches(
                map(_decode_record_row, raw_records), _RECORD_SCHEMA, _BATCH_ROWS
            )


def _read_ranges(
    source: pa.NativeFile, ranges: list[tuple[int, int]]
) -> Iterator[bytes]:
    """Yield the bytes of sorted ``(offset, length)`` ranges, coalescing nearby reads."""
    first = 0
    for last, (offset, length) in enumerate(ranges):
        if (
            last + 1 == len(ranges)
            or ranges[last + 1][0] > offset + length + _MAX_GAP_BYTES
        ):
            coalesced, first = ranges[first : last + 1], last + 1
            start = coalesced[0][0]
            data = source.read_at(max(map(sum, coalesced)) - start, start)
            yield from (
                data[pos - start : pos - start + size] for pos, size in coalesced
            )


def _decode_record_row(data: bytes) -> tuple:
    record = warc.decode_record(data)
    header_names = ("page-id", "target-uri", "type", "record-id", "refers-to")
    fields = [record.fields.get(f"warc-{name}") for name in header_names]
    if record.fields.get("warc-type") == warc.REVISIT:
        return *fields, None, None
    return *fields, record.payload, warc.payload_digest(record.payload)


def _to_record_batches(
    rows: Iterable[tuple], schema: pa.Schema, batch_size: int
) -> Iterator[pa.RecordBatch]:
    for batch_rows in batched(rows, batch_size):
        yield pa.record_batch(list(zip(*batch_rows, strict=True)), schema)
