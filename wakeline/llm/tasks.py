"""Helpers for running vectorised Python functions on text inside Spark tasks."""

import zipfile
from collections.abc import Callable, Iterator
from io import BytesIO
from itertools import pairwise
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from wakeline.session import create_app_scoped_folder

# Intermediate arrays are tens of times larger than their text, so process Arrow batches in chunks.
CHUNK_BYTES = 1 << 20

_shipped_to = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Ship this library to the executors once per SparkContext, so they need not install it."""
    context = spark.sparkContext
    if context in _shipped_to:
        return
    package_dir = Path(__file__).parents[1]
    buffer = BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    folder = create_app_scoped_folder(spark, "library")
    zip_name = f"{folder.name}.zip"
    folder.publish(zip_name, buffer.getvalue())
    context.addPyFile(f"{folder.path}/{zip_name}")
    _shipped_to.add(context)


def map_texts(
    texts: Column,
    func: Callable[[pa.Array], pa.Array],
    result_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``func`` as an Arrow UDF with one result per text. Nulls are passed as empty strings."""
    ship_library(SparkSession.active())

    @F.arrow_udf(result_type)
    def apply_in_chunks(batch: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(chunk) for chunk in iter_text_chunks(batch, chunk_bytes)]
        )

    return apply_in_chunks(texts.cast("string"))


def iter_text_chunks(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.Array]:
    """Yield consecutive chunks of whole texts, replacing nulls with empty strings.

    Unused Arrow memory is released at the end; otherwise a Python worker would stay at peak usage.
    """
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    boundaries = np.flatnonzero(np.diff(np.cumsum(sizes) // chunk_bytes)) + 1
    for start, end in pairwise([0, *boundaries, len(texts)]):
        yield texts[start:end].fill_null("")
    pa.default_memory_pool().release_unused()


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    return texts.cast(pa.large_binary()).to_pylist()


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
