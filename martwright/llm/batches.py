"""Helpers for running vectorised code on Spark's Arrow batches in chunks of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Intermediate arrays are many times larger than the input text. This chunk size keeps them in the CPU cache.
CHUNK_BYTES = 1 << 20

# The JVM and Python hold several copies of each batch, all outside the executor heap.
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 * CHUNK_BYTES


def configure_workers(spark: SparkSession) -> None:
    """Limit the Arrow batch size for Python workers, unless the session already sets one.

    In local mode, also default the workers' ``PYTHONPATH`` to this library. On a cluster it must be installed.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)
    if spark.sparkContext.master.startswith("local"):
        spark.sparkContext.environment.setdefault(
            "PYTHONPATH", str(Path(__file__).parents[2])
        )


def map_text_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Mapping[str, object]],
    schema_ddl: str,
) -> DataFrame:
    """Apply ``func`` to each chunk of rows, with ``schema_ddl`` as the output schema; ``text`` must not be null."""
    configure_workers(df.sparkSession)
    spark_schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunk_texts(batch["text"]):
                yield pa.record_batch(func(batch[chunk]), schema=arrow_schema)

    return df.mapInArrow(process_chunks, spark_schema)


def apply_text_udf(
    text: Column, func: Callable[[pa.Array], np.ndarray], return_type: str
) -> Column:
    """Apply ``func`` as an Arrow UDF that returns one number per text; nulls are treated as empty strings."""
    configure_workers(SparkSession.active())

    def process_chunks(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate([func(texts[chunk]) for chunk in chunk_texts(texts)])
        )

    return F.arrow_udf(process_chunks, return_type)(F.coalesce(text, F.lit("")))


def chunk_texts(texts: pa.Array) -> list[slice]:
    """Split texts into contiguous slices, each exceeding ``CHUNK_BYTES`` by at most its last text."""
    return chunk_by_size(byte_lengths(texts), CHUNK_BYTES)


def chunk_by_size(sizes: np.ndarray, target_size: int) -> list[slice]:
    """Split items into contiguous slices, each exceeding ``target_size`` by at most its last item."""
    starts = np.flatnonzero(
        np.diff(sizes_to_offsets(sizes)[:-1] // target_size, prepend=-1)
    ).tolist()
    return [slice(start, end) for start, end in pairwise([*starts, len(sizes)])]


def byte_lengths(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).to_numpy().astype(np.int64)


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Convert texts to UTF-8 ``bytes``, whose ``split`` and ``lower`` handle only ASCII whitespace and letters."""
    return texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False).tolist()


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated bytes, and each text's start offset plus the final end offset."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split ``data`` into binary values at the given element offsets; the inverse of ``flatten_bytes``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Convert the sizes of contiguous groups to their start offsets, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def expand_group_indices(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given group sizes, return each element's group index and its position within that group."""
    group_indices = np.repeat(np.arange(len(sizes)), sizes)
    return (
        group_indices,
        np.arange(len(group_indices)) - sizes_to_offsets(sizes)[group_indices],
    )
