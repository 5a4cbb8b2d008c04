"""Helpers for running Python on Arrow batches in Spark tasks and for materializing intermediate DataFrames."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cartilha.scratch import materialize
from cartilha.shipping import ship_library

Batches = Iterable[pa.RecordBatch]

# Text is processed this many bytes at a time, which bounds a task's array sizes regardless of Spark's batch size.
MAX_SLICE_BYTES = 4 << 20

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def map_batches(
    df: DataFrame,
    function: Callable[[Batches], Iterable[Sequence]],
    schema: StructType | str,
) -> DataFrame:
    """Run ``mapInArrow`` with a ``function`` that yields sequences of columns (Arrow arrays, NumPy arrays or lists)."""
    ship_library(df.sparkSession)
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def generate_record_batches(batches: Batches) -> Batches:
        for columns in function(batches):
            yield pa.record_batch(list(columns), schema=arrow_schema)

    return df.mapInArrow(generate_record_batches, schema)


def make_arrow_udf(
    spark: SparkSession, function: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create a UDF that calls ``function`` with one Arrow array per argument."""
    ship_library(spark)
    return arrow_udf(function, return_type)


def split_batch(
    batch: pa.RecordBatch, weights: np.ndarray, max_weight: int
) -> Iterator[pa.RecordBatch]:
    """Split a batch into slices with a total weight of at most ``max_weight``. An oversized row gets its own slice."""
    cumulative = np.cumsum(weights, dtype=np.int64)
    start = 0
    while start < len(batch):
        stop = max(
            start + 1,
            int(
                np.searchsorted(
                    cumulative, cumulative[start] - weights[start] + max_weight, "right"
                )
            ),
        )
        yield batch.slice(start, stop - start)
        start = stop


def split_text_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Split batches to hold at most ``MAX_SLICE_BYTES`` of ``text``, which must be non-null. Texts are never split."""
    for batch in batches:
        yield from split_batch(
            batch, pc.binary_length(batch["text"]).to_numpy(), MAX_SLICE_BYTES
        )


def iter_utf8_bytes(texts: pa.Array) -> Iterator[bytes]:
    """Lazily yield the UTF-8 bytes of each text."""
    return (text.as_py() for text in texts.cast(pa.large_binary()))


def stored(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` in the shared scratch directory and delete its shuffle files once the write completes."""
    with freeing_shuffles(df.sparkSession):
        return materialize(df, label)


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete each query's shuffle files when the query finishes, for the duration of the ``with`` block.

    Spark otherwise keeps them until garbage collection, so disk usage would accumulate over the steps of a long job.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
