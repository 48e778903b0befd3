"""Run NumPy code over a DataFrame's text column in slices of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import Generic, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, sha2, struct, to_json, unhex
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tagloom.llm.arrays import lengths_to_bounds, run_start_mask
from tagloom.workers import register_pickle_by_value

register_pickle_by_value(__name__)

DOCUMENTS_SCHEMA = {
    "doc_id": "bigint",
    "text": "string",
    "lang": "string",
    "source": "string",
    "n_chars": "bigint",
}
BENCHMARK_SCHEMA = {"item_id": "string", "text": "string"}

SLICE_BYTES = 2 * 1024 * 1024

T = TypeVar("T")


def iter_text_slices(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Yield rows and their UTF-8 texts in slices of at most ``slice_bytes`` plus one text."""
    for batch in batches:
        texts = batch["text"].cast(pa.large_binary())
        byte_offsets = lengths_to_bounds(
            pc.binary_length(texts).fill_null(0).to_numpy()
        )[:-1]
        slice_starts = np.flatnonzero(run_start_mask(byte_offsets // slice_bytes))
        for start, end in pairwise([*slice_starts, len(texts)]):
            yield batch[start:end], [
                text or b"" for text in texts[start:end].to_pylist()
            ]
            # Arrow's allocator would otherwise retain freed memory for the lifetime of the worker.
            pa.default_memory_pool().release_unused()


def annotate(
    docs: DataFrame,
    compute_fn: Callable[[list[bytes]], Iterable],
    added_ddl: str,
    keep: Sequence[str],
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Return the ``keep`` columns followed by the computed columns declared in ``added_ddl``.

    ``compute_fn`` takes a slice's texts and returns one array per column. No shuffle is needed. A
    computed column replaces a ``keep`` column of the same name.
    """
    added_schema = StructType.fromDDL(added_ddl)
    keep = [name for name in keep if name.lower() not in added_schema.names]
    arrow_types = to_arrow_schema(added_schema).types

    def annotate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, texts in iter_text_slices(batches, slice_bytes):
            values = [
                pa.array(*pair)
                for pair in zip(compute_fn(texts), arrow_types, strict=True)
            ]
            yield pa.record_batch(
                batch.select(keep).columns + values, keep + added_schema.names
            )

    df = docs.select(
        *[name for name in keep if name != "text"], col("text").cast("string")
    )
    return df.mapInArrow(
        annotate_partition,
        StructType(df.select(*keep).schema.fields + added_schema.fields),
    )


def row_digest(*columns: str) -> Column:
    """Return a null-safe SHA-256 digest of the columns, for use as a join or grouping key."""
    return unhex(sha2(to_json(struct(*columns)), 256))


class CachedBroadcast(Generic[T]):
    """A broadcast value of bounded size that is deserialized once per Python worker.

    Unlike a plain broadcast, it includes its class definitions, and any caches on the value persist
    across tasks. Caches are only an optimization, so losing a worker does not affect results.
    """

    def __init__(self, spark: SparkSession, value: T):
        self._box = spark.sparkContext.broadcast({"packed": cloudpickle.dumps(value)})

    def get(self) -> T:
        """Return this process's copy of the value, deserializing it on first access."""
        cache = self._box.value
        if "value" not in cache:
            cache["value"] = cloudpickle.loads(cache["packed"])
        return cache["value"]
