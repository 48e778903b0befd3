"""Count tag co-occurrences as the Gram matrix of the basket-tag matrix.

Each task computes the product for its own baskets, packed by ``bitsets``, and Spark sums the
results. Pairs are never materialized per basket, and a dense basket costs no more than a sparse
one. Column 0 is always 1, so the same product also gives per-tag counts and the basket count.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, when

from tagloom.algorithms.bitsets import unpack_bits, to_word_matrix
from tagloom.workers import split_batches, coalesce_batches, register_pickle_by_value

register_pickle_by_value(__name__)

# Far below 2**24, so that single-precision sums of ones are exact.
BASKETS_PER_CHUNK = 250_000
BASKETS_PER_BLOCK = 1024


def count_cooccurrences(
    packed: DataFrame, scope: Sequence[str] = (), min_count: int = 1
) -> DataFrame:
    """Count code pairs ``a`` >= ``b`` in the ``bits`` of at least ``min_count`` rows per scope.

    Returns ``count_a``, ``count_b``, ``count_ab`` and the scope's ``n_baskets``. If ``other_bits``
    is present, ``b`` ranges over all of its codes instead. If ``weights`` is present, its values
    replace the 1s and ``count_ab`` is a double.
    """

    def get_marginal_count(code_col: str, count_col: str, partition_col: str) -> Column:
        value = when(col(code_col) == 0, col(count_col)).cast("long")
        return F.max(value).over(Window.partitionBy(*scope, partition_col))

    return (
        _cells(packed, list(scope))
        .filter((col("count_ab") >= min_count) | (least("a", "b") == 0))
        .withColumn("count_b", get_marginal_count("a", "count_ab", partition_col="b"))
        .withColumns(
            {
                "count_a": get_marginal_count("b", "count_ab", partition_col="a"),
                "n_baskets": get_marginal_count("b", "count_b", partition_col="a"),
            }
        )
        .filter(least("a", "b") > 0)
        .select(*scope, "a", "b", "count_a", "count_b", "count_ab", "n_baskets")
    )


def build_cooccurrence_matrix(packed: DataFrame, n_bits: int) -> np.ndarray:
    """Return the basket count for each code pair as a symmetric matrix of at most 8 MiB."""
    a, b, count_ab = (
        column.to_numpy() for column in _cells(packed, []).toArrow().columns
    )
    matrix = np.zeros((n_bits, n_bits))
    matrix[a, b] = matrix[b, a] = count_ab
    matrix[0, :] = matrix[:, 0] = 0
    return matrix


def _cells(packed: DataFrame, scope: list[str]) -> DataFrame:
    def compute_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        products = (
            _sparse_cooccurrences(baskets, scope)
            for chunk in coalesce_batches(batches, BASKETS_PER_CHUNK)
            for baskets in _split_by_scope(chunk.combine_chunks(), scope)
        )
        for cells in coalesce_batches(products, BASKETS_PER_CHUNK):
            yield from cells.combine_chunks().to_batches()

    matrix_cols = [
        name for name in ("bits", "other_bits", "weights") if name in packed.columns
    ]
    fields = [*map(" ".join, packed.select(*scope).dtypes), "a int", "b int"]
    fields.append("n double" if "weights" in matrix_cols else "n bigint")
    partial_counts = packed.select(*scope, *matrix_cols).mapInArrow(
        compute_partial_counts, ", ".join(fields)
    )
    return partial_counts.groupBy(*scope, "a", "b").agg(F.sum("n").alias("count_ab"))


def _split_by_scope(chunk: pa.Table, scope: list[str]) -> Iterator[pa.Table]:
    if not scope:
        yield chunk
        return
    indexed = chunk.select(scope).append_column(
        "row", pa.array(np.arange(chunk.num_rows))
    )
    groups = indexed.group_by(scope, use_threads=False).aggregate([("row", "list")])
    for row_indices in groups["row_list"]:
        yield chunk.take(row_indices.values)


def _sparse_cooccurrences(baskets: pa.Table, scope: list[str]) -> pa.RecordBatch:
    """Return the non-zero co-occurrence counts for one scope, computed only over codes in use."""
    two_sided, weighted = (
        name in baskets.column_names for name in ("other_bits", "weights")
    )
    a_codes = _codes_in_use(baskets["bits"])
    b_codes = _codes_in_use(baskets["other_bits"]) if two_sided else a_codes
    counts = np.zeros(
        (len(a_codes), len(b_codes)), np.float64 if weighted else np.float32
    )
    for block in split_batches(baskets.to_batches(), BASKETS_PER_BLOCK):
        left = _dense_cooccurrences(
            block["bits"], a_codes, block["weights"] if weighted else None
        )
        counts += left.T @ (
            _dense_cooccurrences(block["other_bits"], b_codes) if two_sided else left
        )
    if not two_sided:
        counts[1:] = np.tril(counts)[1:]
    a, b = np.nonzero(counts)
    return pa.record_batch(
        {
            **{name: pa.repeat(baskets[name][0], len(a)) for name in scope},
            "a": a_codes[a],
            "b": b_codes[b],
            "n": counts[a, b] if weighted else counts[a, b].astype(np.int64),
        }
    )


def _codes_in_use(bits: pa.ChunkedArray) -> np.ndarray:
    used_codes = np.flatnonzero(unpack_bits(np.bitwise_or.reduce(to_word_matrix(bits))))
    return np.insert(used_codes, 0, 0).astype(np.int32)


def _dense_cooccurrences(
    bits: pa.Array, codes: np.ndarray, weights: pa.Array | None = None
) -> np.ndarray:
    indicators = unpack_bits(to_word_matrix(bits))[:, codes]
    matrix = indicators.astype(np.float32 if weights is None else np.float64)
    if weights is not None:
        matrix[indicators == 1] = pc.list_flatten(weights).to_numpy()
    matrix[:, 0] = 1
    return matrix
