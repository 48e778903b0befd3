"""Encode baskets as fixed-width bitsets, for vocabularies small enough to dictionary-encode.

Map-side aggregation reduces each basket to one compact row, regardless of its input row count.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_get,
    broadcast,
    col,
    collect_list,
    explode,
    expr,
    length,
    lit,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
)

from tagloom.scratch import MAX_BROADCAST_BYTES
from tagloom.workers import register_pickle_by_value

register_pickle_by_value(__name__)

MAX_TAGS = 1023
_WORD_BITS = 64


@dataclass(frozen=True)
class Vocabulary:
    """A vocabulary of ``size`` tags, with a broadcast lookup table from ``tagid`` to ``code``.

    Codes start at 1 and follow the tags' byte order. Code 0 is reserved for the basket itself.
    """

    codes: DataFrame
    size: int

    @classmethod
    def of(cls, df: DataFrame) -> Self | None:
        """Encode the distinct ``tagid``s, or return None if they exceed the count or byte limit."""
        distinct_tags = df.select(col("tagid").cast("binary")).distinct()
        tag_length = length("tagid")
        # Fetch only the lengths of long tags at first; collect them once all tags are known to fit.
        short_tag = when(
            tag_length <= MAX_BROADCAST_BYTES // (MAX_TAGS + 1), col("tagid")
        )
        tag_rows = distinct_tags.select(short_tag, tag_length).take(MAX_TAGS + 1)
        if (
            len(tag_rows) > MAX_TAGS
            or sum(row[1] for row in tag_rows) > MAX_BROADCAST_BYTES
        ):
            return None
        if any(row[0] is None for row in tag_rows):
            tag_rows = distinct_tags.collect()
        tags = [row[0] for row in tag_rows]
        table = pa.table(
            {
                "tagid": pa.array(sorted(tags), pa.binary()),
                "code": np.arange(len(tags)) + 1,
            }
        )
        codes = df.sparkSession.createDataFrame(table).select(
            col("tagid").cast("string"), col("code").cast("int")
        )
        return cls(broadcast(codes), len(tags))

    @property
    def n_bits(self) -> int:
        """The bitset width needed for all codes, rounded up to whole words."""
        return (self.size // _WORD_BITS + 1) * _WORD_BITS

    def pack(
        self, df: DataFrame, basket_cols: Sequence[str], weight: str | None = None
    ) -> DataFrame:
        """Pack each basket's tags into the ``bits`` array, dropping out-of-vocabulary tags.

        If rows are unique per basket and tag, a ``weight`` column may be given. Its values are
        collected into the ``weights`` array, ordered by code.
        """
        words_sql = ", ".join(
            f"bit_or(if(code div {_WORD_BITS} = {word}, shiftleft(1L, code % {_WORD_BITS}), 0))"
            for word in range(self.n_bits // _WORD_BITS)
        )
        input_cols = [*basket_cols, "tagid"]
        agg_exprs = [expr(f"array({words_sql}) AS bits")]
        if weight:
            sorted_weights = sort_array(collect_list(struct("code", weight)))
            input_cols.append(weight)
            agg_exprs.append(sorted_weights[weight].alias("weights"))
        return (
            df.select(*input_cols)
            .join(self.codes, "tagid")
            .groupBy(*basket_cols)
            .agg(*agg_exprs)
        )

    def unpack(self, packed: DataFrame) -> DataFrame:
        """Explode ``bits`` into one row per ``tagid``, keeping all input columns."""
        bit = explode(sequence(lit(0), lit(_WORD_BITS - 1))).alias("bit")
        return (
            packed.select("*", posexplode("bits").alias("place", "word"))
            .filter(col("word") != 0)
            .select("*", bit)
            .filter(bit_get("word", "bit") == 1)
            .join(self.codes, col("code") == col("place") * _WORD_BITS + col("bit"))
            .select(*packed.columns, "tagid")
        )

    def name_pairs(self, pairs: DataFrame) -> DataFrame:
        """Decode the codes ``a`` and ``b`` into the tags ``tag_a`` and ``tag_b``."""
        decoded = pairs.join(self.codes.toDF("tag_a", "a"), "a")
        decoded = decoded.join(self.codes.toDF("tag_b", "b"), "b")
        return decoded.select(
            *[{"a": "tag_a", "b": "tag_b"}.get(c, c) for c in pairs.columns]
        )


def to_word_matrix(bits: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a bitset column to a matrix with one row of words per bitset."""
    return pc.list_flatten(bits).to_numpy().reshape(len(bits), -1)


def unpack_bits(words: np.ndarray) -> np.ndarray:
    """Unpack words into one 0/1 indicator per code."""
    return np.unpackbits(words.astype("<i8").view(np.uint8), axis=-1, bitorder="little")
