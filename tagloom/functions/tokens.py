"""Tag and token helpers. A token is ``tagid:tagweight``; a profile is an address's token set."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    bit_xor,
    concat,
    concat_ws,
    contains,
    count,
    lit,
    map_entries,
    rlike,
    struct,
    substring,
    substring_index,
    transform,
    trim,
    when,
    xxhash64,
)

_TAG_CODE = r"\A[A-Z0-9]{7}_[0-9]{3}\z"


def encode_token(tagid: Column | str, tagweight: Column | str) -> Column:
    """Build ``tagid:tagweight``, truncated at any second colon. A null weight is omitted."""
    return substring_index(concat_ws(":", tagid, tagweight), ":", 2)


def token_tag(token: Column | str) -> Column:
    """Extract the tag before a token's colon, trimming surrounding spaces."""
    return trim(substring_index(token, ":", 1))


def token_weight(token: Column | str) -> Column:
    """Extract the weight after a token's colon, or null if there is no colon."""
    return when(contains(token, lit(":")), substring_index(token, ":", -1))


def render_tag_list(tokens: Column | str) -> Column:
    """Format an array of tokens as ``{t1:w1, t2:w2}``."""
    return concat(lit("{"), array_join(tokens, ", "), lit("}"))


def render_tag_points(tag_points: Column | str) -> Column:
    """Format a tag-to-points map as ``t1=5,t2=0``."""
    entries = transform(
        map_entries(tag_points),
        lambda entry: concat_ws("=", entry["key"], entry["value"]),
    )
    return array_join(entries, ",")


def is_tag_code(tagid: Column | str) -> Column:
    """Check that a tag has the format ``<family>_<level>``, such as ``A11U004_007``."""
    return rlike(tagid, lit(_TAG_CODE))


def tag_family(tagid: Column | str) -> Column:
    """Extract the seven-character family before a tag code's underscore."""
    return substring(tagid, 1, 7)


def tag_level(tagid: Column | str) -> Column:
    """Extract the three-digit level after a tag code's underscore."""
    return substring(tagid, 9, 3)


def set_fingerprint(tagid: Column | str) -> Column:
    """Aggregate distinct tags into their ``size`` and a 128-bit hash, without collecting a list."""
    hashes = [
        bit_xor(xxhash64(lit(seed), tagid)).alias(f"half_{seed}") for seed in (1, 2)
    ]
    return struct(count("*").alias("size"), *hashes)
