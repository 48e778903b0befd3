"""JSON serialization for the search index: score documents and bulk request lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    lit,
    map_concat,
    map_filter,
    map_from_arrays,
    replace,
    struct,
    to_json,
)

# Existing indexes and their consumers depend on these names, including the misspelled score key.
DEFAULT_INDEX = "ip_tag"
DEFAULT_SCORE_KEY = "sorce"
BULK_DOC_TYPE = "_doc"
SINGLE_DOC_TYPE = "repo"


def score_document(score_key: str = DEFAULT_SCORE_KEY) -> Column:
    """Serialize a scored profile as flat JSON: four reserved keys, then each tag with its points.

    Tags that collide with a reserved key are not emitted as separate keys.
    """
    reserved = {
        "ip": "ip",
        score_key: "score",
        "tag_time": "tag_time",
        "tagList": "tag_list",
    }
    if len(reserved) < 4:
        raise ValueError(
            f"the score key {score_key!r} is already a key of the document"
        )
    base_fields = map_from_arrays(
        lit(list(reserved)),
        array(*[col(column).cast("variant") for column in reserved.values()]),
    )
    tag_fields = map_filter("tag_points", lambda tag, _: ~tag.isin(*reserved))
    return to_json(map_concat(base_fields, tag_fields.cast("map<string,variant>")))


def daily_document_id() -> Column:
    """Build the deterministic ID ``<tag_time>_<ip>``, so retries overwrite the same document."""
    return concat_ws("_", "tag_time", "ip")


def bulk_action_line(index: str, doc_id: Column, action: str = "index") -> Column:
    """Build a bulk request action line. A null ID is omitted so that the index generates one."""
    metadata = struct(lit(index).alias("_index"), doc_id.alias("_id"))
    return to_json(struct(metadata.alias(action)), {"ignoreNullFields": "true"})


def replace_newlines(doc: Column | str) -> Column:
    """Replace every carriage return and line feed in a document with a space."""
    return replace(replace(doc, lit("\r"), lit(" ")), lit("\n"), lit(" "))
