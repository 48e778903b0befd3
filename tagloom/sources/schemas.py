"""Required columns and data types for each input table."""

Schema = dict[str, str]

# Daily address tags. Contains duplicates, and any value can be null or malformed.
TAGS: Schema = {
    "ipid": "string",
    "tagid": "string",
    "tagweight": "string",
    "dt": "string",
}

# The same table with each row's ingestion time, for jobs that handle late-arriving data.
TAG_FEED: Schema = {**TAGS, "loaded_at": "timestamp_ntz"}

# Undated address-tag pairs with an open vocabulary.
ENTITY_TAGS: Schema = {"ipid": "string", "tagid": "string"}

# Documents queued for the search index. Rows with the same record_id are duplicates.
INDEX_RECORDS: Schema = {
    "record_id": "bigint",
    "doc_id": "string",
    "doc": "string",
    "updated_at": "timestamp_ntz",
}

# Analyst verdicts. An address can have more than one.
VERDICTS: Schema = {
    "verdict_id": "bigint",
    "ipid": "string",
    "malicious": "boolean",
    "decided_at": "timestamp_ntz",
}

# Manually maintained address ranges with inclusive bounds. May be nested, overlapping or duplicated.
ADDRESS_RANGES: Schema = {
    "range_id": "bigint",
    "first_addr": "bigint",
    "last_addr": "bigint",
    "holder": "string",
    "is_excluded": "boolean",
}

# Points per tag, one row for each tag.
SCORECARD: Schema = {"tagid": "string", "points": "int"}

# Effective-dated scorecard changes: adopted ones in the card "live", proposals in other cards.
SCORECARD_REVISIONS: Schema = {
    "revision_id": "bigint",
    "card": "string",
    "tagid": "string",
    "points": "int",
    "valid_from": "date",
}

# Saved searches over tags.
SEGMENTS: Schema = {
    "segment_id": "bigint",
    "all_of": "array<string>",
    "any_of": "array<string>",
    "none_of": "array<string>",
}


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark readers."""
    return ", ".join(f"{name} {dtype}" for name, dtype in schema.items())
