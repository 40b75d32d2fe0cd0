"""Schema definitions for the input tables."""

_FILE_ENTRY_SCHEMA = {
    "path": "string",
    "parent": "string",
    "name": "string",
    "depth": "int",
    "is_dir": "boolean",
    "is_hidden": "boolean",
    "size_bytes": "bigint",
}

TABLE_SCHEMAS: dict[str, dict[str, str]] = {
    "library_files": {**_FILE_ENTRY_SCHEMA, "modified": "timestamp"},
    "raw_tags": {
        "path": "string",
        "tags": "map<string,array<string>>",
        "raw_keys": "array<string>",
        "picture": "struct<mime:string,data:binary>",
        "duration_s": "int",
        "error": "string",
    },
    "scan_failures": {"path": "string", "reason": "string"},
    "mp3_heads": {"path": "string", "head": "binary"},
    "album_exceptions": {
        "artist": "string",
        "album": "string",
        "type": "string",
        "path": "string",
    },
    "review_decisions": {
        "seq": "bigint",
        "rule": "string",
        "album_path": "string",
        "action": "string",
        "value": "string",
        "selection": "string",
        "note": "string",
        "decided_at": "timestamp",
    },
    "album_info": {
        "artist": "string",
        "album": "string",
        "response_json": "string",
        "fetched_at": "timestamp",
    },
    "album_pages": {"url": "string", "html": "string", "fetched_at": "timestamp"},
    "cover_blobs": {"url": "string", "content": "binary", "fetched_at": "timestamp"},
    "year_review": {"line_no": "bigint", "line": "string"},
    "tag_edits": {
        "seq": "bigint",
        "path": "string",
        "tag_key": "string",
        "op": "string",
        "old_value": "string",
        "new_value": "string",
        "queued_at": "timestamp",
    },
    "file_edits": {
        "seq": "bigint",
        "path": "string",
        "op": "string",
        "new_path": "string",
        "content": "binary",
        "queued_at": "timestamp",
    },
    "library_events": {
        "event_id": "bigint",
        "event_time": "timestamp",
        "op": "string",
        **_FILE_ENTRY_SCHEMA,
        "tags": "map<string,array<string>>",
        "raw_keys": "array<string>",
        "duration_s": "int",
        "error": "string",
        "moved_from": "string",
        "received_at": "timestamp",
    },
}

# Tables produced by a scan and used to build the catalog.
SCANNED_TABLES = ("library_files", "raw_tags")

# Maps each table of raw web responses to the table that stores its extracted fields.
EXTRACTED_FIELD_TABLES = {
    "album_info": "answer_fields",
    "album_pages": "page_fields",
    "cover_blobs": "image_fields",
}

LISTING_COLUMNS = tuple(TABLE_SCHEMAS["library_files"])


def get_schema_ddl(table_name: str) -> str:
    """Return a table's schema as a DDL string for Spark readers."""
    return ", ".join(
        f"`{column}` {data_type}"
        for column, data_type in TABLE_SCHEMAS[table_name].items()
    )
