"""Change detection for incremental scans: determine which audio files to read from the last scan's saved state."""

from pyspark.sql import DataFrame

ACTIONS = ("added", "removed", "reread", "retried", "kept", "carried")
NEEDS_READING = "action IN ('added', 'reread', 'retried')"

# Columns used to detect whether a file has changed since it was last read.
FINGERPRINT_COLUMNS = ("path", "size_bytes", "modified")


def classify_file_actions(
    audio_files: DataFrame, read_records: DataFrame | None
) -> DataFrame:
    """Return ``size_bytes``, ``modified`` and ``action`` for each ``path`` that is listed now or was read before.

    A file is ``added`` or ``removed``, ``reread`` if its size or modification time has changed or is unknown,
    ``retried`` if the last read failed, and otherwise ``kept``.
    """
    current = audio_files.select(*FINGERPRINT_COLUMNS)
    if read_records is None:
        return current.selectExpr("*", "'added' AS action")
    action_expr = """CASE WHEN before IS NULL THEN 'added'
                     WHEN listed IS NULL THEN 'removed'
                     WHEN (size_bytes = before.size_bytes AND modified = before.modified) IS NOT TRUE THEN 'reread'
                     WHEN before.failed THEN 'retried'
                     ELSE 'kept' END"""
    previous = read_records.selectExpr(
        "path", "struct(size_bytes, modified, failed) AS before"
    )
    joined = current.selectExpr("*", "true AS listed").join(previous, "path", "full")
    return joined.selectExpr(*current.columns, f"{action_expr} AS action")


def mark_carried_forward(actions: DataFrame, carried: DataFrame) -> DataFrame:
    """Set the action to ``carried`` for unreachable paths in a ``classify_file_actions`` result, so none is opened."""
    joined = actions.join(
        carried.selectExpr("path", "'carried' AS instead"), "path", "left"
    )
    return joined.selectExpr(
        *FINGERPRINT_COLUMNS, "coalesce(instead, action) AS action"
    )


def build_read_records(files: DataFrame, raw_tags: DataFrame) -> DataFrame:
    """Build the state for the next scan: size, modification time and ``failed`` flag of each file in ``raw_tags``."""
    read_status = raw_tags.selectExpr("path", "error IS NOT NULL AS failed")
    return files.select(*FINGERPRINT_COLUMNS).join(read_status, "path", "right")
