"""Apply folder watcher events to the file listing, the audits and the edit queue."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from cratekeep.conventions import Conventions
from cratekeep.functions import paths
from cratekeep.functions.sql import columns, true_condition_names, is_in, case_when
from cratekeep.functions.tags import first_tag_values
from cratekeep.operators import audits
from cratekeep.operators.bloom import bloom_anti_join
from cratekeep.operators.library import Catalog
from cratekeep.operators.ordered import next_non_null, with_window_columns
from cratekeep.operators.skew import skew_join
from cratekeep.sources.schemas import LISTING_COLUMNS

IS_KNOWN_OP = "op IN ('put', 'delete')"
LATE_AFTER_SECONDS = 3600
CONFIRM_WITHIN_SECONDS = 3600
ACTIVITY_COUNTS = ("puts", "deletes", "put_bytes", "read_errors", "late_events")

_ENTRY_FIELDS = ("op", "parent", "name", "depth", "is_dir", "is_hidden", "size_bytes")


def get_latest_events(
    events: DataFrame, *extra_columns: str, key: tuple[str, ...] = ("path",)
) -> DataFrame:
    """Return the entry fields and ``extra_columns`` of the latest event per ``key``, breaking ties by event ID.

    This is a plain aggregation, so it works on both batch DataFrames and streams in update mode.
    """
    fields = ", ".join(("event_id", "event_time", *_ENTRY_FIELDS, *extra_columns))
    latest_expr = f"max_by(struct({fields}), struct(event_time, event_id)) AS winner"
    return events.groupBy(*key).agg(*columns(latest_expr)).select(*key, "winner.*")


def get_put_entries(latest_events: DataFrame) -> DataFrame:
    """Convert the puts in ``latest_events`` to listing rows, keeping ``event_id``."""
    puts = latest_events.where("op = 'put'").withColumnRenamed("event_time", "modified")
    return puts.select(*LISTING_COLUMNS, "event_id")


def merge_latest_events(
    rows: DataFrame, latest_events: DataFrame, replacements: DataFrame
) -> DataFrame:
    """Drop the ``rows`` whose path is in the materialized ``latest_events`` table and append ``replacements``."""
    unchanged = bloom_anti_join(rows, latest_events, "path")
    return unchanged.unionByName(replacements, allowMissingColumns=True).select(
        rows.columns
    )


def filter_events_since_earliest(
    events: DataFrame, rows: DataFrame, time_column: str
) -> DataFrame:
    """Keep events at or after the minimum ``time_column`` of ``rows``. The scan skips files with only older events."""
    return events.where(col("event_time") >= rows.agg(F.min(time_column)).scalar())


def extract_activity_facts(events: DataFrame, conventions: Conventions) -> DataFrame:
    """Project put and delete events to the columns that ``aggregate_daily_activity`` needs."""
    delay_micros = "unix_micros(received_at) - unix_micros(event_time)"
    return events.where(IS_KNOWN_OP).selectExpr(
        "event_id",
        "event_time",
        f"""CASE WHEN is_dir THEN 'folder'
                 WHEN {paths.is_audio(conventions)} THEN 'audio'
                 WHEN {paths.is_image(conventions)} THEN 'image'
                 ELSE 'other' END AS kind""",
        "int(op = 'put') AS puts",
        "int(op = 'delete') AS deletes",
        "if(op = 'put', coalesce(size_bytes, 0), 0) AS put_bytes",
        "int(op = 'put' AND error IS NOT NULL) AS read_errors",
        f"int({delay_micros} > {LATE_AFTER_SECONDS * 1_000_000}) AS late_events",
    )


def aggregate_daily_activity(daily_totals: DataFrame, facts: DataFrame) -> DataFrame:
    """Add rows from ``extract_activity_facts`` to the ACTIVITY_COUNTS totals per UTC ``day`` and entry ``kind``."""
    day_expr = (
        "date_from_unix_date(int(floor(unix_seconds(event_time) / 86400))) AS day"
    )
    combined = daily_totals.unionByName(
        facts.selectExpr(day_expr, "kind", *ACTIVITY_COUNTS)
    )
    return combined.groupBy("day", "kind").agg(
        *columns(*(f"sum({name}) AS {name}" for name in ACTIVITY_COUNTS))
    )


def get_artist_audio(entries: DataFrame, conventions: Conventions) -> DataFrame:
    """Return ``path``, ``artist`` and ``bytes`` for audio files at any depth under an artist folder."""
    return (
        entries.where(f"depth >= 2 AND {paths.is_audio(conventions)}")
        .selectExpr(
            "path",
            "split_part(path, '/', 3) AS artist",
            "coalesce(size_bytes, 0) AS bytes",
        )
        .where(f"NOT {is_in('artist', conventions.excluded_folders)}")
    )


def compute_initial_artist_totals(audio: DataFrame) -> DataFrame:
    """Aggregate ``get_artist_audio`` rows into file and byte totals per artist, with the deltas set to zero."""
    return audio.groupBy("artist").agg(
        *columns(
            "count(*) AS audio_files",
            "sum(bytes) AS audio_bytes",
            "0L AS file_change",
            "0L AS byte_change",
        )
    )


def adjusted_tallies(
    tallies: DataFrame, arriving: DataFrame, leaving: DataFrame
) -> DataFrame:
    """Return updated totals for artists with added (``arriving``) or removed (``leaving``) audio files.

    Both inputs have the schema returned by ``get_artist_audio``.
    """
    return (
        arriving.selectExpr("artist", "1 AS files", "bytes")
        .union(leaving.selectExpr("artist", "-1", "-bytes"))
        .groupBy("artist")
        .agg(*columns("sum(files) AS files", "sum(bytes) AS bytes"))
        .join(tallies, "artist", "left")
        .fillna(0)
        .selectExpr(
            "artist",
            "audio_files + files AS audio_files",
            "audio_bytes + bytes AS audio_bytes",
            "file_change + files AS file_change",
            "byte_change + bytes AS byte_change",
        )
    )


def build_album_audit_lookup(catalog: Catalog) -> DataFrame:
    """Build the album lookup table for ``get_tag_findings``, keyed by ``parent``."""
    albums = catalog.albums.join(
        audits.get_exception_flags(catalog.exceptions_by_path), "album_path", "left"
    )
    return albums.selectExpr(
        "album_path AS parent",
        "artist",
        "album",
        "year",
        "artist_excused",
        "album_excused",
    )


def get_tagged_puts(events: DataFrame, conventions: Conventions) -> DataFrame:
    """Return put events for readable audio files, keeping only the audited tags."""
    readable_puts = events.where(
        f"op = 'put' AND error IS NULL AND {paths.is_audio(conventions)}"
    )
    tag_exprs = first_tag_values("artist", "albumartist", "album", "date")
    return readable_puts.selectExpr(
        "event_id", "event_time", "path", "parent", *tag_exprs
    )


def get_tag_findings(
    puts: DataFrame, albums: DataFrame, conventions: Conventions
) -> DataFrame:
    """Return one row per ``get_tagged_puts`` row and violated rule, with the ``tag_value`` that was checked."""
    conditions = audits.track_violation_conditions(conventions)
    rules = {
        rule: (conditions[rule], tag) for rule, tag in audits.TRACK_RULES.items()
    } | {
        "artist_tag": (
            "tagartist <> artist AND artist_excused IS NOT TRUE",
            "tagartist",
        ),
        "album_artist_tag": (
            "tagalbumartist <> artist AND artist_excused IS NOT TRUE",
            "tagalbumartist",
        ),
        "album_name": (
            f"{conditions['album_name']} AND album_excused IS NOT TRUE",
            "tagalbum",
        ),
    }
    violated_rules = true_condition_names(
        {rule: condition for rule, (condition, _) in rules.items()}
    )
    tag_value_expr = case_when("rule", {rule: tag for rule, (_, tag) in rules.items()})
    return (
        skew_join(puts, albums, "parent", by="event_id")
        .selectExpr("*", f"explode({violated_rules}) AS rule")
        .selectExpr(
            "event_id",
            "rule",
            "path",
            "parent AS album_path",
            f"{tag_value_expr} AS tag_value",
        )
    )


def confirm_edits(edits: DataFrame, puts: DataFrame) -> DataFrame:
    """Add to each edit a ``status`` and the ``event_id`` of its file's next put within CONFIRM_WITHIN_SECONDS.

    This is an as-of join: edits and puts are unioned into one timeline per path, and a window finds each edit's
    next put. A frequently edited file therefore costs a sort instead of a cross join of its edits and events.
    """
    timeline = edits.selectExpr(
        "*", "queued_at AS moment", "false AS is_put", "seq AS number"
    ).unionByName(
        puts.selectExpr(
            "path",
            "event_time AS moment",
            "true AS is_put",
            "event_id AS number",
            "struct(event_id, event_time, tags) AS put",
        ),
        allowMissingColumns=True,
    )
    is_on_time = f"unix_micros(seen.event_time) - unix_micros(queued_at) <= {CONFIRM_WITHIN_SECONDS * 1_000_000}"
    return (
        with_window_columns(
            timeline, "path", ["moment", "is_put", "number"], seen=next_non_null("put")
        )
        .where("NOT is_put")
        .selectExpr(
            *edits.columns,
            f"if({is_on_time}, seen.event_id, NULL) AS event_id",
            """CASE WHEN event_id IS NULL THEN 'unseen'
                    WHEN get(seen.tags[tag_key], 0) <=> if(op = 'set', new_value, NULL) THEN 'confirmed'
                    ELSE 'contradicted' END AS status""",
        )
    )
