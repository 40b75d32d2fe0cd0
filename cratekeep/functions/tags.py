"""SQL expressions for audio tags and track sizes."""

from cratekeep.functions.paths import sanitize_file_name
from cratekeep.functions.sql import literal
from cratekeep.functions.text import unicode_lower

# Maps each tag key exposed by the catalog to its column in the tracks table.
TAG_COLUMNS = {
    "title": "tagname",
    "tracknumber": "tracknum",
    "discnumber": "discnum",
    "artist": "tagartist",
    "album": "tagalbum",
    "date": "tagyear",
    "albumartist": "tagalbumartist",
    "composer": "composer",
    "genre": "genre",
}

# Maps each tag key that should match a folder name to the column containing that name.
FOLDER_COLUMNS = {"artist": "artist", "albumartist": "artist", "album": "album"}

# Raw ID3 key for an embedded picture with no description.
PICTURE_KEY = "APIC:"


def first_tag_value(key: str) -> str:
    """Return the first value for ``key`` in the ``tags`` column, or null if there is none."""
    return f"get(tags[{literal(key)}], 0)"


def first_tag_values(*keys: str) -> list[str]:
    """Return the first value for each key, aliased to its column name in the tracks table."""
    return [f"{first_tag_value(key)} AS {TAG_COLUMNS[key]}" for key in keys]


def has_comment_frame(raw_keys: str) -> str:
    """Check whether an MP3's raw keys include a comment frame in any language."""
    return f"(exists({raw_keys}, key -> startswith(key, 'COMM')) IS TRUE)"


def parse_tag_number(value: str) -> str:
    """Parse the number from a track or disc tag such as ``03`` or ``3/12``; null if it cannot be parsed."""
    return rf"CAST(regexp_substr({value}, r'\A[0-9]{{1,4}}(?=/|\z)') AS INT)"


def bytes_to_mib(size_bytes: str) -> str:
    """Convert bytes to MiB, rounded half to even to two decimals. Dividing by a power of two keeps ties exact."""
    return f"(rint({size_bytes} * 100D / 1048576) / 100)"


def total_size(size: str) -> str:
    """Sum two-decimal sizes using integer arithmetic, so the aggregate does not depend on row order."""
    return f"(sum(CAST(rint({size} * 100) AS BIGINT)) / 100)"


def mismatch_cause(tag_value: str, folder_name: str) -> str:
    """Classify a mismatch between a tag value and the folder name by its simplest cause."""
    return f"""CASE WHEN {sanitize_file_name(tag_value)} = {folder_name} THEN 'dirchar'
                    WHEN replace({tag_value}, ' ', '') = replace({folder_name}, ' ', '') THEN 'spacing'
                    WHEN {unicode_lower(tag_value)} = {unicode_lower(folder_name)} THEN 'case'
                    WHEN startswith({tag_value}, {folder_name}) THEN 'extra'
                    WHEN {tag_value} <> '' AND startswith({folder_name}, {tag_value}) THEN 'shorter'
                    ELSE 'other' END"""
