"""Automatic tag repairs that require no lookup or manual review."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from cratekeep.functions.sql import any_of, literal, is_in
from cratekeep.operators import changes
from cratekeep.operators.audits import track_violation_conditions
from cratekeep.operators.library import Catalog, Library


def placeholder_artists(catalog: Catalog, delete: bool = False) -> DataFrame:
    """Plan fixes for placeholder album artist tags: replace them with the folder's artist, or ``delete`` them."""
    placeholder_tracks = catalog.tracks.where(
        track_violation_conditions(catalog.conventions)["placeholder_artist"]
    )
    return placeholder_tracks.selectExpr(
        "path",
        "album_path",
        "tagalbumartist AS old_value",
        f"{'CAST(NULL AS STRING)' if delete else 'artist'} AS new_value",
        "if(old_value = new_value, 'fine', 'fixed') AS status",
    )


def build_album_artist_changes(planned_fixes: DataFrame) -> DataFrame:
    """Build tag changes from the ``fixed`` rows of ``placeholder_artists``."""
    return changes.tag_changes(
        planned_fixes.where("status = 'fixed'"),
        "'albumartist'",
        "old_value",
        "new_value",
    )


def find_unwanted_keys(
    library: Library, names: Iterable[str], prefixes: Iterable[str]
) -> DataFrame:
    """Return one row per track and ``raw_key`` matching a name or prefix, with its occurrence count as ``copies``."""
    is_unwanted = any_of(
        [
            is_in("key", names),
            *(f"startswith(key, {literal(prefix)})" for prefix in prefixes),
        ]
    )
    return (
        library.tracks_with(f"filter(raw_keys, key -> {is_unwanted}) AS unwanted")
        .selectExpr("path", "unwanted", "explode(array_distinct(unwanted)) AS raw_key")
        .where("size(unwanted) > 0")
        .selectExpr(
            "path",
            "raw_key",
            "bigint(size(unwanted) - size(array_remove(unwanted, raw_key))) AS copies",
        )
    )
