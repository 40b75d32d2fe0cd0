"""Apply accepted review decisions: tag changes, folder renames, new exceptions and flags.

Throughout this module, ``accepted`` holds the rows of ``decisions.classify_decisions`` with status accepted.
Decisions are deduplicated to the latest one per album or folder before they are joined to tracks.
"""

from pyspark.sql import DataFrame

from cratekeep.functions import paths
from cratekeep.functions.sql import columns, true_condition_names, is_in, case_when
from cratekeep.functions.tags import FOLDER_COLUMNS, TAG_COLUMNS
from cratekeep.operators import changes
from cratekeep.operators.audits import ARTIST_RULES
from cratekeep.operators.bloom import bloom_prefilter
from cratekeep.operators.decisions import FINDING_KEY
from cratekeep.operators.library import Catalog, Library
from cratekeep.operators.ordered import concat_in_order
from cratekeep.operators.skew import HotKeys

# The actions that modify each tag. All set it to the folder name, except drop_album_artist, which removes it.
_ACTIONS_BY_TAG = {
    "artist": ("set_artist", "set_both"),
    "albumartist": ("set_album_artist", "set_both", "drop_album_artist"),
    "album": ("set_album",),
}


def compute_name_tag_changes(catalog: Catalog, accepted: DataFrame) -> DataFrame:
    """Compute artist, album artist and album tag changes from the latest decision per album and tag."""
    affected_tags = true_condition_names(
        {key: is_in("action", actions) for key, actions in _ACTIONS_BY_TAG.items()}
    )
    latest_decisions = (
        accepted.selectExpr(
            "album_path", "seq", "action", f"explode({affected_tags}) AS tag_key"
        )
        .groupBy("album_path", "tag_key")
        .agg(
            *columns(
                "max(seq) AS seq",
                "max_by(action = 'drop_album_artist', seq) AS dropped",
            )
        )
    )
    return (
        _join_album_tracks(catalog, latest_decisions)
        .selectExpr(
            "path",
            "tag_key",
            "album_path",
            f"{case_when('tag_key', {key: TAG_COLUMNS[key] for key in FOLDER_COLUMNS})} AS old_value",
            f"if(dropped, NULL, {case_when('tag_key', FOLDER_COLUMNS)}) AS new_value",
            "seq",
        )
        .where("old_value IS DISTINCT FROM new_value")
    )


def to_tag_changes(name_tag_changes: DataFrame) -> DataFrame:
    """Convert the tag changes derived from decisions to the edit queue schema."""
    return changes.tag_changes(
        name_tag_changes, "tag_key", "old_value", "new_value", "seq"
    )


def artist_renames(library: Library, accepted: DataFrame) -> DataFrame:
    """Plan the latest requested rename of each artist folder.

    For ``artist_untagged`` findings, the new name is the album's first non-null artist tag in path order.
    """
    requests = _get_latest_requests(
        accepted, "rename_artist", paths.path_dirname("folder_path")
    )
    tagged_artists = _aggregate_request_tracks(
        library,
        requests.where("rule = 'artist_untagged'"),
        "min_by(tagartist, path) FILTER (WHERE tagartist IS NOT NULL)",
    )
    is_invalid = "new_name IN ('', '.', '..') OR contains(new_name, '/')"
    proposed_renames = requests.join(tagged_artists, "album_path", "left").selectExpr(
        "path",
        "seq",
        "if(rule = 'artist_untagged', tagged, value) AS new_name",
        f"if({is_invalid}, NULL, concat({paths.path_dirname('path')}, '/', new_name)) AS new_path",
    )
    return _with_rename_status(proposed_renames, library.files.where("depth = 1"))


def album_renames(library: Library, accepted: DataFrame) -> DataFrame:
    """Plan the latest requested rename of each album folder.

    If no title is given, fall back to the lexicographically smallest album tag that differs from the current title.
    """
    requests = _get_latest_requests(accepted, "rename_album", "folder_path")
    tagged_titles = _aggregate_request_tracks(
        library,
        requests.where("value IS NULL"),
        "min(tagalbum) FILTER (WHERE tagalbum <> album)",
    )
    is_invalid = "new_title = '' OR contains(new_title, '/')"
    proposed_renames = requests.join(tagged_titles, "album_path", "left").selectExpr(
        "path",
        "seq",
        "coalesce(value, tagged) AS new_title",
        f"if({is_invalid}, NULL, {paths.replace_folder_title('path', 'new_title')}) AS new_path",
    )
    return _with_rename_status(proposed_renames, library.files.where("depth = 2"))


def refused_renames(renames: DataFrame) -> DataFrame:
    """Return invalid and colliding rows of ``artist_renames`` or ``album_renames``, with the status as ``reason``."""
    return renames.where("status IN ('invalid', 'collision')").withColumnRenamed(
        "status", "reason"
    )


def merge_exceptions(catalog: Catalog, accepted: DataFrame) -> DataFrame:
    """Merge ignored albums into the catalog's exceptions, deduplicate by path and type, and add album names."""
    existing_exceptions = catalog.exceptions.selectExpr(
        "path", "type", "CAST(NULL AS BIGINT) AS seq"
    )
    ignored_albums = accepted.where("action = 'ignore'").selectExpr(
        "album_path AS path", "value AS type", "seq"
    )
    merged = (
        existing_exceptions.unionByName(ignored_albums)
        .groupBy("path", "type")
        .agg(*columns("count(seq) = count(*) AS is_new", "min(seq) AS seq"))
    )
    album_names = catalog.albums.selectExpr("album_path AS path", "artist", "album")
    enriched = HotKeys.of(existing_exceptions, "path").join(
        merged, album_names, "path", by="type"
    )
    return enriched.select("path", "type", "artist", "album", "is_new", "seq")


def build_flag_report(catalog: Catalog, accepted: DataFrame) -> DataFrame:
    """Report each flagged finding with its latest note and the tag values relevant to its rule."""
    flags = (
        accepted.where("action = 'flag'")
        .groupBy(*FINDING_KEY, "artist", "album")
        .agg(*columns("max(seq) AS seq", "nullif(max_by(note, seq), '') AS note"))
    )
    value_expr_by_rule = dict.fromkeys(ARTIST_RULES, "tagartist")
    value_expr_by_rule |= {
        "album_name": "nullif(tagalbum, album)",
        "mixed_discs": "discnum",
    }
    album_artist_expr = (
        "if(rule IN ('artist_both', 'artist_either'), tagalbumartist, NULL)"
    )
    unpivot_expr = f"stack(2, true, {case_when('rule', value_expr_by_rule)}, false, {album_artist_expr}) AS (is_shown, value)"
    tracks = _join_album_tracks(catalog, flags.select(*FINDING_KEY))
    value_lists = concat_in_order(
        tracks.selectExpr(*FINDING_KEY, unpivot_expr)
        .where("value IS NOT NULL")
        .distinct(),
        FINDING_KEY,
        "value",
        "|",
        tag_values="if(is_shown, value, NULL)",
        album_artists="if(is_shown, NULL, value)",
    )
    return flags.join(value_lists, FINDING_KEY, "left")


def _get_latest_requests(
    accepted: DataFrame, action: str, folder_expr: str
) -> DataFrame:
    return (
        accepted.where(f"action = '{action}'")
        .groupBy(*columns(f"{folder_expr} AS path"))
        .agg(*columns("max_by(struct(seq, rule, album_path, value), seq) AS last"))
        .select("path", "last.*")
    )


def _join_album_tracks(catalog: Catalog, decisions: DataFrame) -> DataFrame:
    """Join decisions to their albums' tracks, using a Bloom filter to prune unrelated tracks before the shuffle."""
    return catalog.by_album(
        bloom_prefilter(catalog.tracks, decisions, "album_path"), decisions
    )


def _aggregate_request_tracks(
    catalog: Catalog, requests: DataFrame, agg_expr: str
) -> DataFrame:
    """Evaluate ``agg_expr`` over the tracks of each request's album and return it as ``tagged``."""
    tracks = _join_album_tracks(catalog, requests.select("album_path"))
    return tracks.groupBy("album_path").agg(*columns(f"{agg_expr} AS tagged"))


def _with_rename_status(
    proposed_renames: DataFrame, existing_paths: DataFrame
) -> DataFrame:
    return changes.with_collision_flag(proposed_renames, existing_paths).selectExpr(
        *proposed_renames.columns,
        """CASE WHEN new_path IS NULL THEN 'invalid'
                WHEN new_path = path THEN 'unchanged'
                WHEN collides THEN 'collision'
                ELSE 'renamed' END AS status""",
    )
