"""Entity resolution for artist names, duplicate tracks and moved files."""

from pyspark.sql import DataFrame

from cratekeep.functions.sql import columns
from cratekeep.functions.text import artist_match_key
from cratekeep.operators.graphs import find_chain_ends, connected_components
from cratekeep.operators.library import Library
from cratekeep.operators.ordered import previous_non_null, with_window_columns
from cratekeep.operators.skew import HotKeys, skew_join
from cratekeep.sources.workspace import materialize

ALIAS_TYPE = "Artist Info-AKA"

# Shorter keys are within one edit of too many unrelated names.
MIN_KEY_LENGTH = 5

# Rips of the same recording differ in duration because of leading and trailing silence.
DURATION_TOLERANCE_SECONDS = 2


def group_aliases(library: Library) -> DataFrame:
    """Group artist folder and tag names that are linked, directly or transitively, by "also known as" exceptions."""
    alias_albums = (
        library.exceptions.where(f"type = '{ALIAS_TYPE}'")
        .selectExpr("path AS album_path")
        .distinct()
    )
    alias_tracks = library.restricted_to(alias_albums).tracks.where("tagartist <> ''")
    folders = library.artists.selectExpr("name", "true AS has_folder").distinct()
    names = materialize(
        connected_components(alias_tracks.selectExpr("artist AS a", "tagartist AS b"))
        .selectExpr("node AS name", "component AS group_name")
        .join(folders, "name", "left")
        .fillna({"has_folder": False})
    )
    group_counts = names.groupBy("group_name").agg(
        *columns("count(*) AS group_size", "count_if(has_folder) AS group_folders")
    )
    return skew_join(names, group_counts, "group_name", by="name").select(
        "name", "group_name", "group_size", "has_folder", "group_folders"
    )


def find_similar_artists(library: Library) -> DataFrame:
    """Return pairs of artists whose match keys are within edit distance 1, with their album counts."""
    album_counts = library.albums.groupBy(*columns("artist AS name")).agg(
        *columns("count(*) AS albums")
    )
    artists = materialize(
        library.artists.selectExpr("name", f"{artist_match_key('name')} AS key")
        .where(f"length(key) >= {MIN_KEY_LENGTH}")
        .join(album_counts, "name", "left")
        .selectExpr("key", "struct(name, coalesce(albums, 0) AS albums) AS artist")
    )
    keys = materialize(artists.groupBy("key").count())
    exact = keys.where("count > 1").selectExpr(
        "key", "key AS other_key", "0 AS distance"
    )
    pairs = materialize(
        exact.unionByName(
            find_one_edit_pairs(keys.select("key")).selectExpr("*", "1 AS distance")
        )
    )
    # A few thousand artists sharing a key produce millions of pairs, so salt keys by their output row count.
    pair_counts = pairs.join(keys, "key").join(
        keys.toDF("other_key", "other_count"), "other_key"
    )
    left_artists = HotKeys.of(pair_counts, "key", weight="count").join(
        artists, pairs, "key", by="artist"
    )
    right_artists = artists.selectExpr("key AS other_key", "artist AS other")
    return (
        HotKeys.of(pair_counts, "other_key", weight="count * other_count")
        .join(left_artists, right_artists, "other_key", by="artist", expanding=True)
        .where("distance = 1 OR artist.name < other.name")
        .selectExpr(
            "least(artist, other) AS a", "greatest(artist, other) AS b", "distance"
        )
        .selectExpr(
            "a.name AS name_a",
            "b.name AS name_b",
            "distance",
            "a.albums AS albums_a",
            "b.albums AS albums_b",
        )
    )


def find_one_edit_pairs(keys: DataFrame) -> DataFrame:
    """Return the ``key``, ``other_key`` pairs of distinct keys that differ by one insertion or substitution.

    Two keys differ by a substitution if and only if they match after deleting the same position from both, and
    by an insertion if and only if deleting one character from the longer gives the shorter. Joining on these
    deletion variants matches only true pairs, avoiding a pairwise comparison of all similar keys.
    """
    variants = keys.selectExpr(
        "key", "explode(sequence(1, length(key))) AS place"
    ).selectExpr("*", "xxhash64(overlay(key PLACING '' FROM place FOR 1)) AS cut")
    hot_keys = HotKeys.of(
        variants.groupBy("cut", "place").count(), "cut", "place", weight="count * count"
    )
    matches = hot_keys.join(
        variants,
        variants.withColumnRenamed("key", "other_key"),
        ["cut", "place"],
        by="key",
        expanding=True,
    )
    substitutions = matches.where("key < other_key")
    # Deleting any character in a run of repeats gives the same variant, so keep only the first of each run.
    first_of_run = variants.where(
        "place = 1 OR substring(key, place, 1) <> substring(key, place - 1, 1)"
    )
    insertions = first_of_run.join(
        keys.selectExpr("key AS other_key", "xxhash64(key) AS cut"), "cut"
    )
    pairs = substitutions.unionByName(insertions).select("key", "other_key")
    return pairs.where("levenshtein(key, other_key) = 1")


def duplicate_tracks(library: Library) -> DataFrame:
    """Return titled tracks that share an artist and title, each with a ``status`` and the ``best_copy`` to keep.

    Names are compared by match key, falling back to the artist folder name when the artist tag is blank. Copies
    are ranked by bit rate, then path, and the top one is ``best``. A copy is ``redundant`` only if its duration is
    within DURATION_TOLERANCE_SECONDS of a better copy that is itself kept. Any other copy is either a ``variant``
    (probably a different take) or ``unknown_length``, which needs manual review.
    """

    def match_key(column: str) -> str:
        return f"coalesce(nullif({artist_match_key(column)}, ''), nullif(trim({column}), ''))"

    song_keys = ["artist_key", "title_key"]
    tracks = materialize(
        library.tracks_with()
        .selectExpr(
            "path",
            "size_bytes",
            "if(duration_s > 0, bigint(duration_s), -1000) AS seconds",
            "if(duration_s > 0, -coalesce(size_bytes, 0) / duration_s, 1) AS thinness",
            f"coalesce({match_key('tagartist')}, {match_key('artist')}, artist) AS artist_key",
            f"{match_key('tagname')} AS title_key",
        )
        .where("title_key IS NOT NULL")
    )
    # Window over each song's distinct durations, so partitions stay small regardless of the number of copies.
    song_window = f"PARTITION BY {', '.join(song_keys)}"
    frame = f"RANGE BETWEEN {DURATION_TOLERANCE_SECONDS} PRECEDING AND {DURATION_TOLERANCE_SECONDS} FOLLOWING"
    tolerance_window = f"{song_window} ORDER BY seconds {frame}"
    duration_groups = (
        tracks.groupBy(*song_keys, "seconds")
        .agg(*columns("count(*) AS copies", "min(struct(thinness, path)) AS first"))
        .selectExpr(
            "*",
            f"if(first = min(first) OVER ({tolerance_window}), first, NULL) AS unbeaten",
        )
        .selectExpr(
            *song_keys,
            "seconds",
            f"sum(copies) OVER ({song_window}) AS copies",
            f"min(first) OVER ({song_window}) AS best",
            f"coalesce(min(unbeaten) OVER ({tolerance_window}), first) AS kept",
        )
        .where("copies > 1")
    )
    return skew_join(
        tracks, duration_groups, [*song_keys, "seconds"], by="path"
    ).selectExpr(
        "path",
        "if(seconds < 0, best.path, kept.path) AS best_copy",
        "copies",
        """CASE WHEN path = best.path THEN 'best' WHEN seconds < 0 THEN 'unknown_length'
                WHEN path = kept.path THEN 'variant' ELSE 'redundant' END AS status""",
        "size_bytes",
    )


def trace_move_origins(events: DataFrame) -> DataFrame:
    """Return, for each move, the file's original path and the number of ``moves`` in the chain so far."""
    puts = materialize(
        events.where("op = 'put'")
        .select("event_id", "event_time", "path", "moved_from")
        .distinct()
    )
    moves = puts.where("moved_from IS NOT NULL")

    # Link each move to the latest earlier put at its source path. A move's source row sorts before its own put.
    targets = puts.selectExpr(
        "path",
        "event_time",
        "event_id",
        "true AS arrives",
        "moved_from IS NOT NULL AS moved",
    )
    sources = moves.selectExpr("moved_from", "event_time", "event_id", "false", "true")
    timeline = with_window_columns(
        targets.union(sources),
        "path",
        ["event_time", "event_id", "arrives"],
        arrival=previous_non_null("if(arrives, struct(event_id, moved), NULL)"),
    )
    links = timeline.where("NOT arrives").selectExpr(
        "event_id AS node", "if(arrival.moved, arrival.event_id, NULL) AS next"
    )
    origins = moves.selectExpr("event_id AS last", "moved_from AS origin_path")
    return (
        skew_join(find_chain_ends(links), origins, "last", by="node")
        .withColumnRenamed("node", "event_id")
        .join(moves, "event_id")
        .selectExpr(
            "event_id",
            "path",
            "origin_path",
            "steps + 1 AS moves",
            "origin_path = path AS back_home",
        )
    )
