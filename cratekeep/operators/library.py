"""Derive artists, albums and tracks from a file listing and its tags."""

import copy
from collections import ChainMap
from collections.abc import Mapping
from functools import cached_property
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cratekeep.conventions import DEFAULT_CONVENTIONS, Conventions
from cratekeep.functions import paths
from cratekeep.functions.sql import columns, is_in
from cratekeep.functions.tags import (
    PICTURE_KEY,
    TAG_COLUMNS,
    first_tag_values,
    has_comment_frame,
    bytes_to_mib,
)
from cratekeep.operators.bloom import bloom_prefilter
from cratekeep.operators.routing import ROUTING_COLUMNS, FolderRouting
from cratekeep.operators.skew import HotKeys, get_shuffle_partitions
from cratekeep.sources.schemas import SCANNED_TABLES
from cratekeep.sources.storage import is_broadcast_by_spark
from cratekeep.sources.tables import InputTables
from cratekeep.sources.workspace import materialize

ALBUM_COLUMNS = ("album_path", "folder_path", "artist", "album", "year", "format")
EXCEPTION_COLUMNS = ("artist", "album", "type", "path")
TRACK_COLUMNS = (
    "path",
    "album_path",
    "artist",
    "album",
    "filename",
    "ext",
    *TAG_COLUMNS.values(),
    "tagcomment",
    "tagpicture",
    "filesize",
    "duration_s",
)

# An album's files are either directly in the album folder or in a disc subfolder.
IN_ALBUM_DEPTH = "depth IN (3, 4)"

_ENTRY_COUNTS = (
    "count_if(kind = 'audio') AS audio",
    "count_if(kind = 'image') AS images",
    "count_if(kind = 'hidden_image') AS hidden",
)

_AUDIO_COLUMNS = (
    "path",
    "album_path",
    f"{paths.stem('name')} AS filename",
    f"{paths.suffix('name')} AS ext",
    "size_bytes",
    f"{bytes_to_mib('size_bytes')} AS filesize",
)


def with_album_columns(df: DataFrame) -> DataFrame:
    """Add any missing ALBUM_COLUMNS by deriving them from ``album_path``, without a join."""
    column_exprs = paths.album_columns("album_path").items()
    return df.selectExpr(
        "*",
        *(f"{expr} AS {name}" for name, expr in column_exprs if name not in df.columns),
    )


class Catalog:
    """Base class for the tables used by audits and repairs, whether derived on demand or loaded from storage.

    ``albums`` has ALBUM_COLUMNS, and ``tracks`` has both ALBUM_COLUMNS and TRACK_COLUMNS. ``exceptions`` holds the
    accepted rule violations of existing albums. ``image_counts`` has the visible (``images``) and ``hidden``
    image counts per ``album_path``, and may omit albums that have neither.
    """

    conventions: Conventions
    albums: DataFrame
    tracks: DataFrame
    exceptions: DataFrame
    image_counts: DataFrame
    hot_folders: HotKeys

    @cached_property
    def hot_titles(self) -> HotKeys:
        return HotKeys.of(self.albums, "artist", "album")

    @property
    def exceptions_by_path(self) -> DataFrame:
        """Exceptions for joining to albums by path. May include rows for albums that no longer exist."""
        return self.exceptions

    def by_album(
        self, df: DataFrame, per_album: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join files or tracks to a table keyed by ``album_path``, salting skewed folders."""
        return self.hot_folders.join(df, per_album, "album_path", how, by="path")

    def by_title(
        self, albums: DataFrame, per_title: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join albums to a table keyed by ``artist`` and ``album``, salting skewed titles."""
        return self.hot_titles.join(
            albums, per_title, ["artist", "album"], how, by="album_path"
        )

    def with_tracks(self, tracks: DataFrame) -> Self:
        """Return a copy of this catalog with ``tracks`` replaced."""
        catalog = copy.copy(self)
        catalog.tracks = tracks
        return catalog

    def storing_tracks(self, *column_names: str) -> Self:
        """Return a copy with ``path``, ``album_path`` and the given track columns materialized for reuse."""
        return self.with_tracks(
            materialize(self.tracks.select("path", "album_path", *column_names))
        )


class Library(Catalog):
    """A catalog derived from the ``library_files``, ``raw_tags`` and ``album_exceptions`` tables.

    Everything is derived lazily, so only the tables that are actually used need to be present.
    """

    def __init__(
        self,
        tables: Mapping[str, DataFrame],
        conventions: Conventions = DEFAULT_CONVENTIONS,
    ):
        self.tables = tables
        self.conventions = conventions

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        data_dir: str,
        conventions: Conventions = DEFAULT_CONVENTIONS,
    ) -> "Library":
        """Load the library from ``data_dir``, reusing the albums and tracks of a published catalog if there is one."""
        tables = InputTables(spark, data_dir)
        library = cls.of(tables, conventions)
        saved_catalog = tables.current_catalog()
        return library if saved_catalog is None else library.with_catalog(saved_catalog)

    @staticmethod
    def of(
        tables: InputTables, conventions: Conventions = DEFAULT_CONVENTIONS
    ) -> "Library":
        """Create a library from stored tables, using ``BucketedLibrary`` if the scanned tables are bucketed."""
        return (BucketedLibrary if tables.are_bucketed(*SCANNED_TABLES) else Library)(
            tables, conventions
        )

    def replacing(self, **tables: DataFrame) -> "Library":
        """Return a library with the given input tables replaced, reusing ``hot_folders`` for an unchanged listing."""
        stays_bucketed = isinstance(self, BucketedLibrary) and tables.keys().isdisjoint(
            SCANNED_TABLES
        )
        library = (BucketedLibrary if stays_bucketed else Library)(
            ChainMap(tables, self.tables), self.conventions
        )
        if "library_files" not in tables and "hot_folders" in vars(self):
            library.hot_folders = self.hot_folders
        return library

    def restricted_to(self, folders: DataFrame) -> "Excerpt":
        """Return the subset of the library in ``folders``, which must have unique ``album_path`` values."""
        return Excerpt(self, folders)

    def with_catalog(self, tables: Mapping[str, DataFrame]) -> Self:
        """Return a copy that reads its albums and tracks from a catalog built from this library."""
        saved_catalog = SavedCatalog(tables, self.conventions)
        return self.with_albums(saved_catalog.albums).with_tracks(saved_catalog.tracks)

    def with_albums(self, albums: DataFrame) -> Self:
        """Return a copy that uses precomputed ``albums``. Call this before accessing any derived property."""
        library = copy.copy(self)
        library.albums = albums.select(*ALBUM_COLUMNS)
        return library

    def storing_folder_counts(self) -> Self:
        """Return a copy with all per-folder counts materialized in a single pass, for jobs that need several.

        Covers ``hot_folders``, ``routing``, ``entry_counts`` and ``image_counts``. Call this before accessing them.
        """
        kind_expr = (
            f"if({IN_ALBUM_DEPTH}, {paths.entry_kind(self.conventions)}, NULL) AS kind"
        )
        rows = self.files.selectExpr(
            "parent", "true AS is_listed", "is_hidden", kind_expr
        )
        is_routed = not (
            isinstance(self, BucketedLibrary)
            or any(map(is_broadcast_by_spark, (self.files, self.tags)))
        )
        if is_routed:
            tag_parents = self.tags.selectExpr(
                f"{paths.path_dirname('path')} AS parent"
            )
            rows = rows.unionByName(tag_parents, allowMissingColumns=True)
        visible_expr = "count_if(kind = 'image' AND NOT is_hidden) AS visible"
        counts = columns(
            "count(is_listed) AS entries",
            "count(*) AS entries_and_tags",
            *_ENTRY_COUNTS,
            visible_expr,
        )
        folder_counts = materialize(
            rows.groupBy(*columns("parent AS album_path")).agg(*counts)
        )

        library = copy.copy(self)
        library.hot_folders = HotKeys.of(folder_counts, "album_path", weight="entries")
        if is_routed:
            hot_keys = HotKeys.of(
                folder_counts, "album_path", weight="entries_and_tags"
            )
            library.routing = FolderRouting(
                hot_keys, get_shuffle_partitions(folder_counts)
            )
        library.entry_counts = folder_counts.select(
            "album_path", "audio", "images", "hidden"
        )
        library.image_counts = folder_counts.where("images + hidden > 0").selectExpr(
            "album_path", "visible AS images", "hidden"
        )
        return library

    @cached_property
    def files(self) -> DataFrame:
        """The file listing. ``path``, its largest column, is rebuilt from ``parent`` and ``name`` instead of read."""
        return self.tables["library_files"].withColumn(
            "path", F.expr("concat_ws('/', parent, name)")
        )

    @cached_property
    def tags(self) -> DataFrame:
        return self.tables["raw_tags"]

    @cached_property
    def hot_folders(self) -> HotKeys:
        """Folders with enough entries to skew a join. Computed once and reused by every entry-to-folder join."""
        return HotKeys.of(self.files, "parent")

    @cached_property
    def hot_titles(self) -> HotKeys:
        """Skewed (``artist``, ``album``) keys.

        Each album folder contributes a title only once, so a title can be skewed only if its artist folder is.
        Deriving the albums already counts the folders; if none is hot, the title count is skipped.
        """
        albums = self.albums
        is_balanced = "hot_folders" in vars(self) and not self.hot_folders
        return HotKeys() if is_balanced else HotKeys.of(albums, "artist", "album")

    def by_parent(
        self, entries: DataFrame, per_folder: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join listing rows to a table keyed by ``parent``, salting skewed folders."""
        return self.hot_folders.join(entries, per_folder, "parent", how, by="path")

    @cached_property
    def artists(self) -> DataFrame:
        """The artist folders: ``name``, ``path`` and ``modified``."""
        is_excluded = is_in("name", self.conventions.excluded_folders)
        return self.files.where(f"depth = 1 AND is_dir AND NOT {is_excluded}").select(
            "name", "path", "modified"
        )

    @cached_property
    def artist_subfolders(self) -> DataFrame:
        """Direct subfolders of artist folders, including misnamed ones: ``path``, ``name`` and ``artist``."""
        return self._of_artists(self.files.where("depth = 2 AND is_dir")).select(
            "path", "name", "artist"
        )

    @cached_property
    def albums(self) -> DataFrame:
        """One row per album: the album folder if it directly contains audio, otherwise each of its subfolders."""
        is_album_folder = f"depth = 2 AND is_dir AND {paths.is_album_folder('name')}"
        folder_expr = "if(depth = 2, path, parent) AS parent"
        folders = (
            self.files.where(
                f"{is_album_folder} OR depth = 3 AND {paths.is_audio(self.conventions)}"
            )
            .groupBy(*columns(folder_expr))
            .agg(
                *columns(
                    "bool_or(depth = 2) AS is_listed", "bool_or(depth = 3) AS has_audio"
                )
            )
            .where("is_listed")
        )
        candidates = self.files.where("depth IN (2, 3) AND is_dir").selectExpr(
            "path", folder_expr, "depth"
        )
        album_paths = (
            self.by_parent(candidates, folders)
            .where("depth = if(has_audio, 2, 3)")
            .selectExpr("path", f"{paths.path_dirname('parent')} AS parent")
        )
        return materialize(
            with_album_columns(
                self._of_artists(album_paths).selectExpr("path AS album_path")
            )
        )

    def _of_artists(self, df: DataFrame) -> DataFrame:
        """Keep rows whose ``parent`` is an artist folder and add that folder's name as ``artist``."""
        return self.by_parent(
            df, self.artists.selectExpr("path AS parent", "name AS artist")
        )

    @cached_property
    def entries(self) -> DataFrame:
        """Listing rows at album content depth, with ``kind`` and their parent folder as ``album_path``.

        The parent is not checked against ``albums`` here, because that is cheaper to do after aggregating.
        """
        return self.files.where(IN_ALBUM_DEPTH).selectExpr(
            "*", "parent AS album_path", f"{paths.entry_kind(self.conventions)} AS kind"
        )

    @cached_property
    def entry_counts(self) -> DataFrame:
        """Counts of ``audio`` files, ``images`` and ``hidden`` images per ``album_path``."""
        return self.entries.groupBy("album_path").agg(*columns(*_ENTRY_COUNTS))

    @cached_property
    def image_counts(self) -> DataFrame:
        return (
            self.entries.where(paths.is_image(self.conventions))
            .groupBy("album_path")
            .agg(
                *columns(
                    "count_if(NOT is_hidden) AS images", "count_if(is_hidden) AS hidden"
                )
            )
        )

    @cached_property
    def audio(self) -> DataFrame:
        """The audio files in ``entries``, including unreadable ones."""
        return self.entries.where(paths.is_audio(self.conventions)).selectExpr(
            *_AUDIO_COLUMNS
        )

    @cached_property
    def routing(self) -> FolderRouting | None:
        """The partitioning that joins listing, tags and albums in one shuffle, or None if plain joins are as cheap."""
        tables = self.files, self.tags
        return (
            None
            if any(map(is_broadcast_by_spark, tables))
            else FolderRouting.of(*tables)
        )

    def readable_audio(self, *tag_expressions: str) -> DataFrame:
        """Return the ``audio`` rows with readable tags, joined to the tag columns of the tracks table.

        ``tag_expressions`` add extra columns. They are evaluated on ``raw_tags`` before the join, which keeps
        full tag maps and pictures out of the shuffle.
        """
        return self.audio.join(self._readable_tags(*tag_expressions), "path")

    def _readable_tags(self, *tag_expressions: str) -> DataFrame:
        is_mp3 = "endswith(path, '.mp3')"
        return self.tags.where("error IS NULL").selectExpr(
            "path",
            *first_tag_values(*TAG_COLUMNS),
            f"""CASE WHEN {is_mp3} THEN int({has_comment_frame("raw_keys")})
                     WHEN map_contains_key(tags, 'comment') THEN 1 END AS tagcomment""",
            f"if({is_mp3} AND array_contains(raw_keys, '{PICTURE_KEY}'), 1, 0) AS tagpicture",
            "duration_s",
            *tag_expressions,
        )

    def tracks_with(self, *tag_expressions: str) -> DataFrame:
        """Derive tracks from the input tables, with ``size_bytes`` and extra columns as in ``readable_audio``."""
        if (routing := self.routing) is None:
            return self.by_album(self.readable_audio(*tag_expressions), self.albums)
        albums = routing.repeat(self.albums, "album_path").selectExpr(
            "*", "album_path AS known_album"
        )
        audio = (
            routing.deal(self.audio.select("path", "size_bytes"))
            .selectExpr(
                "*",
                f"{paths.path_dirname('path')} AS album_path",
                f"{paths.path_basename('path')} AS name",
            )
            .selectExpr(*ROUTING_COLUMNS, *_AUDIO_COLUMNS)
        )
        # With a plain IS NOT NULL filter, Spark would rewrite this as an inner join and reshuffle its result.
        album_audio = audio.join(
            albums, [*ROUTING_COLUMNS, "album_path"], "left"
        ).where("known_album <=> album_path")
        tags = self._readable_tags(*tag_expressions)
        output_columns = dict.fromkeys(
            ["album_path", *self.audio.columns, *tags.columns, *self.albums.columns]
        )
        return album_audio.join(routing.deal(tags), [*ROUTING_COLUMNS, "path"]).select(
            *output_columns
        )

    @cached_property
    def tracks(self) -> DataFrame:
        return self.tracks_with()

    @property
    def exceptions_by_path(self) -> DataFrame:
        return self.tables["album_exceptions"].where(
            "type IS NOT NULL AND path IS NOT NULL"
        )

    @cached_property
    def exceptions(self) -> DataFrame:
        all_exceptions = self.exceptions_by_path
        album_paths = self.albums.selectExpr("album_path AS path")
        hot_keys = HotKeys.of(all_exceptions, "path")
        matched = hot_keys.join(
            all_exceptions.distinct(), album_paths, "path", by="artist, album, type"
        )
        return matched.select(*EXCEPTION_COLUMNS)


class BucketedLibrary(Library):
    """A library whose listing and tags are identically bucketed by ``path``, so neither needs a shuffle.

    Tracks keep that bucketing. Joining them to albums would repartition them by folder, so instead the few audio
    files outside any album are removed with an anti join, and album columns are derived from the path.
    """

    routing = None

    @cached_property
    def files(self) -> DataFrame:
        return self.tables["library_files"]

    def tracks_with(self, *tag_expressions: str) -> DataFrame:
        return with_album_columns(
            self.readable_audio(*tag_expressions).join(
                self._strays, "path", "left_anti"
            )
        )

    @cached_property
    def _strays(self) -> DataFrame:
        audio = self.audio.select("path", "album_path")
        folders = materialize(
            audio.select("album_path")
            .distinct()
            .join(self.albums, "album_path", "left_anti")
        )
        return materialize(
            self.by_album(
                bloom_prefilter(audio, folders, "album_path"), folders
            ).select("path")
        )


class Excerpt(Library):
    """A library whose albums, entries and tags are filtered to ``folders`` before the listing and tags are joined.

    ``files`` and ``exceptions`` are not filtered, because collisions and name-based exceptions span albums.
    """

    routing = None

    def __init__(self, library: Library, folders: DataFrame):
        super().__init__(library.tables, library.conventions)
        self._whole = library
        self.folders = materialize(folders)
        self.hot_folders = library.hot_folders
        self.entries = self._in_folders(library.entries)
        tags_with_folder = library.tags.selectExpr(
            "*", f"{paths.path_dirname('path')} AS album_path"
        )
        self.tags = self._in_folders(tags_with_folder).drop("album_path")

    def _in_folders(self, df: DataFrame) -> DataFrame:
        return self.by_album(
            bloom_prefilter(df, self.folders, "album_path"), self.folders, "left_semi"
        )

    @cached_property
    def albums(self) -> DataFrame:
        return self._whole.albums.join(self.folders, "album_path", "left_semi")

    @cached_property
    def exceptions(self) -> DataFrame:
        return self._whole.exceptions


class SavedCatalog(Catalog):
    """A catalog backed by the ``albums``, ``tracks`` and ``exceptions`` tables published by an earlier build."""

    def __init__(
        self,
        tables: Mapping[str, DataFrame],
        conventions: Conventions = DEFAULT_CONVENTIONS,
    ):
        self._tables = tables
        self.conventions = conventions
        self.albums = tables["albums"].select(*ALBUM_COLUMNS)
        self.image_counts = tables["albums"].selectExpr(
            "album_path",
            "coalesce(images, 0) AS images",
            "coalesce(hidden, 0) AS hidden",
        )
        self.tracks = with_album_columns(tables["tracks"])

    @cached_property
    def hot_folders(self) -> HotKeys:
        return HotKeys.of(self._tables["albums"], "album_path", weight="tracks")

    @cached_property
    def exceptions(self) -> DataFrame:
        """The saved exceptions. Empty if only partial or incremental scans have written to the catalog so far."""
        if "exceptions" in self._tables:
            return self._tables["exceptions"]
        return self.albums.limit(0).selectExpr(
            *(f"string(NULL) AS {name}" for name in EXCEPTION_COLUMNS)
        )
