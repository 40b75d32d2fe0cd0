"""Recursively list a mounted folder or URI on the executors, producing rows in the ``library_files`` schema.

Spark's built-in file sources are unsuitable: they skip empty files, folders and names starting with a dot or an
underscore, and interpret ``[MP3]`` as a glob pattern.
"""

import re
from collections import deque
from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from cratekeep.functions.paths import path_depth, path_basename, path_dirname
from cratekeep.functions.sql import literal
from cratekeep.sources.volumes import Entry, Volume, open_volume
from cratekeep.sources.workspace import materialize

# Default root prefix for listed paths, independent of the physical location.
LISTED_ROOT = "/music"

_BATCH_ROWS = 10_000

# The ``Entry`` fields plus ``pending``, which marks a placeholder row for a folder deferred to the next iteration.
_ENTRY_SCHEMA = pa.schema(
    [
        ("relative", pa.string()),
        ("is_dir", pa.bool_()),
        ("is_hidden", pa.bool_()),
        ("size_bytes", pa.int64()),
        ("modified_micros", pa.int64()),
        ("error", pa.string()),
        ("pending", pa.bool_()),
    ]
)
_MISSING_METADATA_FILTER = "is_hidden IS NULL AND error IS NULL"


def repartition_for_io(paths_df: DataFrame) -> DataFrame:
    """Repartition paths across the whole cluster, since their small size understates the file I/O that follows."""
    spark = paths_df.sparkSession
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    return paths_df.repartition(num_partitions, *paths_df.columns)


def scan_tree(
    spark: SparkSession,
    root: str | Volume,
    names_per_task: int = 100_000,
    listed_root: str = LISTED_ROOT,
) -> DataFrame:
    """List every entry under ``root``, with paths prefixed by ``listed_root`` and an additional ``error`` column.

    ``error`` is set for entries or folders that could not be read. Symbolic links are listed but not
    followed.

    The traversal is iterative: each task descends until it has listed ``names_per_task`` entries, then returns its
    unvisited folders to be repartitioned for the next iteration. Object stores and HDFS include sizes and modification
    times in the listing. On a mount these need one stat call per entry, made after another shuffle so that the files
    of a very large folder are spread across many tasks.
    """
    if not re.fullmatch("/[^/]+", listed_root):
        raise ValueError(
            f"the listed root must be one name after a slash, such as {LISTED_ROOT}"
        )
    volume = open_volume(root)
    schema = from_arrow_schema(_ENTRY_SCHEMA)
    pending_df = spark.range(1, numPartitions=1).selectExpr("'' AS relative")
    listing_dfs = []
    while not listing_dfs or not pending_df.isEmpty():
        folders_df = repartition_for_io(pending_df) if listing_dfs else pending_df
        list_partition = partial(
            _list_folders, volume, names_per_task if listing_dfs else 0
        )
        listing_dfs.append(materialize(folders_df.mapInArrow(list_partition, schema)))
        pending_df = listing_dfs[-1].where("pending").select("relative")
    entries_df = reduce(DataFrame.unionByName, listing_dfs).where("pending IS NULL")
    return (
        repartition_for_io(
            entries_df.where(_MISSING_METADATA_FILTER).select("relative")
        )
        .mapInArrow(partial(_stat_entries, volume), schema)
        .unionByName(entries_df.where(f"NOT ({_MISSING_METADATA_FILTER})"))
        .selectExpr("*", f"concat({literal(listed_root)}, relative) AS path")
        .selectExpr(
            "path",
            f"{path_dirname('path')} AS parent",
            f"{path_basename('path')} AS name",
            f"{path_depth('path')} AS depth",
            "is_dir",
            "is_hidden",
            "size_bytes",
            "timestamp_micros(modified_micros) AS modified",
            "error",
        )
    )


def _list_folders(
    volume: Volume, budget: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def walk() -> Iterator[dict]:
        entry_count = 0
        for start_folder in _iter_relative_paths(batches):
            queue = deque([start_folder])
            while queue:
                folder = queue.popleft()
                if folder != start_folder and entry_count >= budget:
                    yield {"relative": folder, "pending": True}
                    continue
                for entry in _iter_children(volume, folder):
                    entry_count += 1
                    yield entry._asdict()
                    if entry.is_dir and entry_count < budget:
                        queue.append(entry.relative)
                    elif entry.is_dir:
                        yield {"relative": entry.relative, "pending": True}

    return _to_record_batches(walk())


def _iter_children(volume: Volume, folder: str) -> Iterator[Entry]:
    try:
        yield from volume.children(folder)
    except OSError as error:
        # An unreadable root indicates a missing mount or bucket and must not be mistaken for an empty library.
        if not folder:
            raise
        yield _make_error_entry(folder, error)


def _stat_entries(
    volume: Volume, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def stat_entry(relative_path: str) -> Entry:
        try:
            return volume.describe(relative_path)
        except OSError as error:
            return _make_error_entry(relative_path, error)

    return _to_record_batches(
        stat_entry(relative_path)._asdict()
        for relative_path in _iter_relative_paths(batches)
    )


def _make_error_entry(relative_path: str, error: OSError) -> Entry:
    return Entry(relative_path, error=error.strerror or str(error))


def _iter_relative_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[str]:
    return (
        relative_path
        for batch in batches
        for relative_path in batch["relative"].to_pylist()
    )


def _to_record_batches(rows: Iterable[dict]) -> Iterator[pa.RecordBatch]:
    return (
        pa.RecordBatch.from_pylist(list(chunk), schema=_ENTRY_SCHEMA)
        for chunk in batched(rows, _BATCH_ROWS)
    )
