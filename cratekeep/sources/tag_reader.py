"""Parse audio files into the ``raw_tags`` table on the executors.

``readers`` maps file extensions such as ``.flac`` to functions that decode the bytes, overriding the built-in readers.
An exception raised while reading a file is recorded in its ``error`` column and never fails the task.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cratekeep.sources import audio, schemas
from cratekeep.sources.id3 import FileTags, read_id3
from cratekeep.sources.tree import repartition_for_io
from cratekeep.sources.volumes import Volume, open_volume

TagReader = Callable[[bytes], FileTags]

# One embedded picture can be larger than thousands of rows, so batches are flushed by size in bytes.
BATCH_BYTES = 8 << 20

# Approximate memory footprint of an empty row in Python.
_ROW_OVERHEAD_BYTES = 2048

_BUILT_IN_READERS = {".m4a": audio.read_mp4, ".ogg": audio.read_ogg}


def read_tags_from_headers(
    headers_df: DataFrame, readers: Mapping[str, TagReader]
) -> DataFrame:
    """Return one ``raw_tags`` row per ``path`` by parsing ``head``, the leading bytes of an MP3 file."""
    return _decode_tags(
        headers_df.select("path", "head"),
        lambda path, head: readers.get(_get_extension(path), read_id3)(head or b""),
    )


def read_tags_from_files(
    files_df: DataFrame, root: str | Volume, readers: Mapping[str, TagReader]
) -> DataFrame:
    """Return one ``raw_tags`` row per ``path``, resolving its first segment to ``root``, a mounted folder or URI.

    A custom reader receives the whole file. Other files are parsed as MP4 or Ogg based on their extension, falling back
    to MP3, and only the byte ranges needed for the tags and duration are fetched.
    """
    volume = open_volume(root)

    def read_tags(path: str) -> FileTags:
        with volume.open(path[path.index("/", 1) :]) as file:
            extension = _get_extension(path)
            return (
                readers[extension](file.read())
                if extension in readers
                else _BUILT_IN_READERS.get(extension, audio.read_mp3)(file)
            )

    return _decode_tags(repartition_for_io(files_df.select("path")), read_tags)


def iter_tag_batches(
    files: Iterable[dict], read_tags: Callable[..., FileTags], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Call ``read_tags`` with each file's fields and yield batches that exceed ``BATCH_BYTES`` by at most one row."""
    rows, content_bytes = [], 0
    for file in files:
        try:
            file_tags = read_tags(**file)
            content_bytes += _estimate_content_bytes(file_tags)
            rows.append({"path": file["path"], **file_tags._asdict()})
        except Exception as error:
            rows.append(
                {"path": file["path"], "error": f"{type(error).__name__}: {error}"}
            )
        if content_bytes + len(rows) * _ROW_OVERHEAD_BYTES >= BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(rows, schema=schema)
            rows, content_bytes = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows, schema=schema)


def _decode_tags(files_df: DataFrame, read_tags: Callable[..., FileTags]) -> DataFrame:
    schema = StructType.fromDDL(schemas.get_schema_ddl("raw_tags"))
    arrow_schema = to_arrow_schema(schema)

    def read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return iter_tag_batches(
            (row.as_py() for batch in batches for row in batch.to_struct_array()),
            read_tags,
            arrow_schema,
        )

    return files_df.mapInArrow(read_batches, schema)


def _estimate_content_bytes(file_tags: FileTags) -> int:
    strings = [
        *file_tags.raw_keys,
        *(value for values in file_tags.tags.values() for value in values),
    ]
    return sum(map(len, strings)) + (
        len(file_tags.picture[1]) if file_tags.picture else 0
    )


def _get_extension(path: str) -> str:
    return "." + path.rpartition(".")[2]
