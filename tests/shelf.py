"""Helpers for building small test libraries row by row. All names, tags, pages and pictures are synthetic."""

import json
import posixpath
import re
from collections import defaultdict
from datetime import UTC, datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cratekeep.sources import schemas

MIB = 1 << 20
OLD_TIMESTAMP = datetime(2020, 1, 1, tzinfo=UTC)
BASE_TIMESTAMP = datetime(2024, 6, 1, tzinfo=UTC)

JPEG = b"\xff\xd8\xff made-up picture"
WEBP = b"RIFF\0\0\0\0WEBP made-up picture"


def at(seconds: float) -> datetime:
    """Return ``BASE_TIMESTAMP`` offset by ``seconds``."""
    return BASE_TIMESTAMP + timedelta(seconds=seconds)


def create_arrow_table(rows: list[dict], schema: str) -> pa.Table:
    return pa.Table.from_pylist(
        rows, schema=to_arrow_schema(StructType.fromDDL(schema))
    )


def create_df(spark: SparkSession, schema: str, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from literal rows via Arrow, so that no Python worker is needed."""
    column_names = StructType.fromDDL(schema).names
    return spark.createDataFrame(
        create_arrow_table(
            [dict(zip(column_names, row, strict=True)) for row in rows], schema
        )
    )


def make_album_page(date: str) -> str:
    return f'<dl><dt class="catalogue-metadata-heading">Release Date</dt>\n<dd>{date}</dd></dl>'


class Shelf:
    """Accumulates rows for all input tables. Adding a file or folder also adds its missing parent folders."""

    def __init__(self):
        self.tables: dict[str, list[dict]] = defaultdict(list)
        self._numbers = count(1)

    def add(self, table: str, **row) -> dict:
        self.tables[table].append(row)
        return row

    def repeat(self, table: str, times: int = 1) -> None:
        self.tables[table] += [self.tables[table][-1]] * times

    def folder(self, path: str, **kwargs) -> None:
        if path != "/music" and all(
            row["path"] != path for row in self.tables["library_files"]
        ):
            self.file(path, size=None, is_dir=True, **kwargs)

    def file(
        self, path: str, size=1000, hidden=False, modified=OLD_TIMESTAMP, is_dir=False
    ) -> None:
        self.folder(posixpath.dirname(path))
        self.add(
            "library_files",
            **_make_entry(path, size, hidden, is_dir),
            modified=modified,
        )

    def unlist(self, path: str) -> None:
        self.tables["library_files"] = [
            row for row in self.tables["library_files"] if row["path"] != path
        ]

    def track(
        self,
        path,
        size=4 * MIB,
        seconds=200,
        error=None,
        raw_keys=(),
        picture=None,
        modified=OLD_TIMESTAMP,
        **tags,
    ):
        """Add an audio file with tags derived from its path. ``tags`` overrides them; None omits a tag."""
        self.file(path, size, modified=modified)
        keys = [*raw_keys, "APIC:"] if picture else raw_keys
        self.add(
            "raw_tags",
            path=path,
            tags=_make_tags(path, tags),
            raw_keys=keys,
            picture=picture,
            duration_s=seconds,
            error=error,
        )

    def tracks(self, album: str, tag_key: str, /, *values, **tags) -> None:
        """Add one track (1.mp3, 2.mp3, ...) for each value of ``tag_key``."""
        for track_number, value in enumerate(values, start=1):
            self.track(f"{album}/{track_number}.mp3", **{tag_key: value}, **tags)

    def excuse(self, path, exception_type, artist=None, album=None) -> None:
        self.add(
            "album_exceptions",
            artist=artist,
            album=album,
            type=exception_type,
            path=path,
        )

    def decide(
        self, rule, album, action, value=None, selection=None, note=None
    ) -> None:
        decision = {
            "action": action,
            "value": value,
            "selection": selection,
            "note": note,
        }
        self.add(
            "review_decisions",
            seq=next(self._numbers),
            rule=rule,
            album_path=album,
            **decision,
            decided_at=BASE_TIMESTAMP,
        )

    def answer(
        self, artist: str, album: str, date: str | None = None, image: str | None = None
    ) -> None:
        """Add an album API response with page and cover URLs, plus the linked page if a release date is given."""
        url = f"https://albums.example/{artist}/{album}"
        images = [{"#text": "small"}, {"#text": "medium"}, {"#text": image}]
        response = json.dumps({"album": {"url": url, "image": images}})
        self.add(
            "album_info",
            artist=artist,
            album=album,
            response_json=response,
            fetched_at=BASE_TIMESTAMP,
        )
        if date:
            self.add(
                "album_pages",
                url=url,
                html=make_album_page(date),
                fetched_at=BASE_TIMESTAMP,
            )

    def sheet(self, *lines: str | None) -> None:
        for line in lines:
            self.add("year_review", line_no=next(self._numbers), line=line)

    def edit_tag(self, path, tag_key, op, old=None, new=None, seconds=0) -> None:
        edit = {"tag_key": tag_key, "op": op, "old_value": old, "new_value": new}
        self.add(
            "tag_edits",
            seq=next(self._numbers),
            path=path,
            **edit,
            queued_at=at(seconds),
        )

    def edit_file(self, path, op, new_path=None, content=None) -> None:
        edit = {"op": op, "new_path": new_path, "content": content}
        self.add(
            "file_edits",
            seq=next(self._numbers),
            path=path,
            **edit,
            queued_at=BASE_TIMESTAMP,
        )

    def event(
        self,
        path,
        op,
        seconds,
        size=MIB,
        is_dir=False,
        error=None,
        moved_from=None,
        delay=1,
        **tags,
    ) -> None:
        self.add(
            "library_events",
            event_id=next(self._numbers),
            event_time=at(seconds),
            op=op,
            **_make_entry(path, size, False, is_dir),
            tags=_make_tags(path, tags),
            raw_keys=[],
            duration_s=200,
            error=error,
            moved_from=moved_from,
            received_at=at(seconds + delay),
        )

    def write(self, data_dir: Path) -> str:
        """Write every table as Parquet, including empty ones, and return the data directory."""
        for table in schemas.TABLE_SCHEMAS:
            write_rows(data_dir / f"{table}.parquet", table, self.tables[table])
        return str(data_dir)


def write_rows(file_path: Path, table: str, rows: list[dict]) -> None:
    file_path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(create_arrow_table(rows, schemas.get_schema_ddl(table)), file_path)


def _make_entry(path: str, size: int | None, hidden: bool, is_dir: bool) -> dict:
    parent, name = posixpath.split(path)
    path_fields = {
        "path": path,
        "parent": parent,
        "name": name,
        "depth": path.count("/") - 1,
    }
    return {**path_fields, "is_dir": is_dir, "is_hidden": hidden, "size_bytes": size}


def _make_tags(path: str, overrides: dict) -> list[tuple]:
    artist, *folders = path.split("/")[2:-1] or [None]
    tags = {"artist": artist, "albumartist": artist, "discnumber": "1", "title": path}
    if folders and (album_match := re.match(r"(.+) \((.+)\) \[.+\]", folders[0])):
        tags |= {
            "album": " ".join([album_match[1], *folders[1:]]),
            "date": album_match[2],
        }
    non_null_tags = {
        key: value for key, value in (tags | overrides).items() if value is not None
    }
    return [
        (key, [value] if isinstance(value, str) else value)
        for key, value in non_null_tags.items()
    ]
