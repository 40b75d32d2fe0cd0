"""Read the tags and duration of an MP3, MP4 or Ogg Vorbis file, loading as little audio data as possible.

Each reader raises an error if the file is in another format or its headers or tags are truncated.
"""

import io
import re
import struct
from collections.abc import Iterator
from itertools import islice
from typing import BinaryIO

from cratekeep.sources.id3 import FileTags, read_tag_bytes, read_id3

# Samples per frame, sample rates and bitrates (kbps) for MPEG-1, 2 and 2.5, keyed by a Layer III frame's second byte.
_LOW_BIT_RATES = (0, 8, 16, 24, 32, 40, 48, 56, 64, 80, 96, 112, 128, 144, 160, 0)
_MPEG_VERSIONS = {
    0xFA: (
        1152,
        (44100, 48000, 32000, 0),
        (0, 32, 40, 48, 56, 64, 80, 96, 112, 128, 160, 192, 224, 256, 320, 0),
    ),
    0xF2: (576, (22050, 24000, 16000, 0), _LOW_BIT_RATES),
    0xE2: (576, (11025, 12000, 8000, 0), _LOW_BIT_RATES),
}

# Xing/Info header: a first frame with no audio. It holds the frame and byte counts if the two lowest flag bits are set.
_XING_HEADER_PATTERN = re.compile(
    rb"(?:.{13}|.{21}|.{36})(?:Xing|Info)(.{12})", re.DOTALL
)

# Maps the MP4 metadata items used by the catalog to tag keys.
MP4_ITEMS = {
    "©nam": "title",
    "©ART": "artist",
    "aART": "albumartist",
    "©alb": "album",
    "©day": "date",
    "trkn": "tracknumber",
    "disk": "discnumber",
    "©gen": "genre",
    "©wrt": "composer",
    "©cmt": "comment",
}

# Ogg page header fields: capture pattern, granule position (in samples) and segment count.
_OGG_PAGE_HEADER_FORMAT = "<4s2xq12xB"

# Files are searched in fixed-size windows that overlap by the length of an Ogg page header.
_WINDOW_BYTES = 1 << 15
_OVERLAP_BYTES = struct.calcsize(_OGG_PAGE_HEADER_FORMAT)


def read_mp3(file: BinaryIO) -> FileTags:
    """Read the ID3v2 tag and duration. Counts every frame unless a Xing header matches the audio data size."""
    tags = read_id3(read_tag_bytes(file))
    start, end = file.tell(), file.seek(0, io.SEEK_END)
    # Padding or junk may follow the tag, so accept a sync word only if a second valid frame follows.
    sync_offsets = (
        offset
        for offset, _ in _iter_matches(
            file, rb"\xff[\xe2\xe3\xf2\xf3\xfa\xfb]", start, end
        )
    )
    start = next(
        (
            offset
            for offset in sync_offsets
            if any(islice(_iter_mpeg_frames(file, offset, end), 1, 2))
        ),
        start,
    )
    frames = _iter_mpeg_frames(file, start, end)
    if (first_frame := next(frames, None)) is None:
        return tags
    file.seek(start)
    xing_header = _XING_HEADER_PATTERN.match(file.read(64))
    flags, frame_count, byte_count = (
        struct.unpack(">III", xing_header[1]) if xing_header else (0, 0, 0)
    )
    if flags & 3 != 3 or byte_count != end - start:
        frame_count = sum(1 for _ in frames) + (xing_header is None)
    samples_per_frame, sample_rate = first_frame
    return tags._replace(
        duration_s=_duration_seconds(frame_count * samples_per_frame, sample_rate)
    )


def read_mp4(file: BinaryIO) -> FileTags:
    """Read the metadata item list (``ilst``) and the duration of the audio track."""
    if file.read(8)[4:] != b"ftyp":
        raise ValueError("no MP4 header")
    moov = next(_iter_box_payloads(file, "moov"), None)
    if moov is None:
        raise ValueError("the file ends before its movie box")
    tags, raw_keys, duration_s = {}, [], None
    items = io.BytesIO(
        _find_nested_box(_find_nested_box(moov, "udta", "meta")[4:], "ilst")
    )
    for name, size in _iter_boxes(items):
        item = items.read(size)
        labels = (
            _find_nested_box(item, label)[4:].decode(errors="replace")
            for label in ("mean", "name")
            if name == "----"
        )
        raw_keys.append(":".join([name, *labels]))
        if name in MP4_ITEMS:
            values = (
                _decode_mp4_text(name, data)
                for data in _iter_box_payloads(io.BytesIO(item), "data")
            )
            tags.setdefault(MP4_ITEMS[name], []).extend(values)
    for track in _iter_box_payloads(io.BytesIO(moov), "trak"):
        media_header = _find_nested_box(track, "mdia", "mdhd")
        if _find_nested_box(track, "mdia", "hdlr")[8:12] == b"soun":
            timescale, sample_count = struct.unpack_from(
                ">20xIQ" if media_header[0] else ">12xII", media_header
            )
            duration_s = _duration_seconds(sample_count, timescale)
    return FileTags(tags, raw_keys, duration_s=duration_s)


def read_ogg(file: BinaryIO) -> FileTags:
    """Read the Vorbis comments, with lowercased keys, and the duration from the last positive granule position."""
    id_header, comment_header, setup_header = islice(_iter_ogg_packets(file), 3)
    if [packet[:7] for packet in (id_header, comment_header, setup_header)] != [
        b"\1vorbis",
        b"\3vorbis",
        b"\5vorbis",
    ]:
        raise ValueError("no Vorbis headers")
    comment_stream = io.BytesIO(comment_header[7:])
    tags = {}
    raw_keys = []

    def read_uint32() -> int:
        return int.from_bytes(_read_exact(comment_stream, 4), "little")

    _read_exact(comment_stream, read_uint32())
    for _ in range(read_uint32()):
        key, separator, value = _read_exact(comment_stream, read_uint32()).partition(
            b"="
        )
        if separator:
            raw_keys.append(key.decode(errors="replace"))
            tags.setdefault(key.lower().decode(errors="replace"), []).append(
                value.decode(errors="replace")
            )

    pages = _iter_matches(
        file, rb"(?s)OggS\0.{22}", file.tell(), file.seek(0, io.SEEK_END), direction=-1
    )
    sample_count = next(
        (
            granule
            for _, page in pages
            if (granule := struct.unpack(_OGG_PAGE_HEADER_FORMAT, page)[1]) > 0
        ),
        0,
    )
    return FileTags(
        tags,
        raw_keys,
        duration_s=_duration_seconds(
            sample_count, int.from_bytes(id_header[12:16], "little")
        ),
    )


def _duration_seconds(sample_count: int, sample_rate: int) -> int | None:
    """Return the duration in whole seconds, or None if there is no audio or the value implies a corrupt header."""
    return sample_count // sample_rate if 0 < sample_count < sample_rate << 31 else None


def _read_exact(file: BinaryIO, size: int) -> bytes:
    if len(data := file.read(size)) < size:
        raise ValueError("the file is cut off")
    return data


def _iter_matches(
    file: BinaryIO, pattern: bytes, start: int, end: int, direction: int = 1
) -> Iterator[tuple[int, bytes]]:
    """Yield the offset and bytes of each match, scanning forward or backward. Windows are read lazily."""
    for offset in range(start, end, _WINDOW_BYTES)[::direction]:
        file.seek(offset)
        matches = re.finditer(pattern, file.read(_WINDOW_BYTES + _OVERLAP_BYTES))
        yield from [
            (offset + match.start(), match[0])
            for match in matches
            if match.start() < _WINDOW_BYTES
        ][::direction]


def _iter_mpeg_frames(
    file: BinaryIO, offset: int, end: int
) -> Iterator[tuple[int, int]]:
    """Yield the sample count and sample rate of each complete frame."""
    while offset + 4 <= end:
        file.seek(offset)
        sync, version, rate_byte = _read_exact(file, 3)
        if sync != 0xFF or version & 0xFE not in _MPEG_VERSIONS:
            return
        sample_count, sample_rates, bitrates = _MPEG_VERSIONS[version & 0xFE]
        sample_rate = sample_rates[rate_byte >> 2 & 3]
        kbps = bitrates[rate_byte >> 4]
        padding = rate_byte >> 1 & 1
        if (
            not sample_rate
            or not kbps
            or (offset := offset + sample_count * 125 * kbps // sample_rate + padding)
            > end
        ):
            return
        yield sample_count, sample_rate


def _iter_boxes(file: BinaryIO) -> Iterator[tuple[str, int]]:
    """Yield the type and payload size of each MP4 box, leaving the file positioned at the payload."""
    offset, end = 0, file.seek(0, io.SEEK_END)
    while offset + 8 <= end:
        file.seek(offset)
        size, box_type = struct.unpack(">I4s", file.read(8))
        offset += (
            int.from_bytes(_read_exact(file, 8)) if size == 1 else size or end - offset
        )
        if not file.tell() <= offset <= end:
            raise ValueError("a box is cut off")
        yield box_type.decode("latin-1"), offset - file.tell()


def _iter_box_payloads(file: BinaryIO, target_type: str) -> Iterator[bytes]:
    return (
        file.read(size)
        for box_type, size in _iter_boxes(file)
        if box_type == target_type
    )


def _find_nested_box(payload: bytes, *path: str) -> bytes:
    """Return the payload of the first box along a path of box types, or empty bytes if there is none."""
    for box_type in path:
        payload = next(_iter_box_payloads(io.BytesIO(payload), box_type), b"")
    return payload


def _decode_mp4_text(name: str, data: bytes) -> str:
    if name not in ("trkn", "disk"):
        return data[8:].decode(
            "utf-16-be" if data[3:4] == b"\2" else "utf-8", "replace"
        )
    number = int.from_bytes(data[10:12])
    total = int.from_bytes(data[12:14])
    return f"{number}/{total}" if total else str(number)


def _iter_ogg_packets(file: BinaryIO) -> Iterator[bytes]:
    packet = bytearray()
    while True:
        signature, _, segment_count = struct.unpack(
            _OGG_PAGE_HEADER_FORMAT,
            _read_exact(file, struct.calcsize(_OGG_PAGE_HEADER_FORMAT)),
        )
        if signature != b"OggS":
            raise ValueError("no Ogg page")
        for segment_size in _read_exact(file, segment_count):
            packet += _read_exact(file, segment_size)
            if segment_size < 255:
                yield bytes(packet)
                packet.clear()
