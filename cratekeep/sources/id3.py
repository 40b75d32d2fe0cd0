"""Parse the ID3v2.3 or ID3v2.4 tag at the start of an MP3 file."""

import re
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

# Maps the text frames used by the catalog to tag keys.
TEXT_FRAMES = {
    "TIT2": "title",
    "TPE1": "artist",
    "TPE2": "albumartist",
    "TALB": "album",
    "TDRC": "date",
    "TRCK": "tracknumber",
    "TPOS": "discnumber",
    "TCON": "genre",
    "TCOM": "composer",
}

_HEADER_BYTES = 10
_SINGLE_BYTE_TEXT_PATTERN = re.compile(rb"(.*?)(?:\0|\Z)", re.DOTALL)
_WIDE_TEXT = re.compile(rb"((?:..)*?)(?:\0\0|.?\Z)", re.DOTALL)

# Maps a frame's leading encoding byte to its codec and the pattern for one null-terminated string.
_ENCODINGS = {
    b"\0": ("latin-1", _SINGLE_BYTE_TEXT_PATTERN),
    b"\1": ("utf-16", _WIDE_TEXT),
    b"\2": ("utf-16-be", _WIDE_TEXT),
    b"\3": ("utf-8", _SINGLE_BYTE_TEXT_PATTERN),
}

# Header flags, then the per-version frame flags that mark a payload as compressed, encrypted or prefixed by extra bytes.
_UNSYNCHRONISED = 0x80
_EXTENDED_HEADER = 0x40
_FRAME_UNSYNCHRONISED = 0x02
_COMPRESSED_OR_ENCRYPTED = {3: 0xC0, 4: 0x0C}
_FLAG_PREFIX_BYTES = {3: {0x20: 1}, 4: {0x40: 1, 0x01: 4}}


class FileTags(NamedTuple):
    """Metadata parsed from an audio file. ``picture`` is a (MIME type, image bytes) tuple."""

    tags: dict[str, list[str]]
    raw_keys: list[str]
    picture: tuple[str, bytes] | None = None
    duration_s: int | None = None


def read_tag_bytes(file: BinaryIO) -> bytes:
    """Read the raw ID3 tag from the start of a file, using the size declared in its header."""
    header = file.read(_HEADER_BYTES)
    return (
        header + file.read(_decode_synchsafe_int(header[6:]))
        if header.startswith(b"ID3")
        else header
    )


def read_id3(head: bytes) -> FileTags:
    """Parse a tag, keeping the first of any duplicate frames. Raises ValueError if it is missing or corrupt."""
    text_values: dict[str, list[str]] = {}
    raw_keys = []
    picture = None
    for frame_id, payload in _iter_frames(head):
        encoding, rest = payload[:1], payload[1:]
        if frame_id == "APIC":
            mime, _, rest = rest.partition(b"\0")
            description, image_data = _read_terminated_string(rest[1:], encoding)
            raw_keys.append(f"APIC:{description}")
            if picture is None and not description:
                picture = (mime.decode("latin-1"), image_data)
        elif frame_id == "COMM":
            raw_keys.append(
                f"COMM:{_read_terminated_string(rest[3:], encoding)[0]}:{rest[:3].decode('latin-1')}"
            )
        elif frame_id == "TXXX":
            raw_keys.append(f"TXXX:{_read_terminated_string(rest, encoding)[0]}")
        elif frame_id == "PRIV":
            raw_keys.append("PRIV:" + _read_terminated_string(payload, b"\0")[0])
        else:
            raw_keys.append(frame_id)
            if frame_id.startswith("T") and frame_id not in text_values:
                text_values[frame_id] = _decode_strings(rest, encoding)
    if "TYER" in text_values:
        text_values.setdefault("TDRC", text_values["TYER"])
    tags = {
        key: text_values[frame_id]
        for frame_id, key in TEXT_FRAMES.items()
        if frame_id in text_values
    }
    return FileTags(tags, raw_keys, picture)


def _iter_frames(head: bytes) -> Iterator[tuple[str, bytes]]:
    if len(head) < _HEADER_BYTES or not head.startswith((b"ID3\3", b"ID3\4")):
        raise ValueError("no ID3v2.3 or ID3v2.4 header")
    version = head[3]
    tag_flags = head[5]
    size = _decode_synchsafe_int(head[6:10])
    body = head[_HEADER_BYTES : _HEADER_BYTES + size]
    if len(body) < size:
        raise ValueError("the tag is cut off")
    if version == 3 and tag_flags & _UNSYNCHRONISED:
        body = body.replace(b"\xff\0", b"\xff")
    decode_size = _decode_synchsafe_int if version == 4 else int.from_bytes
    offset = 0
    if tag_flags & _EXTENDED_HEADER:
        offset = decode_size(body[:4]) + (4 if version == 3 else 0)
    while offset < len(body) and body[offset] != 0:
        header = body[offset : offset + _HEADER_BYTES]
        start = offset + _HEADER_BYTES
        offset = offset + _HEADER_BYTES + decode_size(header[4:8])
        if offset > len(body):
            raise ValueError("a frame overruns the tag")
        payload, frame_flags = body[start:offset], header[9]
        if version == 4 and (
            frame_flags & _FRAME_UNSYNCHRONISED or tag_flags & _UNSYNCHRONISED
        ):
            payload = payload.replace(b"\xff\0", b"\xff")
        if not frame_flags & _COMPRESSED_OR_ENCRYPTED[version]:
            prefix_length = sum(
                length
                for flag, length in _FLAG_PREFIX_BYTES[version].items()
                if frame_flags & flag
            )
            yield header[:4].decode("latin-1"), payload[prefix_length:]


def _decode_synchsafe_int(digits: bytes) -> int:
    if any(digit > 0x7F for digit in digits):
        raise ValueError("a size is malformed")
    return sum(digit << 7 * position for position, digit in enumerate(reversed(digits)))


def _read_terminated_string(data: bytes, encoding: bytes) -> tuple[str, bytes]:
    """Return the first string in ``data`` and the bytes remaining after its terminator."""
    codec, pattern = _ENCODINGS.get(encoding, _ENCODINGS[b"\0"])
    match = pattern.match(data)
    return (
        match[1].decode(codec, "replace").removeprefix("\N{BYTE ORDER MARK}"),
        data[match.end() :],
    )


def _decode_strings(data: bytes, encoding: bytes) -> list[str]:
    values = []
    while data or not values:
        value, data = _read_terminated_string(data, encoding)
        values.append(value)
    return values
