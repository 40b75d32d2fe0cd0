"""Configurable library conventions for identifying audio files, cover art and placeholder values."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Conventions:
    """Names and suffixes that jobs treat specially. Override a field to fit another collection."""

    # Top-level folders that belong to sync and playlist tools rather than to artists.
    excluded_folders: tuple[str, ...] = (".stfolder", "Playlists")
    # Audio suffixes, matched case-sensitively.
    audio_suffixes: tuple[str, ...] = (".mp3", ".m4a", ".ogg")
    # Image suffixes. Must be lowercase; matching ignores ASCII case.
    image_suffixes: tuple[str, ...] = (
        ".jpg",
        ".jpeg",
        ".gif",
        ".png",
        ".tif",
        ".tiff",
        ".webp",
        ".bmp",
    )
    # Formats whose date tags the automatic repairs may rewrite.
    redatable_suffixes: tuple[str, ...] = (".mp3", ".m4a")
    # Image file stems that music players recognize as cover art.
    cover_names: tuple[str, ...] = ("cover", "folder", "front")
    # Album artist values that are placeholders rather than real artists.
    placeholder_artists: tuple[str, ...] = (
        "Various Artists",
        "Various",
        "VA",
        "Unknown Album",
    )


DEFAULT_CONVENTIONS = Conventions()
