"""SQL expressions for the paths and file names in a file listing."""

from cratekeep.conventions import Conventions
from cratekeep.functions.sql import any_of, literal, is_in
from cratekeep.functions.text import ascii_lower

# Album folders are named "Title (Year) [Format]". The groups are greedy and trailing text is allowed.
ALBUM_FOLDER_PATTERN = r"(?s)\A(.+) \((.+)\) \[(.+)\]"
_ALBUM_FOLDER_GROUPS = {"title": 1, "year": 2, "format": 3}

# Characters that are invalid in file names and that rippers replace with an underscore.
_INVALID_FILENAME_CHARS = '\\/:*?"<>|'


def path_basename(path: str) -> str:
    """Return the text after the last slash."""
    return f"substring_index({path}, '/', -1)"


def path_dirname(path: str) -> str:
    """Return the text before the last slash, or an empty string if there is no slash."""
    return f"left({path}, length({path}) - length({path_basename(path)}) - 1)"


def path_depth(path: str) -> str:
    """Return the number of slashes minus one, so an artist folder has depth 1."""
    return f"(octet_length({path}) - octet_length(replace({path}, '/', '')) - 1)"


def ancestor_at_depth(path: str, depth: str) -> str:
    """Truncate a path to the given depth."""
    return f"substring_index({path}, '/', {depth} + 2)"


def suffix(name: str) -> str:
    """Return the file extension with its dot; empty if the last dot is missing, leading or trailing."""
    extension = f"substring_index({name}, '.', -1)"
    has_suffix = (
        f"{extension} <> '' AND octet_length({extension}) < octet_length({name}) - 1"
    )
    return f"if({has_suffix}, concat('.', {extension}), '')"


def stem(name: str) -> str:
    """Return a file name without its suffix."""
    return f"left({name}, length({name}) - length({suffix(name)}))"


def sanitize_file_name(text: str) -> str:
    """Replace each character that is invalid in a file name with an underscore."""
    return f"translate({text}, {literal(_INVALID_FILENAME_CHARS)}, '{'_' * len(_INVALID_FILENAME_CHARS)}')"


def is_audio(conventions: Conventions) -> str:
    """Check whether a listing row is an audio file."""
    extensions = (literal(ext) for ext in conventions.audio_suffixes)
    has_audio_suffix = any_of(
        f"endswith(name, {ext}) AND name <> {ext}" for ext in extensions
    )
    return f"(NOT is_dir AND {has_audio_suffix})"


def is_image(conventions: Conventions) -> str:
    """Check whether a listing row is an image file, hidden or not. The cheaper audio check short-circuits most rows."""
    has_image_suffix = is_in(ascii_lower(suffix("name")), conventions.image_suffixes)
    return f"if(is_dir OR {is_audio(conventions)}, false, {has_image_suffix})"


def entry_kind(conventions: Conventions) -> str:
    """Classify an album's listing row as ``subfolder``, ``audio``, ``image``, ``hidden_image`` or ``other``."""
    return f"""CASE WHEN is_dir THEN 'subfolder'
                    WHEN {is_audio(conventions)} THEN 'audio'
                    WHEN {is_image(conventions)} THEN if(is_hidden, 'hidden_image', 'image')
                    ELSE 'other' END"""


def is_album_folder(name: str) -> str:
    """Check whether a folder name matches the "Title (Year) [Format]" pattern."""
    return f"regexp_like({name}, {literal(ALBUM_FOLDER_PATTERN)})"


def extract_folder_part(name: str, part: str) -> str:
    """Extract the ``title``, ``year`` or ``format`` from an album folder name."""
    return f"regexp_extract({name}, {literal(ALBUM_FOLDER_PATTERN)}, {_ALBUM_FOLDER_GROUPS[part]})"


def album_columns(album_path: str) -> dict[str, str]:
    """Parse an album path into ``folder_path``, ``artist``, ``album``, ``year`` and ``format`` expressions."""
    folder = ancestor_at_depth(album_path, "2")
    disc = f"nullif(split_part({album_path}, '/', 5), '')"
    return {
        "folder_path": folder,
        "artist": path_basename(ancestor_at_depth(album_path, "1")),
        "album": f"concat_ws(' ', {extract_folder_part(path_basename(folder), 'title')}, {disc})",
        "year": extract_folder_part(path_basename(folder), "year"),
        "format": extract_folder_part(path_basename(folder), "format"),
    }


def replace_folder_title(folder_path: str, title: str) -> str:
    """Replace the title in an album folder's basename, leaving the rest of the path unchanged."""
    name = path_basename(folder_path)
    rest = f"substring({name}, length({extract_folder_part(name, 'title')}) + 1)"
    return f"concat({path_dirname(folder_path)}, '/', {title}, {rest})"


def replace_folder_year(folder_path: str, year: str) -> str:
    """Replace the year in an album folder's basename, leaving the rest of the path unchanged."""
    name = path_basename(folder_path)
    prefix = f"concat({extract_folder_part(name, 'title')}, ' (')"
    rest = f"substring({name}, length({prefix}) + length({extract_folder_part(name, 'year')}) + 1)"
    return f"concat({path_dirname(folder_path)}, '/', {prefix}, {year}, {rest})"
