"""SQL expressions for image bytes and MIME types."""

# Magic bytes of each image format, as regexes over uppercase hex.
_SIGNATURES = {
    "jpeg": "FFD8FF",
    "png": "89504E470D0A1A0A",
    "gif": "474946383[79]61",
    "webp": "52494646.{8}57454250",
}
_SIGNATURE_BYTES = 12


def detect_image_type(content: str) -> str:
    """Detect the image format from its magic bytes; ``empty`` for null or empty content, ``unknown`` if none match."""
    header_hex = f"hex(substring({content}, 1, {_SIGNATURE_BYTES}))"
    branches = " ".join(
        f"WHEN {header_hex} RLIKE '^{pattern}' THEN '{name}'"
        for name, pattern in _SIGNATURES.items()
    )
    return f"CASE WHEN coalesce(length({content}), 0) = 0 THEN 'empty' {branches} ELSE 'unknown' END"


def mime_suffix(mime: str) -> str:
    """Return the file suffix for a MIME type: a dot plus the subtype, with ``jpeg`` shortened to ``jpg``."""
    subtype = f"substring_index({mime}, '/', -1)"
    return f"concat('.', if({subtype} = 'jpeg', 'jpg', {subtype}))"
