"""SQL expressions for free text. Input is not trimmed or normalized unless documented."""

from string import ascii_lowercase, ascii_uppercase

from cratekeep.functions.sql import literal

# Replacements that convert the form encoding produced by Spark's url_encode to URL path percent-encoding.
_FORM_TO_PATH_ENCODING = {"+": "%20", "%2F": "/", "%7E": "~", "*": "%2A"}


def ascii_lower(text: str) -> str:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return f"translate({text}, '{ascii_uppercase}', '{ascii_lowercase}')"


def ascii_upper(text: str) -> str:
    """Uppercase ASCII letters, leaving all other characters unchanged."""
    return f"translate({text}, '{ascii_lowercase}', '{ascii_uppercase}')"


def unicode_lower(text: str) -> str:
    """Lowercase all letters independently of locale; plain ``lower`` depends on the JVM locale."""
    return f"collate(lower(collate({text}, 'UNICODE')), 'UTF8_BINARY')"


def extract_year_string(text: str) -> str:
    """Extract the first four consecutive ASCII digits as a string; null if there is no match."""
    return f"regexp_substr({text}, '[0-9]{{4}}')"


def extract_year(text: str) -> str:
    """Extract the first four consecutive ASCII digits as an integer."""
    return f"CAST({extract_year_string(text)} AS INT)"


def format_year(year: str) -> str:
    """Zero-pad a year between 0 and 9999 to four digits."""
    return f"lpad(CAST({year} AS STRING), 4, '0')"


def percent_encode(text: str) -> str:
    """Percent-encode text as UTF-8, leaving only ASCII letters, digits and ``_.-~/`` unescaped."""
    encoded = f"url_encode({text})"
    for form_token, path_token in _FORM_TO_PATH_ENCODING.items():
        encoded = f"replace({encoded}, {literal(form_token)}, {literal(path_token)})"
    return encoded


def artist_match_key(name: str) -> str:
    """Normalize an artist name: lowercase ASCII letters and strip a leading "the", ASCII punctuation and spaces."""
    return rf"regexp_replace({ascii_lower(name)}, r'\Athe |[\x00-\x7F&&[^a-z0-9]]', '')"
