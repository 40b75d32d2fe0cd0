"""SQL expressions that extract individual fields from saved JSON and HTML responses."""

from functools import reduce

from cratekeep.functions.sql import literal

# Album pages mark the release date with a <dt> that has this class and text, followed by a <dd>.
HEADING_CLASS = "catalogue-metadata-heading"
HEADING_TEXT = "Release Date"

_COMMENT_OR_SCRIPT_PATTERN = (
    r"(?is)<!--.*?(?:-->|\z)|<(script|style)\b.*?(?:</\1\s*>|\z)"
)
_QUOTED = "\"[^\"]*+\"|'[^']*+'"
_ATTRIBUTE = rf"\s*+[^\s=>]++(?:\s*+=\s*+(?:{_QUOTED}|[^\s>]*+))?+"
_REST_OF_TAG = rf"(?:{_ATTRIBUTE})*+\s*+>"
_CLASS_VALUE = "|".join(
    [
        rf"{quote}(?:[^{quote}]*\s)?{HEADING_CLASS}(?:\s[^{quote}]*)?{quote}"
        for quote in "\"'"
    ]
    + [rf"{HEADING_CLASS}(?=[\s>])"]
)
_HEADING = rf"<(?i:dt)\s(?:{_ATTRIBUTE})*?\s*(?i:class)\s*=\s*(?:{_CLASS_VALUE}){_REST_OF_TAG}{HEADING_TEXT}</(?i:dt)\s*>"
_DEFINITION_TAG = rf"<(?i:dd)(?=[\s>]){_REST_OF_TAG}"
_WHITESPACE = " \t\r\n"
_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)


def is_valid_json(document: str) -> str:
    """Check whether a string is exactly one JSON value. Duplicate keys are allowed.

    Spark stops parsing after the first value, so the input is wrapped in an array with its own digest as a sentinel.
    The sentinel is the second and last element only if there is no trailing content. No input can contain its digest.
    """
    digest = f"sha2({document}, 256)"
    elements = f"""from_json(concat('[', {document}, ',"', {digest}, '"]'), 'array<string>', {_STRICT_JSON_OPTIONS})"""
    return f"((slice({elements}, 2, 2) = array({digest})) IS TRUE)"


def extract_json_string(document: str, *steps: str | int) -> str:
    """Extract the string at a path of keys and array indexes; null if it is not a string or the JSON is invalid."""
    path = literal("$" + "".join(f"[{step!r}]" for step in steps))
    # The fast variant parser rejects duplicate keys, and a schema for the full path would reject mixed-type arrays.
    # Fall back to parsing such documents one level at a time, after checking that the path does not enter a string.
    *parent_steps, last_step = steps
    parent = reduce(
        lambda acc, step: _get_json_element(acc, step, "string"), parent_steps, document
    )
    fallback = f"if(get_json_object({document}, {path}) IS NULL, NULL, {_get_json_element(parent, last_step, 'variant')})"
    get_value = (
        f"parsed -> if(parsed IS NULL, {fallback}, try_variant_get(parsed, {path}))"
    )
    string_or_null = (
        "found -> if(schema_of_variant(found) = 'STRING', CAST(found AS STRING), NULL)"
    )
    extracted = f"transform(transform(array(try_parse_json({document})), {get_value}), {string_or_null})[0]"
    return f"if({is_valid_json(document)}, {extracted}, NULL)"


def extract_release_date(html: str) -> str:
    """Extract the trimmed text under the first release date heading, ignoring comments and scripts; null if absent."""
    after_heading = f"get(split(regexp_replace({html}, {literal(_COMMENT_OR_SCRIPT_PATTERN)}, ''), {literal(_HEADING)}, 2), 1)"
    definition = f"get(split({after_heading}, {literal(_DEFINITION_TAG)}, 2), 1)"
    return f"btrim(substring_index({definition}, '<', 1), {literal(_WHITESPACE)})"


def _get_json_element(container: str, step: str | int, data_type: str) -> str:
    """Get one element of a JSON array or object. With type ``string``, nested values are returned as JSON text."""
    if isinstance(step, int):
        return f"get(from_json({container}, 'array<{data_type}>'), {step})"
    return (
        f"from_json({container}, {literal(f'struct<`{step}`:{data_type}>')}).`{step}`"
    )
