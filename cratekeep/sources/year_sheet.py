"""Read and parse the CSV sheet used for manual review of release years.

Hand-edited sheets contain free-text notes and unclosed quotes, which a CSV reader would silently repair or merge
with the next line. The sheet is therefore stored as numbered lines, and each line is validated independently.
"""

from pyspark.sql import DataFrame, SparkSession

from cratekeep.functions.sql import literal
from cratekeep.sources.storage import escape_glob_path

SHEET_COLUMNS = ("album_path", "year", "tagged", "release_year", "result")
FAILED_LOOKUP = "failed lookup"

# Matches one RFC 4180 field. Possessive quantifiers avoid backtracking and stack overflows on long fields.
_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",\r\n]*+'
_RECORD_PATTERN = (
    r"\A" + ",".join([f"(?:{_FIELD_PATTERN})"] * len(SHEET_COLUMNS)) + r"\z"
)

# Allow a trailing ".0", since spreadsheet programs often export 1999 as 1999.0.
_YEAR_PATTERN = r"\A[0-9]{1,4}(?=(?:\.0)?\z)"


def read_sheet_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a sheet file as the ``year_review`` table. ``line_no`` increases in line order but may have gaps."""
    lines_df = spark.read.text(escape_glob_path(path))
    return lines_df.selectExpr(
        "monotonically_increasing_id() + 1 AS line_no", "value AS line"
    )


def parse_sheet(lines_df: DataFrame) -> DataFrame:
    """Parse each non-blank, non-header line into a row with the raw ``line``, a ``valid`` flag and its fields.

    Invalid lines have null fields. On valid lines, an unparseable release year defaults to 0 and an empty
    result defaults to ``failed lookup``.
    """
    raw_fields_expr = (
        f"regexp_extract_all(concat(line, ','), {literal(f'({_FIELD_PATTERN}),')}, 1)"
    )
    unquote_expr = """if(startswith(f, '"'), replace(substring(f, 2, length(f) - 2), '""', '"'), f)"""
    has_path = """NOT startswith(line, ',') AND NOT startswith(line, '"",')"""
    is_valid = f"regexp_like(line, {literal(_RECORD_PATTERN)}) AND {has_path}"
    return (
        lines_df.where(f"line NOT IN ('', {literal(','.join(SHEET_COLUMNS))})")
        .selectExpr(
            "line_no",
            "line",
            f"if({is_valid}, transform({raw_fields_expr}, f -> {unquote_expr}), NULL) AS fields",
        )
        .selectExpr(
            "line_no",
            "line",
            "fields IS NOT NULL AS valid",
            "fields[0] AS album_path",
            "nullif(fields[1], '') AS year",
            "nullif(fields[2], '') AS tagged",
            f"nvl2(fields, nvl(int(regexp_substr(fields[3], {literal(_YEAR_PATTERN)})), 0), NULL) AS release_year",
            f"if(fields[4] = '', '{FAILED_LOOKUP}', fields[4]) AS result",
        )
    )
