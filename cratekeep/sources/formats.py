"""Write and read tables losslessly as Parquet, JSON Lines or CSV."""

from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import base64, from_json, to_json, unbase64
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from cratekeep.sources.storage import escape_glob_path

FILE_FORMATS = ("csv", "json", "parquet")

# By default the writer buffers 100 rows before its first page size check, and a single row may hold a large image.
# Paths and tags are text, which Zstandard compresses much better than Snappy.
PARQUET_OPTIONS = {"parquet.page.size.row.check.min": "1", "compression": "zstd"}

_TEXT_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}

# RFC 4180 quoting. An explicit line separator prevents carriage returns inside values from being rewritten.
_CSV_OPTIONS = {
    **_TEXT_OPTIONS,
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_table(rows: DataFrame, folder: str, file_format: str = "parquet") -> None:
    """Write a DataFrame to a folder that must not exist yet.

    In CSV, null is written as an empty field and an empty string as a pair of quotes. Arrays, maps and
    structs are serialized as JSON, and binary columns as Base64.
    """
    if file_format == "parquet":
        rows.write.options(**PARQUET_OPTIONS).parquet(folder)
    elif file_format == "json":
        rows.write.options(**_TEXT_OPTIONS, ignoreNullFields=False).json(folder)
    elif file_format == "csv":
        encoded_columns = {
            field.name: _to_text(field)
            for field in rows.schema
            if _needs_text_encoding(field)
        }
        rows.withColumns(encoded_columns).write.options(**_CSV_OPTIONS).csv(folder)
    else:
        raise ValueError(
            f"unknown file format {file_format!r}; choose one of {FILE_FORMATS}"
        )


def read_table(
    spark: SparkSession,
    folders: list[str],
    schema: StructType,
    file_format: str = "parquet",
) -> DataFrame:
    """Read a table written by ``write_table``."""
    if not folders:
        return spark.createDataFrame([], schema).limit(0)
    folders = [escape_glob_path(folder) for folder in folders]
    if file_format == "parquet":
        return spark.read.schema(schema).parquet(*folders)
    if file_format == "json":
        return (
            spark.read.schema(schema)
            .options(**_TEXT_OPTIONS, mode="FAILFAST")
            .json(folders)
        )
    csv_schema = StructType(
        [
            StructField(f.name, StringType()) if _needs_text_encoding(f) else f
            for f in schema
        ]
    )
    # Spark reads every field equal to nullValue as null, so use a random sentinel to preserve empty strings.
    reader = spark.read.options(
        **_CSV_OPTIONS, multiLine=True, nullValue=uuid4().hex, mode="FAILFAST"
    )
    decoded_columns = {
        field.name: _from_text(field) for field in schema if _needs_text_encoding(field)
    }
    return reader.schema(csv_schema).csv(folders).withColumns(decoded_columns)


def _needs_text_encoding(field: StructField) -> bool:
    return isinstance(field.dataType, (ArrayType, MapType, StructType, BinaryType))


def _to_text(field: StructField) -> Column:
    return (
        base64(field.name)
        if isinstance(field.dataType, BinaryType)
        else to_json(field.name)
    )


def _from_text(field: StructField) -> Column:
    if isinstance(field.dataType, BinaryType):
        return unbase64(field.name)
    return from_json(field.name, field.dataType)
