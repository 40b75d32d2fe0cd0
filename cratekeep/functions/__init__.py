"""Spark SQL expression builders for paths, tags, text, images and saved HTTP responses.

Builders take column names or SQL expressions as strings and return SQL strings for ``selectExpr``, ``where`` or
``expr``. A SQL string needs one Py4J call, whereas each Column operator needs many, so large plans are
fast to build. All expressions use only built-in Spark functions.
"""
