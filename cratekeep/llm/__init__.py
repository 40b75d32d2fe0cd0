"""Operators that prepare a text corpus for training language models.

Each operator takes a DataFrame with an integer ``doc_id`` and a ``text`` column, and ignores all other columns
regardless of their names. Null text is treated as empty, and empty input produces an empty result. Offsets are
zero-based, end-exclusive and measured in code points. ``jobs`` applies the operators to stored tables. Nothing else
in the library depends on this package.
"""
