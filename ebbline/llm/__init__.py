"""Operators that prepare a text corpus for training language models.

Most take a DataFrame with an integer ID column and a text column, named `doc_id` and `text` unless
overridden by `id_col` and `text_col`. Null text is always treated as an empty string, and texts are
never truncated. Nothing else in the library depends on this package.
"""
