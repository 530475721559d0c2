"""Operators that turn raw documents into training data for language models.

Each module holds one operator on DataFrames; ``queries`` applies them to the
``documents`` table of a data folder. The rest of the library does not use
this package.
"""
