"""Operators for preparing text corpora that language models are trained on.

Each module holds one operator on DataFrames; ``jobs`` applies them to the
``documents`` and ``pages`` tables of a folder.
"""
