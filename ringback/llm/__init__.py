"""Operators that prepare a text corpus for training language models.

Each operator takes and returns DataFrames; ``queries`` applies them to a folder of tables. Nothing
else in ringback depends on this package.
"""
