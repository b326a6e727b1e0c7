"""Operators that prepare a text corpus for training language models.

Each operator takes DataFrames, reads only the columns listed in its docstring, and treats null text as empty.
`jobs` applies them to the tables in a data folder. Nothing else in the library depends on this subpackage.
"""
