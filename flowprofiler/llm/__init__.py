"""Operators that prepare large text corpora for training language models.

Each module holds one operator with a general interface on DataFrames, and the
named query that applies it to a folder of tables (``documents``, and
``benchmark`` where it is needed).  Nothing else in the library imports this
subpackage.
"""
