"""Operators that prepare text corpora for training language models.

Each module holds one operator as functions over DataFrames; ``jobs`` applies
them to the tables of a folder.  Their Python parts run on the executors, which
therefore need this package: install it there or pass it with ``--py-files``.
"""
