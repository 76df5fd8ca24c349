"""Operators that prepare text corpora for training language models.

Each module holds one operator: it takes a DataFrame, names the columns it
reads, and returns a DataFrame. `queries` applies each operator to the tables
of one folder.
"""
