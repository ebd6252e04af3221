"""Operators that prepare text corpora for training language models.

Every operator takes DataFrames with the columns `doc_id` (unique, never null)
and `text`, ignores other columns, and keeps its work in Spark tasks of bounded
size. `queries` applies each operator to the tables of a data folder.
"""
