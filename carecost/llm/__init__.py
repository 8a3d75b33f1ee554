"""Preparation of text corpora for training language models, as Spark jobs.

Operators take a DataFrame and column names and return DataFrames; ``queries`` applies each to
the tables of a folder. Python runs in Arrow batches inside tasks, over a bounded number of
bytes at a time, and rows that belong together meet through Spark's joins and groupings.
"""
