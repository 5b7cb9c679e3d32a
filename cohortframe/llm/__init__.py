"""Operators that prepare text corpora for training language models.

Each module holds one operator with its own interface, and one function of
``(spark, data_dir)`` that applies it to the tables of a data folder. Nothing
else in the library imports this package.
"""
