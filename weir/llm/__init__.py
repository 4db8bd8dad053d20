"""Operators that prepare text corpora for training language models.

Each module holds one operator as plain functions over DataFrames; ``queries`` applies them to a
folder of tables.
"""
