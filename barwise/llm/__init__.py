"""Operators that prepare text corpora for training language models.

Each module holds one operator as a DataFrame transformation with its own
parameters; ``jobs`` applies them to a folder of tables.
"""
