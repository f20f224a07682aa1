"""Operators for preparing text corpora to train language models on.

Each module holds one operator with its DataFrame interface; ``jobs`` applies
the operators to the tables of a data folder.
"""
