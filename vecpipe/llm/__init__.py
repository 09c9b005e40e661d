"""Operators that prepare text corpora for training language models.

Each module holds one operator over a table of documents; ``jobs`` applies them to
the tables of a data folder. In every operator a NULL text counts as empty, extra
columns of the input are ignored, and a table without rows gives a result without
rows. The modules say what else is defined for odd rows.
"""
