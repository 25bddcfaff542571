"""Preparation of text corpora for language-model training, as Spark jobs.

Each module holds one operator with its own parameters and the named job that applies it
to the landed tables. Corpora may hold nulls, empty or very long texts, repeated rows and
one source or text with a large share of all rows; every docstring states what such rows
yield.
"""
