"""Operators that turn raw text corpora into training data for language models.

Operators whose result keeps the input's columns return the whole input row
in one struct column ``doc`` beside their own columns, so that no column of
the input can clash with theirs.
"""
