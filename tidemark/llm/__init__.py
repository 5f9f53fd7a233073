"""Preparing text corpora for language models.

Each module holds one operator with a general interface over any DataFrame
that has an id column and a text column; ``tidemark.llm.reports`` applies the
operators to the stored ``documents`` and ``pages`` tables.

Nulls and repeats are handled alike everywhere: a null text counts as empty,
a null id is kept as null, repeated rows are processed each on their own, and
columns that an operator does not use are ignored or passed through.
"""
