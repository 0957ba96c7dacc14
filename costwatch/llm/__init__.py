"""Preparing text corpora for language-model training: filtering, deduplication, mixing, sharding and tokens.

Every operator takes a DataFrame with an id and a text column (or vectors),
works on every row and every whole text, and names its result columns itself,
so extra input columns never clash unless a docstring says that they pass
through. A NULL text counts as empty.
"""
