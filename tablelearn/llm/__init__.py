"""Corpus preparation for language model training: filter, deduplicate, scan, tokenize and shard.

Each module implements one DataFrame or column operator, and ``jobs`` applies them to the tables in an input directory.
Nothing else in the library depends on this package. See this package's ``README.md`` for an overview.
"""
