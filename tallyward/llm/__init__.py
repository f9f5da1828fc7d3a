"""Operators that turn crawled pages and raw documents into training data for language models.

Nothing else in the library depends on this package. ``queries`` applies each operator to a folder of tables.
"""
