"""Operators that turn crawled pages and documents into training data for language models.

See the README in this directory. Nothing else in the library depends on this package.
"""
