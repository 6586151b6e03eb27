"""Operators that turn a raw web crawl into training data for language models.

Each module implements one operator as DataFrame transformations, and `queries` applies them to the
standard corpus tables. Nothing else in the library depends on this package.
"""
