"""Operators that turn crawled pages and raw documents into training data for language models.

Operators that evaluate rows individually add result columns to the input, replacing columns of the
same name and passing all others through. Nothing else in the library imports this package.
"""
