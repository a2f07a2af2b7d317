"""Operators that prepare training data for language models.

Each module holds one operator; nothing outside this package imports it.
"""
