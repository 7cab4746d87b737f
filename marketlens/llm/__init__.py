"""Operators for preparing language-model training text.

Each module holds one operator on a table of documents (or web pages, or
token counts) and keeps its own general interface; ``queries`` applies them to
the tables of a data folder. Nothing else in the library imports this package.
"""
