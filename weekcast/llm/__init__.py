"""Operators that prepare text corpora for language-model training.

Each module holds one operator over a table of documents.  ``queries`` applies
them to the tables of a folder with their production settings.  Nothing else
in the library imports this package.
"""
