"""Operators that prepare text corpora for language-model training.

Every module holds one operator as a DataFrame to DataFrame function with its
own parameters. ``jobs`` applies them to the corpus tables of a data folder.
"""
