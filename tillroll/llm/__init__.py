"""Preparation of text corpora for language-model training.

Each module holds one operator: a ``DataFrame -> DataFrame`` function with its
own parameters.  ``queries`` applies the operators to the tables of a folder.
"""
