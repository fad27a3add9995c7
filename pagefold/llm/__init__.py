"""Preparation of text corpora for language-model training.

One module per operator; ``queries`` applies each to the tables of a data
folder. Nothing else in the library imports this subpackage.
"""
