"""Operators for preparing text corpora for language-model training.

Each module holds one operator with its own interface, and the job that applies
it to a stored table. Nothing else in the library imports this subpackage.
"""
