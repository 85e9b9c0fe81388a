"""Operators that prepare text corpora for training language models.

Nothing else in formcast depends on this package. See README.md in this directory for details.
"""
