"""Operators for preparing text corpora: scoring, screening, de-duplicating and encoding documents.

Every operator takes and returns DataFrames.  ``queries`` applies each of them to the
corpus tables of a folder; nothing outside this package imports it.
"""
