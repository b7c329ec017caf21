"""Corpus preparation: archives, filters, duplicate removal, mixing, packing.

Each module holds one operator over plain DataFrames of documents, pages,
conversations or vectors, with its job over a data folder at the end.  Tables
without rows give results without rows.  The rest of the library does not
depend on this package.
"""
