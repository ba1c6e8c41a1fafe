"""Prepare text corpora for language-model training: filtering, deduplication, scrubbing, packing and archiving.

The operators take DataFrames with the column names in ``tables.SCHEMAS``, and ``queries`` applies each operator to a
directory of such tables. Nothing else in the library depends on this package.
"""
