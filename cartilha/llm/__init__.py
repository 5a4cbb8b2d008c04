"""Text corpus preparation for language-model training: filtering, deduplication, search, tokenization and packing.

Operators take and return DataFrames. Document operators require the columns ``doc_id`` and ``text``; ids may be null
or duplicated, and additional columns may have any name. Nothing else in the library depends on this subpackage.
"""
