"""Text corpus preparation for LLM training: cleaning, deduplication, counting and packing.

Nothing else in the library depends on this subpackage. Its operators take DataFrames, read only
the specified columns, and return their own output columns, so other input columns never cause
name collisions. ``queries`` applies each operator to the tables in a directory.
"""
