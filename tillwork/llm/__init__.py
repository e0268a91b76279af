"""Text corpus preparation for language model training: cleaning, deduplication, mixing, packing.

Nothing else in the library depends on this package.
"""
