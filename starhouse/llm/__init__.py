"""Text corpus preparation for language model training: filtering, deduplication, formatting and packing.

The rest of the library does not depend on this package.
"""
