"""Text corpus preparation for language models: filtering, deduplication, search, tokenisation and packing.

The rest of the library does not depend on this package. ``queries`` applies each operator to a data
directory with production parameters. See ``README.md`` in this directory for usage.
"""
