"""LLM training data preparation: archive processing, filtering, deduplication and tokenization.

Nothing else in the library depends on this package. ``queries`` applies each operator to a
directory of tables.
"""
