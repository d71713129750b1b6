"""Text corpus preparation for LLM training: filtering, deduplication, pseudonymisation, tokenization and packing.

A *corpus* is a DataFrame with an integer ``doc_id`` and a string ``text``. It may have additional columns
with arbitrary names. No code outside this package depends on the package.
"""
