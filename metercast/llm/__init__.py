"""Text preprocessing for LLM training: filtering, deduplication, tokenization and packing.

Text operators take a DataFrame with ``doc_id`` (an integer) and ``text``. Those that add columns
overwrite existing columns of the same name; those that build a new table ignore all other columns.
Empty input produces an empty result with the usual output schema.
"""
