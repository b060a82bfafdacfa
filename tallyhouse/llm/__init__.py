"""Text corpus preparation for language model training: extraction, filtering, deduplication, tokenization and packing.

Operators take and return DataFrames. Documents have ``doc_id`` and ``text`` columns. Operators that add columns
overwrite any with the same name and pass the rest through; other operators ignore columns they don't reference.
"""
