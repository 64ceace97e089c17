"""Text corpus preparation for language-model training: filtering, deduplication, sanitization, tokenization, packing.

Documents are rows with an integer ``doc_id`` and a ``text`` column. Each operator reads only the columns it specifies,
so other columns may have any name. Null text is treated as an empty string.
"""
