"""Corpus preparation for LLM training: filtering, deduplication, mixing and tokenization.

Operators read only their documented columns, usually ``doc_id`` and ``text``. Every row is a
document, even if its id is null or duplicated, and null text is treated as empty. Wherever the
smallest id is selected, nulls sort last. Empty input produces empty output.
"""
