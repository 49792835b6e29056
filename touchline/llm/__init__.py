"""Training corpus preparation: deduplication, filtering, scoring, search, tokenization and packing.

Operators take a DataFrame of documents with ``doc_id`` and ``text`` columns. Other columns are never read,
regardless of name: operators that return documents pass them through, and operators that return reports
drop them. Empty input produces empty output.
"""
