"""Text corpus preprocessing for language model training. Nothing else in the library imports this package.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. The following rules
apply to all of them, and each module documents how it handles ties, duplicate rows and null ids:

- Null text is treated as empty. Text is never truncated, regardless of length.
- A word is a sequence of characters other than ASCII whitespace.
- Other columns may have any name and contain nulls. Reports ignore them; filters pass them through unchanged.
- Empty input produces an empty result with the usual schema.
- Results are independent of partitioning and cluster size.
"""
