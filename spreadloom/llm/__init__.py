"""Operators that prepare text corpora and embeddings for training language models.

Documents are passed as a DataFrame with an integer ``doc_id`` and a ``text`` column. All operators
follow these conventions:

- Input rows are not implicitly deduplicated: per-document reports return one row per input row.
- Null text is treated as an empty string, and long texts are never truncated.
- A null ``doc_id`` is preserved and sorts last.
- Empty input produces an empty result with the same output schema.
- Extra columns, whatever their names, are ignored by reporting operators and passed through
  unchanged by filtering operators.

Nothing else in the library depends on this subpackage.
"""
