"""Operators that prepare a text corpus for training language models.

Unless documented otherwise, each operator takes a DataFrame with ``doc_id`` and ``text`` and follows these rules:

- Null text is treated as an empty string, and long texts are never truncated.
- Null and duplicate ``doc_id`` values are allowed. Reports return one row per input row.
- Reports ignore all other columns. Filters and transforms pass them through unchanged, regardless of name.
- Empty input produces an empty result with the usual output schema.

Nothing else in the library depends on this package.
"""
